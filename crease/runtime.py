"""Session-level helpers: where jobs keep their intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, also used for ``checkpoint()``.

    Jobs that must materialise tables (bronze, silver, quarantine, stream
    state, ordering layouts, graph rounds) put them below this folder so that
    any executor can read them back after a failure. When the session names
    no folder, one below the session's warehouse location is used (shared
    storage on a cluster, a local folder in local mode) and registered as
    the checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or _context_dir(spark)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_crease_checkpoints"
        spark.conf.set("spark.checkpoint.dir", folder)
    if not _context_dir(spark):
        _set_context_dir(spark, folder)
    return folder.rstrip("/")


def _context_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        return None


def _set_context_dir(spark: SparkSession, folder: str) -> None:
    try:
        spark.sparkContext.setCheckpointDir(folder)
    except Exception:  # Spark Connect sessions take the folder from the configuration
        pass


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location below the shared folder for one run."""
    return f"{shared_dir(spark)}/crease/{name}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A catalog identifier unique to one run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def pickle_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Executors may not have this package installed (the driver can import it
    from a checkout); functions used in pandas UDFs then travel with their
    code instead of being imported by module name.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
