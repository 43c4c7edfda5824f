"""Column-level operators: choosing, renaming, keying and defaulting columns.

All of them only rewrite the projection; Catalyst collapses consecutive
projections, so chaining them costs nothing at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.scalar import match_key
from crease.operators.nested import _check_collisions


def _q(name: str):
    return F.col(f"`{name}`")


def select_matching(df: DataFrame, include: str, exclude: Iterable[str] = (), keys: Iterable[str] = ()) -> DataFrame:
    """Columns whose name contains ``include`` and none of ``exclude``, then ``keys``."""
    exclude, keys = tuple(exclude), list(keys)
    picked = [c for c in df.columns if include in c and not any(x in c for x in exclude) and c not in keys]
    return df.select(*[_q(c) for c in picked + keys])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop named columns; unknown names are ignored."""
    return df.drop(*names)


def drop_matching(df: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Drop every column whose name contains one of ``patterns`` (whole column families)."""
    patterns = tuple(patterns)
    return df.drop(*[c for c in df.columns if any(p in c for p in patterns)])


def strip_prefixes(df: DataFrame, prefixes: Iterable[str], sep: str = "_") -> DataFrame:
    """Remove leading path words from column names (``innings_overs_over`` to ``over``).

    Words are removed only at the start of a name, repeatedly; two columns
    that end up with the same name raise instead of silently clashing.
    """
    words = tuple(prefixes)

    def strip(name: str) -> str:
        changed = True
        while changed:
            changed = False
            for w in words:
                p = w if w.endswith(sep) else w + sep
                if name.startswith(p) and len(name) > len(p):
                    name, changed = name[len(p):], True
        return name

    names = [strip(c) for c in df.columns]
    _check_collisions(names)
    return df.toDF(*names)


def with_source_key(df: DataFrame, name: str = "match_id") -> DataFrame:
    """Add the match key taken from the scanned file's name (up to its first dot).

    The name is read from the scan's ``_metadata`` column, which is only
    available before any shuffle, so call this right after the read.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return df.withColumn(name, match_key(path))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls by defaults; a column that does not exist is added as the constant.

    Adding absent columns keeps the output schema the same whatever fields
    the input happened to contain.
    """
    out = df
    for c, v in defaults.items():
        if c in out.columns:
            out = out.withColumn(c, F.coalesce(_q(c), F.lit(v).cast(out.schema[c].dataType)))
        else:
            lit = F.lit(v)
            if isinstance(v, int) and not isinstance(v, bool):
                lit = lit.cast(T.LongType())
            out = out.withColumn(c, lit)
    return out


def fill_subset(df: DataFrame, value, columns: Iterable[str]) -> DataFrame:
    """``na.fill`` on a subset; a string value only fills string columns."""
    return df.na.fill(value, subset=list(columns))


def project(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Select and order columns by name (names such as ``100`` or ``0`` included), or all."""
    if columns is None:
        return df.select("*")
    return df.select(*[_q(c) for c in columns])
