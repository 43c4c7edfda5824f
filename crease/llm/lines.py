"""Lines cut out of texts, in time linear in a text's lines however many runs of them overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.llm.common import free_name, let


def _left_between(runs: DataFrame) -> DataFrame:
    """For each text of ``runs``: the stretches of lines before and between them, their end, and how many lines they hold."""
    so_far = Window.partitionBy("doc_id", "version").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = runs.withColumn("reached", F.coalesce(F.max("end").over(so_far), F.lit(0)))
    gap = F.when(F.col("start") > F.col("reached"), F.struct(F.col("reached").alias("from"), (F.col("start") - F.col("reached")).alias("size")))
    return reached.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_list(gap)).alias("left"),
        F.max("end").alias("end"),
        (F.max("end") - F.coalesce(F.sum(gap["size"]), F.lit(0))).cast("int").alias("removed"),
    )


def without_lines(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``docs`` without the lines in ``runs``, and the number of lines deleted as ``removed_lines``.

    ``runs`` has ``(doc_id, version, start, end)``: lines ``start`` to ``end - 1``,
    counted from 0, of the text with the hash ``version``. Runs may overlap and
    repeat. All columns of ``docs`` are kept; if one is called ``removed_lines``,
    the new one gets underscores at its end.
    """
    names = docs.columns
    rows = docs.toDF(*[f"c{k}" for k in range(len(names))])
    text, doc_id = (F.col(f"c{names.index(name)}") for name in ("text", "doc_id"))

    def cut(lines: Column) -> Column:
        before = F.transform("left", lambda gap: F.slice(lines, gap["from"] + 1, gap["size"]))
        rest = F.slice(lines, F.col("end") + 1, F.greatest(F.size(lines) - F.col("end"), F.lit(0)))
        return F.array_join(F.concat(F.flatten(before), rest), "\n")

    same = doc_id.cast("long").eqNullSafe(F.col("doc_id")) & (F.xxhash64(text) == F.col("version"))
    shorter = F.when(F.col("removed").isNull() | text.isNull(), text).otherwise(let(F.split(text, "\n"), cut))
    columns = [(shorter if name == "text" else F.col(f"c{k}")).alias(name) for k, name in enumerate(names)]
    return rows.join(_left_between(runs), same, "left").select(
        *columns, F.coalesce("removed", F.lit(0)).alias(free_name("removed_lines", names))
    )
