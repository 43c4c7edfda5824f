"""Grouping, slotting, joining and stacking operators.

``spread_slots`` turns per-group value sets into a fixed number of columns
(two umpires, two teams) by sorting the distinct values, so the result does
not depend on the order rows arrived in. Joins are plain equi-joins: the
planner picks broadcast or sort-merge from measured sizes (adaptive
execution), because the per-match side grows with the data and must never
be forced into a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_distinct(df: DataFrame, keys: Iterable[str], columns: Iterable[str]) -> DataFrame:
    """Per group, the sorted distinct non-null values of each column, as arrays."""
    return df.groupBy(*keys).agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in columns])


def spread_slots(df: DataFrame, keys: Iterable[str], slots: Mapping[str, Iterable[str]]) -> DataFrame:
    """Spread each column's sorted distinct values into named slot columns.

    ``slots`` maps a column to its slot names, e.g. ``{"umpires": ["umpire_1",
    "umpire_2"]}``; a missing value is null and values beyond the slots are
    dropped.
    """
    keys = list(keys)
    sets = collect_distinct(df, keys, list(slots))
    cols = [F.get(F.col(c), i).alias(name) for c, names in slots.items() for i, name in enumerate(names)]
    return sets.select(*keys, *cols)


def attach_group_columns(df: DataFrame, per_group: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Inner equi-join of a per-group aggregate back to its detail rows."""
    return df.join(per_group, list(keys), "inner")


def join_header(facts: DataFrame, header: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Inner equi-join of facts to their header; the key columns appear once."""
    return facts.join(header, list(keys), "inner")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (map columns must be dropped first)."""
    return df.dropDuplicates()


def grouped_sum(df: DataFrame, keys: Iterable[str], column: str, alias: str) -> DataFrame:
    """Sum of a column read as a whole number, per group."""
    from crease.functions.scalar import whole_number

    return df.groupBy(*keys).agg(F.sum(whole_number(F.col(column))).alias(alias))


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def sort_rows(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Global ascending sort (a range shuffle); use only for display order."""
    return df.orderBy(*keys)
