"""Statistics pages: the crawl manifest and HTML results-table extraction.

A fetched page is stored as ``(url, fetched_at, status, html)``. The
results sit in the page's third ``<table>`` (counting nested tables in
document order). Extraction runs on executors with ``mapInPandas`` and the
standard library's ``html.parser``: each page becomes one row holding a
flag for whether the table exists and an array of data rows, each a map
from header text to cell text. Pages are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.runtime import pickle_by_value

pickle_by_value(__name__)

#: Address of one results page of the statistics engine; ``{klass}`` is the
#: format (1 Test, 2 ODI, 3 T20).
PAGE_URL = (
    "https://stats.example.org/engine/stats/index.html"
    "?class={klass};size=200;page={page};template=results;type={kind}"
)

TABLE_ROWS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("has_table", T.BooleanType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField(
            "rows",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("row_no", T.IntegerType()),
                        T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
                    ]
                )
            ),
        ),
    ]
)


def page_manifest(
    spark: SparkSession, kinds: list[str] | tuple[str, ...] = ("batting",), n_classes: int = 1, n_pages: int = 16
) -> DataFrame:
    """One row per (kind, class, page) the crawl should hold, with its url.

    The grid is generated by exploding parameter sequences, so it is built
    by Spark without a join.
    """
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"),
    )
    grid = grid.select("kind", F.explode(F.sequence(F.lit(1), F.lit(n_classes))).alias("class"))
    grid = grid.select("kind", "class", F.explode(F.sequence(F.lit(1), F.lit(n_pages))).alias("page"))
    url = F.format_string(
        PAGE_URL.replace("{klass}", "%d").replace("{page}", "%d").replace("{kind}", "%s"),
        F.col("class"), F.col("page"), F.col("kind"),
    )
    return grid.select(
        "kind", F.col("class").cast("int").alias("class"), F.col("page").cast("int").alias("page"), url.alias("url")
    )


class _TableCollector(HTMLParser):
    """Collects header and body cells of the n-th table (0-based) of a page."""

    def __init__(self, index: int):
        super().__init__(convert_charrefs=True)
        self.index = index
        self.seen = -1
        self.depth = 0  # nesting depth inside the target table
        self.found = False
        self.rows: list[list[str]] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.seen += 1
            if self.depth:
                self.depth += 1
            elif self.seen == self.index:
                self.found = True
                self.depth = 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            self._cell = []

    def handle_endtag(self, tag):
        if tag == "table" and self.depth:
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.depth >= 1 and self._cell is not None:
            self._cell.append(data)

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell).strip())
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
        self._row = None


def parse_table(html: str | None, index: int = 2) -> tuple[bool, list[str], list[dict[str, str]]]:
    """Header names and data rows of the ``index``-th table of a page.

    The first row names the columns, and every later row with a cell is a data
    row. Blank header cells are named ``Unnamed: <position>``; a ragged row
    maps only the cells it has.
    """
    if not html:
        return False, [], []
    p = _TableCollector(index)
    p.feed(html)
    p.close()
    if not p.found:
        return False, [], []
    if not p.rows:
        return True, [], []
    headers = [c if c else f"Unnamed: {i}" for i, c in enumerate(p.rows[0])]
    return True, headers, [dict(zip(headers, cells)) for cells in p.rows[1:] if cells]


#: Bytes of page text for which a page takes one more row on its way to Python.
_BYTES_PER_ROW = 1 << 10


def _spaced(pages: DataFrame) -> DataFrame:
    """``pages`` with rows without text after each page, one for every ``_BYTES_PER_ROW`` of its text.

    Python gets batches of a number of rows. With these rows a batch holds the
    fewer pages the longer they are. ``_row`` is 0 in the rows of the pages.
    """
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    rows = pages.select("*", F.explode(F.sequence(F.lit(0), (size / _BYTES_PER_ROW).cast("int"))).alias("_row"))
    return rows.withColumn("html", F.when(F.col("_row") == 0, F.col("html")))


#: Page text whose rows are held at a time. As Python objects, extracted rows take several times the room of their page.
_HELD_CHARS = 1 << 21


def _few_pages(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """``pdf`` in runs of pages with about ``_HELD_CHARS`` of text each."""
    before = pdf["html"].str.len().fillna(0).astype("int64").cumsum().shift(fill_value=0)
    for _, pages in pdf.groupby(before // _HELD_CHARS):
        yield pages


def _extract(index: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in (pages for batch in batches for pages in _few_pages(batch)):
            has, heads, rows = [], [], []
            for html in pdf["html"]:
                found, h, body = parse_table(html, index)
                has.append(found)
                heads.append(h)
                rows.append([{"row_no": i + 1, "cells": r} for i, r in enumerate(body)])
            yield pd.DataFrame(
                {
                    "url": pdf["url"].array,
                    "fetched_at": pdf["fetched_at"].array,
                    "status": pdf["status"].array,
                    "has_table": has,
                    "headers": heads,
                    "rows": rows,
                }
            )

    return run


def page_tables(pages: DataFrame, table_index: int = 2) -> DataFrame:
    """One row per fetch: whether the results table exists, its headers and rows."""
    src = pages.select("url", "fetched_at", F.col("status").cast("int").alias("status"), "html")
    extract = _extract(table_index)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return extract(batch[batch["_row"] == 0] for batch in batches)

    return _spaced(src).mapInPandas(run, TABLE_ROWS)


def table_rows(tables: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Data rows of extracted tables as string columns (null when a page lacks one)."""
    rows = tables.select("url", "fetched_at", "status", F.explode("rows").alias("_r"))
    return rows.select(
        "url", "fetched_at", "status", F.col("_r.row_no").alias("row_no"),
        *[F.col("_r.cells").getItem(c).alias(c) for c in columns],
    )


def extract_html_table(pages: DataFrame, columns: list[str] | tuple[str, ...], table_index: int = 2) -> DataFrame:
    """Rows of each page's ``table_index``-th table, restricted to ``columns``."""
    return table_rows(page_tables(pages, table_index), columns)
