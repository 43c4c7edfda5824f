"""Career batting tables scraped from statistics pages, cleaned and checked.

Pages are parsed once per fetch on executors; everything after that is
column expressions and grouped aggregates. The latest usable fetch of a url
is chosen from the narrow ``(url, fetched_at, status)`` columns and joined to
the extracted rows, so page bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scalar import (
    decimal_number,
    extract_bracketed,
    keep_word_chars,
    remove_bracketed,
    strip_marker,
    url_param,
    whole_number,
)
from crease.sources.pages import page_tables, table_rows

RAW_COLUMNS = ("Player", "Span", "Mat", "Inns", "NO", "Runs", "HS", "Ave", "100", "50", "0")
#: Output order of the cleaned table.
CLEAN_COLUMNS = ("Player", "Nationality", "Span", "Runs", "Mat", "Inns", "NO", "HS", "Ave", "100", "50", "0")
FIGURES = ("Mat", "Inns", "NO", "Runs", "HS", "Ave", "100", "50", "0")


def stats_table_rows(pages: DataFrame) -> DataFrame:
    """Every data row of every fetch's results table, cells as trimmed text."""
    return table_rows(page_tables(pages), RAW_COLUMNS)


#: Columns of the results tables of all pages; some pages lack some of them.
ALL_COLUMNS = (*RAW_COLUMNS, "BF", "SR")


def stacked_table_rows(pages: DataFrame) -> DataFrame:
    """The rows of every fetch's results table in one table, each cell under the column of its header's name.

    Columns that a page lacks are null there, as are cells that a short row lacks.
    """
    return table_rows(page_tables(pages), ALL_COLUMNS).drop("status")


def latest_successful(pages: DataFrame) -> DataFrame:
    """``(url, fetched_at)`` of each url's latest fetch with status 200."""
    return pages.filter(F.col("status") == 200).groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))


def clean_rows(rows: DataFrame) -> DataFrame:
    """Numeric highest score, nationality split from the label, name cleaned."""
    player = F.col("Player")
    return rows.select(
        "url", "row_no", "fetched_at",
        remove_bracketed(player).alias("Player"),
        F.when(player.isNotNull(), extract_bracketed(player)).alias("Nationality"),
        "Span", "Runs", "Mat", "Inns", "NO",
        whole_number(strip_marker(F.col("HS"))).alias("HS"),
        "Ave", "100", "50", "0",
    )


def clean_career_stats(raw: DataFrame) -> DataFrame:
    """The twelve cleaned columns of extracted career rows, in the export order."""
    return clean_rows(raw).select(*[F.col(f"`{c}`") for c in CLEAN_COLUMNS])


def career_batting_clean(pages: DataFrame) -> DataFrame:
    """Cleaned rows of each url's latest successful fetch (``fetched_at`` kept for callers)."""
    rows = stats_table_rows(pages.filter(F.col("status") == 200))
    current = rows.join(latest_successful(pages), ["url", "fetched_at"], "left_semi")
    return clean_rows(current)


CLEAN_OUTPUT = ("url", "row_no", "Player", "Nationality", "Span", "Runs", "Mat", "Inns", "NO", "HS", "Ave", "100", "50", "0")


def career_latest_per_player(clean: DataFrame) -> DataFrame:
    """One current line per (class, player, nationality)."""
    klass = url_param(F.col("url"), "class").try_cast("int")
    runs = whole_number(F.col("Runs"))
    ranked = clean.withColumn("class", klass).withColumn("_runs", runs)
    order = Window.partitionBy("class", "Player", "Nationality").orderBy(
        F.col("fetched_at").desc(), F.col("_runs").desc_nulls_last(), F.col("url"), F.col("row_no")
    )
    best = ranked.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1)
    return best.select(
        "class", "Player", "Nationality", "Span",
        whole_number(F.col("Mat")).alias("Mat"),
        whole_number(F.col("Inns")).alias("Inns"),
        whole_number(F.col("NO")).alias("NO"),
        F.col("_runs").alias("Runs"),
        "HS",
        decimal_number(F.col("Ave")).alias("Ave"),
        "url", "row_no",
    )


def nationality_totals(latest: DataFrame) -> DataFrame:
    """Players, runs and best score per nationality code and class."""
    return latest.groupBy("class", "Nationality").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("Runs").alias("runs"),
        F.max("HS").alias("best_hs"),
    )


def career_runs_distribution(latest: DataFrame, width: int = 1000) -> DataFrame:
    """Players per class in fixed buckets of career runs."""
    return (
        latest.filter(F.col("Runs").isNotNull())
        .withColumn("bucket_low", (F.floor(F.col("Runs") / width) * width).cast("bigint"))
        .groupBy("class", "bucket_low")
        .agg(F.count(F.lit(1)).alias("players"), F.avg("Ave").alias("avg_ave"))
    )


def career_page_changes(pages: DataFrame) -> DataFrame:
    """Players added, removed or changed between a url's last two usable fetches."""
    tables = page_tables(pages.filter(F.col("status") == 200))
    usable = tables.filter("has_table")
    order = Window.partitionBy("url").orderBy(F.col("fetched_at").desc())
    last_two = usable.withColumn("_k", F.row_number().over(order)).filter(F.col("_k") <= 2)
    both = last_two.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("url"))).filter(F.col("_n") == 2)
    raw = both.select("url", "_k", F.explode("rows").alias("_r")).select(
        "url", "_k", F.col("_r.row_no").alias("row_no"),
        *[F.col("_r.cells").getItem(c).alias(c) for c in RAW_COLUMNS],
    )
    keyed = raw.select(
        "url", "_k", "row_no",
        remove_bracketed(F.col("Player")).alias("Player"),
        extract_bracketed(F.col("Player")).alias("Nationality"),
        *[F.col(f"`{c}`") for c in FIGURES],
    )
    first = keyed.groupBy("url", "_k", "Player", "Nationality").agg(
        F.min(F.struct("row_no", *[F.col(f"`{c}`").alias(c) for c in FIGURES])).alias("_row")
    )
    new = first.filter(F.col("_k") == 1).select("url", "Player", "Nationality", F.col("_row").alias("_new"))
    old = first.filter(F.col("_k") == 2).select(
        F.col("url").alias("_o_url"), F.col("Player").alias("_o_player"), F.col("Nationality").alias("_o_nat"),
        F.col("_row").alias("_old"),
    )
    same_key = (
        (F.col("url") == F.col("_o_url"))
        & F.col("Player").eqNullSafe(F.col("_o_player"))
        & F.col("Nationality").eqNullSafe(F.col("_o_nat"))
    )
    j = new.join(old, same_key, "full").select(
        F.coalesce("url", "_o_url").alias("url"),
        F.coalesce("Player", "_o_player").alias("Player"),
        F.coalesce("Nationality", "_o_nat").alias("Nationality"),
        "_new", "_old",
    )
    differs = None
    for c in FIGURES:
        d = ~F.col(f"_new.`{c}`").eqNullSafe(F.col(f"_old.`{c}`"))
        differs = d if differs is None else (differs | d)
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(differs, "changed")
    )
    return j.select(
        "url", "Player", "Nationality", change.alias("change"),
        F.col("_old.Runs").alias("old_runs"), F.col("_new.Runs").alias("new_runs"),
    ).filter(F.col("change").isNotNull())


def stats_fetch_health(pages: DataFrame) -> DataFrame:
    """Fetches per class and status, and urls whose latest fetch is unusable."""
    klass = url_param(F.col("url"), "class").try_cast("int")
    tables = page_tables(pages).select("url", "fetched_at", "status", (F.size("rows") > 0).alias("_usable"))
    latest = Window.partitionBy("url").orderBy(F.col("fetched_at").desc())
    last = (
        tables.withColumn("_r", F.row_number().over(latest))
        .filter((F.col("_r") == 1) & ~F.col("_usable"))
        .select("url", F.col("status").alias("_last_status"))
    )
    base = pages.select("url", "status", (F.col("html").isNull()).alias("_null"), klass.alias("class"))
    g = base.groupBy("class", "status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct("url").alias("urls"),
        F.sum(F.when(F.col("_null"), 1).otherwise(0)).cast("bigint").alias("null_html"),
    )
    unusable = (
        last.withColumn("class", klass)
        .groupBy("class", F.col("_last_status").alias("status"))
        .agg(F.count(F.lit(1)).alias("latest_unusable"))
    )
    return g.join(unusable, ["class", "status"], "left").select(
        "class", "status", "fetches", "urls", "null_html", F.coalesce("latest_unusable", F.lit(0)).alias("latest_unusable")
    )


def career_consistency_check(clean: DataFrame) -> DataFrame:
    """Cleaned lines whose figures contradict each other, one row per broken rule."""
    n = {c: whole_number(F.col(f"`{c}`")) for c in ("Runs", "Mat", "Inns", "NO", "100", "50")}
    ave = decimal_number(F.col("Ave"))
    hs = F.col("HS")
    texts = {c: F.col(f"`{c}`") for c in ("Runs", "Mat", "Inns", "NO", "100", "50")}
    unparsed = None
    for c, t in texts.items():
        bad = t.isNotNull() & n[c].isNull()
        unparsed = bad if unparsed is None else (unparsed | bad)
    unparsed = unparsed | (F.col("Ave").isNotNull() & ave.isNull())
    outs = n["Inns"] - n["NO"]
    rules = [
        ("inns_gt_2mat", n["Inns"] > 2 * n["Mat"]),
        ("no_gt_inns", n["NO"] > n["Inns"]),
        ("hs_gt_runs", hs > n["Runs"]),
        ("hundreds_without_hs", (n["100"] > 0) & (hs < 100)),
        ("ave_mismatch", (outs > 0) & (F.abs(ave - n["Runs"] / outs) > 0.01)),
        ("unparsed", unparsed),
    ]
    fired = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    return clean.select("url", "row_no", "Player", F.explode(fired).alias("rule"))


def hs_word_chars(pages: DataFrame) -> DataFrame:
    """Highest-score text of every extracted row reduced to word characters."""
    rows = stats_table_rows(pages)
    return rows.select("url", "fetched_at", "row_no", keep_word_chars(F.col("HS")).alias("replaced_str"))


def _clean_cell_sql(c: str) -> str:
    """DuckDB: a cell's text with tags removed, the page's entities decoded and white space trimmed."""
    text = f"regexp_replace({c}, '<[^>]*>', '', 'g')"
    for entity, char in (
        ("&nbsp;", "chr(160)"), ("&#39;", "chr(39)"), ("&quot;", "chr(34)"), ("&lt;", "'<'"), ("&gt;", "'>'"),
        ("&amp;", "'&'"),
    ):
        text = f"replace({text}, '{entity}', {char})"
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(13) || chr(160))"


def _cell_sql(name: str) -> str:
    return f"cells[list_position(hdr, '{name}')] AS \"{name}\""


#: DuckDB: data rows of every fetch's third table, cells by header name (regular
#: expressions over the page text, independent of the HTML parser used by the jobs).
STATS_TABLE_ROWS_SQL = f"""
WITH p AS (
  SELECT url, fetched_at, status, string_split(html, '<table') AS parts FROM stat_pages WHERE html IS NOT NULL
), t AS (
  SELECT url, fetched_at, status, split_part(parts[4], '</table>', 1) AS tbl FROM p WHERE len(parts) >= 4
), trs AS (
  SELECT url, fetched_at, status, regexp_extract_all(tbl, '(?s)<tr[^>]*>(.*?)</tr>', 1) AS trs FROM t
), h AS (
  SELECT *, list_position(list_transform(trs, lambda x: contains(x, '<th')), true) AS hpos FROM trs
), hd AS (
  SELECT url, fetched_at, status, trs, hpos,
         list_transform(regexp_extract_all(trs[hpos], '(?s)<th[^>]*>(.*?)</th>', 1), lambda c: {_clean_cell_sql("c")})
           AS hdr
  FROM h WHERE hpos IS NOT NULL
), d AS (
  SELECT url, fetched_at, status, hdr, i, trs[i] AS tr
  FROM (SELECT *, unnest(range(hpos + 1, len(trs) + 1)) AS i FROM hd)
), cells AS (
  SELECT url, fetched_at, status, hdr,
         CAST(row_number() OVER (PARTITION BY url, fetched_at ORDER BY i) AS INTEGER) AS row_no,
         list_transform(regexp_extract_all(tr, '(?s)<td[^>]*>(.*?)</td>', 1), lambda c: {_clean_cell_sql("c")}) AS cells
  FROM d WHERE NOT contains(tr, '<th')
)
SELECT url, fetched_at, status, row_no, {", ".join(_cell_sql(c) for c in RAW_COLUMNS)} FROM cells
"""

_WHOLE = "'^[+-]?[0-9]+$'"


def _whole_sql(expr: str) -> str:
    return f"CASE WHEN regexp_matches(trim({expr}), {_WHOLE}) THEN CAST(trim({expr}) AS BIGINT) END"


def _decimal_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({expr}), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') "
        f"THEN CAST(trim({expr}) AS DOUBLE) END"
    )


_HS_SQL = _whole_sql("replace(\"HS\", '*', '')")

_CAREER_ROWS_SQL = f"""
SELECT r.url, r.row_no, r.fetched_at,
       trim(regexp_replace("Player", '[(][^)]*[)]', '', 'g')) AS "Player",
       CASE WHEN "Player" IS NOT NULL THEN regexp_extract("Player", '[(]([^)]*)[)]', 1) END AS "Nationality",
       "Span", "Runs", "Mat", "Inns", "NO", {_HS_SQL} AS "HS", "Ave", "100", "50", "0"
FROM ({STATS_TABLE_ROWS_SQL}) r
JOIN (SELECT url, max(fetched_at) AS fetched_at FROM stat_pages WHERE status = 200 GROUP BY url) l
  ON r.url = l.url AND r.fetched_at = l.fetched_at
WHERE r.status = 200
"""

#: DuckDB statement of ``career_batting_clean``.
CAREER_BATTING_CLEAN_SQL = f"""
SELECT url, row_no, "Player", "Nationality", "Span", "Runs", "Mat", "Inns", "NO", "HS", "Ave", "100", "50", "0"
FROM ({_CAREER_ROWS_SQL})
"""

#: DuckDB statement of ``hs_word_chars``.
HS_WORD_CHARS_SQL = f"""
SELECT url, fetched_at, row_no, regexp_replace("HS", '[^0-9A-Za-z_-]+', '', 'g') AS replaced_str
FROM ({STATS_TABLE_ROWS_SQL})
"""

#: DuckDB statement of ``career_latest_per_player``.
CAREER_LATEST_SQL = f"""
WITH c AS (
  SELECT *, TRY_CAST(regexp_extract(url, '[?;&]class=([^;&#]*)', 1) AS INTEGER) AS class,
         {_whole_sql('"Runs"')} AS runs_n
  FROM ({_CAREER_ROWS_SQL})
), r AS (
  SELECT *, row_number() OVER (PARTITION BY class, "Player", "Nationality"
                               ORDER BY fetched_at DESC, runs_n DESC NULLS LAST, url, row_no) AS rk
  FROM c
)
SELECT class, "Player", "Nationality", "Span", {_whole_sql('"Mat"')} AS "Mat", {_whole_sql('"Inns"')} AS "Inns",
       {_whole_sql('"NO"')} AS "NO", runs_n AS "Runs", "HS", {_decimal_sql('"Ave"')} AS "Ave", url, row_no
FROM r WHERE rk = 1
"""

#: DuckDB statement of ``nationality_totals``.
NATIONALITY_TOTALS_SQL = f"""
SELECT class, "Nationality", count(*) AS players, CAST(sum("Runs") AS BIGINT) AS runs, max("HS") AS best_hs
FROM ({CAREER_LATEST_SQL}) GROUP BY class, "Nationality"
"""

#: DuckDB statement of ``career_runs_distribution``.
CAREER_RUNS_DISTRIBUTION_SQL = f"""
SELECT class, CAST(floor("Runs" / 1000) * 1000 AS BIGINT) AS bucket_low, count(*) AS players, avg("Ave") AS avg_ave
FROM ({CAREER_LATEST_SQL}) WHERE "Runs" IS NOT NULL GROUP BY class, bucket_low
"""

#: DuckDB statement of ``stats_fetch_health``.
STATS_FETCH_HEALTH_SQL = f"""
WITH pages AS (
  SELECT *, TRY_CAST(regexp_extract(url, '[?;&]class=([^;&#]*)', 1) AS INTEGER) AS class FROM stat_pages
), usable AS (
  SELECT DISTINCT url, fetched_at FROM ({STATS_TABLE_ROWS_SQL})
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rk FROM pages) WHERE rk = 1
), unusable AS (
  SELECT l.class, l.status, count(*) AS latest_unusable
  FROM last l LEFT JOIN usable u ON l.url = u.url AND l.fetched_at = u.fetched_at
  WHERE u.url IS NULL GROUP BY l.class, l.status
), g AS (
  SELECT class, status, count(*) AS fetches, count(DISTINCT url) AS urls,
         CAST(sum(CASE WHEN html IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_html
  FROM pages GROUP BY class, status
)
SELECT g.class, g.status, g.fetches, g.urls, g.null_html, coalesce(u.latest_unusable, 0) AS latest_unusable
FROM g LEFT JOIN unusable u ON g.class IS NOT DISTINCT FROM u.class AND g.status = u.status
"""


def _unparsed_sql() -> str:
    """DuckDB: some figure is text that is not a number."""
    checks = []
    for c in ("Runs", "Mat", "Inns", "NO", "100", "50"):
        quoted = f'"{c}"'
        checks.append(f"({quoted} IS NOT NULL AND {_whole_sql(quoted)} IS NULL)")
    checks.append(f"(\"Ave\" IS NOT NULL AND {_decimal_sql('\"Ave\"')} IS NULL)")
    return " OR ".join(checks)


#: DuckDB statement of ``career_consistency_check``.
CAREER_CONSISTENCY_SQL = f"""
WITH c AS (
  SELECT url, row_no, "Player", "HS" AS hs, {_whole_sql('"Runs"')} AS r, {_whole_sql('"Mat"')} AS m,
         {_whole_sql('"Inns"')} AS i, {_whole_sql('"NO"')} AS n, {_whole_sql('"100"')} AS h,
         {_decimal_sql('"Ave"')} AS a, {_unparsed_sql()} AS unparsed
  FROM ({_CAREER_ROWS_SQL})
), x AS (
  SELECT url, row_no, "Player", unnest([
      CASE WHEN i > 2 * m THEN 'inns_gt_2mat' END,
      CASE WHEN n > i THEN 'no_gt_inns' END,
      CASE WHEN hs > r THEN 'hs_gt_runs' END,
      CASE WHEN h > 0 AND hs < 100 THEN 'hundreds_without_hs' END,
      CASE WHEN i - n > 0 AND abs(a - r / (i - n)) > 0.01 THEN 'ave_mismatch' END,
      CASE WHEN unparsed THEN 'unparsed' END]) AS rule
  FROM c
)
SELECT url, row_no, "Player", rule FROM x WHERE rule IS NOT NULL
"""


def _page_changes_sql() -> str:
    figures = ("Mat", "Inns", "NO", "Runs", "HS", "Ave", "100", "50", "0")
    same = " AND ".join(f'n."{c}" IS NOT DISTINCT FROM o."{c}"' for c in figures)
    cols = ", ".join(f'"{c}"' for c in figures)
    return f"""
WITH f AS (
  SELECT url, fetched_at FROM stat_pages
  WHERE status = 200 AND html IS NOT NULL AND len(string_split(html, '<table')) >= 4
), k AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS k, count(*) OVER (PARTITION BY url) AS cnt
  FROM f
), two AS (SELECT url, fetched_at, k FROM k WHERE k <= 2 AND cnt >= 2),
keyed AS (
  SELECT r.url, two.k, r.row_no, trim(regexp_replace(r."Player", '[(][^)]*[)]', '', 'g')) AS p,
         regexp_extract(r."Player", '[(]([^)]*)[)]', 1) AS nat, {", ".join(f'r."{c}"' for c in figures)}
  FROM ({STATS_TABLE_ROWS_SQL}) r JOIN two ON r.url = two.url AND r.fetched_at = two.fetched_at
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url, k, p, nat ORDER BY row_no) AS rn FROM keyed) WHERE rn = 1
), n AS (SELECT url, p, nat, {cols} FROM firsts WHERE k = 1),
o AS (SELECT url, p, nat, {cols} FROM firsts WHERE k = 2),
j AS (
  SELECT coalesce(n.url, o.url) AS url, coalesce(n.p, o.p) AS "Player", coalesce(n.nat, o.nat) AS "Nationality",
         CASE WHEN o.url IS NULL THEN 'added' WHEN n.url IS NULL THEN 'removed'
              WHEN NOT ({same}) THEN 'changed' END AS change,
         o."Runs" AS old_runs, n."Runs" AS new_runs
  FROM n FULL OUTER JOIN o ON n.url = o.url AND n.p IS NOT DISTINCT FROM o.p AND n.nat IS NOT DISTINCT FROM o.nat
)
SELECT * FROM j WHERE change IS NOT NULL
"""


#: DuckDB statement of ``career_page_changes``.
CAREER_PAGE_CHANGES_SQL = _page_changes_sql()


_CSV_COLUMNS = ("Player", "Nationality", "Span", "Runs", "Mat", "Inns", "NO", "HS", "Ave", "100", "50", "0")

#: DuckDB statement of ``career_stats_csv_append`` after one run: the cleaned
#: columns as the CSV folder returns them, all text, with empty text read back
#: as null like any empty field.
CAREER_CSV_SQL = f"""
SELECT {", ".join(f'nullif(CAST("{c}" AS VARCHAR), {chr(39) * 2}) AS "{c}"' for c in _CSV_COLUMNS)}
FROM ({_CAREER_ROWS_SQL})
"""
