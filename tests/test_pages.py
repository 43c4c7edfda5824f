"""Statistics pages: table extraction, cleaning and the crawl manifest."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from crease.plans import careers
from crease.sources import pages
from crease.sources.pages import page_manifest, parse_table

HEAD = "".join(f"<th>{h}</th>" for h in ["Player", "Span", "Mat", "Inns", "NO", "Runs", "HS", "Ave", "100", "50", "0", ""])


def page(rows, tables_before=2, head=HEAD):
    pre = "".join("<table><tr><td>nav</td></tr></table>" for _ in range(tables_before))
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<html><body>{pre}<table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table></body></html>"


# Made-up career rows for the test.
ROWS = [
    ['<a href="/p/1">A Batter (AAA)</a>', "2001-2010", "10", "18", "2", "900", "248*", "56.25", "2", "5", "1", "&nbsp;"],
    ["B Batter (XI/BBB)", "2001-2010", "5", "9", "0", "300", "99", "33.33", "0", "2", "0", ""],
    ["C Batter", "2001-2010", "1", "1", "1", "0", "-", "-", "0", "0", "0", ""],
    ["D Batter (jr) (DDD)", "2001-2010", "1", "1", "0", "0", "0*", "0.00", "0", "0", "1", ""],
    ["O&#39;Brien &amp; Co", "2001"],
]


def pages_frame(spark, items):
    return spark.createDataFrame(items, "url string, fetched_at timestamp_ntz, status int, html string")


def test_parse_table_reads_the_third_table():
    found, headers, rows = parse_table(page(ROWS))
    assert found and headers[-1] == "Unnamed: 11"
    assert rows[0]["Player"] == "A Batter (AAA)" and rows[0]["HS"] == "248*"
    assert rows[4] == {"Player": "O'Brien & Co", "Span": "2001"}
    assert parse_table(page(ROWS, tables_before=1)) == (False, [], [])
    assert parse_table(None) == (False, [], [])


def test_clean_career_rows(spark):
    url = "https://stats.example.org/x?class=1;page=1"
    df = careers.career_batting_clean(pages_frame(spark, [(url, dt.datetime(2024, 1, 1), 200, page(ROWS))]))
    got = {r.row_no: (r.Player, r.Nationality, r.HS) for r in df.collect()}
    assert got[1] == ("A Batter", "AAA", 248)
    assert got[2] == ("B Batter", "XI/BBB", 99)
    assert got[3] == ("C Batter", "", None)
    assert got[4] == ("D Batter", "jr", 0)
    assert df.filter("row_no = 5").first()["Mat"] is None


def test_latest_successful_fetch_wins(spark):
    url = "https://stats.example.org/x?class=2;page=1"
    newer = [["A Batter (AAA)", "2001", "11", "19", "2", "950", "248*", "55.88", "2", "5", "1", ""]]
    items = [
        (url, dt.datetime(2024, 1, 1), 200, page(ROWS)),
        (url, dt.datetime(2024, 2, 1), 200, page(newer)),
        (url, dt.datetime(2024, 3, 1), 503, None),
    ]
    pages = pages_frame(spark, items)
    clean = careers.career_batting_clean(pages)
    assert [r.Runs for r in clean.collect()] == ["950"]
    changes = {(r.Player, r.change, r.old_runs, r.new_runs) for r in careers.career_page_changes(pages).collect()}
    assert ("A Batter", "changed", "900", "950") in changes
    assert ("B Batter", "removed", "300", None) in changes
    health = {(r["class"], r.status): r.latest_unusable for r in careers.stats_fetch_health(pages).collect()}
    assert health[(2, 503)] == 1 and health[(2, 200)] == 0


def test_consistency_rules(spark):
    url = "https://stats.example.org/x?class=1;page=1"
    rows = [["Bad One (AAA)", "2001", "2", "9", "10", "50", "99", "1.00", "1", "0", "0", ""]]
    clean = careers.career_batting_clean(pages_frame(spark, [(url, dt.datetime(2024, 1, 1), 200, page(rows))]))
    rules = {r.rule for r in careers.career_consistency_check(clean).collect()}
    assert rules == {"inns_gt_2mat", "no_gt_inns", "hs_gt_runs", "hundreds_without_hs"}


def test_manifest_grid(spark):
    m = page_manifest(spark, ["batting", "bowling"], 3, 16)
    assert m.count() == 96
    first = m.filter((F.col("kind") == "batting") & (F.col("class") == 1) & (F.col("page") == 1)).first()
    assert first.url == (
        "https://stats.example.org/engine/stats/index.html?class=1;size=200;page=1;template=results;type=batting"
    )


def test_rows_of_few_pages_are_held_at_a_time():
    long = page(ROWS) + " " * (pages._HELD_CHARS // 4)
    html = [long] * 10 + [None, "", long]
    batch = pd.DataFrame({"url": [str(k) for k in range(13)], "fetched_at": dt.datetime(2024, 1, 1), "status": 200, "html": html})
    found = list(pages._extract(2)(iter([batch])))
    assert max(map(len, found)) <= 6 and [x for part in found for x in part["url"]] == list(batch["url"])
    assert [len(x) for part in found for x in part["rows"]] == [5] * 10 + [0, 0, 5]


def test_python_gets_little_page_text_at_a_time(spark, monkeypatch):
    most = 12 << 20

    def checked(batch):
        size = batch["html"].str.len().sum()
        if size > most:
            raise ValueError(f"a batch holds {size} characters")
        yield batch

    monkeypatch.setattr(pages, "_few_pages", checked)
    long = F.concat(F.lit(page(ROWS)), F.repeat(F.lit(" "), 100_000))
    fetches = spark.range(300, numPartitions=1).select(
        F.col("id").cast("string").alias("url"), F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("status"), F.when(F.col("id") % 100 > 0, long).alias("html"),
    )
    found = pages.page_tables(fetches).select("url", "status", F.size("rows").alias("n")).collect()
    assert sorted((int(r.url), r.status, r.n) for r in found) == [(k, 200, 5 if k % 100 else 0) for k in range(300)]
