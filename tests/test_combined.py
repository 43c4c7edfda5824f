"""Results that join sources or files of a match, against plain Python over the same tables."""

import re
import unicodedata
from collections import Counter, defaultdict

import brute
import numpy as np
import pytest
from helpers import assert_same, norm

from crease import jobs

BALL_FIELDS = ("team", "batter", "bowler", "non_striker", "runs", *(f"extras_{k}" for k in brute.EXTRA_KINDS), "wicket_kinds")


@pytest.fixture(scope="module", params=["odd", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def docs(folder):
    return brute.current_docs(brute.load(folder, "match_files"))


def played(docs):
    return [r for k, d in docs.items() for r in brute.deliveries(k, d) if r.get("innings_no") is not None]


def test_all_match_balls(spark, folder, docs):
    by_key = defaultdict(list)
    for r in played(docs):
        by_key[r["match_id"]].append(r)
    headers, want, held = {k: brute.header(k, d) for k, d in docs.items()}, Counter(), set()
    for key, balls in by_key.items():
        copy = re.fullmatch(r"(\d+) copy", key)
        if copy and copy[1] in by_key:
            continue
        held.add(copy[1] if copy else key)
        for r in balls:
            want["json", copy[1] if copy else key, r["innings_no"], r["over"], r["ball_no"], r["team"], r["batter"], r["runs"]] += 1
    spelt = defaultdict(list)
    for h in headers.values():
        for team in (h["team_a"], h["team_b"]):
            if team is not None:
                spelt[team.lower()].append(team)
    for r in jobs.ball_csv_typed(spark, folder).collect():
        if r["match_id"] not in held:
            team = min(spelt.get((r["batting_team"] or "").lower(), [r["batting_team"]]), key=lambda x: x or "")
            want["csv", r["match_id"], r["innings"], r["over"], r["delivery"], team, r["striker"], r["runs_off_bat"]] += 1
    balls = jobs.all_match_balls(spark, folder)
    got = Counter(tuple(r) for r in balls.select("source", "match_id", "innings_no", "over", "ball_no", "team", "batter", "runs").collect())
    assert got == want
    assert balls.groupBy("match_id").agg({"source": "min"}).count() == balls.select("match_id", "source").distinct().count()


def test_league_standings(spark, folder, docs):
    totals, table = defaultdict(list), defaultdict(lambda: Counter())
    for r in brute.team_innings_totals(docs):
        totals[r["match_id"]].append(r)
    for key, doc in docs.items():
        info, head = doc.get("info") or {}, brute.header(key, doc)
        teams, name = brute.sorted_distinct(info.get("teams")), (info.get("event") or {}).get("name")
        if info.get("match_type") not in ("T20", "ODI") or head["event_stage"] != "League" or name is None or len(teams) != 2:
            continue
        outcome, season = info.get("outcome") or {}, info.get("season")
        for team in teams:
            row = table[name, None if season is None else str(season), info["match_type"], team]
            winner = outcome.get("winner")
            result = ("won" if winner == team else "lost") if winner else "tied" if outcome.get("result") == "tie" else "no_result"
            row[result] += 1
            if result == "no_result":
                continue
            for r in totals[key]:
                if not r["super_over"] and r["team"] in teams:
                    side = "for" if r["team"] == team else "against"
                    all_out = r["wickets"] == 10 and info.get("overs") is not None
                    row[f"runs {side}"] += r["runs"]
                    row[f"balls {side}"] += 6 * info["overs"] if all_out else r["legal_balls"]
    rows = []
    for (name, season, kind, team), c in table.items():
        rate = 6 * c["runs for"] / c["balls for"] - 6 * c["runs against"] / c["balls against"] if c["balls for"] and c["balls against"] else None
        rows.append({
            "competition": name, "season": season, "match_type": kind, "team": team, "net_run_rate": rate,
            "played": c["won"] + c["lost"] + c["tied"] + c["no_result"], "points": 2 * c["won"] + c["tied"] + c["no_result"],
            **{x: c[x] for x in ("won", "lost", "tied", "no_result")},
        })
    place = lambda r: (-r["points"], r["net_run_rate"] is None, -(r["net_run_rate"] or 0))
    for r in rows:
        same = [x for x in rows if all(x[c] == r[c] for c in ("competition", "season", "match_type"))]
        r["rank"] = 1 + sum(place(x) < place(r) for x in same)
    assert_same(jobs.league_standings(spark, folder), rows, list(rows[0]))


def test_player_profiles(spark, folder, docs):
    form = lambda s: " ".join(unicodedata.normalize("NFC", s).casefold().split())
    kinds, found = {k: brute.header(k, d)["match_type"] for k, d in docs.items()}, defaultdict(lambda: defaultdict(set))
    for key, doc in docs.items():
        for names in ((doc.get("info") or {}).get("players") or {}).values():
            for name in names or []:
                found[name, kinds[key]]["matches"].add(key)
    fielding = defaultdict(Counter)
    for key, doc in docs.items():
        for i, innings in enumerate(doc.get("innings") or []):
            for over in [] if innings.get("super_over") else innings.get("overs") or []:
                for ball in over.get("deliveries") or []:
                    for w in ball.get("wickets") or []:
                        names = {f.get("name") for f in w.get("fielders") or []} if w.get("kind") != "caught and bowled" else {ball.get("bowler")}
                        what = {"caught": "catches", "caught and bowled": "catches", "stumped": "stumpings", "run out": "run_outs"}.get(w.get("kind"))
                        for name in names if what else ():
                            fielding[name, kinds[key]][what] += 1
    bat = {(r["batter"], r["match_type"]): r for r in jobs.batter_career(spark, folder).collect()}
    bowl = {(r["bowler"], r["match_type"]): r for r in jobs.bowler_career(spark, folder).collect()}
    published = defaultdict(list)
    for r in jobs.career_latest_per_player(spark, folder).collect():
        if r["Player"] is not None:
            published[form(r["Player"]), r["class"]].append(r["Runs"])
    rows = []
    for name, kind in {*found, *fielding, *bat, *bowl}:
        if name is None:
            continue
        lines = published.get((form(name), {"Test": 1, "ODI": 2, "T20": 3}.get(kind)), [])
        a, b = bat.get((name, kind)), bowl.get((name, kind))
        rows.append({
            "player": name, "match_type": kind, "matches": len(found[name, kind]["matches"]), "runs": a and a["runs"],
            "batting_average": a and a["average"], "wickets": b and b["wickets"], "economy": b and b["economy"],
            **{x: fielding[name, kind][x] for x in ("catches", "stumpings", "run_outs")},
            "published_lines": len(lines), "published_runs": max((x for x in lines if x is not None), default=None),
        })
    assert_same(jobs.player_profiles(spark, folder), rows, list(rows[0]))


def as_text(value):
    if isinstance(value, (list, tuple)):
        return ", ".join(x for x in value if x is not None) or None
    return None if value is None else str(value)


def test_match_corrections(spark, folder):
    files = brute.load(folder, "match_files").sort_values(["modified", "path"])
    versions = defaultdict(list)
    for path, content in zip(files["path"], files["content"]):
        if (doc := brute.parse(content)) is not None:
            versions[brute.key_of(path)].append((path, doc))
    want = set()
    for key, found in versions.items():
        for k, ((_, old), (path, new)) in enumerate(zip(found, found[1:]), 2):
            a, b = brute.header(key, old), brute.header(key, new)
            want |= {(key, k, path, None, None, None, c, as_text(a[c]), as_text(b[c])) for c in a if c != "match_id" and as_text(a[c]) != as_text(b[c])}
            a, b = ({(r["innings_no"], r["over"], r["ball_no"]): r for r in brute.deliveries(key, d) if r.get("innings_no") is not None} for d in (old, new))
            for at in {*a, *b}:
                values = [(c, as_text(a.get(at, {}).get(c)), as_text(b.get(at, {}).get(c))) for c in BALL_FIELDS]
                want |= {(key, k, path, *at, *x) for x in values if x[1] != x[2]}
    got = jobs.match_corrections(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_match_release_gate(spark, folder, docs):
    reasons, balls = {k: set() for k in docs}, Counter(r["match_id"] for r in played(docs))
    for key, doc in docs.items():
        if brute.header(key, doc)["start_date"] is None:
            reasons[key].add("no_date")
    for r in jobs.match_result_check(spark, folder).collect():
        if r["stated_winner"] is not None and not r["agrees"]:
            reasons[r["match_id"]].add("result")
    lines = brute.load(folder, "ball_rows")
    whole = lambda c: lines[c].fillna("").str.strip().str.fullmatch(r"[+-]?\d+")
    good = lines["match_id"].str.fullmatch(r"\d+") & lines["innings"].fillna("").str.fullmatch(r"\d+") & lines["ball"].fillna("").str.fullmatch(r"\d+\.\d+")
    bad = set(lines["match_id"][~(good & whole("runs_off_bat") & whole("extras"))])
    texts = defaultdict(set)
    for path, content in zip(*(brute.load(folder, "match_files")[c] for c in ("path", "content"))):
        texts[brute.key_of(path)].add(content)
    for r in jobs.source_reconciliation(spark, folder).collect():
        if r["status"] == "differ" and r["match_id"] not in bad and len(texts[r["match_id"]]) == 1:
            reasons[r["match_id"]].add("sources")
    for r in played(docs):
        listed = {n for names in ((docs[r["match_id"]].get("info") or {}).get("players") or {}).values() for n in names or []}
        if {r["batter"], r["non_striker"], r["bowler"]} - {None} - listed:
            reasons[r["match_id"]].add("unknown_player")
    want = {k: (not x, sorted(x), balls[k]) for k, x in reasons.items()}
    got = jobs.match_release_gate(spark, folder).collect()
    assert {r["match_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_ratings_are_the_exact_minimum(spark, folder, docs):
    balls = defaultdict(list)
    kinds = {k: brute.header(k, d)["match_type"] for k, d in docs.items()}
    for r in played(docs):
        if not r["super_over"] and (r["extras_wides"] or 0) <= 0 and None not in (r["batter"], r["bowler"], r["runs"]):
            balls[kinds[r["match_id"]]].append((("batter", r["batter"]), ("bowler", r["bowler"]), r["runs"]))
    want = {}
    for kind, rows in balls.items():
        names = sorted({x for r in rows for x in r[:2]})
        place = {x: k + 1 for k, x in enumerate(names)}
        n, y, counts = np.zeros((len(names) + 1,) * 2), np.zeros(len(names) + 1), Counter(x for r in rows for x in r[:2])
        for a, b, runs in rows:
            at = [0, place[a], place[b]]
            n[np.ix_(at, at)] += 1
            y[at] += runs
        n[range(1, len(n)), range(1, len(n))] += 100
        effect = np.linalg.solve(n, y)
        want |= {(kind, *x): (counts[x], 100 * (effect[0] + effect[place[x]])) for x in names}
    got = {tuple(r)[:3]: (r["balls"], r["rating"]) for r in jobs.opposition_adjusted_ratings(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == n and abs(got[k][1] - rating) <= 1e-4 * abs(rating) for k, (n, rating) in want.items())


def test_stacked_table_rows_have_every_column(spark, folder):
    from crease.sources.pages import parse_table

    want = Counter()
    for r in spark.read.parquet(f"{folder}/stat_pages.parquet").collect():
        for k, cells in enumerate(parse_table(r["html"])[2], 1):
            want[r["url"], norm(r["fetched_at"]), k, cells.get("Player"), cells.get("BF"), cells.get("0")] += 1
    rows = jobs.stats_table_rows(spark, folder).select("url", "fetched_at", "row_no", "Player", "BF", "0").collect()
    assert Counter(tuple(norm(v) for v in r) for r in rows) == want


def test_teams_lie_in_even_parts(spark, folder):
    lines = brute.load(folder, "ball_rows")["batting_team"]
    mean, teams = len(lines) / 20, Counter(None if x is None or x != x else x for x in lines)
    rows = jobs.team_balanced_layout(spark, folder).collect()
    parts, spread, found = Counter(), Counter(), Counter()
    for r in rows:
        parts[r["part"]] += r["lines"]
        spread[r["batting_team"]] += 1
        found[r["batting_team"]] += r["lines"]
    assert found == teams and {*parts} <= {*range(20)} and max(parts.values()) <= -(-2 * mean // 1)
    assert all(spread[t] <= max(1, -(-n // mean)) for t, n in teams.items())
