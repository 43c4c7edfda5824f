"""People, results and schema-profile jobs against plain-Python versions."""

import itertools
from collections import Counter, defaultdict

import brute
import pytest
from helpers import assert_same

from crease import jobs


@pytest.fixture(scope="module", params=["odd", "medium"])
def case(request):
    folder = request.getfixturevalue(request.param)
    files = brute.load(folder, "match_files")
    return folder, brute.current_docs(files), files


def registry_of(info):
    reg = info.get("registry") or {}
    if isinstance(reg.get("people"), dict):
        return reg["people"]
    return reg


def season_of(doc):
    return brute.header("", doc)["season"]


def test_match_players(spark, case):
    folder, docs, _ = case
    want = []
    for k, d in docs.items():
        info = d.get("info") or {}
        reg = registry_of(info)
        for team, names in (info.get("players") or {}).items():
            seen = {}
            for i, n in enumerate(names or []):
                if n is not None and n not in seen:
                    seen[n] = i + 1
            for n, slot in seen.items():
                want.append({"match_id": k, "team": team, "player": n, "slot": slot,
                             "person_id": reg.get(n) if isinstance(reg.get(n), str) else None,
                             "season": season_of(d)})
    assert_same(jobs.match_players(spark, folder), want, ["match_id", "team", "player", "slot", "person_id", "season"])


def test_player_registry(spark, case):
    folder, docs, _ = case
    pairs = Counter()
    for k, d in docs.items():
        for name, pid in registry_of(d.get("info") or {}).items():
            pairs[(name, pid)] += 1
    ids = defaultdict(set)
    for name, pid in pairs:
        ids[name].add(pid)
    want = [{"name": n, "person_id": p, "matches": c, "conflict": len(ids[n]) > 1} for (n, p), c in pairs.items()]
    assert_same(jobs.player_registry(spark, folder), want, ["name", "person_id", "matches", "conflict"])


def test_official_appearances_and_pairings(spark, case):
    folder, docs, _ = case
    acc = defaultdict(lambda: [set(), []])
    pairs = Counter()
    for k, d in docs.items():
        officials = (d.get("info") or {}).get("officials") or {}
        for role in ("umpires", "reserve_umpires", "tv_umpires", "match_referees"):
            for n in set(x for x in officials.get(role) or [] if x is not None):
                acc[(n, role)][0].add(k)
                if season_of(d) is not None:
                    acc[(n, role)][1].append(season_of(d))
        for a, b in itertools.combinations(brute.sorted_distinct(officials.get("umpires")), 2):
            pairs[(a, b)] += 1
    want = [{"official": n, "role": r, "matches": len(m), "first_season": min(s) if s else None,
             "last_season": max(s) if s else None} for (n, r), (m, s) in acc.items()]
    assert_same(jobs.official_appearances(spark, folder), want, ["official", "role", "matches", "first_season", "last_season"])
    want = [{"umpire_low": a, "umpire_high": b, "matches": c} for (a, b), c in pairs.items()]
    assert_same(jobs.umpire_pairings(spark, folder), want, ["umpire_low", "umpire_high", "matches"])


def test_team_win_streaks(spark, case):
    folder, docs, _ = case
    by_team = defaultdict(list)
    for k, d in docs.items():
        h = brute.header(k, d)
        if h["start_date"] is None:
            continue
        winner = ((d.get("info") or {}).get("outcome") or {}).get("winner")
        for t in brute.sorted_distinct((d.get("info") or {}).get("teams")):
            by_team[t].append((h["start_date"], k, winner == t))
    want = []
    for t, ms in by_team.items():
        ms.sort()
        best, run = None, []
        for m in ms + [(None, None, False)]:
            if m[2]:
                run.append(m)
                continue
            if run and (best is None or len(run) > len(best)):
                best = run
            run = []
        if best:
            want.append({"team": t, "longest": len(best), "from_match": best[0][1], "to_match": best[-1][1],
                         "from_date": best[0][0], "to_date": best[-1][0]})
    cols = ["team", "longest", "from_match", "to_match", "from_date", "to_date"]
    assert_same(jobs.team_win_streaks(spark, folder), want, cols)


def test_teammate_components(spark, case):
    folder, docs, _ = case
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d in docs.values():
        for names in ((d.get("info") or {}).get("players") or {}).values():
            names = [n for n in names or [] if n is not None]
            for n in names:
                parent.setdefault(n, n)
            for a, b in zip(names, names[1:]):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    want = [{"player": n, "component": min(g), "component_size": len(g)} for g in groups.values() for n in g]
    assert_same(jobs.teammate_components(spark, folder), want, ["player", "component", "component_size"])


def test_info_key_profile(spark, case):
    folder, _, files = case
    seen = defaultdict(lambda: [set(), set()])

    def jtype(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        if isinstance(v, str):
            return "string"
        return "array" if isinstance(v, list) else "object"

    def walk(obj, prefix, path):
        for k, v in obj.items():
            p = f"{prefix}.{k}"
            seen[p][0].add(path)
            seen[p][1].add(jtype(v))
            if isinstance(v, dict) and p not in ("info.players", "info.registry"):
                walk(v, p, path)

    for path, content in zip(files["path"], files["content"]):
        doc = brute.parse(content)
        if doc is not None and isinstance(doc.get("info"), dict):
            walk(doc["info"], "info", path)
    want = [{"path": p, "files": len(f), "types": tuple(sorted(t))} for p, (f, t) in seen.items()]
    assert_same(jobs.info_key_profile(spark, folder), want, ["path", "files", "types"])


def test_match_header_expanded(spark, case):
    folder, docs, _ = case
    want = set()
    for k, d in docs.items():
        info = d.get("info") or {}
        off = info.get("officials") or {}
        h = brute.header(k, d)

        def vals(x):
            return list(x) if x else [None]

        for combo in itertools.product(vals(info.get("dates")), vals(off.get("reserve_umpires")),
                                       vals(off.get("tv_umpires")), vals(off.get("match_referees")),
                                       vals(info.get("player_of_match"))):
            dd = brute.iso_date(combo[0])
            want.add((k, *combo, dd.year if dd else None, h["team_a"], h["umpire_1"], h["event_stage"]))
    df = jobs.match_header_expanded(spark, folder)
    got = Counter((r.match_id, r.date, r.reserve_umpire, r.tv_umpire, r.match_referee, r.player_of_match, r.season,
                   r.team_a, r.umpire_1, r.event_stage) for r in df.collect())
    assert got == Counter(want)


def test_venue_scoring_median_is_lower_median(spark, case):
    folder, docs, _ = case
    totals = {(r["match_id"], r["innings_no"]): r["runs"] for r in brute.team_innings_totals(docs)}
    groups = defaultdict(list)
    for k, d in docs.items():
        if (k, 1) in totals:
            info = d.get("info") or {}
            groups[(info.get("venue"), info.get("match_type"))].append(totals[(k, 1)])
    want = []
    for (v, t), xs in groups.items():
        xs.sort()
        want.append({"venue": v, "match_type": t, "innings": len(xs), "avg_runs": sum(xs) / len(xs),
                     "max_runs": xs[-1], "min_runs": xs[0], "median_runs": xs[(len(xs) + 1) // 2 - 1]})
    cols = ["venue", "match_type", "innings", "avg_runs", "max_runs", "min_runs", "median_runs"]
    assert_same(jobs.venue_scoring(spark, folder), want, cols)


def test_miscounted_overs(spark, case):
    folder, docs, _ = case
    want = []
    for k, d in docs.items():
        for i, inn in enumerate(d.get("innings") or []):
            for over, entry in (inn.get("miscounted_overs") or {}).items():
                legal = 0
                for o in inn.get("overs") or []:
                    if o.get("over") == int(over):
                        legal += sum(1 for x in o.get("deliveries") or [] if brute.legal(
                            {f"extras_{e}": (x.get("extras") or {}).get(e) for e in ("wides", "noballs")}))
                want.append({"match_id": k, "innings_no": i + 1, "over": int(over),
                             "declared_balls": entry.get("balls"), "legal_balls": legal})
    cols = ["match_id", "innings_no", "over", "declared_balls", "legal_balls"]
    assert_same(jobs.miscounted_overs_report(spark, folder), want, cols)


def test_player_team_spells(spark, case):
    folder, docs, _ = case
    apps = defaultdict(list)
    for k, d in docs.items():
        start = brute.header(k, d)["start_date"]
        if start is None:
            continue
        for team, names in ((d.get("info") or {}).get("players") or {}).items():
            for n in set(x for x in names or [] if x is not None):
                apps[n].append((start, k, team))
    want = []
    for player, rows in apps.items():
        rows.sort(key=lambda r: (r[0], r[1], r[2].encode()))
        spell = 0
        for i, (start, _k, team) in enumerate(rows):
            if i == 0 or team != rows[i - 1][2]:
                spell += 1
                want.append({"player": player, "spell_no": spell, "team": team, "matches": 0, "first_date": start})
            want[-1]["matches"] += 1
            want[-1]["last_date"] = start
    cols = ["player", "spell_no", "team", "matches", "first_date", "last_date"]
    assert_same(jobs.player_team_spells(spark, folder), want, cols)


def test_batter_rolling_form(spark, case):
    folder, docs, _ = case
    starts = {k: brute.header(k, d)["start_date"] for k, d in docs.items()}
    per = defaultdict(list)
    for r in brute.batter_innings(docs):
        if starts[r["match_id"]] is not None:
            per[r["batter"]].append((starts[r["match_id"]], r["match_id"], r["innings_no"], r["runs"], r["out"]))
    want = []
    for b, rows in per.items():
        rows.sort()
        for i, (start, m, inn, runs, _out) in enumerate(rows):
            window = rows[max(0, i - 4): i + 1]
            outs = sum(1 for w in window if w[4])
            total = sum(w[3] for w in window)
            want.append({"batter": b, "match_id": m, "innings_no": inn, "start_date": start, "innings_seq": i + 1,
                         "runs": runs, "last5_runs": total, "last5_innings": len(window),
                         "last5_average": total / outs if outs else None})
    cols = ["batter", "match_id", "innings_no", "start_date", "innings_seq", "runs", "last5_runs", "last5_innings",
            "last5_average"]
    assert_same(jobs.batter_rolling_form(spark, folder), want, cols)


def test_team_elo_ratings(spark, case):
    folder, docs, _ = case
    rows = []
    for k, d in docs.items():
        start = brute.header(k, d)["start_date"]
        teams = brute.sorted_distinct((d.get("info") or {}).get("teams"))
        if start is None or len(teams) != 2:
            continue
        rows.append((start, k, teams[0], teams[1], ((d.get("info") or {}).get("outcome") or {}).get("winner")))
    rows.sort()
    r, n, peak = {}, Counter(), {}
    for _start, _k, a, b, w in rows:
        ra, rb = r.get(a, 1500.0), r.get(b, 1500.0)
        ea = 1 / (1 + 10 ** ((rb - ra) / 400))
        sa, sb = (0.5, 0.5) if w is None else (float(w == a), float(w == b))
        r[a], r[b] = ra + 20 * (sa - ea), rb + 20 * (sb - (1 - ea))
        for t in (a, b):
            n[t] += 1
            peak[t] = max(peak.get(t, 1500.0), r[t])
    want = [{"team": t, "rating": r[t], "matches": n[t], "peak": peak[t]} for t in r]
    assert_same(jobs.team_elo_ratings(spark, folder), want, ["team", "rating", "matches", "peak"])


def test_player_name_linkage(spark, case):
    import unicodedata

    folder, docs, _ = case

    def norm(s):
        return " ".join(unicodedata.normalize("NFC", s).casefold().split())

    match_names = set()
    for d in docs.values():
        for names in ((d.get("info") or {}).get("players") or {}).values():
            match_names |= {n for n in names or [] if n is not None}
    by_norm = defaultdict(set)
    for n in match_names:
        by_norm[norm(n)].add(n)
    pages = {r.Player for r in jobs.career_batting_clean(spark, folder).collect() if r.Player is not None}
    want = [{"Player": p, "norm": norm(p), "match_names": tuple(sorted(by_norm.get(norm(p), set()))),
             "linked": bool(by_norm.get(norm(p)))} for p in pages]
    assert_same(jobs.player_name_linkage(spark, folder), want, ["Player", "norm", "match_names", "linked"])
