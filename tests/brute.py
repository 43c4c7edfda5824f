"""Plain-Python versions of the match-document rules, used as test oracles.

They read the same input tables with pandas and walk each JSON document
with the standard ``json`` module, one match at a time, so they share no
code with the Spark plans they check.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pandas as pd

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}$")
EXTRA_KINDS = ("byes", "legbyes", "noballs", "penalty", "wides")
CREDITED = {"bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket"}


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def key_of(path: str) -> str:
    return path.rsplit("/", 1)[-1].split(".", 1)[0]


def parse(text: str):
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def current_docs(files: pd.DataFrame) -> dict[str, dict]:
    best: dict[str, tuple] = {}
    for path, content, modified in zip(files["path"], files["content"], files["modified"]):
        doc = parse(content)
        if doc is None:
            continue
        k = key_of(path)
        cand = (pd.Timestamp(modified), path, doc)
        if k not in best or (cand[0], cand[1]) > (best[k][0], best[k][1]):
            best[k] = cand
    return {k: v[2] for k, v in best.items()}


def iso_date(s):
    if not isinstance(s, str) or not ISO.match(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def sorted_distinct(values) -> list:
    return sorted({v for v in (values or []) if v is not None}, key=lambda s: s.encode("utf-8"))


def header(match_id: str, doc: dict) -> dict:
    info = doc.get("info") or {}
    dates = [iso_date(d) for d in (info.get("dates") or [])]
    dates = [d for d in dates if d is not None]
    start = min(dates) if dates else None
    teams = sorted_distinct(info.get("teams"))
    officials = info.get("officials") or {}
    umps = sorted_distinct(officials.get("umpires"))
    event = info.get("event") or {}
    return {
        "match_id": match_id,
        "season": start.year if start else None,
        "start_date": start,
        "team_a": teams[0] if len(teams) > 0 else None,
        "team_b": teams[1] if len(teams) > 1 else None,
        "umpire_1": umps[0] if len(umps) > 0 else None,
        "umpire_2": umps[1] if len(umps) > 1 else None,
        "event_stage": event.get("stage") if event.get("stage") is not None else "League",
        "match_type": info.get("match_type"),
        "gender": info.get("gender"),
        "team_type": info.get("team_type"),
        "venue": info.get("venue"),
        "city": info.get("city"),
        "balls_per_over": info.get("balls_per_over"),
        "dates": tuple(sorted_distinct(info.get("dates"))),
        "reserve_umpires": tuple(sorted_distinct(officials.get("reserve_umpires"))),
    }


def deliveries(match_id: str, doc: dict) -> list[dict]:
    out = []
    for i, inn in enumerate(doc.get("innings") or []):
        for over in inn.get("overs") or []:
            for j, d in enumerate(over.get("deliveries") or []):
                ex = d.get("extras") or {}
                wk = d.get("wickets") or []
                row = {
                    "match_id": match_id,
                    "innings_no": i + 1,
                    "team": inn.get("team"),
                    "super_over": bool(inn.get("super_over") or False),
                    "over": over.get("over"),
                    "ball_no": j + 1,
                    "batter": d.get("batter"),
                    "bowler": d.get("bowler"),
                    "non_striker": d.get("non_striker"),
                    "runs": d.get("runs"),
                }
                for k in EXTRA_KINDS:
                    row[f"extras_{k}"] = ex.get(k)
                row["wicket_count"] = len(wk)
                row["wicket_kinds"] = tuple(w.get("kind") for w in wk)
                row["_wickets"] = wk
                out.append(row)
    if not out:
        out.append({"match_id": match_id, "_placeholder": True})
    return out


def all_deliveries(docs: dict[str, dict]) -> list[dict]:
    return [r for k, d in docs.items() for r in deliveries(k, d)]


def nz(v):
    return 0 if v is None else v


def total(row) -> int:
    return nz(row.get("runs")) + sum(nz(row.get(f"extras_{k}")) for k in EXTRA_KINDS)


def legal(row) -> bool:
    return nz(row.get("extras_wides")) == 0 and nz(row.get("extras_noballs")) == 0


def batter_innings(docs: dict[str, dict]) -> list[dict]:
    acc: dict[tuple, dict] = {}
    for k, doc in docs.items():
        for r in deliveries(k, doc):
            if r.get("_placeholder") or r["super_over"]:
                continue
            key = (k, r["innings_no"])

            def get(name):
                return acc.setdefault(
                    key + (name,),
                    {"team": r["team"], "runs": 0, "balls": 0, "fours": 0, "sixes": 0, "outs": []},
                )

            if r["batter"] is not None:
                b = get(r["batter"])
                runs = nz(r["runs"])
                b["runs"] += runs
                if nz(r["extras_wides"]) == 0:
                    b["balls"] += 1
                b["fours"] += runs == 4
                b["sixes"] += runs == 6
            if r["non_striker"] is not None:
                get(r["non_striker"])
            for n, w in enumerate(r["_wickets"]):
                if w.get("player_out") is None:
                    continue
                b = get(w["player_out"])
                if w.get("kind") != "retired hurt":
                    b["outs"].append((r["over"], r["ball_no"], n + 1, w.get("kind")))
    rows = []
    for (m, i, name), v in acc.items():
        outs = sorted(v["outs"])
        rows.append(
            {
                "match_id": m, "innings_no": i, "team": v["team"], "batter": name, "runs": v["runs"],
                "balls": v["balls"], "fours": v["fours"], "sixes": v["sixes"], "out": bool(outs),
                "how_out": outs[0][3] if outs else None,
            }
        )
    return rows


def team_innings_totals(docs: dict[str, dict]) -> list[dict]:
    acc: dict[tuple, dict] = {}
    for k, doc in docs.items():
        for r in deliveries(k, doc):
            if r.get("_placeholder"):
                continue
            a = acc.setdefault(
                (k, r["innings_no"]),
                {"team": r["team"], "super_over": r["super_over"], "runs": 0, "extras": 0, "wickets": 0, "legal": 0},
            )
            a["runs"] += total(r)
            a["extras"] += total(r) - nz(r["runs"])
            a["wickets"] += sum(1 for kind in r["wicket_kinds"] if kind != "retired hurt")
            a["legal"] += legal(r)
    out = []
    for (m, i), a in acc.items():
        out.append(
            {
                "match_id": m, "innings_no": i, "team": a["team"], "super_over": a["super_over"], "runs": a["runs"],
                "extras": a["extras"], "wickets": a["wickets"], "legal_balls": a["legal"],
                "overs": f"{a['legal'] // 6}.{a['legal'] % 6}",
                "run_rate": 6 * a["runs"] / a["legal"] if a["legal"] else None,
            }
        )
    return out


def bowler_match_figures(docs: dict[str, dict]) -> list[dict]:
    per_over: dict[tuple, list] = defaultdict(list)
    for k, doc in docs.items():
        for r in deliveries(k, doc):
            if r.get("_placeholder"):
                continue
            per_over[(k, r["innings_no"], r["over"])].append(r)
    acc: dict[tuple, dict] = {}
    for (m, i, _o), balls in per_over.items():
        bowlers = {b["bowler"] for b in balls}
        for b in balls:
            a = acc.setdefault(
                (m, i, b["bowler"]),
                {"legal": 0, "runs": 0, "wickets": 0, "wides": 0, "noballs": 0, "maidens": 0},
            )
            a["legal"] += legal(b)
            a["runs"] += nz(b["runs"]) + nz(b["extras_wides"]) + nz(b["extras_noballs"])
            a["wickets"] += sum(1 for kind in b["wicket_kinds"] if kind in CREDITED)
            a["wides"] += nz(b["extras_wides"])
            a["noballs"] += nz(b["extras_noballs"])
        if len(bowlers) == 1:
            legal_n = sum(legal(b) for b in balls)
            conceded = sum(nz(b["runs"]) + nz(b["extras_wides"]) + nz(b["extras_noballs"]) for b in balls)
            if legal_n >= 6 and conceded == 0:
                acc[(m, i, balls[0]["bowler"])]["maidens"] += 1
    return [
        {
            "match_id": m, "innings_no": i, "bowler": bw, "legal_balls": a["legal"],
            "overs": f"{a['legal'] // 6}.{a['legal'] % 6}", "maidens": a["maidens"], "runs_conceded": a["runs"],
            "wickets": a["wickets"], "wides": a["wides"], "noballs": a["noballs"],
        }
        for (m, i, bw), a in acc.items()
    ]


def partnerships(docs: dict[str, dict]) -> list[dict]:
    acc: dict[tuple, dict] = {}
    for k, doc in docs.items():
        balls = [r for r in deliveries(k, doc) if not r.get("_placeholder")]
        by_innings: dict[int, list] = defaultdict(list)
        for r in balls:
            by_innings[r["innings_no"]].append(r)
        for i, rows in by_innings.items():
            rows.sort(key=lambda r: (r["over"], r["ball_no"]))
            fallen = 0
            for r in rows:
                w = fallen + 1
                a = acc.get((k, i, w))
                if a is None:
                    pair = sorted({n for n in (r["batter"], r["non_striker"]) if n is not None})
                    a = acc[(k, i, w)] = {"pair": pair, "runs": 0, "balls": 0, "last": None}
                a["runs"] += total(r)
                a["balls"] += nz(r["extras_wides"]) == 0
                a["last"] = r["wicket_count"] > 0
                fallen += r["wicket_count"]
    return [
        {
            "match_id": m, "innings_no": i, "wicket_no": w,
            "batter_1": a["pair"][0] if a["pair"] else None,
            "batter_2": a["pair"][1] if len(a["pair"]) > 1 else None,
            "runs": a["runs"], "balls": a["balls"], "ended_by_wicket": a["last"],
        }
        for (m, i, w), a in acc.items()
    ]


def fall_of_wickets(docs: dict[str, dict]) -> list[dict]:
    out = []
    for k, doc in docs.items():
        balls = [r for r in deliveries(k, doc) if not r.get("_placeholder")]
        by_innings: dict[int, list] = defaultdict(list)
        for r in balls:
            by_innings[r["innings_no"]].append(r)
        for i, rows in by_innings.items():
            rows.sort(key=lambda r: (r["over"], r["ball_no"]))
            score, n, legal_in_over, cur_over = 0, 0, 0, None
            for r in rows:
                if r["over"] != cur_over:
                    cur_over, legal_in_over = r["over"], 0
                score += total(r)
                legal_in_over += legal(r)
                for w in r["_wickets"]:
                    if w.get("kind") is None:
                        continue
                    n += 1
                    out.append(
                        {
                            "match_id": k, "innings_no": i, "wicket_no": n, "score": score,
                            "over_ball": f"{r['over']}.{legal_in_over}", "player_out": w.get("player_out"),
                            "kind": w.get("kind"),
                        }
                    )
    return out


def flatten_count(v, keep=("players", "registry", "miscounted_overs"), name=None) -> int:
    if name in keep:
        return 1
    if isinstance(v, dict):
        p = 1
        for k, x in v.items():
            p *= flatten_count(x, keep, k)
        return p
    if isinstance(v, list):
        return max(1, sum(flatten_count(x, keep) for x in v))
    return 1


def ball_lines_typed(lines: pd.DataFrame) -> list[tuple]:
    cols = [c for c in lines.columns if c != "file_name"]
    seen = set()
    out = []
    for rec in lines[cols].itertuples(index=False):
        r = dict(zip(cols, rec))
        r = {k: (None if v is None or (isinstance(v, float) and pd.isna(v)) else v) for k, v in r.items()}
        if all(r[c] == c for c in cols):
            continue
        if not (r["match_id"] and re.fullmatch(r"\d+", r["match_id"])):
            continue
        if not (r["innings"] and re.fullmatch(r"\d+", r["innings"])):
            continue
        if not (r["ball"] and re.fullmatch(r"\d+\.\d+", r["ball"])):
            continue
        if r["runs_off_bat"] is None or not re.fullmatch(r"[+-]?\d+", r["runs_off_bat"].strip()):
            continue
        if r["extras"] is None or not re.fullmatch(r"[+-]?\d+", r["extras"].strip()):
            continue
        t = tuple(r[c] for c in cols)
        if t in seen:
            continue
        seen.add(t)
        over, delivery = r["ball"].split(".")
        out.append((r["match_id"].strip(), int(r["innings"]), int(over), int(delivery), int(r["runs_off_bat"].strip())))
    return out
