"""Plain-Python versions of the core jobs, written for clarity, not speed.

They read the same Parquet tables with pandas and are used only to check
the Spark jobs.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re

import pandas as pd


def table(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{base}/{name}.parquet")


def parse_date(text):
    text = (text or "").strip()
    for fmt, pattern in (("%d/%m/%Y", r"\d{2}/\d{2}/\d{4}"), ("%d/%m/%y", r"\d{2}/\d{2}/\d{2}")):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def number(text):
    try:
        v = float(text)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(v) or math.isinf(v) else v


def results(base: str) -> pd.DataFrame:
    files = table(base, "result_files")
    codes = dict(zip(table(base, "league_codes")["code"], table(base, "league_codes")["league"]))
    latest = files.sort_values("fetched_at").groupby("path").tail(1)
    rows = []
    for path, content in zip(latest["path"], latest["content"]):
        m = re.fullmatch(r"landing/results/([^/]+)/([^/]+)\.csv", path)
        league = codes.get(m.group(2))
        if league is None:
            continue
        season = f"20{m.group(1)[:2]}-20{m.group(1)[2:]}"
        text = bytes(content).decode("latin-1")
        lines = re.split(r"\r?\n", re.sub(r"\r?\n\Z", "", text))
        reader = list(csv.reader(io.StringIO("\n".join(lines))))
        header = [h.strip() for h in reader[0]]
        for fields in reader[1:]:
            if all(f == "" for f in fields):
                continue
            rec = dict(zip(header, fields))
            d = parse_date(rec.get("Date"))
            if d is None:
                continue
            rows.append({"league": league, "season": season, "date": d,
                         "home_team": rec.get("HomeTeam") or None,
                         "away_team": rec.get("AwayTeam") or None,
                         "result": rec.get("FTR") or None,
                         "B365H": number(rec.get("B365H")), "B365D": number(rec.get("B365D")),
                         "B365A": number(rec.get("B365A"))})
    return pd.DataFrame(rows, columns=["league", "season", "date", "home_team", "away_team",
                                       "result", "B365H", "B365D", "B365A"])


def current_schedule(base: str) -> pd.DataFrame:
    s = table(base, "xg_schedule")
    return s.sort_values("scraped_at").groupby("game_id").tail(1)


def team_xg(base: str) -> pd.DataFrame:
    s = current_schedule(base)
    s = s[s["is_result"] & s["home_xg"].notna() & s["away_xg"].notna()]
    home = pd.DataFrame({"game_id": s["game_id"], "date": s["date"].dt.date, "team": s["home_team"],
                         "venue": "H", "xg_for": s["home_xg"], "xg_against": s["away_xg"]})
    away = pd.DataFrame({"game_id": s["game_id"], "date": s["date"].dt.date, "team": s["away_team"],
                         "venue": "A", "xg_for": s["away_xg"], "xg_against": s["home_xg"]})
    return pd.concat([home, away], ignore_index=True)


def team_form(txg: pd.DataFrame, window: int = 5) -> pd.DataFrame:
    """Mean xG difference of a team's last ``window`` rows dated before each of its rows."""
    out = txg.sort_values(["team", "date", "game_id"]).copy()
    earlier: dict[str, list[tuple]] = {}
    means = []
    for team, day, scored, conceded in zip(out["team"], out["date"], out["xg_for"], out["xg_against"]):
        before = earlier.setdefault(team, [])
        known = [diff for other, diff in before if other < day][-window:]
        means.append(sum(known) / len(known) if known else None)
        before.append((day, scored - conceded))
    out["form"] = pd.Series(means, index=out.index, dtype=float)
    return out


def rolling_features(base: str, windows=(5,)) -> pd.DataFrame:
    res = results(base)
    aliases = dict(zip(table(base, "team_aliases")["alias"], table(base, "team_aliases")["team"]))
    txg = team_xg(base)
    forms = {w: team_form(txg, w) for w in windows}
    out = []
    for rec in res.to_dict("records"):
        home, away = aliases.get(rec["home_team"]), aliases.get(rec["away_team"])
        if home is None or away is None:
            continue
        h_rows = forms[windows[0]][(forms[windows[0]]["team"] == home)
                                   & (forms[windows[0]]["date"] == rec["date"])]
        a_rows = forms[windows[0]][(forms[windows[0]]["team"] == away)
                                   & (forms[windows[0]]["date"] == rec["date"])]
        h_list = list(h_rows.index) or [None]
        a_list = list(a_rows.index) or [None]
        for hi in h_list:
            for ai in a_list:
                row = dict(rec, home_team=home, away_team=away,
                           match_id=f"{rec['date'].isoformat()}_{slug(home)}_{slug(away)}",
                           home_xg=None if hi is None else forms[windows[0]].at[hi, "xg_for"],
                           away_xg=None if ai is None else forms[windows[0]].at[ai, "xg_for"])
                for w in windows:
                    hf = None if hi is None else forms[w].at[hi, "form"]
                    af = None if ai is None else forms[w].at[ai, "form"]
                    ok = hf is not None and af is not None and not (pd.isna(hf) or pd.isna(af))
                    row[f"xg_diff_{w}"] = hf - af if ok else None
                out.append(row)
    return pd.DataFrame(out)


def slug(name: str) -> str:
    kept = ["_" if letter == " " else letter.lower() for letter in name if letter != "'"]
    return "".join(kept)


def fetch_inventory(base: str) -> pd.DataFrame:
    files = table(base, "result_files")
    codes = dict(zip(table(base, "league_codes")["code"], table(base, "league_codes")["league"]))
    rows = []
    for path, group in files.groupby("path"):
        newest = group.sort_values("fetched_at").iloc[-1]
        m = re.fullmatch(r"landing/results/([^/]+)/([^/]+)\.csv", path)
        text = bytes(newest["content"]).decode("latin-1")
        lines = re.split(r"\r?\n", re.sub(r"\r?\n\Z", "", text))
        reader = list(csv.reader(io.StringIO("\n".join(lines))))
        header = [h.strip() for h in reader[0]] if reader else []
        empty = data = bad = 0
        for fields in reader[1:]:
            if all(f == "" for f in fields):
                empty += 1
            elif parse_date(dict(zip(header, fields)).get("Date")) is None:
                bad += 1
            else:
                data += 1
        season = f"20{m.group(1)[:2]}-20{m.group(1)[2:]}" if m else None
        rows.append({"path": path, "league": codes.get(m.group(2)) if m else None,
                     "season": season, "fetches": len(group),
                     "latest_fetched_at": newest["fetched_at"], "lines": len(lines) - 1,
                     "empty_lines": empty, "data_lines": data, "bad_date_lines": bad})
    return pd.DataFrame(rows)
