"""Jobs that link the sources: market odds, alias suggestions, match ids and point-in-time form."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchframe.operators import naming
from matchframe.operators.checks import LeakageError
from matchframe.operators.point_in_time import known_form
from matchframe.plans import matches, players
from matchframe.plans.data import MatchData
from matchframe.sources.odds import market_odds
from tests import brute
from tests.helpers import assert_same_rows, rows_of, sf

SCRAPES = ("game_id long, date timestamp_ntz, home_team string, away_team string, home_xg double, "
           "away_xg double, is_result boolean, scraped_at timestamp")


def form_known_before(scrapes, team, day, window=5):
    """The team's form from the scrapes made before the day, game by game."""
    latest = {}
    for row in sorted(scrapes, key=lambda r: r["scraped_at"]):
        if row["scraped_at"] < dt.datetime.combine(day, dt.time()):
            latest[row["game_id"]] = row
    games = []
    for row in latest.values():
        sides = {row["home_team"]: 1, row["away_team"]: -1}
        if row["is_result"] and team in sides and row["date"].date() < day and not (
                pd.isna(row["home_xg"]) or pd.isna(row["away_xg"])):
            games.append((row["date"].date(), row["game_id"], sides[team] * (row["home_xg"] - row["away_xg"])))
    last = [value for _, _, value in sorted(games)[-window:]]
    return sum(last) / len(last) if last else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_known_feature_equals_a_search_per_match(spark, folder):
    base = sf(folder)
    rows = matches.point_in_time_features(spark, base).toPandas()
    assert_same_rows(rows, matches.build_rolling_features(spark, base), list(rows.columns[:-1]))
    scrapes = brute.table(base, "xg_schedule")
    scrapes = scrapes.assign(scraped_at=scrapes["scraped_at"].dt.tz_localize(None)).to_dict("records")
    by_team = defaultdict(list)
    for row in scrapes:
        by_team[row["home_team"]].append(row)
        by_team[row["away_team"]].append(row)
    rows = rows.sample(min(len(rows), 400), random_state=1)
    for row in rows.itertuples():
        home, away = (form_known_before(by_team[t], t, row.date) for t in (row.home_team, row.away_team))
        if home is None or away is None:
            assert pd.isna(row.xg_diff_5_known)
        else:
            assert row.xg_diff_5_known == pytest.approx(home - away, abs=1e-9)


def scrape(game, day, home, away, xg, scraped, played=True):
    return (game, dt.datetime(2023, 1, day, 15), home, away, *xg, played, dt.datetime(2023, 1, scraped, 12))


def test_later_scrapes_change_nothing_and_replaced_ones_end(spark):
    """Invented games of team A: revised, withdrawn, given to another team and scraped too late."""
    rows = [scrape(1, 1, "A", "B", (2.0, 1.0), 2), scrape(1, 1, "A", "B", (3.0, 1.0), 6),
            scrape(2, 3, "C", "A", (1.0, 0.5), 4), scrape(2, 3, "C", "A", (None, None), 8, played=False),
            scrape(3, 5, "A", "D", (4.0, 0.0), 6), scrape(3, 5, "E", "D", (4.0, 0.0), 10),
            scrape(4, 7, "A", "B", (9.0, 0.0), 20)]
    days = [dt.date(2023, 1, d) for d in (1, 2, 3, 5, 7, 9, 11, 20, 21)]
    probes = spark.createDataFrame([("A", d) for d in days] + [(None, days[0]), ("Z", days[0])], "team string, date date")
    found = {(r.team, r.date.day): (r.known_form, r.last_scrape and r.last_scrape.day)
             for r in known_form(spark.createDataFrame(rows, SCRAPES), probes).collect()}
    assert found == {("Z", 1): (None, None), ("A", 1): (None, None), ("A", 2): (None, None), ("A", 3): (1.0, 2),
                     ("A", 5): (0.25, 4), ("A", 7): (pytest.approx(5.5 / 3), 6), ("A", 9): (3.0, 6),
                     ("A", 11): (2.0, 6), ("A", 20): (2.0, 6), ("A", 21): (5.5, 20)}


def test_strict_mode_passes_and_reports_leaks(spark, monkeypatch):
    assert matches.point_in_time_features(spark, sf("sf0.001"), strict=True).count()
    late = lambda schedule, probes, window: known_form(schedule, probes, window).withColumn("last_scrape", F.col("date"))
    monkeypatch.setattr(matches, "known_form", late)
    with pytest.raises(LeakageError):
        matches.point_in_time_features(spark, sf("sf0.001"), strict=True)


def expected_suggestions(base, aliases):
    results = brute.results(base)
    schedule = brute.current_schedule(base)
    opponents = defaultdict(set)
    for row in schedule[schedule["is_result"]].itertuples():
        opponents[row.date.date(), "home", row.home_team].add(row.away_team)
        opponents[row.date.date(), "away", row.away_team].add(row.home_team)
    held, pointed = Counter(), defaultdict(Counter)
    for row in results.itertuples():
        for name in {row.home_team, row.away_team} - set(aliases) - {None}:
            held[name] += 1
        home, away = aliases.get(row.home_team), aliases.get(row.away_team)
        if home and not away and row.away_team:
            pointed[row.away_team].update(opponents[row.date, "home", home])
        if away and not home and row.home_team:
            pointed[row.home_team].update(opponents[row.date, "away", away])
    return [(name, team, n, held[name], team is not None and n == max(pointed[name].values()))
            for name in held for team, n in (pointed[name] or {None: 0}).items()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_equal_a_plain_count(spark, folder):
    base = sf(folder)
    found = matches.suggest_team_aliases(spark, base)
    table = brute.table(base, "team_aliases")
    expected = pd.DataFrame(expected_suggestions(base, dict(zip(table["alias"], table["team"]))), columns=found.columns)
    assert_same_rows(found, expected, found.columns)


def test_removed_aliases_come_back_as_best(spark):
    data = MatchData(spark, sf("sf0.01"))
    known = {r.alias: r.team for r in data.aliases.collect()}
    used = {n for r in data.results.select("home_team", "away_team").distinct().collect() for n in r}
    removed = sorted(set(known) & used)[::6]
    found = naming.suggest_aliases(data.results, data.aliases.where(~F.col("alias").isin(removed)), data.schedule)
    best = defaultdict(set)
    for row in found.where("best").collect():
        best[row.alias].add(row.team)
    right = [name for name in removed if best[name] == {known[name]}]
    assert len(right) >= 0.95 * len(removed)


def expected_odds(base):
    """Odds by the header's names, from the files as text."""
    files, codes = brute.table(base, "result_files"), brute.table(base, "league_codes")
    leagues = dict(zip(codes["code"], codes["league"]))
    rows = []
    for row in files.sort_values("fetched_at").groupby("path").tail(1).itertuples():
        season, code = row.path.removeprefix("landing/results/").removesuffix(".csv").split("/")
        lines = row.content.decode("latin-1").replace("\r\n", "\n").split("\n")
        header = [name.strip() for name in lines[0].split(",")]
        books = [name[:-1] for name in header if name[:-1] and {name[:-1] + end for end in "HDA"} <= {*header}
                 and name.endswith("H")]
        for line in lines[1:]:
            fields = dict(zip(header, line.split(",")))
            day = brute.parse_date(fields.get("Date"))
            if day is None or code not in leagues:
                continue
            for book in books:
                odds = [brute.number(fields.get(book + end)) for end in "HDA"]
                if any(x is not None for x in odds):
                    rows.append((leagues[code], f"20{season[:2]}-20{season[2:]}", day, fields["HomeTeam"] or None,
                                 fields["AwayTeam"] or None, fields["FTR"] or None, book, *odds))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_market_odds_equal_the_files(spark, folder):
    found = matches.ingest_market_odds(spark, sf(folder))
    assert_same_rows(found, pd.DataFrame(expected_odds(sf(folder)), columns=found.columns), found.columns)


def test_new_bookmaker_appears_and_bad_dates_are_held_back(spark, scratch):
    """An invented layout with two invented bookmakers, one of them incomplete."""
    text = ("Date,ZzA,HomeTeam,ZzH,AwayTeam,FTR,ZzD,QqH,QqD,H,D,A\r\n"
            "01/02/2023,3.5,X,2,Y,H,,1.5,4,7,7,7\r\n01/02/23,,X,,Y,D,x,,,,,\r\nnever,3,X,2,Y,H,3,,,,,\r\n")
    files = spark.createDataFrame([("landing/results/2223/E0.csv", dt.datetime(2023, 3, 1), text.encode())],
                                  "path string, fetched_at timestamp, content binary")
    codes = spark.createDataFrame([("Top", "E0")], "league string, code string")
    parsed = market_odds(files, codes)
    assert rows_of(parsed.results, parsed.results.columns) == [
        ("Top", "2022-2023", "2023-02-01", "X", "Y", "H", "Zz", 2.0, None, 3.5)]
    assert [r.line_no for r in parsed.quarantine.collect()] == [4]
    files.write.parquet(f"{scratch}/result_files.parquet")
    codes.write.parquet(f"{scratch}/league_codes.parquet")
    matches.write_market_odds(spark, scratch, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/odds").count() == 1
    assert spark.read.parquet(f"{scratch}/out/odds_quarantine").count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crosswalk_equals_a_plain_outer_join(spark, folder):
    base = sf(folder)
    sources = [defaultdict(set) for _ in range(3)]
    for row in matches.reconcile_matches(spark, base).toPandas().itertuples():
        sources[0][row.league, row.season, row.home_team, row.away_team].add((row.match_id, row.date))
    schedule = brute.current_schedule(base)
    for row in schedule[schedule["is_result"]].itertuples():
        sources[1][row.league, row.season, row.home_team, row.away_team].add((row.game_id, row.date.date()))
    for row in players.ingest_player_match(spark, base).toPandas().itertuples():
        home, away = (row.team, row.opponent) if row.venue == "Home" else (row.opponent, row.team)
        sources[2][row.league, row.season, home, away].add((row.match_ref, row.date))
    expected = [(*key, *a, *b, *c) for key in set().union(*sources)
                for a, b, c in product(*(source.get(key) or {(None, None)} for source in sources))]
    found = matches.match_crosswalk(spark, base)
    assert_same_rows(found, pd.DataFrame(expected, columns=found.columns), found.columns)


def test_crosswalk_keeps_a_moved_match_in_one_row(spark):
    rows = matches.match_crosswalk(spark, sf("sf0.01"))
    moved = rows.where("results_date <> schedule_date and league <> 'INT-Continental Cup'")
    assert moved.count()
    keys = ["league", "season", "home_team", "away_team"]
    assert moved.join(rows.groupBy(*keys).count(), keys).where("count > 1").count() == 0


def test_lineup_form_ignores_the_match_itself(spark):
    """Other stats in a team's latest match leave its row unchanged."""
    apps = MatchData(spark, sf("sf0.001")).appearances
    ref, team = apps.orderBy(F.desc("date"), "match_ref", "team").select("match_ref", "team").first()
    own = (F.col("match_ref") == ref) & (F.col("team") == team)
    changed = apps.withColumns({"xg": F.when(own, 9.0).otherwise(F.col("xg")),
                                "minutes": F.when(own, 1).otherwise(F.col("minutes"))})
    before, after = (players.lineup_form(rows).where(own) for rows in (apps, changed))
    assert before.first().starters == 11
    assert_same_rows(before, after, before.columns)
