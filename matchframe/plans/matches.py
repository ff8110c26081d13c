"""Jobs over results files and reconciled matches.

Each public job takes ``(spark, base)`` where ``base`` is a folder of landed
Parquet tables, and returns a DataFrame.  Jobs that persist their output
have a ``write_*`` companion taking the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.columns import overround_probabilities, result_from_goals
from matchframe.operators.checks import LeakageError, fail_if_any
from matchframe.operators.features import feature_name
from matchframe.operators.form import entity_window
from matchframe.operators.metrics import known_result, score
from matchframe.operators.naming import suggest_aliases
from matchframe.operators.point_in_time import known_form
from matchframe.operators.quantiles import approx_quantiles, quantiles_of_counts, value_counts
from matchframe.operators.reconcile import MATCH_COLUMNS
from matchframe.plans.data import MatchData
from matchframe.sources import results as results_source
from matchframe.sources.odds import market_odds
from matchframe.sources.schedule import played
from matchframe.session import LEAGUE_SEASON, rebalanced

MATCH_VIEW = ("match_id", "date", "home_team", "away_team", "result", "xg_diff_5")


def ingest_results(spark: SparkSession, base: str) -> DataFrame:
    """Typed results rows from the newest fetch of each landed file."""
    return MatchData(spark, base).results


def results_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the newest fetches whose date is empty or unparseable."""
    return MatchData(spark, base).parsed_results.quarantine


def write_results(spark: SparkSession, base: str, out: str) -> None:
    """Write results partitioned by league and season, and the quarantine."""
    parsed = MatchData(spark, base).parsed_results
    (rebalanced(parsed.results, LEAGUE_SEASON).write.mode("overwrite").partitionBy(*LEAGUE_SEASON)
     .parquet(f"{out}/results"))
    parsed.quarantine.write.mode("overwrite").parquet(f"{out}/results_quarantine")


def ingest_market_odds(spark: SparkSession, base: str) -> DataFrame:
    """The odds of every bookmaker in the newest fetch of each landed file, one row each."""
    data = MatchData(spark, base)
    return market_odds(data.result_files, data.league_codes).results


def write_market_odds(spark: SparkSession, base: str, out: str) -> None:
    """Write odds partitioned by league and season, and the quarantined lines."""
    data = MatchData(spark, base)
    parsed = market_odds(data.result_files, data.league_codes)
    (rebalanced(parsed.results, LEAGUE_SEASON).write.mode("overwrite").partitionBy(*LEAGUE_SEASON)
     .parquet(f"{out}/odds"))
    parsed.quarantine.write.mode("overwrite").parquet(f"{out}/odds_quarantine")


def fetch_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: fetches, newest fetch time and its line counts."""
    data = MatchData(spark, base)
    return results_source.fetch_inventory(data.result_files, data.league_codes)


def reconcile_matches(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Results joined to team xG through canonical names, with match ids.

    In strict mode the unmapped-name, missing-xG and pairing reports must
    be empty or a ValueError is raised.
    """
    data = MatchData(spark, base)
    rec = data.reconciled
    if strict:
        rec.check()
    return rec.matches


def unmapped_team_names(spark: SparkSession, base: str) -> DataFrame:
    """Raw results-file team names that have no alias row, sorted."""
    return MatchData(spark, base).reconciled.unmapped


def suggest_team_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Likely canonical teams for every results-file name that has no alias row."""
    data = MatchData(spark, base)
    return suggest_aliases(data.results, data.aliases, data.schedule)


def unmatched_matches(spark: SparkSession, base: str) -> DataFrame:
    """Mapped results rows lacking the home or away team's xG on that date."""
    return MatchData(spark, base).reconciled.unmatched


def pairing_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Matches whose two sides took their xG from different games.

    The join by date and team can't notice that; the home side's xG against
    (``away_xg_check``) then differs from the away side's xG.
    """
    return MatchData(spark, base).reconciled.pairing


def write_matches(matches: DataFrame, out: str) -> None:
    """Write reconciled matches partitioned by league and season."""
    (rebalanced(matches, LEAGUE_SEASON).write.mode("overwrite").partitionBy(*LEAGUE_SEASON)
     .parquet(out))


def reconcile_reports(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The three reconciliation reports as DataFrames."""
    rec = MatchData(spark, base).reconciled
    return {"unmapped_names": rec.unmapped, "unmatched_matches": rec.unmatched,
            "pairing_mismatches": rec.pairing}


def build_rolling_features(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Every reconciled match with ``xg_diff_5``: home minus away form.

    Form is the mean xG difference of the team's five previous team_xg
    rows.  In strict mode leakage, repeated team dates and the
    reconciliation reports must all be empty.
    """
    feats = MatchData(spark, base).rolling((5,))
    if strict:
        feats.check()
    return feats.features


def point_in_time_features(spark: SparkSession, base: str, strict: bool = False, window: int = 5) -> DataFrame:
    """Rolling features beside ``xg_diff_5_known``, the feature as it could be computed before the match.

    Only scrapes made before the match day count, so revised xG and late games
    don't reach back. In strict mode any game or scrape of the match day or
    later behind a value raises LeakageError.
    """
    data = MatchData(spark, base)
    feats = data.features
    sides = feats.select("date", F.explode(F.array("home_team", "away_team")).alias("team"))
    known = known_form(data.xg_schedule, sides, window)
    if strict:
        known = known.checkpoint()
        fail_if_any(known.where("last_game >= date or last_scrape >= date"),
                    "forms using games or scrapes of the match day or later", LeakageError)
    for side in ("home", "away"):
        feats = feats.join(known.select("date", F.col("team").alias(f"{side}_team"),
                                        F.col("known_form").alias(f"_{side}")), ["date", f"{side}_team"], "left")
    return feats.select(*MATCH_COLUMNS, "xg_diff_5", (F.col("_home") - F.col("_away")).alias("xg_diff_5_known"))


def match_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    """The ids and dates of each match in the results files, the xG schedule and the player logs.

    A match is a league, season, home and away team, never a date, so a day's
    difference between sources doesn't part it. A source without the match
    leaves its columns null; several ids or dates of one match in a source give
    a row per combination.
    """
    data = MatchData(spark, base)
    pairing = ["league", "season", "home_team", "away_team"]
    results = data.matches.select(*pairing, "match_id", F.col("date").alias("results_date")).distinct()
    schedule = played(data.schedule).select(
        *pairing, "game_id", F.to_date("date").alias("schedule_date")).distinct()
    at_home = F.col("venue") == "Home"
    logs = data.appearances.select(
        "league", "season", F.when(at_home, F.col("team")).otherwise(F.col("opponent")).alias("home_team"),
        F.when(at_home, F.col("opponent")).otherwise(F.col("team")).alias("away_team"),
        "match_ref", F.col("date").alias("logs_date")).distinct()
    return results.join(schedule, pairing, "full").join(logs, pairing, "full").select(
        *pairing, "match_id", "results_date", "game_id", "schedule_date", "match_ref", "logs_date")


def write_features(features: DataFrame, out: str) -> None:
    """Write features partitioned by league and season (dynamic overwrite)."""
    (rebalanced(features, LEAGUE_SEASON).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("league", "season").parquet(out))


def multi_window_features(spark: SparkSession, base: str,
                          windows: tuple[int, ...] = (3, 5, 10)) -> DataFrame:
    """Rolling xG difference for several windows in one pass."""
    feats = MatchData(spark, base).rolling(tuple(windows)).features
    return feats.select("match_id", "date", "home_team", "away_team",
                        *[feature_name(w) for w in windows])


def complete_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows whose rolling xG difference is known."""
    return MatchData(spark, base).features.where(F.col("xg_diff_5").isNotNull())


def feature_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Row count and non-null feature count."""
    return MatchData(spark, base).features.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("xg_diff_5").alias("n_feature"))


def feature_summary(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max.

    Equal values are counted once; everything else follows from these counts,
    so the features are computed a single time.
    """
    counts = value_counts(MatchData(spark, base).features, "xg_diff_5")
    n, quartiles = quantiles_of_counts(counts, [0.25, 0.5, 0.75])
    low, high, total = counts.agg(F.min("v"), F.max("v"), F.sum(F.col("v") * F.col("n"))).first()
    mean = total / n if n else None
    spread = counts.agg(F.sum((F.col("v") - F.lit(mean)) ** 2 * F.col("n"))).first()[0]
    std = (spread / (n - 1)) ** 0.5 if n > 1 else None
    return spark.createDataFrame(
        [(n, mean, std, low, *quartiles, high)],
        "count long, mean double, std double, min double, q25 double, q50 double, q75 double, max double")


def approx_feature_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact count and quartiles within a 1e-4 rank error (values from the data)."""
    feats = MatchData(spark, base).features
    q = approx_quantiles(feats, "xg_diff_5", [0.25, 0.5, 0.75])
    return q.select("n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"))


def first_matches(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The n earliest feature rows by (date, match_id)."""
    return (MatchData(spark, base).features.select(*MATCH_VIEW)
            .orderBy("date", "match_id").limit(n))


def latest_matches(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The n latest rows with a feature, listed oldest first."""
    latest = (MatchData(spark, base).features.where(F.col("xg_diff_5").isNotNull())
              .select(*MATCH_VIEW).orderBy(F.desc("date"), F.desc("match_id")).limit(n))
    return latest.orderBy("date", "match_id")


def prior_matches(spark: SparkSession, base: str, window: int = 5) -> DataFrame:
    """For each featured match and side, the team's last rows before it.

    Every team row carries its ``window`` earlier rows as an array, so a match
    finds them with one join on its team and date.
    """
    data = MatchData(spark, base)
    sides = (data.features.where(F.col("xg_diff_5").isNotNull())
             .select("match_id", "date", F.inline(F.array(
                 F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team")),
                 F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team"))))))
    order = entity_window(["team"], ["date", "game_id"])
    source = F.struct(F.col("game_id").alias("source_game_id"), F.col("date").alias("source_date"),
                      "xg_for", "xg_against")
    # Only the first row of a date has none of that date before it.
    carried = (data.team_xg
               .select("team", "date", F.lag("date").over(order).alias("before"),
                       F.collect_list(source).over(order.rowsBetween(-window, -1)).alias("earlier"))
               .where("before is null or before < date").select("team", "date", "earlier"))
    return (sides.join(carried, ["team", "date"])
            .select("match_id", "side", "team", F.posexplode(F.reverse("earlier")).alias("place", "row"))
            .select("match_id", "side", "team", (F.col("place") + 1).alias("rank"), "row.*"))


def implied_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Overround-normalised bookmaker probabilities and margin per match."""
    probs = overround_probabilities(F.col("B365H"), F.col("B365D"), F.col("B365A"))
    return MatchData(spark, base).matches.select(
        "match_id", "date", "result", *[v.alias(k) for k, v in probs.items()])


def result_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Results-file outcome against the schedule's goals for each match."""
    data = MatchData(spark, base)
    sched = played(data.schedule).select(
        "game_id", F.to_date("date").alias("_day"), F.col("home_team").alias("_home"),
        F.col("away_team").alias("_away"), "home_goals", "away_goals")
    m = data.matches
    joined = m.join(sched, (m["date"] == sched["_day"]) & (m["home_team"] == sched["_home"])
                    & (m["away_team"] == sched["_away"]), "left")
    sched_result = result_from_goals(F.col("home_goals"), F.col("away_goals"))
    return joined.select("match_id", "game_id", "result", "home_goals", "away_goals",
                         sched_result.alias("schedule_result"),
                         (F.col("result") == sched_result).alias("agree"))


def alias_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per alias: results rows using it (either side, once per row) and seasons."""
    data = MatchData(spark, base)
    used = (data.results
            .select("season", F.explode(F.array_distinct(F.array("home_team", "away_team")))
                    .alias("name"))
            .where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("season").alias("first_season"),
                 F.max("season").alias("last_season")))
    a = data.aliases
    return (a.join(used, a["alias"] == used["name"], "left")
            .select("alias", "team", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    "first_season", "last_season"))


def duplicate_result_lines(spark: SparkSession, base: str) -> DataFrame:
    """Matches on two or more lines of the newest results files."""
    odds = F.to_json(F.struct("B365H", "B365D", "B365A"))
    return (MatchData(spark, base).results
            .groupBy("league", "season", "date", "home_team", "away_team")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("result").alias("distinct_results"),
                 (F.min(odds) == F.max(odds)).alias("same_odds"))
            .where(F.col("lines") >= 2))


def home_advantage(spark: SparkSession, base: str) -> DataFrame:
    """Shares of home wins, draws and away wins per league and season."""
    res = MatchData(spark, base).results.where(known_result())
    n = F.count(F.lit(1))
    return (res.groupBy("league", "season")
            .agg(n.alias("matches"),
                 (F.count(F.when(F.col("result") == "H", 1)) / n).alias("home_share"),
                 (F.count(F.when(F.col("result") == "D", 1)) / n).alias("draw_share"),
                 (F.count(F.when(F.col("result") == "A", 1)) / n).alias("away_share")))


def bookmaker_margins(spark: SparkSession, base: str) -> DataFrame:
    """Rows, priced rows and the overround's mean, min and max per league and season."""
    over = overround_probabilities(F.col("B365H"), F.col("B365D"), F.col("B365A"))["overround"]
    return (MatchData(spark, base).results.withColumn("_over", over)
            .groupBy("league", "season")
            .agg(F.count(F.lit(1)).alias("matches"), F.count("_over").alias("priced"),
                 F.avg("_over").alias("mean_overround"), F.min("_over").alias("min_overround"),
                 F.max("_over").alias("max_overround")))


def bookmaker_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-loss, Brier score and accuracy of the bookmaker per league and season."""
    probs = overround_probabilities(F.col("B365H"), F.col("B365D"), F.col("B365A"))
    rows = (MatchData(spark, base).results.where(known_result())
            .select("league", "season", "result",
                    *[probs[k].alias(k) for k in ("p_home", "p_draw", "p_away")])
            .where(F.col("p_home").isNotNull()))
    return score(rows, ["league", "season"])
