"""Outcome models, the bookmaker baseline and their evaluation.

Every split is by date (``operators.holdout``) and every model is fitted on
training dates only; the same scored rows are used for every model that is
compared.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.columns import CLASSES, PROB_FLOOR, overround_probabilities
from matchframe.operators.calibration import isotonic, platt
from matchframe.operators.drift import season_drift
from matchframe.operators.elo import elo_ratings as elo_recurrence
from matchframe.operators.holdout import cut_dates, is_test, is_train, with_split
from matchframe.operators.logistic import fit_outcome_model
from matchframe.operators.metrics import known_result, score
from matchframe.operators.nested_logistic import fit_nested, log_losses, period_of
from matchframe.operators.resampling import mean_intervals
from matchframe.plans import players as player_jobs
from matchframe.plans.data import MatchData
from matchframe.plans.teams import upcoming_fixture_features
from matchframe.session import materialize

PROBS = ("p_home", "p_draw", "p_away")
TEAM_SET = ["xg_diff_5"]
ELO_SET = ["elo_diff"]
PLAYER_SET = ["xg_w_diff", "progressive_passes_w_diff", "defensive_actions_w_diff",
              "depth_gap_diff"]
LINEUP_SET = ["xg_lineup", "progressive_passes_lineup", "defensive_actions_lineup"]
COLLINEARITY_ORDER = ["xg_diff_5", "elo_diff", "xg_w_diff", "progressive_passes_w_diff",
                      "pressures_w_diff", "defensive_actions_w_diff", "depth_gap_diff"]
COLLINEARITY_THRESHOLD = 0.9
CV_PENALTIES = (0.01, 0.1, 1.0, 10.0)
CV_FOLDS = 5


class ModelData(MatchData):
    """MatchData whose model inputs are materialised once and reused.

    Model fits run many jobs over the same rows; each table below is
    checkpointed to the shared folder so those jobs read files instead of
    re-running the whole chain, and query plans stay small.
    """

    @cached_property
    def stable_features(self) -> DataFrame:
        return materialize(super().features)

    @cached_property
    def split(self) -> DataFrame:
        return materialize(with_split(self.stable_features))

    @cached_property
    def elo(self) -> DataFrame:
        return materialize(elo_recurrence(materialize(self.matches)))

    @cached_property
    def elo_diff(self) -> DataFrame:
        """One elo_diff per match_id (its first occurrence in rating order)."""
        return (self.elo.groupBy("match_id")
                .agg(F.min_by(F.col("home_elo") - F.col("away_elo"), "_seq").alias("elo_diff")))

    @cached_property
    def model_features(self) -> DataFrame:
        return materialize(_model_features(self))

    @cached_property
    def model_split(self) -> DataFrame:
        return materialize(with_split(self.model_features))


def _bookmaker(df: DataFrame) -> DataFrame:
    probs = overround_probabilities(F.col("B365H"), F.col("B365D"), F.col("B365A"))
    return df.select(*df.columns, *[probs[k].alias(f"b_{k}") for k in PROBS])


def split_features(data: ModelData) -> DataFrame:
    """Feature rows with ``split`` and ``cut_date``."""
    return data.split


def temporal_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Each feature row as train or test: the last fifth by date is test."""
    return split_features(ModelData(spark, base)).select("match_id", "date", "split", "cut_date")


def _logistic_on_split(data: MatchData) -> tuple[DataFrame, object]:
    rows = split_features(data)
    model = fit_outcome_model(rows.where(is_train()), TEAM_SET)
    return rows, model


def logistic_outcome_model(spark: SparkSession, base: str) -> DataFrame:
    """Logistic model on xg_diff_5 fitted on train dates; test probabilities."""
    rows, model = _logistic_on_split(ModelData(spark, base))
    test = rows.where(is_test() & F.col("xg_diff_5").isNotNull())
    return model.predict(test).select("match_id", "date", "result", "xg_diff_5", *PROBS)


def _scored_rows(data: MatchData) -> DataFrame:
    """Test rows with a result, a feature and bookmaker probabilities, scored
    by both the logistic model and the bookmaker."""
    rows, model = _logistic_on_split(data)
    test = _bookmaker(rows.where(is_test() & known_result() & F.col("xg_diff_5").isNotNull()))
    test = test.where(F.col("b_p_home").isNotNull())
    return model.predict(test)


def _model_rows(scored: DataFrame, by: list[str]) -> DataFrame:
    logistic = score(scored, by).withColumn("model", F.lit("logistic"))
    book = score(scored, by, p_home="b_p_home", p_draw="b_p_draw",
                 p_away="b_p_away").withColumn("model", F.lit("bookmaker"))
    return logistic.unionByName(book)


def holdout_evaluation_report(spark: SparkSession, base: str) -> DataFrame:
    """Logistic model against bookmaker probabilities on the test dates."""
    table = _model_rows(_scored_rows(ModelData(spark, base)), []).cache()
    book_ll = F.max(F.when(F.col("model") == "bookmaker", F.col("log_loss"))).over(
        _whole())
    model_ll = F.max(F.when(F.col("model") == "logistic", F.col("log_loss"))).over(_whole())
    return table.select("model", "n", "log_loss", "brier", "accuracy",
                        (book_ll < model_ll).alias("bookmaker_better"))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def write_comparison(report: DataFrame, out: str) -> None:
    """Write the model comparison table."""
    report.coalesce(1).write.mode("overwrite").parquet(out)


def holdout_by_league(spark: SparkSession, base: str) -> DataFrame:
    """The holdout comparison per league."""
    return _model_rows(_scored_rows(ModelData(spark, base)), ["league"]).select(
        "league", "model", "n", "log_loss", "brier", "accuracy")


def upcoming_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Probabilities for unplayed fixtures from a model fitted on all played matches."""
    return fixture_chances(ModelData(spark, base))


def fixture_chances(data: ModelData) -> DataFrame:
    """As ``upcoming_predictions``, from tables that are already at hand."""
    model = fit_outcome_model(data.stable_features, TEAM_SET)
    fixtures = upcoming_fixture_features(data.spark, data.base).where(F.col("xg_diff_5").isNotNull())
    return model.predict(fixtures).select("game_id", "date", "home_team", "away_team", *PROBS)


def _class_weights(train: DataFrame) -> DataFrame:
    counts = (train.where(known_result()).groupBy(F.col("result").alias("class"))
              .agg(F.count(F.lit(1)).alias("n_k")))
    total = F.sum("n_k").over(_whole())
    return counts.select("class", "n_k", (total / (F.lit(3.0) * F.col("n_k"))).alias("weight"))


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Per outcome class among training matches: n / (3 n_k)."""
    return _class_weights(split_features(ModelData(spark, base)).where(is_train()))


def class_weighted_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Logistic model with class-weighted log-loss; test probabilities."""
    rows = split_features(ModelData(spark, base))
    train = rows.where(is_train())
    weights = _class_weights(train).select(F.col("class").alias("result"), "weight")
    weighted = train.join(F.broadcast(weights), "result")
    model = fit_outcome_model(weighted, TEAM_SET, weight_col="weight")
    test = rows.where(is_test() & F.col("xg_diff_5").isNotNull())
    return model.predict(test).select("match_id", "date", "result", *PROBS, "xg_diff_5")


def reliability_table(spark: SparkSession, base: str) -> DataFrame:
    """Bookmaker forecast against observed rate per class and tenth of probability."""
    rows = _bookmaker(split_features(ModelData(spark, base))
                      .where(is_test() & known_result()))
    rows = rows.where(F.col("b_p_home").isNotNull())
    per_class = rows.select("result", F.inline(F.array(
        *[F.struct(F.lit(c).alias("class"), F.col(f"b_{p}").alias("p"))
          for c, p in zip(CLASSES, PROBS)])))
    return (per_class.withColumn("bin", F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int"))
            .groupBy("class", "bin")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_forecast"),
                 F.avg(F.when(F.col("result") == F.col("class"), 1.0).otherwise(0.0))
                 .alias("observed_rate")))


def temporal_cv(spark: SparkSession, base: str) -> DataFrame:
    """Log-loss per expanding time-ordered fold and penalty inside the train dates.

    The models of all folds and penalties are fitted together, one pass over
    the rows a step.
    """
    rows = (split_features(ModelData(spark, base))
            .where(is_train() & F.col("xg_diff_5").isNotNull() & known_result()))
    first = cut_dates(rows, [k / (CV_FOLDS + 1) for k in range(1, CV_FOLDS + 1)]).first()
    cuts = [first[f"cut_{k}"] for k in range(CV_FOLDS)]
    folds = [k for k, cut in enumerate(cuts, 1) if cut is not None]
    result_class = F.array_position(F.array(*map(F.lit, CLASSES)), F.col("result")).cast("int") - 1
    rows = materialize(rows.select(period_of(F.col("date"), cuts).alias("period"), result_class.alias("class"),
                                   *TEAM_SET))
    sizes = {r.period: r["count"] for r in rows.groupBy("period").count().collect()}
    trained = {k: sum(n for period, n in sizes.items() if period < k) for k in folds}
    models = fit_nested(rows, TEAM_SET, [k for k in folds if trained[k]], CV_PENALTIES)
    counts = spark.createDataFrame([(k, c, trained[k], sizes.get(k, 0)) for k in folds for c in CV_PENALTIES],
                                   "fold int, c double, n_train bigint, n_valid bigint")
    return counts.join(log_losses(rows, TEAM_SET, models), ["fold", "c"], "left")


def _calibration_inputs(data: MatchData) -> tuple[DataFrame, DataFrame]:
    """(calibration rows with base probabilities, test rows with them)."""
    rows = split_features(data)
    train = rows.where(is_train()).drop("split", "cut_date")
    inner = with_split(train, split_col="_inner", cut_col="_inner_cut")
    fit_rows = inner.where(F.col("_inner") == "train")
    calib_rows = inner.where((F.col("_inner") == "test") & F.col("xg_diff_5").isNotNull()
                             & known_result())
    model = fit_outcome_model(fit_rows, TEAM_SET)
    test = rows.where(is_test() & F.col("xg_diff_5").isNotNull())
    return model.predict(calib_rows).cache(), model.predict(test)


def platt_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Logistic probabilities recalibrated with a sigmoid per class."""
    calib, test = _calibration_inputs(ModelData(spark, base))
    return platt(calib, test).select("match_id", "date", "result", *PROBS)


def isotonic_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Logistic probabilities recalibrated with a monotone fit per class."""
    calib, test = _calibration_inputs(ModelData(spark, base))
    return isotonic(calib, test).select("match_id", "date", "result", *PROBS)


def elo_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Pre-match Elo ratings of both sides for every reconciled match."""
    return _elo(ModelData(spark, base)).select(
        "match_id", "date", "home_team", "away_team", "home_elo", "away_elo", "home_expected")


def _elo(data: ModelData) -> DataFrame:
    return data.elo


def latest_team_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Each team's rating after its last match, matches played and last date."""
    elo = _elo(ModelData(spark, base))
    sides = elo.select("_seq", "date", "result", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_post").alias("post")),
        F.struct(F.col("away_team").alias("team"), F.col("away_post").alias("post")))))
    counted = F.col("result").isin(*CLASSES)
    return (sides.groupBy("team")
            .agg(F.max_by("post", "_seq").alias("elo"),
                 F.count(F.when(counted, 1)).alias("matches"),
                 F.max(F.when(counted, F.col("date"))).alias("last_date")))


def elo_outcome_model(spark: SparkSession, base: str) -> DataFrame:
    """Logistic model on the pre-match Elo gap; test probabilities."""
    data = ModelData(spark, base)
    rows = split_features(data).join(data.elo_diff, "match_id", "left")
    model = fit_outcome_model(rows.where(is_train()), ELO_SET)
    test = rows.where(is_test() & F.col("elo_diff").isNotNull())
    return model.predict(test).select("match_id", "date", "result", *PROBS, "elo_diff")


def side_differences(base_rows: DataFrame, form: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add home minus away values of per-match team rows, found by date, team and venue.

    ``columns`` names the column of ``form`` behind each new column.
    """
    out = base_rows
    for venue, side in (("Home", "home"), ("Away", "away")):
        own = (form.where(F.col("venue") == venue)
               .groupBy(F.col("team").alias(f"{side}_team"), "date")
               .agg(*[F.min_by(c, "match_ref").alias(f"_{side}_{new}") for new, c in columns.items()]))
        out = out.join(own, [f"{side}_team", "date"], "left")
    return out.select(*base_rows.columns,
                      *[(F.col(f"_home_{new}") - F.col(f"_away_{new}")).alias(new) for new in columns])


def _model_features(data: ModelData) -> DataFrame:
    form = player_jobs.team_player_form(data.appearances_by("match_ref"))
    cols = ["xg_w", "progressive_passes_w", "pressures_w", "defensive_actions_w", "depth_gap"]
    rows = data.stable_features.join(data.elo_diff, "match_id", "left").select(
        *data.stable_features.columns, "elo_diff")
    return side_differences(rows, form, {f"{c}_diff": f"{c}_form" for c in cols})


def model_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """One model row per match: xG form, Elo gap and player-form differences."""
    return ModelData(spark, base).model_features.select(
        "match_id", "date", "result", "xg_diff_5", "elo_diff",
        *[f"{c}_diff" for c in ["xg_w", "progressive_passes_w", "pressures_w",
                                "defensive_actions_w", "depth_gap"]])


def feature_collinearity(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r of each feature pair on training rows, marking the later one."""
    data = ModelData(spark, base)
    rows = data.model_split.where(is_train())
    pairs = [(a, b) for i, a in enumerate(COLLINEARITY_ORDER) for b in COLLINEARITY_ORDER[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count(F.when(both, 1)).alias(f"n{i}"),
                 # corr() fails on a constant feature; this is null there.
                 F.try_divide(F.covar_pop(F.when(both, F.col(a)), F.when(both, F.col(b))),
                              F.stddev_pop(F.when(both, F.col(a))) * F.stddev_pop(F.when(both, F.col(b))))
                 .alias(f"r{i}")]
    stats = rows.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                 F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("r"))
                        for i, (a, b) in enumerate(pairs)])
    out = stats.select(F.inline(entries))
    r = F.when((F.col("n") >= 3) & ~F.isnan(F.col("r")), F.col("r"))
    return out.select("feature_a", "feature_b", "n", r.alias("r"),
                      F.coalesce(F.abs(r) > COLLINEARITY_THRESHOLD, F.lit(False)).alias("drop_b"))


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Each season's model features against all earlier seasons: rows, known values, mean and distance.

    A statistic that a source no longer delivers has no known values in that season;
    one that it measures differently has a large distance.
    """
    return season_drift(ModelData(spark, base).model_features, COLLINEARITY_ORDER)


def _usable_rows(data: ModelData) -> tuple[DataFrame, DataFrame]:
    """Train rows and scored test rows on which every compared model has its features."""
    usable = _bookmaker(data.model_split).where(known_result()).dropna(subset=TEAM_SET + ELO_SET + PLAYER_SET)
    usable = materialize(usable)
    return usable.where(is_train()), usable.where(is_test() & F.col("b_p_home").isNotNull())


def _score_table(scored: dict[str, DataFrame], bookmaker: DataFrame) -> DataFrame:
    """One row of scores per model, and the bookmaker's."""
    out = score(bookmaker, p_home="b_p_home", p_draw="b_p_draw", p_away="b_p_away").withColumn(
        "model", F.lit("bookmaker"))
    for name, rows in scored.items():
        out = out.unionByName(score(rows).withColumn("model", F.lit(name)))
    return out.select("model", "n", "log_loss", "brier", "accuracy")


def feature_set_ablation(spark: SparkSession, base: str) -> DataFrame:
    """Logistic models on team, Elo, player and all features against the bookmaker."""
    train, scored = _usable_rows(ModelData(spark, base))
    sets = {"team": TEAM_SET, "elo": ELO_SET, "player": PLAYER_SET, "all": TEAM_SET + ELO_SET + PLAYER_SET}
    return _score_table({name: fit_outcome_model(train, feats).predict(scored) for name, feats in sets.items()}, scored)


def boosted_probabilities(train: DataFrame, test: DataFrame, features: list[str], max_iter: int = 50,
                          max_depth: int = 3) -> DataFrame:
    """``test`` with probabilities from gradient-boosted trees fitted on ``train``; no feature may be null.

    MLlib's trees are binary, so one model per class (that class against the
    rest) is fitted and the three scores are renormalised to sum to 1. Each fit is a
    long chain of short jobs, so the three run side by side.
    """
    assemble = VectorAssembler(inputCols=features, outputCol="_features").transform
    fitted = materialize(assemble(train).select("_features", "result"))

    def fit(cls: str):
        gbt = GBTClassifier(featuresCol="_features", labelCol="_y", maxIter=max_iter,
                            maxDepth=max_depth, seed=7)
        return gbt.fit(fitted.withColumn("_y", (F.col("result") == cls).cast("double")))

    with ThreadPoolExecutor(len(CLASSES)) as pool:
        tasks = [pool.submit(inheritable_thread_target(train.sparkSession)(fit), cls) for cls in CLASSES]
    scored = assemble(test)
    for cls, task in zip(CLASSES, tasks):
        model = task.result()
        model = (model.setProbabilityCol(f"_prob_{cls}").setRawPredictionCol(f"_raw_{cls}")
                 .setPredictionCol(f"_pred_{cls}"))
        scored = model.transform(scored).withColumn(
            f"_s_{cls}", vector_to_array(F.col(f"_prob_{cls}"))[1])
    total = F.col("_s_H") + F.col("_s_D") + F.col("_s_A")
    return scored.select(*test.columns, *[(F.col(f"_s_{c}") / total).alias(p) for c, p in zip(CLASSES, PROBS)])


def boosted_outcome_model(spark: SparkSession, base: str, max_iter: int = 50,
                          max_depth: int = 3) -> DataFrame:
    """Gradient-boosted trees on player-level features; test probabilities.

    Uses the player form differences with the xG form and Elo gap, on rows
    where all of them are known (pressures are left out: they are missing
    from whole seasons).
    """
    feats = PLAYER_SET + TEAM_SET + ELO_SET
    rows = ModelData(spark, base).model_split.dropna(subset=feats)
    return boosted_probabilities(rows.where(is_train() & known_result()), rows.where(is_test()), feats,
                                 max_iter, max_depth).select("match_id", "date", "result", *PROBS)


def boosted_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """The boosted player-feature model next to the logistic model and the bookmaker, on the same test rows."""
    train, scored = _usable_rows(ModelData(spark, base))
    return _score_table({"boosted": boosted_probabilities(train, scored, PLAYER_SET + TEAM_SET + ELO_SET),
                         "logistic": fit_outcome_model(train, TEAM_SET).predict(scored)}, scored)


def model_lead_confidence(spark: SparkSession, base: str) -> DataFrame:
    """How far each model leads another on the holdout, and how certain the lead is.

    ``lead`` is the mean of the other model's log-loss minus the model's own;
    ``low`` and ``high`` bound it over random redraws of the scored matches. The
    line-up model knows only the starters' own earlier form.
    """
    data = ModelData(spark, base)
    rows = side_differences(data.model_split, player_jobs.lineup_form(data.appearances_by("player_id")),
                            {c: c for c in LINEUP_SET})
    usable = materialize(_bookmaker(rows).where(known_result()).dropna(subset=TEAM_SET + ELO_SET + LINEUP_SET))
    train, scored = usable.where(is_train()), usable.where(is_test() & F.col("b_p_home").isNotNull())
    for name, feats in (("lineup", LINEUP_SET), ("team", TEAM_SET), ("elo", ELO_SET)):
        scored = fit_outcome_model(train, feats).predict(scored, prefix=f"{name}_")
    scored = scored.withColumnsRenamed({f"b_{p}": p.replace("p_", "bookmaker_") for p in PROBS})
    order = ["lineup", "team", "elo", "bookmaker"]
    pairs = [(a, b) for k, a in enumerate(order) for b in order[k + 1:]]
    actual = {name: F.when(F.col("result") == "H", F.col(f"{name}_home"))
              .when(F.col("result") == "D", F.col(f"{name}_draw")).otherwise(F.col(f"{name}_away")) for name in order}
    loss = {name: -F.log(F.greatest(p, F.lit(PROB_FLOOR))) for name, p in actual.items()}
    leads = materialize(scored.select("match_id", *[(loss[b] - loss[a]).alias(f"{a}-{b}") for a, b in pairs]))
    names = F.split("name", "-")
    return mean_intervals(leads, "match_id", [f"{a}-{b}" for a, b in pairs]).select(
        names[0].alias("model_a"), names[1].alias("model_b"), "n", F.col("mean").alias("lead"), "low", "high")
