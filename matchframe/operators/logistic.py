"""Three-class logistic outcome models on MLlib.

The objective is the summed log-loss over training rows plus half the sum
of squared slopes divided by C (intercepts free, features unscaled), the
usual penalised multinomial model.  MLlib minimises the *mean* loss plus
``regParam/2 * ||slopes||^2``; dividing the first objective by the total
training weight W shows the two agree with ``regParam = 1 / (C * W)`` and
``standardization=False``.  Fitting is distributed: each L-BFGS step is one
aggregation over the training rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.columns import CLASSES

# Optimiser settings: tight enough that probabilities agree with an exact
# solution of the objective to well below display precision.
MAX_ITER = 1000
TOLERANCE = 1e-12

_LABEL_META = {"ml_attr": {"type": "nominal", "name": "label", "vals": list(CLASSES)}}


def class_label(result: Column) -> Column:
    """H -> 0, D -> 1, A -> 2 (fixed order, declared as three classes)."""
    label = F.when(result == "H", 0.0).when(result == "D", 1.0).when(result == "A", 2.0)
    return label.alias("label", metadata=_LABEL_META)


@dataclass
class OutcomeModel:
    """A fitted model and the columns it reads."""

    model: LogisticRegressionModel | None
    features: list[str]

    def predict(self, df: DataFrame, prefix: str = "p_") -> DataFrame:
        """Add ``p_home``, ``p_draw`` and ``p_away`` (all null when unfitted)."""
        names = [f"{prefix}home", f"{prefix}draw", f"{prefix}away"]
        if self.model is None:
            out = df
            for n in names:
                out = out.withColumn(n, F.lit(None).cast("double"))
            return out
        assembled = VectorAssembler(inputCols=self.features, outputCol="_features",
                                    handleInvalid="keep").transform(df)
        scored = self.model.transform(assembled)
        probs = vector_to_array(F.col("_probability"))
        return (scored.withColumn("_p", probs)
                .select(*df.columns, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)]))


def fit_outcome_model(train: DataFrame, features: list[str], c: float = 1.0,
                      weight_col: str | None = None) -> OutcomeModel:
    """Fit on rows with all features present and a result of H, D or A."""
    usable = train.where(F.col("result").isin(*CLASSES))
    for f in features:
        usable = usable.where(F.col(f).isNotNull())
    rows = usable.select(*features, class_label(F.col("result")),
                         *([F.col(weight_col).alias("_w")] if weight_col else []))
    data = VectorAssembler(inputCols=features, outputCol="_features").transform(rows).cache()
    total = data.agg((F.sum("_w") if weight_col else F.count(F.lit(1))).alias("t")).first()["t"]
    if not total:
        data.unpersist()
        return OutcomeModel(None, features)
    lr = LogisticRegression(featuresCol="_features", labelCol="label",
                            probabilityCol="_probability", rawPredictionCol="_raw",
                            predictionCol="_prediction", family="multinomial",
                            regParam=1.0 / (c * float(total)), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True,
                            maxIter=MAX_ITER, tol=TOLERANCE)
    if weight_col:
        lr.setWeightCol("_w")
    model = lr.fit(data)
    data.unpersist()
    return OutcomeModel(model, features)


def fit_binary(rows: DataFrame, feature: str, label: str) -> LogisticRegressionModel | None:
    """Unpenalised binomial logistic regression of ``label`` on one feature."""
    data = VectorAssembler(inputCols=[feature], outputCol="_features").transform(
        rows.select(feature, F.col(label).cast("double").alias("_label")))
    lr = LogisticRegression(featuresCol="_features", labelCol="_label",
                            probabilityCol="_probability", rawPredictionCol="_raw",
                            predictionCol="_prediction", family="binomial", regParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=MAX_ITER,
                            tol=TOLERANCE)
    return lr.fit(data)
