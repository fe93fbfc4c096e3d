"""Recession episodes, and the chance of a recession in the months ahead."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.functions.expressions import pct_change, regime_flag

EPISODE_SERIES = ["USREC", "DGS10", "DGS2", "UNRATE", "INDPRO"]
WARNING_MONTHS = 24
HORIZON = 12
SPLIT = "2022-01-01"
# Weight of the sum of squared coefficients in the loss.
PENALTY = 0.005


def recession_episodes(wide: DataFrame) -> DataFrame:
    """Every recession of every panel: its length, what it did to jobs and output, and the curve's warning.

    ``wide`` is the dense monthly panel with ``EPISODE_SERIES``.  An episode is
    an unbroken run of recession months; ``inversion_lead`` counts the months
    from the first inverted yield curve of the two years before to its start.
    """
    months = Window.partitionBy("panel").orderBy("month")
    inverted = F.when(F.col("dgs10") - F.col("dgs2") < 0, F.col("month"))
    flagged = wide.select(
        "panel", "month", "unrate", "indpro", F.coalesce(regime_flag(F.col("usrec")) == 1, F.lit(False)).alias("on"),
        F.min(inverted).over(months.rowsBetween(-WARNING_MONTHS, -1)).alias("warned"))
    starts = F.col("on") & ~F.lag("on", 1, False).over(months)
    runs = flagged.withColumn("run", F.sum(starts.cast("int")).over(months)).where("on")

    def ends(column: str) -> tuple[Column, Column]:
        return F.min_by(column, "month"), F.max_by(column, "month")

    (unrate_before, unrate_after), (indpro_before, indpro_after) = ends("unrate"), ends("indpro")
    start = F.min("month")
    return runs.groupBy("panel", "run").agg(
        start.alias("start_month"), F.max("month").alias("end_month"), F.count("*").cast("int").alias("n_months"),
        (unrate_after - unrate_before).alias("unrate_change"),
        pct_change(indpro_after, indpro_before).alias("indpro_change"),
        F.months_between(start, F.min_by("warned", "month")).cast("int").alias("inversion_lead")).drop("run")


@dataclass(frozen=True)
class RecessionModel:
    """A logistic regression on standardised features: predictor to (mean, deviation, weight)."""

    intercept: float
    terms: dict[str, tuple[float, float, float]]

    def probability(self) -> Column:
        score = F.lit(self.intercept)
        for name, (mean, deviation, weight) in self.terms.items():
            score = score + F.lit(weight) * _standard(name, mean, deviation)
        return 1 / (1 + F.exp(-score))


def _standard(name: str, mean: float, deviation: float) -> Column:
    return (F.col(name) - mean) / deviation if deviation > 0 else F.lit(0.0)


def recession_examples(features: DataFrame, horizon: int = HORIZON, split: str = SPLIT) -> DataFrame:
    """Months with all predictors, the regime ``horizon`` months later and whether they are trained on."""
    months = Window.partitionBy("panel").orderBy("month")
    rows = features.select("panel", "month", F.add_months("month", horizon).alias("target_month"),
                           *schemas.CONTINUOUS_FEATURES, F.lead("recession_regime", horizon).over(months).alias("target"))
    return (rows.na.drop("any", subset=schemas.CONTINUOUS_FEATURES)
            .withColumn("in_training", (F.col("target_month") < F.lit(split).cast("date")) & F.col("target").isNotNull()))


def fit_recession_model(examples: DataFrame) -> RecessionModel | None:
    """One model over the training rows of all panels; None unless they hold both targets."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    names, training = schemas.CONTINUOUS_FEATURES, examples.where("in_training")
    facts = training.agg(F.count_distinct("target").alias("targets"), *[F.avg(c).alias(f"mean_{c}") for c in names],
                         *[F.stddev_pop(c).alias(f"deviation_{c}") for c in names]).first()
    if facts["targets"] < 2:
        return None
    scale = {c: (facts[f"mean_{c}"], facts[f"deviation_{c}"]) for c in names}
    scaled = training.select(F.col("target").cast("double").alias("label"), *[_standard(c, *scale[c]).alias(c) for c in names])
    fitted = LogisticRegression(regParam=2 * PENALTY, standardization=False, tol=1e-12, maxIter=1_000, family="binomial").fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(scaled))
    return RecessionModel(fitted.intercept, {c: (*scale[c], float(w)) for c, w in zip(names, fitted.coefficients, strict=True)})
