"""VAR jobs over a folder of tables: one solve per panel feeds every output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import align, features, recessions, var_studies
from panelcast.operators import var as v
from panelcast.session import reliable_checkpoint
from panelcast.sources.store import new_job_dir
from panelcast.sources.warehouse import Warehouse


def _inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = Warehouse(tables_dir).observations(spark)
    return v.var_inputs(align.monthly_wide(obs, [src.upper() for _, src, _ in v.TRANSFORMS]))


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.var_results(_inputs(spark, tables_dir))


def var_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _inputs(spark, tables_dir)


def var_input_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per panel, the months from 1985 on that the VAR input leaves out, with what was missing."""
    obs = Warehouse(tables_dir).observations(spark)
    return v.var_input_gaps(align.monthly_wide(obs, [src.upper() for _, src, _ in v.TRANSFORMS]))


def lag_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The VAR input with twelve row lags of every variable, per panel."""
    return v.lag_matrix(_inputs(spark, tables_dir))


def var_select_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.var_select_order(_results(spark, tables_dir))


def var_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.var_fit(_results(spark, tables_dir))


def var_coefficient_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.var_coefficient_stats(_results(spark, tables_dir))


def var_model_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.var_model_stats(_results(spark, tables_dir))


def var_residual_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.var_residual_correlation(_results(spark, tables_dir))


def var_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.var_forecast(_results(spark, tables_dir))


def var_research_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit every panel once, store coefficient, model and correlation tables, return the forecasts."""
    out = out_dir or new_job_dir(spark, "var")
    results = reliable_checkpoint(_results(spark, tables_dir), "var_results")
    v.var_coefficient_stats(results).write.mode("overwrite").parquet(f"{out}/var_coefficients.parquet")
    v.var_model_stats(results).write.mode("overwrite").parquet(f"{out}/var_models.parquet")
    v.var_residual_correlation(results).write.mode("overwrite").parquet(f"{out}/var_residual_correlations.parquet")
    return v.var_run_report(results)


def granger_causality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which model variables of a panel help to predict which others."""
    return var_studies.granger_causality(_inputs(spark, tables_dir))


def var_impulse_responses(spark: SparkSession, tables_dir: str, horizon: int = var_studies.HORIZON) -> DataFrame:
    """How a shock to each model variable moves the others over the next months."""
    return var_studies.impulse_responses(_inputs(spark, tables_dir), horizon)


def stationarity_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unit-root test of every model variable and its level."""
    obs = Warehouse(tables_dir).observations(spark)
    return var_studies.stationarity_tests(align.monthly_wide(obs, [src.upper() for _, src, _ in v.TRANSFORMS]))


def var_backtest(spark: SparkSession, tables_dir: str, test_rows: int = var_studies.TEST_ROWS,
                 out_dir: str | None = None) -> DataFrame:
    """Out-of-sample errors of the VAR; an experiment record per panel is stored with them."""
    out = out_dir or new_job_dir(spark, "backtest")
    inputs = reliable_checkpoint(_inputs(spark, tables_dir), "var_inputs")
    scores = reliable_checkpoint(var_studies.backtest(inputs, test_rows), "backtest")
    var_studies.experiment_records(inputs, scores, test_rows).write.mode("overwrite").parquet(f"{out}/experiments.parquet")
    return scores


def recession_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recession of every panel, with its cost and the warning before it."""
    obs = Warehouse(tables_dir).observations(spark)
    return recessions.recession_episodes(align.monthly_wide(obs, recessions.EPISODE_SERIES))


def recession_forecast(spark: SparkSession, tables_dir: str, horizon: int = recessions.HORIZON,
                       split: str = recessions.SPLIT, out_dir: str | None = None) -> DataFrame:
    """The chance of a recession ``horizon`` months ahead; the weights and an experiment record are stored."""
    out = out_dir or new_job_dir(spark, "recession_forecast")
    rows = reliable_checkpoint(recessions.recession_examples(
        features.macro_features(Warehouse(tables_dir).observations(spark)), horizon, split), "recession_examples")
    columns = ["panel", "month", "target_month", "probability", "target", "in_training"]
    model = recessions.fit_recession_model(rows)
    if model is None:
        return rows.withColumn("probability", F.lit(None).cast("double")).select(*columns).where("false")
    weights = [("intercept", None, None, model.intercept), *((name, *term) for name, term in model.terms.items())]
    spark.createDataFrame(weights, "predictor string, mean double, deviation double, weight double") \
        .write.mode("overwrite").parquet(f"{out}/weights.parquet")
    scored = rows.withColumn("probability", model.probability())
    hit = F.when(F.col("target") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    scored.where("target is not null").groupBy("in_training").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("n_rows"),
        F.avg(-F.log(hit)).alias("log_loss"), F.avg((hit > 0.5).cast("int")).alias("accuracy")).select(
        "*", F.array(*map(F.lit, model.terms)).alias("predictors"), F.lit(split).alias("split"), F.lit(horizon).alias("horizon"),
        F.lit(recessions.PENALTY).alias("penalty")).write.mode("overwrite").parquet(f"{out}/experiment.parquet")
    return scored.select(*columns)
