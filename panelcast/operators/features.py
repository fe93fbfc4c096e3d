"""The eight monthly macro features and their storage encoding.

From the wide monthly panel (one row per panel and month):

* ``inflation_yoy``, ``core_inflation_yoy``, ``industrial_production_yoy``:
  year-over-year percent change of CPIAUCSL, CPILFESL and INDPRO over twelve
  rows of the dense calendar, NULL when either end is NULL or the base is 0.
* ``spread_10y_2y`` = DGS10 - DGS2 and ``spread_10y_3m`` = DGS10 - TB3MS.  The
  published T10Y2Y series is not used.
* ``real_10y_rate`` = DGS10 - inflation_yoy, ``real_fedfunds_rate`` =
  FEDFUNDS - inflation_yoy.
* ``recession_regime``: USREC rounded half to even, kept only when 0 or 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.functions.expressions import pct_change, prefer_latest, regime_flag, to_decimal_18
from panelcast.functions.joins import broadcast_if_small
from panelcast.operators.align import monthly_wide

# Series the features read; the calendar still spans every series.
FEATURE_INPUTS = ["DGS10", "DGS2", "TB3MS", "FEDFUNDS", "CPIAUCSL", "CPILFESL", "INDPRO", "USREC"]


def _yoy(c: str, w: Window) -> "F.Column":
    return pct_change(F.col(c), F.lag(c, 12).over(w))


def feature_exprs(year_ago) -> list:
    """The eight feature expressions; ``year_ago(c)`` is column c twelve months earlier."""
    inflation = pct_change(F.col("cpiaucsl"), year_ago("cpiaucsl"))
    return [
        inflation.alias("inflation_yoy"),
        pct_change(F.col("cpilfesl"), year_ago("cpilfesl")).alias("core_inflation_yoy"),
        (F.col("dgs10") - F.col("dgs2")).alias("spread_10y_2y"),
        (F.col("dgs10") - F.col("tb3ms")).alias("spread_10y_3m"),
        (F.col("dgs10") - inflation).alias("real_10y_rate"),
        (F.col("fedfunds") - inflation).alias("real_fedfunds_rate"),
        pct_change(F.col("indpro"), year_ago("indpro")).alias("industrial_production_yoy"),
        regime_flag(F.col("usrec")).alias("recession_regime"),
    ]


def feature_columns(wide: DataFrame) -> list:
    """The eight features over a dense wide panel, the year-ago value by a 12-row lag per panel."""
    w = Window.partitionBy("panel").orderBy("month")
    return feature_exprs(lambda c: F.lag(c, 12).over(w))


def features_from_wide(wide: DataFrame) -> DataFrame:
    return wide.select("panel", "month", *feature_columns(wide))


def macro_features(obs: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """The eight features for every calendar month of every panel (``bounds`` as in ``monthly_wide``)."""
    return features_from_wide(monthly_wide(obs, FEATURE_INPUTS, bounds=bounds))


def yield_spreads(wide: DataFrame) -> DataFrame:
    return wide.select("panel", "month",
                       (F.col("dgs10") - F.col("dgs2")).alias("spread_10y_2y"),
                       (F.col("dgs10") - F.col("tb3ms")).alias("spread_10y_3m"))


def real_rates(wide: DataFrame) -> DataFrame:
    w = Window.partitionBy("panel").orderBy("month")
    inflation = _yoy("cpiaucsl", w)
    return wide.select("panel", "month",
                       (F.col("dgs10") - inflation).alias("real_10y_rate"),
                       (F.col("fedfunds") - inflation).alias("real_fedfunds_rate"))


def recession_regime(wide: DataFrame) -> DataFrame:
    return wide.select("panel", "month", regime_flag(F.col("usrec")).alias("recession_regime"))


def encode_features(features: DataFrame) -> DataFrame:
    """Storage types: continuous features as DECIMAL(38,18), the regime as an integer."""
    return features.select(
        "panel", F.col("month").cast("date").alias("month"),
        *[to_decimal_18(F.col(c)).alias(c) for c in schemas.CONTINUOUS_FEATURES],
        F.col("recession_regime").cast("int").alias("recession_regime"),
    )


def latest_stored(stored: DataFrame) -> DataFrame:
    """Stored feature rows with exact repeats once and, per (panel, month), the latest update.

    Rows that tie on both timestamps are resolved by their values (see
    ``prefer_latest``) so the pick is the same on every run.  They are divided
    by month before they are sorted for this.
    """
    cols = schemas.FEATURE_COLUMNS + ["created_at", "updated_at"]
    return (
        stored.repartition("panel", "month").groupBy("panel", "month")
        .agg(F.max_by(F.struct(*cols), prefer_latest(["updated_at", "created_at"], schemas.FEATURE_COLUMNS)).alias("r"))
        .select("panel", "month", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def latest_feature_month(stored: DataFrame, panels: DataFrame | None = None) -> DataFrame:
    """Latest stored month per panel; panels listed in ``panels`` but never stored get NULL."""
    latest = stored.groupBy("panel").agg(F.max("month").alias("latest_month"))
    if panels is None:
        return latest
    return panels.select("panel").distinct().join(latest, "panel", "full").select("panel", "latest_month")


def filter_incremental(features: DataFrame, latest: DataFrame, full_refresh: bool = False) -> DataFrame:
    """Feature months an incremental refresh rewrites: from 12 months before the latest stored one.

    ``latest`` holds one row per panel (``latest_month``); a panel without a
    stored month keeps every row.
    """
    if full_refresh:
        return features
    cols = features.columns
    return (
        features.join(latest.select("panel", "latest_month"), "panel", "left")
        .where(F.col("latest_month").isNull() | (F.col("month") >= F.add_months("latest_month", -12)))
        .select(*cols)
    )


def incremental_inputs(obs: DataFrame, latest: DataFrame) -> DataFrame:
    """Observations an incremental refresh needs: from 24 months before each panel's latest month.

    Written months start twelve months before the latest stored month L, and
    their year-over-year change reaches twelve months further back, so rows
    before L - 24 months cannot change a written value.  A panel never stored
    keeps its whole history.  The calendar must still come from all rows
    (see ``macro_features``), since a panel may have gaps of any length.
    """
    cols = obs.columns
    return (
        obs.join(broadcast_if_small(latest.select("panel", "latest_month")), "panel", "left")
        .where(F.col("latest_month").isNull()
               | (F.col("date") >= F.add_months("latest_month", -24)))
        .select(*cols)
    )


def _differs(a: "F.Column", b: "F.Column", rel: float) -> "F.Column":
    both_null = a.isNull() & b.isNull()
    one_null = a.isNull() != b.isNull()
    far = F.abs(a - b) > F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return F.when(both_null, False).when(one_null, True).otherwise(far)


def stale_feature_months(stored: DataFrame, fresh: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Stored months whose features differ from a fresh computation, or that it lacks."""
    s = latest_stored(stored).alias("s")
    f = fresh.select("panel", "month", *[F.col(c).alias(f"f_{c}") for c in schemas.FEATURE_COLUMNS])
    joined = s.join(f.withColumn("_fresh", F.lit(True)), ["panel", "month"], "left")
    n_diff = sum(
        _differs(F.col(c).cast("double"), F.col(f"f_{c}").cast("double"), rel).cast("int")
        for c in schemas.FEATURE_COLUMNS
    )
    missing = F.col("_fresh").isNull()
    return (
        joined.select("panel", "month",
                      F.when(missing, F.lit(len(schemas.FEATURE_COLUMNS))).otherwise(n_diff).cast("int").alias("n_diff"),
                      missing.alias("fresh_missing"))
        .where(F.col("fresh_missing") | (F.col("n_diff") > 0))
    )
