"""Hand-computed alignment, carry, pivot and feature cases."""

import math

from pyspark.sql import functions as F

from panelcast.operators import align, features, transforms
from tests.frames import d, observations


def _by_month(rows, col="value"):
    return {r["month"]: r[col] for r in rows}


def test_monthly_value_is_last_date_even_when_null(spark):
    obs = observations(spark, [("X", "2020-01-30", 1.5), ("X", "2020-01-31", None),
                               ("X", "2020-02-03", 2.0), ("X", "2020-02-28", 3.0)])
    got = _by_month(align.monthly_last(obs).collect())
    assert got == {d("2020-01-01"): None, d("2020-02-01"): 3.0}


def test_latest_created_at_wins_for_a_repeated_key(spark):
    import datetime as dt
    obs = observations(spark, [("X", "2020-01-31", 1.0, dt.datetime(2020, 1, 1)),
                               ("X", "2020-01-31", 2.0, dt.datetime(2020, 6, 1)),
                               ("X", "2020-01-31", 9.0, dt.datetime(2019, 1, 1))])
    assert align.monthly_last(obs).collect()[0]["value"] == 2.0


def test_short_series_are_padded_to_the_panel_calendar(spark):
    obs = observations(spark, [("A", "2020-01-15", 1.0), ("B", "2020-04-02", None)])
    rows = align.monthly_long(obs).collect()
    assert len(rows) == 8
    assert sum(r["value"] is not None for r in rows) == 1


def test_empty_input_gives_an_empty_grid(spark):
    obs = observations(spark, []).limit(0)
    assert align.monthly_long(obs).count() == 0


def _gdp(spark, rows, end):
    obs = observations(spark, rows + [("Z", end, 0.0)])
    long = align.monthly_long(obs).where(F.col("series_id").isin("GDPC1", "NROU"))
    return {(r["series_id"], r["month"].month): r["value"] for r in long.collect()}


def test_gdp_carries_three_months_then_stops(spark):
    got = _gdp(spark, [("GDPC1", "2020-01-01", 100.0), ("GDPC1", "2020-07-01", 120.0)], "2020-08-10")
    assert [got[("GDPC1", m)] for m in range(1, 9)] == [100, 100, 100, None, None, None, 120, 120]


def test_gdp_carry_starts_at_the_observed_month(spark):
    got = _gdp(spark, [("GDPC1", "2020-02-01", 100.0), ("Z", "2020-01-05", 0.0)], "2020-05-03")
    assert [got[("GDPC1", m)] for m in range(1, 6)] == [None, 100, 100, 100, None]


def test_a_null_month_hides_older_gdp_values(spark):
    got = _gdp(spark, [("GDPC1", "2020-01-01", 100.0), ("GDPC1", "2020-02-01", None)], "2020-04-02")
    assert [got[("GDPC1", m)] for m in range(1, 5)] == [100, None, None, None]


def test_nrou_is_not_carried(spark):
    got = _gdp(spark, [("NROU", "2020-01-01", 4.0)], "2020-03-02")
    assert [got[("NROU", m)] for m in range(1, 4)] == [4.0, None, None]


def test_wide_always_has_eighteen_columns(spark):
    obs = observations(spark, [("DGS10", "2020-01-02", 1.0), ("XM001", "2020-03-01", 5.0)])
    wide = align.monthly_wide(obs)
    assert len(wide.columns) == 20
    rows = wide.orderBy("month").collect()
    assert len(rows) == 3
    assert rows[0]["dgs10"] == 1.0
    assert all(rows[0][c] is None for c in wide.columns[3:])


def test_year_over_year_on_the_dense_grid(spark):
    obs = observations(spark, [("CPIAUCSL", "2019-01-01", 100.0), ("CPIAUCSL", "2020-01-01", 125.0)])
    got = {r["month"]: r["yoy"] for r in transforms.yoy_pct_change(align.monthly_long(obs)).collect()}
    assert got[d("2020-01-01")] == 25.0
    assert all(v is None for m, v in got.items() if m < d("2020-01-01"))


def test_zero_base_gives_null_growth(spark):
    obs = observations(spark, [("CPIAUCSL", "2019-01-01", 0.0), ("CPIAUCSL", "2020-01-01", 5.0)])
    got = transforms.yoy_pct_change(align.monthly_long(obs)).where("month = '2020-01-01'").collect()
    assert got[0]["yoy"] is None


def test_spreads_and_real_rates(spark):
    rows = [("DGS10", "2020-01-01", 4.0), ("DGS2", "2020-01-01", 4.5), ("TB3MS", "2020-01-01", 3.0),
            ("FEDFUNDS", "2020-01-01", None), ("CPIAUCSL", "2019-01-01", 100.0),
            ("CPIAUCSL", "2020-01-01", 125.0)]
    feats = features.macro_features(observations(spark, rows)).where("month = '2020-01-01'").collect()[0]
    assert feats["spread_10y_2y"] == -0.5 and feats["spread_10y_3m"] == 1.0
    assert feats["inflation_yoy"] == 25.0
    assert feats["real_10y_rate"] == -21.0 and feats["real_fedfunds_rate"] is None


def test_recession_regime_rounds_half_to_even(spark):
    values = [0.0, 1.0, 0.5, 0.6, 1.5, -0.5, -0.6, None]
    rows = [("USREC", f"2020-{i + 1:02d}-01", v) for i, v in enumerate(values)]
    got = features.macro_features(observations(spark, rows)).orderBy("month").collect()
    assert [r["recession_regime"] for r in got] == [0, 1, 0, 1, None, 0, None, None]


def test_differences_and_log_differences(spark):
    rows = [("X", f"2020-{i + 1:02d}-01", v) for i, v in enumerate([1.0, 2.0, None, 4.0, 7.0])]
    long = align.monthly_long(observations(spark, rows))
    diff = [r["diff"] for r in transforms.first_difference(long).orderBy("month").collect()]
    assert diff == [None, 1.0, None, None, 3.0]
    logd = [r["log_diff"] for r in transforms.log_difference(long).orderBy("month").collect()]
    assert logd[1] == 100 * math.log(2.0) and logd[2] is None


def test_results_do_not_depend_on_partitioning(spark):
    rows = [("X", f"20{10 + i // 12}-{i % 12 + 1:02d}-0{1 + i % 5}", float(i)) for i in range(60)]
    obs = observations(spark, rows)
    one = sorted(align.monthly_long(obs.coalesce(1)).collect())
    many = sorted(align.monthly_long(obs.repartition(7)).collect())
    assert one == many


def test_frequency_check_reads_the_spacing_of_dates(spark):
    from panelcast import schemas
    from panelcast.operators import quality
    from tests.frames import T0

    rows = [("D", f"2020-01-{d:02d}", 1.0) for d in (1, 2, 3, 6, 7, 8)]
    rows += [("W", f"2020-{m:02d}-{d:02d}", 1.0) for m, d in ((1, 3), (1, 10), (1, 17), (1, 24))]
    rows += [("Q", f"2020-{m:02d}-01", 1.0) for m in (1, 4, 7, 10)] + [("Q", "2020-04-01", 2.0)]
    rows += [("ONE", "2020-01-01", 1.0)]
    catalog = spark.createDataFrame([
        ("P", "D", "d", "Daily, Close", None, "ECONDATA", T0),
        ("P", "W", "w", " weekly ", None, "ECONDATA", T0),
        ("P", "Q", "q", "Monthly", None, "ECONDATA", T0),
    ], schemas.CATALOG)
    got = {r["series_id"]: r for r in quality.frequency_check(observations(spark, rows), catalog).collect()}
    assert (got["D"]["inferred_frequency"], got["D"]["consistent"]) == ("daily", True)
    assert (got["W"]["inferred_frequency"], got["W"]["catalog_frequency"]) == ("weekly", "weekly")
    assert got["Q"]["n_dates"] == 4 and got["Q"]["inferred_frequency"] == "quarterly"
    assert got["Q"]["consistent"] is False
    assert got["ONE"]["inferred_frequency"] == "unknown" and got["ONE"]["consistent"] is None
