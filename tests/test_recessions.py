"""Recession episodes and the model of recessions ahead."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.operators import align, recessions
from tests.frames import d, observations


def test_episodes_end_at_gaps_and_carry_their_warning(spark):
    flags = {"2020-03-01": 1.0, "2020-04-01": 1.0, "2020-05-01": None, "2020-06-01": 1.0}
    rows = [("USREC", day, x) for day, x in flags.items()]
    rows += [("DGS10", "2019-12-01", 1.0), ("DGS2", "2019-12-01", 2.0), ("INDPRO", "2020-03-01", 50.0),
             ("INDPRO", "2020-04-01", 40.0), ("UNRATE", "2020-04-01", 9.0)]
    found = recessions.recession_episodes(align.monthly_wide(observations(spark, rows), recessions.EPISODE_SERIES)).collect()
    first, second = sorted(found, key=lambda r: r["start_month"])
    assert first[1:4] == (d("2020-03-01"), d("2020-04-01"), 2) and second["n_months"] == 1
    assert first["unrate_change"] is None and first["indpro_change"] == pytest.approx(-20)
    assert (first["inversion_lead"], second["inversion_lead"]) == (3, 6)


def test_the_model_minimises_its_loss(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(2, 3, (300, 7))
    x[:, 6] = 4.0
    y = (x[:, 0] - x[:, 1] + rng.normal(0, 3, 300) > 0).astype(int)
    rows = [(*map(float, a), int(b), True) for a, b in zip(x, y, strict=True)]
    examples = spark.createDataFrame(rows, [*schemas.CONTINUOUS_FEATURES, "target", "in_training"])
    model = recessions.fit_recession_model(examples)
    w = np.array([t[2] for t in model.terms.values()])
    z = np.column_stack([(x[:, :6] - x[:, :6].mean(axis=0)) / x[:, :6].std(axis=0), np.zeros(300)])
    p = 1 / (1 + np.exp(-(model.intercept + z @ w)))
    assert abs((p - y).mean()) < 1e-6
    assert np.abs(z.T @ (p - y) / 300 + 2 * recessions.PENALTY * w).max() < 1e-6
    assert [r[0] for r in examples.select(model.probability()).collect()] == pytest.approx(p.tolist())
    assert recessions.fit_recession_model(examples.withColumn("target", F.lit(0))) is None


def test_examples_know_their_target_month(spark):
    names = schemas.CONTINUOUS_FEATURES
    rows = [("P", d(f"2021-{m:02d}-01"), *[1.0] * 7, m % 2) for m in range(1, 5)]
    features = spark.createDataFrame(rows, f"panel string, month date, {', '.join(f'{c} double' for c in names)}, recession_regime int")
    found = recessions.recession_examples(features, horizon=2, split="2021-04-01").orderBy("month").collect()
    assert [(r["target"], r["in_training"]) for r in found] == [(1, True), (0, False), (None, False), (None, False)]
