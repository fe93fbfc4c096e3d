import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import soft_mixing as sm
from tests.llm.frames import no_documents, odd_documents


def corpus(spark):
    """80 % of tokens about tea and 20 % about rust; a few documents mix both."""
    rows = [(i, "tea cup leaf pot " * 5) for i in range(160)] + [(i, "rust iron bolt nut " * 5) for i in range(160, 196)]
    rows += [(i, "tea rust cup iron " * 5) for i in range(196, 204)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs, docs.where("doc_id % 3 = 0 and doc_id < 196").select("doc_id", F.when(F.col("doc_id") < 160, "tea").otherwise("rust").alias("domain"))


@pytest.mark.parametrize("weights", [None, {"tea": 0.3, "rust": 0.7}])
def test_expected_tokens_meet_the_targets(spark, weights):
    mixed = sm.mix_documents(*corpus(spark), weights=weights)
    tokens = {r["domain"]: r["n"] for r in mixed.select("*", F.explode("posterior").alias("d", "p")).groupBy(F.col("d").alias("domain")).agg(
        F.sum(F.col("n_tokens") * F.col("rate") * F.col("p")).alias("n")).collect()}
    wanted = weights or {"tea": 0.5, "rust": 0.5}
    assert all(abs(tokens[d] / (204 * 20) - w) < 0.01 for d, w in wanted.items())
    tea = {r["doc_id"]: r["posterior"]["tea"] for r in mixed.collect()}
    assert tea[0] > 0.999 and tea[160] < 0.001 and 0.02 < tea[200] < 0.98  # the last is about both
    assert mixed.where("rate < 0 or abs(copies - rate) >= 1").count() == 0


def fitted(spark, sizes, own, weights, **bounds):
    """Posteriors, rates and resulting shares of domains with so many documents, each mostly about its own domain."""
    n = len(sizes)
    rows = [(100, [own if i == d else (1 - own) / (n - 1) for i in range(n)]) for d, size in enumerate(sizes) for _ in range(size)]
    posteriors = spark.createDataFrame(rows, "n_tokens long, posterior array<double>")
    found = sm.document_rates(posteriors, [f"d{i}" for i in range(n)], weights, **bounds).collect()
    p, rate = np.array([r["posterior"] for r in found]), np.array([r["rate"] for r in found])
    return p, rate, rate @ p / len(rate)


def test_a_dominant_domain_meets_its_target(spark):
    _, rate, shares = fitted(spark, [970, 10, 10, 10], 0.975, None)
    assert rate.min() >= 0 and np.abs(shares - 0.25).max() <= sm.TOLERANCE


def test_targets_out_of_reach_are_met_as_nearly_as_possible(spark):
    p, rate, shares = fitted(spark, [50, 30, 20], 0.8, {"d0": 1.0})
    slope = p @ ((shares - [1.0, 0.0, 0.0]) / p.mean(axis=0))
    assert np.abs(slope[rate > 0]).max() < 1e-3 and slope.min() > -1e-3  # no rate can change for the better


def plain_fit(p, target, least, most):
    """The same bounded least squares over all rates at once, by many projected gradient steps."""
    weight, rate = 1 / p.mean(axis=0), np.ones(len(p))
    step = 1 / np.linalg.norm(p * np.sqrt(weight / len(p)), 2) ** 2
    momentum, last = rate, 1.0
    for _ in range(20_000):
        new = np.clip(momentum - step * (p @ (weight * (momentum @ p / len(p) - target))), least, most)
        speed = (1 + (1 + 4 * last ** 2) ** 0.5) / 2
        momentum, rate, last = new + (last - 1) / speed * (new - rate), new, speed
    return rate @ p / len(p)


@pytest.mark.parametrize("sizes, most", [([90, 10], 5.0), ([90, 10], 2.0), ([70, 20, 10], 1.5), ([50, 50], 1.0)])
def test_no_document_exceeds_the_highest_rate(spark, caplog, sizes, most):
    p, rate, shares = fitted(spark, sizes, 0.9, None, most_rate=most)
    assert rate.max() <= most
    target = np.full(len(sizes), 1 / len(sizes))
    assert np.abs(shares - plain_fit(p, target, 0, most)).max() < 2 * sm.TOLERANCE
    assert ("cannot reach" in caplog.text) == (np.abs(shares - target).max() > sm.TOLERANCE)


def test_a_least_rate_of_one_drops_nothing(spark):
    mixed = sm.mix_documents(*corpus(spark), flatten=0.5, least_rate=1.0)
    rates = {r["domain"]: r["r"] for r in mixed.groupBy("domain").agg(F.avg("rate").alias("r")).collect()}
    assert mixed.where("copies < 1").count() == 0 and rates["rust"] > rates["tea"]


def test_odd_documents(spark):
    docs = odd_documents(spark, "domain", "bucket", "posterior")
    mixed = sm.mix_documents(docs, docs.select("doc_id", F.col("lang").alias("domain"))).collect()
    assert len(mixed) == 9 and {r["doc_id"]: r["n_tokens"] for r in mixed}[7] == 8
    unlabelled = sm.mix_documents(docs, docs.select("doc_id", F.lit(None).cast("string").alias("domain"))).collect()
    assert {r["domain"] for r in unlabelled} == {"unknown"} and {r["copies"] for r in unlabelled} == {1}
    none = no_documents(spark)
    assert sm.mix_documents(none, none.select("doc_id", F.col("lang").alias("domain"))).count() == 0
