"""Mixing a corpus to target domain weights when documents belong to several domains.

A naive Bayes classifier over hashed words, learned from a labelled table,
gives each document a posterior over the domains.  Least squares with bounds
then find a rate for each document (how often it should appear), so that the
expected tokens of every domain match its target, or come as near as the
documents and the bounds allow; a target out of reach is logged.  The upper
bound keeps a few short texts, whose posteriors are sharp, from being repeated
over and over.  The fit takes Newton steps on the dual problem, which has one
unknown for each domain: its pull on the documents.  Each step is a distributed
aggregate of a domains x domains matrix; a document's rate follows from its
posterior and the pulls.

Everything runs as DataFrame operations.  The classifier is fitted on at most
``SAMPLE_ROWS`` labelled documents, chosen by a hash of their id; posteriors,
token counts and rates cover all documents and whole texts.

Defined cases: a document without words gets the prior as its posterior and
no tokens; rows repeating a document id count together and share a rate; a
labelled row without domain is ignored.  With no labelled document at all,
everything belongs to one domain called ``unknown``.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import reliable_checkpoint

log = logging.getLogger(__name__)

SAMPLE_ROWS = 20_000
# A document appears this often at most, unless the caller sets another bound.
MOST_RATE = 5.0
WORD_BUCKETS = 4_096
# A posterior weighs the average word as if the text had this many words, so long texts keep soft memberships.
EVIDENCE_WORDS = 3
# The fit ends when no domain's share is further off than this, or where the least squares are reached:
# no part of the gradient is above FLAT, or rounding hides any descent even at the shortest step.
TOLERANCE = 1e-3
FLAT = 1e-5
SHORTEST_STEP = 1e-8
TIE = 1e-6


def _words(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per word of each text, as its bucket; texts without words give one row without bucket."""
    word = F.explode(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))
    return (docs.select(*keep, word.alias("word"))
            .select(*keep, F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS))).alias("bucket")))


def domain_posteriors(docs: DataFrame, labelled: DataFrame) -> tuple[DataFrame, list[str]]:
    """(doc_id, n_tokens, posterior) of each document, and the domains in the posterior's order.

    ``labelled`` has rows (doc_id, domain).
    """
    chosen = (labelled.where("domain is not null and doc_id is not null")
              .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.min("domain").alias("domain"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(SAMPLE_ROWS))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    counts = reliable_checkpoint(_words(known, "domain").groupBy("domain", "bucket").count(), "domain-words")
    totals = {r["domain"]: r["n"] for r in counts.groupBy("domain").agg(F.sum("count").alias("n")).collect()}
    domains = sorted(totals) or ["unknown"]
    everything = sum(totals.values()) or 1

    def evidence(domain: str) -> Column:
        seen = F.coalesce(F.sum(F.when(F.col("domain") == domain, F.col("count"))), F.lit(0))
        return F.log((seen + 1) / F.lit(totals.get(domain, 0) + WORD_BUCKETS))

    model = (counts.sparkSession.range(WORD_BUCKETS).withColumnRenamed("id", "word_bucket")
             .join(counts, F.col("word_bucket") == F.col("bucket"), "left")
             .groupBy("word_bucket").agg(*[evidence(d).alias(f"l{i}") for i, d in enumerate(domains)]))
    n = F.count("bucket")
    scores = (_words(docs, "doc_id").join(F.broadcast(model), F.col("bucket") == F.col("word_bucket"), "left")
              .groupBy("doc_id").agg(n.alias("n_tokens"), *[
                  (F.log(F.lit((totals.get(d, 0) + 1) / (everything + len(domains))))
                   + EVIDENCE_WORDS * F.coalesce(F.sum(f"l{i}") / n, F.lit(0.0))).alias(f"s{i}")
                  for i, d in enumerate(domains)]))
    logs = F.array(*[F.col(f"s{i}") for i in range(len(domains))])
    parts = scores.select("doc_id", "n_tokens", F.transform(logs, lambda s: F.exp(s - F.array_max(logs))).alias("e"))
    total = F.aggregate("e", F.lit(0.0), lambda a, b: a + b)
    return parts.select("doc_id", "n_tokens", F.transform("e", lambda e: e / total).alias("posterior")), domains


def document_rates(posteriors: DataFrame, domains: list[str], weights: dict[str, float] | None = None,
                   flatten: float | None = None, least_rate: float = 0.0,
                   most_rate: float = float("inf")) -> DataFrame:
    """``posteriors`` with each document's ``rate``, fitted to target weights of the domains.

    ``weights`` gives the share of tokens each domain should have (those left
    out: none); without it all shares are equal, or, with ``flatten``, follow
    the present shares to that power.  The total stays that of the corpus,
    or grows as far as ``least_rate`` needs: a least rate of 1 only repeats
    documents and drops none.  No rate is above ``most_rate``, which is 1 at least.
    """
    n_domains = len(domains)

    least, most = F.lit(float(least_rate)), F.lit(float(most_rate))

    def unbounded(pull: np.ndarray) -> Column:
        return F.lit(1.0) - sum((F.col("posterior")[i] * F.lit(float(x)) for i, x in enumerate(pull)), F.lit(0.0))

    def rate(pull: np.ndarray) -> Column:
        return F.least(most, F.greatest(least, unbounded(pull)))

    def measure(pull: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Domain shares under these rates, how they answer to ``pull``, and the dual's part that depends on documents."""
        rated = posteriors.select("n_tokens", "posterior", unbounded(pull).alias("free"), rate(pull).alias("rate"))
        part = F.col("n_tokens") * F.col("p")
        moves = F.when((F.col("free") > least) & (F.col("free") < most), part).otherwise(F.lit(0.0))
        rows = rated.select("*", F.posexplode("posterior").alias("i", "p")).groupBy("i").agg(
            F.sum(part).alias("all"), F.sum(part * F.col("rate")).alias("share"),
            F.sum(part * F.col("rate") * (F.col("free") - F.col("rate") / 2)).alias("dual"),
            F.array(*[F.sum(moves * F.col("posterior")[j]) for j in range(n_domains)]).alias("answer")).collect()
        total = sum(r["all"] or 0.0 for r in rows) or 1.0
        share, answer = np.zeros(n_domains), np.zeros((n_domains, n_domains))
        for r in rows:
            share[r["i"]], answer[r["i"]] = (r["share"] or 0.0) / total, np.array(r["answer"], float) / total
        return share, answer, sum(r["dual"] or 0.0 for r in rows) / total

    pull = np.zeros(n_domains)
    share, answer, dual = measure(pull)
    present = share / max(1.0, least_rate)
    if not present.any():
        return posteriors.withColumn("rate", rate(pull))
    if weights is None:
        wanted = np.array([x ** flatten if x > 0 else 0.0 for x in present]) if flatten is not None else np.ones(n_domains)
    else:
        wanted = np.array([weights.get(d, 0.0) for d in domains], float)
    target = wanted / (wanted.sum() or 1)
    if least_rate > 0:
        target = target * max([1.0, *(least_rate * x / t for x, t in zip(present, target, strict=True) if t > 0)])

    # Squares are weighted by 1 / present share; TIE keeps rates near 1 where the targets leave a choice.
    tie = TIE * np.maximum(present, 1e-9)
    value = dual + target @ pull
    while np.abs(share - target).max() > TOLERANCE:
        gradient = target + tie * pull - share
        if np.abs(gradient).max() <= FLAT:
            break
        step = -np.linalg.solve(answer + np.diag(tie), gradient)
        size = 1.0
        while True:
            tried = pull + size * step
            share, answer, dual = measure(tried)
            lower = dual + target @ tried + tie @ tried ** 2 / 2
            if lower <= value + 1e-4 * size * (gradient @ step) or size < SHORTEST_STEP:
                break
            size /= 2
        if size < SHORTEST_STEP:
            break
        pull, value = tried, lower
    missed = {d: (round(float(s), 4), round(float(t), 4)) for d, s, t in zip(domains, share, target, strict=True) if abs(s - t) > TOLERANCE}
    if missed:
        log.warning("domains that cannot reach their target, with the share reached and the target: %s", missed)
    return posteriors.withColumn("rate", rate(pull))


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None,
                  flatten: float | None = None, least_rate: float = 0.0, most_rate: float = MOST_RATE) -> DataFrame:
    """(doc_id, n_tokens, domain, posterior, rate, copies) of each document.

    ``copies`` is the rate rounded up or down, by a hash of the id, so that
    it equals the rate on average.
    """
    posteriors, domains = domain_posteriors(docs, labelled)
    rated = document_rates(reliable_checkpoint(posteriors, "posteriors"), domains, weights, flatten, least_rate, most_rate)
    names = F.array(*[F.lit(d) for d in domains])
    luck = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return rated.select(
        "doc_id", "n_tokens",
        F.element_at(names, F.array_position("posterior", F.array_max("posterior")).cast("int")).alias("domain"),
        F.map_from_arrays(names, "posterior").alias("posterior"), "rate",
        (F.floor("rate") + (luck < F.col("rate") - F.floor("rate")).cast("long")).alias("copies"))
