"""Sorting stored rows into those a table with enforced constraints would hold, and the rest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.expressions import nan_to_null
from panelcast.operators.quality import TABLE_RULES


def grade_rows(name: str, rows: DataFrame, latest: Column, catalog: DataFrame | None = None) -> DataFrame:
    """``rows`` of table ``name`` with an ``outcome`` and ``n``, the number of source rows it stands for.

    The first that applies: ``too_long`` (a text over its limit), ``orphan``
    (no row in ``catalog``, when given), ``superseded`` (another row of its key
    is kept) or ``kept``.  Of the rows of a key the greatest in ``latest`` is
    kept; a key with a NULL keeps none.  NaN reads as NULL.  Copies are counted
    before they travel, so a pile of them costs no more than one row, and the
    rows of a key are compared in place rather than joined with the one chosen.
    """
    rules, doubles = TABLE_RULES[name], [c for c, kind in rows.dtypes if kind == "double"]
    key = rules["key"]
    distinct = rows.withColumns({c: nan_to_null(F.col(c)) for c in doubles}).groupBy(*rows.columns).agg(F.count("*").alias("n"))
    long = reduce(lambda a, b: a | b, [F.coalesce(F.char_length(c) > limit, F.lit(False))
                                       for c, limit in rules["max_chars"].items()], F.lit(False))
    graded = distinct.withColumn("outcome", F.when(long, "too_long"))
    if catalog is not None:
        known = catalog.select("panel", "series_id", F.lit(True).alias("known")).distinct()
        graded = (graded.join(known, ["panel", "series_id"], "left")
                  .withColumn("outcome", F.coalesce("outcome", F.when(F.col("known").isNull(), "orphan"))).drop("known"))
    whole_key = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("outcome").isNotNull(), latest.desc()))
    graded = graded.withColumn("chosen", F.col("outcome").isNull() & whole_key & (rank == 1))
    # Of the copies of a kept row, one is kept.
    shares = F.when(F.col("chosen"), F.array(F.struct(F.lit("kept").alias("outcome"), F.lit(1).cast("long").alias("n")),
                                             F.struct(F.lit("superseded").alias("outcome"), (F.col("n") - 1).alias("n"))))
    whole = F.array(F.struct(F.coalesce("outcome", F.lit("superseded")).alias("outcome"), F.col("n")))
    return (graded.select(*rows.columns, F.explode(F.coalesce(shares, whole)).alias("share"))
            .select(*rows.columns, "share.outcome", "share.n").where("n > 0"))
