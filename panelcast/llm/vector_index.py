"""Nearest neighbours by inner product with an inverted multi-index.

Each half of a vector is quantised to its own ``CENTROIDS`` centroids, so a
vector lies in the cell of a centroid pair.  A query walks the pairs by summed
distance (the negative inner product with both centroids) with a heap, until
the cells seen hold ``SHARE`` of all vectors and enough for the answer.
Entries of those cells are then reranked on the original vectors.

The codebooks are fitted on at most ``SAMPLE_ROWS`` vectors, every vector is
indexed.  Vectors travel in chunks of bounded size and queries stream past
them, so neither a crowded cell nor many queries fill a task.

Defined cases: vectors that are null, all zero, of another length than most,
or hold a null or non-finite component take no part.  Equal scores are
ordered by the smaller id.  Rows repeating an id are neighbours of their own,
but one query, with the smallest of their vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.session import reliable_checkpoint, ship_library

CENTROIDS = 64
SHARE = 0.6
SAMPLE_ROWS = 16_384
CHUNK_ROWS = 8_192
_PAIRS_AT_ONCE = 1 << 20


def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, v) of the vectors that take part, as doubles."""
    rows = df.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("v"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.where("vec_id is not null and v is not null").where(F.coalesce(fine, F.lit(False)))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual["n"] if usual else 0))


def codebook(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids of the rows of ``x``."""
    centres = x[np.random.default_rng(3).choice(len(x), k, replace=False)]
    for _ in range(rounds):
        nearest = np.argmin((centres ** 2).sum(axis=1) - 2 * x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        counts = np.bincount(nearest, minlength=k)[:, None]
        centres = np.where(counts, sums / np.maximum(counts, 1), centres)
    return centres


def cells_of(x: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    halves = x[:, :books[0].shape[1]], x[:, books[0].shape[1]:]
    return tuple(np.argmin((b ** 2).sum(axis=1) - 2 * h @ b.T, axis=1) for h, b in zip(halves, books, strict=True))


def nearest_cells(query: np.ndarray, books: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, wanted: int) -> np.ndarray:
    """Mask of the centroid pairs to search: in order of summed distance, until they hold ``wanted`` vectors."""
    cut = books[0].shape[1]
    first, second = -(books[0] @ query[:cut]), -(books[1] @ query[cut:])
    rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    a, b = first[rows].tolist(), second[columns].tolist()
    counts = sizes[np.ix_(rows, columns)].tolist()
    seen, held = np.zeros(sizes.shape, bool), 0
    heap = [(a[0] + b[0], 0, 0)]
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        seen[rows[i], columns[j]] = True
        held += counts[i][j]
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return seen


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(queries: np.ndarray, own: np.ndarray, allowed: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
          k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its ``k`` best allowed vectors: (row, ids, scores)."""
    rough = np.where(allowed & (own[:, None] != ids), queries @ vectors.T, -np.inf)
    at = max(rough.shape[1] - k, 0)
    least = np.partition(rough, at, axis=1)[:, at]
    for i, bound in enumerate(least):
        near = np.flatnonzero((rough[i] >= bound - 1e-9 * max(1.0, abs(bound)) if np.isfinite(bound) else np.isfinite(rough[i])))
        # Equal vectors must score equally, so ties are settled on sums taken in one fixed order.
        exact = (vectors[near] * queries[i]).sum(axis=1)
        order = np.lexsort((ids[near], -exact))[:k]
        yield i, ids[near][order], exact[order]


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of each query, itself excepted.

    Both inputs have rows (vec_id, v) as ``usable_vectors`` returns them.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    schema = "query_id long, rank int, vec_id long, score double"
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    if not rows:
        return spark.createDataFrame([], schema)
    sample = np.array([r["v"] for r in rows])
    half, size = sample.shape[1] // 2, min(CENTROIDS, max(1, len(sample) // 8))
    shared = spark.sparkContext.broadcast((codebook(sample[:, :half], size), codebook(sample[:, half:], size)))

    @F.arrow_udf("struct<a:int,b:int>")
    def cell(column: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in cells_of(_matrix(column), shared.value)], ["a", "b"])

    coded = reliable_checkpoint(vectors.withColumn("cell", cell("v")).select("vec_id", "v", "cell.a", "cell.b"), "cells")
    sizes = np.zeros((size, size), np.int64)
    for r in coded.groupBy("a", "b").count().collect():  # at most CENTROIDS squared rows
        sizes[r["a"], r["b"]] = r["count"]
    wanted = max(k + 1, int(np.ceil(SHARE * sizes.sum())))
    chunks = np.maximum(1, -(-sizes.sum(axis=1) // CHUNK_ROWS))

    @F.arrow_udf("array<struct<a:int,b:array<boolean>>>")
    def visits(column: pa.Array) -> pa.Array:
        out = []
        for query in _matrix(column):
            seen = nearest_cells(query, shared.value, sizes, wanted)
            out.append([{"a": int(a), "b": seen[a].tolist()} for a in np.flatnonzero(seen.any(axis=1))])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.list_(pa.bool_()))])))

    parts = F.element_at(F.array(*[F.lit(int(n)) for n in chunks]), F.col("a") + 1)
    entries = coded.select("a", F.pmod(F.xxhash64("vec_id"), parts).cast("int").alias("part"), F.lit(0).alias("kind"),
                           "vec_id", "v", "b", F.lit(None).cast("array<boolean>").alias("seen"))
    single = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    asked = (single.select("vec_id", "v", F.explode(visits("v")).alias("to"))
             .select(F.col("to.a").alias("a"), "vec_id", "v", F.col("to.b").alias("seen"))
             .select("a", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(1).alias("kind"),
                     "vec_id", "v", F.lit(None).cast("int").alias("b"), "seen"))

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by (a, part), the entries of a chunk before the queries that visit it."""
        key, held = None, []
        for batch in batches:
            place = np.stack([batch.column(i).to_numpy() for i in range(3)])
            cuts = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                if start == stop:
                    continue
                run, here = batch.slice(start, stop - start), tuple(place[:2, start])
                if here != key:
                    key, held = here, []
                ids, v = run.column(3).to_numpy(), _matrix(run.column(4))
                if place[2, start] == 0:
                    held.append((ids, v, run.column(5).to_numpy(zero_copy_only=False).astype(np.int64)))
                    continue
                if not held:
                    continue
                held = [tuple(np.concatenate(x) for x in zip(*held, strict=True))]
                own, entry, second = held[0]
                seen, step = _matrix(run.column(6)).astype(bool), max(1, _PAIRS_AT_ONCE // len(own))
                for at in range(0, len(ids), step):
                    part = slice(at, at + step)
                    found = list(_best(v[part], ids[part], seen[part][:, second], own, entry, k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([np.full(len(x), ids[at + i]) for i, x, _ in found])),
                         pa.array(np.concatenate([x for _, x, _ in found])),
                         pa.array(np.concatenate([s for _, _, s in found]))], ["query_id", "vec_id", "score"])

    near = (entries.union(asked).repartition("a", "part").sortWithinPartitions("a", "part", "kind")
            .mapInArrow(rerank, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
