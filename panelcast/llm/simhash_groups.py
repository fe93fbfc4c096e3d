"""Near-duplicate documents by SimHash fingerprints and BK-trees.

1. Each text becomes a 64-bit SimHash of its four-word shingles.
2. Equal fingerprints collapse to one, represented by the smallest document id.
3. Fingerprints at most ``RADIUS`` bits apart agree on two of six bit blocks,
   whichever bits differ.  So each is dealt to 15 shards, one for each pair of
   blocks, and any link lies in a shard of its own.
4. Each shard holds its fingerprints in a BK-tree, whose edges are keyed by
   the Hamming distance to the parent, and a search follows only edges within
   the radius.  A fingerprint leaves the tree once it is reached, so a shard
   yields the links of a spanning forest, never all pairs.
5. The links of all shards are joined into connected components.

A shard with over ``SHARD_ROWS`` fingerprints is dealt out as pairs of
pieces, each with a tree of its own, so no task holds an unbounded shard.

Defined cases: a null or empty text has fingerprint zero and links like any
other; rows repeating a document id stay as they are and share a component;
a row without id takes no part in linking and has no component.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import reliable_checkpoint, ship_library

SHINGLE_WORDS = 4
RADIUS = 4
SHARD_ROWS = 50_000
# Width of the six bit blocks, from the lowest bit up.
_BLOCKS = (11, 11, 11, 11, 10, 10)
_SEED = 42
_BLANK = re.compile(rb"[ \t-\r]")
_PART_BYTES = 1 << 20


def _words(data: bytes) -> Iterator[list[bytes]]:
    """The words of ``data``, in lists of bounded size."""
    at = 0
    while at < len(data):
        cut = _BLANK.search(data, at + _PART_BYTES)
        stop = cut.start() if cut else len(data)
        yield data[at:stop].split()
        at = stop


def simhash(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles: a bit is set if over half of their hashes have it."""
    from xxhash import xxh64_intdigest

    ones, total, tail = np.zeros(64, np.int64), 0, []
    for words in _words(text.encode("utf-8", "surrogatepass").lower()):
        words = tail + words
        if len(words) < shingle:
            tail = words
            continue
        hashes = [xxh64_intdigest(b" ".join(s), _SEED) for s in zip(*(words[i:] for i in range(shingle)), strict=False)]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
        tail = words[len(words) - shingle + 1:]
    if not total:
        return xxh64_intdigest(b" ".join(tail), _SEED) if tail else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


class BKTree:
    """Integers by Hamming distance; ``take`` finds and removes those within a radius."""

    def __init__(self, values: list[int]):
        self.values = values
        self.edges: list[dict[int, int]] = [{} for _ in values]
        self.parent = [-1] * len(values)
        self.live = [1] * len(values)  # values not yet taken, in the subtree
        self.taken = [False] * len(values)
        for i in range(1, len(values)):
            node = 0
            while True:
                self.live[node] += 1
                d = (values[i] ^ values[node]).bit_count()
                if d not in self.edges[node]:
                    self.edges[node][d] = i
                    self.parent[i] = node
                    break
                node = self.edges[node][d]

    def remove(self, i: int) -> None:
        self.taken[i] = True
        while i >= 0:
            self.live[i] -= 1
            i = self.parent[i]

    def take(self, value: int, radius: int) -> list[int]:
        found, todo = [], [0]
        while todo:
            node = todo.pop()
            if not self.live[node]:
                continue
            d = (value ^ self.values[node]).bit_count()
            if d <= radius and not self.taken[node]:
                found.append(node)
            todo += [child for key, child in self.edges[node].items() if d - radius <= key <= d + radius]
        for node in found:
            self.remove(node)
        return found


def spanning_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links (by index) that join exactly the values reachable in steps of at most ``radius`` bits."""
    if len(values) == 2:
        if (values[0] ^ values[1]).bit_count() <= radius:
            yield 0, 1
        return
    tree = BKTree(values)
    for start in range(len(values)):
        if tree.taken[start]:
            continue
        tree.remove(start)
        todo = [start]
        while todo:
            reached = tree.take(values[todo.pop()], radius)
            todo += reached
            yield from ((start, i) for i in reached)


def _simhash(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([simhash(t.as_py() or "") for t in texts], np.uint64).view(np.int64))


def simhash_column(spark: SparkSession, text: Column) -> Column:
    """The 64-bit SimHash of a text column, as a signed long."""
    ship_library(spark)
    return F.arrow_udf(_simhash, "long")(text)


def _shard_keys(fp: Column) -> Column:
    """One key for each pair of blocks: the pair's number and the bits of both."""
    starts = [sum(_BLOCKS[:i]) for i in range(len(_BLOCKS))]
    bits = [F.shiftrightunsigned(fp, s).bitwiseAND((1 << w) - 1) for s, w in zip(starts, _BLOCKS, strict=True)]
    return F.array(*[F.lit(n << 22) + F.shiftleft(bits[a], 11) + bits[b]
                     for n, (a, b) in enumerate(combinations(range(len(_BLOCKS)), 2))])


def _links_in_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning links of each run of rows with equal (key, low, high)."""
    held = None
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        rows = rows if held is None else np.concatenate([held, rows], axis=1)
        cuts = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1
        last = cuts[-1] if len(cuts) else 0
        held = rows[:, last:]
        yield _run_links(rows[:, :last], cuts[:-1])
    if held is not None:
        yield _run_links(held, np.empty(0, np.int64))


def _run_links(rows: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
    edges = np.concatenate([[0], cuts, [rows.shape[1]]]).astype(np.int64)
    left, right = [], []
    for i in np.flatnonzero(np.diff(edges) > 1):
        fps, docs = rows[3:, edges[i]:edges[i + 1]].tolist()
        for a, b in spanning_links([fp & 0xFFFFFFFFFFFFFFFF for fp in fps], RADIUS):
            left.append(docs[a])
            right.append(docs[b])
    return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def near_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) between documents whose fingerprints differ in at most ``RADIUS`` bits.

    ``distinct`` has one row (fp, doc) per fingerprint.  The links span the
    same components as all pairs within the radius would.
    """
    keyed = distinct.select(F.explode(_shard_keys(F.col("fp"))).alias("key"), "fp", "doc")
    large = (keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > SHARD_ROWS)
             .select("key", F.ceil(F.col("n") / SHARD_ROWS).cast("int").alias("pieces")))
    pieces = F.coalesce("pieces", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), pieces).cast("int")
    dealt = (keyed.join(large, "key", "left")
             .select("key", "fp", "doc", own.alias("own"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("other"))
             .select("key", F.least("own", "other").cast("long").alias("low"),
                     F.greatest("own", "other").cast("long").alias("high"), "fp", "doc"))
    return (dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "doc")
            .mapInArrow(_links_in_shards, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    Each round hooks every node's neighbours to its smallest neighbour, first
    the larger ones and then the smaller ones, until each component is a star.
    Every round is written to the shared checkpoint folder.
    """
    def stars(edges: DataFrame, larger: bool) -> DataFrame:
        pairs = edges.union(edges.select("b", "a")) if larger else edges
        # Written before the join, so that a node with very many neighbours can be split over tasks there.
        lowest = reliable_checkpoint(
            pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "lowest")
        hooked = pairs.join(lowest, "a")
        if larger:
            out = hooked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = hooked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest)
        return out.where("a > b").distinct()

    def digest(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = reliable_checkpoint(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = digest(edges)
    while before[0]:
        edges = reliable_checkpoint(stars(stars(edges, True), False), "stars")
        after = digest(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text, ...)."""
    printed = reliable_checkpoint(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                    simhash_column(docs.sparkSession, F.col("text")).alias("fp")), "simhash")
    distinct = printed.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("doc"))
    # Written before the join, so that a fingerprint with very many documents can be split over tasks there.
    grouped = reliable_checkpoint(
        distinct.join(components(near_links(distinct)), F.col("doc") == F.col("node"), "left")
        .select(F.col("fp").alias("print"), F.coalesce("component", "doc").alias("component")), "fingerprint-groups")
    return (printed.join(grouped, F.col("fp") == F.col("print"), "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id")))
