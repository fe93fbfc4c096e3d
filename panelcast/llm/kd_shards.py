"""Shards of nearly equal bytes by k-d tree partitioning.

Documents with equal texts stay together.  Each group of them is a point in
three metadata dimensions (length, source and language), weighted by its
bytes.  The tree splits a node at the weighted median of its widest dimension
until every leaf has the target size.  The driver holds only the tree and,
for a split, the weights of at most ``STEPS`` positions per node.  Points with
equal position are cut by a hash of their text, so a common source or length
does not unbalance a split.

A group larger than a whole shard gets a shard of its own, and the rest is
split evenly over the others.

Defined cases: a null text counts as empty and weighs one byte, a null source
or language is a value like any other, and an empty table has no rows.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.session import reliable_checkpoint

STEPS = 4_096
DIMENSIONS = ("length", "source", "language")
NUMBERED_PARTS = 256
_GROUP = ("text_hash", "text_crc32", "size")


@dataclass
class Node:
    """A box of the tree: ``shards`` shards from ``first`` on, cut in two unless it is a leaf."""

    first: int
    shards: int
    dimension: str | None = None
    cut: int = 0
    tie: int = 0
    low: Node | None = None
    high: Node | None = None

    def leaves(self) -> list[Node]:
        return [self] if self.low is None else self.low.leaves() + self.high.leaves()

    def shard(self) -> Column:
        """The first shard of the leaf a point lies in."""
        if self.low is None:
            return F.lit(self.first)
        at = F.col(self.dimension)
        below = (at < self.cut) | ((at == self.cut) & (F.col("tie") < self.tie))
        return F.when(below, self.low.shard()).otherwise(self.high.shard())


def _points(slim: DataFrame) -> DataFrame:
    """One row per distinct text: its weight and its position in each dimension."""
    groups = slim.groupBy(*_GROUP).agg(F.sum("size").alias("weight"), F.min("source").alias("s"), F.min("lang").alias("l"))

    def spread(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(STEPS)).cast("int")

    return groups.select(*_GROUP, "weight", F.least(F.lit(STEPS - 1), F.floor(F.log2("size") * 128)).cast("int").alias("length"),
                         spread("s").alias("source"), spread("l").alias("language"),
                         F.pmod(F.shiftright("text_hash", 20), F.lit(STEPS)).cast("int").alias("tie"))


def _halfway(weights: list[tuple[int, int]], share: float, before: int, total: int) -> tuple[int, int]:
    """Position at which the running weight passes ``share`` of ``total``, and the weight before it."""
    for at, weight in sorted(weights):
        if before + weight >= share * total:
            return at, before
        before += weight
    return STEPS, before


def build_tree(points: DataFrame, first: int, shards: int) -> Node:
    """Split until each leaf holds one shard."""
    root = Node(first, shards)
    while todo := {n.first: n for n in root.leaves() if n.shards > 1}:
        here = points.withColumn("node", root.shard()).where(F.col("node").isin(*todo))
        widths = {r["node"]: r for r in here.groupBy("node").agg(
            F.sum("weight").alias("total"), *[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).collect()}
        for key, node in todo.items():
            node.dimension = max(DIMENSIONS, key=lambda d: widths[key][d]) if key in widths else DIMENSIONS[0]
        at = F.lit(0)
        for key, node in todo.items():
            at = F.when(F.col("node") == key, F.col(node.dimension)).otherwise(at)
        sums: dict[int, list] = {key: [] for key in todo}
        for r in here.groupBy("node", at.alias("at")).agg(F.sum("weight").alias("w")).collect():
            sums[r["node"]].append((r["at"], r["w"]))
        before, border = {}, F.lit(False)
        for key, node in todo.items():
            total = widths[key]["total"] if key in widths else 0
            node.cut, before[key] = _halfway(sums[key], (node.shards // 2) / node.shards, 0, total)
            border = border | ((F.col("node") == key) & (F.col(node.dimension) == node.cut))
        ties: dict[int, list] = {key: [] for key in todo}
        for r in here.where(border).groupBy("node", "tie").agg(F.sum("weight").alias("w")).collect():
            ties[r["node"]].append((r["tie"], r["w"]))
        for key, node in todo.items():
            total, left = widths[key]["total"] if key in widths else 0, node.shards // 2
            node.tie = _halfway(ties[key], left / node.shards, before[key], total)[0] + 1
            node.low, node.high = Node(node.first, left), Node(node.first + left, node.shards - left)
    return root


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of each row of ``docs`` (doc_id, text, lang, source, ...).

    ``size`` is the text's UTF-8 bytes plus one.  Slots number the documents of
    a shard from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    slim = reliable_checkpoint(docs.select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "sizes")
    points = reliable_checkpoint(_points(slim), "points")
    rest, own = points.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0], []
    for r in points.where(F.col("weight") > rest / shards).orderBy(F.desc("weight"), *_GROUP).limit(shards - 1).collect():
        if r["weight"] * (shards - len(own)) > rest:
            own.append(r)
            rest -= r["weight"]
    alone = [(F.col("text_hash") == r["text_hash"]) & (F.col("text_crc32") == r["text_crc32"]) & (F.col("size") == r["size"])
             for r in own]
    others = points.where(~alone_any) if (alone_any := _any(alone)) is not None else points
    shard = build_tree(others, len(own), shards - len(own)).shard()
    for i, same in enumerate(alone):
        shard = F.when(same, F.lit(i)).otherwise(shard)
    placed = reliable_checkpoint(
        slim.select("doc_id", *_GROUP).join(points.select(*_GROUP, shard.alias("shard")), list(_GROUP))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(NUMBERED_PARTS)).cast("int")), "placed")
    # A shard is numbered part by part; the parts' sizes say where each begins.
    running = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").count().withColumn("start", F.coalesce(F.sum("count").over(running), F.lit(0)))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_hash")
    return (placed.withColumn("nth", F.row_number().over(within) - 1)
            .join(F.broadcast(starts.drop("count")), ["shard", "part"])  # at most shards times NUMBERED_PARTS rows
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth")).cast("long").alias("slot")))


def _any(conditions: list[Column]) -> Column | None:
    out = None
    for c in conditions:
        out = c if out is None else out | c
    return out
