"""Near-duplicate documents by the Jaccard similarity of their word shingles, with chosen-path trees.

1. Each text becomes its set of two-word shingles, with minwise tokens and a
   sketch of 512 bits.  Equal sets collapse to the smallest document id.
2. Each of ``TREES`` independent trees branches the sets by a minwise token
   picked for the node, and by a second one now and then, so that a similar
   pair stays together on at least one path.  Only large nodes branch again.
3. A small node is compared exhaustively by sketches.  It yields links that
   join whatever may be similar, not all pairs.  Nodes still large after
   ``LEVELS`` are compared in pairs of pieces.
4. The documents these links join are compared anew by their full sets, and
   only confirmed links count.  Connected components follow from them.

A pair at the threshold stays together in one tree with a chance of over 1/2,
so ``TREES`` lose fewer than one such pair in ten thousand.  The sketch
threshold lies five standard deviations below the expected value.

Defined cases: a null text, and one without words, has an empty set and links
with nothing.  Rows repeating a document id stay as they are and share a
component.  A row without id takes no part in linking and has no component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.joins import broadcast_if_small
from panelcast.llm.simhash_groups import components
from panelcast.session import reliable_checkpoint, ship_library

# Shared shingles, in percent of all shingles of two documents, from which these are linked.
SIMILAR_PERCENT = 80
TREES = 14
LEVELS = 4
NODE_ROWS = 1_000
# Shingles of a group that are compared in one task; a larger group is compared in pairs of pieces.
GROUP_SHINGLES = 1 << 20
TOKENS = 32
SKETCH_BITS = 512
# Differing sketch bits: for similarity s, (1 - s) / 2 of all bits on average.
_MOST_BITS = int(SKETCH_BITS * 0.1 + 5 * (SKETCH_BITS * 0.1 * 0.9) ** 0.5)
_SEED = 42
_CHUNK = 2_048
_HASHES = np.random.default_rng(_SEED).integers(0, 1 << 63, (2, SKETCH_BITS), dtype=np.uint64)
_FACTORS, _OFFSETS = _HASHES[0] | np.uint64(1), _HASHES[1]
PRINTED = "doc_id long, n_shingles long, set_key binary, tokens array<long>, sketch binary"


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct two-word shingles of a text as sorted 64-bit hashes; a single word stands for itself."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    shingles = {b" ".join(pair) for pair in zip(words, words[1:], strict=False)} if len(words) > 1 else set(words)
    return np.sort(np.array([xxh64_intdigest(s, _SEED) for s in shingles], np.uint64))


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``SKETCH_BITS`` hash functions over a set."""
    lowest = np.full(SKETCH_BITS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _CHUNK):
        lowest = np.minimum(lowest, (shingles[at:at + _CHUNK, None] * _FACTORS + _OFFSETS).min(axis=0))
    return lowest


def _printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from xxhash import xxh3_128_digest

    for batch in batches:
        sizes, keys, tokens, sketches = [], [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            lowest = minwise(shingles) if len(shingles) else None
            keys.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            tokens.append(None if lowest is None else lowest[:TOKENS].view(np.int64))
            # A middle bit of each minimum, as the low bits of a product depend on few bits of the hash.
            sketches.append(None if lowest is None else np.packbits((lowest >> np.uint64(32) & np.uint64(1)).astype(bool)).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(tokens, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            [c.split()[0] for c in PRINTED.split(", ")])


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join exactly those of ``count`` things which steps between near ones can reach.

    ``near(i, others)`` says which of the others are near ``i``.  A thing leaves
    the search once it is reached.
    """
    left = np.arange(count)
    while len(left) > 1:
        todo, left = [int(left[0])], left[1:]
        while todo and len(left):
            at = todo.pop()
            hit = near(at, left)
            reached = left[hit].tolist()
            left = left[~hit]
            todo += reached
            yield from ((at, other) for other in reached)


def _sketch_links(rows: pa.Table) -> Iterator[tuple[int, int]]:
    bits = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(rows), -1)
    return spanning_links(len(rows), lambda at, others: np.bitwise_count(bits[others] ^ bits[at]).sum(axis=1) <= _MOST_BITS)


def _confirmed_links(rows: pa.Table) -> Iterator[tuple[int, int]]:
    sets = [shingle_set(text.as_py()) for text in rows["text"]]
    sizes = np.array([len(s) for s in sets])

    def near(at: int, others: np.ndarray) -> np.ndarray:
        # Only sets of similar size can share enough.
        fit = 100 * np.minimum(sizes[others], sizes[at]) >= SIMILAR_PERCENT * np.maximum(sizes[others], sizes[at])
        for i in np.flatnonzero(fit):
            shared = len(np.intersect1d(sets[at], sets[others[i]], assume_unique=True))
            fit[i] = shared and 100 * shared >= SIMILAR_PERCENT * (sizes[at] + sizes[others[i]] - shared)
        return fit

    return spanning_links(len(rows), near)


def _links_by_group(rows: DataFrame, find: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) between the ``doc``s of each (node, low, high), as ``find`` gives them by position."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            keys = np.stack([held[c].to_numpy() for c in ("node", "low", "high")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            yield links(held, cuts)
            held = held.slice(cuts[-1])
        if held is not None:
            yield links(held, [0, len(held)])

    def links(table: pa.Table, cuts: list[int]) -> pa.RecordBatch:
        table, docs, left, right = table.combine_chunks(), table["doc"].to_numpy(), [], []
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if stop - start > 1:
                for a, b in find(table.slice(start, stop - start)):
                    left.append(docs[start + a])
                    right.append(docs[start + b])
        return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return (rows.repartition("node", "low", "high").sortWithinPartitions("node", "low", "high", "doc")
            .mapInArrow(search, "a long, b long"))


def in_pieces(rows: DataFrame, pieces: Column) -> DataFrame:
    """``rows`` with ``low`` and ``high``: each pair of a node's pieces, so that any two rows meet in one."""
    own = F.pmod(F.xxhash64("doc"), pieces).cast("int")
    return (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), pieces.cast("int") - 1)))
            .withColumn("low", F.least("own", "other").cast("long"))
            .withColumn("high", F.greatest("own", "other").cast("long")).drop("own", "other"))


def branch(rows: DataFrame) -> DataFrame:
    """The child nodes (node, doc) of ``rows`` (node, doc, tokens): one token's value each, and in a quarter of the nodes a second's.

    With 1.25 tokens on average, a pair of similarity 0.8 shares one child on average.
    """
    def pick(n: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(n)), F.lit(TOKENS)).cast("int")

    def child(at: Column) -> Column:
        return F.xxhash64("node", at, F.get("tokens", at))

    second = F.pmod(F.xxhash64("node", F.lit(2)), F.lit(4)) == 0
    children = F.when(second & (pick(0) != pick(1)), F.array(child(pick(0)), child(pick(1)))).otherwise(F.array(child(pick(0))))
    return rows.select(F.explode(children).alias("node"), "doc")


def similar_by_sketch(sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar sets of ``sets`` (doc, tokens, sketch), and some that are less so."""
    spread = sets.select("doc", "tokens", F.explode(F.array(*map(F.lit, range(TREES)))).alias("node"))
    small, level = [], 1
    while True:
        nodes = reliable_checkpoint(branch(spread), "nodes")
        # Written before the join, so that a node with very many rows can be split over tasks there.
        counts = reliable_checkpoint(nodes.groupBy("node").agg(F.count("*").alias("rows")).where("rows > 1"), "node-sizes")
        sized = nodes.join(counts, "node")
        small.append(sized.where(F.col("rows") <= NODE_ROWS))
        large = reliable_checkpoint(sized.where(F.col("rows") > NODE_ROWS), "large-nodes")
        if level == LEVELS or large.isEmpty():
            break
        spread, level = large.select("node", "doc").join(sets.select("doc", "tokens"), "doc"), level + 1
    found = large
    for part in small:
        found = found.union(part)
    dealt = in_pieces(found, F.ceil(F.col("rows") / NODE_ROWS))
    return _links_by_group(dealt.join(sets.select("doc", "sketch"), "doc").select("node", "low", "high", "doc", "sketch"), _sketch_links)


def confirmed_links(docs: DataFrame, sizes: DataFrame, possible: DataFrame) -> DataFrame:
    """Links (a, b) between similar documents, found within the groups that ``possible`` links join.

    ``sizes`` holds (doc, n_shingles) of each document to compare.
    """
    joined = reliable_checkpoint(components(possible), "possible-groups")
    members = joined.union(joined.select("component", "component").distinct()).toDF("doc", "node")
    sized = reliable_checkpoint(members.join(sizes, "doc"), "group-members")
    pieces = sized.groupBy("node").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("pieces"))
    dealt = in_pieces(sized.join(pieces, "node"), F.col("pieces")).select("doc", "node", "low", "high")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    return _links_by_group(texts.join(broadcast_if_small(dealt), "doc").select("node", "low", "high", "doc", "text"), _confirmed_links)


def similar_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text, ...)."""
    ship_library(docs.sparkSession)
    printed = reliable_checkpoint(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_printed, PRINTED), "shingle-sets")
    alike = (printed.where("doc_id is not null and set_key is not null").groupBy("set_key")
             .agg(F.min_by(F.struct("n_shingles", "tokens", "sketch"), "doc_id").alias("s"), F.min("doc_id").alias("doc")))
    sets = reliable_checkpoint(alike.select("set_key", "doc", "s.*"), "distinct-sets")
    links = confirmed_links(docs, sets.select("doc", "n_shingles").distinct(), similar_by_sketch(sets))
    # Written before the join, so that a set with very many copies can be split over tasks there.
    grouped = reliable_checkpoint(
        sets.select("set_key", "doc").join(components(links), F.col("doc") == F.col("node"), "left")
        .select("set_key", F.coalesce("component", "doc").alias("component")), "set-groups")
    return (printed.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))
