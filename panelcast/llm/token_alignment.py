"""Aligning the tokens that two tokenizers cut the same text into.

Each tokenizer's tokens are placed by the byte offsets where they end.  Offsets
where tokens of both end cut the text into groups.  Most groups hold one token
of each, so the two lists of ends run in parallel for long stretches, at a
fixed shift between their indexes.  ``aligned_groups`` skips such a stretch by
comparing slices of doubling length, resolves the irregular group behind it
token by token, and goes on at the new shift.

Two tokens are linked where their bytes overlap.  How often the corpus links a
pair of ids tells real correspondences from chance ones.  The counts are looked
up in two ways: the frequent pairs, at most ``FREQUENT_PAIRS`` of them, are
broadcast, and the rest, none of which is hot, are joined by a shuffle.

Defined cases: a null or empty text, and one whose tokens of either side do not
give back its bytes (after normalisation, for instance), has no tokens.  Rows
repeating a document id are separate documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import reliable_checkpoint, ship_library

# Most id pairs broadcast, at some 24 bytes each.
FREQUENT_PAIRS = 1 << 19
# Words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 300_000
# The split pattern of byte-level vocabularies, for characters up to U+024F: contractions, then
# letters, numbers and other signs with an optional space before them, then blanks.
_OTHER_SCRIPT = re.compile("[^\\0-\u024F]")
_LETTER, _NUMBER, _BLANK = "A-Za-zªµºÀ-ÖØ-öø-\u024F", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_LATIN_WORD = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_BLANK}{_LETTER}{_NUMBER}]+"
                         rf"|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
CODED = ("row_key long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "link_a array<int>, link_b array<int>, times array<int>")


@dataclass
class Side:
    """One tokenizer: how it encodes a text, the bytes of each id, and the sign that ends its ids in a group."""

    encode: Callable[[str], list[int]]
    token_bytes: list[bytes]
    stop: str

    def __post_init__(self):
        self.sizes = np.array([len(t) for t in self.token_bytes], np.int64)
        self.names = np.array([f"{i}{sign}" for i in range(len(self.token_bytes)) for sign in (",", self.stop)], object)

    def gives(self, ids: list[int], data: bytes) -> bool:
        return b"".join([self.token_bytes[i] for i in ids]) == data


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def byte_level_side(definition: str) -> Side:
    """A byte-level BPE from the text of its JSON file, which encodes a text with a space before it.

    Special tokens count as plain text.  Most of the tokenizer's time goes into
    splitting, so texts in Latin script are split here, by the same rule, and
    the ids of recurring words are remembered.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    alphabet, model, known = byte_level_alphabet(), tokenizer.model, {}
    letter_of = {b: c for c, b in alphabet.items()}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]

    def encode(text: str) -> list[int]:
        if _OTHER_SCRIPT.search(text):
            return tokenizer.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        words = _LATIN_WORD.findall(" " + text)
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            # Tuples, as the garbage collector would walk through as many lists again and again.
            known[word] = tuple([t.id for t in model.tokenize(word.encode().decode("latin-1").translate(letter_of))])
        return list(chain.from_iterable([known[word] for word in words]))

    return Side(encode, [bytes(alphabet.get(c, 0x20) for c in name) for name in names], "|")


def piece_side(model: bytes) -> Side:
    """A piece vocabulary with byte fallback, which puts a space before the text by itself."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def data(i: int) -> bytes:
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    return Side(lambda text: pieces.encode(text, num_threads=1), [data(i) for i in range(pieces.get_piece_size())],
                ";")


def aligned_groups(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Slices (from_a, to_a, from_b, to_b) that end at a common offset.

    ``a`` and ``b`` are rising end offsets with the same last one.  Where the
    first tokens of a slice end together, it is a stretch of one-to-one groups;
    otherwise it is one irregular group.
    """
    count, i, shift = len(a), 0, 0
    a, b = [*a, -1], [*b, -2]  # unequal ends, so that no comparison runs past the last token
    while True:
        start, step = i, 1
        while a[i:i + step] == b[i + shift:i + shift + step]:
            i += step
            step += step
        while step > 1:  # the first difference lies within the last step
            step //= 2
            if a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        if i > start:
            yield start, i, start + shift, i + shift
        if i == count:
            return
        start, first = i, i + shift
        j = first
        while (gap := a[i] - b[j]):
            if gap < 0:
                i += 1
            else:
                j += 1
        i, j = i + 1, j + 1
        yield start, i, first, j
        shift = j - i


def overlapping(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of tokens whose bytes overlap, from their end offsets.

    Each stretch between neighbouring ends, of either side, belongs to one pair.
    """
    ends = np.sort(np.concatenate([a, b]), kind="stable")
    ends = ends[np.diff(ends, prepend=-1) > 0]
    return np.searchsorted(a, ends), np.searchsorted(b, ends)


@dataclass
class Alignment:
    """Tokens, groups and links of one text."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: np.ndarray  # the distinct linked pairs, (first id << 32) + second id, in order
    times: np.ndarray  # how often each is linked


def align(text: str | None, left: Side, right: Side) -> Alignment | None:
    """The alignment of ``text``, or None if it has no tokens by the rules above."""
    if not text:
        return None
    data = (" " + text).encode("utf-8", "surrogatepass")
    ids_a, ids_b = left.encode(text), right.encode(text)
    if not left.gives(ids_a, data) or not right.gives(ids_b, data):
        return None
    array_a, array_b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
    ends_a, ends_b = left.sizes[array_a].cumsum(), right.sizes[array_b].cumsum()
    a, b = ends_a.tolist(), ends_b.tolist()
    last_a, last_b = bytearray(len(a)), bytearray(len(b))  # which tokens end a group
    for i, i_end, j, j_end in aligned_groups(a, b):
        if a[i] == b[j]:
            last_a[i:i_end] = last_b[j:j_end] = b"\1" * (i_end - i)
        else:
            last_a[i_end - 1] = last_b[j_end - 1] = 1
    stops_a, stops_b = np.frombuffer(last_a, np.uint8), np.frombuffer(last_b, np.uint8)
    at_a, at_b = overlapping(ends_a, ends_b)
    pairs, times = np.unique((array_a[at_a] << 32) + array_b[at_b], return_counts=True)
    groups = group_text(left.names[2 * array_a + stops_a], right.names[2 * array_b + stops_b], stops_a, stops_b)
    return Alignment(len(ids_a), len(ids_b), int(stops_a.sum()), groups, pairs, times)


def group_text(names_a: np.ndarray, names_b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray) -> str:
    """The groups as text, like ``a1,a2|b1;a3|b2,b3``: those of the first side stand before those of the second."""
    out = np.empty(len(names_a) + len(names_b), object)
    before_a = np.concatenate([[0], np.flatnonzero(stops_b) + 1])[np.cumsum(stops_a) - stops_a]
    before_b = (np.flatnonzero(stops_a) + 1)[np.cumsum(stops_b) - stops_b]
    out[np.arange(len(names_a)) + before_a] = names_a
    out[np.arange(len(names_b)) + before_b] = names_b
    return "".join(out.tolist())[:-1]


_SIDES: dict[str, tuple[Side, Side]] = {}


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, ...) with its alignment, in the columns of ``CODED``.

    A bare file name is looked for in the folder ``TOKENIZER_DIR``.  Both files
    are read where the job is started and sent to the workers.
    """
    spark = docs.sparkSession
    ship_library(spark)
    files = []
    for name in (byte_level_file, piece_file):
        with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), name), "rb") as f:
            files.append(f.read())
    key, shared = hashlib.sha256(b"".join(files)).hexdigest(), spark.sparkContext.broadcast(files)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if key not in _SIDES:
            _SIDES[key] = byte_level_side(shared.value[0].decode()), piece_side(shared.value[1])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                yield _coded_rows(batch.slice(at, 256), *_SIDES[key])

    rows = docs.select(F.monotonically_increasing_id().alias("row_key"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(coded, CODED)


def _coded_rows(batch: pa.RecordBatch, left: Side, right: Side) -> pa.RecordBatch:
    found = [align(text.as_py(), left, right) for text in batch.column(2)]
    ends = np.cumsum([0, *(0 if f is None else len(f.links) for f in found)]).astype(np.int32)
    links = np.concatenate([np.empty(0, np.int64), *(f.links for f in found if f)])
    times = np.concatenate([np.empty(0, np.int64), *(f.times for f in found if f)])

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))

    def longs(values: list) -> pa.Array:
        return pa.array(values, pa.int64())

    return pa.RecordBatch.from_arrays([
        batch.column(0), batch.column(1),
        longs([f.n_a if f else 0 for f in found]), longs([f.n_b if f else 0 for f in found]),
        longs([f.n_groups if f else 0 for f in found]), longs([int(f.times.sum()) if f else 0 for f in found]),
        pa.array([hashlib.sha256(f.groups.encode()).hexdigest() if f else "" for f in found]),
        lists(links >> 32), lists(links & 0xFFFFFFFF), lists(times)],
        [c.split()[0] for c in CODED.split(", ")])


def linked(coded: DataFrame) -> DataFrame:
    """One row (row_key, a, b, times) for each distinct linked pair of a document."""
    return (coded.select("row_key", F.explode(F.arrays_zip("link_a", "link_b", "times")).alias("x"))
            .select("row_key", F.col("x.link_a").alias("a"), F.col("x.link_b").alias("b"), F.col("x.times").alias("times")))


def pair_counts(links: DataFrame) -> DataFrame:
    """(a, b, n, best): how often each pair is linked, and whether no other pair of ``b`` is linked more often.

    The highest counts have a row for each id of the second vocabulary, which bounds their number.
    """
    counted = reliable_checkpoint(links.groupBy("a", "b").agg(F.sum("times").alias("n")), "pair-counts")
    highest = counted.groupBy("b").agg(F.max("n").alias("highest"))
    return counted.join(F.broadcast(highest), "b").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))


def frequent_digits(counts: DataFrame, most: int) -> int:
    """The fewest binary digits of ``n`` from which on there are at most ``most`` pairs."""
    steps = counts.groupBy("digits").agg(F.count("*").alias("pairs")).collect()  # at most 64
    total, least = 0, 65
    for digits, pairs in sorted(steps, reverse=True):
        total += pairs
        if total > most:
            break
        least = digits
    return least


def score_links(coded: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """``coded`` rows (written once, see ``CODED``) with ``n_best`` and ``count_sum``.

    ``n_best`` counts a document's links whose pair is the most frequent of its
    second id, ties included; ``count_sum`` adds up the counts of all its links.
    """
    links = linked(coded)
    counts = reliable_checkpoint(pair_counts(links).withColumn("digits", F.length(F.bin("n"))), "scored-pairs")
    is_frequent = F.col("digits") >= frequent_digits(counts, frequent_pairs)
    frequent, rare = F.broadcast(counts.where(is_frequent)), counts.where(~is_frequent)

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row_key").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                            F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    parts = summed(links.join(frequent, ["a", "b"])).union(
        summed(links.join(frequent, ["a", "b"], "left_anti").join(rare, ["a", "b"])))
    sums = parts.groupBy("row_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    scored = coded.drop("link_a", "link_b", "times").join(sums, "row_key", "left")
    return scored.na.fill(0, ["n_best", "count_sum"])


def aligned_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Alignment figures of every document, see ``score_links``."""
    return score_links(reliable_checkpoint(align_documents(docs, byte_level_file, piece_file), "aligned"))
