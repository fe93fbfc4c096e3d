"""Grouping the spelling variants of a corpus's words.

Two words are near if one insertion, deletion or replacement turns one into the
other.  Such a pair agrees in the first or in the last half of the shorter
word, so words are dealt to shards by their halves, and both words of a pair
meet in one of them.  A shard is searched with an FM-index of its delimited
word list: a half is matched exactly, then the interval of suffix ranks is
extended across the other half, allowing one error.  There is one index for
each reading direction, so both halves can come first.

A word's *form* is its most frequent near word, if that is at least
``FORM_TIMES`` as frequent, and its *root* is where the forms lead.

Defined cases: a null or empty text has no words.  Rows repeating a document id
all count.  Equally frequent near words are taken in code-point order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import reliable_checkpoint, ship_library

SHORTEST, FEWEST, FORM_TIMES = 5, 3, 2
# Rows that a shard's index holds about; a shard is searched in several pieces beyond that.
SHARD_ROWS = 20_000
# Intervals that are extended at once.
_BLOCK = 1 << 16


class WordIndex:
    """An FM-index over words, given as rows of letter codes (from 2 on; 0 pads them at the end).

    A pattern is read from its end to its start, as usual for these indexes,
    so each row holds a word in the order in which it is to be matched.
    """

    def __init__(self, rows: np.ndarray, letters: int):
        kept = np.concatenate([np.ones((len(rows), 1), rows.dtype), rows[:, ::-1]], axis=1)
        text = np.concatenate([kept[kept > 0], [1, 0]]).astype(np.int64)
        self.size, self.letters = len(text), letters
        self.order = _suffix_order(text)
        self.before = text[self.order - 1]
        self.ranked = np.sort(self.before * (self.size + 1) + np.arange(self.size))
        self.starts = np.flatnonzero(text == 1)

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter."""
        base = letter * (self.size + 1)
        return np.searchsorted(self.ranked, base + low), np.searchsorted(self.ranked, base + high)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for every letter that can follow; wide intervals try the whole alphabet."""
        wide = np.flatnonzero(high - low > self.letters)
        narrow = np.flatnonzero(high - low <= self.letters)
        sizes = (high - low)[narrow]
        at = np.arange(sizes.sum()) + np.repeat(low[narrow] - np.cumsum(sizes) + sizes, sizes)
        found = np.unique(np.repeat(narrow, sizes) * (self.letters + 2) + self.before[at])
        every = np.add.outer(wide * (self.letters + 2), np.arange(2, self.letters + 2)).ravel()
        both = np.concatenate([found, every])
        both = both[both % (self.letters + 2) > 1]
        return both // (self.letters + 2), both % (self.letters + 2)

    def word_at(self, low: np.ndarray) -> np.ndarray:
        """The number of the word whose delimiter stands at a suffix rank."""
        return np.searchsorted(self.starts, self.order[low])


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text`` in order, by ranks of doubling length."""
    rank, reach = text, 1
    while True:
        key = rank * (len(text) + 1) + np.concatenate([rank[reach:] + 1, np.zeros(min(reach, len(text)), np.int64)])
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == len(text) - 1:
            return order
        reach *= 2


def one_error(index: WordIndex, words: np.ndarray, exact: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row of ``words``, word of the index) for the near pairs that agree in the first ``exact`` letters.

    Rows marked ``shorter`` look for words one letter shorter, the others for
    words as long or one letter longer.
    """
    sizes = (words > 0).sum(axis=1)
    query = np.arange(len(words))
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.size)
    low, high = index.extend(np.ones(len(words), np.int64), low, high)
    started: list[np.ndarray] = []
    for at in range(words.shape[1] + 1):
        free = exact[query] <= at
        for some in np.array_split(np.flatnonzero(free), free.sum() // _BLOCK + 1):
            started.append(_errors(index, words, sizes, shorter, at, query[some], low[some], high[some]))
        inside = np.flatnonzero(sizes[query] > at)
        query = query[inside]
        low, high = index.extend(words[query, min(at, words.shape[1] - 1)], low[inside], high[inside])
        alive = low < high
        query, low, high = query[alive], low[alive], high[alive]
    query, low, high, at = np.concatenate(started, axis=1)
    ends = []
    while len(query):
        done = at == sizes[query]
        letter = np.where(done, 1, words[query, np.minimum(at, words.shape[1] - 1)])
        low, high = index.extend(letter, low, high)
        ends.append((query[done & (low < high)], low[done & (low < high)]))
        more = ~done & (low < high)
        query, low, high, at = query[more], low[more], high[more], at[more] + 1
    if not ends:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = np.unique(np.stack([np.concatenate([q for q, _ in ends]),
                                index.word_at(np.concatenate([at for _, at in ends]))]), axis=1)
    return pairs[0], pairs[1]


def _errors(index: WordIndex, words: np.ndarray, sizes: np.ndarray, shorter: np.ndarray, at: int,
            query: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The intervals (query, low, high, next letter) right after an error at letter ``at``."""
    drops = np.flatnonzero(shorter[query] & (sizes[query] > at))
    longer = np.flatnonzero(~shorter[query])
    which, letter = index.next_letters(low[longer], high[longer])
    which = longer[which]
    new_low, new_high = index.extend(letter, low[which], high[which])
    own = words[query[which], min(at, words.shape[1] - 1)]
    swaps = (sizes[query[which]] > at) & (letter != own)
    parts = [(query[drops], low[drops], high[drops], at + 1),
             (query[which], new_low, new_high, at),
             (query[which][swaps], new_low[swaps], new_high[swaps], at + 1)]
    out = np.concatenate([np.stack([q, a, b, np.full(len(q), n)]) for q, a, b, n in parts], axis=1)
    return out[:, out[1] < out[2]]


def corpus_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters in ``docs`` (doc_id, text, ...), A to Z in lower case."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame) -> DataFrame:
    """(word, n): the words of at least ``SHORTEST`` letters that occur ``FEWEST`` times or more."""
    return (words.where(F.char_length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= FEWEST))


def _half_keys() -> Column:
    """The shards a word belongs to: its halves by its own length and by that of a word one letter shorter."""
    size, first = F.char_length("word"), F.lit(1)

    def keys(length: Column, shorter: bool) -> list[Column]:
        half = F.floor(length / 2).cast("int")
        rest = (length - half).cast("int")
        return [F.struct(F.lit(side).alias("side"), F.lit(shorter).alias("shorter"), n.alias("exact"),
                         F.concat_ws(" ", F.lit(side), length, text).alias("half"))
                for side, n, text in (("first", half, F.substring("word", first, half)),
                                      ("last", rest, F.substring("word", size - rest + 1, rest)))]

    own, less = keys(size, False), keys(size - 1, True)
    return F.when(size > SHORTEST, F.array(*own, *less)).otherwise(F.array(*own))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of near words of a vocabulary (word, n), in both directions."""
    ship_library(words.sparkSession)
    keyed = reliable_checkpoint(words.select("word", "n", F.explode(_half_keys()).alias("k")).select("word", "n", "k.*"), "halves")
    shards = keyed.count() // SHARD_ROWS + 1
    shard = F.pmod(F.xxhash64("half"), F.lit(shards))
    dealt = keyed.select("side", shard.alias("shard"), "word", "n", "shorter", "exact")
    pieces = (dealt.groupBy("side", "shard").agg(F.count("*").alias("rows")).where(F.col("rows") > 4 * SHARD_ROWS)
              .select("side", "shard", F.ceil(F.col("rows") / SHARD_ROWS).cast("int").alias("pieces")))
    several = F.coalesce("pieces", F.lit(1))
    placed = (dealt.join(pieces, ["side", "shard"], "left")
              .withColumn("own", F.pmod(F.xxhash64("word"), several).cast("int"))
              .withColumn("piece", F.explode(F.sequence(F.lit(0), several - 1)))
              .select("side", "shard", "piece", "word", "n", "shorter", "exact", (F.col("own") == F.col("piece")).alias("held")))
    return (placed.groupBy("side", "shard", "piece").applyInArrow(_near_in_shard, "word string, near string, near_n long")
            .distinct())


def _near_in_shard(shard: pa.Table) -> pa.Table:
    """Near pairs of a shard, between all its words and those that its piece holds."""
    words = np.array(shard["word"].to_pylist())
    n, shorter, exact, held = (shard[c].to_numpy() for c in ("n", "shorter", "exact", "held"))
    codes = words.view(np.uint32).reshape(len(words), -1)
    letters = np.unique(codes[codes > 0])
    codes = np.where(codes > 0, np.searchsorted(letters, codes) + 2, 0)
    if shard["side"][0].as_py() == "last":
        codes = _reversed_rows(codes)
    _, listed = np.unique(np.where(held, words, ""), return_index=True)
    listed = listed[held[listed]]
    if not len(listed):
        return pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
    row, near = one_error(WordIndex(codes[listed], len(letters)), codes, exact.astype(np.int64), shorter)
    near = listed[near]
    return pa.table({"word": pa.array(words[row].tolist(), pa.string()), "near": pa.array(words[near].tolist(), pa.string()),
                     "near_n": pa.array(n[near], pa.int64())})


def _reversed_rows(codes: np.ndarray) -> np.ndarray:
    """Each row's letters in reverse, still padded at the end."""
    sizes = (codes > 0).sum(axis=1)[:, None]
    at = sizes - 1 - np.arange(codes.shape[1])
    return np.where(at >= 0, np.take_along_axis(codes, np.maximum(at, 0), axis=1), 0)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms (word, form) lead from each word; they never lead back.

    Each round doubles the number of forms followed.
    """
    reached = reliable_checkpoint(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("via"), F.col("root").alias("next"))
        step = reliable_checkpoint(reached.join(further, F.col("root") == F.col("via"), "left")
                                   .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = step.select("word", "root")
        if step.where("moved").isEmpty():
            return reached


def group_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of a vocabulary (word, n)."""
    words = reliable_checkpoint(words.select("word", "n"), "vocabulary")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    enough = -F.col("best.rank") >= FORM_TIMES * F.col("n")
    formed = reliable_checkpoint(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"),
        F.when(enough, -F.col("best.rank")).alias("form_n")), "formed")
    return (formed.join(roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
