"""Compression-like similarity of texts from their Lempel-Ziv phrases.

A text is parsed the way LZ78 compresses it: each phrase is the shortest
string not seen before in that text.  Two texts that would compress well
together share many phrases, so the Jaccard similarity of the phrase sets
tells how alike they are.  The fingerprint keeps the ``SIGNATURE`` smallest
phrase hashes, from which that similarity is estimated (exactly, where both
texts have fewer phrases).

Defined cases: a null text counts as empty; an empty text has the empty
fingerprint, which is like another empty one (1.0) and unlike any other
(0.0); equal texts always have equal fingerprints.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import ship_library

SIGNATURE = 64
_PHRASES_AT_ONCE = 1 << 16
_BASE = 0x9E3779B97F4A7C15


def phrases(text: str) -> set[str]:
    """The dictionary phrases of the LZ78 parse of ``text``."""
    seen: set[str] = set()
    add, phrase = seen.add, ""
    for ch in text:
        phrase += ch
        if phrase not in seen:
            add(phrase)
            phrase = ""
    if not seen and phrase:
        add(phrase)
    return seen


def phrase_hashes(found: list[str]) -> np.ndarray:
    """A 32-bit hash per phrase: a polynomial over its code points, then mixed."""
    out = []
    for i in range(0, len(found), _PHRASES_AT_ONCE):
        part = found[i:i + _PHRASES_AT_ONCE]
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        starts = np.cumsum(lengths) - lengths
        codes = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
        place = np.arange(len(codes)) - np.repeat(starts, lengths)
        h = np.add.reduceat((codes + np.uint64(1)) * powers[place], starts)
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        out.append((h * np.uint64(0x94D049BB133111EB)) >> np.uint64(32))
    return np.concatenate(out).astype(np.uint32) if out else np.empty(0, np.uint32)


@lru_cache(maxsize=4)
def signature(text: str) -> np.ndarray:
    """The smallest distinct phrase hashes, ascending.  Neighbouring rows often repeat a text."""
    return np.unique(phrase_hashes(list(phrases(text))))[:SIGNATURE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two phrase sets from their signatures."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.union1d(a, b)
    if len(a) == SIGNATURE or len(b) == SIGNATURE:
        # Beyond the largest hash kept by a full signature, membership is unknown.
        both = both[:SIGNATURE]
    return float((np.isin(both, a) & np.isin(both, b)).mean())


def _parse(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4")


def _as_text(sig: np.ndarray) -> str:
    return sig.astype(">u4").tobytes().hex()


def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([None if a is None or b is None else likeness(_parse(a), _parse(b))
                     for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.float64())


def fingerprint_likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprint columns are, from 0 to 1; null where either is null."""
    return F.arrow_udf(_likeness, "double")(left, right)


def add_fingerprints(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """``df`` with a fingerprint column for each text column: ``names`` maps text to new column.

    The texts of a row are fingerprinted together, row by row, so a text that
    also stands in the row before is parsed once.
    """
    ship_library(df.sparkSession)
    sources = list(names)

    @F.arrow_udf("struct<" + ",".join(f"f{i}:string" for i in range(len(sources))) + ">")
    def together(*columns: pa.Array) -> pa.Array:
        rows = [[_as_text(signature(t.as_py() or "")) for t in row] for row in zip(*columns, strict=True)]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(len(columns))],
                                          [f"f{i}" for i in range(len(columns))])

    packed = df.withColumn("__phrases", together(*[F.col(f"`{c}`") for c in sources]))
    kept = [c for c in df.columns if c not in names.values()]
    return packed.select(*[F.col(f"`{c}`") for c in kept],
                         *[F.col(f"__phrases.f{i}").alias(names[c]) for i, c in enumerate(sources)])
