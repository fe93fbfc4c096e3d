"""Byte-level BPE encoding and decoding with a rank file.

The ranks are read once, broadcast, and turned into an encoder in each
Python worker.  A long text is cut where the split pattern always starts a
new piece (before a single space between two letters or digits), so pieces,
and therefore ids, equal those of the whole text.  A stretch without such a
place, like a page of blanks, is split piece by piece instead.

A null text counts as empty and has no ids; decoding gives the raw UTF-8
bytes, so every text survives the round trip.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from panelcast.session import ship_library

# Contractions, then letters, numbers and other signs with an optional space before them, then blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What \s stands for in that pattern.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PART_CHARS = 16_384
_SAFE_CUT = re.compile(r"[^\W_](?= [^\W_])")
_ENCODERS: dict[str, Encoder] = {}


class Encoder:
    """Encodes texts of any length, and decodes ids."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.whole = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.piece = tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def parts(self, text: str) -> Iterator[str]:
        """``text`` in parts of about ``PART_CHARS``, cut only where a new piece starts anyway."""
        at = 0
        while len(text) - at > PART_CHARS and (m := _SAFE_CUT.search(text, at + PART_CHARS)):
            yield text[at:m.end()]
            at = m.end()
        yield text[at:]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.parts(text):
            if len(part) <= 2 * PART_CHARS:
                ids += self.whole.encode_ordinary(part)
            else:
                import regex

                pattern = SPLIT_PATTERN.replace(r"[^\s", f"[^{_BLANK}").replace(r"\S", f"[^{_BLANK}]")
                for piece in regex.finditer(pattern.replace(r"\s", f"[{_BLANK}]"), part):
                    ids += self.piece.encode_ordinary(piece[0])
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return self.whole.decode_bytes(ids)


def read_ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Tokenizer:
    """BPE columns for one rank file.

    ``rank_file`` is read where the job is started, ``TOKENIZER_DIR`` being
    the default folder of a bare file name; workers get the ranks broadcast.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        ship_library(spark)
        with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), rank_file), "rb") as f:
            lines = f.read()
        shared, name = spark.sparkContext.broadcast(lines), hashlib.sha256(lines).hexdigest()

        def encoder() -> Encoder:
            if name not in _ENCODERS:
                _ENCODERS[name] = Encoder(read_ranks(shared.value))
            return _ENCODERS[name]

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            ids = [np.array(encoder().encode(t.as_py() or ""), np.int32) for t in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

        @F.arrow_udf("binary")
        def decode(rows: pa.Array) -> pa.Array:
            return pa.array([None if (ids := row.as_py()) is None else encoder().decode(ids) for row in rows],
                            pa.binary())

        self._encode, self._decode = encode, decode

    def ids(self, text: Column) -> Column:
        """The token ids of a text column."""
        return self._encode(text)

    def bytes_of(self, ids: Column) -> Column:
        """The raw bytes that a column of token ids stands for."""
        return self._decode(ids)
