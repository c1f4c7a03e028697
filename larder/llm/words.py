"""Vectorised word handling: whole Arrow batches of text are hashed with numpy, without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A word, as a regular expression for column functions.
WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)


def count_words(text: Column) -> Column:
    """Number of words of a text; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_fields(df: DataFrame, **types: T.DataType) -> T.StructType:
    """The schema of ``df`` with further columns after its own."""
    return T.StructType([*df.schema, *(T.StructField(name, kind) for name, kind in types.items())])


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of ``column``, texts or lists; a longer value gets a slice to itself."""
    for batch in batches:
        values = batch.column(column)
        lengths = pc.multiply(pc.list_value_length(values), 8) if pa.types.is_list(values.type) else pc.binary_length(values)
        size = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; a missing text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes about half of the output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """The words of several texts: one hash per word, and where each text's words start in that array."""

    hashes: np.ndarray
    first: np.ndarray
    prefixes: list[np.ndarray]


class WordHasher:
    """Hashes every word of a list of texts from running sums of one polynomial over all their bytes."""

    def __init__(self, prefix_bytes: tuple[int, ...] = ()):
        """``prefix_bytes``: also hash the first so many bytes of each word."""
        self.prefix_bytes = prefix_bytes
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            steps = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
            for step in steps:
                step[0] = 1
            self.powers, self.inverses = (np.cumprod(step) for step in steps)

    def __call__(self, texts: list[bytes]) -> Words:
        """Hash the words of ``texts``."""
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        self._grow(len(data) + 1)
        inside = ~self.space[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], out=sums[1:])

        def hashed(until: np.ndarray) -> np.ndarray:
            length = (until - starts).astype(np.uint64)
            return mix((sums[until] - sums[starts]) * self.inverses[starts] + length * np.uint64(_INVERSE))

        offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return Words(
            hashed(ends),
            np.searchsorted(starts, offsets),
            [hashed(np.minimum(starts + size, ends)) for size in self.prefix_bytes],
        )


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """The distinct ``size``-word shingles of each text, sorted; a shorter text is one shingle, an empty one none."""
    hashes, first = words.hashes, words.first
    count = max(0, len(hashes) - size + 1)
    rolled = np.zeros(count, np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(_BASE) + hashes[k : k + count]
    rolled = mix(rolled)
    found = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= size:
            found.append(np.unique(rolled[start : end - size + 1]))
        else:
            whole = np.uint64(0)
            with np.errstate(over="ignore"):
                for value in hashes[start:end]:
                    whole = whole * np.uint64(_BASE) + value
                found.append(mix(np.array([whole + np.uint64(end - start)])) if end > start else np.zeros(0, np.uint64))
    return found
