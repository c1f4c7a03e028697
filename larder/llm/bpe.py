"""Byte-pair encoding of whole texts with a public tokenizer file, and decoding.

A long text is halved until its pieces are short, wherever the middle falls,
even inside a word.  All pieces of a batch are encoded together.  Going back
up, the text around each cut is encoded again in a window that grows until
its tokens meet those of the left half and those of the right half exactly.

Why meeting at one token on each side is enough: whether two neighbouring
tokens belong side by side depends on those two alone, and both lists are
valid encodings, so a list that changes over at a shared token is one too.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from larder.llm import words as W

PIECE = 8192  # longest text that is encoded without halving
WINDOW = 32  # characters to each side of a cut, at first
KNOWN_WORDS = 500_000  # distinct words whose ids a worker remembers


class Encoded(NamedTuple):
    """Token ids, and the characters each token covers."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Piece(NamedTuple):
    """An encoded stretch of text: its first run without a blank, ids up to the last run, and the last run.

    Tokens never span white space, so only the two outer runs can change when the piece is joined to another.
    ``tail`` is None if the piece is one single run.
    """

    head: Encoded
    ids: np.ndarray
    tail: Encoded | None


class TextEncoder:
    """Encodes texts with one tokenizer whose tokens never span white space."""

    def __init__(self, tokenizer, piece: int = PIECE):
        self.tokenizer, self.piece = tokenizer, piece
        self.lower = tokenizer.encode("AbC", add_special_tokens=False).ids == tokenizer.encode("abc", add_special_tokens=False).ids
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        """Start with an empty memory of words."""
        self.known: dict[str, int] = {"": 0}
        self.counts, self.flat = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _learn(self, words: list[str]) -> None:
        """Encode words for the first time; each distinct word costs one encoding."""
        for start in range(0, len(words), 20_000):
            part = words[start : start + 20_000]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            self._remember(part, found)

    def _remember(self, words: list[str], found: list) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.counts = np.concatenate([self.counts, np.fromiter(map(len, found), np.int64, len(found))])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.int32)])

    def _stopped(self, words: list[str]) -> None:
        """Remember words with a full stop or comma after a letter: tokens never span that place."""
        base = np.cumsum(self.counts) - self.counts
        at = [(self.known[word[:-1]], self.known[word[-1]]) for word in words]
        self._remember(words, [self.flat[base[a] : base[a] + self.counts[a]].tolist() + self.flat[base[b] : base[b] + self.counts[b]].tolist() for a, b in at])

    def plain(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text, without halving it."""
        if self.lower:  # special tokens are told by their case, other words are not
            texts = [text if "<|" in text else text.encode().lower().decode() for text in texts]
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        new = set().union(*split).difference(self.known)
        if new:
            stopped = {word for word in new if word[-1] in ".," and word[-2:-1].isalpha()}
            parts = {word[:-1] for word in stopped}.union(new - stopped, ".,").difference(self.known)
            self._learn(sorted(parts))
            self._stopped(sorted(stopped - parts))
        base = np.cumsum(self.counts) - self.counts
        found = []
        for text in split:
            at = np.fromiter(map(self.known.__getitem__, text), np.int64, len(text))
            size = self.counts[at]
            found.append(self.flat[np.arange(size.sum()) + np.repeat(base[at] - (np.cumsum(size) - size), size)])
        return found

    def _run(self, text: str, start: int, end: int) -> Encoded:
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        spans = np.array(found.offsets, np.int64).reshape(-1, 2) + start
        return Encoded(np.array(found.ids, np.int32), spans[:, 0], spans[:, 1])

    def _middle(self, text: str, start: int, end: int) -> int:
        """A cut near the middle that does not fall inside a special token."""
        cut = (start + end) // 2
        for token in self.special:
            at = text.find(token, max(start, cut - len(token) + 1), cut + len(token) - 1)
            if 0 <= at < cut:
                return at if at > start else at + len(token)
        return cut

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each whole text."""
        texts = [t if len(t) <= self.piece else unicodedata.normalize("NFC", t) for t in texts]
        inner: list[str] = []
        trees = [self._halve(text, 0, len(text), inner) if len(text) > self.piece else None for text in texts]
        short = [text for text, tree in zip(texts, trees) if tree is None]
        found = self.plain(short + inner)
        whole, inside = iter(found), found[len(short) :]
        return [next(whole) if tree is None else _ids(self._join(text, tree, inside)) for text, tree in zip(texts, trees)]

    def _halve(self, text: str, start: int, end: int, inner: list[str]):
        """Cut the text into a tree; what lies inside a piece's outer runs is left in ``inner`` to be encoded at once."""
        cut = self._middle(text, start, end)
        if end - start > self.piece and start < cut < end:
            return self._halve(text, start, cut, inner), cut, self._halve(text, cut, end, inner)
        first = min((k for k in (text.find(" ", start, end), text.find("\n", start, end)) if k >= 0), default=-1)
        last = max(text.rfind(" ", start, end), text.rfind("\n", start, end))
        if first >= 0:
            inner.append(text[first + 1 : last])
        return start, end, first, last, len(inner) - 1

    def _join(self, text: str, tree: tuple, inside: list[np.ndarray]) -> Piece:
        none = np.zeros(0, np.int32)
        if len(tree) == 5:
            start, end, first, last, at = tree
            if first < 0:
                return Piece(self._run(text, start, end), none, None)
            return Piece(self._run(text, start, first), inside[at], self._run(text, last + 1, end))
        left, cut, right = self._join(text, tree[0], inside), tree[1], self._join(text, tree[2], inside)
        run = self.concatenate(text, left.head if left.tail is None else left.tail, cut, right.head)
        if left.tail is None:
            return Piece(run, right.ids, right.tail)
        if right.tail is None:
            return Piece(left.head, left.ids, run)
        return Piece(left.head, np.concatenate([left.ids, run.ids, right.ids]), right.tail)

    def concatenate(self, text: str, left: Encoded, cut: int, right: Encoded) -> Encoded:
        """Join the encodings of the text before and after ``cut``."""
        if not len(left.ids) or not len(right.ids):
            return right if len(right.ids) else left
        reach = WINDOW
        while True:
            i = max(0, int(np.searchsorted(left.starts, cut - reach, "right")) - 1)
            while i and left.starts[i] < left.ends[i - 1]:  # a character spread over several tokens stays whole
                i -= 1
            j = int(np.searchsorted(right.ends, cut + reach))
            start, end = int(left.starts[i]), int(right.ends[min(j, len(right.ids) - 1)])
            window = self._run(text, start, end)
            a, b = (0, 0) if not i else _meet(left, i, len(left.ids), window)
            c, d = (len(right.ids), len(window.ids)) if j >= len(right.ids) - 1 else _meet(right, 0, j + 1, window)
            if a is not None and c is not None and b <= d:
                parts = [left, window, right]
                cuts = [slice(0, a), slice(b, d), slice(c, None)]
                return Encoded(*(np.concatenate([p[k][s] for p, s in zip(parts, cuts)]) for k in range(3)))
            reach *= 2


def _ids(piece: Piece) -> np.ndarray:
    return np.concatenate([piece.head.ids, piece.ids, *([] if piece.tail is None else [piece.tail.ids])])


def _meet(side: Encoded, start: int, end: int, window: Encoded) -> tuple[int | None, int]:
    """The first token of ``side[start:end]`` that the window has too: where it is in each."""

    def clean(tokens: Encoded, first: int, last: int) -> dict[tuple[int, int, int], int]:
        before = np.r_[-1, tokens.ends[:-1]][first:last]
        spans = zip(tokens.ids[first:last].tolist(), tokens.starts[first:last].tolist(), tokens.ends[first:last].tolist())
        return {span: first + k for k, (span, ok) in enumerate(zip(spans, (tokens.starts[first:last] >= before).tolist())) if ok}

    there = clean(window, 0, len(window.ids))
    return next(((k, there[span]) for span, k in clean(side, start, end).items() if span in there), (None, 0))


def _mapper(tokenizer_file: str, work: Callable, column: str, result: str, kind: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        done = work(tokenizer)
        for batch in batches:
            if column == result:
                rest = [n for n in batch.schema.names if n != column]
            else:
                rest = batch.schema.names
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), done(batch.column(column)).cast(kind)], names=[*rest, result])

    return run


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids", piece: int = PIECE) -> DataFrame:
    """Add the token ids of each whole text as an array column.

    The ids are those the tokenizers library gives for the whole text without
    added special tokens.  A missing or empty text has no tokens.  A column
    that is already called ``ids`` is replaced.  ``tokenizer_file`` must be
    readable on every executor.
    """

    def work(tokenizer) -> Callable:
        # Python workers outlive their tasks: the words learnt so far serve the next task too.
        kept = sys.modules.setdefault("larder_worker_memory", ModuleType("larder_worker_memory")).__dict__
        encoder = kept.setdefault((tokenizer_file, piece), None) or TextEncoder(tokenizer, piece)
        kept[tokenizer_file, piece] = encoder

        def done(column: pa.Array) -> pa.Array:
            found = encoder.encode([t or "" for t in column.to_pylist()])
            ends = np.cumsum([0, *map(len, found)])
            flat = np.concatenate(found) if found else np.zeros(0, np.int32)
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))

        return done

    docs = docs.drop(ids)
    return docs.mapInArrow(_sliced(_mapper(tokenizer_file, work, text, ids, pa.list_(pa.int32())), text), W.with_fields(docs, **{ids: T.ArrayType(T.IntegerType())}))


def decode(tokens: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids stands for, special tokens included; no ids give an empty text."""

    def work(tokenizer) -> Callable:
        def done(column: pa.Array) -> pa.Array:
            values, ends = column.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
            lists = [values[a:b].tolist() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            return pa.array(tokenizer.decode_batch(lists, skip_special_tokens=False), pa.string())

        return done

    tokens = tokens.drop(text)
    return tokens.mapInArrow(_sliced(_mapper(tokenizer_file, work, ids, text, pa.string()), ids), W.with_fields(tokens, **{text: T.StringType()}))


def _sliced(run: Callable, column: str) -> Callable:
    return lambda batches: run(W.slices(batches, column))
