"""Byte-level byte-pair encoding by replaying merges over a whole body of text.

The distinct pieces of a task's texts form one corpus.  An index from the rank
of each adjacent token pair to its positions lets every merge be applied to the
whole corpus at once, in rank order; a merge touches its two neighbours only.
Ranks come from a vocabulary file of ``base64-token rank`` lines.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from liftlog.llm.batches import add_columns, text_slices

# How texts are cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same cuts for texts within Latin-1, where the standard library's faster matcher can be told the classes.
_LATIN = {"letter": "A-Za-zªµºÀ-ÖØ-öø-ÿ", "number": "0-9²³¹¼½¾", "space": "\\t-\\r \\x85\\xa0"}
_LATIN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
).format(**_LATIN)
# Encoded pieces a task remembers; beyond that it starts afresh, to bound memory.
REMEMBERED_PIECES = 300_000
CORPUS_BYTES = 1 << 23
_NONE = 1 << 40


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens in order of their rank, which is their id."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} are not 0, 1, 2, ...")
    return [token for _, token in ranked]


class Ragged:
    """Arrays of different length in one, to join many of them by number at once."""

    def __init__(self, data: np.ndarray, length: np.ndarray):
        self.data, self.length = data, length
        self.start = np.cumsum(length) - length

    @classmethod
    def of_strings(cls, strings: list[bytes]) -> Ragged:
        return cls(np.frombuffer(b"".join(strings), dtype=np.uint8), np.fromiter(map(len, strings), dtype=np.int64, count=len(strings)))

    def join(self, numbers: np.ndarray) -> np.ndarray:
        length = self.length[numbers]
        shift = self.start[numbers] - (np.cumsum(length) - length)
        return self.data[np.arange(int(length.sum())) + np.repeat(shift, length)]

    def extended(self, other: Ragged) -> Ragged:
        return Ragged(np.concatenate([self.data, other.data]), np.concatenate([self.length, other.length]))


class MergeReplay:
    """Encodes pieces of text with one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.rank = {token: i for i, token in enumerate(tokens)}
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)], dtype=np.int64)
        # Every pair of tokens that some token joins, and the rank of that token.
        merges = sorted(
            (self._key(self.rank[token[:i]], self.rank[token[i:]]), rank)
            for token, rank in self.rank.items()
            for i in range(1, len(token))
            if token[:i] in self.rank and token[i:] in self.rank
        )
        self.pairs, self.joined = (np.array(x, dtype=np.int64) for x in zip(*merges, (1 << 62, _NONE), strict=True))

    @staticmethod
    def _key(left, right):
        return (left + 1) * (1 << 31) + right + 1

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that joins each pair, or ``_NONE``."""
        key = self._key(left, right)
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.joined[at], _NONE)

    def encode(self, pieces: list[bytes]) -> Ragged:
        """Token ids of each piece (none is empty); a piece that is itself a token keeps that id."""
        whole = np.array([self.rank.get(p, -1) for p in pieces], dtype=np.int64)
        length = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ends = np.cumsum(length)
        token = self._replay(np.frombuffer(b"".join(pieces), dtype=np.uint8), ends, whole < 0)
        token[(ends - length)[whole >= 0]] = whole[whole >= 0]
        kept = token >= 0
        return Ragged(token[kept].astype(np.int32), np.add.reduceat(kept, ends - length, dtype=np.int64))

    def _replay(self, data: np.ndarray, ends: np.ndarray, open_piece: np.ndarray) -> np.ndarray:
        """Token id at the first byte of each token and -1 elsewhere, for the pieces in ``open_piece``."""
        # One more position stands for "no neighbour".
        n = len(data)
        begins = np.append(0, ends[:-1])
        token = np.append(np.where(np.repeat(open_piece, ends - begins), self.of_byte[data], -1), -1)
        right, left = np.arange(1, n + 2), np.arange(-1, n)
        right[ends - 1], right[n], left[begins], left[n] = n, n, n, n
        pair = self.merge_ranks(token, token[right])

        # The inverted index: where the left token of every pair that can merge stands, by rank.
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []

        def note(at: np.ndarray) -> None:
            at = at[pair[at] != _NONE]
            order = np.argsort(pair[at], kind="stable")
            ranks, starts = np.unique(pair[at][order], return_index=True)
            for rank, positions in zip(ranks.tolist(), np.split(at[order], starts[1:]), strict=False):
                if rank not in index:
                    heappush(waiting, rank)
                index[rank].append(positions)

        note(np.arange(n))
        out_of_order = []
        while waiting:
            rank = heappop(waiting)
            at = np.concatenate(index.pop(rank))
            at = np.sort(at[pair[at] == rank])
            if not len(at):
                continue
            at = at[np.append(True, at[1:] != at[:-1])]
            # In a run of overlapping pairs (aaaa) every second one merges, from the left.
            number = np.arange(len(at))
            fresh = np.append(True, right[at[:-1]] != at[1:])
            at = at[(number - np.maximum.accumulate(np.where(fresh, number, 0))) % 2 == 0]
            gone = right[at]
            token[at], token[gone], pair[gone] = rank, -1, _NONE
            right[at] = right[gone]
            left[right[at]] = at
            touched = np.concatenate([at, left[at]])
            touched = touched[touched < n]
            pair[touched] = self.merge_ranks(token[touched], token[right[touched]])
            early = touched[pair[touched] < rank]
            if len(early):
                out_of_order.append(early)
            note(touched)
        # A merge can enable one of lower rank, which must then precede its piece's other merges.
        for i in np.unique(np.searchsorted(ends, np.concatenate(out_of_order), side="right")) if out_of_order else ():
            ids = self._one_by_one(data[begins[i] : ends[i]])
            token[begins[i] : ends[i]] = -1
            token[begins[i] : begins[i] + len(ids)] = ids
        return token[:n]

    def _one_by_one(self, piece: np.ndarray) -> np.ndarray:
        ids = self.of_byte[piece]
        while len(ids) > 1:
            ranks = self.merge_ranks(ids[:-1], ids[1:])
            at = int(ranks.argmin())
            if ranks[at] == _NONE:
                break
            ids = np.concatenate([ids[:at], ranks[at : at + 1], ids[at + 2 :]])
        return ids


class Splitter:
    """Cuts a text into the pieces that are encoded separately."""

    def __init__(self):
        self.any_text, self.latin = regex.compile(SPLIT_PATTERN), re.compile(_LATIN_PATTERN)

    def __call__(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.any_text.findall(text)
        return self.latin.findall(text)


def encode_texts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """The columns of ``docs`` with the token ids of ``text`` in ``ids``.

    NULL counts as the empty text, which has no ids.  A column named ``ids`` is
    replaced.  Special tokens are not recognised: their names are plain text.
    """

    def run(batches):
        replay, split = MergeReplay(vocabulary), Splitter()
        nothing = Ragged(np.empty(0, np.int32), np.empty(0, np.int64))
        numbers, coded = _numbering(), nothing
        for batch in text_slices(batches, size=CORPUS_BYTES):
            if len(numbers) > REMEMBERED_PIECES:
                numbers, coded = _numbering(), nothing
            before = len(numbers)
            texts = [np.array([numbers[p] for p in split(t or "")], dtype=np.int32) for t in batch.column("text").to_pylist()]
            if len(numbers) > before:
                coded = coded.extended(replay.encode([p.encode() for p in islice(numbers, before, None)]))
            for i in range(0, len(texts), 256):
                ids = [coded.join(pieces) for pieces in texts[i : i + 256]]
                offsets = pa.array(np.append(0, np.cumsum([len(x) for x in ids])), pa.int32())
                made = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32()))
                yield batch.slice(i, 256), [made]

    return add_columns(docs, "ids array<int>", run)


def _numbering() -> defaultdict[str, int]:
    """Numbers each new key 0, 1, 2, ... when it is first asked for."""
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def decode_ids(coded: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``coded`` with the bytes that its ``ids`` stand for in ``decoded``; NULL and empty lists give no bytes."""

    def run(batches):
        table = Ragged.of_strings(vocabulary)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                made = [table.join(np.asarray(x.values)).tobytes() if x.is_valid else b"" for x in part.column("ids")]
                yield part, [pa.array(made, pa.binary())]

    return add_columns(coded, "decoded binary", run)
