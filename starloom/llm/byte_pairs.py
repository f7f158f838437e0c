"""Byte-level BPE encoding and decoding from a file of ranks, in time linear in the text.

The usual encoder merges neighbouring tokens again and again. This one reads
each split of the text once with an Aho-Corasick automaton over the vocabulary
(bytes are mapped to the Latin-1 characters of the same number, since the
automaton takes strings) and lays down the longest matches from left to right.
A token may follow another only if the merges would leave the two side by
side; that test is remembered per pair. Where no token fits, the last one is
taken back and a shorter one tried, and a position that failed is never tried
again. The ids are those of merging in rank order.

Words that a worker has not met lately are encoded together, some thousands at
a time: each step of the above is one step on arrays for all of them.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from uuid import uuid4

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starloom.llm.pieces import Memo, kept_in_worker

#: How rank files of this kind split a text before any merge.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PAIR_ENTRIES = 200_000
#: Pairs that are remembered when many splits are encoded together, as a power of two.
PAIR_BITS = 20
#: Entries of each half of a worker's memo.
MEMO_SPLITS = 150_000
#: Texts are encoded together up to about so many characters.
CHARS_AT_ONCE = 600_000
#: Arrays of ids that are decoded together.
ROWS_AT_ONCE = 200
#: A byte that no UTF-8 text holds.
BETWEEN = b"\xff"


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes -> rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line)}


class BytePairs:
    """Encoder and decoder for one vocabulary, whose single bytes must have the lowest ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        if any(len(self.bytes_of[rank]) != 1 for rank in sorted(self.bytes_of)[:256]):
            raise ValueError("the 256 single bytes must have the lowest ranks")
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.shorter: dict[int, int | None] = {}
        self.automaton, self.longer = ahocorasick.Automaton(), ahocorasick.Automaton()
        self.only_whole: dict[str, bytes] = {}
        for text, rank in sorted(self.ranks.items(), key=lambda item: item[1]):
            if len(text) > 1 and not self._find_halves(text, rank):
                # No sequence of merges makes it; only a whole split can be this token.
                self.only_whole[self.bytes_of[rank].decode("utf-8", "surrogateescape")] = array("i", [rank]).tobytes()
                continue
            self.automaton.add_word(text, rank)
            if len(text) > 1 and BETWEEN not in self.bytes_of[rank]:
                self.longer.add_word(text, rank)
            self.shorter[rank] = None
        self.automaton.make_automaton()
        self.longer.make_automaton()
        self.single = np.array([self.ranks[chr(byte)] for byte in range(256)])
        for text, rank in self.ranks.items():
            if rank in self.shorter:
                prefixes = (self.ranks.get(text[:n]) for n in range(len(text) - 1, 0, -1))
                self.shorter[rank] = next((p for p in prefixes if p in self.shorter), None)
        self.longest = max(map(len, self.ranks))
        self.pairs: dict[tuple[int, int], bool] = {}
        ids = max(self.bytes_of) + 1
        self.sizes, self.shorter_ids = np.zeros(ids, np.int64), np.full(ids, -1)
        for rank, token in self.bytes_of.items():
            self.sizes[rank] = len(token)
        for rank, prefix in self.shorter.items():
            self.shorter_ids[rank] = -1 if prefix is None else prefix
        self.known_pairs = np.full(1 << PAIR_BITS, -1)
        self.known_fits = np.zeros(1 << PAIR_BITS, bool)

    def _find_halves(self, text: str, rank: int) -> bool:
        for cut in range(len(text) - 1, 0, -1):
            left, right = self.ranks.get(text[:cut], rank), self.ranks.get(text[cut:], rank)
            if left < rank and right < rank and self._stay_apart(left, right):
                self.halves[rank] = left, right
                self.merged[left, right] = rank
                return True
        return False

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging in rank order leaves these tokens side by side.

        Undo the two tokens' own merges, latest first. If at some moment the
        parts that touch could merge with each other before the merge just
        undone, then the two tokens would never have arisen here.
        """
        before = len(self.ranks) + 1
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            if left > right:
                if left not in self.halves:
                    return True
                before, left = left, self.halves[left][1]
            else:  # of two merges of one rank the left one comes first
                if right not in self.halves:
                    return True
                before, right = right + 1, self.halves[right][0]

    def fits(self, left: int, right: int) -> bool:
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= PAIR_ENTRIES:
                self.pairs.clear()
            found = self.pairs[left, right] = self._stay_apart(left, right)
        return found

    def encode_split(self, split: str) -> list[int]:
        """Ids of one split of a text, given as Latin-1 characters."""
        if (whole := self.ranks.get(split)) is not None:
            return [whole]
        matches, out, at = self.automaton.iter_long, [], 0
        for last, token in matches(split):
            if out and not self.fits(out[-1], token):
                break
            out.append(token)
            at = last + 1
        else:  # most splits are their longest matches in a row
            return out
        open_at = bytearray(b"\1") * (len(split) + 1)
        while True:
            while token is not None:
                end = at + len(self.bytes_of[token])
                if open_at[end] and (not out or self.fits(out[-1], token)):
                    break
                token = self.shorter[token]
            if token is None:
                open_at[at] = 0
                token = out.pop()
                at -= len(self.bytes_of[token])
            else:
                out.append(token)
                if end == len(split):
                    return out
                at, token = end, next(matches(split[end:end + self.longest]))[1]

    def _all_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``fits`` for each pair; a pair may take the place of another one in the table of known pairs."""
        pairs = left << 32 | right
        slots = (pairs * 0x1E3779B97F4A7C15 >> 64 - PAIR_BITS) & ((1 << PAIR_BITS) - 1)
        fit, new = self.known_fits[slots], self.known_pairs[slots] != pairs
        if new.any():
            unknown, place = np.unique(pairs[new], return_inverse=True)
            found = [self._stay_apart(pair >> 32, pair & 0xFFFFFFFF) for pair in unknown.tolist()]
            fit[new] = np.array(found)[place]
            self.known_pairs[slots[new]], self.known_fits[slots[new]] = pairs[new], fit[new]
        return fit

    def encode_splits(self, splits: list[str]) -> list[bytes]:
        """32-bit ids of many splits, as ``encode_split`` finds them one by one."""
        whole = BETWEEN.join([*map(str.encode, splits), b""])
        longest = self.single[np.frombuffer(whole, np.uint8)]
        stops = np.flatnonzero(longest == self.single[BETWEEN[0]])
        matches = np.fromiter(chain.from_iterable(self.longer.iter(whole.decode("latin-1"))), np.int64)
        ends, tokens = matches[::2] + 1, matches[1::2]
        longest[ends - self.sizes[tokens]] = tokens  # of matches from one byte on, the longest comes last
        laid = np.full(len(whole), -1)  # by the position where a token ends
        closed = np.zeros(len(whole), bool)
        at, stop = np.append(0, stops[:-1] + 1)[:len(stops)], stops
        token = longest[at]
        going = at < stop
        while going.any():
            at, stop, token = at[going], stop[going], token[going]
            before, end = laid[at], at + self.sizes[token]
            fit = ~closed[end]
            joint = np.flatnonzero(fit & (before >= 0))
            fit[joint] = self._all_fit(before[joint], token[joint])
            laid[end[fit]] = token[fit]
            at = np.where(fit, end, at)
            token = np.where(fit, longest[at], self.shorter_ids[token])
            while len(stuck := np.flatnonzero(token < 0)):
                back, last = at[stuck], laid[at[stuck]]
                if (last < 0).any():
                    raise ValueError("these ranks are not those of merges learnt one by one")
                token[stuck], at[stuck] = self.shorter_ids[last], back - self.sizes[last]
                closed[back], laid[back] = True, -1
            going = at < stop
        ends = np.cumsum(laid >= 0)[stops] * 4
        ids = laid[laid >= 0].astype(np.int32).tobytes()
        return [self.only_whole.get(split) or ids[a:b]
                for split, (a, b) in zip(splits, pairwise([0, *ends.tolist()]), strict=True)]


class TextIds:
    """32-bit ids by text, from a memo of the splits met lately."""

    def __init__(self, codec: BytePairs, split: Callable[[str], list[str]]):
        self.codec, self.split = codec, split
        # Not a method of this object: the two would refer to each other and outlive their use.
        self.splits = Memo(
            lambda part: array("i", codec.encode_split(part.encode("utf-8").decode("latin-1"))).tobytes(),
            entries=MEMO_SPLITS)

    def __getitem__(self, text: str) -> bytes:
        return b"".join(map(self.splits.__getitem__, self.split(text)))

    def of_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, whose new splits are encoded together."""
        cut = list(map(self.split, texts))
        self.splits.learn(chain.from_iterable(cut), self.codec.encode_splits)
        return [b"".join(map(self.splits.__getitem__, splits)) for splits in cut]


def _memo(content: bytes, pattern: str) -> TextIds:
    return TextIds(BytePairs(read_ranks(content)), regex.compile(pattern).findall)


def _some_at_once(texts: pa.Array) -> Iterator[list[str]]:
    some, chars = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        chars += len(some[-1])
        if chars >= CHARS_AT_ONCE:
            yield some
            some, chars = [], 0
    yield some


def _tokens(content: bytes) -> pa.Array:
    """Token bytes by rank; NULL where a rank is missing."""
    bytes_of = {rank: token for token, rank in read_ranks(content).items()}
    return pa.array(map(bytes_of.get, range(max(bytes_of) + 1)), pa.binary())


class BytePairCodec:
    """Column functions ``encode`` and ``decode`` for the ranks in one file.

    The file is read where the job is started and sent to the executors (about
    1 MB), which need no copy of it. A NULL text counts as empty; an empty text
    has no ids. NULL ids decode to empty bytes.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_path, "rb") as file:
            self.content = spark.sparkContext.broadcast(file.read())
        self.pattern, self.name = pattern, uuid4().hex

    def encode(self, text: str | Column) -> Column:
        """The ids of each text, as array<int>."""
        content, pattern, name = self.content, self.pattern, self.name

        def ids(texts: pa.Array) -> pa.Array:
            memo = kept_in_worker((name, "encode"), lambda: _memo(content.value, pattern))
            flat, ends = bytearray(), array("i", [0])
            for found in chain.from_iterable(map(memo.of_all, _some_at_once(texts))):
                flat += found
                ends.append(len(flat) // 4)
            return pa.ListArray.from_arrays(
                pa.array(np.frombuffer(ends, np.int32)), pa.array(np.frombuffer(flat, np.int32)))

        # Marked so that a plan which uses the ids twice still encodes once.
        return F.arrow_udf(ids, "array<int>").asNondeterministic()(text)

    def decode(self, ids: str | Column) -> Column:
        """The bytes that each array of ids stands for."""
        content, name = self.content, self.name

        def decoded(batch: pa.Array) -> pa.Array:
            tokens = kept_in_worker((name, "decode"), lambda: _tokens(content.value))
            ends, flat, stops = batch.offsets.to_numpy(), bytearray(), array("i", [0])
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = ends[first:first + ROWS_AT_ONCE + 1]
                laid = tokens.take(batch.values[part[0]:part[-1]])
                if laid.null_count:
                    raise ValueError("ids without a token")
                offsets = np.frombuffer(laid.buffers()[1], np.int32)[part - part[0]]
                stops.extend((len(flat) + offsets[1:].astype(np.int64)).tolist())
                flat += memoryview(laid.buffers()[2])[:offsets[-1]]
            return pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(stops), pa.py_buffer(flat)])

        return F.arrow_udf(decoded, "binary")(ids)
