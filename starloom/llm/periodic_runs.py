"""Stretches of text that repeat with a period, found by exact convolution at dyadic scales.

A run with period q repeats every block of its first part q words later. At each
scale the words are cut into blocks, and a number-theoretic transform gives the
sum of squared differences between a block and every place in the words after it.
Where the sum is zero the block occurs again; the distance is a possible period,
and the match is extended word by word to the whole run. Doubling the block length
doubles the periods looked for, so the work per word grows with the logarithm of
the text's length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime with roots of unity of every order up to 65,536, and a generator of them.
PRIME, GENERATOR = 65537, 3
#: Largest transform done as one product with a table.
TABLE = 256
#: Longest block; longer periods are looked for in more windows per block.
LONGEST_BLOCK = 8192
#: Words and transformed numbers handled at once.
WORDS_AT_ONCE, NUMBERS_AT_ONCE = 1 << 18, 1 << 16
#: Words by which a match is extended at once.
STEP = 64

LEAST_WORDS = 12

find_words = re.compile(r"[^\x20\x09-\x0D]+").findall


def _reduced(values: np.ndarray) -> np.ndarray:
    """Whole numbers modulo the prime, between -32,768 and 32,768."""
    values -= PRIME * np.rint(values / PRIME)
    return values


@cache
def _powers(size: int, backward: bool, rows: int, columns: int) -> np.ndarray:
    """``root ** (row * column)`` for the root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if backward else 1), PRIME)
    powers = np.ones(size, np.int64)
    for n in range(1, size):
        powers[n] = powers[n - 1] * root % PRIME
    return _reduced(powers[np.outer(np.arange(rows), np.arange(columns)) % size].astype(float))


def transform(rows: np.ndarray, size: int, backward: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row, zeros added up to ``size``.

    ``backward`` takes the inverse roots, unscaled, and gives the first half only. Rows may
    hold products of two reduced numbers: 256 of them times a third stay exact in doubles.
    """
    if size <= TABLE:
        return _reduced(rows @ _powers(size, backward, rows.shape[1], size // 2 if backward else size))
    # The usual split of a long transform: columns, a turn of each value, then rows.
    inner, held = size // TABLE, rows.shape[1] * TABLE // size
    parts = _reduced(_powers(TABLE, backward, TABLE, held) @ rows.reshape(-1, held, inner))
    parts = _reduced(parts * _powers(size, backward, TABLE, inner))
    parts = _reduced(parts @ _powers(inner, backward, inner, inner))
    whole = parts.transpose(0, 2, 1).reshape(-1, size)
    return whole[:, :size // 2] if backward else whole


def recurrences(words: np.ndarray, block: int, nearest: int, farthest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, distances) at which the block of ``words`` from the place may occur again.

    Every true recurrence is among them; a few others are, since sums are taken modulo a prime.
    """
    size, blocks = 2 * block, len(words) // block
    windows = -(-(farthest - nearest + 1) // block)
    code = _reduced(words * 40503 % (PRIME - 1) + 1.0)
    code = np.concatenate([code, np.zeros(nearest + (windows + 2) * block)])
    squares = np.concatenate([[0.0], np.cumsum(_reduced(code * code))])
    squares = squares[block:] - squares[:-block]  # of the block that starts at each place
    following = np.lib.stride_tricks.sliding_window_view(code, size)
    # The sum of squared differences is that of both blocks' squares less twice their product.
    factor = _reduced(np.array(-2.0 * pow(size, -1, PRIME)))
    at_once = max(NUMBERS_AT_ONCE // size, 1)
    for first in range(0, blocks, at_once):
        start = np.arange(first, min(first + at_once, blocks)) * block
        own = _reduced(code[start[0]:start[-1] + block].reshape(-1, block) * factor)
        own = transform(own, size, backward=False)
        # Turning the order of all but the first value round turns a product into a correlation.
        own[:, 1:] = own[:, :0:-1].copy()
        theirs = transform(following[start + nearest], size)
        for window in range(windows):
            begin = start + nearest + window * block
            if window:  # each block's next window is the next block's former one
                theirs = np.concatenate([theirs[1:], transform(following[begin[-1:]], size)])
            sums = transform(own * theirs, size, backward=True)
            sums += squares[begin[0]:begin[-1] + block].reshape(-1, block)
            sums += squares[start][:, None]
            which, shift = np.nonzero(sums == PRIME * np.rint(sums / PRIME))
            distance = nearest + window * block + shift
            fits = (distance <= farthest) & (start[which] + distance + block <= len(words))
            yield start[which[fits]], distance[fits]


def _equal_steps(words: np.ndarray, at: np.ndarray, distance: np.ndarray, way: int) -> np.ndarray:
    """From each place on, forwards or backwards, how many words equal those ``distance`` later."""
    length, left = np.zeros(len(at), np.int64), np.arange(len(at))
    steps = np.arange(STEP) * way
    while len(left):
        here = (at[left] + way * length[left])[:, None] + steps
        there = here + distance[left][:, None]
        inside = (here >= 0) & (there < len(words))
        same = inside & (words[np.where(inside, here, 0)] == words[np.where(inside, there, 0)])
        whole = same.all(1)
        length[left] += np.where(whole, STEP, same.argmin(1))
        left = left[whole]
    return length


def _matches(words: np.ndarray, at: np.ndarray, distance: np.ndarray, block: int) -> np.ndarray:
    """Which blocks really occur again at their distance."""
    left = np.arange(len(at))
    for done in range(0, block, STEP):
        steps = np.arange(done, min(done + STEP, block))
        here = at[left][:, None] + steps
        left = left[(words[here] == words[here + distance[left][:, None]]).all(1)]
    return left


def runs_of(words: np.ndarray, sizes: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, end, smallest period) of all runs of at least ``least`` words, by start and period.

    ``words`` holds numbered words of several texts, ``sizes`` their lengths. Each text
    ends with a number that occurs nowhere else, which no run can contain.
    """
    found = np.zeros((0, 3), np.int64)
    covering = np.full(len(words), -1)  # the longest run known at each place
    block, nearest, farthest = 2, 1, 6
    while len(sizes) and 2 * nearest <= sizes.max():
        place = np.flatnonzero(np.repeat(sizes > max(least, 2 * nearest), sizes))
        part = words[place]
        starts, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at, distance in recurrences(part, block, nearest, farthest):
            # Inside a run, multiples of its period say nothing new.
            if len(found) and len(at):
                run = found[covering[place[at]]]
                known = ((covering[place[at]] >= 0) & (distance % run[:, 2] == 0)
                         & (place[at] + distance + block <= run[:, 1]))
                at, distance = at[~known], distance[~known]
            true = _matches(part, at, distance, block)
            starts.append(at[true])
            distances.append(distance[true])
        at, distance = np.concatenate(starts), np.concatenate(distances)
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        # Of blocks in a row with one distance, the first finds the whole run.
        first = np.ones(len(at), bool)
        first[1:] = (np.diff(at) != block) | (np.diff(distance) != 0)
        at, distance = at[first], distance[first]
        begin = at - _equal_steps(part, at - 1, distance, -1)
        end = at + _equal_steps(part, at, distance, 1) + distance
        long = end - begin >= np.maximum(least, 2 * distance)
        new = np.stack([place[begin[long]], place[end[long] - 1] + 1, distance[long]], axis=1)
        found = np.concatenate([found, new])
        # The same stretch has several periods if one divides the others.
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        fresh = np.ones(len(found), bool)
        fresh[1:] = (np.diff(found[:, :2], axis=0) != 0).any(1)
        found = found[fresh]
        covering[:] = -1
        for number in np.argsort(found[:, 1] - found[:, 0], kind="stable"):
            covering[found[number, 0]:found[number, 1]] = number
        nearest, block = farthest + 1, min(2 * block, LONGEST_BLOCK)
        farthest = nearest + 2 * block - 1 if block < LONGEST_BLOCK else max(int(sizes.max()) // 2, nearest)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _described(texts: list[list[str]], least: int) -> Iterator[tuple[int, list[dict[str, int]], str]]:
    """Per text: number of words, its runs, and the text with one period left of each run."""
    number: defaultdict[object, int] = defaultdict(count().__next__)
    numbered: list[int] = []
    for n, words in enumerate(texts):
        numbered += [number[word] for word in words]
        numbered.append(number[n])
    sizes = np.array([len(words) + 1 for words in texts])
    runs = runs_of(np.array(numbered, np.int64), sizes, least)
    offsets = np.cumsum(sizes) - sizes
    owner = np.searchsorted(offsets, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for n, words in enumerate(texts):
        own = runs[bounds[n]:bounds[n + 1]] - [offsets[n], offsets[n], 0]
        kept = words
        if len(own):
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, own[:, 0] + own[:, 2], 1)
            np.add.at(covered, own[:, 1], -1)
            kept = [words[i] for i in np.flatnonzero(np.cumsum(covered)[:-1] == 0)]
        yield (len(words), [{"start": s, "length": e - s, "period": p} for s, e, p in own.tolist()], " ".join(kept))


DESCRIPTION = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def find_periodic_runs(docs: DataFrame, text: str = "text", to: str = "periodic",
                       least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the column ``to``: words, runs and the text without its repetitions.

    Words are separated by ASCII white space. A run is a stretch of at least ``least``
    words (6 or more) and two periods that repeats with its smallest ``period`` and
    cannot be extended; ``start`` counts words from 0. Runs are ordered by start, then
    period. ``collapsed`` keeps only the first period of each run, words joined by one
    space. NULL and empty texts have no words and no runs. A column that is already
    named ``to`` is replaced; all other columns and repeated rows stay.
    """
    if least < 6:
        raise ValueError("runs of fewer than 6 words are not looked for")

    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, held, size = [], [], 0
            for value in batch:
                held.append(find_words(value or ""))
                size += len(held[-1])
                if size >= WORDS_AT_ONCE:
                    rows += _described(held, least)
                    held, size = [], 0
            rows += _described(held, least) if held else []
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return docs.withColumn(to, F.pandas_udf(described, DESCRIPTION)(text))
