"""Passages that occur more than once anywhere in a corpus, found by exact counts of word windows.

Every window of so many words is counted, but windows do not travel one by one.
Each has a minimiser, the least of its short word groups in a fixed random order, and
equal windows have equal minimisers. Consecutive windows that share one travel
together as one packed string to the minimiser's bucket, where they are compared.
Word groups that many texts hold come last in the order: a window that also holds a
rarer group goes elsewhere, and windows that do not are equal in most texts and are
sent at most twice by each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import normal, word_bounds, word_hashes
from starloom.sinks.files import new_run_folder

#: Words of a minimiser.
GROUP_WORDS = 3
#: Texts from which frequent word groups are taken; they change where windows go, never results.
SAMPLE_TEXTS = 4_000
#: A word group is frequent if the sample holds it this often; the most frequent ones are broadcast.
OFTEN, FREQUENT = 4, 65_535
#: Strings sent that a task remembers.
KNOWN_STRINGS = 400_000
#: Rows that a task hands on at once.
ROWS_AT_ONCE = 20_000
#: Strings of one minimiser that a task compares in memory; beyond, their windows are counted by Spark.
BUCKET_STRINGS = 20_000

_LAST_BITS = np.uint64((1 << 20) - 1)


def word_groups(hashes: np.ndarray) -> np.ndarray:
    """A number for every group of consecutive words, below 2**63."""
    mixed = np.zeros(max(len(hashes) - GROUP_WORDS + 1, 0), np.uint64)
    for n in range(GROUP_WORDS):
        mixed = (mixed ^ hashes[n:n + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed >> np.uint64(1)


def shared_windows(groups: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, window after the last, minimiser) of each stretch of windows that share one.

    A window holds ``width`` groups. Where the least group occurs twice the first counts,
    so no two windows of a stretch can be equal.
    """
    if len(groups) < width:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    least = np.lib.stride_tricks.sliding_window_view(groups, width).argmin(1) + np.arange(len(groups) - width + 1)
    first = np.flatnonzero(np.diff(least, prepend=-1))
    return first, np.append(first[1:], len(least)), groups[least[first]]


def windows_of(words: bytes, window: int) -> Iterator[bytes]:
    """Each window of a normal text."""
    starts, ends = word_bounds(words)
    for start, end in zip(starts.tolist(), ends[window - 1:].tolist()):
        yield words[start:end]


def repeated_ranges(copies: dict[bytes, int], window: int) -> Iterator[tuple[bytes, int, int]]:
    """(string, first word, word after the last) of all that lies in windows occurring twice or more."""
    if len(copies) == 1:
        for packed, number in copies.items():
            if number > 1:
                yield packed, 0, packed.count(b" ") + 1
        return
    seen: dict[bytes, tuple[bytes, int]] = {}
    again: dict[bytes, set[int]] = {}
    for packed, number in copies.items():
        for n, held in enumerate(windows_of(packed, window)):
            other = seen.setdefault(held, (packed, n))
            if number > 1 or other != (packed, n):
                again.setdefault(packed, set()).add(n)
                again.setdefault(other[0], set()).add(other[1])
    for packed, starts in again.items():
        ordered = np.array(sorted(starts))
        for part in np.split(ordered, np.flatnonzero(np.diff(ordered) > 1) + 1):
            yield packed, int(part[0]), int(part[-1]) + window


def _digest(packed: bytes) -> bytes:
    return xxhash.xxh3_128_digest(packed)


def _frequent(texts: DataFrame) -> np.ndarray:
    """The most frequent word groups of a sample of ``texts``, rising."""
    sample = texts.sample(min(1.0, SAMPLE_TEXTS / max(texts.count(), 1)), seed=1)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.zeros(0, np.uint64)]
            for text in map(normal, batch.column(0).to_pylist()):
                held.append(word_groups(word_hashes(text, word_bounds(text)[0])))
            groups, counts = np.unique(np.concatenate(held), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(groups.astype(np.int64)), pa.array(counts)], ["group", "n"])

    often = (sample.mapInArrow(grouped, "group bigint, n bigint").groupBy("group").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= OFTEN).orderBy(F.desc("n"), "group").limit(FREQUENT))
    return np.sort(np.array([row.group for row in often.collect()], np.uint64))


def remove_repeated(docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text",
                    to: str = "unrepeated") -> DataFrame:
    """``docs`` with the column ``to``: n_words, n_removed and the text without repeated passages.

    Words are separated by ASCII white space and compared as they are. A word goes if a
    window of ``window`` consecutive words around it occurs anywhere else, in the same
    text or another; so of a repeated passage no copy stays. The words that stay are joined
    by one space. NULL texts have no words. Rows with the same key and text, NULL keys
    included, are copies of each other and all keep their place. A column that is already
    named ``to`` is replaced.
    """
    if window < GROUP_WORDS:
        raise ValueError(f"a window holds at least {GROUP_WORDS} words")
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("content"),
                        F.coalesce(text, F.lit("")).alias("text"))
    often = _frequent(texts.select("text"))
    # Most groups are told from frequent ones by their last 20 bits.
    marked = np.zeros(1 << 20, bool)
    marked[often & _LAST_BITS] = True
    frequent = spark.sparkContext.broadcast((often, marked))
    strings_of_one, width = BUCKET_STRINGS, window - GROUP_WORDS + 1

    def strings(value: str) -> Iterator[tuple[int, int, bytes]]:
        """(first word, minimiser, words) of each stretch of windows in a text."""
        words, (often, marked) = normal(value), frequent.value
        starts, ends = word_bounds(words)
        groups = word_groups(word_hashes(words, starts))
        maybe = np.flatnonzero(marked[groups & _LAST_BITS])
        known = maybe[often[np.searchsorted(often, groups[maybe]) % max(len(often), 1)] == groups[maybe]]
        groups[known] |= np.uint64(2**63)
        first, last, least = shared_windows(groups, width)
        begins, stops = starts[first], ends[last + window - 2]
        least = (least ^ np.uint64(2**63)).astype(np.int64)
        for n, group, begin, stop in zip(first.tolist(), least.tolist(), begins.tolist(), stops.tolist()):
            yield n, group, words[begin:stop]

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies: dict[bytes, int] = {}

        def rows() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for value in batch.column(0):
                    for _, least, packed in strings(value.as_py()):
                        digest = _digest(packed)
                        number = copies[digest] = copies.get(digest, 0) + 1
                        if number <= 2:  # two copies tell that a string occurs again
                            yield least, packed
                    if len(copies) > KNOWN_STRINGS:
                        copies.clear()

        found = rows()
        while part := list(islice(found, ROWS_AT_ONCE)):
            least, packed = zip(*part)
            yield pa.RecordBatch.from_arrays([pa.array(least, pa.int64()), pa.array(packed, pa.binary())],
                                             ["least", "packed"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeated ranges of strings, which come ordered by minimiser."""
        rows: list[tuple[bytes, int, int, bytes | None]] = []
        held: dict[bytes, int] = {}
        current, crowded = None, False

        def singly(packed: bytes) -> None:
            for n, words in enumerate(windows_of(packed, window)):
                rows.append((_digest(packed), n, n + window, _digest(words)))

        for batch in batches:
            for least, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if least != current:
                    if len(held) > 1 or max(held.values(), default=0) > 1:
                        rows += [(_digest(p), a, b, None) for p, a, b in repeated_ranges(held, window)]
                    held, current, crowded = {}, least, False
                if crowded:
                    singly(packed)
                    continue
                held[packed] = held.get(packed, 0) + 1
                if len(held) > strings_of_one:
                    for other, number in held.items():
                        for _ in range(min(number, 2)):
                            singly(other)
                    held, crowded = {}, True
            yield _ranges(rows)
            rows.clear()
        yield _ranges([(_digest(p), a, b, None) for p, a, b in repeated_ranges(held, window)])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ((n, first, _digest(packed)) for n, value in enumerate(batch.column(2))
                     for first, _, packed in strings(value.as_py()))
            while part := list(islice(found, ROWS_AT_ONCE)):
                row, first, string = zip(*part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                     pa.array(first, pa.int32()), pa.array(string, pa.binary())],
                    ["key", "content", "first", "string"])

    folder = new_run_folder(spark, "passages")
    (texts.select("text").mapInArrow(sent, "least bigint, packed binary")
     .repartition("least").sortWithinPartitions("least")
     .mapInArrow(compared, "string binary, begin int, end int, window binary").write.parquet(folder))
    ranges = spark.read.parquet(folder)
    single = ranges.filter("window IS NOT NULL")
    often = single.groupBy("window").count().filter("count > 1")
    repeated = ranges.filter("window IS NULL").unionByName(single.join(often, "window", "left_semi")).drop("window")
    places = texts.mapInArrow(placed, f"key {kind}, content bigint, first int, string binary")
    found = places.join(repeated, "string").groupBy("key", "content").agg(F.collect_set(F.struct(
        (F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("end")).alias("end"))).alias("_ranges"))
    found = found.select(F.col("key").alias("_key"), F.col("content").alias("_content"), "_ranges")

    return docs.join(found, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_content")), "left") \
        .withColumn(to, F.arrow_udf(_without, RESULT)(F.col(text), F.col("_ranges"))).drop("_key", "_content", "_ranges")


RESULT = "n_words bigint, n_removed bigint, text string"


def _ranges(rows: list[tuple[bytes, int, int, bytes | None]]) -> pa.RecordBatch:
    kinds = pa.binary(), pa.int32(), pa.int32(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], kind) for n, kind in enumerate(kinds)],
                                      ["string", "begin", "end", "window"])


def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Each text without the words in its ranges."""
    sizes, removed, left = [], [], []
    for text, own in zip(map(normal, texts.to_pylist()), ranges.to_pylist()):
        size = text.count(b" ") + 1 if text else 0
        kept = size
        if own:
            covered = np.zeros(size + 1, np.int64)
            np.add.at(covered, [r["begin"] for r in own], 1)
            np.add.at(covered, [r["end"] for r in own], -1)
            stay = np.flatnonzero(np.cumsum(covered)[:-1] == 0)
            words, kept = text.split(b" "), len(stay)
            text = b" ".join([words[n] for n in stay])
        sizes.append(size)
        removed.append(size - kept)
        left.append(text.decode())
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(left, pa.string())], ["n_words", "n_removed", "text"])
