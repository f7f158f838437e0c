"""Packing tokenized documents into as few training sequences as possible.

Documents are tokenized and cut once. How to fill sequences depends only on how
many pieces there are of each length, a table of at most ``capacity`` rows. So
the search runs on that table, and each filling it chooses is used as often as
the lengths last. Spark then numbers the pieces of each length and looks up
where each number goes.
"""

from __future__ import annotations

import json
import struct
from collections import Counter
from collections.abc import Callable, Iterator
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.byte_pairs import SPLIT_PATTERN
from starloom.llm.pieces import Memo, kept_in_worker, pieces
from starloom.sinks.files import new_run_folder

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: Fillings that the search tries before it keeps the best packing found so far.
SEARCH_STEPS = 5_000
#: Entries of each half of a worker's memo.
MEMO_PIECES = 200_000
#: Bytes of ids after which a task hands on what it has cut.
BYTES_AT_ONCE = 4_000_000


# --- choosing the fillings ------------------------------------------------------------------

def _moved(sums: int, most: int) -> int:
    """The bits of ``sums``, and each of them moved up by 1 to ``most``."""
    done = 0
    while done < most:
        step = min(done + 1, most - done)
        sums |= sums << step
        done += step
    return sums


def _dominated(filling: list[int], unused: int, others: int) -> bool:
    """Whether a piece left over could take the place of shorter ones, or of none, in ``filling``.

    The shorter ones then fit wherever that piece would have gone, so the exchange never
    costs a sequence. Bit n of ``others`` is set if a piece of length n is left over.
    """
    one, several = 0, 0  # sums of one piece, and of two or more
    for size in filling:
        several |= (several | one) << size
        one |= 1 << size
    longer = _moved((one | 1) << 1, unused - 1) if unused else 0
    return bool((_moved(several, unused) | longer) & others)


def _fillings(left: list[int], room: int, waste: int) -> Iterator[tuple[list[int], bool]]:
    """Fillings of ``room`` with at most ``waste`` tokens unused, and whether each is dominated.

    The best fit comes first, and among equal sums the filling with the longest pieces,
    which is never dominated.
    """
    within = (2 << room) - 1
    sums = [1]  # bit n of sums[size]: pieces no longer than size can add up to n
    for size in range(1, room + 1):
        reach, copies, take = sums[-1], min(left[size], room // size), 1
        while copies:
            take = min(take, copies)
            reach |= reach << take * size & within
            copies, take = copies - take, take * 2
        sums.append(reach)

    def exactly(rest: int, longest: int) -> Iterator[list[int]]:
        if not rest:
            yield []
        for size in range(min(longest, rest), 0, -1):
            if not sums[size] >> rest & 1:
                return
            for copies in range(min(left[size], rest // size), 0, -1):
                if sums[size - 1] >> (rest - copies * size) & 1:
                    for shorter in exactly(rest - copies * size, size - 1):
                        yield [size] * copies + shorter

    present = sum(1 << size for size in range(1, room + 1) if left[size])
    for unused in range(min(room, waste) + 1):
        if sums[room] >> (room - unused) & 1:
            for found in exactly(room - unused, room):
                used_up = sum(1 << size for size, n in Counter(found).items() if n == left[size])
                yield found, _dominated(found, unused, present ^ used_up)


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY,
                 steps: int = SEARCH_STEPS) -> list[tuple[list[int], int]]:
    """(lengths that share a sequence, number of such sequences), in few sequences overall.

    Bin completion: the longest piece left is always placed next, with every undominated
    filling around it, from the best fit to looser ones. Each is used as often as the lengths
    last, and later just once. The first descent is plain best fit and gives the first
    packing to beat. A branch is left as soon as its
    unused tokens rule out a better packing; the search ends when none can be
    better or after ``steps`` fillings.
    """
    left = [0] * (capacity + 1)
    for size, n in counts.items():
        left[size] = n
    total = sum(size * n for size, n in counts.items())
    fewest = max(-(-total // capacity), sum(n for size, n in counts.items() if 2 * size > capacity))
    best: list[tuple[list[int], int]] = []
    best_size = sum(counts.values()) + 1
    path: list[tuple[list[int], int, int]] = []  # lengths, times, tokens unused
    open_: list[Iterator[tuple[list[int], bool, bool]]] = []
    unused = 0

    def options() -> Iterator[tuple[list[int], bool, bool]]:
        longest = next(size for size in range(capacity, 0, -1) if left[size])
        others = left[:]
        others[longest] -= 1
        spare = (best_size - 1) * capacity - total - unused if best else capacity
        return (([longest, *found], dominated, once) for once in (False, True)
                for found, dominated in _fillings(others, capacity - longest, spare))

    while True:
        if not any(left):
            size = sum(times for _, times, _ in path)
            if size < best_size:
                best, best_size = [(lengths, times) for lengths, times, _ in path], size
            if best_size <= fewest:
                return best
        elif len(open_) == len(path):
            open_.append(options())
        # Take the next filling at the deepest open place, or step back.
        while True:
            option = next(open_[-1], None) if len(open_) > len(path) else None
            if option is not None:
                break
            if len(open_) > len(path):
                open_.pop()
            if not path:
                return best
            lengths_back, times, waste = path.pop()
            unused -= waste
            for size in lengths_back:
                left[size] += times
        steps -= 1
        if steps < 0 and best:
            return best
        lengths, dominated, once = option
        times = min(left[size] // n for size, n in Counter(lengths).items())
        if dominated or once and times == 1:
            continue
        times = 1 if once else times
        waste = (capacity - sum(lengths)) * times
        if best and total + unused + waste > (best_size - 1) * capacity:
            continue
        for size in lengths:
            left[size] -= times
        unused += waste
        path.append((lengths, times, waste))


def _places(fillings: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first number, last number, first sequence, sequences, offset) of each place."""
    out, numbered, sequence = [], Counter(), 0
    for lengths, times in fillings:
        offset = 0
        for size, copies in Counter(lengths).items():
            first = numbered[size]
            numbered[size] += copies * times
            out.append((size, first, numbered[size] - 1, sequence, times, offset))
            offset += size * copies
        sequence += times
    return out


# --- tokenizing and cutting -----------------------------------------------------------------

def _memo(content: bytes) -> Memo:
    """Little-endian 32-bit ids by piece of text.

    The vocabulary of a byte-level tokenizer file is its table of ranks, which
    a faster library reads as well. Texts with special strings, which only the
    file's own library knows, go to that one.
    """
    described = json.loads(content)
    tokenizer = Tokenizer.from_buffer(content)
    # Byte-level vocabularies write the bytes that are no visible Latin-1 character as U+0100 on.
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    special = [token["content"] for token in described["added_tokens"]]
    ranks = {bytes(map(byte_of.__getitem__, token)): rank
             for token, rank in described["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(piece: str) -> bytes:
        if any(token in piece for token in special):
            ids = tokenizer.encode(piece, add_special_tokens=False).ids
        else:
            ids = fast.encode_ordinary(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    return Memo(encode, entries=MEMO_PIECES)


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                  end: int = END_OF_DOCUMENT, key: str = "doc_id", text: str = "text",
                  with_ids: bool = False) -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32 and, if asked for, ids.

    A document is the ids of its text (NULL counts as empty) followed by
    ``end``. Only documents longer than ``capacity`` are cut, into pieces of
    that length but for the first, which may be shorter. Other columns are
    dropped; rows that repeat a key are documents of their own.
    """
    with open(tokenizer_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    last, name = np.array([end], "<u4").tobytes(), uuid4().hex

    def batch_of(keys: pa.Array, rows: list[int], cuts: list[tuple]) -> pa.RecordBatch:
        number, start, length, crc, parts = zip(*cuts) if cuts else ((),) * 5
        columns = [keys.take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()),
                   *(pa.array(x, pa.int64()) for x in (start, length, crc))]
        if with_ids:
            columns.append(pa.array([np.frombuffer(x, "<i4") for x in parts], pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(columns, names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = kept_in_worker(name, lambda: _memo(content.value))
        for batch in batches:
            rows, cuts, held = [], [], 0
            for row, value in enumerate(batch.column(1)):
                ids = b"".join(map(memo.__getitem__, pieces(value.as_py() or ""))) + last
                size = len(ids) // 4
                ends = range((size - 1) % capacity + 1, size + 1, capacity)
                for number, stop in enumerate(ends):
                    start = ends[number - 1] if number else 0
                    part = ids[4 * start:4 * stop]
                    rows.append(row)
                    cuts.append((number, start, stop - start, crc32(part), part if with_ids else None))
                held += len(ids)
                if held >= BYTES_AT_ONCE:
                    yield batch_of(batch.column(0), rows, cuts)
                    rows, cuts, held = [], [], 0
            yield batch_of(batch.column(0), rows, cuts)

    kind = docs.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
              + ", ids array<int>" * with_ids)
    names = [key, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    return docs.select(key, text).mapInArrow(cut, schema)


# --- placing the pieces ---------------------------------------------------------------------

def place_pieces(spark: SparkSession, cut: DataFrame, capacity: int = CAPACITY,
                 pack: Callable[..., list[tuple[list[int], int]]] = pack_lengths) -> DataFrame:
    """The pieces in ``cut`` with ``sequence_id`` and ``offset``, packed without gaps.

    Pieces are stored first, so a lost task finds the same rows in the same
    places. They are numbered per length and file; the numbers of a length go on
    from file to file, so no task holds all pieces of a frequent length.
    """
    folder = new_run_folder(spark, "pieces")
    cut.write.parquet(folder)
    stored = spark.read.schema(cut.schema).parquet(folder)
    counts = {row.length: row["count"] for row in stored.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        _places(pack(counts, capacity)) if counts else [],
        "_size bigint, _first bigint, _last bigint, _sequence bigint, _times bigint, _offset bigint")
    rows = stored.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_row"))
    before = Window.partitionBy("length").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("length", "_file").agg(F.count(F.lit(1)).alias("_n"))
              .select("length", "_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy("length", "_file").orderBy("_row")) - 1
    numbered = (rows.withColumn("_within", within).join(starts, ["length", "_file"])
                .withColumn("_number", F.col("_start") + F.col("_within")))
    # A packing has at most one filling per length, so its places are few however many pieces.
    here = F.col("_number") - F.col("_first")
    return (
        numbered.join(F.broadcast(places), (F.col("length") == F.col("_size"))
                      & F.col("_number").between(F.col("_first"), F.col("_last")))
        .select(*cut.columns, (F.col("_sequence") + here % F.col("_times")).alias("sequence_id"),
                (F.col("_offset") + F.floor(here / F.col("_times")) * F.col("length")).alias("offset"))
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   end: int = END_OF_DOCUMENT, with_ids: bool = False) -> DataFrame:
    """All ``docs`` as pieces with their sequence and their place in it."""
    cut = cut_documents(docs, tokenizer_path, capacity, end, with_ids=with_ids)
    return place_pieces(docs.sparkSession, cut, capacity)
