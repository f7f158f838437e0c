"""Token counts of whole texts without tokenizing frequent words again and again.

Two tiers stand before the tokenizer. The first is a compact table of the
corpus's most frequent pieces (white-space-delimited words) and their token
counts, broadcast to all workers. What it misses is encoded once per worker and
remembered there. Pieces are never shuffled: which ones are frequent is judged by
a bounded draw of texts. The table only saves work; counts are exact whatever it holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.pieces import MEMO_PIECE_CHARS, Memo, kept_in_worker, pieces

#: Entries of the broadcast table (a few hundred kB).
FREQUENT_PIECES = 20_000
#: Texts that show which pieces are frequent, and the tasks that go through them.
DRAWN_TEXTS, DRAWN_TASKS = 5_000, 8
#: Distinct pieces that such a task counts at once, and those it sends to the driver.
TASK_PIECES = 200_000
TASK_TOP = 20_000
#: Entries of each half of a worker's memo.
MEMO_COUNTS = 400_000


def frequent_pieces(docs: DataFrame, text: str = "text", top: int = FREQUENT_PIECES) -> list[str]:
    """About the ``top`` most frequent pieces, judged by some ``DRAWN_TEXTS`` whole texts; ties by piece.

    Each task counts the pieces of its texts, forgetting the rarest when it holds too
    many. What is missed or misjudged changes which pieces are looked up first, never a
    token count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(pieces(value.as_py() or ""))
                if len(seen) > TASK_PIECES:
                    seen = Counter(dict(seen.most_common(TASK_PIECES // 2)))
        best = [(p, n) for p, n in seen.most_common(TASK_TOP) if len(p) <= MEMO_PIECE_CHARS]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in best], pa.string()), pa.array([n for _, n in best], pa.int64())],
            names=["piece", "n"])

    share = min(1.0, DRAWN_TEXTS / max(docs.count(), 1))
    drawn = docs.select(text).sample(share, seed=1).repartition(DRAWN_TASKS)
    found: Counter[str] = Counter()
    for row in drawn.mapInArrow(count, "piece string, n bigint").collect():  # at most tasks x TASK_TOP rows
        found[row.piece] += row.n
    return sorted(found, key=lambda piece: (-found[piece], piece))[:top]


def _tokenizer(content: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _length(tokenizer: Tokenizer, piece: str) -> int:
    return len(tokenizer.encode(piece, add_special_tokens=False))


def _memo(content: bytes, known: dict[str, int]) -> Memo:
    tokenizer = _tokenizer(content)
    return Memo(lambda piece: _length(tokenizer, piece), known, MEMO_COUNTS)


def token_counter(spark: SparkSession, tokenizer_path: str, frequent: list[str]):
    """A column function that gives the token count of each text as bigint.

    Counts are those of the tokenizer in the file over the whole text: no begin
    or end tokens, no truncation or padding, and the strings of special tokens
    inside a text handled as the library does by default. NULL and empty texts
    have 0 tokens. The tokenizer must not join characters across white space.
    """
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    tokenizer = _tokenizer(content)
    name = uuid4().hex
    table = spark.sparkContext.broadcast(
        (content, {piece: _length(tokenizer, piece) for piece in frequent}))

    def count(texts: pa.Array) -> pa.Array:
        length = kept_in_worker(name, lambda: _memo(*table.value)).__getitem__
        return pa.array([sum(map(length, pieces(text.as_py() or ""))) for text in texts], pa.int64())

    def column(text: str | Column) -> Column:
        return F.arrow_udf(count, "bigint").asNondeterministic()(text)

    return column
