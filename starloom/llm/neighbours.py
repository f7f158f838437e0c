"""Approximate nearest neighbours by cosine, giving up on candidates after a few dimensions.

Vectors are scaled to length one, turned by a random rotation and kept in lists
around centres. After the rotation any few dimensions are a fair sample of the
whole distance. So within each probed list, distances grow block by block of
dimensions, and a test drops candidates whose distance so far is too large for
them to end up among the nearest found before. Scores of those that stay are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the centres are fitted on, at most, and centres, at most.
FIT_VECTORS, MOST_LISTS = 20_000, 1_024
FIT_ROUNDS = 8
#: Share of the lists that a query probes (high, so that vectors without clusters are found
#: as well), and the least number of vectors in them.
PROBED, LEAST_FOUND = 0.8, 200
#: Dimensions per block, and how many standard errors too far a candidate must be.
BLOCK, DOUBT = 16, 1.0
#: Parts that the vectors are dealt to, queries that meet a part together, and vectors compared at once.
SHARDS, BATCH, COMPARED = 16, 2_000, 100
#: Pairs that are measured in full at once.
PAIRS = 20_000


class Index(NamedTuple):
    """Rotation, unit centres (rotated) and the number of vectors in each list."""
    turn: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # so that no square overflows or vanishes
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def fit_centres(vectors: np.ndarray, lists: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation and ``lists`` centres of the rotated unit vectors."""
    rng = np.random.default_rng(11)
    turn = np.linalg.qr(rng.normal(size=(vectors.shape[1],) * 2))[0]
    unit = _unit(vectors) @ turn
    centres = unit[rng.permutation(len(unit))[:lists]]
    for _ in range(FIT_ROUNDS):
        nearest = (unit @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return turn, centres


def within_reach(queries: np.ndarray, vectors: np.ndarray, bar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector), as two arrays of positions, that may be nearer than the query's ``bar``.

    All are rotated unit vectors; a bar is a squared distance. Distances grow block by
    block, and a pair whose distance so far is too large is not followed further.
    """
    size, seen = vectors.shape[1], min(BLOCK, vectors.shape[1])
    a, b = queries[:, :seen], vectors[:, :seen]
    table = np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)
    limit = lambda: bar * seen / size * (1 + DOUBT / np.sqrt(seen)) ** 2 if seen < size else bar * (1 + 1e-9) + 1e-12
    q, v = np.nonzero(table <= limit()[:, None])
    so_far = table[q, v]
    while seen < size:
        block = slice(seen, seen + BLOCK)
        so_far += ((queries[q, block] - vectors[v, block]) ** 2).sum(1)
        seen = min(seen + BLOCK, size)
        alive = so_far <= limit()[q]
        q, v, so_far = q[alive], v[alive], so_far[alive]
    return q, v


class Nearest:
    """The nearest found so far for each of some queries, each key once."""

    def __init__(self, queries: int, top: int, ids: np.ndarray):
        self.top, self.bar = top, np.full(queries, 8.0)  # no squared distance of unit vectors is over 4
        self.query, self.id, self.score = np.empty(0, np.int64), ids[:0], np.empty(0)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids = np.concatenate([self.query, query]), np.concatenate([self.id, ids])
        score = np.concatenate([self.score, score])
        order = np.lexsort((-score, ids, query))
        query, ids, score = query[order], ids[order], score[order]
        once = np.r_[True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])][:len(query)]
        query, ids, score = query[once], ids[once], score[once]
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last, kept = place == self.top - 1, place < self.top
        self.bar[query[last]] = 2 - 2 * score[last]
        self.query, self.id, self.score = query[kept], ids[kept], score[kept]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, and not all zeros."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(rows: DataFrame, is_query: Column, top: int = 5, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score) of the ``top`` nearest found for each row with ``is_query``.

    Candidates are all rows with another key; score is the cosine, and ties go to
    the smaller key. Vectors without a direction, with a NULL key or of another
    length than most take no part. A repeated key counts once, with its nearest
    vector. With fewer candidates than ``top`` all are given.
    """
    spark = rows.sparkSession
    kind = rows.schema[key].dataType.simpleString()
    out = f"query_id {kind}, `{key}` {kind}, score double"
    rows = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                       F.coalesce(is_query, F.lit(False)).alias("asks")).filter(usable(F.col("vector")))
    rows = rows.filter("id IS NOT NULL")
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, `{key}` {kind}, score double")
    rows = rows.filter(F.size("vector") == lengths["size"])

    share = int(min(1.0, FIT_VECTORS / lengths["count"]) * 1_000_000)
    drawn = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select("vector")
    sample = np.array([row.vector for row in (drawn.collect() or rows.select("vector").take(1))])
    turn, centres = fit_centres(sample, int(np.clip(np.sqrt(lengths["count"]) / 2, 1, MOST_LISTS)))
    model = spark.sparkContext.broadcast((turn, centres))

    def assigned(vectors: pa.Array) -> pa.Array:
        turn, centres = model.value
        return pa.array((_unit(_matrix(vectors)) @ turn @ centres.T).argmax(1) if len(vectors) else [], pa.int32())

    listed = rows.withColumn("list", F.arrow_udf(assigned, "int")("vector"))
    sizes = np.zeros(len(centres), np.int64)
    for row in listed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    index = spark.sparkContext.broadcast(Index(turn, centres, sizes))

    # Each part of the vectors meets each batch of queries in one task, which reads the queries
    # first and then the vectors list by list. So it holds no more than a batch at any time.
    # Lists of more than average size are dealt to several parts.
    batches = int(-(-lengths["count"] // (50 * BATCH)))
    spread = F.element_at(F.lit(np.maximum(sizes * len(sizes) // max(sizes.sum(), 1), 1).tolist()), F.col("list") + 1)
    shard = F.pmod(F.col("list") + F.pmod(F.xxhash64("id", F.lit(1)), spread), F.lit(SHARDS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asks = rows.filter("asks").select(
        "id", "vector", F.lit(-1).alias("list"), F.pmod(F.xxhash64("id"), F.lit(batches)).alias("batch"),
        every(SHARDS).alias("shard"))
    held = listed.select("id", "vector", "list", every(batches).alias("batch"), shard.alias("shard"))
    met = (held.unionByName(asks).withColumn("part", (F.col("batch") * SHARDS + F.col("shard")).cast("int"))
           .repartitionById(SHARDS * batches, F.col("part")).sortWithinPartitions("list")
           .select("id", "vector", "list"))

    def probed(turned: np.ndarray) -> np.ndarray:
        """Which lists each query looks into: a share of all, and more until they hold enough."""
        centres, sizes = index.value.centres, index.value.sizes
        order = (-(turned @ centres.T)).argsort(1)
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        wanted = (np.arange(len(centres)) < np.ceil(PROBED * len(centres))) | (before < LEAST_FOUND)
        out = np.empty_like(wanted)
        np.put_along_axis(out, order, wanted, 1)
        return out

    def searched(sorted_rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, found = [], None
        for batch in sorted_rows:
            if not len(batch):
                continue
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2).to_numpy()
            id_type = batch.column(0).type
            ids = ids.astype(str) if ids.dtype == object else ids
            unit, first = _unit(_matrix(batch.column(1))), np.searchsorted(lists, 0)
            if first:
                asked.append((ids[:first], unit[:first]))
            if first == len(ids) or not asked:
                continue
            if found is None:
                own, queries = (np.concatenate(x) for x in zip(*asked))
                turned_queries = queries @ index.value.turn
                looks, found = probed(turned_queries), Nearest(len(own), top, own)
            turned = unit @ index.value.turn
            cuts = np.flatnonzero(np.diff(lists[first:])) + first + 1
            for start, end in zip([first, *cuts], [*cuts, len(ids)]):
                who = np.flatnonzero(looks[:, lists[start]])
                for at in range(start, end, COMPARED):
                    some = slice(at, min(at + COMPARED, end))
                    q, v = within_reach(turned_queries[who], turned[some], found.bar[who])
                    q, v = who[q], v + at
                    other = own[q] != ids[v]
                    q, v = q[other], v[other]
                    if len(q):
                        score = [(queries[q[n:n + PAIRS]] * unit[v[n:n + PAIRS]]).sum(1) for n in range(0, len(q), PAIRS)]
                        found.add(q, ids[v], np.concatenate(score))
        if found is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[found.query]).cast(id_type), pa.array(found.id).cast(id_type), pa.array(found.score)],
                names=["query_id", key, "score"])

    found = met.mapInArrow(searched, out)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (found.groupBy("query_id", key).agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= top)
            .select("query_id", "rank", key, "score"))
