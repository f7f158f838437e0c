"""Near duplicates: texts whose sets of word shingles overlap by a given share.

An LSH forest proposes them. Each of its trees lists all texts in the order of a
signature of min-hashes; texts that agree in the first ``ROOT`` values form a
region, and in it the neighbours in order are those with the longest common
prefix. So a sparse region is compared whole, and the denser a region, the
deeper its neighbours agree. Neighbours whose signatures are alike are put in
one family.

A family holds everything that its texts could be linked with, and full sets are
compared only in it. Large families are compared in parts, which have some texts
in common; what then is not linked to the rest is compared with all parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import Forest, components
from starloom.llm.words import normal, word_bounds, word_hashes
from starloom.sinks.files import new_run_folder

WORDS, PERCENT = 5, 80
TREES, DEPTH, ROOT = 12, 8, 2
#: Texts after a text in a tree's order that it is compared with.
NEIGHBOURS = 4
#: Share of equal signature values for one family. Texts with 80 % in common fall below it
#: by chance less than once in a million times.
ALIKE = 0.6
#: Texts of a family that are compared at once (on average), and those that all parts share.
PART, SHARED = 150, 16
#: Bits per block of a bitmap; bits for each row that is looked for; blocks of 4 KB at most.
BLOCK, BITS_PER_ROW, MOST_BLOCKS = 32_768, 16, 4_096

_MIX = np.random.default_rng(7).integers(1, 2**63, (3, TREES * DEPTH), np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; A-Z count as a-z.

    Words are divided by ASCII white space. A text with fewer words is one
    shingle, one without words has none.
    """
    lowered = normal(text).lower()
    one = word_hashes(lowered, word_bounds(lowered)[0])
    if not len(one):
        return one
    runs = max(len(one) - words + 1, 1)
    mixed = np.full(runs, min(len(one), words), np.uint64)
    for n in range(min(words, len(one))):
        mixed = (mixed ^ one[n:n + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """The least value of the shingles under each hash function."""
    least = np.full(_MIX.shape[1], 2**32 - 1, np.uint32)
    for part in np.array_split(found, len(found) // 4096 + 1):
        hashed = (part[:, None] * _MIX[0] ^ _MIX[1]) * _MIX[2] >> np.uint64(32)
        np.minimum(least, hashed.min(0).astype(np.uint32), out=least)
    return least


def _node(found: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(found.tobytes())


def _row(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.col(text))


def _signed(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """(key, row, n_shingles, node, signature, marks) per document; a node is a distinct set of shingles.

    ``marks`` is the last byte of each signature value, enough to tell how alike two texts are.
    """
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, signatures, marks = [], [], [], []
            for value in batch.column(2):
                found = shingles(value.as_py(), words)
                sizes.append(len(found))
                nodes.append(_node(found) if len(found) else None)
                values = signature(found) if len(found) else None
                signatures.append(None if values is None else values.astype(">u4").tobytes())
                marks.append(None if values is None else values.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(marks, pa.binary())],
                names=["key", "row", "n_shingles", "node", "signature", "marks"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), _row(key, text).alias("row"), text).mapInArrow(
        signed, f"key {kind}, row bigint, n_shingles bigint, node binary, signature binary, marks binary")


def _families(nodes: DataFrame) -> DataFrame:
    """Links (node, root) between texts with alike signatures that are neighbours in a tree."""
    size = 4 * DEPTH
    # Only a tree's own values travel in full.
    ordered = (nodes.select("node", "marks", F.posexplode(F.array(*[
        F.substring("signature", tree * size + 1, size) for tree in range(TREES)])).alias("tree", "order"))
               .select("tree", "order", "node", "marks")
               .repartitionByRange("tree", "order").sortWithinPartitions("tree", "order"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, last = Forest(), None
        for batch in batches:
            tree = batch.column(0).to_numpy()
            order = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u4").reshape(-1, DEPTH)[:, :ROOT]
            values = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(len(tree), -1)
            node = np.array(batch.column(2).to_pylist(), object)
            if last is not None:
                tree, order, values, node = (np.concatenate(x) for x in zip(last, (tree, order, values, node)))
            for n in range(1, min(NEIGHBOURS, len(tree) - 1) + 1):
                near = np.flatnonzero((tree[n:] == tree[:-n]) & (order[n:] == order[:-n]).all(1))
                near = near[(values[near] == values[near + n]).mean(1) >= ALIKE]
                for a, b in zip(node[near], node[near + n]):
                    forest.link(a, b)
            last = tree[-NEIGHBOURS:], order[-NEIGHBOURS:], values[-NEIGHBOURS:], node[-NEIGHBOURS:]
        yield forest.edges()

    return ordered.mapInArrow(linked, "node binary, root binary")


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the first that it is linked with, directly or through others."""
    sizes = np.array([len(found) for found in sets])
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    label = np.full(len(sets), -1)
    for first in range(len(sets)):
        if label[first] >= 0:
            continue
        label[first], queue = first, [first]
        while queue and (label < 0).any():
            one = queue.pop()
            held = np.zeros(len(values), np.int64)
            held[at[starts[one]:starts[one] + sizes[one]]] = 1
            common = np.add.reduceat(held[at], starts)
            found = np.flatnonzero((label < 0) & (100 * common >= percent * (sizes + sizes[one] - common)))
            label[found] = first
            queue += found.tolist()
    return label


def _some_of(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``texts`` whose row is in ``rows``, and a few others.

    A bit stands for all rows with one remainder, so what every task gets is small and
    texts that no other is compared with need not travel.
    """
    blocks = min(rows.count() * BITS_PER_ROW // BLOCK + 1, MOST_BLOCKS)
    bit = F.pmod("row", F.lit(blocks * BLOCK))
    held = rows.groupBy(F.floor(bit / BLOCK).alias("block")).agg(F.bitmap_construct_agg(bit % BLOCK).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (bit % BLOCK / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return texts.join(F.broadcast(held), (F.floor(bit / BLOCK) == F.col("block"))
                      & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")


def _compared(docs: DataFrame, key: str, text: str, parts: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links among the texts of each part (row, family, part), on their full sets."""
    def compared(table: pa.Table) -> pa.Table:
        sets = {_node(found): found for value in table.column("text").to_pylist()
                if len(found := shingles(value, words))}
        nodes, forest = sorted(sets), Forest()
        if len(nodes) > 1:
            for node, first in zip(nodes, link_sets([sets[node] for node in nodes], percent)):
                forest.link(node, nodes[first])
        return pa.Table.from_batches([forest.edges()])

    texts = docs.select(_row(key, text).alias("row"), F.col(text).alias("text"))
    return (_some_of(texts, parts.select("row")).join(parts, "row").groupBy("family", "part")
            .applyInArrow(compared, "node binary, root binary"))


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: key, n_shingles, component_id, kept.

    Two texts are linked when their sets of ``words``-word shingles have at least
    ``percent`` % of their union in common. ``component_id`` is the smallest key
    that links lead to, the row's own included; that row is kept. NULL and empty
    texts are linked with nothing.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(_signed(docs, key, text, words), "signed")
    # Copies have one node; only one of them is compared with other texts.
    nodes = stored(rows.filter("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("row", "signature", "marks")).alias("first")).select("node", "first.*"), "nodes")
    linked = components(_families(nodes))
    members = linked.select(F.col("root").alias("family"), "node").unionByName(
        linked.select(F.col("root").alias("family"), F.col("root").alias("node")).distinct())
    members = stored(members.join(nodes.select("node", "row"), "node"), "members")
    sizes = stored(members.groupBy("family").agg(F.count(F.lit(1)).alias("size")), "sizes")

    # Rows of a family are dealt to parts by hash, and a few go to every part.
    place = F.xxhash64("node", F.lit(1))
    n_parts = F.ceil(F.col("size") / PART)
    shared = (F.col("size") > PART) & (F.pmod(F.xxhash64("node", F.lit(2)), F.col("size")) < SHARED)
    dealt = members.join(sizes, "family").select(
        "family", "row", F.explode(F.when(shared, F.sequence(F.lit(0).cast("bigint"), n_parts - 1))
                                   .otherwise(F.array(F.pmod(place, n_parts)))).alias("part"))
    links = stored(_compared(docs, key, text, stored(dealt, "parts"), words, percent), "links")
    groups = components(links)

    # In families of several parts, what is not in the largest group meets every part.
    large = members.join(sizes.filter(F.col("size") > PART), "family")
    if large.head(1):
        grouped = stored(large.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "grouped")
        counts = grouped.groupBy("family", "root").agg(F.count(F.lit(1)).alias("n"))
        main = stored(counts.groupBy("family").agg(
            F.max_by("root", F.struct("n", "root")).alias("main"),
            (F.sum("n") - F.max("n")).alias("others")).filter("others > 0"), "main")
        open_ = grouped.join(main, "family")
        batches, number = F.ceil(F.col("others") / PART), lambda a, b: a * F.ceil(F.col("others") / PART) + b
        every = lambda n: F.sequence(F.lit(0).cast("bigint"), n - 1)
        members_of = open_.select("family", "row", F.explode(F.transform(
            every(batches), lambda b: number(F.pmod(place, n_parts), b))).alias("part"))
        apart = open_.filter("root != main").select("family", "row", F.explode(F.transform(
            every(n_parts), lambda a: number(a, F.pmod(place, batches)))).alias("part"))
        again = stored(members_of.unionByName(apart).distinct(), "again")
        if again.head(1):
            more = stored(_compared(docs, key, text, again, words, percent), "more-links")
            groups = components(links.unionByName(more))

    rooted = stored(rows.join(groups, "node", "left").select(
        "key", "n_shingles", F.coalesce("root", "node").alias("root")), "rooted")
    least = stored(rooted.filter("root IS NOT NULL").groupBy("root").agg(
        F.min("key").alias("least"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "least")
    component = F.coalesce("least", "key")
    return rooted.join(least, "root", "left").select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("key")).alias("kept"))
