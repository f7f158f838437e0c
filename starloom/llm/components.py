"""Connected components of a graph of links, by joins that no large component overloads."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sinks.files import new_run_folder


class Forest(dict):
    """Union-find over any ordered values; the smallest value of a set is its root."""

    def root(self, node):
        while (above := self.get(node, node)) != node:
            self[node] = self.get(above, above)
            node = above
        return node

    def link(self, a, b) -> None:
        a, b = self.root(a), self.root(b)
        self[max(a, b)] = self[min(a, b)] = min(a, b)

    def edges(self, kind: pa.DataType = pa.binary()) -> pa.RecordBatch:
        """(node, root) of every node that is not its own root."""
        pairs = [(node, root) for node in list(self) if (root := self.root(node)) != node]
        return pa.RecordBatch.from_arrays(
            [pa.array([p[n] for p in pairs], kind) for n in (0, 1)], names=["node", "root"])


def components(links: DataFrame) -> DataFrame:
    """(node, root) for the nodes of ``links`` (node, root: binary) that are not the smallest of theirs.

    Each task first joins up the links it holds. Then, in rounds, all nodes that
    one node points to are pointed at the smallest of them, and every pointer
    skips a step. Rounds are stored, so a lost executor costs no earlier round.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for batch in batches:
            for a, b in zip(*(column.to_pylist() for column in batch.columns)):
                forest.link(a, b)
        yield forest.edges()

    edges = links.select("node", "root").mapInArrow(joined, "node binary, root binary")
    edges = edges.withColumn("moved", F.lit(True))
    step = 0
    while True:
        edges.write.parquet(f"{folder}/{step}-edges")
        edges = spark.read.parquet(f"{folder}/{step}-edges")
        if step and not edges.filter("moved").head(1):
            return edges.select("node", "root")
        edges.groupBy("node").agg(F.min("root").alias("root")).write.parquet(f"{folder}/{step}-least")
        least = spark.read.parquet(f"{folder}/{step}-least")
        above = least.select(F.col("node").alias("root"), F.col("root").alias("next"))
        tree = least.join(above, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        others = edges.select("node", F.col("root").alias("other")).join(least, "node").filter("other != root")
        hooks = others.select(F.col("other").alias("node"), "root", F.lit(True).alias("moved")).distinct()
        edges, step = tree.unionByName(hooks), step + 1
