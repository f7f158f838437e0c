"""From raw documents to packed training sequences, as a row of stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run`` writes
it as Parquet and reads it again as the next stage's ``docs``, so a lost executor
costs at most one stage. All stages but the last return the columns of
``documents``; ``folder`` holds the tables that a stage learns from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.exact_duplicates import exact_groups
from starloom.llm.near_duplicates import near_groups
from starloom.llm.packing import pack_documents
from starloom.llm.personal_data import mask_personal_data
from starloom.llm.queries import DECIDED, tokenizer_file
from starloom.llm.toxicity import score_toxicity, train_toxicity
from starloom.sinks.files import new_run_folder
from starloom.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, judged by a model of the labelled ones."""
    known = spark.read.parquet(table_path(folder, "documents"))
    model = train_toxicity(known, spark.read.parquet(table_path(folder, "labels")))
    return score_toxicity(docs, model, to="_toxicity").filter(
        F.col("_toxicity.score") < DECIDED).select(*docs.columns)


def _first_of(docs: DataFrame, grouped: Callable[..., DataFrame]) -> DataFrame:
    """The first row of each group that ``grouped`` finds.

    Rows are told apart by their place in the stored table, not by ``doc_id``, which
    may be NULL or repeated.
    """
    placed = docs.withColumn("_place", F.monotonically_increasing_id())
    dropped = grouped(placed, key="_place").filter("NOT kept").select("_place")
    return placed.join(dropped, "_place", "left_anti").select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    return _first_of(docs, exact_groups)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts share 80 % of their five-word shingles."""
    return _first_of(docs, near_groups)


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces with their token ids, each with its training sequence and its place there."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``; the last one's result."""
    stored = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
