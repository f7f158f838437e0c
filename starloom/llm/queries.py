"""Ready-to-run corpus queries ``(spark, folder) -> DataFrame`` over a folder of ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_pairs import BytePairCodec
from starloom.llm.exact_duplicates import exact_groups
from starloom.llm.near_duplicates import near_groups
from starloom.llm.neighbours import nearest_neighbours
from starloom.llm.packing import pack_documents
from starloom.llm.periodic_runs import find_periodic_runs
from starloom.llm.personal_data import KINDS, find_personal_data
from starloom.llm.quality import quality_score, train_quality
from starloom.llm.repeated_passages import remove_repeated
from starloom.llm.token_counts import frequent_pieces, token_counter
from starloom.llm.toxicity import score_toxicity, train_toxicity
from starloom.llm.web_archives import read_archives, write_archives
from starloom.llm.whitening import fit_whitening
from starloom.sinks.files import new_run_folder
from starloom.sources.tables import table_path

CONTEXT_TOKENS = 2048
#: Scores from which a text counts as one of the class.
DECIDED = 0.7


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded to token ids and decoded again, with digests of both."""
    codec = BytePairCodec(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = _read(spark, folder, "documents").select("doc_id", codec.encode("text").alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few training sequences of 1024 tokens as found, one row per piece."""
    return pack_documents(_read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every text in bytes and tokens, and whether it exceeds a context of 2048 tokens."""
    docs = _read(spark, folder, "documents")
    count = token_counter(spark, tokenizer_file("word_bpe_49k.json"), frequent_pieces(docs))
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
                          count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text: counts by kind and the spans."""
    found = find_personal_data(_read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda span: span["base"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("bigint")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:4]],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the one that stands for its text; of equal texts the latest document stays."""
    return exact_groups(_read(spark, folder, "documents"), largest=True).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to compressed web archives and read back: its record and payload digest.

    A record that does not read back as written stops the query.
    """
    stored = new_run_folder(spark, "archives")
    write_archives(_read(spark, folder, "pages")).write.option("compression", "none").parquet(stored)
    records = read_archives(spark.read.parquet(stored), payloads=False)
    page = lambda name: F.regexp_extract(name, "^<urn:page:(.*)>$", 1)
    number = lambda name: F.when(page(name) != "", page(name)).cast("bigint")
    checked = F.when(F.col("problem").isNotNull(), F.raise_error(F.concat_ws(": ", "path", "problem")))
    return records.select(
        F.coalesce(checked.cast("bigint"), number("record_id")).alias("page_id"),
        "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def _held_out(parts: int, part: int) -> Column:
    """Documents kept from training, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's quality, from a model that never saw the labels of held-out documents."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = _held_out(4, 2)
    model = train_quality(docs.filter(~held_out), _read(spark, folder, "labels").filter(~held_out))
    return quality_score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECIDED).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's toxicity, from a model that never saw the labels of held-out documents."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = _held_out(3, 1)
    model = train_toxicity(docs.filter(~held_out), _read(spark, folder, "labels").filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= DECIDED).cast("int").alias("predicted"),
        F.size("toxicity.spans").alias("n_spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its group of texts that share 80 % of their four-word shingles."""
    return near_groups(_read(spark, folder, "documents"), words=4)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth vector, searched among all."""
    return nearest_neighbours(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def described_runs(docs: DataFrame) -> DataFrame:
    """Per document its number of periodic runs, the longest one, and digests of all runs and of what is left."""
    found = find_periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("periodic.runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"))))
    lines = F.transform("periodic.runs", lambda run: F.concat_ws(
        "", F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("periodic.runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", (-F.col("longest.before")).alias("start"), "longest.length",
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length DIV -longest.shorter").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 32 directions of greatest variance, each scaled to variance 1.

    Entries are put on a grid of 1/64. Vectors that are NULL, empty or hold a NULL or
    non-finite entry (or one over 2**40, which would overflow the sums) are left out, and
    so are those of another length than most.
    """
    entries = F.col("embedding").cast("array<double>")
    usable = (F.size(entries) > 0) & F.forall(entries, lambda x: F.coalesce(F.abs(x) < 2.0**40, F.lit(False)))
    grid = F.transform(entries, lambda x: F.floor(64 * x) + 1_000_000)
    vectors = _read(spark, folder, "embeddings").filter(usable).select("vec_id", grid.alias("grid"))
    lengths = vectors.groupBy(F.size("grid").alias("size")).count().orderBy(F.desc("count"), "size").first()
    vectors = vectors.filter(F.size("grid") == (lengths["size"] if lengths else 0))
    fitted = fit_whitening(vectors, "grid")
    if fitted is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, "
                                         "whitened double, explained double, identity_error double")
    explained = F.lit(fitted.explained).cast("array<double>")
    return fitted.apply(vectors, "vec_id", "grid").select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(explained, "at").alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every text without the passages of 35 words or more that occur more than once, as digest and counts."""
    return remove_repeated(_read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "unrepeated.n_words", "unrepeated.n_removed",
        F.sha2("unrepeated.text", 256).alias("kept_sha256"))
