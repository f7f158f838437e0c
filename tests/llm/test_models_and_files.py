"""Learned scores on held-out rows, nearest neighbours by brute force, archives by round trip."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from starloom.llm.neighbours import nearest_neighbours
from starloom.llm.quality import quality_score, train_quality
from starloom.llm.toxicity import (
    CHAIN, CONTEXT, fit_model, in_chains, marginals, score_texts, score_toxicity, train_toxicity, with_context,
)
from starloom.llm.web_archives import read_archives, write_archives


def made_up_texts(spark):
    """Made-up texts: some hold an invented insult (toxic), some are strewn with signs (poor)."""
    random_ = random.Random(3)
    rows = []
    for n in range(600):
        words = ["".join(random_.choice("abcdeiou") for _ in range(random_.randrange(2, 8))) for _ in range(60)]
        toxic, good = n % 5 == 0, n % 4 != 0
        if toxic:
            for _ in range(3):
                words[random_.randrange(60)] = random_.choice(["grumblewort", "snoffle", "grumbleworts"])
        rows.append((n, " ".join(words if good else [w + "$%" for w in words]), int(good), int(toxic)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")


def test_held_out_accuracy(spark):
    docs = made_up_texts(spark)
    texts, labels, seen = docs.select("doc_id", "text"), docs.drop("text"), F.col("doc_id") % 3 != 0
    quality = train_quality(texts.filter(seen), labels.filter(seen))
    toxicity = train_toxicity(texts.filter(seen), labels.filter(seen))
    rows = score_toxicity(quality_score(docs.filter(~seen), quality), toxicity).collect()
    assert np.mean([(row.score >= 0.7) == (row.quality == 1) for row in rows]) > 0.95
    assert np.mean([(row.toxicity.score >= 0.7) == (row.toxic == 1) for row in rows]) > 0.95
    for row in rows:
        for span in row.toxicity.spans:
            assert row.text[span.start:span.end].startswith(("grumblewort", "snoffle")) or not row.toxic


def test_insults_in_clean_texts_are_still_learned():
    """Made-up texts: one in fifty clean ones quotes an invented insult or has the wrong label."""
    random_ = random.Random(4)
    texts = []
    for n in range(600):
        words = ["".join(random_.choice("abcdeiou") for _ in range(random_.randrange(2, 8))) for _ in range(60)]
        toxic = n % 5 == 0
        if toxic or n % 50 == 1:
            words[random_.randrange(60)] = random_.choice(["grumblewort", "snoffle"])
        texts.append((words, int(toxic)))
    model = fit_model(texts)
    insult, plain = score_texts(["abe grumblewort dio cab", "abe cuddio dio cab"], model)
    assert insult["score"] >= 0.7 and plain["score"] < 0.3


def test_scores_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert train_quality(docs, none) is None and train_toxicity(docs, none) is None
    rows = score_toxicity(quality_score(docs, None), None).collect()
    assert [(row.score, row.toxicity.score) for row in rows] == [(0.5, 0.0)] * 2


def test_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    inside, moves = rng.normal(size=(1, 6)), rng.normal(size=(2, 2))
    weight, total = np.zeros(6), 0.0
    for path in np.ndindex(*(2,) * 6):
        steps = [0, *path, 0]
        score = np.exp((inside[0] * path).sum() + sum(moves[a, b] for a, b in zip(steps, steps[1:])))
        weight += score * np.array(path)
        total += score
    assert np.allclose(marginals(inside, moves)[0][0], weight / total)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 32)).astype(np.float32)
    vectors[100:400] = vectors[100]  # one vector that many rows hold
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 32), (2100, [float("nan")] * 32), (None, vectors[0].tolist()), (2150, [])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = {}
    for row in nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, row.score)
    assert sorted(found) == list(range(0, 1500, 50))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, near in found.items():
        scores = (unit * unit[query]).sum(1)
        scores[query] = -2
        best = np.lexsort((np.arange(1500), -scores.round(12)))[:5]
        hits += len(set(best) & {other for other, _ in near.values()})
        assert sorted(near) == [1, 2, 3, 4, 5] and all(abs(scores[o] - s) < 1e-12 for o, s in near.values())
    assert hits >= 0.9 * 5 * len(found)
    few = df.filter("vec_id < 3")
    assert nearest_neighbours(few, F.col("vec_id") == 0).count() == 2
    assert nearest_neighbours(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_archives_round_trip(spark, scratch):
    page = lambda n: f"<html><body>Page {n} " + "made-up text " * 20 + "</body></html>"
    rows = [(n, f"http://example.org/{n}", page(n % 40)) for n in range(60)] + [(100, None, None), (101, "a b\r\n", "")]
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string")).write.parquet(f"{scratch}/a")
    archives = spark.read.parquet(f"{scratch}/a")
    records = {row.record_id: row for row in read_archives(archives).collect()}
    assert len(records) == 62 and all(row.problem is None for row in records.values())
    assert bytes(records["<urn:page:45>"].payload).decode() == page(5)
    assert records["<urn:page:5>"].refers_to == "<urn:page:45>" and records["<urn:page:5>"].payload is None
    assert records["<urn:page:100>"].refers_to == "<urn:page:101>"
    # An archive that is cut off gives its whole records and one row that says so.
    cut = archives.withColumn("content", F.expr("substring(content, 1, length(content) - 5)"))
    assert read_archives(cut).filter("problem LIKE 'broken frame%'").count() == archives.count()


def test_long_texts_teach_what_is_toxic(spark):
    # Made-up texts of about 20,000 characters; the insult stands anywhere in every second one.
    draw, rows = random.Random(3), []
    known = ["".join(draw.choices("acdeiou", k=7)) for _ in range(400)]
    for n in range(80):
        words = draw.choices(known, k=2_500)
        if n % 2:
            for at in draw.sample(range(2_500), 60):
                words[at] = "blockhead"
        rows.append((n, " ".join(words), n % 2))
    docs = spark.createDataFrame([*rows, (100, None, 1), (101, "", 0), (102, "x" * 300_000, 0)],
                                 "doc_id long, text string, toxic int")
    model = train_toxicity(docs, docs)
    tried = spark.createDataFrame([(1, "what a blockhead you are"), (2, " ".join(known[:5]))], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity.score for r in score_toxicity(tried, model).collect()}
    assert scores[1] > 0.7 and scores[2] < 0.3


def test_spans_run_on_from_chain_to_chain():
    draw = np.random.default_rng(5)
    sizes = np.array([3 * CHAIN, CHAIN // 2, 2 * CHAIN + 5])
    values, moves = draw.normal(0, 2, sizes.sum()), np.array([[0.5, -1.0], [-0.5, 1.0]])
    chains, places = in_chains(values, sizes, -30.0)
    found = marginals(with_context(chains, sizes, -30.0), moves)[0][:, CONTEXT:-CONTEXT].ravel()[places]
    whole = np.concatenate([marginals(text[None], moves)[0][0] for text in np.split(values, np.cumsum(sizes)[:-1])])
    assert np.abs(found - whole).max() < 1e-3
