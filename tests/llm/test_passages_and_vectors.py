"""Repeated passages, periodic runs and whitened vectors against plain versions on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from starloom.llm import repeated_passages
from starloom.llm.periodic_runs import find_periodic_runs, find_words
from starloom.llm.repeated_passages import remove_repeated
from starloom.llm.whitening import Spectrum, fit_whitening

ODD_TEXTS = [None, "", " \n\t ", "one", "same  same\tsame", "Ünï code 漢字 " * 9]


def made_up_texts(seed: int) -> list[str | None]:
    """Texts of few different words, with copies, shared passages and periodic ends."""
    random_ = random.Random(seed)
    passage = " ".join(f"shared{n % 7}" for n in range(random_.randrange(4, 30)))
    texts = []
    for _ in range(60):
        words = [f"w{random_.randrange(random_.choice([2, 40, 4000]))}" for _ in range(random_.randrange(120))]
        if random_.random() < 0.3:
            words[random_.randrange(len(words) + 1):0] = passage.split()
        if words and random_.random() < 0.3:
            start, period = random_.randrange(len(words)), random_.randrange(1, 9)
            words = words[:start] + (words[start:start + period] * 20)[:random_.randrange(1, 90)]
        texts.append(" ".join(words))
    return texts + texts[:5] + ODD_TEXTS + [" ".join(f"long{n % 5000}" for n in range(30_000))]


def texts_frame(spark, texts):
    rows = [(n if n % 20 else None, text, "kept") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)


def without_repeats(texts, window):
    """Every text without the words of windows that occur twice or more."""
    split = [find_words(text or "") for text in texts]
    seen = Counter(tuple(words[n:n + window]) for words in split for n in range(len(words) - window + 1))
    left = []
    for words in split:
        gone = {m for n in range(len(words) - window + 1) if seen[tuple(words[n:n + window])] > 1
                for m in range(n, n + window)}
        left.append((len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return left


@pytest.mark.parametrize("seed, window, in_memory", [(1, 12, 20_000), (2, 5, 1)])
def test_repeated_passages_against_counting_every_window(spark, monkeypatch, seed, window, in_memory):
    monkeypatch.setattr(repeated_passages, "BUCKET_STRINGS", in_memory)
    texts = made_up_texts(seed)
    rows = remove_repeated(texts_frame(spark, texts), window).collect()
    assert Counter((r.text, *r.unrepeated) for r in rows) == Counter(
        (text, *left) for text, left in zip(texts, without_repeats(texts, window)))
    assert all(row.runs == "kept" for row in rows)


def plain_runs(words, least=12):
    """Runs by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for n in range(len(words) - period + 1):
            same = n + period < len(words) and words[n] == words[n + period]
            if same and start is None:
                start = n
            elif not same and start is not None:
                if n + period - start >= max(least, 2 * period):
                    found.setdefault((start, n + period), period)
                start = None
    return sorted((start, period, end - start) for (start, end), period in found.items())


def test_periodic_runs_against_comparing_all_distances(spark):
    texts = made_up_texts(3)
    rows = find_periodic_runs(texts_frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = find_words(row.text or "")
        if len(words) > 1000:
            assert [tuple(run) for run in row.periodic.runs] == [(0, 30_000, 5_000)]
            continue
        runs = plain_runs(words)
        assert [(run.start, run.period, run.length) for run in row.periodic.runs] == runs
        gone = {n for start, period, length in runs for n in range(start + period, start + length)}
        assert row.periodic.collapsed == " ".join(w for n, w in enumerate(words) if n not in gone)
        assert row.periodic.n_words == len(words) and row.runs == "kept"


def test_whitened_vectors_against_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    grid = np.floor(rng.normal(size=(700, 9)) * np.arange(1, 10) * 20).astype(np.int64) + 1_000_000
    grid[:, 4] = grid[:, 5]  # a direction without variance
    grid[100:400] = grid[100]  # one vector that many rows hold
    rows = spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(grid)], "vec_id bigint, grid array<bigint>")
    fitted = fit_whitening(rows.repartition(11), "grid", components=9)
    apart = len(grid) * grid - grid.sum(0)
    values, vectors = np.linalg.eigh(np.cov((apart / len(grid)).T, bias=True))
    assert len(fitted.explained) == 8 and fitted.identity_error < 1e-10
    assert np.allclose(fitted.explained, values[:0:-1] / values.sum(), rtol=1e-10)
    found = {row.vec_id: row for row in fitted.apply(rows, "vec_id", "grid").collect()}
    assert [found[n].deviation for n in range(len(grid))] == (apart**2).sum(1).tolist()
    got = np.array([found[n].whitened for n in range(len(grid))])
    want = apart / len(grid) @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-9)

    assert fit_whitening(rows.limit(0), "grid") is None
    single = fit_whitening(rows.limit(1), "grid")
    assert single.explained == [] and single.apply(rows.limit(1), "vec_id", "grid").first().whitened == []


def test_rank_one_updates_keep_eigenvectors_at_right_angles():
    rng = np.random.default_rng(5)
    rows = rng.integers(-50, 50, size=(300, 12)) * rng.integers(0, 2, size=12)
    left, right = Spectrum(12), Spectrum(12)
    for n, row in enumerate(rows):
        (left if n % 3 else right).add(row)
    left.merge(right)
    scatter = np.cov(rows.T, bias=True) * len(rows)
    assert np.allclose(left.vectors.T @ left.vectors, np.eye(12), atol=1e-12)
    assert np.allclose(left.vectors * left.values @ left.vectors.T, scatter, atol=1e-9 * scatter.max())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeated(none).count() == 0 and find_periodic_runs(none).count() == 0
