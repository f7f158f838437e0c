"""Toxic spans found by a linear-chain conditional random field, and scores of whole texts.

The field labels each word as inside or outside a toxic span, from the word,
its beginnings, and its neighbours' labels. It is trained on labelled words,
which are taken from labelled documents: a word counts as toxic if it, or how it
begins, is far more frequent in toxic documents than in clean ones, and in more of
them than chance explains. Forward-backward marginals of the words give a text's score and the
places that offend.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.pieces import Memo, kept_in_worker

#: Texts that the model is fitted on, drawn by a hash of their key.
TOXIC_TEXTS, CLEAN_TEXTS = 1_200, 3_000
#: What is read of each such text: so many passages from all over it, their words, and letters of a word.
PASSAGES, PASSAGE_WORDS, WORD_LETTERS = 10, 100, 100
#: A toxic word's share of the toxic texts is at least so many times its share of the clean ones.
TIMES_AS_FREQUENT = 10
#: One in so many chains without such a word is used to fit the weights.
PLAIN_CHAINS = 10
#: Words of a chain, and words before and after it that are read with it. Longer texts are several chains.
CHAIN, CONTEXT = 32, 16
STEPS, RATE, DECAY = 60, 0.3, 1e-3
#: Words less likely than this to be toxic don't add to a text's score; likely ones are spans.
FAINT, SPAN = 0.05, 0.5
#: Texts whose chains are laid out together, which bounds memory.
TEXTS_AT_ONCE = 256
_WORD = re.compile(r"\S+")
_SCHEMA = "struct<score:double,spans:array<struct<start:int,end:int,score:double>>>"


def word_features(word: str) -> tuple[str, ...]:
    """The letters of a word in lower case, and its first 4, 5 and 6."""
    letters = "".join(filter(str.isalpha, word)).lower()
    return (letters, *(f"{letters[:n]}-" for n in (4, 5, 6) if len(letters) >= n)) if letters else ()


def marginals(inside: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains (rows): P(inside) of each word, and the expected moves.

    ``inside`` holds each word's log weight for being inside a span, ``moves`` the
    log weights of going from outside or inside (rows) to outside or inside.
    """
    rows, length = inside.shape
    weight = np.stack([np.ones_like(inside), np.exp(np.clip(inside, -30, 30))], axis=2)
    move = np.exp(moves)
    ahead, behind = np.empty_like(weight), np.ones_like(weight)
    state = weight[:, 0] * move[0]
    for t in range(length):
        if t:
            state = (ahead[:, t - 1] @ move) * weight[:, t]
        ahead[:, t] = state / state.sum(1, keepdims=True)
    behind[:, -1] = move[:, 0]
    for t in range(length - 2, -1, -1):
        state = (behind[:, t + 1] * weight[:, t + 1]) @ move.T
        behind[:, t] = state / state.sum(1, keepdims=True)
    both = ahead * behind
    both /= both.sum(2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * move * (weight * behind)[:, 1:, None, :]
    return both[:, :, 1], (pairs / pairs.sum((2, 3), keepdims=True)).sum((0, 1))


def in_chains(values: np.ndarray, sizes: np.ndarray, fill: float) -> tuple[np.ndarray, np.ndarray]:
    """Texts' values, end to end, as rows of ``CHAIN``; and where each value went.

    Each text begins a row, and the rest of its last row is ``fill``.
    """
    rows = -(-sizes // CHAIN)
    shift = np.cumsum(rows * CHAIN) - rows * CHAIN - (np.cumsum(sizes) - sizes)
    places = np.arange(len(values)) + np.repeat(shift, sizes)
    out = np.full(rows.sum() * CHAIN, fill)
    out[places] = values
    return out.reshape(-1, CHAIN), places


def with_context(chains: np.ndarray, sizes: np.ndarray, fill: float) -> np.ndarray:
    """Each chain with the words around it in its own text, so that a span may run on from chain to chain."""
    text = np.repeat(np.arange(len(sizes)), -(-sizes // CHAIN))
    before, after = (np.full((len(chains), CONTEXT), fill) for _ in range(2))
    runs_on = text[1:] == text[:-1]
    before[1:][runs_on] = chains[:-1, -CONTEXT:][runs_on]
    after[:-1][runs_on] = chains[1:, :CONTEXT][runs_on]
    return np.hstack([before, chains, after])


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    bias: float
    moves: np.ndarray

    def word_weight(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))


def toxic_signs(texts: list[tuple[list[str], int]]) -> set[str]:
    """Word features far more frequent in toxic texts, and in too many places there to be chance.

    A place is known by the word before it, so the copies of a text count once, and
    no text counts more than once. The places of a feature that has nothing to do
    with toxicity are toxic ones as often as texts are. Chernoff's bound limits the
    chance of as many as found; less than one such feature is expected. Insults
    quoted in clean texts, or wrong labels, don't rule a word out.
    """
    clean: Counter[str] = Counter()
    holding: Counter[str] = Counter()
    before: dict[str, set[str]] = {}
    features = Memo(word_features, entries=100_000)
    for words, toxic in texts:
        if not toxic:
            clean.update({f for word in set(words) for f in features[word]})
            continue
        holding.update({f for word in set(words) for f in features[word]})
        for last, word in zip(["", *words], words):
            for f in features[word]:
                before.setdefault(f, set()).add(last)
    toxic_texts = sum(toxic for _, toxic in texts)
    share, clean_texts = toxic_texts / len(texts), len(texts) - toxic_texts
    surprise = np.log(max(len(before), 2))

    def is_sign(n: int, others: int) -> bool:
        evidence = n * np.log(n / (n + others) / share)
        if others:
            evidence += others * np.log(others / (n + others) / (1 - share))
        at_most = others + 2 * np.sqrt(others)  # few finds say little about how rare a word is
        return n * clean_texts >= TIMES_AS_FREQUENT * at_most * toxic_texts and evidence >= surprise

    places = {f: min(len(words), holding[f]) for f, words in before.items()}
    return {f for f, n in places.items() if n >= 3 and is_sign(n, clean[f])}


def fit_model(texts: list[tuple[list[str], int]]) -> ToxicityModel | None:
    """Maximise the likelihood of the labelled words by full-batch Adam steps."""
    if not texts or not 0 < sum(toxic for _, toxic in texts) < len(texts):
        return None
    signs = toxic_signs(texts)
    words: dict[str, int] = {}
    tokens = np.array([words.setdefault(w, len(words)) for text, _ in texts for w in text], np.int64)
    sizes = np.array([len(text) for text, _ in texts])
    count = Counter(f for word in words for f in word_features(word))
    features = {f: n for n, f in enumerate(f for f, k in count.items() if k > 1 or f in signs)}
    pairs = np.array([(n, features[f]) for word, n in words.items() for f in word_features(word)
                      if f in features], np.int64).reshape(-1, 2)
    sign = np.array([any(f in signs for f in word_features(word)) for word in words])
    toxic = np.repeat([t for _, t in texts], sizes)
    truth, places = in_chains((sign[tokens] & (toxic == 1)).astype(float), sizes, 0.0)
    if not truth.any():
        return None
    signed = in_chains(sign[tokens].astype(float), sizes, 0.0)[0].any(1)
    used = signed | (np.arange(len(truth)) % PLAIN_CHAINS == 0)
    word_at = np.full(truth.size, -1)
    word_at[places] = tokens
    word_at, truth = word_at.reshape(-1, CHAIN)[used], truth[used]
    real = word_at >= 0
    edges = np.pad(truth, ((0, 0), (1, 1))).astype(int)
    moved = np.bincount((2 * edges[:, 1:-2] + edges[:, 2:-1]).ravel(), minlength=4).reshape(2, 2)

    n = len(features)
    theta = np.zeros(n + 5)  # features, bias, moves
    theta[n] = -3.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        by_word = np.bincount(pairs[:, 0], theta[pairs[:, 1]], len(words)) + theta[n]
        inside = np.where(real, by_word[word_at], -30.0)
        chance, expected = marginals(inside, theta[n + 1:].reshape(2, 2))
        error = (truth - chance)[real]
        by_word = np.bincount(word_at[real], error, len(words))
        slope = np.concatenate([np.bincount(pairs[:, 1], by_word[pairs[:, 0]], n), [error.sum()],
                                (moved - expected).ravel()]) / truth.sum() - DECAY * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    weights = {f: float(theta[k]) for f, k in features.items() if abs(theta[k]) > 1e-2}
    return ToxicityModel(weights, float(theta[n]), theta[n + 1:].reshape(2, 2))


def drawn_words(text: Column, key: Column) -> Column:
    """The words of a text; of a long one ``PASSAGES`` passages, chosen by a hash from all over it."""
    words = F.transform(F.split(text, r"\s+"), lambda word: F.left(word, F.lit(WORD_LETTERS)))
    numbers = F.sequence(F.lit(0), F.floor((F.size(words) - 1) / PASSAGE_WORDS).cast("int"))
    drawn = F.slice(F.array_sort(F.transform(numbers, lambda n: F.struct(F.xxhash64(key, n), n.alias("n")))), 1, PASSAGES)
    return F.flatten(F.transform(F.array_sort(drawn["n"]), lambda n: F.slice(words, n * PASSAGE_WORDS + 1, PASSAGE_WORDS)))


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> ToxicityModel | None:
    """A model fitted on a bounded draw of the documents that ``labels`` (key, label) covers.

    Without both toxic and clean texts there is no model. Texts of any length are drawn;
    of long ones some passages are read (:func:`drawn_words`). Scoring reads whole texts.
    """
    known = labels.filter(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    found = {row["_label"]: row["count"] for row in known.groupBy("_label").count().collect()}
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000))
    share = lambda most, value: int(min(1.0, most / max(found.get(value, 0), 1)) * 1_000_000)
    drawn = known.filter(place < F.when(F.col("_label") == 1, share(TOXIC_TEXTS, 1)).otherwise(share(CLEAN_TEXTS, 0)))
    rows = (docs.select(key, text).filter(F.col(text).isNotNull()).join(F.broadcast(drawn), key)
            .select(F.array_join(drawn_words(F.col(text), F.col(key)), " "), "_label").collect())
    return fit_model([(row[0].split(), int(row[1] == 1)) for row in sorted(rows) if row[0].strip()])


def score_texts(texts: list[str], model: ToxicityModel) -> list[dict]:
    """Each text's score and its toxic words with their places in characters."""
    weight = kept_in_worker(id(model), lambda: Memo(model.word_weight)).__getitem__
    weights, sizes = [], []
    for text in texts:
        found = np.fromiter(map(weight, text.split()), np.float64)
        weights.append(found)
        sizes.append(len(found))
    if not sum(sizes):
        return [{"score": 0.0, "spans": []} for _ in texts]
    inside, places = in_chains(np.concatenate(weights), np.array(sizes), -30.0)
    # Most chains have no word that could be toxic; in those no neighbour makes one so.
    chance = np.zeros(inside.shape)
    open_ = (inside > inside_floor(model.moves)).any(1)
    if open_.any():
        around = with_context(inside, np.array(sizes), -30.0)[open_]
        chance[open_] = marginals(around, model.moves)[0][:, CONTEXT:-CONTEXT]
    out = []
    for text, words in zip(texts, np.split(chance.ravel()[places], np.cumsum(sizes)[:-1])):
        clear = words[words >= FAINT]
        spans = []
        if (words >= SPAN).any():
            spans = [{"start": m.start(), "end": m.end(), "score": float(p)}
                     for m, p in zip(_WORD.finditer(text), words) if p >= SPAN]
        out.append({"score": float(1 - np.prod(1 - clear)), "spans": spans})
    return out


def inside_floor(moves: np.ndarray) -> float:
    """The log weight below which a word's marginal stays under ``FAINT`` whatever its neighbours."""
    gain = max(moves[a, 1] - moves[a, 0] for a in (0, 1)) + max(moves[1, b] - moves[0, b] for b in (0, 1))
    return float(np.log(FAINT / (1 - FAINT)) - gain)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text",
                   to: str = "toxicity") -> DataFrame:
    """``docs`` with a struct: score (0 to 1) and spans (start, end, score) of the toxic words.

    The score is the chance that at least one word is toxic. NULL and empty
    texts score 0, as do all texts without a model.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        model, found = sent.value, []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            values = [text or "" for text in texts[start:start + TEXTS_AT_ONCE].to_pylist()]
            found += score_texts(values, model) if model else [{"score": 0.0, "spans": []} for _ in values]
        kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])
        return pa.array(found, kind)

    return docs.withColumn(to, F.arrow_udf(score, _SCHEMA).asNondeterministic()(text))
