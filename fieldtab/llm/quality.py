"""Document quality from random-indexing word vectors and a small numpy network.

Every token has a sparse random index vector drawn from its characters. A token's context vector is
the sum of the index vectors of its neighbours in the training texts. A document is the mean of
its tokens' vectors, with the shares of token kinds, its length and how often tokens repeat beside them. A two-layer network maps
that to a logit, which is divided by a temperature fitted on texts the network did not see, so that
scores are probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.llm.labelled import fold, labelled_sample
from fieldtab.llm.tables import table

#: Labelled documents of each class that the model is fitted on, at most.
TRAINING_DOCUMENTS = 2500
#: Tokens with a context vector of their own, the most frequent first. All others share one per kind.
VOCABULARY = 30_000
DIMENSIONS, INDEX_ONES, NEIGHBOURS, HIDDEN = 32, 4, 2, 24
GOOD_FROM = 0.3
TOKENS = re.compile(r"[^\W_]+|(?:[^\w\s]|_)+").findall
KINDS = ("lower", "Capital", "UPPER", "number", "mixed", "mark", "marks")


def kind_of(token: str) -> int:
    """Which of ``KINDS`` a token is: its case, a number, one punctuation mark or several."""
    if token.isalpha():
        return 0 if token.islower() else 2 if len(token) > 1 and token.isupper() else 1
    if token.isalnum():
        return 3 if token.isdigit() else 4
    return 5 if len(token) == 1 else 6


class TokenVectors(dict):
    """Row numbers of tokens in the matrix of vectors; the first rows belong to the kinds."""

    def __missing__(self, token: str) -> int:
        return kind_of(token)


def index_vector(token: str) -> np.ndarray:
    """A few ones of random sign, the same for a token in every process."""
    rng = np.random.default_rng(zlib.crc32(token.encode("utf-8")))
    out = np.zeros(DIMENSIONS, np.float32)
    out[rng.choice(DIMENSIONS, INDEX_ONES, replace=False)] = rng.choice([-1, 1], INDEX_ONES)
    return out


class QualityModel:
    """Pools token vectors per document and scores them with the fitted network."""

    def __init__(self, rows: TokenVectors, vectors: np.ndarray, kinds: np.ndarray):
        self.rows, self.vectors, self.kinds = rows, vectors, kinds
        self.layers: list[np.ndarray] = []
        self.centre, self.spread, self.temperature = 0.0, 1.0, 1.0

    def features(self, text: str | None) -> np.ndarray:
        tokens = TOKENS(text or "")
        rows = np.fromiter(map(self.rows.__getitem__, tokens), np.int64)
        total = np.zeros(DIMENSIONS + len(KINDS), np.float64)
        for k in range(0, len(rows), 1 << 16):
            part = rows[k:k + (1 << 16)]
            total[:DIMENSIONS] += self.vectors[part].sum(axis=0)
            total[DIMENSIONS:] += np.bincount(self.kinds[part], minlength=len(KINDS))
        n = max(1, len(rows))
        return np.concatenate([total / n, [np.log1p(n), len(set(tokens)) / n, np.log(n / max(1, len(set(tokens))))]])

    def logits(self, x: np.ndarray) -> np.ndarray:
        if not self.layers:
            return np.zeros(len(x))
        first, bias, second, last = self.layers
        return np.maximum((x - self.centre) / self.spread @ first + bias, 0) @ second + last

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.logits(np.stack([self.features(t) for t in texts])) / self.temperature, -30, 30)))


def context_vectors(texts: list[str]) -> QualityModel:
    """Random indexing over ``texts``."""
    tokenised = [TOKENS(t) for t in texts]
    counts = Counter(token for tokens in tokenised for token in tokens)
    known = sorted((t for t, n in counts.items() if n > 4), key=lambda t: (-counts[t], t))[:VOCABULARY]
    rows = TokenVectors((token, k) for k, token in enumerate(known, len(KINDS)))
    kinds = np.array([*range(len(KINDS)), *map(kind_of, known)])
    index = np.stack([index_vector(t) for t in [*KINDS, *known]])
    context = np.zeros_like(index)
    for tokens in tokenised:
        ids = np.fromiter(map(rows.__getitem__, tokens), np.int64)
        for step in range(1, NEIGHBOURS + 1):
            np.add.at(context, ids[step:], index[ids[:-step]])
            np.add.at(context, ids[:-step], index[ids[step:]])
    length = np.linalg.norm(context, axis=1, keepdims=True)
    return QualityModel(rows, (index + context / np.maximum(length, 1e-6)).astype(np.float32), kinds)


def fit(sample: list[tuple[str, int]], passes: int = 120, seed: int = 5) -> QualityModel:
    """Train on (text, label) pairs; a fifth of them only sets the temperature and the class balance.

    With no sample every text scores one half.
    """
    model = context_vectors([text for text, _ in sample] or ["."])
    if not sample:
        return model
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sample))
    x, y = np.stack([model.features(sample[k][0]) for k in order]), np.array([sample[k][1] for k in order], float)
    train = len(x) - len(x) // 5
    model.centre, model.spread = x[:train].mean(axis=0), x[:train].std(axis=0) + 1e-3
    model.layers = [rng.normal(0, 0.2, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]
    m, v, step = [np.zeros_like(p) for p in model.layers], [np.zeros_like(p) for p in model.layers], 0
    scaled = (x - model.centre) / model.spread
    for _ in range(passes):
        for part in np.array_split(rng.permutation(train), max(1, train // 64)):
            first, bias, second, last = model.layers
            hidden = np.maximum(scaled[part] @ first + bias, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ second + last, -30, 30))) - y[part]) / len(part)
            back = np.outer(error, second) * (hidden > 0)
            step += 1
            for k, g in enumerate((scaled[part].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True))):
                g = g + 1e-4 * model.layers[k]
                m[k] += 0.1 * (g - m[k])
                v[k] += 0.01 * (g * g - v[k])
                model.layers[k] = model.layers[k] - 0.003 * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)
    if train < len(x):
        logits = model.logits(x[train:])
        loss = lambda t: np.logaddexp(0, -np.where(y[train:] == 1, 1, -1) * logits / t).mean()
        model.temperature = min(np.geomspace(0.3, 10, 40), key=loss)
    return model


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of every whole text; null and empty texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(list(texts)))

    return docs.withColumn(score, scores(F.col(text)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out from training."""
    docs = table(spark, sf_dir, "documents")
    model = fit(labelled_sample(docs, table(spark, sf_dir, "labels"), "quality", fold("doc_id", 5) != 0, TRAINING_DOCUMENTS))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
