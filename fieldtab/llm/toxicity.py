"""Toxicity scores from a small recurrent network over words and their characters.

Every word becomes a short vector: how much more often the word itself, and the character runs in
it, occur in toxic than in clean training documents. A bidirectional gated recurrent network reads
windows of words, attention pools each window into one vector, and a logistic output scores it. All
overlapping windows of a text are scored, and the text's score is that of its worst window. The
network is trained in numpy on a bounded sample of labelled documents, of which only the label is
known, not the place: each toxic document is represented by the window that the network itself finds
worst, chosen anew in every pass.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.llm.labelled import fold, labelled_sample
from fieldtab.llm.tables import table

#: Labelled documents of each class that the network is fitted on, at most.
TRAINING_DOCUMENTS = 2000
WINDOW, STRIDE = 24, 12
UNITS, INPUTS = 6, 5
TOXIC_FROM = 0.7
#: Words whose vectors a worker remembers before it starts again.
REMEMBERED = 200_000
WORDS = re.compile(r"[^\W_]+").findall


def character_runs(word: str) -> list[str]:
    """Runs of five characters, with marks for the word's start and end."""
    marked = f"^{word}$"
    return [marked[k:k + 5] for k in range(max(1, len(marked) - 4))]


class WordVectors:
    """Maps words to input vectors; the first row is the blank that fills up short windows."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.forget()

    def __reduce__(self):
        return WordVectors, (self.weights,)

    def forget(self) -> None:
        self.row_of: dict[str, int] = {}
        self.rows = np.zeros((1024, INPUTS), np.float32)

    def vector(self, word: str) -> tuple[float, ...]:
        weight = self.weights.get
        runs = sorted([weight(run, 0.0) for run in character_runs(word)])
        return 1.0, weight(" " + word, 0.0), runs[-1], runs[len(runs) // 2], runs[0]

    def indices(self, words: list[str]) -> list[int]:
        row_of = self.row_of
        if len(row_of) > REMEMBERED:
            self.forget()
            row_of = self.row_of
        new = set(words).difference(row_of)
        if len(row_of) + len(new) + 1 > len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros((len(self.rows) + len(new), INPUTS), np.float32)])
        for word in new:
            row_of[word] = row = len(row_of) + 1
            self.rows[row] = self.vector(word)
        return list(map(row_of.__getitem__, words))


def part_weights(sample: list[tuple[str, int]]) -> list[WordVectors]:
    """Log ratios of the shares of toxic and clean documents that hold a word or character run.

    The first result is for new texts. The others are for training documents labelled 0 and 1:
    there the document's own occurrence is not counted, or the network would learn to trust it.
    """
    counts, documents = (Counter(), Counter()), [1, 1]
    for text, label in sample:
        words = set(WORDS(text.lower()))
        documents[label] += 1
        counts[label].update({" " + w for w in words}.union(*map(character_runs, words)))
    often = [part for part, n in (counts[0] + counts[1]).items() if n > 2]
    found = np.array([[c[part] for part in often] for c in counts], float).reshape(2, -1)
    least = 1 / min(documents)
    out = []
    for own in ((0, 0), (1, 0), (0, 1)):
        clean, toxic = (np.maximum(found[k] - own[k], 0) / documents[k] + least for k in (0, 1))
        out.append(WordVectors(dict(zip(often, (np.log(toxic / clean) / 3).tolist()))))
    return out


def window_starts(n_words: int) -> range:
    """Starts of overlapping windows that together cover all words; one blank window without words."""
    return range(0, max(1, n_words - WINDOW + STRIDE), STRIDE)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class WindowNetwork:
    """Forward and backward gated recurrent layers, attention pooling and a logistic output."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.p = {"attention": draw(2 * UNITS + INPUTS), "out": draw(2 * UNITS + INPUTS), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"x{side}": draw(INPUTS, 3 * UNITS), f"h{side}": draw(UNITS, 3 * UNITS)}

    def _layer(self, x: np.ndarray, side: str, kept: list | None) -> np.ndarray:
        h = np.zeros((x.shape[1], UNITS), np.float32)
        out = np.empty((WINDOW, x.shape[1], UNITS), np.float32)
        from_x = x @ self.p[f"x{side}"]
        for t in range(WINDOW) if side == "f" else reversed(range(WINDOW)):
            from_h = h @ self.p[f"h{side}"]
            gates = sigmoid(from_x[t, :, :2 * UNITS] + from_h[:, :2 * UNITS])
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(from_x[t, :, 2 * UNITS:] + reset * from_h[:, 2 * UNITS:])
            if kept is not None:
                kept.append((t, h, keep, reset, new, from_h[:, 2 * UNITS:]))
            h = new + keep * (h - new)
            out[t] = h
        return out

    def logits(self, x: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Scores of windows; ``x`` has the shape (words, windows, inputs)."""
        steps = {"f": [], "b": []}
        states = np.concatenate([*(self._layer(x, s, None if kept is None else steps[s]) for s in "fb"), x], axis=2)
        energy = states @ self.p["attention"]
        share = np.exp(energy - energy.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tm,tmd->md", share, states)
        if kept is not None:
            kept |= {"steps": steps, "states": states, "share": share, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        kept: dict = {}
        error = ((sigmoid(self.logits(x, kept)) - y) * weight).astype(np.float32)
        states, share = kept["states"], kept["share"]
        g = {"bias": error.sum(keepdims=True), "out": error @ kept["pooled"]}
        d_pooled = error[:, None] * self.p["out"]
        d_energy = share * np.einsum("tmd,md->tm", states - kept["pooled"], d_pooled)
        g["attention"] = np.einsum("tm,tmd->d", d_energy, states)
        d_states = share[..., None] * d_pooled + d_energy[..., None] * self.p["attention"]
        for k, side in enumerate("fb"):
            g[f"x{side}"], g[f"h{side}"] = np.zeros_like(self.p[f"x{side}"]), np.zeros_like(self.p[f"h{side}"])
            dh = np.zeros((x.shape[1], UNITS), np.float32)
            for t, h, keep, reset, new, from_h in reversed(kept["steps"][side]):
                dh = dh + d_states[t, :, k * UNITS:(k + 1) * UNITS]
                d_new = dh * (1 - keep) * (1 - new * new)
                d_keep = dh * (h - new) * keep * (1 - keep)
                d_reset = d_new * from_h * reset * (1 - reset)
                g[f"x{side}"] += x[t].T @ np.hstack([d_keep, d_reset, d_new])
                d_from_h = np.hstack([d_keep, d_reset, d_new * reset])
                g[f"h{side}"] += h.T @ d_from_h
                dh = dh * keep + d_from_h @ self.p[f"h{side}"].T
        return g


class ToxicityModel:
    """Scores whole texts with a fitted network."""

    def __init__(self, vectors: WordVectors, network: WindowNetwork):
        self.vectors, self.network = vectors, network

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The worst window's probability per text, computed over blocks of windows."""
        out = np.zeros(len(texts))
        rows: list[int] = []
        starts: list[int] = []
        owners: list[int] = []

        def flush() -> None:
            inputs, first = self.vectors.rows[np.array(rows)], np.array(starts)
            for k in range(0, len(first), 2048):
                x = inputs[first[k:k + 2048] + np.arange(WINDOW)[:, None]]
                np.maximum.at(out, owners[k:k + 2048], sigmoid(self.network.logits(x)))
            for held in (rows, starts, owners):
                held.clear()

        for owner, text in enumerate(texts):
            words = WORDS((text or "").lower())
            if len(self.vectors.row_of) + len(words) > REMEMBERED and rows:
                flush()
            windows = window_starts(len(words))
            starts.extend(range(len(rows), len(rows) + len(windows) * STRIDE, STRIDE))
            owners.extend([owner] * len(windows))
            rows.extend(self.vectors.indices(words))
            rows.extend([0] * (starts[-1] + WINDOW - len(rows)))
            if len(rows) > 200_000:
                flush()
        if rows:
            flush()
        return out


def fit(sample: list[tuple[str, int]], steps: int = 400, seed: int = 7) -> ToxicityModel:
    """Train on (text, label) pairs. With no sample the model scores all texts alike."""
    vectors, *without_own = part_weights(sample)
    network = WindowNetwork(seed)
    if not sample:
        return ToxicityModel(vectors, network)
    inputs, starts, owners, n = [], [], [], 0
    for owner, (text, label) in enumerate(sample):
        words = WORDS(text.lower())
        first = window_starts(len(words))
        x = np.zeros((first[-1] + WINDOW, INPUTS), np.float32)
        rows = without_own[label].indices(words)
        x[:len(words)] = without_own[label].rows[rows]
        inputs.append(x)
        starts.extend(n + start for start in first)
        owners.extend([owner] * len(first))
        n += len(x)
    inputs, starts, owners = np.concatenate(inputs), np.array(starts), np.array(owners)
    windows = lambda which: inputs[starts[which] + np.arange(WINDOW)[:, None]]
    labels = np.array([label for _, label in sample], np.float32)
    first = np.flatnonzero(np.diff(owners, prepend=-1))
    rng = np.random.default_rng(seed)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.p.items()}
    every = [np.arange(k, min(k + 2048, len(starts))) for k in range(0, len(starts), 2048)]
    score, step = np.concatenate([windows(k)[:, :, 1:3].max(axis=(0, 2)) for k in every]), 0
    while step < steps:
        worst = np.lexsort((-score, owners))[first]
        others = rng.choice(len(owners), min(len(owners), len(sample)))
        others = others[labels[owners[others]] == 0]
        chosen = np.tile(np.concatenate([worst, others]), 1 + 10_000 // len(sample))
        chosen = rng.permutation(chosen)[:128 * steps // 4]
        y = labels[owners[chosen]]
        weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())) * len(y)
        for k in range(0, len(chosen), 128):
            part, step = slice(k, k + 128), step + 1
            for name, g in network.gradients(windows(chosen[part]), y[part], weight[part]).items():
                m, v = moments[name]
                m += 0.1 * (g / 128 - m)
                v += 0.01 * ((g / 128) ** 2 - v)
                rate = 0.01 / (1 - 0.9 ** step) * np.sqrt(1 - 0.99 ** step)
                network.p[name] -= (rate * m / (np.sqrt(v) + 1e-7)).astype(np.float32)
        score = np.concatenate([network.logits(windows(k)) for k in every])
    return ToxicityModel(vectors, network)


def fit_on_tables(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on labelled documents outside the held-out third, ``TRAINING_DOCUMENTS`` per class at most."""
    return fit(labelled_sample(docs, labels, "toxic", fold("doc_id", 3) != 1, TRAINING_DOCUMENTS))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the score of every whole text in column ``score``; null and empty texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(list(texts)))

    return docs.withColumn(score, scores(F.col(text)))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out from training."""
    docs = table(spark, sf_dir, "documents")
    model = fit_on_tables(docs, table(spark, sf_dir, "labels"))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
