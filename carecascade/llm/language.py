"""Language identification with a byte convolutional network written in numpy.

A text is lower-cased and cut into windows of fixed length in bytes.  Filters of
several widths slide over each window's byte embeddings, the largest response of
each filter is kept, and a softmax layer turns these into probabilities.  A
text's probabilities are the mean over all its windows, weighted by their bytes,
so whole texts count.

A null text, or one without any letter, gets ``und`` and score 0.  Training uses
rows with a text and a language; languages are learned from a bounded sample of
distinct texts (``texts_per_language``).  Other columns pass through,
but for ones named lang_pred or score, which are replaced.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.llm.tables import read_table

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING = 6
WINDOWS_AT_ONCE = 1024
PIECES_PER_TEXT = 4


def byte_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a text, the last padded with zero bytes, and how many bytes each holds."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    count = -(-data.size // WINDOW)
    padded = np.zeros(count * WINDOW, np.uint8)
    padded[:data.size] = data
    lengths = np.full(count, WINDOW, np.float64)
    if count:
        lengths[-1] = data.size - WINDOW * (count - 1)
    return padded.reshape(count, WINDOW), lengths


class ByteConvNet:
    """Byte embeddings, filters of several widths, max pooling, softmax."""

    def __init__(self, languages: list[str], seed: int = 0):
        draw, widest = np.random.default_rng(seed), max(WIDTHS)
        filters = FILTERS_PER_WIDTH * len(WIDTHS)
        # A narrow filter is a wide one whose further weights stay zero.
        reach = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
        self.mask = np.repeat(np.arange(widest)[:, None] < reach, EMBEDDING, axis=0).astype(np.float32)
        self.languages = languages
        self.training = False
        self.weights = {
            "embedding": draw.normal(0, 1, (256, EMBEDDING)).astype(np.float32),
            "filters": (draw.normal(0, 0.3, (widest * EMBEDDING, filters)) * self.mask).astype(np.float32),
            "bias": np.zeros(filters, np.float32),
            "out": draw.normal(0, 0.1, (filters, len(languages))).astype(np.float32),
            "out_bias": np.zeros(len(languages), np.float32),
        }

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        """Largest response of every filter in every window and, in training, where it was."""
        w, steps = self.weights, WINDOW - max(WIDTHS) + 1
        embedded = w["embedding"][windows].reshape(len(windows), -1)
        patches = np.lib.stride_tricks.sliding_window_view(embedded, max(WIDTHS) * EMBEDDING, axis=1)[:, ::EMBEDDING]
        responses = (patches.reshape(-1, patches.shape[-1]) @ w["filters"]).reshape(len(windows), steps, -1)
        at = responses.argmax(axis=1) if self.training else None
        return np.maximum(responses.max(axis=1) + w["bias"], 0), at

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window."""
        parts = [self._softmax(self.pooled(windows[i:i + WINDOWS_AT_ONCE])[0])
                 for i in range(0, len(windows), WINDOWS_AT_ONCE)]
        return np.concatenate([*parts, np.empty((0, len(self.languages)))])

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights["out"] + self.weights["out_bias"]
        grown = np.exp(scores - scores.max(axis=1, keepdims=True))
        return grown / grown.sum(axis=1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64,
            rate: float = 0.01, seed: int = 0) -> ByteConvNet:
        """Train by Adam on labelled windows; each language weighs the same."""
        if not len(windows):
            return self
        draw, w = np.random.default_rng(seed), self.weights
        share = 1 / np.maximum(np.bincount(labels, minlength=len(self.languages)), 1)
        weight = (share / share[labels].mean())[labels]
        first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        step = 0
        self.training = True
        for _ in range(epochs):
            order = draw.permutation(len(windows))
            for chosen in np.split(order, range(batch, len(order), batch)):
                step += 1
                for name, slope in self._slopes(windows[chosen], labels[chosen], weight[chosen]).items():
                    first[name] += 0.1 * (slope - first[name])
                    second[name] += 0.001 * (slope ** 2 - second[name])
                    ahead = first[name] / (1 - 0.9 ** step)
                    w[name] -= rate * ahead / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)
        self.training = False
        return self

    def _slopes(self, windows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the cross entropy; only the strongest place of a filter passes one on."""
        w, rows = self.weights, np.arange(len(windows))
        features, at = self.pooled(windows)
        error = self._softmax(features)
        error[rows, labels] -= 1
        error *= (weight / len(windows))[:, None]
        back = (error @ w["out"].T) * (features > 0)
        places = windows[rows[:, None, None], at[:, :, None] + np.arange(max(WIDTHS))]
        patches = w["embedding"][places].reshape(*at.shape, -1)
        embedding = np.zeros_like(w["embedding"])
        np.add.at(embedding, places, (back[:, :, None] * w["filters"].T).reshape(*places.shape, EMBEDDING))
        return {"embedding": embedding, "filters": np.einsum("nf,nfk->kf", back, patches) * self.mask,
                "bias": back.sum(axis=0), "out": features.T @ error, "out_bias": error.sum(axis=0)}


def labelled_sample(docs: DataFrame, texts_per_language: int) -> pd.DataFrame:
    """Pieces of distinct labelled texts, about ``texts_per_language`` for each language.

    Which texts are taken depends on a hash of the text alone, so copies are
    taken once however many there are.
    """
    known = docs.filter("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("h"))
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()}
    if not counts:
        return pd.DataFrame({"lang": [], "pieces": []})
    scale = 1_000_000
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items()
                            for x in (lang, min(scale, scale * texts_per_language // max(n, 1) + 1))])
    room = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    pieces = F.array(*[F.substring("text", (F.pmod(F.xxhash64("h", F.lit(i)), room) + 1).cast("int"), F.lit(WINDOW))
                       for i in range(PIECES_PER_TEXT)])
    return (known.filter(F.pmod("h", F.lit(scale)) < F.element_at(shares, F.col("lang")))
            .select("lang", "h", pieces.alias("pieces"))
            .groupBy("lang", "h").agg(F.min("pieces").alias("pieces")).orderBy("lang", "h").toPandas())


def train(docs: DataFrame, texts_per_language: int = 600) -> ByteConvNet:
    """A network for the languages in ``docs`` (text, lang)."""
    sample = labelled_sample(docs, texts_per_language)
    languages = sorted(set(sample["lang"]))
    windows, labels = [np.empty((0, WINDOW), np.uint8)], []
    for lang, pieces in zip(sample["lang"], sample["pieces"]):
        for piece in pieces:
            window = byte_windows(piece)[0][:1]
            windows.append(window)
            labels += [languages.index(lang)] * len(window)
    return ByteConvNet(languages).fit(np.concatenate(windows), np.array(labels, int))


def identify(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """``docs`` with the predicted language of each whole text as lang_pred, and its probability as score."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            answers = []
            for text in texts:
                if text is None or not model.languages or not any(map(str.isalpha, text)):
                    answers.append((UNDETERMINED, 0.0))
                    continue
                windows, lengths = byte_windows(text)
                mean = lengths @ model.probabilities(windows) / lengths.sum()
                answers.append((model.languages[mean.argmax()], min(float(mean.max()), 1.0)))
            yield pd.DataFrame(answers, columns=["lang_pred", "score"])

    # Called non-deterministic so that a filter on its result doesn't run the network a second time.
    return docs.withColumn("_p", predict.asNondeterministic()("text")).withColumns(
        {"lang_pred": F.col("_p.lang_pred"), "score": F.col("_p.score")}).drop("_p")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the languages of the labelled documents not held out, and predict every document's language."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.filter(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
