"""Telling a text's language with a convolutional network over its bytes.

Bytes become short vectors; filters of several widths slide over them; each filter's
largest value in a window goes to a softmax over the languages. A text is cut into windows
of fixed length that overlap by the widest filter, and its windows' log probabilities are
averaged, so every byte takes part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachflow.llm.tables import broadcast, map_texts
from reachflow.llm.training import Adam, labelled_sample

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 4  # of each width
EMBEDDING = 4
#: Texts that training takes of each language.
SAMPLE_ROWS = 500
EPOCHS = 8
_WIDEST = max(WIDTHS)
_STRIDE = WINDOW - _WIDEST + 1


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each filled up with zeros, and how many each has."""
    counts = np.array([max(1, -(-(len(t) - _WIDEST + 1) // _STRIDE)) for t in texts], np.int64)
    padded = b"".join(t.ljust(n * _STRIDE + _WIDEST - 1, b"\0") for t, n in zip(texts, counts.tolist(), strict=True))
    sizes = counts * _STRIDE + _WIDEST - 1
    starts = np.repeat(np.cumsum(sizes) - sizes, counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    rows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(padded, np.uint8), WINDOW) if texts else np.zeros((0, WINDOW), np.uint8)
    return rows[starts + within * _STRIDE], counts


class ByteConvolution:
    """The network. ``labels`` are the languages, in the order of the softmax."""

    def __init__(self, labels: list[str], seed: int = 3):
        self.labels = labels
        random = np.random.default_rng(seed)
        # one matrix for all widths: a narrow filter's last rows stay zero
        self.mask = np.repeat([[w > k for w in WIDTHS for _ in range(FILTERS)] for k in range(_WIDEST)], EMBEDDING, axis=0)
        self.weights = {
            "bytes": random.normal(0, 0.5, (256, EMBEDDING)),
            "filters": random.normal(0, 0.3, (_WIDEST * EMBEDDING, len(WIDTHS) * FILTERS)) * self.mask,
            "shift": np.zeros(len(WIDTHS) * FILTERS),
            "out": random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(labels))),
            "bias": np.zeros(len(labels)),
        }
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors under the filters at each place, and the filters' values there."""
        vectors = self.weights["bytes"][rows].reshape(len(rows), -1)
        view = np.lib.stride_tricks.sliding_window_view(vectors, _WIDEST * EMBEDDING, axis=1)[:, ::EMBEDDING]
        flat = np.ascontiguousarray(view).reshape(-1, _WIDEST * EMBEDDING)
        return flat, (flat @ self.weights["filters"]).reshape(len(rows), -1, len(WIDTHS) * FILTERS)

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        out = np.empty((len(rows), len(self.labels)), np.float32)
        for at in range(0, len(rows), 64):  # few enough to stay in cache
            top = self._pooled(rows[at : at + 64])[1].max(1) + self.weights["shift"]
            out[at : at + 64] = np.maximum(top, 0) @ self.weights["out"] + self.weights["bias"]
        return out - np.logaddexp.reduce(out, axis=1, keepdims=True)

    def gradients(self, rows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy; ``target`` holds label numbers."""
        w = self.weights
        flat, values = self._pooled(rows)
        n, places, filters = values.shape
        best = values.argmax(1)
        top = np.take_along_axis(values, best[:, None], 1)[:, 0] + w["shift"]
        hidden = np.maximum(top, 0)
        logits = hidden @ w["out"] + w["bias"]
        error = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        error[np.arange(n), target] -= 1
        error /= n
        back = (error @ w["out"].T) * (top > 0)
        chosen = flat.reshape(n, places, -1)[np.arange(n)[:, None], best]  # n x filters x width of the view
        to_vectors = back[:, :, None] * w["filters"].T
        letters = rows[np.arange(n)[:, None, None], best[:, :, None] + np.arange(_WIDEST)]
        by_byte = np.zeros_like(w["bytes"])
        np.add.at(by_byte, letters, to_vectors.reshape(n, filters, _WIDEST, EMBEDDING))
        return {
            "bytes": by_byte,
            "filters": np.einsum("nf,nfv->vf", back, chosen) * self.mask,
            "shift": back.sum(0),
            "out": hidden.T @ error,
            "bias": error.sum(0),
        }

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Label number and probability of each text."""
        rows, counts = windows(texts)
        logs = self.log_probabilities(rows).astype(np.float64)
        mean = np.add.reduceat(logs, np.cumsum(counts) - counts) / counts[:, None]
        shares = np.exp(mean - np.logaddexp.reduce(mean, axis=1, keepdims=True))
        return shares.argmax(1), shares.max(1)


def train_language_model(labelled: DataFrame) -> ByteConvolution:
    """Learn from rows (text, lang): about SAMPLE_ROWS texts of each language, four windows
    of each at most. Rows without text or language are left out."""
    sample = labelled_sample(labelled, "lang", SAMPLE_ROWS, 4 * WINDOW)
    model = ByteConvolution(sorted({k for _, k in sample}))
    if not sample:
        return model
    rows, counts = windows([t for t, _ in sample])
    target = np.repeat([model.labels.index(k) for _, k in sample], counts)
    random, adam = np.random.default_rng(1), Adam(model.weights, 0.01)
    for _ in range(EPOCHS):
        for part in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 128)):
            adam.step(model.gradients(rows[part], target[part]))
    return model


def identify_languages(docs: DataFrame, model: ByteConvolution) -> DataFrame:
    """Per document (doc_id, text): doc_id, lang_pred and its probability score.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the
    model knows no language. Each row has its own answer.
    """
    shared = broadcast(docs.sparkSession, model)

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        found, label, score = batch.column("has_letter").to_numpy(zero_copy_only=False), ["und"] * len(texts), np.zeros(len(texts))
        rows = np.flatnonzero(found) if shared.value.labels else []
        if len(rows):
            best, share = shared.value.predict([texts[r] for r in rows])
            score[rows] = share
            for r, k in zip(rows, best, strict=True):
                label[r] = shared.value.labels[k]
        return {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(label), "score": pa.array(score)}

    has_letter = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("has_letter")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text", has_letter), work, f"doc_id {kind}, lang_pred string, score double")
