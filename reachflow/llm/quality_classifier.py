"""Scoring a text's quality by attention over its passages.

Labels belong to documents, but what makes a text poor may stand in a part of it. Every
passage is encoded as a vector of its byte and repetition statistics; a gated attention
network learns from the document labels how much each passage counts; the weighted mean
of the passages goes to a logistic unit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reachflow.llm.hashing import BLANK_SEPARATED, hash_words
from reachflow.llm.tables import broadcast, keep_texts, list_column, map_texts
from reachflow.llm.training import Adam, drawn_by_labels

PASSAGE = 1024  # bytes
HIDDEN = 16
ATTENTION = 8
#: Documents that training takes of each label.
SAMPLE_ROWS = 1500
EPOCHS = 40

_KINDS = ["lower", "upper", "digit", "blank", "line", "stop", "mark", "other"]


def _kind(b: int) -> int:
    c = chr(b)
    if b >= 128 or "a" <= c <= "z":
        return 0
    for kind, test in enumerate(("A" <= c <= "Z", c.isdigit(), c == " ", c == "\n", c in ".,;:'\"?-", 33 <= b < 127), 1):
        if test:
            return kind
    return 7


_KIND_OF = bytes(map(_kind, range(256)))
FEATURES = len(_KINDS) + 4


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Statistics of every passage of the texts, and how many passages each text has.

    Shares of the kinds of bytes, mean word length, share of distinct words, share of words
    that repeat the one before, and how full the passage is. An empty text is one passage.
    """
    parts = [t[i : i + PASSAGE] for t in texts for i in range(0, max(len(t), 1), PASSAGE)]
    counts = np.array([max(1, -(-len(t) // PASSAGE)) for t in texts], np.int64)
    size = np.array([len(p) for p in parts], np.int64)
    out = np.zeros((len(parts), FEATURES), np.float32)
    kinds = np.frombuffer(b"".join(parts).translate(_KIND_OF), np.uint8)
    place = np.repeat(np.arange(len(parts)) * 8, size) + kinds
    full = np.maximum(size, 1)[:, None]
    out[:, :8] = np.sqrt(np.bincount(place, minlength=8 * len(parts)).reshape(-1, 8) / full)
    words, bounds = hash_words(parts, BLANK_SEPARATED)
    n = np.diff(bounds)
    part = np.repeat(np.arange(len(parts)), n)
    # distinct words: sort by passage, then by the hash's high bits
    keys = np.sort((part.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(parts))
    same = (words[1:] == words[:-1]) & (part[1:] == part[:-1])
    repeats = np.bincount(part[1:][same], minlength=len(parts))
    out[:, 8] = np.minimum(size / np.maximum(n, 1), 40) / 10
    out[:, 9] = distinct / np.maximum(n, 1)
    out[:, 10] = repeats / np.maximum(n, 1)
    out[:, 11] = size / PASSAGE
    return out, counts


class AttentionClassifier:
    """Passage encoder, gated attention and logistic output."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        shape = {
            "encode": (FEATURES, HIDDEN), "encode_shift": (HIDDEN,), "attend": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
            "weigh": (ATTENTION,), "out": (HIDDEN,), "bias": (1,),
        }
        self.weights = {k: random.normal(0, 0.3, s) * (k not in ("encode_shift", "bias")) for k, s in shape.items()}
        self.mean, self.spread = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, features: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(counts) - counts
        x = (features - self.mean) / self.spread
        h = np.tanh(x @ w["encode"] + w["encode_shift"])
        attend, gate = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (attend * gate) @ w["weigh"]
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
        share = e / np.repeat(np.add.reduceat(e, starts), counts)
        bag = np.add.reduceat(h * share[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["out"] + w["bias"], -50, 50)))
        return {"x": x, "h": h, "attend": attend, "gate": gate, "share": share, "bag": bag, "score": score}

    def scores(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability of label 1 of each text, from its passages' statistics."""
        return self._forward(features, counts)["score"] if len(counts) else np.empty(0)

    def gradients(self, features: np.ndarray, counts: np.ndarray, target: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted mean cross entropy."""
        w, f = self.weights, self._forward(features, counts)
        error = (f["score"] - target) * weight / weight.sum()
        to_bag = np.repeat(error[:, None] * w["out"], counts, axis=0)
        to_share = (to_bag * f["h"]).sum(1)
        mean = np.add.reduceat(to_share * f["share"], np.cumsum(counts) - counts)
        to_raw = f["share"] * (to_share - np.repeat(mean, counts))
        to_attend = to_raw[:, None] * w["weigh"] * f["gate"] * (1 - f["attend"] ** 2)
        to_gate = to_raw[:, None] * w["weigh"] * f["attend"] * f["gate"] * (1 - f["gate"])
        to_h = to_bag * f["share"][:, None] + to_attend @ w["attend"].T + to_gate @ w["gate"].T
        to_h *= 1 - f["h"] ** 2
        return {
            "encode": f["x"].T @ to_h, "encode_shift": to_h.sum(0), "attend": f["h"].T @ to_attend, "gate": f["h"].T @ to_gate,
            "weigh": to_raw @ (f["attend"] * f["gate"]), "out": f["bag"].T @ error, "bias": error.sum(keepdims=True),
        }


def train_quality_model(docs: DataFrame, labels: DataFrame) -> AttentionClassifier:
    """Learn from documents (doc_id, text) and labels (doc_id, quality) with quality 0 or 1: up to
    SAMPLE_ROWS texts of each label, each with all its passages. Both labels weigh the same.
    Without any labelled text the model gives every document about one half."""

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        features, counts = passages(texts)
        bounds = np.concatenate([[0], np.cumsum(counts)]) * FEATURES
        return {"draw": batch.column("draw"), "label": batch.column("label"), "features": list_column(features.ravel(), bounds)}

    drawn = drawn_by_labels(docs, labels.filter("quality in (0, 1)"), "quality", SAMPLE_ROWS)
    drawn = drawn.withColumn("label", drawn["label"].cast("int"))
    sample = map_texts(drawn, work, "draw long, label int, features array<float>").toArrow()
    model = AttentionClassifier()
    if not sample.num_rows:
        return model
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    lists = [chunk.flatten().to_numpy() for chunk in sample["features"].chunks]
    features = np.concatenate(lists).reshape(-1, FEATURES)
    counts = pc.list_value_length(sample["features"]).to_numpy().astype(np.int64) // FEATURES
    model.mean, model.spread = features.mean(0), features.std(0) + 1e-3
    target = sample["label"].to_numpy().astype(float)
    weight = np.where(target == 1, 1 / max(target.sum(), 1), 1 / max((1 - target).sum(), 1))
    starts = np.cumsum(counts) - counts
    random, adam = np.random.default_rng(1), Adam(model.weights, 0.01)
    for _ in range(EPOCHS):
        for part in np.array_split(random.permutation(len(counts)), max(1, len(counts) // 64)):
            rows = np.concatenate([np.arange(starts[i], starts[i] + counts[i]) for i in part])
            adam.step(model.gradients(features[rows], counts[part], target[part], weight[part]))
    return model


def score_quality(docs: DataFrame, model: AttentionClassifier) -> DataFrame:
    """Per document (doc_id, text): doc_id and score, the probability of label 1.

    A null text is scored as an empty one. Each row has its own answer.
    """
    shared = broadcast(docs.sparkSession, model)

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        return {"doc_id": batch.column("doc_id"), "score": pa.array(shared.value.scores(*passages(texts)), pa.float64())}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), work, f"doc_id {kind}, score double")


def keep_good_texts(docs: DataFrame, model: AttentionClassifier, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    shared = broadcast(docs.sparkSession, model)
    return keep_texts(docs, lambda texts: shared.value.scores(*passages(texts)) >= least)
