"""What the trained classifiers share: bounded samples of labelled texts, and Adam."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drawn_texts(docs: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` different texts of every label, as rows (text, label, draw),
    drawn by a hash of the text. Copies of a text count as one. Rows without text or label
    are left out. This bounds what training holds, never what a model is applied to."""
    known = docs.select(F.col("text").cast("binary").alias("text"), F.col(label).alias("label"))
    known = known.filter("label is not null and length(text) > 0").withColumn("draw", F.xxhash64("text"))
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.countDistinct("draw").alias("n")).collect()}
    if not counts:
        return known
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_label / n))])
    drawn = known.filter(F.pmod("draw", F.lit(1 << 20)) < share[F.col("label")] * (1 << 20)).distinct()
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return drawn.withColumn("place", place).filter(F.col("place") <= 2 * rows_per_label).drop("place")


def drawn_by_labels(docs: DataFrame, labels: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """Up to ``rows_per_label`` different texts of every label, as rows (text, label, draw), where
    labels (doc_id, ``label``) are a table of their own. Those with the smallest hashes are drawn.
    Only ids and hashes are joined; the texts of the drawn ids are fetched afterwards. Rows without
    an id, a text or a label are left out, and copies of a text count as one."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).filter("length(text) > 0")
    texts = texts.withColumn("draw", F.xxhash64("text"))
    known = texts.select("doc_id", "draw").join(labels.select("doc_id", F.col(label).alias("label")).dropna(), "doc_id")
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    drawn = known.groupBy("label", "draw").agg(F.min("doc_id").alias("doc_id")).withColumn("place", place)
    drawn = drawn.filter(F.col("place") <= rows_per_label).drop("place")
    return texts.join(F.broadcast(drawn), ["doc_id", "draw"]).dropDuplicates(["label", "draw"]).select("text", "label", "draw")


def labelled_sample(docs: DataFrame, label: str, rows_per_label: int, max_bytes: int) -> list[tuple[bytes, object]]:
    """The texts of ``drawn_texts`` with their labels, each as a stretch of at most
    ``max_bytes`` from anywhere in it."""
    room = F.greatest(F.length("text") - max_bytes, F.lit(0)) + 1
    start = F.pmod(F.shiftright("draw", 20), room).cast("int") + 1
    drawn = drawn_texts(docs, label, rows_per_label)
    rows = drawn.select(F.substring("text", start, F.lit(max_bytes)).alias("text"), "label", "draw").orderBy("draw", "label")
    return [(bytes(r["text"]), r["label"]) for r in rows.collect()]


class Adam:
    """Gradient steps with running means of gradients and of their squares."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.turn += 1
        for k, g in gradients.items():
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.99 * self.square[k] + 0.01 * g * g
            mean, square = self.mean[k] / (1 - 0.9**self.turn), self.square[k] / (1 - 0.99**self.turn)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
