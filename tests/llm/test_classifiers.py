"""Both trained models: gradients against differences, and accuracy on texts held out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reachflow.llm.language_id import ByteConvolution, identify_languages, train_language_model, windows
from reachflow.llm.quality_classifier import AttentionClassifier, keep_good_texts, passages, score_quality, train_quality_model
from reachflow.llm.training import labelled_sample


def check_gradients(weights, loss, gradients):
    for name, gradient in gradients.items():
        for at in list(np.ndindex(gradient.shape))[:: max(1, gradient.size // 20)]:
            old = weights[name][at]
            weights[name][at] = old + 1e-5
            up = loss()
            weights[name][at] = old - 1e-5
            slope = (up - loss()) / 2e-5
            weights[name][at] = old
            assert abs(slope - gradient[at]) < 1e-4, name


def test_gradients(words):
    texts = [words.text(n).encode() for n in (20, 300, 60)]
    model = ByteConvolution(["a", "b", "c"])
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}
    rows = windows(texts)[0]
    target = np.arange(len(rows)) % 3

    def loss():
        top = model._pooled(rows)[1].max(1) + model.weights["shift"]
        logits = np.maximum(top, 0) @ model.weights["out"] + model.weights["bias"]
        return -(logits[np.arange(len(rows)), target] - np.logaddexp.reduce(logits, axis=1)).mean()

    gradients = model.gradients(rows, target)
    gradients["filters"] = gradients["filters"] * model.mask
    check_gradients({k: w for k, w in model.weights.items()}, loss, {k: g for k, g in gradients.items() if k != "filters"})

    other = AttentionClassifier()
    features, counts = passages(texts)
    wanted, weight = np.array([1.0, 0.0, 1.0]), np.array([1.0, 2.0, 1.0])

    def entropy():
        p = other.scores(features, counts)
        return -(weight * (wanted * np.log(p) + (1 - wanted) * np.log(1 - p))).sum() / weight.sum()

    check_gradients(other.weights, entropy, other.gradients(features, counts, wanted, weight))


def test_copies_take_one_place_in_a_sample(spark, words):
    texts = spark.createDataFrame([(words.text(5),) for _ in range(200)], "text string")
    copied = texts.orderBy(F.pmod(F.xxhash64(F.col("text").cast("binary")), F.lit(1 << 20))).first().text
    rows = [(copied, "a")] * 100 + [("z " + words.text(5), "b") for _ in range(5)]
    sample = labelled_sample(spark.createDataFrame(rows, "text string, lang string"), "lang", 5, 1000)
    assert sorted(sample) == sorted({(t.encode(), k) for t, k in rows})


def test_languages_held_out(spark, words):
    """Two invented languages, told apart by their word endings."""
    make = lambda end: " ".join(w + end for w in words.text(60).split())
    rows = [(i, make("ung" if i % 2 else "eux"), "de" if i % 2 else "fr") for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(900, None, None), (901, "", "de"), (902, "12 !", "fr"), (903, make("ung") * 50, "de")], frame.schema)
    found = identify_languages(frame.union(odd), train_language_model(frame.union(odd).filter("doc_id < 100"))).collect()
    guess = {r.doc_id: r.lang_pred for r in found}
    assert np.mean([guess[i] == lang for i, _, lang in rows[100:]]) > 0.95
    assert [guess[i] for i in range(900, 904)] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in found)
    assert identify_languages(frame.limit(0), train_language_model(frame.limit(0))).collect() == []


def test_quality_held_out(spark, words):
    """A poor document is plain but for one passage of symbols (made up for the test)."""
    poor = lambda: words.text(150) + " " + "#*% ".join(words.text(60).split()) + " " + words.text(150)
    rows = [(i, poor() if i % 4 == 0 else words.text(360), int(i % 4 > 0), 0.5) for i in range(240)]
    frame = spark.createDataFrame([*rows, (900, None, None, 0.1), (901, "", None, 0.1)], "doc_id long, text string, quality int, score double")
    model = train_quality_model(frame.filter("doc_id < 120"), frame)
    score = {r.doc_id: r.score for r in score_quality(frame, model).collect()}
    assert np.mean([(score[i] >= 0.5) == bool(q) for i, _, q, _ in rows[120:]]) > 0.95
    assert len(score) == 242 and all(0 <= s <= 1 for s in score.values())
    kept = keep_good_texts(frame, model)
    assert kept.schema == frame.schema
    assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in frame.collect() if score[r.doc_id] >= 0.5}


def test_quality_is_learnt_from_whole_texts(spark, words):
    texts = [words.text(n) for n in (30, 3000, 5000, 100)]
    # copies, repeated rows, and rows without a text, an id or a label don't change what is learnt
    rows = [*enumerate(texts), (10, texts[2]), (0, texts[0]), (11, None), (None, "no id"), (12, "no label"), (13, "odd label")]
    labels = [(0, 0), (1, 1), (2, 0), (3, 1), (10, 0), (11, 1), (12, None), (13, 7), (99, 1)]
    model = train_quality_model(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int"))
    assert np.allclose(model.mean, passages([t.encode() for t in texts])[0].mean(0), atol=1e-5)
