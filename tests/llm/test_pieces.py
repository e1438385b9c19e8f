"""Ids against the model's own library, and exact round trips."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reachflow.llm.pieces import PieceCodec, decode_ids, encode_texts, read_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=PATH)
VOCABULARY = read_vocabulary(PATH)
CODEC = PieceCodec(VOCABULARY)
PARTS = ["the", "ing", "ation", " ", "  ", "\n", "un", "e", "s", "er", "é", "日", "🙂", "1", "00", ".", "--", "==", "    ", "x", "\t"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PARTS)).map("".join) | st.text(st.sampled_from("aeinrst .")) | st.text())
def test_same_ids_as_the_library(text):
    assert CODEC.encode(text).tolist() == LIBRARY.encode(text)


def test_long_stretches_without_blanks(words):
    for text in (words.text(3000).replace(" ", ""), "a" * 5000, "=" * 999, " " * 700, "ab日" * 700):
        assert CODEC.encode(text).tolist() == LIBRARY.encode(text)


def test_documents_come_back(spark, words):
    texts = [None, "", " ", " a  b ", "é\n\n日本 🙂", words.text(500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encode_texts(docs, VOCABULARY)
    assert all(r.exact and r.n_tokens == len(r.ids) for r in encoded.collect())
    assert {r.doc_id: r.text for r in decode_ids(encoded, VOCABULARY).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_no_documents(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).collect() == []
