"""Byte-level BPE against a public tokenizer library and exact round trips."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from churnforge.llm import byte_bpe, jobs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return path, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up(n):
    """Made-up texts that mix everything the word pattern tells apart."""
    rng, signs = random.Random(1), "  \n\t\r''''stmdrevlaSZ19!?.- 　é漢😀\x85\x1c²́"
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(n)]


def test_ids_equal_those_of_the_library_and_decode_to_the_text(vocabulary, monkeypatch):
    path, library = vocabulary
    texts = [*made_up(5000), "", "don't we'll 'S", "a" * 5000, "word " * 3000]
    for block in (1 << 20, 64):  # small blocks cut inside long words and runs
        monkeypatch.setattr(byte_bpe, "BLOCK", block)
        coder = byte_bpe.ByteCoder(path)
        some = texts if block > 64 else texts[:500] + texts[-4:]
        for text, (ids, begins) in zip(some, coder.encode([t.encode() for t in some]), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
            assert coder.decode(ids, begins) == text.encode()
            assert coder.decode(ids[8:], begins[8:]) == text.encode()[int.from_bytes(begins[8:12], "little"):] * (len(ids) > 8)


def test_memory_of_words_can_be_emptied_at_any_time(vocabulary, monkeypatch):
    path, library = vocabulary
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 3)
    coder = byte_bpe.ByteCoder(path)
    for text in made_up(300):
        assert np.frombuffer(coder.encode([text.encode()])[0][0], "<u4").tolist() == library.encode_ordinary(text)


def test_columns_handle_odd_rows(spark, vocabulary):
    _, library = vocabulary
    texts = [None, "", "one two", "one two", " " * 70_000, "<|endoftext|>", "x" * 70_000]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = docs.select("doc_id", byte_bpe.encode_bytes(F.col("text")).alias("tokens")).select(
        "doc_id", "tokens.ids", byte_bpe.decode_bytes(F.col("tokens")).cast("string").alias("text")).collect()
    assert [r["text"] for r in rows] == [t or "" for t in texts]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == [library.encode_ordinary(t or "") for t in texts]
    assert docs.limit(0).select(byte_bpe.encode_bytes(F.col("text"))).count() == 0


def test_documents_decode_to_their_text(spark, data_root, vocabulary):
    folder = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r["doc_id"]: r for r in jobs.encoded_documents(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        ids = vocabulary[1].encode_ordinary(text)
        assert tuple(found[key])[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
