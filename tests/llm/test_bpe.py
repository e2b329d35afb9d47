"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
import tiktoken

from carecascade.llm import bpe


@pytest.fixture(scope="module")
def reference():
    tokens = bpe.read_ranks(bpe.default_vocabulary())
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(tokens)})


# Made up for the tests: control strings, white space of all kinds, mixed scripts, a long unbroken run.
ODD_TEXTS = [None, "", " ", "\n\n  x\t  y ", "I'll say it's   fine 123,45", "<|endoftext|>", "\x00\x01﻿",
             "Ünï çödé 漢字かな 🙂🏽 ½ ٣", "a" * 5000, "ab " * 4000, "I'll say it's   fine 123,45"]


def test_ids_equal_the_reference_and_round_trip(spark, reference):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = bpe.decode(bpe.encode(docs, bpe.default_vocabulary()), bpe.default_vocabulary()).collect()
    assert len(out) == len(rows)
    for row in out:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_every_character_splits_as_the_reference_does(spark, reference):
    """Each code point between a letter and a digit: the split pattern must treat it alike."""
    points = [c for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{chr(c)}1 {chr(c)}b" for c in points[i:i + 256]) for i in range(0, len(points), 256)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    differing = [r.doc_id for r in bpe.encode(docs, bpe.default_vocabulary()).collect()
                 if r.token_ids != reference.encode_ordinary(r.text)]
    assert not differing


def test_digests(spark, reference):
    docs = spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in bpe.token_digests(docs, bpe.default_vocabulary()).collect()}
    ids = " ".join(map(str, reference.encode_ordinary("two words")))
    assert got[1].ids_sha256 == hashlib.sha256(ids.encode()).hexdigest()
    assert (got[2].n_tokens, got[2].decoded_sha256) == (0, hashlib.sha256(b"").hexdigest())
    assert bpe.token_digests(docs.limit(0), bpe.default_vocabulary()).count() == 0


def test_results_come_a_few_rows_at_a_time(spark):
    """A task holds the results of a few rows only, and gives every row its own text and order back."""
    batch = pa.array(range(2 * bpe.ROWS_AT_ONCE + 1))
    assert [len(rows) for rows in bpe.slices(iter([batch, batch.slice(0, 0)]))] == [bpe.ROWS_AT_ONCE, bpe.ROWS_AT_ONCE, 1]
    docs = spark.range(len(batch)).selectExpr("id", "CASE WHEN id % 3 > 0 THEN repeat(concat('n', id, ' '), int(id % 5)) END AS text").coalesce(1)
    out = bpe.decode(bpe.encode(docs, bpe.default_vocabulary()), bpe.default_vocabulary())
    assert out.count() == len(batch)
    assert out.filter("decoded <=> binary(coalesce(text, ''))").count() == len(batch)
    empty = docs.filter("text is null").limit(3)
    assert [bytes(r.decoded) for r in bpe.decode(bpe.encode(empty, bpe.default_vocabulary()), bpe.default_vocabulary()).collect()] == [b""] * 3


def test_decoding_needs_no_second_python_worker(spark):
    docs = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
    both = bpe.decode(bpe.encode(docs, bpe.default_vocabulary()), bpe.default_vocabulary())
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
