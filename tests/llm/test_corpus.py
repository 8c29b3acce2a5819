"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import gzip

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_texts_stay_when_no_language_is_labelled(spark, scratch_dir):
    texts = ["some words", "Слова", "12 34 !", None, ""]
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, scratch_dir).collect()) == [0, 1]


def test_near_copies_are_dropped_by_row_and_not_by_id(spark, scratch_dir):
    text = " ".join(f"word{i}" for i in range(100))
    other = " ".join(f"other{i}" for i in range(100))
    rows = [(1, text), (2, text + " more"), (2, "a text of its own under a used id"), (3, other), (3, other + " more")]
    rows += [(4, "twice the same row here"), (4, "twice the same row here"), (None, text), (None, text)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    got = sorted(((r.doc_id or 0, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, scratch_dir).collect()))
    assert [i for i, _ in got] == [0, 0, 1, 2, 3, 4]
    assert (1, text) in got and (2, "a text of its own under a used id") in got


def test_white_space_in_urls_stays(spark):
    """A made-up page whose address holds a space and a tab."""
    from channelmart.llm.archive import _record

    row = {"url": "http://example.com/a b\tc", "payload": b"x", "payload_bytes": 1, "payload_digest": "", "page_id": 1, "refers_to": None}
    assert b"WARC-Target-URI: http://example.com/a%20b%09c\r\n" in gzip.decompress(_record(row))
