"""Operators on single texts against plain Python versions, on odd rows and on the document table."""

from __future__ import annotations

import hashlib
import math
import os
import re
import time

from collections import Counter
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from channelmart.llm import archive, backoff_lm, fertility, language, licences, packing, personal_data, token_files, tokens
from channelmart.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Made-up texts with signs, scripts and special tokens that splitting could get wrong.
ODD = ["", None, " \n\t", "don't STOP<|endoftext|>x ×a Àé,,é' a1b22", "ﬁ İx ß ẞ É́  z", "hello　world,   b", "a|b|c", "é" * 3000, "word " * 30000, "a\u0085b"]


@pytest.fixture(scope="module")
def docs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(10_000 + i, t, None) for i, t in enumerate(ODD)] + [(10_000, "again", "en"), (None, "no id", "en")]
    table = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return table.union(spark.createDataFrame(rows, table.schema)).cache()


def test_token_files_give_back_what_the_tokenizer_encodes(spark, docs, scratch_dir):
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    token_files.write_token_files(docs, scratch_dir + "/ids", TOKENIZER)
    got = sorted(token_files.read_token_files(spark, scratch_dir + "/ids").collect(), key=lambda r: r.start)
    want = sorted((r.doc_id is not None, r.doc_id or 0, plain.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in docs.collect())
    assert [r.doc_id or 0 for r in got] == [w[1] for w in want]
    for r in got:
        assert r.start == start
        start += r.n_tokens
    assert sorted((r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want


@pytest.mark.parametrize("high", [1, 2, 300, 40_000, 2**32])
def test_packing_is_exact(high):
    for size in (0, 1, 59, 4095, 4096, 4097, 20_000):
        ids = np.random.default_rng(size).integers(0, high, size, dtype=np.uint64).astype(np.uint32)
        words, per_block, escaped, _ = packing.pack(ids)
        assert (packing.unpack(words, per_block, escaped, size) == ids).all()


def test_worker_forgets_pieces_beyond_its_bound(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_PIECES", 5)
    encoder = tokens.WordEncoder(TOKENIZER)
    for text in ("one two three", "four five six one", "two"):
        assert encoder.encode(pa.array([text]))[0].tolist() == encoder.whole.encode(text, add_special_tokens=False).ids


def test_quality_counts(docs, scratch_dir):
    texts = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id != 10_000}
    for r in fertility.judge_documents(docs, VOCABULARY, scratch_dir + "/judged").collect():
        if r.doc_id not in texts:
            continue
        text = texts[r.doc_id]
        words, lines, repeated = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], set()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        for i in range(len(words) - 7):
            if windows[tuple(words[i : i + 8])] > 1:
                repeated.update(range(i, i + 8))
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated),
        )
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_model_scores_beat_single_words(spark, docs, scratch_dir):
    rows = [(r.doc_id, r.text, k % 4 == 0) for k, r in enumerate(docs.collect())]
    split = {k: Counter() for k in (True, False)}
    for _, text, out in rows:
        split[out].update([*(w.encode().lower() for w in WORD.findall(text or "")), None])
    counts, total = split[False], sum(split[False].values())
    got = backoff_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), scratch_dir + "/lm").collect()
    base = {}
    for i, text, _ in rows:
        parts = [*(w.encode().lower() for w in WORD.findall(text or "")), None]
        score = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in parts)
        base.setdefault(i, []).append((len(parts), sum(counts[w] > 0 for w in parts), pytest.approx(score)))
    assert all((r.n_tokens, r.n_known, r.base_score) in base[r.doc_id] and r.train_tokens == total for r in got)
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)


def _plain_model(texts):
    """log10 probability of a word (None ends a text) after a history of up to two words, from plain counts."""
    counts = [Counter(), Counter(), Counter()]
    for text in texts:
        tokens = [*text.split(), None]
        for size in (1, 2, 3):
            counts[size - 1].update(tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1))
    kept = [counts[0], *({g: n for g, n in c.items() if n >= 2} for c in counts[1:])]
    total = sum(counts[0].values())

    def chance(history, word):
        if not history:
            return (counts[0][(word,)] + 0.1) / (total + 0.1 * (len(counts[0]) + 1))
        seen = counts[len(history) - 1][history]
        arcs = {g[-1]: (n - 0.5) / seen for g, n in kept[len(history)].items() if g[:-1] == history}
        return arcs.get(word, 0) + (1 - sum(arcs.values())) * chance(history[1:], word)

    return chance, counts[0]


def test_bands_tell_labelled_bad_texts_from_good_ones(spark, sf001, scratch_dir):
    judged = fertility.judge_documents(read_table(spark, sf001, "documents"), VOCABULARY, scratch_dir + "/labelled")
    rows = judged.where("not base_failed").join(read_table(spark, sf001, "labels"), "doc_id").collect()
    kept = {quality: [r.kept for r in rows if r.quality == quality] for quality in (0, 1)}
    assert sum(kept[0]) < 0.35 * len(kept[0]) and sum(kept[1]) > 0.85 * len(kept[1])


@pytest.mark.parametrize("block_bytes", [backoff_lm.BLOCK_BYTES, 300, 1])
def test_scores_equal_those_of_all_ngrams_seen_twice(spark, scratch_dir, block_bytes):
    """Made-up texts; rare pairs count as well as frequent ones, however the texts are cut into blocks."""
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{int(k)}" for k in rng.zipf(1.5, rng.integers(0, 30)) % 40) for _ in range(60)]
    texts += ["filler " * 6000, "rare pair here", "a rare pair here"]
    chance, words = _plain_model(texts)
    for history in ((), ("w1",), ("w1", "w1"), ("rare", "pair"), ("w2", "w1")):
        unseen = chance(history, "never seen")
        assert sum(chance(history, w) for (w,) in words) + unseen == pytest.approx(1)
    rows = [(i, text, False) for i, text in enumerate(texts)] + [(900, "the rare pair never w1 w1 w2", True)]
    got = backoff_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), scratch_dir + "/lm", block_bytes)
    score = {r.doc_id: r.score for r in got.collect()}
    for i, text, _ in rows:
        tokens = [*text.split(), None]
        if len(tokens) < 100:
            assert score[i] == pytest.approx(sum(math.log10(chance(tuple(tokens[max(0, k - 2) : k]), w)) for k, w in enumerate(tokens)))


def test_languages_are_told_apart(spark, docs):
    known = docs.where("lang is not null and doc_id % 2 = 0")
    got = language.identify_languages(docs, known).collect()
    checked = [r.lang == r.lang_pred for r in got if r.lang and r.doc_id and r.doc_id < 10_000 and r.doc_id % 2]
    assert sum(checked) >= 0.9 * len(checked)
    assert {r.lang_pred for r in got if not (r.text or "").strip()} == {"und"}
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language.identify_languages(docs, known.limit(0)).collect()} == {"und"}


def test_every_labelled_language_is_learned(spark):
    """Made-up languages of three words each, more than any machine decides among at once."""
    words = {k: [f"{chr(97 + k % 26)}{chr(97 + k // 26)}{end}" for end in ("ko", "zu", "mi")] for k in range(110)}
    rows = [(k * 10 + n, " ".join(words[k][n % 3 :] * 5), f"made-up {k}") for k in words for n in range(4 if k else 3)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify_languages(known, known).collect()
    assert {r.lang_pred for r in got} == {r.lang for r in got}


def test_disguised_personal_data_is_added(spark):
    """All addresses and numbers are made up for the test."""
    rows = [(i, f"write to user.{i}@mail{i % 7}.example.com or call +1 ({100 + i}) 555-{1000 + i} from 10.{i % 200}.3.{i % 99} now") for i in range(150)]
    rows += [(900, "write to user.9 (at) mail4.example (dot) com today"), (901, "version 3.14 of 20 parts"), (902, None), (903, "")]
    rows += [(904, "4111 1111 1111 1111 and 4111 1111 1111 1112; 300.1.1.1 a@b +123")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    assert got[0].base == "email:9:35,ip:62:70,phone:44:56" or (got[0].email, got[0].ip, got[0].phone) == (1, 1, 1)
    assert got[900].base == "" and got[900].spans.startswith("email:9:")
    assert (got[901].spans, got[902].spans, got[903].spans) == ("", "", "")
    assert got[904].base == "card:0:19"


def test_disguises_are_found_in_words_and_in_long_lists(spark):
    """All addresses and numbers are made up for the test."""
    names, hosts = "jane otto maria li sam noor eve ivan".split(), "example.org example.com mail.example.net".split()
    rows = [(i, f"write to {names[i % 8]}@{hosts[i % 3]} or call +1 ({100 + i}) 555-{1000 + i} now") for i in range(150)]
    rows += [(900, "write to jane[at]example.org today"), (901, "write to jane at example dot com today"), (902, "look at the red dot now")]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[900], got[901], got[902]) == ("email:9:28", "email:9:32", "")
    one = "0044 20 7946 0958 or "
    _, found = personal_data.all_spans("of 5 or " + one * 40, personal_data.fit_field([text for _, text in rows[:150]]))
    # the number before the list only moves it against the stretches
    assert {(3, k * len(one) + 8, k * len(one) + 25) for k in range(1, 40)} <= set(found)


def test_licences_match_in_other_spelling(spark):
    known = licences.known_licences(spark)
    text = {r.licence: r.text for r in known.collect()}
    other = text["MIT"].replace("Copyright (c) <year> <copyright holders>", "© 2020 Someone\nAll rights reserved.").replace('"', "''").replace("\n", "\r\n  * ")
    docs = [(1, other.upper()), (2, text["Zlib"].replace("acknowledgment", "acknowledgement")), (3, text["MIT"] + " more"), (4, None), (5, "Copyright 2020 X"), (None, text["ISC"])]
    got = {r.doc_id: (r.licence, r.digest is None) for r in licences.match_licences(spark.createDataFrame(docs, "doc_id long, text string"), known).collect()}
    assert got == {1: ("MIT", False), 2: ("Zlib", False), 3: (None, False), 4: (None, True), 5: (None, True), None: ("ISC", False)}


def test_whole_licences_match_in_their_usual_forms(spark):
    known = licences.known_licences(spark)
    folder = resources.files("channelmart.llm") / "licence_texts"
    text = {name: (folder / f"{name}.txt").read_text("utf-8") for name in ("MIT", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0", "CC0-1.0")}
    body = text["MIT"].removeprefix("MIT License")
    docs = [("MIT", body), ("MIT", "The MIT License (MIT)" + body), ("BSD-3-Clause", "BSD 3-Clause License\n\n" + text["BSD-3-Clause"])]
    docs += [("Apache-2.0", text["Apache-2.0"].split("   APPENDIX:")[0]), ("GPL-2.0", text["GPL-2.0"].split("How to Apply These")[0])]
    docs += [(name, whole) for name, whole in text.items()] + [(None, text["GPL-3.0"][:20_000])]
    table = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(docs)], "doc_id long, text string")
    got = {r.doc_id: r.licence for r in licences.match_licences(table, known).collect()}
    assert [got[i] for i in range(len(docs))] == [name for name, _ in docs]


def test_archive_round_trip(spark, scratch_dir):
    """Pages are made up; some share a url or a payload."""
    shared, short = "<p>ü</p>" * 200, "<p>short</p>"
    rows = [(i, f"http://Host{i % 7}.Example.com:80/a?b={i % 50}", f"<p>{i}</p>" * 300) for i in range(2500)]
    rows += [(9001, "https://x.org/1", shared), (9003, "https://x.org/2", shared), (9002, None, shared), (9004, "", short), (9005, "u", short), (9006, "https://x.org/1", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive.write_index(archive.write_archive(pages, scratch_dir), scratch_dir)
    keys = pages.select(archive.url_key(pages.url).alias("key"))
    got = {r.page_id: r for r in archive.read_records(archive.find_captures(keys, scratch_dir), scratch_dir).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        r = got[page]
        stored = 9003 if html == shared and page != 9003 else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), hashlib.sha1(payload).hexdigest(), stored)
        assert (r.record_type, None if r.payload is None else bytes(r.payload)) == (("revisit", None) if stored else ("response", payload))
    one = spark.createDataFrame([("com,example,host3)/a?b=3",), ("com,example,host3):80/a?b=3",), ("no such key",)], "key string")
    places = archive.find_captures(one, scratch_dir)
    assert {r.key for r in places.collect()} == {"com,example,host3):80/a?b=3"}
    assert places.count() == sum(i % 7 == 3 and i % 50 == 3 for i in range(2500))


def test_plain_finds_equal_the_patterns_on_random_signs(spark):
    """Made-up strings of the signs that patterns are about, against the patterns applied as written."""
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def digits(found):
        return re.sub("[^0-9]", "", found)

    def luhn(number):
        return sum(int(c) if k % 2 == 0 else sum(map(int, str(2 * int(c)))) for k, c in enumerate(reversed(number))) % 10 == 0

    passes = [
        lambda m: True,
        lambda m: all(int(part) <= 255 for part in m.split(".")),
        lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m)),
        lambda m: 9 <= len(digits(m)) <= 15,
    ]
    rng = np.random.default_rng(5)
    for signs in ("a1@.-+ ", "0123456789- ", "12.+() -", "a@b.%_ é\n"):
        for _ in range(1500):
            text = "".join(rng.choice(list(signs), rng.integers(0, 60)))
            want = [(kind, *m.span()) for kind, p in enumerate(patterns) for m in re.finditer(p, text) if passes[kind](m[0])]
            assert [tuple(s) for s in personal_data.plain_spans(text)] == want, text


def test_very_long_words_take_little_time(spark):
    """A made-up word of a million signs beside a number."""
    field = personal_data.fit_field(["write to jane@example.org or +1 (202) 555-0147 now"] * 5)
    begun = time.process_time()
    for sign in "-+(.a1":
        personal_data.all_spans("call 5 " + sign * 1_000_000 + " 7 today", field)
    assert time.process_time() - begun < 30
