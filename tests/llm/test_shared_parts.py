"""Shared lines, phrases and clusters against plain Python versions, on odd rows and on given tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from channelmart.llm import centroids, lines, phrases
from channelmart.sources.tables import read_table

#: Made-up texts: shared and repeated lines, odd white space, scripts, and lines without text.
TEXTS = [
    None, "", "\n", "Home | About\nfirst\n", "home | about \nsecond\nhome | ABOUT", "\thome | about\r\n\n\nthird", "only",
    "only", "É home | about\né HOME | about", "a\n\x0b\nb", "x" * 70_000 + "\nhome | about", "Home | About", "one\u0085two\n \n ",
]


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, small):
    """Given documents and odd ones, with repeated and null ids and columns that clash with those of the operators."""
    rows = [(1_000_000 + i // 2, t, "en") for i, t in enumerate(TEXTS)] + [(None, "home | about\nno id", None)] * 2
    table = read_table(spark, small, "documents").select("doc_id", "text", "lang")
    table = table.union(spark.createDataFrame(rows, table.schema))
    return table.selectExpr("*", "1 line", "2 row", "'x' lines", "3 n", "4 chunk", "5 key", "6 rank", "7 among", "8 texts").cache()


def _key(line: str) -> str:
    return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def _plain_lines(texts: list[str | None], least_texts: int, least_chars: int) -> list[tuple[str, int, int]]:
    split = [(t or "").split("\n") for t in texts]
    found = Counter(key for own in split for key in {_key(line) for line in own})
    out = []
    for own in split:
        kept = [line for line in own if len(_key(line)) < least_chars or found[_key(line)] < least_texts]
        out.append(("\n".join(kept), len(own), len(own) - len(kept)))
    return out


@pytest.mark.parametrize("least_texts, least_chars, max_listed", [(3, 1, 1 << 18), (2, 1, 4), (2, 5, 1), (10, 1, 50)])
def test_shared_lines_go_in_every_text(docs, scratch_dir, least_texts, least_chars, max_listed):
    rows = docs.select("doc_id", "text").collect()
    got = lines.drop_shared_lines(docs, scratch_dir, least_texts, least_chars, max_listed).collect()
    want = _plain_lines([r.text for r in rows], least_texts, least_chars)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got) == Counter((r.doc_id, *w) for r, w in zip(rows, want))
    assert any(r.n_dropped for r in got)


def _plain_phrases(rows: list, least: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for r in rows:
        lang = "und" if r.lang is None else r.lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub(r"[A-Z]", lambda m: m[0].lower(), r.text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {longer[i:j] for longer, a in candidates.items() for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)
                  if j - i < len(longer) and a >= found[longer[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("least, top", [(3, 100_000), (20, 30)])
def test_phrases_equal_those_of_a_plain_count(docs, scratch_dir, least, top):
    made_up = ["a b " * 500 + "c", "x x x x x x x x x x x x, x x", "Und so weiter UND so weiter; und\tso  weiter", "k l m n o p q r s t u v w. " * 30]
    extra = docs.sparkSession.createDataFrame([(0, t, lang) for t in made_up for lang in (None, "und", "en")], "doc_id long, text string, lang string")
    table = docs.select("doc_id", "text", "lang", "n", "key").unionByName(extra, allowMissingColumns=True)
    totals, found = phrases.count_phrases(table, scratch_dir, least)
    got = phrases.rank_phrases(totals, found, top).collect()
    want = _plain_phrases(table.select("text", "lang").collect(), least, top)
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want) > 50


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    n = 9 * 10**14
    totals = spark.createDataFrame([("en", n)], "lang string, words long")
    counts = [("en", "a", 1, 10**13 + 1), ("en", "b", 1, 10**13 + 3), ("en", "a b", 2, 10**13 - 7)]
    row = phrases.rank_phrases(totals, spark.createDataFrame(counts, "lang string, phrase string, size int, n long")).first()
    assert row.score == 1000 * (10**13 - 7) * n // ((10**13 + 1) * (10**13 + 3))


def _plain_clusters(rows: list, k: int, rounds: int) -> tuple[Counter, list]:
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in start[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middle)) for _, v in kept]

    for _ in range(rounds):
        nearest = assign()
        for c in range(len(middle)):
            own = [v for (_, v), (_, of) in zip(kept, nearest) if of == c]
            if own:
                middle[c] = [sum(x) // len(own) for x in zip(*own)]
    return Counter((i, c, d) for (i, _), (d, c) in zip(kept, assign())), middle


def test_clusters_equal_exact_ones(spark, small, scratch_dir):
    table = read_table(spark, small, "embeddings").limit(250).select("vec_id", "embedding")
    #: Made-up vectors: ties, repeats, an outlier, and rows that do not take part.
    odd = [(1, [0.5] * 64), (1, [0.5] * 64), (2, [0.5] * 64), (3, [-900.0] * 64), (4, None), (5, []), (6, [0.1] * 63), (7, [0.1] * 65),
           (8, [None] + [0.1] * 63), (9, [math.nan] + [0.1] * 63), (10, [math.inf] + [0.1] * 63), (11, [0.0] * 64)]
    table = table.union(spark.createDataFrame(odd, table.schema)).selectExpr("*", "1 cluster", "'x' vector").cache()
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    for k, rounds in ((8, 10), (3, 1), (1, 2)):
        found, middle = centroids.cluster_vectors(table, f"{scratch_dir}/{k}", k=k, rounds=rounds)
        want, want_middle = _plain_clusters(rows, k, rounds)
        assert Counter(tuple(r) for r in found.collect()) == want
        assert middle.tolist() == want_middle


def test_fewer_vectors_than_centroids(spark, scratch_dir):
    rows = [(i, [float(i)] * 64) for i in range(3)]
    found, middle = centroids.cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), scratch_dir)
    assert len(middle) == 3 and all(r.distance == 0 for r in found.collect())


def test_empty_tables_give_empty_results(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    for query in (lines.documents_without_shared_lines, phrases.document_phrases, centroids.clustered_vectors):
        assert query(spark, str(tmp_path)).collect() == []


def test_digests_of_whole_tables(spark, small):
    rows = read_table(spark, small, "documents").select("doc_id", "text").collect()
    want = {(r.doc_id, n, dropped, hashlib.sha256(t.encode()).hexdigest()) for r, (t, n, dropped) in zip(rows, _plain_lines([r.text for r in rows], 10, 1))}
    assert {tuple(r) for r in lines.documents_without_shared_lines(spark, small).collect()} == want
    found = centroids.clustered_vectors(spark, small).collect()
    by_cluster = Counter()
    for r in found:
        by_cluster[r.cluster] += r.distance
    assert found and all(r.cluster_inertia == by_cluster[r.cluster] and r.inertia == sum(by_cluster.values()) for r in found)
