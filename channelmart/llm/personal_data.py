"""Find e-mail addresses, IP addresses, card and phone numbers in whole texts.

Patterns with checks (number ranges, digit counts, the Luhn sum) find the plain forms. A
semi-Markov conditional random field adds disguised ones, such as ``name (at) host (dot) com``
or a phone number without its plus. It scores whole spans of up to ``MAX_WORDS`` words by
their shape, and dynamic programming picks boundaries and kinds together. It is fitted on
the plain finds of a bounded sample and on rewritten copies of them. Its spans never
replace or overlap those of the patterns.

Null texts count as empty. The result has one row for each input row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmart.llm.text import by_size, text_bytes
from channelmart.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Words and characters of the longest span, and words of the stretch that is decoded at once.
MAX_WORDS, MAX_CHARS, MAX_STRETCH = 8, 300, 40
#: Documents that the model is fitted on, about, and stretches taken from them for each kind and for none.
SAMPLE_DOCS, SAMPLE_STRETCHES = 4000, 120
#: Advantage in log-probability that a span needs over its words alone.
CAUTION = 2.0

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match cannot begin inside a run of digits when none begins with the run; so each run is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    after = 0
    sign = text.find("@")
    while sign >= 0:
        start = sign
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            after = domain.end()
            yield Span(0, start, after)
        else:
            after = max(after, sign + 1)
        sign = text.find("@", max(after, sign + 1))


def plain_spans(text: str) -> list[Span]:
    """Finds of the patterns, by kind and then by start."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(Span(1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(Span(2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(Span(3, *m.span()))
    return found


_WORD = re.compile(r"\S+")
#: What a disguised find can be near to: digits, at signs, bracketed signs in words, and addresses as they
#: are spoken. ``at`` before a plain host name is not one: people also look at example.com.
_SPOKEN = r"\bat\s+[\w-]+(?:\s+dot\s+[\w-]+)+"
_DISGUISE = re.compile(r"[(\[{]\s*(?:at|dot|\.)\s*[)\]}]|" + _SPOKEN, re.IGNORECASE)
_MARK = re.compile(r"[0-9@]++|" + _DISGUISE.pattern, re.IGNORECASE)
_OPENS = re.compile(r"[\w+(]")


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Words with a mark, together with one word on each side.

    A stretch of ``MAX_STRETCH`` words or more goes on in the next one, which begins with its
    last ``MAX_WORDS - 1`` words: no span is cut in both.
    """
    near: list[tuple[int, int]] = []
    before = None
    open_ = False
    marks = (m.span() for m in _MARK.finditer(text))
    mark = next(marks, None)
    for m in _WORD.finditer(text):
        word = m.span()
        while mark and mark[1] <= word[0]:
            mark = next(marks, None)
        if mark and mark[0] < word[1]:
            if not open_ and before is not None and (not near or near[-1] != before):
                near.append(before)
            near.append(word)
            open_ = True
        elif open_:
            near.append(word)
            open_ = False
        elif near:
            yield near
            near = []
        if len(near) >= MAX_STRETCH:
            yield near
            near = near[1 - MAX_WORDS :]
        before = word
    if near:
        yield near


def _features(text: str, start: int, end: int, count: int, before: str) -> list[str]:
    """What the model sees of a whole span."""
    span = text[start:end]
    digits = _NOT_DIGIT.sub("", span)
    plain = re.sub(r"\s*[(\[{]\s*(?:dot|\.)\s*[)\]}]\s*|\s+dot\s+", ".", span, flags=re.IGNORECASE)
    plain = re.sub(r"\s*[(\[{]\s*at\s*[)\]}]\s*|\s+at\s+", "@", plain, flags=re.IGNORECASE)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", plain))
    address = re.fullmatch(r"[\w.%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", plain) is not None
    parts = plain.split(".")
    four = len(parts) == 4 and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    return [
        f"address {address}",
        f"four parts {four}",
        f"luhn {13 <= len(digits) <= 19 and luhn(digits)} {len(digits) == sum(c.isalnum() for c in span)}",
        f"digits {len(digits) if len(digits) < 20 else 20}",
        f"groups {re.sub(r'[0-9]+', lambda m: str(min(9, len(m[0]))), plain)[:20] if digits and shape.count('a') == 0 else '-'}",
        f"words {count}",
        f"shape {shape[:12]}",
        f"opens {span[:1] if not span[:1].isalnum() else span[:2] if span[:2] == '00' else '-'}",
        f"before {before[-8:].lower()}",
    ]


class Field(NamedTuple):
    """Weights of each feature for no span and for each kind."""

    rows: dict[str, int]
    weights: np.ndarray


class Lattice(NamedTuple):
    """All spans of a stretch: words from and to, place in the text, and feature rows."""

    words: int
    first: list[int]
    last: list[int]
    at: list[tuple[int, int]]
    rows: list[list[int]]


def _core(text: str, start: int, end: int) -> tuple[int, int] | None:
    """A word without the signs around it, found from both ends."""
    opens = _OPENS.search(text, start, end)
    if not opens:
        return None
    while not (text[end - 1].isalnum() or text[end - 1] in "_)") and end > opens.start():
        end -= 1
    return opens.start(), end


def _lattice(text: str, words: list[tuple[int, int]], rows: dict[str, int], learn: bool = False) -> Lattice:
    first, last, at, found = [], [], [], []
    cores = [_core(text, *word) for word in words]
    for i in range(len(words)):
        before = text[slice(*words[i - 1])] if i else ""
        for j in range(i, min(len(words), i + MAX_WORDS)):
            if j > i and words[j][0] - words[j - 1][1] > 2:
                break
            inner = [core for core in cores[i : j + 1] if core]
            start = inner[0][0] if inner else words[i][0]
            end = max([core[1] for core in inner if core[1] > core[0]], default=start)
            if end <= start:
                start, end = words[i][0], words[j][1]
            names = _features(text, start, end, j - i + 1, before) if end - start <= MAX_CHARS else []
            found.append([rows.setdefault(n, len(rows)) for n in names] if learn else [rows[n] for n in names if n in rows])
            first.append(i)
            last.append(j)
            at.append((start, end))
    return Lattice(len(words), first, last, at, found)


def _scores(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """Score of each span for no span (single words alone) and for each kind."""
    out = np.array([weights[r].sum(axis=0) for r in lattice.rows])
    out[np.array(lattice.first) != np.array(lattice.last), 0] = -np.inf
    return out


def _marginals(lattice: Lattice, scores: np.ndarray) -> np.ndarray:
    """Probability of each span with each kind, over all ways to cut the stretch."""
    forward = np.full(lattice.words + 1, -np.inf)
    backward = np.full(lattice.words + 1, -np.inf)
    forward[0] = backward[-1] = 0
    total = np.logaddexp.reduce(scores, axis=1)
    for k in range(len(total)):  # ordered by first word
        forward[lattice.last[k] + 1] = np.logaddexp(forward[lattice.last[k] + 1], forward[lattice.first[k]] + total[k])
    for k in range(len(total) - 1, -1, -1):
        backward[lattice.first[k]] = np.logaddexp(backward[lattice.first[k]], backward[lattice.last[k] + 1] + total[k])
    around = forward[lattice.first] + backward[np.array(lattice.last) + 1] - forward[-1]
    return np.exp(scores + around[:, None])


def best_spans(lattice: Lattice, scores: np.ndarray) -> list[Span]:
    """The most probable cut of a stretch into spans and single words."""
    best = np.full(lattice.words + 1, -np.inf)
    best[0] = 0
    step = [(0, 0)] * (lattice.words + 1)
    kind = np.argmax(scores, axis=1)
    for k in range(len(kind)):
        value = best[lattice.first[k]] + scores[k, kind[k]]
        if value > best[lattice.last[k] + 1]:
            best[lattice.last[k] + 1] = value
            step[lattice.last[k] + 1] = (k, int(kind[k]))
    found, end = [], lattice.words
    while end:
        k, label = step[end]
        if label:
            found.append(Span(label - 1, *lattice.at[k]))
        end = lattice.first[k]
    return found[::-1]


def rewritten(kind: int, span: str) -> list[str]:
    """Other ways to write a plain find, as people do to hide it from patterns."""
    if kind == 0:
        name, _, host = span.partition("@")
        return [f"{name} (at) {host.replace('.', ' (dot) ')}", f"{name} (at) {host}", f"{name}[at]{host}", f"{name} at {host.replace('.', ' dot ')}"]
    if kind == 1:
        return [span.replace(".", "[.]"), span.replace(".", " dot ")]
    if kind == 2:
        return [".".join(re.findall(".{1,4}", _NOT_DIGIT.sub("", span)))]
    return ["00" + span[1:], re.sub(r"[ ().-]+", ".", span[1:])]


def fit_field(texts: list[str], rounds: int = 12) -> Field:
    """Fit the weights by gradient ascent on the probability of the known spans."""
    rows: dict[str, int] = {}
    cases = []
    for text in texts:
        spans = plain_spans(text)
        variants = [(text, spans)]
        for span in spans[:3]:
            low = max([0, span.start - 60, *(s.end for s in spans if s.end <= span.start)])
            high = min([span.end + 60, *(s.start for s in spans if s.start >= span.end)])
            for new in rewritten(span.kind, text[span.start : span.end]):
                part = text[low : span.start] + new + text[span.end : high]
                variants.append((part, [Span(span.kind, span.start - low, span.start - low + len(new))]))
        for part, known in variants:
            for words in stretches(part):
                lattice = _lattice(part, words, rows, learn=True)
                truth = np.zeros((len(lattice.at), len(KINDS) + 1))
                covered = np.zeros(len(words), bool)
                inside = [s for s in known if words[0][0] <= s.start and s.end <= words[-1][1]]
                for span in inside:
                    for k in [k for k, at in enumerate(lattice.at) if at == (span.start, span.end)][:1]:
                        if not covered[lattice.first[k] : lattice.last[k] + 1].any():
                            truth[k, span.kind + 1] = 1
                            covered[lattice.first[k] : lattice.last[k] + 1] = True
                if truth.sum() == len(inside):
                    for k, (i, j) in enumerate(zip(lattice.first, lattice.last)):
                        truth[k, 0] = i == j and not covered[i]
                    cases.append((lattice, truth))
    weights, squares = np.zeros((len(rows), len(KINDS) + 1)), np.full((len(rows), len(KINDS) + 1), 1e-6)
    for _ in range(rounds):
        for lattice, truth in cases:
            slope = truth - _marginals(lattice, _scores(lattice, weights))
            used = np.concatenate([np.array(r) for r in lattice.rows])
            step = np.repeat(slope, [len(r) for r in lattice.rows], axis=0)
            own, place = np.unique(used, return_inverse=True)
            total = np.zeros((len(own), weights.shape[1]))
            np.add.at(total, place, step)
            total -= 1e-4 * weights[own]
            squares[own] += total**2
            weights[own] += 0.2 * total / np.sqrt(squares[own])
    return Field(rows, weights)


def all_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """Plain finds, and these with what the model adds, both by kind and start."""
    plain = plain_spans(text)
    added = []
    if len(field.weights):
        settled = 0
        for words in stretches(text):
            # a span that begins in the words shared with the next stretch is left to that one
            limit = words[1 - MAX_WORDS][0] if len(words) >= MAX_STRETCH else len(text)
            words = [word for word in words if word[0] >= settled]
            if not words or all(any(s.start <= a and b <= s.end for s in plain) for a, b in (m.span() for m in _MARK.finditer(text, words[0][0], words[-1][1]))):
                continue
            lattice = _lattice(text, words, field.rows)
            scores = _scores(lattice, field.weights)
            scores[:, 1:] -= CAUTION
            best = [s for s in best_spans(lattice, scores) if s.start < limit]
            settled = max([settled, *(s.end for s in best)])
            added += [s for s in best if all(s.end <= p.start or p.end <= s.start for p in plain)]
    return plain, sorted([*plain, *added])


def _sample_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of ordinary length, each with the kind of its first plain find, or -1.

    Without a plain find, a disguised address would teach the model to pass over its like.
    """
    for batch in by_size(batches):
        kinds, found = [], []
        for text in batch.column("text").to_pylist():
            for words in stretches(text or ""):
                part = text[words[0][0] : words[-1][1]]
                kind = min((s.kind for s in plain_spans(part)), default=-1)
                if len(part) <= MAX_STRETCH * MAX_CHARS // 10 and (kind >= 0 or not _DISGUISE.search(part)):
                    found.append(part)
                    kinds.append(kind)
        yield pa.record_batch([pa.array(kinds, pa.int64()), pa.array(found, pa.string())], names=["kind", "stretch"])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


_MAY_HOLD = np.isin(np.arange(256), list(b"0123456789@([{"))


def _find(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        data, offsets = text_bytes(batch.column("text"))
        hits = np.concatenate([[0], np.cumsum(_MAY_HOLD[data])])[offsets]
        spoken = pc.match_substring_regex(batch.column("text"), r"\sdot\s", ignore_case=True).fill_null(False)
        counts = np.zeros((len(KINDS), batch.num_rows), np.int64)
        base, every = [""] * batch.num_rows, [""] * batch.num_rows
        for i in np.flatnonzero((np.diff(hits) > 0) | spoken.to_numpy(zero_copy_only=False)).tolist():
            plain, spans = all_spans(batch.column("text")[i].as_py(), field)
            for span in plain:
                counts[span.kind, i] += 1
            base[i], every[i] = _listed(plain), _listed(spans)
        yield pa.record_batch([batch.column("doc_id"), *counts, base, every], names=["doc_id", *KINDS, "base", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, number of plain finds by kind, base (their list) and spans (all finds) of ``docs`` (doc_id, text)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    share = max(1, docs.count() // SAMPLE_DOCS)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).where(F.col("text").rlike("[0-9@]"))
    order = Window.partitionBy("kind").orderBy(F.xxhash64("stretch"), "stretch")
    chosen = sample.mapInArrow(_sample_stretches, "kind long, stretch string").distinct().withColumn("n", F.row_number().over(order))
    texts = chosen.where(F.col("n") <= SAMPLE_STRETCHES).orderBy("n", "kind").select("stretch").toArrow().column("stretch").to_pylist()
    field = fit_field(texts)
    schema = "doc_id long, " + ", ".join(f"{k} long" for k in KINDS) + ", base string, spans string"
    return docs.mapInArrow(lambda b: _find(b, field), schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table, with a digest of the plain finds."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [F.col(k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
