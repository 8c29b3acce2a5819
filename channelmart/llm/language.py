"""Language of whole texts: the family first, then the language within it.

Texts become hashed counts of their two- and three-byte sequences. Linear support vector
machines, one for each pair, decide among language families; those for each pair of
languages within the chosen family then separate close relatives. Where many families or
languages meet, similar ones form groups that are decided among first, so the number of
machines grows with the languages and not with their pairs. Every labelled language is
learned, from a bounded sample: its first texts in the order of a hash of doc_id.

The prediction uses the text alone. A null text or one without a letter gets ``und``,
as every text does when no labelled text was given. The result has one row for each row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelmart.llm.text import by_size, text_bytes
from channelmart.sources.tables import read_table

#: Texts that are learned from: of one language, and on one side of a machine, at most.
TEXTS_PER_LANGUAGE, SIDE_TEXTS = 600, 1200
#: Texts of all languages together, about: with many languages each gives fewer, but some.
SAMPLE_TEXTS, LEAST_TEXTS = 60_000, 20
#: Names that are decided among at once, at most.
WIDEST = 12
UNKNOWN = "und"
#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl da sv no nb nn is af fy lb yi",
    "romance": "fr es pt it ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "indo-aryan": "hi bn ur pa gu mr ne si",
    "turkic": "tr az kk ky uz tk tt ug",
    "uralic": "fi et hu",
    "semitic": "ar he am ti mt",
    "celtic": "ga gd cy br",
    "baltic": "lt lv",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_BITS = 11
_DIMS = 1 << _BITS
_LETTERS = np.full(256, 32, np.uint64)  # signs and digits count as spaces
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def features(texts: pa.Array) -> np.ndarray:
    """Square roots of hashed sequence counts, each text scaled to length one."""
    data, offsets = text_bytes(texts)
    codes = _LETTERS[data]
    doc = np.repeat(np.arange(len(texts)) << _BITS, np.diff(offsets))
    counts = np.zeros(len(texts) * _DIMS)
    for size in (2, 3):
        count = max(0, len(codes) - size + 1)
        code = np.full(count, size, np.uint64)
        for k in range(size):
            code = code * np.uint64(257) + codes[k : k + count]
        whole = doc[:count] == doc[size - 1 :] if count else np.empty(0, bool)
        slot = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)
        counts += np.bincount(doc[:count][whole] + slot[whole].astype(np.int64), minlength=len(counts))
    rows = np.sqrt(counts).reshape(len(texts), _DIMS)
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def has_letter(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    latin = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122) & (data < 128))])
    found = np.diff(latin[offsets]) > 0
    for i in np.flatnonzero(~found).tolist():
        found[i] = any(c.isalpha() for c in texts[i].as_py() or "")
    return found


class Machine(NamedTuple):
    """A linear boundary: positive values speak for ``one``, negative ones for ``other``."""

    one: str
    other: str
    weights: np.ndarray
    bias: float


def fit_machine(one: str, other: str, rows: np.ndarray, is_one: np.ndarray, steps: int = 400) -> Machine:
    """Minimise the regularised hinge loss by averaged subgradient steps, both sides weighing the same."""
    sign = np.where(is_one, 1.0, -1.0)
    share = np.where(is_one, 0.5 / max(1, is_one.sum()), 0.5 / max(1, (~is_one).sum()))
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    weights, mean, strength = np.zeros(rows.shape[1]), np.zeros(rows.shape[1]), 1e-3
    for step in range(1, steps + 1):
        inside = sign * (rows @ weights) < 1
        slope = strength * weights - (share * sign * inside) @ rows
        weights = weights - slope / (strength * (step + 20))
        if step > steps // 2:
            mean += weights / (steps - steps // 2)
    return Machine(one, other, mean[:-1].astype(np.float32), float(mean[-1]))


class Choice(NamedTuple):
    """Machines for each pair of ``names``; a name is a language or leads to a further choice."""

    names: list[str]
    machines: list[Machine]
    below: dict[str, Choice]


def _alike(rows: np.ndarray, labels: np.ndarray, names: list[str]) -> list[list[str]]:
    """``names`` in ``WIDEST`` groups, each round one that is unlike the other centres."""
    means = np.array([rows[labels == name].mean(axis=0) for name in names])
    means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)
    centres = [0]
    while len(centres) < WIDEST:
        near = (means @ means[centres].T).max(axis=1)
        near[centres] = np.inf
        centres.append(int(np.argmin(near)))
    group = np.argmax(means @ means[centres].T, axis=1)
    group[centres] = np.arange(WIDEST)
    return [[names[i] for i in np.flatnonzero(group == k)] for k in range(WIDEST)]


def _fit_choice(rows: np.ndarray, langs: np.ndarray, groups: dict[str, list[str]]) -> Choice:
    """Machines for each pair of ``groups`` (languages by name), and the choices within them."""
    name_of = {lang: name for name, own in groups.items() for lang in own}
    labels = np.array([name_of.get(lang, "") for lang in langs], dtype=object)
    if len(groups) > WIDEST:
        parts = {f"group of {own[0]}": own for own in _alike(rows, labels, list(groups))}
        below = {part: _fit_choice(rows, langs, {name: groups[name] for name in own}) for part, own in parts.items()}
        groups = {part: [lang for name in own for lang in groups[name]] for part, own in parts.items()}
        part_of = {name: part for part, own in parts.items() for name in own}
        labels = np.array([part_of.get(name, "") for name in labels], dtype=object)
    else:
        below = {name: _fit_choice(rows, langs, {lang: [lang] for lang in own}) for name, own in groups.items() if own != [name]}
    sides = {name: np.flatnonzero(labels == name) for name in groups}
    sides = {name: own[:: -(-len(own) // SIDE_TEXTS)] for name, own in sides.items()}
    machines = []
    for a, b in combinations(groups, 2):
        own = np.sort(np.concatenate([sides[a], sides[b]]))
        machines.append(fit_machine(a, b, rows[own], labels[own] == a))
    return Choice(list(groups), machines, below)


def fit(rows: np.ndarray, langs: np.ndarray) -> Choice:
    order = np.argsort(langs, kind="stable")
    rows, langs = rows[order], langs[order]
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        families.setdefault(_FAMILY_OF.get(lang, lang), []).append(lang)
    return _fit_choice(rows, langs, dict(sorted(families.items())))


def _vote(rows: np.ndarray, names: list[str], machines: list[Machine]) -> tuple[np.ndarray, np.ndarray]:
    """Name with the most won pairs for each row, and how sure its pairs are on average."""
    at = {name: i for i, name in enumerate(names)}
    won, sure = np.zeros((len(rows), len(names))), np.zeros((len(rows), len(names)))
    for m in machines:
        chance = 1 / (1 + np.exp(-np.clip(2 * (rows @ m.weights + m.bias), -30, 30)))
        won[:, at[m.one]] += chance >= 0.5
        won[:, at[m.other]] += chance < 0.5
        sure[:, at[m.one]] += chance
        sure[:, at[m.other]] += 1 - chance
    sure /= max(1, len(names) - 1)
    best = np.argmax(won + sure / 2, axis=1)
    return best, sure[np.arange(len(rows)), best] if machines else np.ones(len(rows))


def predict(model: Choice, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not model.names:
        return np.full(len(rows), UNKNOWN, dtype=object), np.zeros(len(rows))
    chosen, score = _vote(rows, model.names, model.machines)
    lang = np.array(model.names, dtype=object)[chosen]
    for i, name in enumerate(model.names):
        own = np.flatnonzero(chosen == i)
        if name in model.below and len(own):
            lang[own], surer = predict(model.below[name], rows[own])
            score[own] *= surer
    return lang, score


def _sampled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        rows = features(batch.column("text")).astype("<f2")
        yield pa.record_batch([batch.column("lang"), [row.tobytes() for row in rows]], names=["lang", "row"])


def learn_languages(labelled: DataFrame) -> Choice:
    """Fit the machines for all languages on a bounded sample of ``labelled`` (doc_id, text, lang)."""
    usable = labelled.where("lang is not null and text is not null")
    each = min(TEXTS_PER_LANGUAGE, max(LEAST_TEXTS, SAMPLE_TEXTS // max(1, usable.select("lang").distinct().count())))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= each).select("doc_id", "lang")
    sample = usable.join(F.broadcast(chosen.distinct()), ["doc_id", "lang"])
    found = sample.select("lang", "text").mapInArrow(_sampled_features, "lang string, row binary").toArrow()
    if not found.num_rows:
        return Choice([], [], {})
    rows = np.frombuffer(b"".join(found.column("row").to_pylist()), "<f2").reshape(-1, _DIMS).astype(np.float32)
    return fit(rows, np.array(found.column("lang").to_pylist(), dtype=object))


def _predict_batches(batches: Iterator[pa.RecordBatch], model: Choice) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        texts = batch.column("text")
        lang, score = predict(model, features(texts))
        silent = ~has_letter(texts)
        lang[silent], score[silent] = UNKNOWN, 0.0
        yield pa.record_batch(
            [*(batch.column(c) for c in batch.schema.names), pa.array(lang, pa.string()), np.clip(score, 0.0, 1.0)],
            names=[*batch.schema.names, "lang_pred", "score"],
        )


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with the columns lang_pred and score, learning from ``labelled``."""
    model = learn_languages(labelled)
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(lambda b: _predict_batches(b, model), schema)


def held_out() -> Column:
    """Whether a document is not learned from: the checksum of its doc_id, as text, is divisible by five."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of the whole ``documents`` table, learned from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), docs.where(~held_out()))
    return found.select("doc_id", "held_out", "lang_pred", "score")
