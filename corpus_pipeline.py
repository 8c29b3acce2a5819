"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes and returns a table of documents (doc_id, text, lang, source, n_chars),
which is written and read again before the next one. The last returns the digests of the
token-id files that it wrote. Repeated and null ids are allowed throughout.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm import jaccard_join, language, mixing, storage, tiling, token_files
from channelmart.session import new_work_dir
from channelmart.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without a letter."""
    docs = docs.select(*COLUMNS)
    found = language.identify_languages(docs, docs.where(~language.held_out()))
    # texts with letters are unknown too when no document has a language to learn from
    return found.where((F.col("lang_pred") != language.UNKNOWN) | F.col("text").rlike(r"\p{L}")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by similarity keep the one with the smallest id; one without id stays.

    An id may stand for several texts, so rows are linked and dropped by a key of id and text.
    """
    folder = new_work_dir(spark, "pipeline-groups")
    keyed = docs.select(*COLUMNS, F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")).alias("key"))
    groups = storage.keep(jaccard_join.link_documents(keyed.select(F.col("key").alias("doc_id"), "text"), folder), f"{folder}/groups")
    groups = groups.where("doc_id is not null").select(F.col("doc_id").alias("key"), "component_id")
    joined = groups.where("key <> component_id")
    members = storage.keep(joined.union(joined.select("component_id", "component_id")).distinct(), f"{folder}/linked-rows")
    ids = jaccard_join.may_be_among(keyed.select("key", "doc_id"), members, "key").where("among").select("key", "doc_id")
    first = members.join(ids, "key").groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    others = storage.keep(members.select("key").join(first.select("first.key"), "key", "left_anti"), f"{folder}/others")
    repeated = groups.groupBy("key").count().where("count > 1").select("key")
    marked = jaccard_join.may_be_among(keyed, others.union(repeated), "key").withColumn("among", F.expr("among and key is not null"))
    kept = marked.where("among").join(others, "key", "left_anti").dropDuplicates(["key"])
    return kept.select(*COLUMNS).unionByName(marked.where("not among").select(*COLUMNS))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return tiling.drop_contaminated(docs.select(*COLUMNS), read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share of words."""
    docs = docs.select(*COLUMNS)
    folder = new_work_dir(spark, "pipeline-mix")
    drawn = storage.keep(mixing.draw_mix(docs, folder), f"{folder}/drawn")
    copies = drawn.groupBy("row").agg(F.sum("copies").cast("int").alias("copies"), F.count("*").alias("rows"))
    keyed = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    if not copies.where("rows > 1").isEmpty():
        keyed = keyed.dropDuplicates(["row"])
    # most documents are taken: one shuffle of the texts, at any size
    taken = keyed.join(copies.where("copies > 0").drop("rows").hint("merge"), "row")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token-id files and return what these hold."""
    return token_files.digest_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = new_work_dir(spark, "pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = storage.keep(stage(spark, docs, tables_dir), f"{folder}/stage-{number}")
    return docs
