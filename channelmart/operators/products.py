"""Products by the names that ads give them, and all messages that mention each name."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import PRODUCT_KEYWORDS, any_case

#: Letters of the names that are searched at once. A worker's search tree takes about 50 bytes for each.
NAMES_AT_ONCE = 4_000_000

_SPACE = " \t\r\n"


def headline(text: Column) -> Column:
    """The first line with text, without white space around it."""
    return F.trim(F.split(F.trim(text, F.lit(_SPACE)), "[\r\n]", 2)[0], F.lit(_SPACE))


def count_mentions(texts: DataFrame, names: Sequence[str]) -> DataFrame:
    """``name, channel_name, n``: rows of ``texts`` (text, channel_name, n) that contain each name.

    An Aho-Corasick automaton finds all names in one pass over a text, also names within
    longer ones. It is built once in each task.
    """
    shared = texts.sparkSession.sparkContext.broadcast(list(names))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        tree = ahocorasick.Automaton()
        for number, name in enumerate(shared.value):
            tree.add_word(name, number)
        tree.make_automaton()
        for batch in batches:
            found: Counter = Counter()
            for text, channel, n in zip(*(batch.column(c).to_pylist() for c in ("text", "channel_name", "n"))):
                for number in {number for _, number in tree.iter(text)}:
                    found[number, channel] += n
            yield pa.record_batch(
                [
                    pa.array([shared.value[number] for number, _ in found], pa.string()),
                    pa.array([channel for _, channel in found], pa.string()),
                    pa.array(found.values(), pa.int64()),
                ],
                names=["name", "channel_name", "n"],
            )

    return texts.select("text", "channel_name", "n").mapInArrow(search, "name string, channel_name string, n long")


def product_mentions(fact: DataFrame, work_dir: str, keywords: Sequence[str] = PRODUCT_KEYWORDS, names_at_once: int = NAMES_AT_ONCE) -> DataFrame:
    """Per product name: rows with it as headline, rows that mention it anywhere, and their channels.

    Product names are the distinct headlines with a product keyword. However many there
    are, they are searched in parts of bounded size, each in one pass over the distinct
    texts. Results of each part are written under ``work_dir``.
    """
    spark = fact.sparkSession
    texts = fact.select("channel_name", any_case(F.col("message_text")).alias("text"))
    texts.groupBy("text", "channel_name").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{work_dir}/texts")
    texts = spark.read.parquet(f"{work_dir}/texts")
    named = texts.select(headline(F.col("text")).alias("product"), "n")
    wanted = F.exists(F.array(*map(F.lit, keywords)), lambda k: F.contains("product", k))
    named.filter(wanted).groupBy("product").agg(F.sum("n").alias("headlines")).write.parquet(f"{work_dir}/products")
    products = spark.read.parquet(f"{work_dir}/products")
    letters = products.agg(F.sum(F.length("product"))).first()[0] or 0
    parts = letters // names_at_once + 1
    for part in range(parts):
        names = products.filter(F.pmod(F.xxhash64("product"), F.lit(parts)) == part).select("product").toArrow().column(0).to_pylist()
        counts = count_mentions(texts, names).groupBy("name", "channel_name").agg(F.sum("n").alias("n"))
        counts.write.mode("append").parquet(f"{work_dir}/mentions")
    mentions = spark.read.parquet(f"{work_dir}/mentions").groupBy(F.col("name").alias("product")).agg(
        F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("channels")
    )
    return products.join(mentions, "product").select("product", "headlines", "mentions", "channels")
