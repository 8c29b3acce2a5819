"""Mix sources to target weights by drawing documents in Pareto order.

Each source gets a target number of words. A document's expected copies are its source's
target over its source's size, at most ``MAX_COPIES``. The whole part is certain. For the
rest, documents are ranked by the odds of a random number over the odds of their
inclusion, and drawn from the top until the words that are left for the source are taken.
Documents that alone hold over a hundredth of a source are drawn among themselves first,
and the others fill up what is then left, so that no large one ends the draw.
The random number is a hash of the row, so that reruns draw the same documents.

Ranks are never sorted as a whole: a table of words by source and rank interval finds
where a source's draw ends, and only the documents of that one interval are ordered.

A null or empty text has size 0 and no words to take. A null source is a source of its
own and comes last. Equal rows share a rank and follow each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmart.llm import storage
from channelmart.llm.text import WORD_PATTERN
from channelmart.session import new_work_dir
from channelmart.sources.tables import read_table

MAX_COPIES = 3
#: Intervals of the rank; about one document in so many of a source is ordered.
INTERVALS = 1 << 14


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words for each source of ``sizes`` (source, source_size).

    Sources weigh 1, 2, 3 and again in order of their names, and share all words by
    weight. A target stops at three times its source's size; what is over is shared by
    weight among the others. Sources fill up in order of size for each unit of weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    ranked = (
        sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("full", (MAX_COPIES * F.col("source_size")).cast("double"))
        .withColumn("unit", (total - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("place", F.row_number().over(filled))
        .withColumn("open", F.col("unit") * F.col("weight") <= F.col("full"))
    )
    first = F.min(F.when(F.col("open"), F.struct("place", "unit"))).over(Window.partitionBy())
    return ranked.withColumn("first", first).select(
        "source",
        "source_size",
        F.when(F.col("place") < F.col("first.place"), F.col("full"))
        .otherwise(F.coalesce(F.col("first.unit") * F.col("weight"), F.col("full")))
        .alias("target"),
    )


def pareto_rank(chance: Column, random: Column) -> Column:
    """Odds of ``random`` over the odds of inclusion."""
    return (random / (1 - random)) / (chance / (1 - chance))


def draw_mix(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with size, source_size, target, and copies: how often the mix takes the document."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    random = (F.pmod(F.xxhash64("doc_id", "text", F.lit(8)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = storage.keep(
        docs.select("doc_id", "source", size.alias("size"), random.alias("random"), F.xxhash64("doc_id", "text").alias("row")),
        f"{folder}/sized",
    )
    targets = storage.keep(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), f"{folder}/targets")
    same = sized["source"].eqNullSafe(targets["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ranked = (
        sized.join(targets, same).drop(targets["source"])
        .withColumn("certain", F.floor(rate + 1e-12))
        .withColumn("chance", F.greatest(rate - F.col("certain"), F.lit(0.0)))
        .withColumn("left", F.col("target") - F.col("certain") * F.col("source_size"))
        .withColumn("rank", F.when(F.col("chance") > 0, pareto_rank(F.col("chance"), F.col("random"))))
        .withColumn("interval", F.floor(INTERVALS * F.col("rank") / (1 + F.col("rank"))))
    )
    by_rank = Window.partitionBy("source").orderBy("rank", "doc_id", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # a document in which a draw ends is taken when that comes nearer to what it is to reach
    through = F.sum("size").over(by_rank) - F.col("size") / 2
    large = F.coalesce((F.col("size") * 100 > F.col("source_size")) & F.col("rank").isNotNull(), F.lit(False))
    share = F.col("chance") * F.sum("size").over(Window.partitionBy("source"))
    first = ranked.where(large).withColumn("drawn", (through <= share).cast("long"))  # under a hundred for each source
    others = ranked.where(~large)
    steps = (
        others.where("rank is not null").withColumn("drawn", F.lit(None).cast("long")).union(first)
        .groupBy("source", "interval", "left")
        .agg(
            F.sum(F.when(F.col("drawn").isNull(), F.col("size")).otherwise(0)).alias("words"),
            F.sum(F.col("size") * F.coalesce("drawn", F.lit(0))).alias("first"),
        )
    )
    running = Window.partitionBy("source").orderBy("interval")
    ends = (
        steps.withColumn("open", F.col("left") - F.sum("first").over(Window.partitionBy("source")))
        .withColumn("reached", F.sum("words").over(running))
        .where("reached >= open").groupBy("source")
        .agg(F.min(F.struct("interval", (F.col("open") - F.col("reached") + F.col("words")).alias("room"))).alias("end"))
    )
    ends = ends.select(F.col("source").alias("of"), F.col("end.interval").alias("last"), F.col("end.room").alias("room"))
    placed = others.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
    at_end = F.coalesce(F.col("interval") == F.col("last"), F.lit(False))
    chosen = placed.where(at_end).withColumn("drawn", (through <= F.col("room")).cast("long"))
    drawn = F.col("interval") < F.coalesce("last", F.lit(INTERVALS))
    rest = placed.where(~at_end).withColumn("drawn", F.coalesce(drawn.cast("long"), F.lit(0)))
    return chosen.unionByName(rest).unionByName(first, allowMissingColumns=True).select(
        "doc_id", "row", "size", "source_size", "target", (F.col("certain") + F.col("drawn")).alias("copies")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the whole ``documents`` table takes from each document."""
    drawn = draw_mix(read_table(spark, tables_dir, "documents"), new_work_dir(spark, "mixing"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
