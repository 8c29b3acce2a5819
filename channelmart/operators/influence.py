"""Channels scored by how much others copy their product ads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .reports import keyword_filter

#: Share of influence that is passed on by copying, and largest error of a channel's influence, in shares of the mean.
DAMPING, TOLERANCE = 0.85, 1e-5


def copied_texts(fact: DataFrame) -> DataFrame:
    """``copier, source, texts``: product texts that one channel copies from another.

    A text's source is the channel that posted it first. Ties go to the first name.
    """
    first = F.min("message_timestamp").alias("at")
    posted = keyword_filter(fact.select("channel_name", "message_text", "message_timestamp")).groupBy("message_text", "channel_name").agg(first)
    source = posted.groupBy("message_text").agg(F.min(F.struct("at", "channel_name")).alias("first"))
    pairs = posted.join(source, "message_text").select(F.col("channel_name").alias("copier"), F.col("first.channel_name").alias("source"))
    return pairs.filter("copier <> source").groupBy("copier", "source").agg(F.count(F.lit(1)).alias("texts"))


def channel_influence(fact: DataFrame, work_dir: str) -> DataFrame:
    """Per channel with product ads: texts that others copy from it, texts it copies, and its influence.

    Influence flows from each channel to those it copies, by their share of its copies. A
    channel that copies nothing spreads its own evenly. Each step is written under
    ``work_dir``, until all further changes together stay below ``TOLERANCE``.
    """
    spark = fact.sparkSession

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    links = keep(copied_texts(fact), "links")
    copied = links.groupBy(F.col("copier").alias("channel_name")).agg(F.sum("texts").alias("copied"))
    channels = keep(keyword_filter(fact.select("channel_name", "message_text")).select("channel_name").distinct().join(copied, "channel_name", "left"), "channels")
    n = channels.count()
    if not n:
        return spark.createDataFrame([], "channel_name string, originated long, copied long, influence double")
    shares = keep(
        links.join(copied.withColumnRenamed("channel_name", "copier"), "copier").select(
            F.col("copier"), F.col("source").alias("channel_name"), (F.col("texts") / F.col("copied")).alias("share")
        ),
        "shares",
    )
    scores, step, change = channels.select("channel_name", "copied", F.lit(1 / n).alias("influence")), 0, 1.0
    while change * DAMPING / (1 - DAMPING) > TOLERANCE / n:
        idle = scores.filter("copied is null").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).first()[0]
        passed = scores.select(F.col("channel_name").alias("copier"), "influence").join(shares, "copier")
        received = passed.groupBy("channel_name").agg(F.sum(F.col("influence") * F.col("share")).alias("received"))
        new = F.lit((1 - DAMPING) / n + DAMPING * idle / n) + DAMPING * F.coalesce("received", F.lit(0.0))
        moved = scores.join(received, "channel_name", "left").select("channel_name", "copied", new.alias("influence"), F.col("influence").alias("last"))
        step += 1
        moved = keep(moved, f"step-{step}")
        change = moved.agg(F.sum(F.abs(F.col("influence") - F.col("last")))).first()[0]
        scores = moved.drop("last")
    # how many distinct texts others copy: a text counts once however many channels copy it
    originated = keep(originated_texts(fact), "originated")
    return scores.join(originated, "channel_name", "left").select(
        "channel_name", F.coalesce("originated", F.lit(0)).alias("originated"), F.coalesce("copied", F.lit(0)).alias("copied"), "influence"
    )


def originated_texts(fact: DataFrame) -> DataFrame:
    """``channel_name, originated``: texts first posted by a channel that another one posts too."""
    per_text = keyword_filter(fact.select("channel_name", "message_text", "message_timestamp")).groupBy("message_text").agg(
        F.min(F.struct("message_timestamp", "channel_name")).alias("first"), F.min("channel_name").alias("low"), F.max("channel_name").alias("high")
    )
    return per_text.filter("low <> high").groupBy(F.col("first.channel_name").alias("channel_name")).agg(F.count(F.lit(1)).alias("originated"))
