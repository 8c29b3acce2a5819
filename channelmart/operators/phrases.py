"""Phrases whose share of messages rises from month to month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import any_case

#: Words of the longest phrase, and phrases reported per month.
LONGEST, TOP = 3, 20
WORD = r"[\p{L}\p{Nd}]+"


def _runs_of_words(size: int) -> Column:
    """All runs of ``size`` successive elements of the column words, joined by spaces."""
    starts = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: i + (size - 1) <= F.size("words"))
    return F.transform(starts, lambda i: F.array_join(F.slice("words", i, F.lit(size)), " "))


def rising_phrases_monthly(fact: DataFrame, work_dir: str, top: int = TOP) -> DataFrame:
    """Per month the ``top`` phrases whose share of messages grew most since the month before.

    Equal texts of a month are counted once and weighted. Shares are compared exactly: as
    both months' totals are the same for all phrases of a month, the products of counts and
    totals decide. A phrase is left out if a longer one has the same counts in both months.
    Counts are written under ``work_dir``, as three steps use them.
    """
    spark = fact.sparkSession
    month = F.trunc("date_key", "month").alias("month")
    texts = fact.select(month, any_case(F.col("message_text")).alias("text")).groupBy("month", "text").agg(F.count(F.lit(1)).alias("n"))
    words = texts.select("month", "n", F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1)).alias("words"))
    runs = [_runs_of_words(size) for size in range(1, LONGEST + 1)]
    phrases = words.filter(F.size("words") > 0).select("month", "n", F.explode(F.array_distinct(F.concat(*runs))).alias("phrase"))
    phrases.groupBy("month", "phrase").agg(F.sum("n").alias("messages")).write.parquet(f"{work_dir}/phrases")
    counts = spark.read.parquet(f"{work_dir}/phrases")

    totals = fact.groupBy(month).agg(F.count(F.lit(1)).alias("total"))
    before = totals.select(F.add_months("month", 1).alias("month"), F.col("total").alias("total_before"))
    months = totals.join(before, "month")  # a row for each month that follows one with messages
    earlier = counts.select(F.add_months("month", 1).alias("month"), "phrase", F.col("messages").alias("messages_before"))
    both = counts.join(F.broadcast(months), "month").join(earlier, ["month", "phrase"], "left").fillna(0, ["messages_before"])

    def exact(column: str) -> Column:
        return F.col(column).cast("decimal(19,0)")

    rise = exact("messages") * exact("total_before") - exact("messages_before") * exact("total")
    both = both.withColumn("rise", rise).select("month", "phrase", "messages", "messages_before", "rise")
    # a longer phrase with the same counts rises as much, so only rising ones matter here
    rising = both.filter(F.col("rise") > 0)
    parts = F.split("phrase", " ")
    longer = rising.filter(F.size(parts) > 1)
    inner = [F.array_join(F.slice(parts, F.lit(start), F.size(parts) - 1), " ") for start in (1, 2)]
    covered = reduce(DataFrame.union, [longer.select("month", part.alias("phrase"), "messages", "messages_before") for part in inner])
    left = rising.join(covered.distinct(), ["month", "phrase", "messages", "messages_before"], "left_anti")
    ranked = left.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(F.desc("rise"), "phrase")))
    return ranked.filter(F.col("rank") <= top).select(
        F.year("month").alias("year"), F.month("month").alias("month"), "rank", "phrase", "messages", "messages_before"
    )
