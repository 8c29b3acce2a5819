"""Data-quality checks and load-time key rules for the raw message table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns the raw table declares not null.
NOT_NULL_COLUMNS = ("message_id", "channel_name", "message_date")


def check_unique(df: DataFrame, column: str = "message_id") -> DataFrame:
    """Non-null values of ``column`` that occur in two or more rows, with their count."""
    counts = (
        df.select(column)
        .filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return counts.filter(F.col("occurrences") > 1)


def check_not_null(df: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """One row per column: ``column_name, failures`` (rows where it is null).

    One pass: a single aggregate of ``count_if`` per column, then unpivoted.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "failures").select(
        "column_name", F.col("failures").cast("bigint")
    )


def source_checks(df: DataFrame, key: str = "message_id", not_null: Sequence[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """The declared tests: ``key`` unique, and each ``not_null`` column without nulls."""
    unique = check_unique(df, key).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique").alias("test_name"), F.lit(key).alias("column_name"), "failures"
    )
    nn = check_not_null(df, not_null).select(
        F.lit("not_null").alias("test_name"), "column_name", "failures"
    )
    return unique.unionByName(nn).withColumn("passed", F.col("failures") == 0)


def run_counts(raw: DataFrame) -> DataFrame:
    """Rows per channel (null channel as its own group) plus a total row.

    The total is summed from the small per-channel result, a global
    aggregate, so it is present (as 0) even for an empty table; both
    branches share one scan of the table.
    """
    per = raw.groupBy("channel_name").agg(F.count(F.lit(1)).alias("messages"))
    total = per.agg(F.coalesce(F.sum("messages"), F.lit(0)).cast("bigint").alias("messages"))
    return per.select("channel_name", F.lit(False).alias("is_total"), "messages").unionByName(
        total.select(
            F.lit(None).cast("string").alias("channel_name"), F.lit(True).alias("is_total"), "messages"
        )
    )


def load_conflicts(batch: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Batch records that break the key rules, with the first rule broken.

    Rules in order: ``null_id``, ``null_channel``, ``already_loaded`` (the id is
    in ``existing_ids``), ``repeated_in_batch`` (the id occurs in two or more
    batch records; all of them are listed). Existing ids are reduced to
    distinct values before the join, and repeats are found with a grouped
    count joined back on the id. Records without id match nothing; a hash
    stands in for their id, so that they do not meet in one task.
    """
    known = [F.col("message_id").alias("_id"), F.lit(True).alias("_has_id")]
    loaded = (
        existing_ids.filter(F.col("message_id").isNotNull())
        .select(*known)
        .distinct()
        .withColumn("_loaded", F.lit(True))
    )
    repeats = (
        batch.filter(F.col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(*known, "_n")
    )
    keyed = batch.withColumns(
        {
            "_id": F.coalesce("message_id", F.xxhash64(*batch.columns)),
            "_has_id": F.col("message_id").isNotNull(),
        }
    )
    flagged = keyed.join(loaded, ["_id", "_has_id"], "left").join(repeats, ["_id", "_has_id"], "left")
    reason = (
        F.when(F.col("message_id").isNull(), F.lit("null_id"))
        .when(F.col("channel_name").isNull(), F.lit("null_channel"))
        .when(F.col("_loaded").isNotNull(), F.lit("already_loaded"))
        .when(F.col("_n").isNotNull(), F.lit("repeated_in_batch"))
    )
    cols = [c for c in ("path", "message_id", "channel_name") if c in batch.columns]
    return flagged.select(*cols, reason.alias("reason")).filter(F.col("reason").isNotNull())


def accept_new_records(
    batch: DataFrame,
    existing: DataFrame,
    order: Sequence,
    key: Sequence[str] = ("message_id",),
) -> DataFrame:
    """Batch records that may be appended: key and channel set, key not yet
    loaded, and one record per key, the first by ``order`` (sort columns).

    ``key`` defaults to the message id alone, the raw table's declared key;
    ids are unique only within a channel, so feeds that reuse ids pass
    ``("channel_name", "message_id")``. The pick per key is a grouped ``min``
    over a struct of the sort keys and the record, so a hot key is reduced by
    partial aggregation.
    """
    key = list(key)
    loaded = existing.select(*key).dropna().distinct()
    present = F.col("channel_name").isNotNull()
    for k in key:
        present = present & F.col(k).isNotNull()
    candidates = batch.filter(present).join(loaded, key, "left_anti")
    sort_keys = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in candidates.columns if c not in key]
    ordered = candidates.select(
        *key, F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(sort_keys)], *rest).alias("s")
    )
    best = ordered.groupBy(*key).agg(F.min("s").alias("s"))
    return best.select(*key, *[F.col(f"s.{c}").alias(c) for c in rest])


def message_id_collisions(stg: DataFrame) -> DataFrame:
    """Ids used by two or more channels, with those channels and the row count.

    Rows are pre-counted per (id, channel), so the channel list per id holds
    distinct names only.
    """
    per_pair = stg.groupBy("message_id", "channel_name").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_pair.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("channel_count"),
        F.array_sort(F.collect_list("channel_name")).alias("channels"),
        F.sum("n").alias("rows"),
    )
    return per_id.filter(F.col("channel_count") >= 2)


def warehouse_invariants(staged: DataFrame, channels: DataFrame, dates: DataFrame, fact: DataFrame) -> DataFrame:
    """Five count checks that the tables of a warehouse add up, each with both sides.

    Each table is reduced to one row of counts; the rows are merged into one,
    from which the checks are read.
    """
    unequal = (F.col("object_count").isNull() != F.col("detected_objects").isNull()) | (
        F.col("object_count") != F.size("detected_objects")
    )
    rows = F.count(F.lit(1))
    daily = fact.groupBy("date_key").agg(rows.alias("messages"))
    counts = [
        fact.agg(rows.alias("facts"), F.count_if(F.coalesce(unequal, F.lit(False))).alias("unequal")),
        staged.agg(rows.alias("staged")),
        channels.agg(F.coalesce(F.sum("total_messages"), F.lit(0)).alias("in_channels")),
        dates.agg(rows.alias("dates")),
        daily.agg(F.coalesce(F.sum("messages"), F.lit(0)).alias("in_days"), rows.alias("days")),
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    merged = merged.agg(*[F.max(c).cast("bigint").alias(c) for c in merged.columns])
    sides = {
        "fact_vs_staged": (F.col("facts"), F.col("staged")),
        "fact_vs_channel_totals": (F.col("facts"), F.col("in_channels")),
        "fact_vs_daily_trend": (F.col("facts"), F.col("in_days")),
        "daily_trend_vs_dates": (F.col("days"), F.col("dates")),
        "count_vs_labels": (F.col("unequal"), F.lit(0).cast("bigint")),
    }
    checks = [
        F.struct(F.lit(name).alias("check_name"), left.alias("left_value"), right.alias("right_value"))
        for name, (left, right) in sides.items()
    ]
    return merged.select(F.inline(F.array(*checks))).withColumn("passed", F.col("left_value") == F.col("right_value"))


#: Offset of the load clock: ``loaded_at`` is a UTC+3 wall-clock time.
LOAD_CLOCK_OFFSET_HOURS = 3

#: Lag, in hours, beyond which a row counts as loaded late (30 days).
LATE_AFTER_HOURS = 720


def load_lag_by_channel(
    raw: DataFrame,
    clock_offset_hours: int = LOAD_CLOCK_OFFSET_HOURS,
    late_after_hours: int = LATE_AFTER_HOURS,
) -> DataFrame:
    """How long messages took to reach the raw table, per channel.

    ``loaded_at`` is a wall-clock time ``clock_offset_hours`` ahead of UTC, so
    its instant is that wall clock read as UTC minus the offset (the session
    time zone is UTC). Lag is that instant minus ``message_date``, in
    fractional hours (negative when the clocks disagree); backfilled months-old
    messages show as large lags and count in ``late_rows``.
    """
    micros_per_hour = 3_600_000_000
    loaded = F.unix_micros(F.col("loaded_at").cast("timestamp")) - clock_offset_hours * micros_per_hour
    lag = (loaded - F.unix_micros("message_date")) / F.lit(float(micros_per_hour))
    rows = raw.filter(F.col("channel_name").isNotNull() & F.col("message_date").isNotNull()).select(
        "channel_name", lag.alias("lag_hours")
    )
    return rows.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("lag_hours").alias("avg_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.count_if(F.col("lag_hours") > late_after_hours).alias("late_rows"),
    )
