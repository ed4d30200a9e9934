"""Data quality checks for the raw feed: rule violations, duplicate ids, lag, gaps and skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.channels import channel_mask, mask_to_channel_names
from stocktide.functions.events import arrival_lag
from stocktide.functions.labels import first_match, lookup
from stocktide.functions.time import DAY, HOUR, MICROS_PER_SECOND, floor_time
from stocktide.operators.lookups import join_lookup
from stocktide.plans.validation import reject_conditions, with_known_pair
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.schemas import PAYLOAD_COLUMNS, TIME
from stocktide.session import checkpoint_reliably

_FEED_KEYS = ["store_id", "channel"]


def count_reject_reasons(
    events: DataFrame, baseline: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the rows and distinct payloads assigned to each reject reason and to VALID.

    ``breaking_count`` covers every row that violates the rule, even if another takes precedence.
    """
    rules = reject_conditions(policy)
    payload_counts = (
        with_known_pair(events, baseline)
        .groupBy(*PAYLOAD_COLUMNS, "known_pair")
        .count()
    )
    labelled = payload_counts.withColumn("label", first_match(rules, "VALID"))

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    reason_stats = (
        F.struct(
            F.lit(reason).alias("reject_reason"),
            count_rows_where(F.col("label") == reason).alias("row_count"),
            F.count_if(F.col("label") == reason).alias("distinct_count"),
            count_rows_where(is_violated).alias("breaking_count"),
        )
        for reason, is_violated in (rules | {"VALID": F.lit(False)}).items()
    )
    return labelled.agg(F.array(*reason_stats).alias("lines")).select(F.inline("lines"))


def find_duplicate_ids(
    valid_events: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find duplicate event ids, labelled RESEND if all payloads match and CONFLICT otherwise."""
    versions = valid_events.groupBy(*PAYLOAD_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )
    id_stats = versions.groupBy("event_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.when(F.count("*") == 1, "RESEND").otherwise("CONFLICT").alias("kind"),
        mask_to_channel_names(channel_mask(policy), policy).alias("channels"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
    return id_stats.filter(F.col("copies") > 1)


def profile_arrival_lag(
    events: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the row count and cumulative share of each arrival lag band per source system."""
    lag = arrival_lag()
    bands = {
        "EARLY": lag < 0,
        "WINDOW": lag <= policy.window_seconds * MICROS_PER_SECOND,
        "HOUR": lag <= HOUR * MICROS_PER_SECOND,
        "DAY": lag <= DAY * MICROS_PER_SECOND,
        "LATER": lag > DAY * MICROS_PER_SECOND,
    }
    counts = (
        events.filter(F.isnotnull("event_time"))
        .groupBy("_source", first_match(bands).alias("lag_band"))
        .agg(F.count("*").alias("row_count"))
    )
    source_window = Window.partitionBy("_source")
    cumulative_window = source_window.orderBy(
        lookup("lag_band", {band: rank for rank, band in enumerate(bands)})
    )
    share = F.sum("row_count").over(cumulative_window) / F.sum("row_count").over(
        source_window
    )
    return counts.withColumn("cumulative_share", share)


def find_arrival_gaps(
    valid_events: DataFrame, threshold_seconds: int = 2 * HOUR
) -> DataFrame:
    """Find long arrival gaps per store and channel, and count the events that occurred in each.

    Timestamps are bucketed by ``threshold_seconds``. A gap that exceeds the threshold cannot fit
    inside one bucket, so only each bucket's first and last arrival are needed. This allows sorting
    buckets instead of individual rows.
    """

    def to_bucket(time_column: str) -> Column:
        return floor_time(time_column, threshold_seconds).alias("bucket")

    def detect_gap(start: str, end: str) -> Column:
        exceeds_threshold = (
            F.unix_micros(end) - F.unix_micros(start)
            > threshold_seconds * MICROS_PER_SECOND
        )
        return F.when(
            exceeds_threshold,
            F.struct(F.col(start).alias("start"), F.col(end).alias("end")),
        )

    valid_events = checkpoint_reliably(
        valid_events.select(*_FEED_KEYS, "event_time", "_ingested_at")
    )
    event_times = valid_events.select(
        *_FEED_KEYS, to_bucket("event_time"), "event_time"
    )
    arrival_times = valid_events.select(
        *_FEED_KEYS, to_bucket("_ingested_at"), "_ingested_at"
    )
    preceding_window = Window.partitionBy(*_FEED_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = (
        arrival_times.unionByName(event_times, allowMissingColumns=True)
        .groupBy(*_FEED_KEYS, "bucket")
        .agg(F.min("_ingested_at").alias("first"), F.max("_ingested_at").alias("last"))
        .withColumn("previous", F.max("last").over(preceding_window.orderBy("bucket")))
        .withColumn(
            "next", F.min("first").over(preceding_window.orderBy(F.desc("bucket")))
        )
        .withColumn("resumed", F.coalesce("first", "next"))
    )
    # A bucket overlaps at most two gaps: one in progress at its start and one that begins inside it.
    overlaps = F.array_compact(
        F.array(detect_gap("previous", "resumed"), detect_gap("last", "next"))
    )
    gaps = checkpoint_reliably(
        buckets.select(
            *_FEED_KEYS, "bucket", F.inline(overlaps).alias("gap_start", "gap_end")
        )
    )
    is_in_gap = (F.col("event_time") > F.col("gap_start")) & (
        F.col("event_time") < F.col("gap_end")
    )
    return (
        join_lookup(event_times, gaps, [*_FEED_KEYS, "bucket"])
        .unionByName(gaps, allowMissingColumns=True)
        .groupBy(*_FEED_KEYS, "gap_start", "gap_end")
        .agg(F.count_if(is_in_gap).alias("held_rows"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and top value frequency."""
    string_columns = (
        (F.unix_micros(field.name) if field.dataType == TIME else F.col(field.name))
        .cast("string")
        .alias(field.name)
        for field in df.schema
    )
    unpivoted = df.select(*string_columns).unpivot(
        [], df.columns, "column_name", "value"
    )
    # Add a placeholder row per column so that every column is reported even for an empty table.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    is_null = F.col("value").isNull()
    count = F.col("count")
    return (
        unpivoted.groupBy("column_name", "value")
        .count()
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(is_null, count).otherwise(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.when(is_null, 0).otherwise(count)).alias("top_count"),
        )
    )
