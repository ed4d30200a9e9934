"""Validate raw events, then deduplicate valid rows by event id and rejected rows by payload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.channels import channel_priority
from stocktide.functions.events import has_store_and_product
from stocktide.functions.labels import first_match
from stocktide.functions.time import floor_time
from stocktide.operators.bloom import build_duplicate_key_filter
from stocktide.operators.figures import union_tables
from stocktide.operators.joins import fits_broadcast
from stocktide.operators.lookups import join_lookup
from stocktide.operators.merge import absent_rows, best_per_key
from stocktide.operators.slicing import exceeds_slice
from stocktide.policy import DEFAULT_POLICY, PENDING, RESTOCK, SALE, Policy
from stocktide.schemas import PAYLOAD_COLUMNS, EVENTS, PAIR_KEYS
from stocktide.session import materialize_to_parquet

UNKNOWN_PAIR = "UNKNOWN_PRODUCT_STORE"

# Prefer the top-priority channel, then the earliest arrival. The rest are deterministic tie-breakers.
_DEDUP_ORDER = [
    "channel_priority",
    "_ingested_at",
    "event_time",
    "store_id",
    "product_id",
    "event_type",
    "quantity",
    "_source",
    "channel",
]


def reject_conditions(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Map reject reasons, in order of precedence, to predicates on :func:`with_known_pair` rows."""
    checks = {
        "NULL_EVENT_ID": F.isnotnull("event_id"),
        "INVALID_CHANNEL": F.col("channel").isin(policy.channels),
        "INVALID_EVENT_TYPE": F.expr(f"event_type IN ('{SALE}', '{RESTOCK}')"),
        "INVALID_QUANTITY": F.expr("quantity > 0"),
        "NULL_EVENT_TIME": F.isnotnull("event_time"),
        UNKNOWN_PAIR: F.isnotnull("known_pair"),
    }
    # A check that evaluates to null counts as failed.
    return {
        reason: ~F.equal_null(check, F.lit(True)) for reason, check in checks.items()
    }


def with_known_pair(rows: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``known_pair``: true if the row's store-product pair is in the baseline, otherwise null.

    The baseline must be unique per pair. If it is too large to broadcast, the unknown pairs are
    broadcast instead. The rows are shuffled only if neither fits, and that result is materialized
    so that downstream consumers do not repeat the shuffle.
    """
    known_pairs = baseline.selectExpr(*PAIR_KEYS, "true AS known_pair")
    if fits_broadcast(known_pairs):
        return rows.join(F.broadcast(known_pairs), PAIR_KEYS, "left")
    input_pairs = rows.filter(has_store_and_product()).select(PAIR_KEYS)
    all_pairs = (
        union_tables(input_pairs, known_pairs)
        .groupBy(*PAIR_KEYS)
        .agg(F.max("known_pair").alias("known_pair"))
    )
    unknown_pairs = materialize_to_parquet(
        all_pairs.filter(F.isnull("known_pair")).selectExpr(
            *PAIR_KEYS, "true AS _unknown"
        )
    )
    if not fits_broadcast(unknown_pairs):
        return materialize_to_parquet(join_lookup(rows, known_pairs, PAIR_KEYS, "left"))
    is_known = F.when(has_store_and_product() & F.isnull("_unknown"), True)
    flagged_rows = rows.join(F.broadcast(unknown_pairs), PAIR_KEYS, "left")
    return flagged_rows.withColumn("known_pair", is_known).drop("_unknown")


def validate(
    events: DataFrame, baseline: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``channel_priority`` and ``reject_reason`` (null for valid rows) to each event."""
    return with_known_pair(events, baseline).select(
        *EVENTS.names,
        channel_priority(policy).alias("channel_priority"),
        first_match(reject_conditions(policy)).alias("reject_reason"),
    )


def filter_valid_rows(validated_events: DataFrame) -> DataFrame:
    """Return the rows that passed validation, including duplicates."""
    return validated_events.filter(F.col("reject_reason").isNull()).drop(
        "reject_reason"
    )


def clean_events(
    validated_events: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    *,
    census: DataFrame | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate valid events by id, assign each to its time window and mark it PENDING.

    Ids already in ``stored`` are excluded. ``census`` is the source table of ``validated_events``.
    If it is large, its duplicate and already stored ids are found first, and only those rows are
    shuffled. The remaining rows stay in arrival order, which also compresses better.
    """
    valid_events = filter_valid_rows(validated_events)

    def deduplicate(df: DataFrame, existing: DataFrame | None) -> DataFrame:
        df = best_per_key(df, ["event_id"], _DEDUP_ORDER)
        return (
            df
            if existing is None
            else absent_rows(existing, df, ["event_id"], null_keys=False)
        )

    if census is not None and exceeds_slice(census):
        duplicate_filter = build_duplicate_key_filter(census, ["event_id"], stored)
        existing = None if stored is None else duplicate_filter.passed(stored)
        events = duplicate_filter.stopped(valid_events).unionByName(
            deduplicate(duplicate_filter.passed(valid_events), existing)
        )
    else:
        events = deduplicate(valid_events, stored)
    return events.withColumns(
        {
            "window_start": floor_time("event_time", policy.window_seconds),
            "resolution_status": F.lit(PENDING),
        }
    )


def deduplicate_rejected_rows(validated_events: DataFrame) -> DataFrame:
    """Keep the earliest arrival of each distinct rejected payload and add a 64-bit ``row_hash``.

    Payloads are compared column by column because hash collisions are expected at scale.
    """
    rejected = validated_events.filter(F.col("reject_reason").isNotNull()).drop(
        "channel_priority"
    )
    return best_per_key(rejected, PAYLOAD_COLUMNS, ["_ingested_at", "_source"]).select(
        "*", row_hash()
    )


def row_hash() -> Column:
    """Return a 64-bit hash of the event payload."""
    # xxhash64 skips nulls, so null flags distinguish rows such as (x, null) and (null, x).
    return F.xxhash64(
        *PAYLOAD_COLUMNS, *(F.col(name).isNull() for name in PAYLOAD_COLUMNS)
    ).alias("row_hash")
