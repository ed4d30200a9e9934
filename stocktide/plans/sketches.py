"""Approximate feed statistics from sketches, for when exact results would need a full shuffle."""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.events import arrival_lag, has_store_and_product
from stocktide.functions.time import local_date
from stocktide.operators.bloom import with_membership
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.schemas import BINARY, DATE, LONG, PAIR_KEYS, TEXT, build_schema

DAILY_SKETCHES = build_schema(
    store_id=TEXT, arrival_date=DATE, row_count=LONG, events=BINARY, products=BINARY
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# The quantile rank error is at most 1 / accuracy of the group's row count.
_QUANTILE_ACCURACY = 2_000
_LAG_QUANTILES = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}


def build_daily_sketches(
    events: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count rows and build HLL sketches of event and product ids per store and arrival date."""

    def build_sketch(column_name: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name)),
            _REGISTER_BITS,
        )

    arrival_date = local_date("_ingested_at", policy.utc_offset_hours).alias(
        "arrival_date"
    )
    return events.groupBy("store_id", arrival_date).agg(
        F.count("*").alias("row_count"),
        build_sketch("event_id").alias("events"),
        build_sketch("product_id").alias("products"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct ids per store and day, and per store (null date)."""

    def estimate_distinct(column_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column_name)).alias(
            f"distinct_{column_name}"
        )

    grouping_sets = [["store_id", "arrival_date"], ["store_id"]]
    return sketches.groupingSets(grouping_sets, "store_id", "arrival_date").agg(
        F.sum("row_count").alias("row_count"),
        estimate_distinct("events"),
        estimate_distinct("products"),
    )


def estimate_lag_quantiles(valid_events: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 arrival lag per store and channel, in microseconds."""
    quantiles = F.percentile_approx(
        arrival_lag(), [*_LAG_QUANTILES.values()], _QUANTILE_ACCURACY
    )
    return valid_events.groupBy("store_id", "channel").agg(
        F.count("*").alias("row_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_LAG_QUANTILES)),
    )


def find_hot_pairs(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Find the pairs that account for more than ``share`` of the rows with a store and product.

    Each task keeps a heavy-hitters summary of ``2 / share`` counters (Misra and Gries, 1982). The
    merged summaries underestimate a pair's share by at most ``share / 2``. A second pass counts
    only the resulting candidates, so no step keeps a count for every pair.
    """
    max_counters = math.ceil(2 / share)

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(index=pd.Index([], "int64"), dtype="int64")
        for batch in batches:
            counts = counts.add(batch["pair"].value_counts(), fill_value=0)
            if len(counts) > max_counters:
                counts -= counts.nlargest(max_counters + 1).min()
                counts = counts[counts > 0]
        yield pd.DataFrame({"pair": counts.index, "least": counts.to_numpy("int64")})

    hashed_pairs = events.where(has_store_and_product()).select(
        *PAIR_KEYS, F.xxhash64(*PAIR_KEYS).alias("pair")
    )
    total_rows = hashed_pairs.count()
    summaries = hashed_pairs.select("pair").mapInPandas(
        summarize_partition, "pair long, least long"
    )
    lower_bounds = summaries.groupBy("pair").agg(F.sum("least").alias("least"))
    candidates = lower_bounds.where(F.col("least") > total_rows * share / 2)
    return (
        hashed_pairs.join(F.broadcast(candidates), "pair", "left_semi")
        .groupBy(*PAIR_KEYS)
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
        .where(F.col("estimated_rows") > total_rows * share)
    )


def flag_possible_resends(delivery: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Flag each id in a delivery as ``maybe_seen`` using a Bloom filter (no false negatives)."""
    events_with_id = delivery.where(F.isnotnull("event_id"))
    id_counts = events_with_id.groupBy("event_id").agg(F.count("*").alias("row_count"))
    return with_membership(id_counts, "event_id", seen_ids, "maybe_seen")
