"""Compute daily anomaly scores for each feed, defined as one source system in one store.

Four counts are compared with their expected values. Expected volume is the feed's median share of
the chain-wide volume that day, so a quiet Sunday is not flagged but a till that stops sending is.
Invalid rows, late rows and outsized sales are expected at the source system's rate across all
stores. Scores are in standard deviations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.events import arrival_lag, is_sale
from stocktide.functions.labels import first_match
from stocktide.functions.time import HOUR, MICROS_PER_SECOND, local_date
from stocktide.operators.lookups import join_lookup
from stocktide.operators.merge import columns_match
from stocktide.plans.validation import validate
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.session import checkpoint_reliably

# Days scoring at or above this threshold are flagged with the highest-scoring signal.
ANOMALY_THRESHOLD = 4.0

_FEED_KEYS = ["store_id", "_source"]
_FAULT_COLUMNS = ["invalid", "late", "outsized"]

# A sale is outsized if its quantity is at least this multiple of the 99th percentile.
_OUTSIZED_FACTOR = 3

# Shape parameter of the negative binomial count model: even large counts vary by about 20%.
_SHAPE = 25


def score_feeds(
    events: DataFrame, baseline: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return scores per feed and day from the feed's first day on, including days with no data.

    Rows whose store is not in the baseline are scored together under a null ``store_id``.
    """
    counts = checkpoint_reliably(_daily_counts(events, baseline, policy))
    row_count = F.col("row_count")
    rates = counts.groupBy("_source").agg(
        *(
            (F.sum(f"{fault}_rows") / F.sum(row_count)).alias(f"{fault}_rate")
            for fault in _FAULT_COLUMNS
        )
    )
    median_share = F.median(row_count / F.col("chain_rows")).over(
        Window.partitionBy(*_FEED_KEYS)
    )
    daily_df = _fill_missing_days(counts).withColumn(
        "expected_rows", median_share * F.col("chain_rows")
    )

    expected = {fault: row_count * F.col(f"{fault}_rate") for fault in _FAULT_COLUMNS}
    expected["invalid"] = F.when(F.isnull("store_id"), row_count).otherwise(
        expected["invalid"]
    )
    scores = {"volume": _deviance_residual(row_count, F.col("expected_rows"))} | {
        fault: F.greatest(
            _deviance_residual(F.col(f"{fault}_rows"), expected[fault]), F.lit(0.0)
        )
        for fault in _FAULT_COLUMNS
    }
    abs_scores = {signal.upper(): F.abs(f"{signal}_score") for signal in scores}
    max_score = F.col("anomaly_score")
    top_signal = first_match(
        {signal: score == max_score for signal, score in abs_scores.items()}
    )
    return (
        daily_df.drop("chain_rows")
        .alias("target")
        .join(checkpoint_reliably(rates).alias("source"), columns_match(["_source"]))
        .select(
            "target.*",
            *(score.alias(f"{signal}_score") for signal, score in scores.items()),
        )
        .withColumn("anomaly_score", F.greatest(*abs_scores.values()))
        .withColumn("anomaly", F.when(max_score >= ANOMALY_THRESHOLD, top_signal))
    )


def _daily_counts(events: DataFrame, baseline: DataFrame, policy: Policy) -> DataFrame:
    stores = checkpoint_reliably(
        baseline.selectExpr("store_id", "store_id AS known_store").distinct()
    )
    p99_quantity = (
        events.filter(is_sale()).agg(F.percentile_approx("quantity", 0.99)).scalar()
    )
    is_outsized = is_sale() & (F.col("quantity") / _OUTSIZED_FACTOR >= p99_quantity)
    return (
        join_lookup(
            validate(events, baseline, policy),
            stores,
            ["store_id"],
            "left",
            census=events,
        )
        .withColumn("outsized", is_outsized)
        .groupBy(
            F.col("known_store").alias("store_id"),
            "_source",
            local_date("_ingested_at", policy.utc_offset_hours).alias("arrival_date"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count("reject_reason").alias("invalid_rows"),
            F.count_if(arrival_lag() > HOUR * MICROS_PER_SECOND).alias("late_rows"),
            F.count_if("outsized").alias("outsized_rows"),
        )
    )


def _fill_missing_days(counts: DataFrame) -> DataFrame:
    """Zero-fill each feed's missing days on which the chain sent data, and add ``chain_rows``."""
    chain_totals = counts.groupBy("arrival_date").agg(
        F.sum("row_count").alias("chain_rows")
    )
    date_spine = (
        counts.groupBy(*_FEED_KEYS)
        .agg(F.min("arrival_date").alias("first_date"))
        .withColumn(
            "days",
            chain_totals.agg(F.collect_list(F.struct(*chain_totals.columns))).scalar(),
        )
        .select(*_FEED_KEYS, "first_date", F.inline("days"))
        .filter("arrival_date >= first_date")
        .drop("first_date")
    )
    combined = counts.unionByName(date_spine, allowMissingColumns=True)
    count_columns = combined.drop(*_FEED_KEYS, "arrival_date").columns
    return combined.groupBy(*_FEED_KEYS, "arrival_date").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )


def _deviance_residual(observed: Column, expected: Column) -> Column:
    """Return the signed square root of the deviance, which is near normal even for small counts.

    Both counts are smoothed by adding 0.5, so a count of 0 is neither impossible nor certain.
    """
    y, mu = observed + 0.5, expected + 0.5
    deviance = y * F.ln(y / mu) - (y + _SHAPE) * F.ln((y + _SHAPE) / (mu + _SHAPE))
    return F.signum(y - mu) * F.sqrt(F.abs(2 * deviance))
