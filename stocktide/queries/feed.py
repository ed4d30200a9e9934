"""Exact and sketch-based data quality audits of the raw event feed."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators.bloom import FILTER_SCHEMA, build_filter
from stocktide.plans import feed_audit, sketches
from stocktide.plans.validation import filter_valid_rows
from stocktide.queries.common import validated
from stocktide.sources.inputs import Inputs
from stocktide.sources.warehouse import Warehouse


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by each validation rule and the total rows that violate it."""
    inputs = Inputs(spark, data_dir)
    return feed_audit.count_reject_reasons(inputs.history, inputs.baseline)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs and classify them as identical resends or payload conflicts."""
    return feed_audit.find_duplicate_ids(
        filter_valid_rows(validated(Inputs(spark, data_dir)))
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag per source system, showing how far back late data can change decisions."""
    return feed_audit.profile_arrival_lag(Inputs(spark, data_dir).history)


def silent_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrival gaps longer than two hours for each store and channel."""
    return feed_audit.find_arrival_gaps(
        filter_valid_rows(validated(Inputs(spark, data_dir)))
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, cardinality and skew for each column of the historical events."""
    return feed_audit.profile_columns(Inputs(spark, data_dir).history)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's daily and overall distinct events and products from stored sketches."""
    table = Warehouse.scratch(spark).table(
        "summaries/daily_sketches", sketches.DAILY_SKETCHES
    )
    table.append(sketches.build_daily_sketches(Inputs(spark, data_dir).history))
    return sketches.estimate_distinct_counts(table.read())


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail arrival lag for each store and channel."""
    return sketches.estimate_lag_quantiles(
        filter_valid_rows(validated(Inputs(spark, data_dir)))
    )


def approx_hot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: store-product pairs with more than 0.1% of historical rows."""
    return sketches.find_hot_pairs(Inputs(spark, data_dir).history)


def approx_resend_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag live event IDs as possible resends using only a stored Bloom filter of historical IDs."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse.scratch(spark).table("summaries/seen_event_ids", FILTER_SCHEMA)
    return sketches.flag_possible_resends(
        inputs.live, table.replace(build_filter(inputs.history, "event_id"))
    )
