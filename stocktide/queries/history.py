"""Historical stock and demand analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.jobs.periods import close_period
from stocktide.plans import ageing, demand, market, stock_history
from stocktide.queries.common import clean, decided, create_decided_warehouse
from stocktide.schemas import ORDER_COLUMNS
from stocktide.session import checkpoint_reliably, materialize_to_parquet
from stocktide.sources.inputs import Inputs


def daily_stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's daily opening stock, movements and closing stock for the last 28 days."""
    inputs = Inputs(spark, data_dir)
    return stock_history.build_daily_snapshot(
        decided(inputs, "event_time"), inputs.baseline
    )


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each alert level was followed by a rejected sale within three days."""
    snapshot_df = daily_stock_snapshot(spark, data_dir)
    return stock_history.backtest_alerts(snapshot_df, Inputs(spark, data_dir).baseline)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stockout periods per store-product pair and the demand rejected during each."""
    inputs = Inputs(spark, data_dir)
    return stock_history.find_stockout_episodes(
        decided(inputs, "window_start"), inputs.baseline
    )


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock with no sales in the last week, which the alerts do not cover."""
    inputs = Inputs(spark, data_dir)
    return stock_history.find_dead_stock(
        checkpoint_reliably(decided(inputs, "event_time")), inputs.baseline
    )


def period_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all but the last week of events and return each pair's new opening stock."""
    return close_period(create_decided_warehouse(Inputs(spark, data_dir))).summary()


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lot's FIFO sell-through time and the age of its remaining stock."""
    inputs = Inputs(spark, data_dir)
    return ageing.lots(
        materialize_to_parquet(decided(inputs, "window_start")), inputs.baseline
    )


def fill_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rates by store and channel, with subtotals and a grand total."""
    return demand.compute_fill_rates(decided(Inputs(spark, data_dir), "channel"))


def top_rejected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products with the most rejected sales in each store."""
    inputs = Inputs(spark, data_dir)
    return demand.get_top_rejected_products(decided(inputs), inputs.baseline)


def restock_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each rejected sale to the next restock."""
    return demand.compute_restock_waits(
        decided(Inputs(spark, data_dir), *ORDER_COLUMNS)
    )


def lost_sales_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each pair's rejected units at the market price as of the sale date."""
    inputs = Inputs(spark, data_dir)
    return demand.compute_lost_sales_value(
        decided(inputs, "event_time"), market.records(inputs.market_lines)
    )


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a pair's sale event count far exceeded its average for the previous week."""
    return demand.detect_demand_spikes(clean(Inputs(spark, data_dir)))
