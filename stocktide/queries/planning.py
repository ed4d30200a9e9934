"""What-if analyses of policies and opening stock, plus reorder and transfer suggestions."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators.merge import absent_rows
from stocktide.plans import contention, gold, replenishment, what_if
from stocktide.plans.decisions import decide
from stocktide.plans.master_data import get_latest_valid_rows
from stocktide.plans.validation import clean_events, validate
from stocktide.queries.common import clean, decided, outlook
from stocktide.schemas import ORDER_COLUMNS
from stocktide.session import checkpoint_reliably
from stocktide.sources.inputs import Inputs


def displaced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected sales that were displaced by a later sale from a higher-priority channel."""
    events = decided(Inputs(spark, data_dir), "channel", *ORDER_COLUMNS)
    return contention.find_displaced_sales(checkpoint_reliably(events))


def priority_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales per store and channel under priority and FIFO allocation."""
    inputs = Inputs(spark, data_dir)
    return what_if.compare_priority_to_fifo(clean(inputs), inputs.baseline)


def window_length_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's sales, rejections and collisions for 1, 10 and 60 second windows."""
    inputs = Inputs(spark, data_dir)
    return what_if.compare_window_lengths(clean(inputs), inputs.baseline)


def opening_stock_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate how the new extract's opening stock corrections affect sales and current stock."""
    inputs = Inputs(spark, data_dir)
    corrected_baseline = get_latest_valid_rows(inputs.baseline_feed)
    return what_if.simulate_opening_corrections(
        clean(inputs), inputs.baseline, corrected_baseline
    )


def required_opening_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening stock each pair would have needed to avoid any rejected sales."""
    inputs = Inputs(spark, data_dir)
    return what_if.compute_required_openings(clean(inputs), inputs.baseline)


def alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose alert level changes after the live delivery."""
    inputs = Inputs(spark, data_dir)

    def compute_alerts(events: DataFrame) -> DataFrame:
        columns = ["event_type", "quantity", "event_time"]
        decisions = checkpoint_reliably(decide(events, inputs.baseline, columns))
        return gold.compute_stock_outlook(
            gold.inventory(decisions, inputs.baseline), decisions
        )

    history = checkpoint_reliably(clean(inputs))
    live = clean_events(validate(inputs.live, inputs.baseline))
    new_events = absent_rows(history, live, ["event_id"], null_keys=False)
    combined = history.unionByName(checkpoint_reliably(new_events))
    return replenishment.find_alert_level_changes(
        compute_alerts(history), compute_alerts(combined)
    )


def reorder_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reorder quantity that restores each alerted pair to the OK level."""
    return replenishment.suggest_reorders(outlook(Inputs(spark, data_dir)))


def store_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest transfers of surplus stock to stores with an open alert for the product."""
    return replenishment.suggest_transfers(outlook(Inputs(spark, data_dir)))
