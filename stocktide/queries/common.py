"""Shared setup steps for queries."""

from pyspark.sql import DataFrame

from stocktide.jobs.decide import decide_stock
from stocktide.jobs.refresh import refresh
from stocktide.plans import gold, stock_history
from stocktide.plans.decisions import decide
from stocktide.plans.validation import clean_events, validate
from stocktide.session import materialize_to_parquet
from stocktide.sources.inputs import Inputs
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.ingest import Delivery, store_clean


def validated(inputs: Inputs) -> DataFrame:
    """Validate the event history, adding a reject reason to each invalid row."""
    return validate(inputs.history, inputs.baseline)


def clean(inputs: Inputs) -> DataFrame:
    """Return the valid, deduplicated events from the history."""
    return clean_events(validated(inputs))


def decided(inputs: Inputs, *columns: str) -> DataFrame:
    """Return the decided history with pair keys, type, quantity, decision and extra ``columns``."""
    passthrough_columns = sorted({"event_type", "quantity", *columns})
    return decide(
        clean(inputs), inputs.baseline, passthrough_columns, census=inputs.history
    )


def outlook(inputs: Inputs) -> DataFrame:
    """Return each pair's stock, sales rate and alert level at the end of the history."""
    events = materialize_to_parquet(decided(inputs, "event_time"))
    return gold.compute_stock_outlook(gold.inventory(events, inputs.baseline), events)


def load_daily_history(inputs: Inputs) -> DataFrame:
    """Return each pair's daily stock balances and movements over the full history."""
    return stock_history.build_daily_history(
        decided(inputs, "event_time"), inputs.baseline
    )


def create_baseline_warehouse(inputs: Inputs) -> Warehouse:
    """Create a scratch warehouse containing only the baseline."""
    warehouse = Warehouse.scratch(inputs.spark)
    warehouse.baseline.replace(inputs.baseline)
    return warehouse


def create_decided_warehouse(inputs: Inputs) -> Warehouse:
    """Create a scratch warehouse whose clean table contains the decided history."""
    warehouse = create_baseline_warehouse(inputs)
    store_clean(Delivery(warehouse, 1, inputs.history))
    decide_stock(warehouse)
    return warehouse


def create_warehouse_from_deliveries(
    inputs: Inputs, *deliveries: DataFrame, stop_after: str = "gold"
) -> Warehouse:
    """Create a scratch warehouse and run the refresh job once per delivery."""
    warehouse = create_baseline_warehouse(inputs)
    for events in deliveries:
        warehouse.log.append(events)
        refresh(warehouse, stop_after=stop_after)
    return warehouse
