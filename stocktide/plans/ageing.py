"""Inventory ageing using first-in, first-out (FIFO) lot tracking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.events import is_restock, is_sold
from stocktide.functions.time import HOUR, seconds_between
from stocktide.operators.figures import union_tables
from stocktide.operators.running import running
from stocktide.schemas import PAIR_KEYS

# Multiplying units by epoch seconds can overflow a 64-bit integer.
_EXACT_DECIMAL = "decimal(38,0)"


def lots(decisions: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute units sold, mean shelf time and remaining stock for each lot.

    A pair's opening stock is lot 0, and each restock adds a lot. Under FIFO, the nth unit received
    is the nth unit sold, so lots and sales are intervals on the same cumulative-unit axis. Units
    that offset a negative opening stock have negative positions and never match a sale. A running
    sum along the axis gives the units sold up to any position and the sum of their sale times,
    which avoids joining sales to lots.
    """
    accepted = decisions.filter(is_restock() | is_sold())
    moves = union_tables(
        accepted, baseline.select(*PAIR_KEYS, F.col("initial_stock").alias("quantity"))
    )
    is_outbound = F.col("selling")
    quantity = F.col("quantity").cast("long")
    # Within a window, restocks raise the stock and sales lower it, so stock_after gives their order.
    # Opening stock rows have a null window, so they sort before the pair's events.
    sort_key = (
        F.when(is_sold(), -F.col("stock_after"))
        .otherwise(F.col("stock_after"))
        .alias("place")
    )
    outbound_flag = is_sold().eqNullSafe(True).alias("selling")
    cumulative = running(
        moves.select(*PAIR_KEYS, "window_start", "quantity", outbound_flag, sort_key),
        PAIR_KEYS,
        ["window_start", "selling", "place"],
        lot_no=(F.sum, (~is_outbound & F.isnotnull("window_start")).cast("long")),
        received=(F.sum, F.when(~is_outbound, quantity)),
        sold=(F.sum, F.when(is_outbound, quantity)),
    )
    position = F.col("point")
    sign = F.col("sign")
    epoch_seconds = F.unix_seconds("window_start")
    start = F.when(is_outbound, F.col("sold")).otherwise(F.col("received")) - quantity
    bounds = F.stack(F.lit(2), start, F.lit(1), start + quantity, F.lit(-1)).alias(
        "point", "sign"
    )
    endpoints = cumulative.filter(quantity > 0).select(
        *PAIR_KEYS, "lot_no", "window_start", "sold", is_outbound, bounds
    )

    # Sale intervals are contiguous, so each is counted in full at its start and only the latest
    # can extend past the current position.
    scanned = running(
        endpoints.filter(~is_outbound | (sign > 0)),
        PAIR_KEYS,
        ["point"],
        census=moves,
        sold=(F.max, F.when(is_outbound, F.col("sold"))),
        last_second=(F.max, F.when(is_outbound, epoch_seconds)),
        seconds=(
            F.sum,
            F.when(
                is_outbound,
                epoch_seconds * (F.col("sold") - position).cast(_EXACT_DECIMAL),
            ),
        ),
    )
    excess_units = F.greatest(F.col("sold") - position, F.lit(0))
    prefix_sums = {
        "units": F.col("sold") - excess_units,
        "seconds": F.col("seconds")
        - F.col("last_second") * excess_units.cast(_EXACT_DECIMAL),
    }

    def sum_within_lot(metric: str) -> Column:
        return F.sum(-sign * F.zeroifnull(prefix_sums[metric]))

    units_sold = sum_within_lot("units").cast("long")
    units_left = F.sum(-sign * F.greatest(position, F.lit(0))) - units_sold
    shelf_seconds = (
        sum_within_lot("seconds") - units_sold.cast(_EXACT_DECIMAL) * epoch_seconds
    ).cast("double")
    by_lot = scanned.filter(~is_outbound).groupBy(*PAIR_KEYS, "lot_no", "window_start")
    lot_metrics = by_lot.agg(
        F.sum(-sign * position).alias("units_received"),
        units_sold.alias("units_sold"),
        units_left.alias("units_left"),
        (F.try_divide(shelf_seconds, units_sold) / HOUR).alias("mean_shelf_hours"),
    )
    age_hours = (
        seconds_between("window_start", decisions.agg(F.max("window_start")).scalar())
        / HOUR
    )
    with_age = lot_metrics.withColumn(
        "age_hours", F.when(F.col("units_left") > 0, age_hours)
    )
    return with_age.withColumnRenamed("window_start", "received_at")
