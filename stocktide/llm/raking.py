"""Iterative proportional fitting of a sparse table of token counts (Deming and Stephan, 1940).

The table has one row per non-empty cell, holding its ``tokens`` and two columns per axis: a
category id and that category's target token count, named by :func:`get_target_column_name`. Each
iteration scales the cells along every axis in reverse order. A cell's allocation is capped at its
available tokens.
"""

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.lookups import join_lookup
from stocktide.session import checkpoint_reliably

_log = logging.getLogger(__name__)

MAX_LOCAL_CELLS = 1_000_000

_MAX_ITERATIONS = 500

# Raking has converged once no marginal's error exceeds this fraction of the budget.
_TOLERANCE = 1e-6

# Scale factors diverge when targets conflict; values above this cap do not affect the result.
_MAX_SCALE_FACTOR = 1e12


def get_target_column_name(axis: str) -> str:
    """Return the name of the column holding an axis's target token counts."""
    return f"{axis}_goal"


def allocate_budget(categories: DataFrame, budget: float) -> DataFrame:
    """Add a ``goal`` to (tokens, weight) rows: the budget split by weight, capped at ``tokens``."""
    tokens, weight = F.col("tokens"), F.col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = tokens <= tokens_per_weight * weight
        agg_exprs = F.zeroifnull(F.sum(F.when(is_capped, tokens))), F.sum(
            F.when(~is_capped, weight)
        )
        capped_tokens, uncapped_weight = categories.agg(*agg_exprs).first()
        if (
            not uncapped_weight
            or capped_tokens + tokens_per_weight * uncapped_weight
            >= budget * (1 - _TOLERANCE**2)
        ):
            return categories.withColumn(
                "goal", F.least(tokens, tokens_per_weight * weight)
            )
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight


def rake(
    cells: DataFrame,
    axes: Sequence[str],
    budget: float,
    max_local_cells: int = MAX_LOCAL_CELLS,
) -> DataFrame:
    """Rake a materialised table and return each cell's axes and sampling fraction (``chance``).

    Tables with up to ``max_local_cells`` cells are fitted on the driver and larger ones with Spark
    jobs. Both give the same result.
    """
    table = (
        _LocalRakingTable(cells, axes)
        if cells.count() <= max_local_cells
        else _SparkRakingTable(cells)
    )
    for _ in range(_MAX_ITERATIONS):
        max_error = max(table.scale(axis) for axis in reversed(axes))
        if max_error <= _TOLERANCE * budget:
            break
    else:
        _log.warning(
            "the targets contradict each other by %.2g of the sample",
            max_error / budget,
        )
    return table.factors().select(*axes, F.least("factor", F.lit(1.0)).alias("chance"))


class _SparkRakingTable:
    """Distributed raking table of any size. Scaling an axis takes an aggregation and a join."""

    def __init__(self, cells: DataFrame) -> None:
        self._cells = cells.withColumn("factor", F.lit(1.0))

    def scale(self, axis: str) -> float:
        """Scale each category to its target and return the largest error before scaling."""
        target = F.max(get_target_column_name(axis))
        marginal = F.sum(F.col("tokens") * F.least("factor", F.lit(1.0)))
        ratio = F.coalesce(F.try_divide(target, marginal), F.lit(1.0)).alias("ratio")
        adjustments = checkpoint_reliably(
            self._cells.groupBy(axis).agg(ratio, F.abs(target - marginal).alias("gap"))
        )
        factor = F.least(F.col("factor") * F.col("ratio"), F.lit(_MAX_SCALE_FACTOR))
        scaled = join_lookup(self._cells, adjustments, [axis]).withColumn(
            "factor", factor
        )
        self._cells = checkpoint_reliably(scaled.drop("ratio", "gap"))
        return adjustments.agg(F.max("gap")).first()[0]

    def factors(self) -> DataFrame:
        return self._cells


class _LocalRakingTable:
    """Driver-side raking table for inputs known to be small. Avoids a Spark job per step."""

    def __init__(self, cells: DataFrame, axes: Sequence[str]) -> None:
        self._spark = cells.sparkSession
        self._cells = cells.toArrow().sort_by([(axis, "ascending") for axis in axes])
        self._values = {
            axis: np.unique(self._cells[axis], return_inverse=True)[1] for axis in axes
        }
        self._factors = np.ones(len(self._cells))

    def scale(self, axis: str) -> float:
        """See :meth:`_SparkRakingTable.scale`."""
        tokens = self._cells["tokens"].to_numpy()
        target = self._cells[get_target_column_name(axis)].to_numpy()
        category_ids = self._values[axis]
        marginal = np.bincount(category_ids, tokens * np.minimum(self._factors, 1))[
            category_ids
        ]
        ratio = np.divide(
            target, marginal, out=np.ones(len(target)), where=marginal > 0
        )
        self._factors = np.minimum(self._factors * ratio, _MAX_SCALE_FACTOR)
        return np.abs(target - marginal).max(initial=0)

    def factors(self) -> DataFrame:
        scaled = self._cells.append_column("factor", pa.array(self._factors))
        return self._spark.createDataFrame(scaled)
