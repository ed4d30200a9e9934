"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Spark sums the tokens in each cell (combination of values), at any cardinality. That table is raked
to each column's targets in turn until all are met (:mod:`stocktide.llm.raking`). A cell's scale
factor, capped at 1, is the sampling probability of its documents.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.frames import deterministic_uniform
from stocktide.llm.raking import (
    MAX_LOCAL_CELLS,
    get_target_column_name,
    rake,
    allocate_budget,
)
from stocktide.operators.lookups import join_lookup
from stocktide.session import checkpoint_reliably


class TargetWeights(NamedTuple):
    """Relative weights for a column's values. Null and all unlisted values share ``others``."""

    weights: Mapping[str, float]
    others: float = 0.0

    def value(self, column: Column) -> Column:
        """Return the raking category: the value if it has an explicit weight, otherwise null."""
        return F.when(self._weight(column).isNotNull(), column)

    def weighted(self, totals_df: DataFrame) -> DataFrame:
        """Add a ``weight`` column to (value, tokens) rows."""
        weight = F.coalesce(self._weight(F.col("value")), F.lit(self.others))
        return totals_df.withColumn("weight", weight)

    def _weight(self, column: Column) -> Column:
        names = F.array(*map(F.lit, self.weights)).cast("array<string>")
        weights = F.array(*map(F.lit, self.weights.values())).cast("array<double>")
        return F.try_element_at(F.map_from_arrays(names, weights), column)


class TemperatureWeights(NamedTuple):
    """Weights each value by its token count raised to ``exponent``.

    An exponent of 1 preserves the shares and 0 makes them uniform. Null keeps its original share.
    """

    exponent: float

    def value(self, column: Column) -> Column:
        """Return the raking category, which is the value itself."""
        return column

    def weighted(self, totals_df: DataFrame) -> DataFrame:
        """Add a ``weight`` column to (value, tokens) rows."""
        is_not_null = F.col("value").isNotNull()
        scaled_tokens = F.pow("tokens", self.exponent)
        weight_per_token = (
            totals_df.filter(is_not_null)
            .agg(F.sum(scaled_tokens) / F.sum("tokens"))
            .first()[0]
            or 1.0
        )
        weight = F.when(is_not_null, scaled_tokens).otherwise(
            weight_per_token * F.col("tokens")
        )
        return totals_df.withColumn("weight", weight)


def sample_mixture(
    profiles_df: DataFrame,
    targets: Mapping[str, TargetWeights | TemperatureWeights],
    token_share: float,
    seed: int = 0,
    local_cells: int = MAX_LOCAL_CELLS,
) -> DataFrame:
    """Set ``probability`` and ``sampled`` on rows with doc_id, n_tokens and the target columns.

    Sampling is without replacement, so a value with too few tokens is included in full and the
    shortfall is redistributed to the others. If the targets can't all be met, the first column
    takes priority and a warning is logged. Rows without tokens are never sampled. The random draw
    depends only on the id and the seed, so duplicate rows share a draw, as do rows with null ids.
    Empty input produces empty output.

    Args:
        profiles_df: a table or checkpoint, such as :func:`stocktide.llm.topics.profile_documents`.
        targets: the target weights for one or more columns, keyed by column name.
        token_share: the expected fraction of all tokens to sample, from 0 to 1.
        local_cells: the maximum number of cells to rake in memory rather than with Spark jobs.
    """
    if not 0 <= token_share <= 1:
        raise ValueError("the share of tokens must be from 0 to 1")
    axes = [f"axis{i}" for i in range(len(targets))]
    values = F.array(
        *(
            target.value(F.col(column).cast("string"))
            for column, target in targets.items()
        )
    )
    docs_df = profiles_df.drop("probability", "sampled")
    docs_df = docs_df.select(values.alias("values"), F.struct("*").alias("row"))
    # Hash the values to get fixed-width, null-safe join keys.
    docs_df = docs_df.withColumns(
        {axis: F.xxhash64(F.col("values")[i]) for i, axis in enumerate(axes)}
    )
    has_tokens = F.col("row.n_tokens") > 0
    token_sum = F.sum("row.n_tokens").alias("tokens")
    cells_df = checkpoint_reliably(
        docs_df.filter(has_tokens).groupBy("values", *axes).agg(token_sum)
    )
    budget = token_share * (cells_df.agg(F.sum("tokens")).first()[0] or 0)

    cell_targets_df = cells_df.drop("values")
    for i, (axis, target) in enumerate(zip(axes, targets.values())):
        by_value = cells_df.groupBy(axis, F.col("values")[i].alias("value"))
        weighted_df = target.weighted(
            checkpoint_reliably(by_value.agg(F.sum("tokens").alias("tokens")))
        )
        targets_df = allocate_budget(weighted_df, budget).select(
            axis, F.col("goal").alias(get_target_column_name(axis))
        )
        cell_targets_df = join_lookup(
            cell_targets_df, targets_df, [axis], census=cells_df
        )
    probabilities_df = rake(
        checkpoint_reliably(cell_targets_df), axes, budget, local_cells
    )

    probability = F.zeroifnull(F.when(has_tokens, F.col("chance")))
    is_sampled = deterministic_uniform("row.doc_id", seed) < probability
    joined_df = join_lookup(docs_df, probabilities_df, axes, "left")
    return joined_df.select(
        "row.*", probability.alias("probability"), is_sampled.alias("sampled")
    )
