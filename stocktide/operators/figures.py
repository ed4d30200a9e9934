"""Combine metrics from several DataFrames without joining them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames, computed in parallel, into one row with all their columns."""
    metrics = union_tables(*single_row_dfs)
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, keeping its name and replacing a null sum with 0."""
    return [F.expr(f"zeroifnull(sum(`{name}`)) AS `{name}`") for name in columns]
