"""Upserts expressed as joins, for tables that do not support MERGE.

Keys and values are compared with null-safe equality. Source keys must be unique; deduplicate with
:func:`best_per_key`. Merges are idempotent.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.labels import first_match

# Row-level merge actions.
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
KEEP = "KEEP"
SKIP = "SKIP"


def best_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``.

    Spark applies the limit to every input partition before the shuffle, so a key with millions of
    duplicates shuffles at most one row per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def absent_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_keys: bool = True
) -> DataFrame:
    """Return source rows whose key is not in the target. Appending them is an insert-if-absent.

    If no key is null, pass ``null_keys=False`` to avoid reshuffling a source partitioned by key.
    """
    condition = columns_match(keys) if null_keys else list(keys)
    return source.alias("source").join(target.alias("target"), condition, "left_anti")


def update_changed(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    stamp: str,
) -> DataFrame:
    """Update the target's ``columns`` from matching source rows, without inserts or deletes.

    The ``stamp`` column is set to the current timestamp only on rows where a value changes.
    """
    source_df = source.selectExpr(*keys, *columns, "true AS _offered").alias("source")
    updates = {name: f"source.`{name}`" for name in columns} | {stamp: "now()"}
    joined = target.alias("target").join(source_df, columns_match(keys), "left")
    flagged = joined.withColumn("_changed", F.col("_offered") & ~columns_match(columns))
    return flagged.selectExpr(
        *_conditional_update_exprs("_changed", updates, target.columns)
    )


def full_sync(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return one row per key on either side, with the ``merge_action`` to sync target to source.

    INSERT and UPDATE rows carry all the source's values, KEEP and DELETE rows all the target's.
    A row is updated only if one of the ``compare_columns`` differs.
    """
    target_df = target.withColumn("_stored", F.lit(True)).alias("target")
    source_df = source.withColumn("_offered", F.lit(True)).alias("source")
    rules = {
        INSERT: F.isnull("_stored"),
        DELETE: F.isnull("_offered"),
        UPDATE: ~columns_match(compare_columns),
    }
    updates = {name: f"source.`{name}`" for name in target.columns}
    select_exprs = _conditional_update_exprs(
        f"merge_action IN ('{INSERT}', '{UPDATE}')", updates, target.columns
    )
    return (
        target_df.join(source_df, columns_match(keys), "full_outer")
        .withColumn("merge_action", first_match(rules, KEEP))
        .selectExpr(*select_exprs, "merge_action")
    )


def apply_sync_actions(actions_df: DataFrame) -> DataFrame:
    """Apply the merge actions from :func:`full_sync` and return the resulting table."""
    return actions_df.filter(F.col("merge_action") != DELETE).drop("merge_action")


def columns_match(columns: Sequence[str]) -> Column:
    """Build a null-safe equality check on ``columns`` for the ``target`` and ``source`` aliases."""
    return F.expr(
        " AND ".join(f"target.`{name}` <=> source.`{name}`" for name in columns)
    )


def _conditional_update_exprs(
    condition: str, updates: Mapping[str, str], columns: Sequence[str]
) -> list[str]:
    """Build select expressions for the target that apply ``updates`` where ``condition`` holds."""
    return [
        (
            f"if({condition}, {updates[name]}, target.`{name}`) AS `{name}`"
            if name in updates
            else f"target.`{name}`"
        )
        for name in columns
    ]
