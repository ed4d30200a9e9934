"""Partition a corpus into size-balanced shards of similar documents using a k-d tree.

Each tree node covers a range of shard ids. All nodes at a level are split together, each along its
widest dimension at the byte-weighted median, which is computed exactly with a distributed prefix
sum. Only metadata is sorted; texts are moved once, when the shards are written.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from stocktide.operators.joins import salted_join
from stocktide.operators.running import running
from stocktide.session import checkpoint_reliably

DEFAULT_TARGET_BYTES = 2**30

# Per-row overhead in bytes, in addition to the text.
ROW_BYTES = 8

# Duplicate texts are co-located if they fit in this fraction of a shard or in the largest row size.
_GROUP_SHARE = 0.02

Dimensions = Sequence[Column | str] | None


def shard_documents(
    docs: DataFrame,
    n_shards: int | None = None,
    target_bytes: int = DEFAULT_TARGET_BYTES,
    dimensions: Dimensions = None,
    carried: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carried`` columns with its ``size`` and assigned ``shard`` and ``slot``.

    Size is the text's length in UTF-8 bytes (0 for null) plus 8. Shard sizes deviate from the mean
    by at most the largest document or 2%, whichever is greater; with very few documents, some
    shards are empty. Duplicate texts use the coordinates of their first occurrence and are split
    across shards only if their total size exceeds that tolerance. Slots are numbered from 0 within
    each shard, ordered by doc_id. Nulls sort first, ties are broken by text hash, and duplicate
    rows each get a slot. Other columns are ignored, and empty input gives an empty result.

    Args:
        n_shards: number of shards; defaults to enough to keep them within ``target_bytes``.
        dimensions: columns to split on; defaults to source, lang and log size. A dimension's width
            is its range if numeric, or its distinct count otherwise, relative to the whole corpus.
    """
    size = F.zeroifnull(F.octet_length("text")).cast("long") + ROW_BYTES
    dimensions = dimensions or ["source", "lang", F.log(size)]
    dimension_cols = (F.col(dim) if isinstance(dim, str) else dim for dim in dimensions)
    columns = {
        "row": F.struct(*carried),
        "turn": F.struct("doc_id", F.monotonically_increasing_id()),
        "size": size,
        "group": F.xxhash64("text"),
        "place": F.struct(
            *(column.alias(f"d{n}") for n, column in enumerate(dimension_cols))
        ),
    }
    rows = checkpoint_reliably(
        docs.select(*(column.alias(name) for name, column in columns.items()))
    )
    total_bytes, max_row_bytes = rows.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
    ).first()
    n_shards = n_shards or max(1, math.ceil(total_bytes / target_bytes))

    is_oversized = F.sum("size") > max(
        max_row_bytes, _GROUP_SHARE * total_bytes / n_shards
    )
    groups = rows.groupBy("group").agg(
        F.min_by("place", "turn").alias("at"), is_oversized.alias("heavy")
    )
    unit_key = F.struct(
        "group", F.when(F.col("heavy"), F.col("turn")).alias("turn")
    ).alias("unit")
    grouped = salted_join(rows, groups, ["group"], "turn")
    rows = checkpoint_reliably(grouped.select("row", "turn", "size", "at", unit_key))
    units = rows.groupBy("unit", "at").agg(F.sum("size").alias("bytes"))

    leaves = _split_into_leaves(units, total_bytes, n_shards).select("unit", "shard")
    sharded = checkpoint_reliably(
        salted_join(rows.drop("at"), leaves, ["unit"], "turn")
    )
    numbered = running(sharded, ["shard"], ["turn"], slot=(F.sum, F.lit(1)))
    return numbered.select("row.*", "size", "shard", (F.col("slot") - 1).alias("slot"))


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int | None = None,
    target_bytes: int = DEFAULT_TARGET_BYTES,
    dimensions: Dimensions = None,
) -> None:
    """Write one Parquet file per shard, sorted by slot, to ``shard=N`` under a new directory.

    Existing shard and slot columns are replaced. See :func:`shard_documents` for other details.
    """
    docs = docs.drop("shard", "slot")
    row = F.struct(*(docs[position] for position in range(len(docs.columns))))
    digest = F.unhex(F.sha2(F.to_json(row), 256)).alias("digest")
    assignments = shard_documents(docs, n_shards, target_bytes, dimensions, [digest])
    deduplicated = docs.select(digest, row.alias("row")).dropDuplicates(["digest"])
    sharded = deduplicated.join(assignments, "digest").select("row.*", "shard", "slot")
    sorted_docs = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def _split_into_leaves(units: DataFrame, total_bytes: int, n_shards: int) -> DataFrame:
    """Split (unit, at, bytes) rows level by level until each node covers a single ``shard``."""
    nodes = checkpoint_reliably(
        units.withColumns({"shard": F.lit(0), "span": F.lit(n_shards)})
    )
    dimensions = nodes.schema["at"].dataType.fields
    widths = [_dimension_range(dimension) for dimension in dimensions]
    relative_widths = [
        width / (global_width or 1)
        for width, global_width in zip(widths, nodes.agg(*widths).first())
    ]
    widest_dim = (
        F.array_position(
            F.array(*relative_widths), F.array_max(F.array(*relative_widths))
        )
        - 1
    )
    sort_keys = [
        F.when(F.col("widest") == n, F.col("at")[d.name])
        for n, d in enumerate(dimensions)
    ]

    first_shard, span = F.col("shard"), F.col("span")
    left_span = F.shiftright(span, 1)
    # The prefix sum spans all nodes, so splits target global offsets and errors do not accumulate.
    in_right_child = F.col("upto") - F.col("bytes") / 2 >= (first_shard + left_span) * (
        total_bytes / n_shards
    )
    child_cols = {
        "shard": F.when(in_right_child, first_shard + left_span).otherwise(first_shard),
        "span": F.when(in_right_child, span - left_span).otherwise(left_span),
    }
    for _ in range(math.ceil(math.log2(n_shards))):
        split_dims = nodes.groupBy("shard").agg(widest_dim.alias("widest"))
        with_split_dim = nodes.join(F.broadcast(split_dims), "shard")
        with_prefix_sum = running(
            with_split_dim,
            [],
            ["shard", *sort_keys, "unit"],
            upto=(F.sum, F.col("bytes")),
        )
        nodes = checkpoint_reliably(
            with_prefix_sum.withColumns(child_cols).drop("widest", "upto")
        )
    return nodes


def _dimension_range(dimension: StructField) -> Column:
    value = F.col("at")[dimension.name]
    if not isinstance(dimension.dataType, NumericType):
        return F.approx_count_distinct(F.xxhash64(value), 0.1) - 1.0
    finite_value = F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return F.zeroifnull(F.max(finite_value) - F.min(finite_value))
