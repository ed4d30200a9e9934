"""Two skew-safe join strategies: a size-checked broadcast join and a salted shuffle join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from stocktide.session import estimate_bytes

# Session config key and default for the maximum uncompressed size of a broadcast table.
BROADCAST_BYTES_SETTING = "spark.stocktide.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Skip the job that measures a table if its estimated size is below the limit by this factor.
_SAFE_MARGIN = 100

_SALT_COLUMN = "_spread"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and ``df`` is small enough to broadcast.

    The size is measured because Spark's estimate ignores filters, grouping and compression.
    """
    conf = df.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    max_bytes = int(conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    if estimate_bytes(df) * _SAFE_MARGIN <= max_bytes:
        return True
    row_bytes = sum(
        _estimate_value_bytes(df[i], field.dataType)
        for i, field in enumerate(df.schema)
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is small enough."""
    return F.broadcast(df) if fits_broadcast(df) else df


def salt_column(df: DataFrame, salt_by: Column | str) -> Column:
    """Hash ``salt_by`` into as many salt values as there are shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(salt_by), F.lit(num_partitions))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left-join a lookup table with unique keys, salting by ``salt_by`` to spread keys over tasks.

    Each lookup row is replicated only for the salts that occur with its key. ``df`` is read twice.
    """
    salted = df.withColumn(_SALT_COLUMN, salt_column(df, salt_by))
    replicated = (
        salted.select(*keys, _SALT_COLUMN).distinct().join(lookup_df, list(keys))
    )
    return salted.join(replicated, [*keys, _SALT_COLUMN], "left").drop(_SALT_COLUMN)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        return 8 + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        total_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return 8 + F.zeroifnull(total_bytes)
    return F.lit(8)
