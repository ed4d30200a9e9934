"""Join a large DataFrame to a growing lookup table: broadcast if it fits, otherwise salt hot keys.

Adaptive query execution also splits skewed joins, but not when an aggregation on the same keys
follows, as it usually does here.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.bloom import prefilter_by_keys
from stocktide.operators.joins import fits_broadcast
from stocktide.operators.slicing import SLICES, find_hot_groups

_SALT_COLUMN = "_salt"

# Several salts will hash to the same task, so each salt covers only a fraction of a slice.
_SALTS_PER_SLICE = 4


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, as an inner, left, semi or anti join.

    If the lookup table is too large to broadcast, hot keys are salted across several tasks and only
    their lookup rows are replicated. Both sides should be cheap to read twice, unless ``census``,
    a DataFrame with the same keys as ``df``, is provided for hot key detection.
    """
    return prepare_lookup(df, lookup_df, keys, how, census)(lookup_df)


def prepare_lookup(
    df: DataFrame,
    representative_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable :func:`join_lookup`, checking sizes once using ``representative_df``."""
    if fits_broadcast(representative_df):
        return lambda lookup_df: df.join(F.broadcast(lookup_df), list(keys), how)
    hot_groups = find_hot_groups(df if census is None else census, keys)
    if hot_groups is None:
        return lambda lookup_df: df.join(lookup_df, list(keys), how)
    # Salting by input partition spreads even identical rows and is stable across task retries.
    num_salts = F.coalesce(_SALTS_PER_SLICE * F.col(SLICES), F.lit(1)).cast("int")
    marked = hot_groups.mark(df.withColumn(_SALT_COLUMN, F.spark_partition_id()))
    salted = marked.withColumn(_SALT_COLUMN, F.col(_SALT_COLUMN) % num_salts).drop(
        SLICES
    )

    def join_salted(lookup_df: DataFrame) -> DataFrame:
        replicated = hot_groups.mark(lookup_df).withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated.drop(SLICES), [*keys, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )

    return join_salted


def narrowed_to(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it; false positives may remain.

    Falls back to a Bloom filter of bounded size if there are too many keys to broadcast.
    """
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    return prefilter_by_keys(df, keys_df)
