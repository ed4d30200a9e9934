"""Point-in-time, end-of-day features per store-product pair, and linear models fitted on them.

Every window partitions the daily history by pair, so each partition has one row per day. Frames are
date ranges, because the history omits days with no activity anywhere in the chain.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stocktide.schemas import PAIR_KEYS
from stocktide.session import checkpoint_reliably

_RIDGE = 0.001

# Round coefficients to this many decimals; further digits vary with summation order.
_DECIMALS = 6


def trailing_window(days: int) -> WindowSpec:
    """Return a window over the last ``days`` days, including the current row's date."""
    return _pair_window_by_day().rangeBetween(1 - days, 0)


def forward_window(days: int) -> WindowSpec:
    """Return a window over the next ``days`` days, excluding the current row's date."""
    return _pair_window_by_day().rangeBetween(1, days)


def has_rejection_within(days: int) -> Column:
    """Return whether the pair has a rejected sale in the next ``days`` days."""
    return F.zeroifnull(F.max("units_rejected").over(forward_window(days))) > 0


def with_days_ago(snapshot: DataFrame) -> DataFrame:
    """Add ``days_ago``, which is 0 on the snapshot's last day."""
    last_day = F.max("stock_date").over(Window.partitionBy(*PAIR_KEYS))
    return snapshot.withColumn("days_ago", F.datediff(last_day, "stock_date"))


def with_rolling_features(snapshot: DataFrame) -> DataFrame:
    """Add ``days_ago`` and trailing averages up to each row's date, with no lookahead.

    Rejections are counted in days rather than units, where one mistyped quantity would dominate.
    """
    has_rejection = F.expr("int(units_rejected > 0)")
    stock = F.expr("greatest(closing_stock, 0)")
    return with_days_ago(snapshot).withColumns(
        {
            "stock": stock,
            "usual_stock": F.avg(stock).over(trailing_window(14)),
            "restocked_14": F.avg("units_restocked").over(trailing_window(14)),
            **{
                f"sold_{days}": F.avg("units_sold").over(trailing_window(days))
                for days in (3, 7, 14)
            },
            **{
                f"refusing_{days}": F.avg(has_rejection).over(trailing_window(days))
                for days in (3, 14)
            },
        }
    )


def fit_linear(
    examples: DataFrame, features: Sequence[str], label: Column, family: str
) -> Column:
    """Fit a generalized linear model on SQL ``features`` and return its linear predictor."""
    feature_vector = array_to_vector(F.array(*map(F.expr, features)))
    training_df = checkpoint_reliably(
        examples.select(
            feature_vector.alias("features"), label.cast("double").alias("label")
        )
    )
    if training_df.isEmpty():
        return F.lit(0.0)
    model = GeneralizedLinearRegression(family=family, regParam=_RIDGE).fit(training_df)
    weighted_terms = zip([model.intercept, *model.coefficients], ["1", *features])
    return F.expr(
        " + ".join(
            f"{weight:.{_DECIMALS}f}D * ({term})" for weight, term in weighted_terms
        )
    )


def _pair_window_by_day() -> WindowSpec:
    return Window.partitionBy(*PAIR_KEYS).orderBy(F.unix_date("stock_date"))
