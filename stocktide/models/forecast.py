"""Forecast next week's unit sales for each store-product pair.

The base level is the pair's two-week average. A regression pooled over all pairs corrects it for
recent trends and unusually high or low stock. Corrections are scaled by the Poisson standard
deviation and clipped, so no high-volume pair or outlier week can dominate the fit or be distorted
by it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.models.features import fit_linear, forward_window, with_rolling_features
from stocktide.schemas import PAIR_KEYS
from stocktide.session import checkpoint_reliably

DAYS_PER_WEEK = 7

_LEVEL = f"{DAYS_PER_WEEK} * sold_14"
_STDDEV = f"sqrt(1 + {_LEVEL})"
_MAX_DEVIATIONS = 8

# Predictors of the residual from the base level, in units: trends, stock on hand, supply shortfall.
_RESIDUAL_FEATURES = [
    f"{DAYS_PER_WEEK} * sold_7 - {_LEVEL}",
    f"{DAYS_PER_WEEK} * sold_3 - {_LEVEL}",
    f"least(stock, {_LEVEL}) - least(usual_stock, {_LEVEL})",
    f"least(0, stock + {DAYS_PER_WEEK} * restocked_14 - {_LEVEL})",
]


def forecast_week(snapshot: DataFrame, held_out_days: int = DAYS_PER_WEEK) -> DataFrame:
    """Forecast the week starting at the holdout period, the snapshot's last ``held_out_days``.

    The model is trained on every day whose following week ends before the holdout.
    ``actual_units`` is the week's sales observed so far, and ``naive_units`` extrapolates the last
    day before it. With ``held_out_days=0``, the forecast covers the week after the snapshot.
    """
    is_labelled = F.col("days_ago") >= held_out_days + DAYS_PER_WEEK
    features_df = checkpoint_reliably(
        with_rolling_features(snapshot)
        .withColumn(
            "actual_units",
            F.zeroifnull(F.sum("units_sold").over(forward_window(DAYS_PER_WEEK))),
        )
        .filter(is_labelled | (F.col("days_ago") == held_out_days))
    )
    correction = fit_linear(
        features_df.filter(is_labelled),
        [_standardize_and_clip(feature) for feature in _RESIDUAL_FEATURES],
        F.expr(_standardize_and_clip(f"actual_units - {_LEVEL}")),
        family="gaussian",
    )
    forecast = F.greatest(F.expr(_LEVEL) + F.expr(_STDDEV) * correction, F.lit(0.0))
    return features_df.filter(F.col("days_ago") == held_out_days).select(
        *PAIR_KEYS,
        "actual_units",
        (DAYS_PER_WEEK * F.col("units_sold")).alias("naive_units"),
        forecast.alias("forecast_units"),
    )


def _standardize_and_clip(units_expr: str) -> str:
    return f"greatest(-{_MAX_DEVIATIONS}, least({_MAX_DEVIATIONS}, ({units_expr}) / {_STDDEV}))"
