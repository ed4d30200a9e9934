"""Predict each pair's probability of a rejected sale within three days, by logistic regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.models.features import (
    fit_linear,
    has_rejection_within,
    with_rolling_features,
)
from stocktide.schemas import PAIR_KEYS
from stocktide.session import checkpoint_reliably

HORIZON_DAYS = 3

_EXPECTED_DEMAND = f"({HORIZON_DAYS} * sold_14)"

_FEATURES = [
    "log1p(sold_14)",
    "log1p(sold_7)",
    "log1p(restocked_14)",
    "log1p(stock)",
    "double(stock = 0)",
    "refusing_3",
    "refusing_14",
    "sqrt(refusing_14)",
    # Stock relative to expected demand over the horizon and to that demand's variability.
    f"{_EXPECTED_DEMAND} / ({_EXPECTED_DEMAND} + stock + 0.5)",
    f"tanh((stock - {_EXPECTED_DEMAND}) / (3 * sqrt(1 + {_EXPECTED_DEMAND} + pow(0.3 * {_EXPECTED_DEMAND}, 2))))",
]


def predict_stockout_risk(
    snapshot: DataFrame, held_out_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict stockout risk from the start of the holdout, the snapshot's last ``held_out_days``.

    ``refused`` is the outcome observed so far. With ``held_out_days=0``, the risk covers the days
    after the snapshot. The model is trained on every day whose horizon ends before the holdout.
    """
    is_labelled = F.col("days_ago") >= held_out_days + HORIZON_DAYS
    features_df = checkpoint_reliably(
        with_rolling_features(snapshot)
        .withColumn("refused", has_rejection_within(HORIZON_DAYS))
        .filter(is_labelled | (F.col("days_ago") == held_out_days))
    )
    log_odds = fit_linear(
        features_df.filter(is_labelled), _FEATURES, F.col("refused"), family="binomial"
    )
    return features_df.filter(F.col("days_ago") == held_out_days).select(
        *PAIR_KEYS, "refused", (1 / (1 + F.exp(-log_odds))).alias("risk")
    )
