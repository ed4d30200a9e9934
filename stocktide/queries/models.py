"""Models trained on historical events. Predictive models are evaluated on a holdout period."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.models.anomalies import score_feeds
from stocktide.models.clusters import cluster_stores
from stocktide.models.factors import fit_factors
from stocktide.models.forecast import forecast_week
from stocktide.models.min_stock import tune_min_stock
from stocktide.models.risk import predict_stockout_risk
from stocktide.queries.common import clean, load_daily_history
from stocktide.sources.inputs import Inputs


def demand_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair's actual sales with the fitted value from its store and product factors."""
    inputs = Inputs(spark, data_dir)
    return fit_factors(clean(inputs), inputs.baseline)


def store_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into four clusters by hourly demand profile, for restock scheduling."""
    return cluster_stores(clean(Inputs(spark, data_dir)))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's forecast for the last week alongside actual sales and the naive forecast."""
    return forecast_week(load_daily_history(Inputs(spark, data_dir)))


def stockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pair's risk of a rejected sale in the last three days, with the actual outcome."""
    return predict_stockout_risk(load_daily_history(Inputs(spark, data_dir)))


def min_stock_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each pair's minimum stock and evaluate it against the current value on the last week."""
    inputs = Inputs(spark, data_dir)
    return tune_min_stock(load_daily_history(inputs), inputs.baseline)


def feed_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily anomaly scores per store and source system, with feature attribution."""
    inputs = Inputs(spark, data_dir)
    return score_feeds(inputs.history, inputs.baseline)
