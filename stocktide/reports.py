"""Registry of named reports, analyses and models that run on a warehouse's tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from stocktide.jobs.refresh import read_stock_outlook
from stocktide.models import anomalies, clusters, factors, forecast, min_stock, risk
from stocktide.plans import (
    ageing,
    contention,
    dashboard,
    demand,
    feed_audit,
    gold,
    master_data,
    quality,
    replenishment,
    sketches,
    stock_history,
    what_if,
)
from stocktide.plans.validation import filter_valid_rows, validate
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming import monitors


@dataclass(frozen=True)
class Stored:
    """Lazily built warehouse views used as report inputs."""

    warehouse: Warehouse
    policy: Policy = DEFAULT_POLICY

    @cached_property
    def log(self) -> DataFrame:
        """All raw rows in the bronze event log."""
        return self.warehouse.log.read()

    @cached_property
    def baseline(self) -> DataFrame:
        """Master data for all stocked store-product pairs."""
        return self.warehouse.baseline.read()

    @cached_property
    def valid(self) -> DataFrame:
        """Log rows that pass validation, including duplicates."""
        return filter_valid_rows(validate(self.log, self.baseline, self.policy))

    @cached_property
    def decided(self) -> DataFrame:
        """Events that have been accepted or rejected."""
        return self.warehouse.clean.decided()

    @cached_property
    def outlook(self) -> DataFrame:
        """Each pair's stock, sales velocity and alert level."""
        return read_stock_outlook(self.warehouse, self.policy)

    @cached_property
    def days(self) -> DataFrame:
        """Daily stock snapshots for the last four weeks."""
        return stock_history.build_daily_snapshot(
            self.decided, self.baseline, policy=self.policy
        )

    @cached_property
    def history(self) -> DataFrame:
        """Daily stock snapshots for the full history."""
        return stock_history.build_daily_history(
            self.decided, self.baseline, self.policy
        )


REPORTS: dict[str, Callable[[Stored], DataFrame]] = {
    # Stored tables.
    "inventory": lambda v: v.warehouse.inventory.read().orderBy(
        "store_id", "product_id"
    ),
    "quarantine": lambda v: v.warehouse.quarantine.read(),
    "market_set_aside": lambda v: v.warehouse.market_set_aside.read(),
    # Dashboard.
    "kpis": lambda v: dashboard.compute_kpis(
        v.warehouse.inventory.read(), v.warehouse.alerts.read()
    ),
    "channels": lambda v: dashboard.rank_channels(v.warehouse.channel_sales.read()),
    "stores": lambda v: dashboard.rank_stores(v.warehouse.inventory.read()),
    "alerts": lambda v: dashboard.get_open_alerts(v.warehouse.alerts.read()),
    "alert_changes": lambda v: v.warehouse.alert_changes.read(),
    "collisions": lambda v: dashboard.sort_collisions_by_recency(
        v.warehouse.collisions.read()
    ),
    "decision_trail": lambda v: dashboard.build_decision_trail(v.decided),
    # Data quality checks on the stored tables.
    "layer_counts": lambda v: quality.layer_counts(v.warehouse),
    "fingerprint": lambda v: quality.fingerprint(v.warehouse),
    "acceptance_checks": lambda v: quality.acceptance_checks(v.warehouse, v.policy),
    "ledger_audit": lambda v: quality.ledger_audit(
        v.warehouse.clean.read(), v.baseline
    ),
    "log_reconciliation": lambda v: quality.log_reconciliation(v.warehouse),
    # Feed audits and profiling.
    "reject_reasons": lambda v: feed_audit.count_reject_reasons(
        v.log, v.baseline, v.policy
    ),
    "unknown_pairs": lambda v: master_data.find_unknown_pairs(v.log, v.baseline),
    "repeated_ids": lambda v: feed_audit.find_duplicate_ids(v.valid, v.policy),
    "lag_profile": lambda v: feed_audit.profile_arrival_lag(v.log, v.policy),
    "lag_quantiles": lambda v: sketches.estimate_lag_quantiles(v.valid),
    "silences": lambda v: feed_audit.find_arrival_gaps(v.valid),
    "column_profile": lambda v: feed_audit.profile_columns(v.log),
    "hot_pairs": lambda v: sketches.find_hot_pairs(v.log),
    "feed_anomalies": lambda v: anomalies.score_feeds(v.log, v.baseline, v.policy),
    # Stock and demand.
    "velocity": lambda v: gold.compute_sales_velocity(v.decided),
    "reorders": lambda v: replenishment.suggest_reorders(v.outlook, v.policy),
    "transfers": lambda v: replenishment.suggest_transfers(v.outlook, v.policy),
    "daily_stock": lambda v: v.days,
    "alert_backtest": lambda v: stock_history.backtest_alerts(
        v.days, v.baseline, v.policy
    ),
    "stockouts": lambda v: stock_history.find_stockout_episodes(v.decided, v.baseline),
    "dead_stock": lambda v: stock_history.find_dead_stock(v.decided, v.baseline),
    "ageing": lambda v: ageing.lots(v.decided, v.baseline),
    "fill_rates": lambda v: demand.compute_fill_rates(v.decided),
    "most_refused": lambda v: demand.get_top_rejected_products(v.decided, v.baseline),
    "restock_waits": lambda v: demand.compute_restock_waits(v.decided),
    "lost_value": lambda v: demand.compute_lost_sales_value(
        v.decided, v.warehouse.market.read(), v.policy
    ),
    "spikes": lambda v: demand.detect_demand_spikes(v.decided, policy=v.policy),
    # What-if analyses.
    "displaced_sales": lambda v: contention.find_displaced_sales(v.decided, v.policy),
    "first_come": lambda v: what_if.compare_priority_to_fifo(v.decided, v.baseline),
    "window_lengths": lambda v: what_if.compare_window_lengths(
        v.decided, v.baseline, policy=v.policy
    ),
    "required_openings": lambda v: what_if.compute_required_openings(
        v.decided, v.baseline
    ),
    # Models. There is no holdout here, so predictions cover the days after the latest event.
    "demand_factors": lambda v: factors.fit_factors(v.decided, v.baseline),
    "store_clusters": lambda v: clusters.cluster_stores(v.decided, policy=v.policy),
    "forecast": lambda v: forecast.forecast_week(v.history, held_out_days=0).drop(
        "actual_units"
    ),
    "stockout_risk": lambda v: risk.predict_stockout_risk(
        v.history, held_out_days=0
    ).drop("refused"),
    "min_stock": lambda v: min_stock.tune_min_stock(v.history, v.baseline),
    # Streaming monitor output from previous runs.
    "stock_levels": lambda v: monitors.stock_levels.read(v.warehouse),
    "late_events": lambda v: monitors.late_events.read(v.warehouse),
    "contested_windows": lambda v: monitors.contested_windows(v.warehouse, v.policy),
    "sale_bursts": lambda v: monitors.sale_bursts(v.warehouse, policy=v.policy),
    "sliding_demand": lambda v: monitors.sliding_demand(v.warehouse),
    "rivalled_sales": lambda v: monitors.rivalled_sales(v.warehouse),
    "source_health": lambda v: monitors.source_health(v.warehouse),
    "distinct_ids": lambda v: sketches.estimate_distinct_counts(
        monitors.id_sketches.read(v.warehouse)
    ),
}
