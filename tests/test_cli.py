"""Test the CLI end to end, from loading an empty warehouse to running every report."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from stocktide.cli import main
from stocktide.queries import dashboard_sql, stock_sql
from stocktide.reports import REPORTS, Stored
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.monitors import MONITORS
from tests.awkward import HEADER
from tests.rows import to_row_multiset, run_sql


@pytest.fixture(scope="module")
def root(spark, awkward_tables, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("cli")
    root = str(tmp_dir / "warehouse")
    prices_path = tmp_dir / "prices.csv"
    # The last line is malformed on purpose.
    prices_path.write_text(f'{HEADER}\nnorth;tea;2025-03-01;2,5\nnorth;12" pot\n')
    main([root, "load-baseline", f"{awkward_tables}/inventory_baseline.parquet"])
    main(
        [
            root,
            "load-files",
            str(prices_path),
            "--source",
            "supplier",
            "--doi",
            "10.0/prices",
        ]
    )
    main([root, "append", f"{awkward_tables}/inventory_events_raw.parquet"])
    main([root, "run", *(f"--monitor={name}" for name in MONITORS)])
    return root


def test_writes_report_to_output_directory(spark, root, awkward_tables, tmp_path):
    main(["--output", str(tmp_path / "kpis"), root, "report", "kpis"])
    expected = run_sql(awkward_tables, dashboard_sql.DASHBOARD_KPIS)
    assert to_row_multiset(
        spark.read.parquet(str(tmp_path / "kpis"))
    ) == to_row_multiset(expected)


def test_all_reports_run_on_warehouse_tables(spark, root):
    views = Stored(Warehouse(spark, root))
    with ThreadPoolExecutor(5) as pool:
        row_counts = pool.map(
            lambda report: report(views).toArrow().num_rows, REPORTS.values()
        )
    empty_reports = {
        name for name, row_count in zip(REPORTS, row_counts) if not row_count
    }
    # The first batch has no prior state, so there are no alert changes or late events.
    assert empty_reports == {"alert_changes", "late_events"}


def test_sql_command_queries_warehouse_tables(spark, root, awkward_tables, tmp_path):
    statement = "SELECT * EXCEPT (generated_at) FROM stock_alerts"
    main(["--output", str(tmp_path / "alerts"), root, "sql", statement])
    expected = run_sql(awkward_tables, stock_sql.STOCK_ALERTS)
    assert to_row_multiset(
        spark.read.parquet(str(tmp_path / "alerts"))
    ) == to_row_multiset(expected)


def test_decisions_remain_correct_after_master_data_changes(
    spark, root, awkward_tables, tmp_path
):
    root_copy = str(
        shutil.copytree(
            root, tmp_path / "copy", ignore=shutil.ignore_patterns("progress")
        )
    )
    warehouse = Warehouse(spark, root_copy)
    initial_event_count = warehouse.clean.read().count()
    main([root_copy, "correct-baseline", f"{awkward_tables}/baseline_feed.parquet"])
    main([root_copy, "sync-baseline", f"{awkward_tables}/baseline_feed.parquet"])
    main([root_copy, "release"])
    assert warehouse.clean.read().count() > initial_event_count
    main([root_copy, "run", "--stop-after", "decisions"])
    audit_df = REPORTS["ledger_audit"](Stored(warehouse))
    assert set(to_row_multiset(audit_df.select("unbalanced", "misjudged"))) == {(0, 0)}


def test_invalid_policy_raises_usage_error(tmp_path):
    with pytest.raises(SystemExit):
        main(["--policy", '{"window_seconds": 0}', str(tmp_path), "run"])
