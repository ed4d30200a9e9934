"""Tests for Parquet-backed tables and the shared checkpoint directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from stocktide.schemas import LONG, TEXT, conform, build_schema
from stocktide.session import checkpoint_reliably, get_checkpoint_dir
from stocktide.sources.tables import Table
from tests.rows import create_df, index_by_key

SCHEMA = build_schema(id=LONG, part=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, partition_by="part")


def create_rows_df(spark, partition_by_id):
    return create_df(
        spark,
        SCHEMA,
        (
            {"id": row_id, "part": partition}
            for row_id, partition in partition_by_id.items()
        ),
    )


def test_reads_filter_by_mark_and_are_snapshot_isolated(spark, table):
    assert table.read().isEmpty()
    table.append(create_rows_df(spark, {1: "a", 2: "b"}), mark=-1)
    table.append(create_rows_df(spark, {}), mark=0)
    table.append(create_rows_df(spark, {3: "a"}), mark=2)
    snapshot_df = table.read()
    assert index_by_key(table.read(after=-1), "id", "part") == {3: "a"}
    assert table.read(after=-1, through=1).isEmpty()
    assert table.marks() == [2, 0, -1]
    table.replace(create_rows_df(spark, {4: "c"}), mark=3)
    assert (index_by_key(table.read(), "id", "part"), table.marks()) == ({4: "c"}, [3])
    assert index_by_key(snapshot_df, "id", "part") == {1: "a", 2: "b", 3: "a"}


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(create_rows_df(spark, {1: "a"}), mark=1)
    failing_df = spark.range(4).selectExpr(
        "id", "if(id = 3, raise_error('lost'), 'a') AS part"
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df, mark=2)
    assert (index_by_key(table.read(), "id", "part"), table.mark()) == ({1: "a"}, 1)
    table.replace(create_rows_df(spark, {2: "b"}))
    assert index_by_key(table.read(), "id", "part") == {2: "b"}


def test_table_is_readable_without_directories_written_before_last_replace(
    spark, table, tmp_path
):
    table.append(create_rows_df(spark, {1: "a"}))
    table.append(create_rows_df(spark, {2: "a"}))
    table.replace(create_rows_df(spark, {3: "b"}), mark=7)
    table.append(create_rows_df(spark, {4: "a"}))
    shutil.copytree(
        table.path, tmp_path / "copy", ignore=shutil.ignore_patterns("write=*[12]-a*")
    )
    copied_table = Table(spark, str(tmp_path / "copy"), SCHEMA, "part")
    assert index_by_key(copied_table.read(), "id", "part") == {3: "b", 4: "a"}
    assert (copied_table.mark(), copied_table.version()) == (7, 4)


def test_replace_allows_schema_change(spark, tmp_path):
    Table(spark, str(tmp_path), build_schema(id=TEXT)).replace(
        spark.sql("SELECT 'old' AS id")
    )
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(create_rows_df(spark, {1: "a"}))
    assert index_by_key(table.read(), "id", "part") == {1: "a"}


def test_create_rejects_schema_mismatch_with_existing_table(spark, table):
    table.create()
    table.create()
    with pytest.raises(ValueError, match="holds struct<id:bigint,part:string>"):
        Table(spark, table.path, build_schema(id=TEXT)).create()


def test_conform_enforces_declared_schema(spark):
    conformed_df = conform(
        spark.sql("SELECT 'x' AS extra, 'a' AS part, 1 AS id"), SCHEMA
    )
    assert conformed_df.dtypes == [("id", "bigint"), ("part", "string")]
    with pytest.raises(ValueError, match="part"):
        conform(spark.range(1), SCHEMA)
    with pytest.raises(AnalysisException):
        conform(spark.sql("SELECT 'one' AS id, 'a' AS part"), SCHEMA)


def test_checkpoints_are_written_to_shared_directory(spark):
    shared_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert checkpoint_dir.resolve().is_relative_to(shared_dir.resolve())
    existing_paths = set(checkpoint_dir.iterdir())
    checkpointed_df = checkpoint_reliably(spark.range(3))
    assert set(checkpoint_dir.iterdir()) - existing_paths
    assert checkpointed_df.count() == 3


def test_cluster_requires_configured_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
