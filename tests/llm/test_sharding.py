"""Test k-d tree sharding: balance, locality, slot assignment and output files."""

import pyarrow.parquet as pq

from stocktide.llm.sharding import shard_documents, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    collect_sorted_rows,
)


def test_partitions_grid_into_quadrants(spark):
    grid_df = spark.range(64).selectExpr(
        "id as doc_id",
        "lpad(id, 2, '0') as text",
        "id % 8 as x",
        "1000 * (id div 8) as y",
    )
    assignments = shard_documents(
        grid_df, target_bytes=160, dimensions=["x", "y"], carried=["x", "y"]
    )
    assert collect_sorted_rows(assignments, "x", "y", "shard", "slot") == sort_rows(
        (x, 1000 * y, x // 4 * 2 + y // 4, y % 4 * 4 + x % 4)
        for x in range(8)
        for y in range(8)
    )


def test_shards_stay_balanced_with_skewed_source_and_many_duplicates(
    spark, small_slices
):
    def make_text(n):
        return "copied " * 8 if n % 3 == 0 else f"{n // 6} " + "x" * (n // 6 % 90)

    rows = [
        (n, make_text(n), f"l{n // 6 % 4}", f"s{max(n // 6 % 20, 8)}")
        for n in range(9000)
    ]
    assignments = shard_documents(
        create_documents_df(spark, rows), 6, carried=["doc_id", "text"]
    ).toPandas()
    shards = assignments.sort_values("doc_id").groupby("shard")
    mean_size = assignments["size"].sum() / 6
    assert sorted(shards.groups) == list(range(6)) and sorted(
        assignments.doc_id
    ) == list(range(9000))
    assert (shards["size"].sum() - mean_size).abs().max() <= 0.02 * mean_size
    assert all(shard.slot.tolist() == list(range(len(shard))) for _, shard in shards)
    shards_per_text = assignments.groupby("text").shard.nunique()
    assert shards_per_text[shards_per_text > 1].index.tolist() == [make_text(0)]


def test_assigns_size_and_slot_to_edge_case_rows(spark):
    assignments = shard_documents(
        create_documents_df(spark, EDGE_CASE_ROWS, clashing=True), 2
    ).collect()
    expected_sizes = (
        (row[0], len((row[1] or "").encode()) + 8) for row in EDGE_CASE_ROWS
    )
    assert sort_rows((row.doc_id, row.size) for row in assignments) == sort_rows(
        expected_sizes
    )
    for shard in (0, 1):
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    docs = create_documents_df(
        spark, [row for row in EDGE_CASE_ROWS if row[0] not in (6, 7)], clashing=True
    )
    write_shards(docs, str(tmp_path / "shards"), 2)
    columns = docs.drop("shard", "slot").columns
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, *columns) == collect_sorted_rows(
        docs, *columns
    )
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len(files) == 2
    for slots in (pq.read_table(file)["slot"].to_pylist() for file in files):
        assert slots == list(range(len(slots)))


def test_empty_input_produces_no_shards(spark):
    assert shard_documents(create_documents_df(spark, []), 2).isEmpty()
