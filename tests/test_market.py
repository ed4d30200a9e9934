"""Test loading semicolon-separated files. Malformed lines in these tests are synthetic."""

from datetime import date
from stocktide.schemas import MALFORMED_LINES, TEXT_LINES
from stocktide.sources.text_files import read_lines
from tests.rows import create_df, index_by_key, make_line_rows


def create_lines_df(spark, *lines):
    return create_df(spark, TEXT_LINES, make_line_rows("prices.csv", *lines))


def test_preserves_line_numbers_across_file_splits(
    spark, settings, small_slices, tmp_path
):
    settings("spark.sql.files.maxPartitionBytes", 300)
    (tmp_path / "long.csv").write_text(
        "".join(f"line {line_no}\r\n" for line_no in range(1, 301))
    )
    lines_by_number = index_by_key(
        read_lines(spark, str(tmp_path)), "line_no", "line_text"
    )
    assert lines_by_number == {line_no: f"line {line_no}" for line_no in range(1, 301)}
