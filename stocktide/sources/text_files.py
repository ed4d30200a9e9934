"""Read text files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.operators.running import running
from stocktide.schemas import TEXT_LINES
from stocktide.session import checkpoint_reliably


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Return one row per line, with its file path and 1-based line number.

    Spark reads the blocks of a large file in parallel, so block offsets are used to restore order.
    """
    lines_df = spark.read.text(list(paths)).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    numbered_df = running(
        checkpoint_reliably(lines_df),
        ["file_name"],
        ["block", "position"],
        line_no=(F.sum, F.lit(1)),
    )
    return numbered_df.select(*TEXT_LINES.names)
