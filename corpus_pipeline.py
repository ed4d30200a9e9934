"""Pipeline that turns raw documents into a clean, balanced and tokenized training corpus.

``sf_dir`` contains the ``documents`` table and the ``labels`` used to train the two filters. Each
stage consumes the full output of the previous one, and all but the last preserve the input schema,
including any extra columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.llm import queries
from stocktide.llm.bpe import encode_documents
from stocktide.llm.frames import filter_documents_by_keys
from stocktide.llm.quality import drop_low_quality
from stocktide.llm.simhash_dedup import drop_near_duplicates
from stocktide.llm.toxicity import drop_toxic
from stocktide.session import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, keeping null and empty texts. Duplicate rows get the same result."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are low quality, null or have no words. Duplicate rows get the same result."""
    return drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by smallest id. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a balanced mixture, skipping texts without words and deduplicating repeated rows."""
    return filter_documents_by_keys(
        docs, queries.build_balanced_mixture(docs).filter("sampled")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, n_tokens, ids, decoded_sha256) per input row; null text yields no tokens."""
    encoded = encode_documents(docs, queries.load_default_vocabulary())
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("simhash_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
