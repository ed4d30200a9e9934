"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.llm import bpe, language_model, mixing, quality, toxicity
from stocktide.llm.batches import sanitize_text
from stocktide.llm.embedding_dedup import find_near_duplicate_vectors
from stocktide.llm.hamming import to_hex
from stocktide.llm.html_extraction import extract_main_text
from stocktide.llm.sharding import shard_documents
from stocktide.llm.simhash_dedup import near_duplicate_groups
from stocktide.llm.topics import profile_documents

VOCABULARY_FILE = "word_bpe_49k.json"
SHARDS = 24

# Sample half the tokens, weighting sources equally and upweighting rare languages and topics.
MIXTURE_TOKEN_SHARE = 0.5
MIXTURE_EXPONENTS = {"source": 0.0, "lang": 0.7, "topic": 0.5}

# The fold whose labels or texts are held out from each model's training, as (n_folds, fold_index).
TOXICITY_HOLDOUT_FOLD = (5, 0)
QUALITY_HOLDOUT_FOLD = (4, 2)
LANGUAGE_MODEL_HOLDOUT_FOLD = (10, 0)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, along with its length and the path where it was found."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the documents, excluding labels in the holdout fold."""
    labels = read_table(spark, sf_dir, "labels").filter(
        ~_in_fold(*TOXICITY_HOLDOUT_FOLD)
    )
    return toxicity.fit_toxicity(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    score = train_toxicity_model(spark, sf_dir).score("text")
    docs = read_table(spark, sf_dir, "documents")
    return _build_predictions(
        docs, score, toxicity.TOXICITY_THRESHOLD, TOXICITY_HOLDOUT_FOLD
    )


def train_quality_model(spark: SparkSession, sf_dir: str) -> quality.QualityModel:
    """Train the quality model, using positive labels outside the holdout fold as the trusted set."""
    labels = read_table(spark, sf_dir, "labels").filter(
        ~_in_fold(*QUALITY_HOLDOUT_FOLD)
    )
    return quality.fit_quality(
        read_table(spark, sf_dir, "documents"), labels.filter("quality = 1")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    score = train_quality_model(spark, sf_dir).score("text")
    docs = read_table(spark, sf_dir, "documents")
    return _build_predictions(
        docs, score, quality.QUALITY_THRESHOLD, QUALITY_HOLDOUT_FOLD
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each vector's matches at cosine similarity >= 0.9 and flag group representatives."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.9
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.WordBpe:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.WordBpe(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    return docs.select(
        "doc_id", load_default_vocabulary().round_trip("text").alias("trip")
    ).select(
        "doc_id",
        (F.length("trip.packed") / 4).cast("long").alias("n_tokens"),
        F.sha2("trip.packed", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def build_balanced_mixture(docs: DataFrame) -> DataFrame:
    """Return document profiles with their production sampling probability and sampling outcome."""
    targets = {
        column: mixing.TemperatureWeights(exponent)
        for column, exponent in MIXTURE_EXPONENTS.items()
    }
    return mixing.sample_mixture(profile_documents(docs), targets, MIXTURE_TOKEN_SHARE)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`build_balanced_mixture` on the ``documents`` table."""
    return build_balanced_mixture(read_table(spark, sf_dir, "documents")).drop("key")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes, with no growth policy."""
    passthrough_cols = ["doc_id", F.crc32(sanitize_text("text")).alias("text_crc32")]
    sharded = shard_documents(
        read_table(spark, sf_dir, "documents"), SHARDS, carried=passthrough_cols
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    scored = language_model.score_documents(
        docs, ~_in_fold(*LANGUAGE_MODEL_HOLDOUT_FOLD)
    )
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), *scored.columns[2:]
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 3."""
    docs = read_table(spark, sf_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=3, radius=3)
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def _in_fold(n_folds: int, fold_index: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold_index


def _build_predictions(
    docs: DataFrame, score: Column, threshold: float, holdout_fold: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", _in_fold(*holdout_fold).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
