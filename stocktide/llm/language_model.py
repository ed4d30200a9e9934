"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

All training n-grams are counted, with no frequency cutoff. A token's probability starts as its
add-k unigram estimate and is interpolated with the relative frequency under each longer observed
history (Jelinek and Mercer, 1980), giving more weight to more frequent histories. All of these
counts come from probing the filter.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.llm import log_bloom, ngram_store, unigrams
from stocktide.llm.batches import sanitize_text
from stocktide.llm.unigrams import Unigrams, tokenize
from stocktide.llm.words import Words, mix64
from stocktide.session import checkpoint_reliably

# Assume that duplicate n-grams shrink the filter by at most this factor.
_ASSUMED_REPEAT_FACTOR = 4


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters and size limits for partitioning the work.

    Attributes:
        order: the maximum number of tokens in an n-gram.
        even_history: the count at which a history has the same weight as all shorter ones combined.
            Its odds grow only with the cube root of its count, since duplicate texts make counts
            overstate the evidence.
        shard_keys: the approximate maximum number of n-grams counted per filter shard.
        broadcast_bytes: the broadcast threshold for the filter's measured size. Does not affect
            scores.
        block_bytes: the approximate bytes of text whose n-grams are pre-aggregated before a shuffle.
        max_frequent: the maximum number of tokens whose exact counts are broadcast.
    """

    order: int = 2
    even_history: float = 1000
    shard_keys: int = 2**21
    broadcast_bytes: int = 160 * 2**20
    block_bytes: int = 12 * 2**20
    max_frequent: int = unigrams.MAX_FREQUENT_TOKENS


def score_documents(
    docs_df: DataFrame,
    training_condition: Column,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train on the rows matching ``training_condition`` and score the full text of every row.

    Returns doc_id, training, n_tokens (including the end-of-text token), n_known (tokens seen in
    training), train_tokens, and the log10 probability of the text under exact unigram counts
    (base_score) and under the model (score).

    Null text is treated as empty and has only the end-of-text token. Every row is counted and
    returned, including duplicates and rows with null ids. A null ``training_condition`` is treated
    as false. Without training rows, all tokens map to the unknown token and both scores are 0.
    Other columns are ignored, and empty input produces empty output.
    """
    is_training = F.coalesce(training_condition, F.lit(False)).alias("training")
    texts_df = docs_df.select(
        "doc_id", is_training, sanitize_text("text").alias("text")
    )
    token_counts_df = checkpoint_reliably(unigrams.count_tokens(texts_df))
    unigram_model = unigrams.summarize(token_counts_df, settings.max_frequent)
    n_shards = max(
        1, math.ceil(unigram_model.total * settings.order / settings.shard_keys)
    )

    def extract_keys(texts: pa.Array) -> np.ndarray:
        tokens = tokenize(texts)
        return _compute_ngram_keys(
            tokens, tokens.hashes(), settings.order, n_shards
        ).compressed()

    def score_batch(batch: pa.RecordBatch, lookup_levels: Callable) -> pa.RecordBatch:
        tokens = tokenize(batch["text"])
        hashes = tokens.hashes()
        keys = _compute_ngram_keys(tokens, hashes, settings.order, n_shards)
        unique_keys, inverse = np.unique(keys.compressed(), return_inverse=True)
        ngram_counts = np.full(keys.shape, np.nan)
        ngram_counts[~keys.mask] = log_bloom.levels_to_counts(
            lookup_levels(unique_keys)
        )[inverse]
        probs = _compute_token_probabilities(
            ngram_counts, unigram_model, settings.even_history
        )
        passthrough_cols = {"doc_id": batch["doc_id"], "training": batch["training"]}
        scores = {"score": tokens.per_text(np.log10(probs))}
        return pa.record_batch(
            passthrough_cols | unigram_model.tally(tokens, hashes) | scores
        )

    stats_schema = StructType.fromDDL(f"{unigrams.TOKEN_STATS_SCHEMA}, score double")
    schema = StructType(texts_df.schema.fields[:2] + stats_schema.fields)
    shards_df = _try_build_broadcast_filter(
        texts_df.filter("training"), unigram_model.total, extract_keys, settings
    )
    if shards_df is None:
        scored_df = ngram_store.score_with_shuffle(
            texts_df, extract_keys, score_batch, schema, settings.block_bytes
        )
    else:
        scored_df = ngram_store.score_with_broadcast(
            shards_df, texts_df, score_batch, schema
        )

    stats_df = checkpoint_reliably(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )
    train_tokens = F.lit(unigram_model.total).cast("long").alias("train_tokens")
    return unigrams.add_rare_tokens(stats_df, token_counts_df).select(
        "doc_id", "training", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _try_build_broadcast_filter(
    training_df: DataFrame,
    n_tokens: int,
    extract_keys: ngram_store.KeyExtractor,
    settings: ModelSettings,
) -> DataFrame | None:
    """Return the checkpointed filter, or None if it is too large to broadcast.

    The build is skipped if the estimated size is far above the broadcast threshold.
    """
    if (
        log_bloom.estimate_max_bytes(n_tokens * settings.order)
        > _ASSUMED_REPEAT_FACTOR * settings.broadcast_bytes
    ):
        return None
    shards_df = checkpoint_reliably(
        ngram_store.build_filter(training_df, extract_keys, settings.block_bytes)
    )
    size_bytes = shards_df.agg(F.sum(F.length("words"))).first()[0] or 0
    return shards_df if size_bytes <= settings.broadcast_bytes else None


def _compute_ngram_keys(
    tokens: Words, hashes: np.ndarray, order: int, n_shards: int
) -> np.ma.MaskedArray:
    """Return a matrix whose row n - 1 holds the key of the n-gram ending at each token.

    The previous text's end-of-text token serves as the start token. N-grams that would extend
    further back are masked.
    """
    lengths = tokens.per_text()
    positions = np.arange(len(tokens.codes)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    ngram_hashes = [hashes[tokens.codes]]
    for _ in range(1, order):
        ngram_hashes.append(mix64(np.roll(ngram_hashes[-1], 1)) + ngram_hashes[0])
    keys = np.array(ngram_hashes) % (n_shards << log_bloom.SHARD_SHIFT)
    return np.ma.array(keys, mask=np.arange(order)[:, None] > positions + 1)


def _compute_token_probabilities(
    counts: np.ndarray, unigram_model: Unigrams, even_history: float
) -> np.ndarray:
    """Compute each token's interpolated probability from the counts of the n-grams ending at it.

    ``counts`` is NaN where no n-gram of that order ends at the token.
    """
    # A quantised count can exceed the total token count, which would give a probability above 1.
    clipped_counts = np.minimum(counts[0], unigram_model.total)
    probs = unigram_model.probability(clipped_counts)
    for ngram_counts in counts[1:]:
        history_counts = np.roll(clipped_counts, 1)
        # An n-gram can't outnumber its prefix or suffix, so clipping removes most false positives.
        clipped_counts = np.minimum(
            ngram_counts, np.minimum(history_counts, clipped_counts)
        )
        odds = np.cbrt(history_counts / even_history)
        interpolated = (
            probs + odds * clipped_counts / np.maximum(history_counts, 1)
        ) / (1 + odds)
        probs = np.where(
            (history_counts > 0) & ~np.isnan(ngram_counts), interpolated, probs
        )
    return probs
