"""Exact token counts and an add-k smoothed unigram baseline for language model scores.

Frequent tokens are looked up in a small broadcast table, and the rest through a join. This keeps
hot keys out of the join and avoids skew. Tokens are identified by their 64-bit hashes.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import iter_text_chunks, to_list_array
from stocktide.llm.words import Words, tokenize_whitespace

SMOOTHING_PSEUDOCOUNT = 0.1

TOKEN_STATS_SCHEMA = "n_tokens long, n_known long, base_score double, rare array<long>"

# Frequent tokens have a relative frequency above 1 / MAX_FREQUENT_TOKENS, which caps their number.
MAX_FREQUENT_TOKENS = 2**22


def tokenize(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, split on whitespace and append an empty end-of-text token."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    end_offsets = np.cumsum(words.per_text())
    return Words(
        pa.concat_arrays([words.distinct, pa.array([""], words.distinct.type)]),
        np.insert(words.codes, end_offsets, len(words.distinct)),
        np.insert(words.owners, end_offsets, np.arange(len(texts))),
        len(texts),
    )


class Unigrams(NamedTuple):
    """Training token count, vocabulary size, and sorted hashes and counts of frequent tokens."""

    total: int
    distinct: int
    frequent: Broadcast

    def probability(self, counts: np.ndarray | float) -> np.ndarray | float:
        """Return the smoothed probability for a token count. Unknown tokens share one OOV entry."""
        return (counts + SMOOTHING_PSEUDOCOUNT) / (
            self.total + SMOOTHING_PSEUDOCOUNT * (self.distinct + 1)
        )

    def tally(
        self, tokens: Words, hashes: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Compute ``TOKEN_STATS_SCHEMA`` columns per text, treating ``rare`` tokens as unknown."""
        frequent_hashes, frequent_counts = self.frequent.value
        hashes = hashes.view(np.int64)
        indices = np.searchsorted(frequent_hashes, hashes)
        is_frequent = frequent_hashes[indices] == hashes
        counts = frequent_counts[indices] * is_frequent
        is_rare = ~is_frequent[tokens.codes]
        return {
            "n_tokens": tokens.per_text(),
            "n_known": tokens.per_text((counts > 0)[tokens.codes]).astype(np.int64),
            "base_score": tokens.per_text(
                np.log10(self.probability(counts))[tokens.codes]
            ),
            "rare": to_list_array(
                hashes[tokens.codes[is_rare]], tokens.per_text(is_rare)
            ),
        }


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return each ``token``'s training ``count`` and total ``uses`` in rows (text, training)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            tokens = tokenize(batch["text"])
            training_codes = tokens.codes[np.array(batch["training"])[tokens.owners]]
            training_counts, total_counts = (
                np.bincount(codes, minlength=len(tokens.distinct))
                for codes in (training_codes, tokens.codes)
            )
            hashes = tokens.hashes().view(np.int64)
            yield pa.record_batch(
                {"token": hashes, "count": training_counts, "uses": total_counts}
            )

    partial_counts = texts.select("text", "training").mapInArrow(
        count_partition, "token long, count long, uses long"
    )
    return partial_counts.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in ("count", "uses"))
    )


def summarize(counts: DataFrame, max_frequent: int = MAX_FREQUENT_TOKENS) -> Unigrams:
    """Build the unigram model used by tasks from a materialised :func:`count_tokens` result."""
    totals = counts.agg(
        F.sum("count"), F.count_if(F.col("count") > 0), F.sum("uses")
    ).first()
    n_training_tokens, vocab_size, n_tokens = (value or 0 for value in totals)
    frequent = (
        counts.filter(F.col("uses") > n_tokens / max_frequent)
        .toArrow()
        .sort_by("token")
    )
    # Append a sentinel so that searchsorted always returns a valid index.
    hashes = np.append(frequent["token"].to_numpy(), np.iinfo(np.int64).max)
    lookup = hashes, np.append(frequent["count"].to_numpy(), 0)
    return Unigrams(
        n_training_tokens,
        vocab_size,
        counts.sparkSession.sparkContext.broadcast(lookup),
    )


def add_rare_tokens(token_stats: DataFrame, counts: DataFrame) -> DataFrame:
    """Add rare-token contributions to materialised token stats, uniquely keyed by ``row``."""
    rare_tokens = token_stats.select("row", F.explode("rare").alias("token"))
    score_delta = F.log10(F.col("count") + SMOOTHING_PSEUDOCOUNT) - math.log10(
        SMOOTHING_PSEUDOCOUNT
    )
    known_tokens = rare_tokens.join(counts.filter("count > 0"), "token")
    corrections = known_tokens.groupBy("row").agg(
        F.count("*").alias("more"), F.sum(score_delta).alias("gain")
    )
    updated_columns = {
        "n_known": F.col("n_known") + F.zeroifnull("more"),
        "base_score": F.col("base_score") + F.zeroifnull("gain"),
    }
    joined = token_stats.drop("rare").join(corrections, "row", "left")
    return joined.withColumns(updated_columns).drop("row", "more", "gain")
