"""Toxicity scoring trained with weak supervision (Ratner et al., 2017).

1. Lexicon and regex labelling functions ("voters") vote on every document
   (:mod:`stocktide.llm.toxicity_voters`).
2. Spark counts each vote combination, and a generative label model estimates voter accuracies and
   correlations from those counts (:mod:`stocktide.llm.label_model`).
3. A logistic regression is trained on the label model's posteriors. It uses hashed bag-of-words
   features and per-voter hit counts, so it can generalise beyond the individual voters.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import (
    matrix_to_list_array,
    map_values,
    iter_text_chunks,
    to_list_array,
    to_matrix,
    sanitize_text,
)
from stocktide.llm.fitting import minimise, sigmoid, softplus
from stocktide.llm.frames import bounded_sample, document_key
from stocktide.llm.label_model import LabelModel, fit_label_model
from stocktide.llm.toxicity_voters import BUILTIN_VOTERS, Voters, with_mined_voters
from stocktide.llm.words import tokenize_alphanumeric
from stocktide.session import checkpoint_reliably

TOXICITY_THRESHOLD = 0.5

# Bounds the table of vote combinations to at most 3 * 2**_MAX_VOTERS rows.
_MAX_VOTERS = 20

_WORD_HASH_BUCKETS = 2**14

# L2 regularisation strength, relative to the loss summed over the training documents.
_L2_PENALTY = 0.2


class Features(NamedTuple):
    """Dense voter features and sparse hashed word features for a batch of texts.

    Each text has one row in ``signals`` and ``n_slots`` consecutive bucket indices in ``slots``.
    """

    signals: np.ndarray
    slots: np.ndarray
    n_slots: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's log odds. ``weights`` covers the hash buckets, then the signals."""
        has_words = self.n_slots > 0
        sums = np.zeros(len(has_words))
        offsets = (np.cumsum(self.n_slots) - self.n_slots)[has_words]
        sums[has_words] = np.add.reduceat(weights[self.slots], offsets)
        return self._scaled(sums) + (self.signals * weights[_WORD_HASH_BUCKETS:]).sum(
            axis=1
        )

    def gradient(self, margin_grads: np.ndarray) -> np.ndarray:
        """Backpropagate the loss gradient from the margins to the weights."""
        entry_grads = np.repeat(self._scaled(margin_grads), self.n_slots)
        bucket_grads = np.bincount(self.slots, entry_grads, _WORD_HASH_BUCKETS)
        return np.concatenate([bucket_grads, margin_grads @ self.signals])

    def _scaled(self, values: np.ndarray) -> np.ndarray:
        return values / np.sqrt(np.maximum(self.n_slots, 1))


class ToxicityModel(NamedTuple):
    """A fitted toxicity model: voters, label model and classifier weights."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, or 0 if it is null or has no words.

        The full text is scored, regardless of its length.
        """
        voters, weights = self.voters, self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _extract_features(voters, texts)
            return pa.array(sigmoid(features.margins(weights)) * (features.n_slots > 0))

        return map_values(sanitize_text(text), score_batch, "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters = BUILTIN_VOTERS,
    sample_rows: int = 5_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` (doc_id, text) with partial ``labels`` (doc_id, toxic).

    Null labels and labels without a matching document are ignored; conflicting labels resolve to
    toxic. With no labels, only the given voters are used. With no documents, the model classifies
    nothing as toxic. Duplicate rows each count, and rows with a null id are treated as unlabelled.
    Other columns are ignored.

    Args:
        voters: up to ten base voters. Up to ten more are mined from the labelled documents.
        sample_rows: maximum sample size per class for term mining, and per stratum (documents with
            and without votes) for classifier training. The label model is always fitted on all
            documents.
        max_terms: maximum number of words and stems to mine.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = checkpoint_reliably(
        doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    examples = _with_texts(
        docs,
        _sample_balanced(doc_labels, "doc_id", F.col("toxic"), sample_rows),
        "doc_id",
    )
    voters = with_mined_voters(voters, examples, max_terms)
    if len(voters.names()) > _MAX_VOTERS:
        raise ValueError(f"more than {_MAX_VOTERS} voters: {voters.names()}")

    doc_votes = docs.select("doc_id", document_key(), _vote_mask(voters).alias("votes"))
    label = F.col("toxic").cast("double").alias("label")
    doc_votes = checkpoint_reliably(
        doc_votes.join(doc_labels, "doc_id", "left").select("key", "votes", label)
    )
    vote_counts = doc_votes.groupBy("votes", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = _unpack_votes(vote_counts["votes"], voters)
    counts = vote_counts["count"].to_numpy()
    label_model = fit_label_model(votes, counts, vote_counts["label"].to_numpy())

    train_docs = _with_texts(
        docs, _sample_balanced(doc_votes, "key", F.col("votes") > 0, sample_rows), "key"
    )
    stratum_sizes = np.bincount(votes.any(axis=1), counts, 2)
    return ToxicityModel(
        voters, label_model, _train(train_docs, voters, label_model, stratum_sizes)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold, preserving columns and duplicates."""
    return docs.filter(model.score("text") < threshold)


def _sample_balanced(
    df: DataFrame, key_col: str, condition: Column, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows per outcome of ``condition``, so a rare class is represented."""
    positives, negatives = (
        bounded_sample(df.filter(predicate), key_col, limit)
        for predicate in (condition, ~condition)
    )
    return positives.union(negatives)


def _with_texts(docs: DataFrame, sample: DataFrame, join_key: str) -> DataFrame:
    """Join the document text onto each row of a bounded sample."""
    texts = docs.select("doc_id", document_key(), "text").select(join_key, "text")
    joined = texts.join(F.broadcast(sample), join_key)
    return joined.groupBy(*sample.columns).agg(
        sanitize_text(F.max("text")).alias("text")
    )


def _vote_mask(voters: Voters) -> Column:
    """Return a bitmask with one bit set for each voter that matches the text."""

    def compute_masks(texts: pa.Array) -> pa.Array:
        votes = voters.hits(texts, tokenize_alphanumeric(texts)) > 0
        return pa.array(votes @ (1 << np.arange(votes.shape[1])))

    return map_values(sanitize_text("text"), compute_masks, "long")


def _unpack_votes(masks: pa.ChunkedArray, voters: Voters) -> np.ndarray:
    return masks.to_numpy()[:, None] >> np.arange(len(voters.names())) & 1 == 1


def _extract_features(voters: Voters, texts: pa.Array) -> Features:
    words = tokenize_alphanumeric(texts)
    text_indices, buckets, _ = words.tally(
        (words.hashes() % _WORD_HASH_BUCKETS)[words.codes]
    )
    signals = _compute_signals(voters.hits(texts, words), words.per_text())
    return Features(signals, buckets, np.bincount(text_indices, minlength=len(texts)))


def _compute_signals(hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the dense features from voter hit counts.

    The columns are log-scaled per-voter hits, total hits and hit density, followed by indicators
    for at least one and at least two votes, and an intercept.
    """
    total_hits = hits.sum(axis=1)
    n_votes = (hits > 0).sum(axis=1)
    hit_stats = np.column_stack(
        [hits, total_hits, 1000 * total_hits / np.maximum(n_words, 1)]
    )
    return np.column_stack(
        [np.log1p(hit_stats), n_votes >= 1, n_votes >= 2, np.ones(len(hits))]
    )


def _train(
    train_docs: DataFrame,
    voters: Voters,
    label_model: LabelModel,
    stratum_sizes: np.ndarray,
) -> np.ndarray:
    """Fit the classifier weights. ``stratum_sizes`` counts all documents without and with votes."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            signals, buckets, n_buckets = _extract_features(voters, batch["text"])
            yield (
                batch.select(["key", "votes", "label"])
                .append_column("signals", matrix_to_list_array(signals))
                .append_column(
                    "slots", to_list_array(buckets.astype(np.int16), n_buckets)
                )
            )

    schema = "key string, votes long, label double, signals array<double>, slots array<short>"
    sample = train_docs.mapInArrow(featurize, schema).toArrow().sort_by("key")
    no_vote_signals = _compute_signals(np.zeros((1, len(voters.names()))), np.zeros(1))[
        0
    ]
    initial_weights = np.concatenate(
        [np.zeros(_WORD_HASH_BUCKETS), -3 * no_vote_signals]
    )
    if not len(sample):
        return initial_weights

    buckets = pc.list_flatten(sample["slots"])
    n_buckets = pc.list_value_length(sample["slots"])
    signals = to_matrix(sample["signals"])
    features = Features(
        signals, buckets.to_numpy().astype(np.intp), n_buckets.to_numpy()
    )
    votes = _unpack_votes(sample["votes"], voters)
    labels = sample["label"].to_numpy()
    posteriors = np.where(np.isnan(labels), label_model.posterior(votes), labels)
    stratum = votes.any(axis=1).astype(int)
    sample_weights = (
        stratum_sizes[stratum] / np.bincount(stratum)[stratum] / stratum_sizes.sum()
    )
    penalty = _L2_PENALTY / len(sample)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.margins(weights)
        delta = weights - initial_weights
        loss = sample_weights @ (softplus(margins) - posteriors * margins) + penalty * (
            delta @ delta
        )
        margin_grads = sample_weights * (sigmoid(margins) - posteriors)
        return loss, features.gradient(margin_grads) + 2 * penalty * delta

    return minimise(loss_and_gradient, initial_weights)
