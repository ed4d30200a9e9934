"""Lexicon and regex labelling functions ("voters") that either flag a text as toxic or abstain.

The built-in voters are hand-written for English. Others are mined from labelled examples to cover
other languages and community-specific insults.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import (
    matrix_to_list_array,
    map_values,
    iter_text_chunks,
    to_matrix,
)
from stocktide.llm.words import Words, tokenize_alphanumeric, mix64, shingle_hashes
from stocktide.session import checkpoint_reliably

# Common abusive English terms, by category.
_LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass halfwit idiot idiotic idiots imbecile moron moronic "
    "morons nitwit stupid",
    "contempt": "clown clowns coward creep freak jerk loser losers lowlife pathetic worthless",
    "disgust": "despicable disgusting repulsive revolting sickening vile",
    "dehumanising": "degenerate filth garbage scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit fuck fucker fucking shit shitty",
}

# Patterns for abusive phrases, in RE2 syntax.
_PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re)? (?:such )?(?:an? )?(?:fool|idiot|joke|moron)\b",
    "threat": r"(?i)\b(?:i will|i'll|going to|gonna) (?:beat|destroy|hurt|kill) you\b",
    "death_wish": r"(?i)\b(?:drop dead|go die|hope you die|kill yourself)\b",
    "dismissal": r"(?i)\b(?:go to hell|i hate you|nobody likes you|screw you|shut up)\b",
    "masked_abuse": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|[i1!]d[i1!]0t|m0r[o0]n|stup[1!]d)\b",
}

_STEM_LENGTHS = (4, 5, 6, 7)

# Mined terms are split across this many voters, so multiple terms in a text yield multiple votes.
_NUM_WORD_VOTERS = 7
_NUM_STEM_VOTERS = 3

# Minimum ratio of a mined term's frequency in toxic texts to its frequency in non-toxic texts.
_MIN_LIFT = 8

# Approximate number of new terms per text, used to correct for multiple comparisons.
_TERMS_PER_TEXT = 100

# Texts longer than this are down-weighted, since any term can occur by chance in a long text.
_SHORT_TEXT_WORDS = 400

# Stem matches needed within _SHORT_TEXT_WORDS words to form a passage; two often occur by chance.
_MIN_PASSAGE_MATCHES = 3

# Text weights are quantised to multiples of 1 / _WEIGHT_SCALE to make sums order-independent.
_WEIGHT_SCALE = 256

# Maximum number of distinct word forms that one text contributes to a stem's count.
_FORMS_PER_TEXT = 3

_NUM_MINHASHES = 4
_SHINGLE_WORDS = 5


class Voters(NamedTuple):
    """Voter definitions: named lexicons, stems (word prefixes) and named regular expressions."""

    words: Mapping[str, Sequence[str]]
    stems: Sequence[str]
    patterns: Mapping[str, str]

    def names(self) -> list[str]:
        """Return all voter names in column order."""
        stem_names = (
            [f"stems_{i}" for i in range(_NUM_STEM_VOTERS)] if self.stems else []
        )
        return [*self.words, *stem_names, *self.patterns]

    def hits(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Count each voter's matches in each text, given the texts' alphanumeric tokens."""
        counts = _count_word_hits(words, list(self.words.values()))
        counts += _count_stem_hits(words, self.stems) if self.stems else []
        counts += [
            pc.count_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(counts)


BUILTIN_VOTERS = Voters(
    {name: terms.split() for name, terms in _LEXICONS.items()}, [], _PATTERNS
)


def with_mined_voters(voters: Voters, examples: DataFrame, max_terms: int) -> Voters:
    """Add voters for the ``max_terms`` words and stems most associated with toxic examples.

    ``examples`` is a bounded sample of rows (doc_id, text, toxic) without nulls.
    """
    n_words = F.greatest(
        F.regexp_count("text", F.lit(r"\S+")), F.lit(_SHORT_TEXT_WORDS)
    )
    weight = F.ceil(_WEIGHT_SCALE * _SHORT_TEXT_WORDS / n_words) / _WEIGHT_SCALE
    deduplicated = _drop_near_duplicate_examples(examples.withColumn("weight", weight))
    toxic_weight = F.sum(F.when(F.col("toxic"), F.col("weight")))
    n_texts, toxic_rate = deduplicated.agg(
        F.count("*"), toxic_weight / F.sum("weight")
    ).first()
    if toxic_rate in (None, 1):
        return voters
    schema = "term string, stem boolean, bad double, good double"
    partial_counts = deduplicated.select("text", "toxic", "weight").mapInArrow(
        _count_terms, schema
    )
    term_counts = partial_counts.groupBy("term", "stem").agg(
        *(F.sum(name).alias(name) for name in ("bad", "good"))
    )
    toxic_count = F.col("bad")
    non_toxic_count = F.col("good")
    log_likelihood_ratio = sum(
        F.when(
            observed > 0,
            observed * F.log(observed / (prior * (toxic_count + non_toxic_count))),
        ).otherwise(0)
        for observed, prior in [
            (toxic_count, toxic_rate),
            (non_toxic_count, 1 - toxic_rate),
        ]
    )
    high_lift_terms = term_counts.filter(
        toxic_count / toxic_rate >= _MIN_LIFT * non_toxic_count / (1 - toxic_rate)
    )
    significant_terms = high_lift_terms.filter(
        log_likelihood_ratio >= math.log(_TERMS_PER_TEXT * n_texts)
    )
    top_terms = significant_terms.orderBy(
        log_likelihood_ratio.desc(), "term", "stem"
    ).take(max_terms)
    lexicons = _split_round_robin(
        "mined_words", [row.term for row in top_terms if not row.stem], _NUM_WORD_VOTERS
    )
    stems = [row.term for row in top_terms if row.stem]
    return Voters(
        {**voters.words, **lexicons}, [*voters.stems, *stems], voters.patterns
    )


def _count_word_hits(
    words: Words, lexicons: Sequence[Sequence[str]]
) -> list[np.ndarray]:
    """Count the matching words in each text, for each lexicon."""
    matches = words.only(
        _is_in_terms(words.distinct, [term for terms in lexicons for term in terms])
    )
    return [
        matches.per_text(_is_in_terms(matches.distinct, terms)[matches.codes])
        for terms in lexicons
    ]


def _count_stem_hits(words: Words, stems: Sequence[str]) -> list[np.ndarray]:
    """Count the words in each text that start with a stem, for each stem voter.

    Matches are assigned to voters by the hash of the full word, so different forms of one stem can
    yield multiple votes. Benign words also share stems, so in a long text with sparse matches, only
    those clustered in a passage are counted. The passage can be anywhere in the text.
    """
    prefixes_by_length = (
        pc.utf8_slice_codeunits(words.distinct, 0, n) for n in _STEM_LENGTHS
    )
    has_stem = np.logical_or.reduce(
        [_is_in_terms(prefixes, stems) for prefixes in prefixes_by_length]
    )
    matches = words.only(has_stem)
    is_dense = (
        matches.once_per_text().per_text() * _SHORT_TEXT_WORDS >= words.per_text()
    )
    positions = np.flatnonzero(has_stem[words.codes])
    should_count = is_dense[matches.owners] | _is_in_passage(positions, matches.owners)
    voter_ids = (matches.hashes() % _NUM_STEM_VOTERS)[matches.codes]
    return [
        matches.per_text((voter_ids == voter_id) & should_count)
        for voter_id in range(_NUM_STEM_VOTERS)
    ]


def _is_in_passage(positions: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Flag matches whose word position falls in a sliding window containing enough matches."""
    windows = np.arange(len(positions) - _MIN_PASSAGE_MATCHES + 1)[:, None] + range(
        _MIN_PASSAGE_MATCHES
    )
    first, last = windows[:, 0], windows[:, -1]
    is_passage = (positions[last] - positions[first] < _SHORT_TEXT_WORDS) & (
        text_indices[first] == text_indices[last]
    )
    return np.bincount(windows[is_passage].ravel(), minlength=len(positions)) > 0


def _is_in_terms(values: pa.Array, terms: Sequence[str]) -> np.ndarray:
    return np.array(pc.is_in(values, pa.array(terms, values.type)))


def _split_round_robin(
    prefix: str, terms: list[str], n_voters: int
) -> dict[str, list[str]]:
    return {
        f"{prefix}_{i}": terms[i::n_voters] for i in range(min(n_voters, len(terms)))
    }


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share a MinHash with an example that has a lower ``doc_id``.

    Otherwise every rare word in a frequently reposted toxic text would appear to be toxic.
    """
    hashes = map_values("text", _compute_minhashes, "array<long>").alias("hashes")
    hashed_examples = checkpoint_reliably(examples.select("*", hashes))
    signatures = hashed_examples.select("doc_id", "hashes").toArrow().sort_by("doc_id")
    if not len(signatures):
        return hashed_examples
    first_indices = [
        np.unique(column, return_index=True)[1]
        for column in to_matrix(signatures["hashes"]).T
    ]
    is_original = (
        np.bincount(np.concatenate(first_indices), minlength=len(signatures))
        == _NUM_MINHASHES
    )
    original_ids = examples.sparkSession.createDataFrame(
        signatures.select(["doc_id"]).filter(is_original)
    )
    return hashed_examples.join(F.broadcast(original_ids), "doc_id", "left_semi")


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    seeds = np.arange(_NUM_MINHASHES, dtype=np.uint64)[:, None]
    signatures = [
        mix64(shingle_hashes(text, _SHINGLE_WORDS) + seeds).min(
            axis=1, initial=2**64 - 1
        )
        for text in texts.to_pylist()
    ]
    return matrix_to_list_array(np.array(signatures).view(np.int64))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield weighted counts of the toxic and non-toxic texts containing each word and stem."""
    for batch in iter_text_chunks(batches):
        words = tokenize_alphanumeric(batch["text"]).once_per_text()
        is_toxic = np.array(batch["toxic"])
        weights = batch["weight"].to_numpy()
        for stem_length in (None, *_STEM_LENGTHS):
            encoded = pc.utf8_slice_codeunits(
                words.distinct, 0, stem_length
            ).dictionary_encode()
            text_indices, codes, n_forms = words.tally(
                encoded.indices.to_numpy()[words.codes]
            )
            terms = encoded.dictionary
            term_weights = weights[text_indices] * np.minimum(n_forms, _FORMS_PER_TEXT)
            counts = {
                "term": terms,
                "stem": np.full(len(terms), stem_length is not None),
                "bad": np.bincount(
                    codes, term_weights * is_toxic[text_indices], len(terms)
                ).astype(float),
                "good": np.bincount(
                    codes, term_weights * ~is_toxic[text_indices], len(terms)
                ).astype(float),
            }
            yield pa.record_batch(counts).filter(
                pc.utf8_length(terms).to_numpy() >= (stem_length or 0)
            )
