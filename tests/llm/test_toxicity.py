"""Test the label model on simulated votes and the toxicity classifier on unlabeled documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stocktide.llm.label_model import fit_label_model
from stocktide.llm.toxicity import drop_toxic, fit_toxicity
from stocktide.llm.toxicity_voters import Voters, with_mined_voters
from stocktide.llm.words import tokenize_alphanumeric
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# The abusive text in these tests is synthetic; the slang is not in any lexicon and must be learned.
INSULTS = ["idiot", "loser", "scum", "disgusting", "shut up", "you moron"]
SLANG = ["quaxil", "jorwhy", "yecchu", "whoxxa", "xuqqoy"]
INFLECTED = [
    f"wyxq{vowel}{consonant}" for vowel in "aeiou" for consonant in "bdfgklmnprst"
]


def generate_toxic_text(seed, terms):
    return f"{generate_text(seed, 60)} {', '.join(random.Random(seed).sample(terms, 3)).upper()}!"


def test_label_model_recovers_accuracies_and_voter_dependency_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(40_000) < 0.2
    rates = np.where(
        is_toxic[:, None], [0.7, 0.6, 0.5, 0.6, 0.4], [0.02, 0.05, 0.01, 0.03, 0.1]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] & (rng.random(len(votes)) < 0.9)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.positive_share == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [is_toxic[mask].mean() for mask in votes.T], abs=0.02
    )
    assert model.parents.tolist() == [0, 1, 2, 3, 4, 4]
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.02
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]]) > 0
    )
    assert p_correlated < 0.1 and p_independent > 0.9


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on 400 documents (20% toxic) plus 20 near-duplicates of one toxic document."""
    terms = {0: SLANG, 1: INSULTS}
    rows = [
        (
            n,
            (
                generate_toxic_text(n, terms[n % 10])
                if n % 10 < 2
                else generate_text(n, 60)
            ),
        )
        for n in range(400)
    ]
    rows += [
        (400 + n * 10, f"{generate_toxic_text(0, SLANG)} Marmalade {n}")
        for n in range(20)
    ]
    labels = [(n, int(n % 10 < 2)) for n, _ in rows if n >= 150] + [
        (None, 1),
        (5, None),
        (-1, 1),
    ]
    docs = create_documents_df(
        spark, rows + [(None, *row[1:]) for row in EDGE_CASE_ROWS], clashing=True
    )
    return fit_toxicity(docs, spark.createDataFrame(labels * 2, LABELS_SCHEMA))


def test_classifies_unseen_documents(spark, model):
    toxic_texts = [
        generate_toxic_text(n, terms)
        for n in range(1000, 1020)
        for terms in (SLANG, INSULTS)
    ]
    toxic_texts.append(f"{generate_text(1, 3000)} {generate_toxic_text(2, INSULTS)}")
    clean_texts = [f"{generate_text(n, 60)} Marmalade." for n in range(1000, 1100)]
    docs = create_documents_df(spark, enumerate(toxic_texts + clean_texts))
    assert collect_sorted_rows(drop_toxic(docs, model), "text") == sort_rows(
        (text,) for text in clean_texts
    )


def test_mines_slang_but_not_words_inflated_by_duplicates(model):
    mined_terms = {
        term
        for name, terms in model.voters.words.items()
        if "mined" in name
        for term in terms
    }
    assert set(SLANG) <= mined_terms and "marmalade" not in mined_terms


def test_mines_stem_but_not_common_words_from_three_short_texts(spark):
    rows = [(n, generate_toxic_text(n, INFLECTED), True) for n in range(3)]
    rows += [(n, generate_text(n, 5000), False) for n in range(3, 100)] + [
        (100, "", False)
    ]
    examples_df = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    mined_voters = with_mined_voters(Voters({}, [], {}), examples_df, max_terms=100)
    assert mined_voters == Voters({}, ["wyxq"], {})


def test_inflections_vote_separately_and_isolated_match_in_long_text_is_ignored():
    texts = pa.array(
        [" ".join(INFLECTED), "Wyxqab!", f"{generate_text(1, 900)} wyxqab quaxil", ""]
    )
    voters = Voters({"slang": SLANG}, ["wyxq"], {})
    votes = voters.hits(texts, tokenize_alphanumeric(texts)) > 0
    assert votes.shape[1] == len(voters.names())
    assert votes[:, 0].tolist() == [False, False, True, False]
    assert votes[:, 1:].sum(axis=1).tolist() == [3, 1, 0, 0]
    assert not voters.hits(texts[3:], tokenize_alphanumeric(texts[3:])).any()


def test_stem_voters_detect_passage_regardless_of_position_and_text_length():
    filler = "calm " * 15_000
    passage = " ".join(INFLECTED[:30])
    cases = [
        (f"{passage} {filler}", 30),
        (f"{filler} {passage} {filler}", 30),
        (f"{filler} {passage}", 30),
        ("wyxqab calm " * 7_000, 7_000),
        (f"wyxqab {filler} wyxqab {'calm ' * 397} wyxqed wyxqed", 3),
        (f"{filler} wyxqab {'calm ' * 398} wyxqed wyxqed", 0),
        (f"wyxqab {filler}", 0),
    ]
    texts = pa.array(text for text, _ in cases)
    hits = Voters({}, ["wyxq"], {}).hits(texts, tokenize_alphanumeric(texts))
    assert hits.sum(axis=1).tolist() == [expected for _, expected in cases]


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(docs)
    assert (
        collect_sorted_rows(docs.filter("doc_id <= 3").select(model.score("text")))
        == [(0.0,)] * 3
    )


def test_built_in_voters_detect_toxicity_without_labels(spark):
    rows = [
        (n, generate_text(n, 60) if n % 5 else generate_toxic_text(n, INSULTS))
        for n in range(200)
    ]
    docs = create_documents_df(spark, rows)
    label_free_model = fit_toxicity(
        docs, spark.createDataFrame([], LABELS_SCHEMA), sample_rows=50
    )
    assert collect_sorted_rows(
        drop_toxic(docs, label_free_model), "doc_id"
    ) == sort_rows((n,) for n, _ in rows if n % 5)


def test_model_fit_on_empty_corpus_flags_nothing(spark):
    untrained_model = fit_toxicity(
        create_documents_df(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    assert (
        drop_toxic(
            create_documents_df(spark, [(1, generate_toxic_text(1, INSULTS))]),
            untrained_model,
        ).count()
        == 1
    )
