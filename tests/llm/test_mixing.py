"""Test raking against hand-computed tables, and samples against their target distributions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktide.llm.mixing import TargetWeights, TemperatureWeights, sample_mixture
from stocktide.llm.queries import build_balanced_mixture
from stocktide.llm.topics import profile_documents
from stocktide.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

UNIFORM_WEIGHTS = [1, 1]


def expected_tokens(mixture_df):
    return np.array(
        [
            row.n_tokens * row.probability
            for row in mixture_df.orderBy("doc_id").collect()
        ]
    )


def compute_raked_token_counts(spark, token_counts, axis_weights, budget, **options):
    """Return the expected sampled token count per cell, given target weights for each axis."""
    rows = [
        (n, int(token_counts[index]), *index)
        for n, index in enumerate(np.ndindex(token_counts.shape))
    ]
    targets = {
        f"column{n}": TargetWeights(dict(enumerate(weights)))
        for n, weights in enumerate(axis_weights)
    }
    profiles_df = spark.createDataFrame(rows, ["doc_id", "n_tokens", *targets])
    mixture_df = sample_mixture(
        profiles_df, targets, budget / int(token_counts.sum()), **options
    )
    return expected_tokens(mixture_df).reshape(token_counts.shape)


@pytest.mark.parametrize("local_cells, broadcast_bytes", [(4, 2**26), (3, 1)])
def test_raking_matches_both_marginals_and_preserves_odds_ratio(
    spark, settings, local_cells, broadcast_bytes
):
    settings(BROADCAST_BYTES_SETTING, broadcast_bytes)
    token_counts = np.array([[800, 200], [100, 100]])
    allocation = compute_raked_token_counts(
        spark,
        token_counts,
        [UNIFORM_WEIGHTS, UNIFORM_WEIGHTS],
        60,
        local_cells=local_cells,
    )
    assert allocation == pytest.approx(np.array([[20, 10], [10, 20]]))


@pytest.mark.parametrize("local_cells", [0, 4])
def test_redistributes_shortfall_from_exhausted_category(spark, local_cells):
    token_counts = np.array([1000, 10, 500, 0])
    allocation = compute_raked_token_counts(
        spark, token_counts, [[1, 1, 0, 1]], 300, local_cells=local_cells
    )
    assert allocation == pytest.approx([290, 10, 0, 0])


def test_conflicting_targets_favour_first_column(spark, caplog):
    allocation = compute_raked_token_counts(
        spark, np.diag([1000, 1000]), [[3, 1], UNIFORM_WEIGHTS], 400
    )
    assert (
        allocation.sum(axis=1) == pytest.approx([300, 100])
        and "contradict" in caplog.text
    )


@pytest.mark.parametrize("budget", [0, 1010])
def test_handles_zero_and_full_token_budget(spark, budget):
    assert compute_raked_token_counts(
        spark, np.array([1000, 10]), [UNIFORM_WEIGHTS], budget
    ).sum() == pytest.approx(budget)


def test_sample_matches_three_marginals_regardless_of_partitioning(spark):
    profiles_df = with_conflicting_columns(spark.range(60_000)).withColumns(
        {
            "doc_id": F.col("id"),
            "n_tokens": F.expr("50 + id % 101"),
            "source": F.expr(
                "elt(least(pmod(hash(id, 1), 6), 2) + 1, 'books', null, 'web')"
            ),
            "lang": F.expr(
                "if(pmod(hash(id, 2), if(source = 'web', 5, 2)) = 0, 'de', 'en')"
            ),
            "topic": F.expr("pmod(hash(id, 3), 3)"),
        }
    )
    shares = {
        "source": {"books": 0.4, "web": 0.5, None: 0.1},
        "lang": {"de": 0.5, "en": 0.5},
        "topic": {0: 0.2, 1: 0.3, 2: 0.5},
    }
    targets = {
        "source": TargetWeights({"books": 4, "web": 5}, others=1),
        "lang": TargetWeights(shares["lang"]),
        "topic": TargetWeights(shares["topic"]),
    }
    mixture_df = sample_mixture(profiles_df, targets, 0.2)
    sample = mixture_df.where("sampled").select("n_tokens", *shares).toPandas()
    assert sample.n_tokens.sum() == pytest.approx(0.2 * 100 * 60_000, rel=0.03)
    for column, expected in shares.items():
        for value, share in expected.items():
            n_tokens = sample.n_tokens[sample[column].isin([value])].sum()
            assert n_tokens / sample.n_tokens.sum() == pytest.approx(share, abs=0.015)
    assert sample_mixture(profiles_df.repartition(3), targets, 0.2).where(
        "sampled"
    ).count() == len(sample)


def test_temperature_sampling_upweights_rare_values_but_not_nulls(spark):
    rows = [("a", 64), ("b", 9), ("b", 7), ("c", 4), ("d", 0), (None, 12)]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    profiles_df = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, n_tokens long"
    )
    allocation = expected_tokens(
        sample_mixture(profiles_df, {"lang": TemperatureWeights(0.5)}, 16 / 96)
    )
    assert allocation == pytest.approx([8, 4 * 9 / 16, 4 * 7 / 16, 2, 0, 2])


def test_meets_per_source_targets_at_high_cardinality(spark):
    profiles_df = spark.range(5000).selectExpr(
        "id doc_id", "id source", "1000 + id n_tokens"
    )
    allocation = expected_tokens(
        sample_mixture(profiles_df, {"source": TemperatureWeights(0)}, 0.1)
    )
    assert allocation == pytest.approx(np.full(5000, 349.95))


def test_topics_are_independent_of_language(spark):
    topic_texts = [
        " ".join(f"{name}{n}" for n in range(40)) for name in ("sport", "music")
    ]
    languages = ["en", "de", None]
    rows = [
        (
            n,
            f"{generate_text(n, 60, str(languages[n % 3]))} {topic_texts[n % 2]}",
            languages[n % 3],
            "web",
        )
        for n in range(120)
    ]
    profiles_df = profile_documents(create_documents_df(spark, rows), topics=2)
    groups = collect_sorted_rows(
        profiles_df.groupBy("topic", F.col("doc_id") % 2, "n_tokens").count()
    )
    assert [(row[0], *row[2:]) for row in groups] == [(0, 100, 60), (1, 100, 60)]


def test_edge_case_rows_get_valid_probabilities_targeting_half_the_tokens(spark):
    rows = build_balanced_mixture(
        create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.probability <= 1 for row in rows
    )
    assert not any(row.sampled for row in rows if not row.n_tokens)
    assert len({row for row in rows if row.doc_id == 8}) == 1
    expected = sum(row.n_tokens * row.probability for row in rows)
    assert expected == pytest.approx(sum(row.n_tokens for row in rows) / 2, rel=1e-3)


def test_empty_input_returns_no_rows(spark):
    assert build_balanced_mixture(create_documents_df(spark, [])).isEmpty()
