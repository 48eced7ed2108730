"""Tests that raked sampling probabilities and the resulting samples match every target marginal."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from subtide.llm import jobs
from subtide.llm.mixing import raking
from subtide.llm.mixing.balance import balance_report, sample_balanced
from subtide.llm.mixing.raking import (
    fit_mixture,
    rake,
    sample_mixture,
    temperature_scaled_targets,
)
from subtide.llm.mixing.topics import fit_topics, with_profiles, with_topics
from subtide.operators.frames import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    TextGenerator,
    make_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

TOKEN_COUNT_SCHEMA = "doc_id long, source string, lang string, topic int, tokens long"
TARGETS = {
    "source": {"web": 0.4, "books": 0.35, "code": 0.25},
    "lang": {"ka": 0.5, "sh": 0.3},
    "topic": {"0": 0.6, "1": 0.4},
}


@pytest.fixture(scope="module")
def counted(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(30_000):
        source = rng.choice(["web"] * 6 + ["books", "code"])
        lang = rng.choice(["ka"] * (6 if source == "web" else 1) + ["sh", "ou", None])
        rows.append(
            (
                doc_id,
                source,
                lang,
                int(rng.random() < (0.7 if lang == "sh" else 0.3)),
                rng.randint(1, 200),
            )
        )
    return with_conflicting_columns(create_local_df(spark, rows, TOKEN_COUNT_SCHEMA))


def compute_weighted_shares(pdf, dimension, weights):
    return (weights.groupby(pdf[dimension].astype(str)).sum() / weights.sum()).to_dict()


def test_raking_matches_marginals_and_preserves_odds_ratio():
    marginals = [np.array([0.5, 0.5])] * 2
    raked, gap = rake(
        np.array([40.0, 10, 20, 20]),
        [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])],
        marginals,
    )
    assert raked == pytest.approx([1 / 3, 1 / 6, 1 / 6, 1 / 3]) and gap < 1e-9


def test_expected_and_sampled_tokens_match_all_marginals(counted):
    mixture = fit_mixture(counted, TARGETS, "tokens")
    pdf = (
        sample_mixture(counted, mixture)
        .select(*TARGETS, "tokens", "probability", "sampled")
        .toPandas()
    )
    assert pdf.probability.max() == pytest.approx(1)
    assert (pdf.tokens * pdf.probability).sum() == pytest.approx(
        mixture.expected_tokens
    )
    for dimension, target_shares in TARGETS.items():
        for column, tolerance in (("probability", 1e-8), ("sampled", 0.015)):
            actual_shares = compute_weighted_shares(
                pdf, dimension, pdf.tokens * pdf[column]
            )
            assert {
                value: actual_shares[value] for value in target_shares
            } == pytest.approx(target_shares, abs=tolerance)


def test_sample_meets_token_budget_and_is_deterministic_per_seed(counted):
    def collect_sample(df, seed):
        mixture = fit_mixture(df, TARGETS, "tokens", token_budget=300_000)
        return dict(
            sample_mixture(df, mixture, seed)
            .where("sampled")
            .select("doc_id", "tokens")
            .collect()
        )

    baseline = collect_sample(counted, 0)
    assert sum(baseline.values()) == pytest.approx(300_000, rel=0.06)
    assert (
        baseline
        == collect_sample(counted.repartition(3), 0)
        != collect_sample(counted, 1)
    )


def test_temperature_scales_non_null_values_and_preserves_null_share(spark):
    df = create_local_df(
        spark,
        [("a", 400), ("b", 100), ("c", 60), (None, 440), ("d", None)],
        "source string, n long",
    )
    scale = 0.56 / (20 + 10 + 60**0.5)
    expected = {"a": 20 * scale, "b": 10 * scale, "c": 60**0.5 * scale, None: 0.44}
    assert dict(
        temperature_scaled_targets(df, ["source"], "n", 0.5)["source"].collect()
    ) == pytest.approx(expected)


def test_upweights_long_tail_sources_equally(spark):
    rows = [
        (doc_id, "ka ki", "ka", f"site {doc_id}" if doc_id < 1_000 else "hot")
        for doc_id in range(1_500)
    ]
    pdf = balance_report(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), topics=1
    ).toPandas()
    actual_shares = compute_weighted_shares(
        pdf, "source", pdf.n_words * pdf.probability
    )
    assert actual_shares["hot"] == pytest.approx(500**0.7 / (500**0.7 + 1_000))
    assert list(pdf.probability[pdf.source != "hot"]) == pytest.approx([1] * 1_000)


@pytest.mark.parametrize("crossing", [20, 0], ids=["attainable", "contradictory"])
def test_distributed_raking_matches_in_memory_raking(at_scale, monkeypatch, crossing):
    cells = [
        ("web", "ka", 30),
        (None, "sh", 15),
        ("web", "sh", crossing),
        (None, "ka", crossing),
        ("spam", "ka", 9),
    ]
    docs_df = create_local_df(
        at_scale,
        [
            (i, source, lang, 0, tokens)
            for i, (source, lang, tokens) in enumerate(cells)
        ],
        TOKEN_COUNT_SCHEMA,
    )
    targets = {
        "source": {"web": 0.7, "spam": 0, "absent": 0.1},
        **temperature_scaled_targets(docs_df, ["lang"], "tokens"),
    }

    def fit_and_summarize():
        mixture = fit_mixture(docs_df, targets, "tokens")
        result_rows = sorted(sample_mixture(docs_df, mixture).collect())
        return [
            mixture.gap,
            mixture.expected_tokens,
            *(row.probability for row in result_rows),
        ]

    in_memory_result = fit_and_summarize()
    monkeypatch.setattr(raking, "LOCAL_CELLS", 0)
    assert fit_and_summarize() == pytest.approx(in_memory_result, abs=1e-9)


def test_absent_excluded_and_contradictory_targets(spark, caplog):
    rows = [
        (0, "web", "ka", 0, 30),
        (1, "books", "sh", 0, 10),
        (2, "spam", "ka", 0, 50),
        (3, "web", "ka", 0, -5),
    ]
    docs_df = create_local_df(spark, rows, TOKEN_COUNT_SCHEMA)
    mixture = fit_mixture(
        docs_df, {"source": {"web": 0.25, "books": 0.25, "absent": 0.5}}, "tokens"
    )
    result_rows = sorted(sample_mixture(docs_df, mixture).collect())
    assert [row.probability for row in result_rows] == pytest.approx(
        [1 / 3, 1, 0, 1 / 3]
    )

    infeasible_targets = {
        "source": {"web": 0.9, "books": 0.1},
        "lang": {"ka": 0.5, "sh": 0.5},
    }
    assert (
        fit_mixture(docs_df, infeasible_targets, "tokens").gap == pytest.approx(0.4)
        and "no mixture meets" in caplog.text
    )
    with pytest.raises(ValueError, match="more than 1"):
        fit_mixture(docs_df, {"source": {"web": 0.9, "books": 0.2}}, "tokens")


def test_topics_cluster_by_subject_not_language(spark):
    subjects = [
        "comet orbit telescope nebula planet eclipse",
        "flour oven butter dough sugar yeast",
    ]
    generators = {language: TextGenerator(language) for language in ("ka", "sh")}
    rows = [
        (
            doc_id,
            f"{generator.text(150)} {f'{subjects[doc_id % 2]} ' * 8}",
            language,
            "web",
        )
        for language, generator in generators.items()
        for doc_id in range(60)
    ]
    profiled_df = with_profiles(create_local_df(spark, rows, DOCUMENT_SCHEMA))
    assignments_df = (
        with_topics(profiled_df, fit_topics(profiled_df, topics=2))
        .select(col("doc_id") % 2, "topic")
        .distinct()
    )
    assert sorted(assignments_df.collect()) in ([(0, 0), (1, 1)], [(0, 1), (1, 0)])


def test_sampled_edge_case_rows_are_unchanged_and_match_report(spark):
    docs_df = make_edge_case_documents(spark)
    report = balance_report(docs_df, topics=1, exponent=0.9).collect()
    sampled_df = sample_balanced(docs_df, topics=1, exponent=0.9)
    assert len(report) == docs_df.count() and all(
        0 <= row.probability <= 1 for row in report
    )
    assert sampled_df.columns == docs_df.columns and set() < set(
        sampled_df.collect()
    ) < set(docs_df.collect())
    assert_same_rows(
        sampled_df.select("doc_id").collect(),
        [(row.doc_id,) for row in report if row.sampled],
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_corpus_without_words_yields_empty_sample(spark, texts):
    assert [
        row.sampled for row in balance_report(make_documents(spark, texts)).collect()
    ] == [False] * len(texts)


def test_job_applies_temperature_scaling_to_every_dimension(spark, sample):
    pdf = jobs.source_mixture(spark, sample).toPandas()
    assert pdf.doc_id.is_unique and len(pdf) == 1_000
    for dimension in ("source", "lang", "topic"):
        scaled_weights = {
            value: share**0.7
            for value, share in compute_weighted_shares(
                pdf, dimension, pdf.n_words
            ).items()
        }
        expected = {
            value: weight / sum(scaled_weights.values())
            for value, weight in scaled_weights.items()
        }
        assert compute_weighted_shares(
            pdf, dimension, pdf.n_words * pdf.probability
        ) == pytest.approx(expected, abs=1e-8)
