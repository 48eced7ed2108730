"""Tests for language identification on mixtures with known proportions and on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from subtide.llm import jobs
from subtide.llm.language import (
    Spans,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    select_mixture,
)
from subtide.operators.frames import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    TextGenerator,
    make_documents,
    make_edge_case_documents,
    read_table_rows,
)
from tests.support.compare import assert_same_rows, collect_by_key

KA, SH, OU = (TextGenerator(language, seed=1) for language in SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, TextGenerator(language).text(5_000), language, "web")
        for language in SYLLABLES
    ]
    return fit_language_model(create_local_df(spark, rows, DOCUMENT_SCHEMA))


def run_language_identification(spark, model, texts, **options):
    return sorted(
        identify_languages(make_documents(spark, texts), model, **options).collect()
    )


def test_em_proportions_match_grid_search():
    rng = np.random.default_rng(0)
    likelihoods = np.exp(
        rng.normal(0, 1, (2, 200))
        + 6 * (np.arange(2)[:, None] == (rng.random(200) < 0.3))
    )
    grid = np.linspace(0.001, 0.999, 999)
    best_share = grid[
        np.log(np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1]))
        .sum(axis=1)
        .argmax()
    ]
    shares = select_mixture(
        Spans(likelihoods, np.full(200, 24), np.array([200])), penalty=5
    )
    assert shares[:, 0] == pytest.approx([best_share, 1 - best_share], abs=0.001)


def test_em_converges_for_similar_languages():
    # With a likelihood ratio of only 2:1, 60% of spans favouring the first language implies a share of 0.8.
    likelihoods = np.repeat([[1, 0.5, 1], [0.5, 1, 1e-9]], [6_000, 4_000, 50], axis=1)
    batch_shares = select_mixture(
        Spans(likelihoods, np.full(10_050, 24), np.array([10_000, 50])), penalty=1
    )
    single_shares = select_mixture(
        Spans(likelihoods[:, :10_000], np.full(10_000, 24), np.array([10_000])),
        penalty=1,
    )
    assert (
        batch_shares[0] == pytest.approx([0.8, 1], abs=0.002)
        and (batch_shares[:, :1] == single_shares).all()
    )


def test_recovers_mixture_languages_and_proportions(spark, model):
    mixtures = [
        {"ou": 1.0},
        {"ka": 0.7, "sh": 0.3},
        {"sh": 0.5, "ou": 0.3, "ka": 0.2},
        {"ka": 0.95, "ou": 0.05},
    ]
    texts = [
        " ".join(
            TextGenerator(language, seed=2).text(2_000)[: int(4_000 * share)]
            for language, share in mixture.items()
        )
        for mixture in mixtures
    ]
    for mixture, row in zip(
        mixtures, run_language_identification(spark, model, texts), strict=True
    ):
        assert [component.lang for component in row.languages] == list(
            mixture
        ) and row.lang_pred == row.languages[0].lang
        assert dict(row.languages) == pytest.approx(mixture, abs=0.01)
        assert row.score == pytest.approx(max(mixture.values()), abs=0.01)


def test_penalty_controls_detection_of_short_foreign_quotations(spark, model):
    text = f"{KA.text(300)} {SH.text(12)} {KA.text(300)}"
    assert len(run_language_identification(spark, model, [text])[0].languages) == 2
    assert run_language_identification(spark, model, [text], penalty=500)[
        0
    ].languages == [("ka", 1.0)]


def test_weights_start_and_end_of_long_text_equally(spark, model):
    text = f"{KA.text(40_000)[:200_000]} {'0 ' * 200_000}{OU.text(60_000)[:300_000]}"
    (row,) = run_language_identification(spark, model, [text])
    assert dict(row.languages) == pytest.approx({"ou": 0.6, "ka": 0.4}, abs=0.001)


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, model
):
    *non_alpha_rows, unknown_script_row = run_language_identification(
        spark, model, [None, "", " 12 -- ²½ _ \u0301", "Совсем другой язык и буквы"]
    )
    assert {(row.lang_pred, row.score) for row in non_alpha_rows} == {("und", 0.0)}
    assert unknown_script_row.lang_pred in SYLLABLES and unknown_script_row.score < 0.05


def test_filter_keeps_and_relabels_only_high_confidence_documents(spark, model):
    docs_df = make_documents(
        spark, [SH.text(50), "123", f"{KA.text(400)[:999]} {OU.text(400)[:999]}", None]
    )
    assert filter_by_language_score(docs_df, model, 0.6).select(
        "doc_id", "lang"
    ).collect() == [(0, "sh")]


def test_training_and_filtering_handle_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    edge_case_model = fit_language_model(docs_df)
    assert edge_case_model.languages == ["ka", "sh"]
    predictions = (
        identify_languages(docs_df, edge_case_model)
        .select("text", "lang", "lang_pred", "score")
        .collect()
    )
    assert len(predictions) == docs_df.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.lang_pred == (row.lang if any(map(str.isalpha, row.text or "")) else "und")
        for row in predictions
    )
    rows_with_letters = [
        row for row in docs_df.collect() if any(map(str.isalpha, row.text or ""))
    ]
    assert_same_rows(
        filter_by_language_score(docs_df, edge_case_model, 0.6).collect(),
        rows_with_letters,
    )


def test_training_and_prediction_handle_empty_input(spark, model):
    assert run_language_identification(spark, model, []) == []
    assert (
        run_language_identification(
            spark, fit_language_model(make_documents(spark, [])), ["kata"]
        )[0].lang_pred
        == "und"
    )


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample, tmp_path
):
    predictions = collect_by_key(jobs.document_languages(spark, sample), "doc_id")
    rows = read_table_rows(sample, "documents")
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        >= 0.99
    )

    for row in held_out:
        row["lang"] = "xx"
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    assert (
        collect_by_key(jobs.document_languages(spark, str(tmp_path)), "doc_id")
        == predictions
    )
