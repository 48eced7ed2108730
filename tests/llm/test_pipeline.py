"""Tests that each pipeline stage processes the previous stage's output and handles edge cases and empty input."""

import pytest

import corpus_pipeline
from subtide.llm.__main__ import main
from subtide.llm.tables import read_table
from subtide.operators.frames import create_local_df
from subtide.storage.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    TextGenerator,
    make_documents,
    make_edge_case_documents,
)


@pytest.fixture
def corpus(spark, tmp_path):
    """Provide a function that writes documents and one benchmark item and returns their directory."""

    def write_corpus(docs_df, benchmark_text):
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        create_local_df(
            spark, [(0, benchmark_text)], "item_id long, text string"
        ).write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_expected_documents(spark, corpus):
    generators = {language: TextGenerator(language) for language in ("ka", "sh")}
    benchmark_text = TextGenerator(seed=5).text(30)
    languages = ["ka", "ka", "sh"] * 100
    rows = [
        (i, generators[lang].text(120), lang, "web" if i % 10 else "books")
        for i, lang in enumerate(languages)
    ]
    rows += [(300, "1 2 3", "ka", "web"), (301, rows[0][1].upper(), "ka", "web")]
    rows += [(302, f"{generators['ka'].text(80)} {benchmark_text}", "ka", "web")]
    docs_df = create_local_df(spark, rows, DOCUMENT_SCHEMA)
    input_dir = corpus(docs_df, benchmark_text)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.columns == ["doc_id", "text", "lang", "source"]
        ids_by_stage.append({row.doc_id for row in docs_df.collect()})

    clean_ids = set(range(300))
    assert ids_by_stage[:3] == [clean_ids | {301, 302}, clean_ids | {302}, clean_ids]
    assert (
        ids_by_stage[3] < clean_ids
        and sum(doc_id % 10 == 0 for doc_id in ids_by_stage[3]) / len(ids_by_stage[3])
        > 0.13
    )
    sharded_rows = corpus_pipeline.run(spark, input_dir).collect()
    assert sorted(row.doc_id for row in sharded_rows) == sorted(ids_by_stage[3])
    assert {row.slot * 40 + row.shard for row in sharded_rows} == set(
        range(len(sharded_rows))
    )


def test_preserves_extra_columns_on_edge_case_rows(spark, corpus):
    docs_df = make_edge_case_documents(spark)
    sharded_df = corpus_pipeline.run(spark, corpus(docs_df, None))
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    assert {(row.key, row.score, row.topic) for row in sharded_df.collect()} == {
        ("key", "score", "topic")
    }


def test_empty_corpus_yields_no_shards(spark, corpus):
    assert (
        corpus_pipeline.run(
            spark, corpus(make_documents(spark, []), TextGenerator().text(30))
        ).collect()
        == []
    )


def test_rejects_table_missing_required_column(spark, corpus):
    with pytest.raises(ValueError, match="documents lacks the columns source"):
        read_table(
            spark, corpus(make_documents(spark, []).drop("source"), ""), "documents"
        )


def test_jobs_run_from_the_command_line(spark, corpus, capsys):
    main(
        ["document_shards", corpus(make_documents(spark, ["abc"]), ""), "--shards", "2"]
    )
    assert "891568578" in capsys.readouterr().out
