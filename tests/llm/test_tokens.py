"""Tests for the transducer's token counts against the SentencePiece library."""

import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from subtide.llm import jobs
from subtide.llm.tokens import transducer as transducers
from subtide.llm.tokens.counting import count_tokens
from subtide.llm.tokens.transducer import (
    SPACE_MARKER,
    START_STATE,
    Transducer,
    load_vocabulary,
)
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    read_table_rows,
)
from tests.support.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    " ",
    " " * 70 + "x" + " " * 15,
    "<s>special</s> <unk> <0x0A>",
    "a" * 301 + "-" * 99 + "=" * 64,
    "line\r\n\n\tnext\0\x85 ▁marked▁▁",
    "東京都 \U0001f469\u200d\U0001f52c naïve ﬁ Ｗide 12345.678",
    "def internationalization(self):\n        return unrepresentative",
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library_count(model_file):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return lambda text: len(tokenizer.encode(text or ""))


@pytest.fixture(scope="module")
def transducer(model_file):
    return Transducer(load_vocabulary(model_file))


def marked(text: str) -> str:
    return f" {text}".replace(" ", SPACE_MARKER)


@settings(deadline=None, database=None, max_examples=500)
@given(text=st.text(min_size=1) | st.text("aeinrst -=", min_size=1, max_size=60))
def test_counts_match_sentencepiece_for_arbitrary_text(transducer, library_count, text):
    assert transducer.run(START_STATE, marked(text))[1] == library_count(text)


def test_counts_match_sentencepiece_for_every_piece_in_random_context(
    transducer, library_count
):
    rng = random.Random(0)
    pieces = list(transducer.vocabulary.scores)
    texts = [
        rng.choice(pieces) + piece + rng.choice(pieces).lstrip(SPACE_MARKER)
        for piece in pieces
    ]
    texts += [
        character * length + "x" for character in " a.-=*_#" for length in range(70)
    ]
    assert transducer.count_all(list(map(marked, texts))).tolist() == list(
        map(library_count, texts)
    )


def test_state_cache_eviction_preserves_counts(transducer, monkeypatch):
    expected = transducer.count_all(EDGE_CASE_TEXTS)
    monkeypatch.setattr(transducers, "KEPT_TRANSITIONS", 0)
    transducer.trim()
    assert (transducer.count_all(EDGE_CASE_TEXTS) == expected).all()


@settings(deadline=None, database=None, max_examples=300)
@given(
    chunks=st.lists(
        st.text("aeinrst -=東\0", min_size=1, max_size=12), min_size=3, max_size=3
    )
)
def test_state_map_composition_is_associative(transducer, library_count, chunks):
    (first, second, third), compose = transducer.state_maps(chunks), transducer.compose
    composed = compose(first, compose(second, third))
    assert composed == compose(compose(first, second), third)
    assert compose(transducer.opening(), composed).tokens == library_count(
        "".join(chunks)
    )


@pytest.mark.parametrize(
    ("chunk_chars", "spread", "block"),
    [(1, False, 8), (3, True, 64), (17, False, 3), (1024, False, 64)],
)
def test_chunked_prefix_counts_match_sentencepiece(
    spark, model_file, library_count, chunk_chars, spread, block
):
    result_rows = sorted(
        count_tokens(
            make_documents(spark, EDGE_CASE_TEXTS),
            model_file,
            chunk_chars,
            spread,
            block,
        ).collect()
    )
    for text, row in zip(EDGE_CASE_TEXTS, result_rows, strict=True):
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), library_count(text))
        chunk_ends = range(chunk_chars, len(text) + chunk_chars, chunk_chars)
        assert row.prefix_tokens == [library_count(text[:end]) for end in chunk_ends]


def test_counts_tokens_for_edge_case_rows(spark, model_file, library_count):
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text, _, _ in make_edge_case_rows()
    ]
    assert_same_rows(
        count_tokens(make_edge_case_documents(spark), model_file)
        .drop("prefix_tokens")
        .collect(),
        expected,
    )
    assert count_tokens(make_documents(spark, []), model_file).collect() == []


def test_duplicate_rows_do_not_cause_partition_skew(
    at_scale, model_file, library_count
):
    docs_df = at_scale.range(24_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'again' AS text"
    )
    counts_pdf = (
        count_tokens(docs_df, model_file)
        .selectExpr("n_tokens", "spark_partition_id() AS task")
        .toPandas()
    )
    assert counts_pdf.n_tokens.tolist() == [library_count("again")] * 24_000
    assert counts_pdf.task.value_counts(normalize=True).max() < 1 / 4


def test_job_matches_sentencepiece(spark, sample, library_count):
    rows = [
        (row["doc_id"], row["text"], library_count(row["text"]))
        for row in read_table_rows(sample, "documents")
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in rows
    ]
    assert_same_rows(jobs.token_counts(spark, sample).collect(), expected)
