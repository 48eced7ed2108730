"""Test contamination detection on injected leaks and clean texts, and its helpers against reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subtide.llm import jobs
from subtide.llm.decontamination import latent
from subtide.llm.decontamination.checks import BenchmarkItem, ContaminationRules
from subtide.llm.decontamination.search import (
    RetrievalConfig,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from subtide.operators.frames import create_local_df
from tests.llm.support import (
    TextGenerator,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_by_key

ITEM_SCHEMA = "item_id long, text string"
TERMS = st.lists(st.integers(1, 4), max_size=80)


def get_contamination_flags(spark, texts, items, schema=ITEM_SCHEMA, **options):
    docs = make_documents(spark, texts)
    return collect_by_key(
        flag_contaminated(
            docs,
            find_contamination(docs, create_local_df(spark, items, schema), **options),
        ),
        "doc_id",
    )


def paraphrase(generator: TextGenerator, words: list[str]) -> list[str]:
    """Replace every sixth word, drop every twelfth, and insert one after every eighth."""
    paraphrased = []
    for position, word in enumerate(words, start=1):
        paraphrased += (
            generator.words(1)
            if position % 6 == 3
            else [] if position % 12 == 0 else [word]
        )
        paraphrased += generator.words(position % 8 == 0)
    return paraphrased


@settings(deadline=None, database=None)
@given(TERMS, TERMS)
def test_bit_parallel_checks_match_dynamic_programming(item, region):
    lcs, run_lengths = np.zeros((2, len(item) + 1, len(region) + 1), int)
    for i, j in np.ndindex(len(item), len(region)):
        run_lengths[i + 1, j + 1] = (run_lengths[i, j] + 1) * (item[i] == region[j])
        lcs[i + 1, j + 1] = max(
            lcs[i, j] + (item[i] == region[j]), lcs[i, j + 1], lcs[i + 1, j]
        )
    assert (
        BenchmarkItem(item).common_subsequence(region),
        BenchmarkItem(item).longest_quote(region),
    ) == (lcs.max(), run_lengths.max())


@pytest.mark.parametrize("length", [0, 1, 16, 32, 33, 48, 49, 200_001])
def test_passages_cover_all_terms_with_bounded_stride(length):
    batches = list(
        latent.iter_passage_batches(
            latent.to_word_batch(
                pa.array([[], range(1, length + 1)], pa.list_(pa.int32()))
            )
        )
    )
    starts = [start for batch in batches for start in batch.starts]
    assert {term for batch in batches for term in batch.terms.tolist()} == set(
        range(1, length + 1)
    )
    assert all(0 < gap <= latent.STRIDE for gap in np.diff(starts))


@pytest.mark.parametrize(("terms", "power_iterations"), [(20, 0), (60, 5)])
def test_distributed_svd_finds_leading_singular_vectors(spark, terms, power_iterations):
    rng = np.random.default_rng(0)
    corpora = [
        [rng.integers(0, terms, rng.integers(1, 9)).tolist() for _ in range(size)]
        for size in (300, 12)
    ]
    dfs = [create_local_df(spark, zip(texts), "terms array<int>") for texts in corpora]
    actual = latent.fit_term_vectors(
        *dfs, terms, rank=5, seed=0, power_iterations=power_iterations
    )[1:]

    binary_tf = np.array(
        [
            [term in text for term in range(1, terms)]
            for texts in corpora
            for text in texts
        ],
        float,
    )
    idf = np.log1p(len(binary_tf) / binary_tf.sum(axis=0))
    tfidf = (
        binary_tf
        * idf
        / np.maximum(np.linalg.norm(binary_tf * idf, axis=1, keepdims=True), 1e-9)
    )
    expected = np.linalg.svd(tfidf / np.sqrt([300] * 300 + [12] * 12)[:, None])[2][:5]
    assert np.abs(expected @ (actual / idf[:, None])) == pytest.approx(
        np.eye(5), abs=1e-3
    )


@pytest.mark.parametrize(
    ("items", "block_bytes"),
    [(150, 1 << 18), (150, 20_000), (850, 1 << 18), (7_000, 1 << 21)],
)
def test_retrieval_recalls_leaks_found_by_pairwise_checks(spark, items, block_bytes):
    generator = TextGenerator()
    benchmark = [generator.words(generator.randint(15, 70)) for _ in range(items)]
    injected = benchmark[:75] + [
        paraphrase(generator, words) for words in benchmark[75:150]
    ]
    texts = [
        " ".join(
            generator.words(generator.randrange(90))
            + words
            + generator.words(generator.randrange(90))
        )
        for words in injected
    ]
    texts += [generator.text(300) for _ in range(300)]
    flags = get_contamination_flags(
        spark,
        texts,
        enumerate(map(" ".join, benchmark)),
        retrieval=RetrievalConfig(block_bytes=block_bytes),
    )

    assert all(
        BenchmarkItem(item).leak_in(words, ContaminationRules())
        for item, words in zip(benchmark, injected)
    )
    assert all(
        flags[doc_id].item_ids == [doc_id] and flags[doc_id].lcs_share == 1
        for doc_id in range(75)
    )
    assert (
        np.mean([flags[doc_id].item_ids == [doc_id] for doc_id in range(75, 150)])
        >= 0.95
    )
    assert not any(flags[doc_id].contaminated for doc_id in range(150, 450))


def test_detects_all_short_items_and_quotes_in_full_block(spark):
    generator = TextGenerator(seed=7)
    benchmark = [generator.words(8 + i % 7) for i in range(210)] + [
        generator.words(45) for _ in range(6_700)
    ]
    items = list(enumerate(map(" ".join, benchmark)))
    assert (
        0.9 < sum(len(text) for _, text in items) / RetrievalConfig().block_bytes <= 1
    )
    injected = benchmark[:210] + [
        words[i % 33 :][:13] for i, words in enumerate(benchmark[210:400])
    ]
    texts = [
        " ".join(
            generator.words(generator.randint(20, 60)) + words + generator.words(40)
        )
        for words in injected
    ]
    flags = get_contamination_flags(
        spark, texts + [generator.text(100) for _ in range(100)], items
    )
    assert sum(doc_id in flags[doc_id].item_ids for doc_id in range(400)) == 400
    assert not any(flags[doc_id].contaminated for doc_id in range(400, 500))


def test_verbatim_matches_bypass_cosine_threshold_but_not_contamination_rules(spark):
    short_item = [f"s{i}" for i in range(8)]
    long_item = [f"w{i}" for i in range(600)]
    contaminated = [
        short_item,
        ["zzz"] * 32_757 + short_item,
        long_item[:13],
        long_item[250:263],
        long_item[-13:],
    ]
    clean = [short_item[:4], short_item[4:], long_item[300:312]]
    items = enumerate(map(" ".join, [short_item, long_item]))
    flags = get_contamination_flags(
        spark,
        map(" ".join, contaminated + clean),
        items,
        retrieval=RetrievalConfig(min_cosine=2),
    )
    assert [flags[doc_id].item_ids for doc_id in range(8)] == [
        [0],
        [0],
        [1],
        [1],
        [1],
        [],
        [],
        [],
    ]


def test_flags_reformatted_quoted_and_answered_items_but_not_word_overlap(spark):
    generator = TextGenerator(seed=3)
    question = generator.words(40)
    long_item = generator.words(300)
    answer = "forty two kilograms"
    masked_question = " ".join(
        word if position % 2 else "zzz" for position, word in enumerate(question)
    )
    texts = [
        "“" + ",\n- ".join(question).upper() + "”",
        f"{generator.text(50)} {' '.join(long_item[100:125])} {generator.text(50)}",
        f"{masked_question} {answer}",
        masked_question,
        " ".join(sorted(question)),
        answer,
        "too short to tell",
    ]
    items = [
        (0, " ".join(question), answer),
        (1, " ".join(long_item), None),
        (2, "too short to tell", ""),
    ]
    flags = get_contamination_flags(
        spark, texts, items, f"{ITEM_SCHEMA}, solution string", answer="solution"
    )
    assert [flags[doc_id].item_ids for doc_id in range(7)] == [
        [0],
        [1],
        [0],
        [],
        [],
        [],
        [],
    ]
    assert (
        flags[1].longest_quote == 25
        and flags[2].answer_found
        and not flags[0].answer_found
    )


def test_handles_edge_case_documents_and_items(spark):
    rows = make_edge_case_rows()
    suffixes = [" ".join(rows[i][1].split()[-20:]) for i in (1, 5, 7)]
    items = [
        (None, suffixes[0]),
        (1, suffixes[1]),
        (2, suffixes[2]),
        (2, suffixes[2]),
        (3, suffixes[2]),
        (4, None),
        (5, ""),
        (6, "?!"),
    ]
    docs = make_edge_case_documents(spark)
    leaks = find_contamination(
        docs, with_conflicting_columns(create_local_df(spark, items, ITEM_SCHEMA))
    )
    best_item_by_row = {1: None, 5: 1, 7: 3, 8: 3}
    expected = [
        (row[0], i in best_item_by_row, best_item_by_row.get(i))
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        flag_contaminated(docs, leaks)
        .select("doc_id", "contaminated", "item_id")
        .collect(),
        expected,
    )
    clean_rows = [
        row for i, row in enumerate(docs.collect()) if i not in best_item_by_row
    ]
    assert_same_rows(drop_contaminated(docs, leaks).collect(), clean_rows)


def test_detects_exact_paraphrased_and_partial_matches_of_long_items(spark):
    generator = TextGenerator(seed=4)
    long_item = generator.words(20_000)
    repetitive_text = "ka " * 20_000
    texts = [
        " ".join(words)
        for words in (
            long_item,
            paraphrase(generator, long_item),
            long_item[-60:],
            generator.words(20_000),
        )
    ] + [repetitive_text]
    flags = get_contamination_flags(
        spark, texts, [(0, " ".join(long_item)), (1, repetitive_text)]
    )
    assert [flags[doc_id].item_ids for doc_id in range(5)] == [[0], [0], [0], [], [1]]


def test_empty_inputs_have_no_contamination(spark):
    text = TextGenerator().text(30)
    assert get_contamination_flags(spark, [], [(0, text)]) == {}
    assert (
        not get_contamination_flags(spark, [text], [])[0].contaminated
        and not get_contamination_flags(spark, [text], [(0, "...")])[0].contaminated
    )


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, sample):
    def normalize_text(row):
        return " ".join(["", *re.findall(r"[^\W_]+", row["text"].lower()), ""])

    items = list(map(normalize_text, read_table_rows(sample, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_table_rows(sample, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            jobs.benchmark_contamination(spark, sample)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
