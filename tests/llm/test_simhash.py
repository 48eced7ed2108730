"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force all-pairs reference."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from subtide.llm import jobs
from subtide.llm.simhash import (
    choose_segment_count,
    drop_near_duplicates,
    fingerprint,
    find_hamming_edges,
    simhash_groups,
)
from subtide.operators.frames import create_local_df
from subtide.storage.scratch import materialize
from tests.llm.support import (
    TextGenerator,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    reference_connected_components,
    read_table_rows,
)
from tests.support.compare import assert_same_rows


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if sum(value >> bit & 1 for value in hashes) > len(hashes) / 2
    )


def reference_close_pairs(
    fingerprints: list[int], radius: int
) -> list[tuple[int, int]]:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius).tolist()


def reference_groups(texts: list[str | None]) -> list[tuple]:
    fingerprints = list(map(plain_fingerprint, texts))
    groups = reference_connected_components(
        range(len(texts)), reference_close_pairs(fingerprints, 2)
    )
    return [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]


@settings(deadline=None, database=None)
@given(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\x85\xa0\0", max_size=30))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(
    ("radius", "segments", "tile_rows"),
    [(2, 1, 40), (2, 4, 3), (3, 2, 1024), (0, 1, 1024)],
)
def test_tile_pruning_preserves_connected_components(
    spark, radius, segments, tile_rows
):
    rng = random.Random(segments)
    fingerprints = {0, 1, 2**63, 2**64 - 1, 2**64 - 4}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(20):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    signed = sorted(value - (value >> 63 << 64) for value in fingerprints)
    edges = find_hamming_edges(
        create_local_df(spark, zip(signed), "node long"), radius, tile_rows, segments
    ).collect()
    expected = [
        (signed[i], signed[j]) for i, j in reference_close_pairs(signed, radius)
    ]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected)


def test_segment_count_grows_with_corpus_size():
    counts = [choose_segment_count(10**power, 2) for power in (3, 6, 9, 12)]
    assert counts[0] == 1 and counts == sorted(set(counts))


def test_groups_near_duplicates_and_many_exact_duplicates(at_scale):
    generator = TextGenerator()
    words = generator.words(1_500)
    texts = [generator.text(30)] * 1_500
    for _ in range(150):
        words[generator.randrange(len(words))] = generator.text(1)
        texts += [" ".join(words), generator.text(20)]
    expected = reference_groups(texts)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(
        simhash_groups(make_documents(at_scale, texts), tile_rows=16).collect(),
        expected,
    )


def test_job_matches_all_pairs_reference(spark, sample):
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(sample, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert_same_rows(
        jobs.simhash_duplicates(spark, sample).collect(), reference_groups(texts)
    )


def test_assigns_group_to_every_edge_case_row(spark):
    expected = [
        (
            doc_id,
            f"{plain_fingerprint(text):016x}",
            doc_id if (text or "").strip() else 0,
        )
        for doc_id, text, _, _ in make_edge_case_rows()
    ]
    assert_same_rows(
        simhash_groups(make_edge_case_documents(spark)).collect(), expected
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs_df = make_edge_case_documents(spark)
    expected = {
        row for row in docs_df.collect() if (row.text or "").strip() or row.doc_id == 0
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.collect(), expected)


def test_deduplication_shuffles_text_once(at_scale, capsys):
    deduplicated_df = drop_near_duplicates(
        materialize(make_documents(at_scale, ["a b c", "A b c"]))
    )
    deduplicated_df.explain()
    assert (
        capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    ), "one for the texts and one for the leaders"
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]


def test_empty_input_yields_no_groups(spark):
    assert (
        simhash_groups(make_documents(spark, [])).collect()
        == drop_near_duplicates(make_documents(spark, [])).collect()
        == []
    )
