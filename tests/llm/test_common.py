"""Test tokenization, matrix aggregation, skewed joins and connected components against plain Python references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, spark_partition_id

from subtide.llm.common.batches import aggregate_matrix, with_computed_columns
from subtide.llm.common.components import find_local_components, assign_components
from subtide.llm.common.rows import lookup_join
from subtide.llm.common.words import CHUNK_CHARS, WordHasher
from subtide.operators.frames import create_local_df
from tests.llm.support import TextGenerator, reference_connected_components

SPLITTER = WordHasher()


def compute_word_hashes(texts: list[str]) -> list[list[int]]:
    batches = SPLITTER.split(pa.array([text.encode() for text in texts], pa.binary()))
    return [hashes.tolist() for batch in batches for hashes in batch.by_text()]


def assert_same_words(texts: list[str]) -> None:
    expected = [re.findall("[東京]|[abé1]+", text.lower()) for text in texts]
    actual = compute_word_hashes(texts)
    assert list(map(len, actual)) == list(map(len, expected))
    pairs = {
        pair for words, hashes in zip(expected, actual) for pair in zip(words, hashes)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAÉé1 ,-\n“東京", max_size=20), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    assert_same_words(texts)


def test_chunking_does_not_drop_or_split_words():
    words = TextGenerator().words(CHUNK_CHARS // 2)
    _, actual, _ = compute_word_hashes(["before", " ".join(words), "after"])
    assert actual == [word_hash for (word_hash,) in compute_word_hashes(words)]


def test_invalid_utf8_bytes_separate_words():
    # The input is synthetic and deliberately invalid UTF-8.
    (batch,) = SPLITTER.split(pa.array([b"ab\xff\xfeab"]))
    assert batch.values.tolist() == compute_word_hashes(["ab ab"])[0]


def test_aggregate_matrix_sums_across_partitions(spark):
    def add_batch(matrix, batch):
        ids = batch["id"].to_numpy()
        np.add.at(matrix, (ids % 3, ids % 2), ids)

    expected = [
        [sum(n for n in range(100) if (n % 3, n % 2) == (i, j)) for j in range(2)]
        for i in range(4)
    ]
    assert aggregate_matrix(spark.range(100), (4, 2), add_batch).tolist() == expected
    assert not aggregate_matrix(spark.range(0), (4, 2), add_batch).any()


def test_filter_on_computed_column_evaluates_udf_once(spark, capsys):
    df = with_computed_columns(
        spark.range(4), "twice long", lambda ids: zip(ids.to_numpy() * 2), col("id")
    )
    df.filter("twice > 4").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert df.filter("twice > 4").collect() == [(3, 6)]


def test_lookup_join_spreads_identical_hot_key_rows_across_partitions(at_scale):
    df = at_scale.range(150_000, numPartitions=50).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    joined = lookup_join(
        df, at_scale.range(500).selectExpr("id AS key", "-id AS value"), "key"
    )
    partitions = (
        joined.groupBy(spark_partition_id()).agg(count("*"), count("value")).collect()
    )
    assert (
        sum(size for _, size, _ in partitions) == 150_000
        and max(size for _, size, _ in partitions) < 150_000 / 4
    )
    assert (
        sum(match_count for _, _, match_count in partitions)
        == df.filter("key < 500").count()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30)), max_size=40))
def test_local_component_root_is_smallest_reachable_node(edges):
    nodes, roots = find_local_components(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize(
    "links_per_task", [10_000, 150], ids=["one round", "several rounds"]
)
def test_assign_components_handles_chain_star_and_isolated_nodes(spark, links_per_task):
    rng = random.Random(0)
    chain = rng.sample(range(400), 400)
    star = [(650, node) for node in range(400, 700)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *[(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(90)],
    ]
    rng.shuffle(edges)
    nodes = spark.range(950).selectExpr("id AS node", "id AS first")
    components = assign_components(
        nodes, create_local_df(spark, edges, "left long, right long"), links_per_task
    )
    assert dict(
        components.select("node", "leader").collect()
    ) == reference_connected_components(range(950), edges)
