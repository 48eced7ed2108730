"""Helpers for generating synthetic text and small document DataFrames."""

import random
from collections.abc import Iterable
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from subtide.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko ta ti to na ni no ma mi ra ri".split(),
    "sh": "sch tz ung ber ach eit pf ver ön ür lich".split(),
    "ou": "eau oux lé què vou joi gè çon dé bou eux".split(),
}

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """key node row first leader slice slices size count hot_key cell cells tile host path winners capture
    payload digest content origin place part shift shard slot row_number score lang_pred languages fingerprint
    component_id contaminated terms leaks probability sampled topic profile n_words n_tokens n_bytes chunk number
    copies label draw features kept n_links fixtures voter col a.b""".split()


class TextGenerator(random.Random):
    """Generates text in a synthetic language with Zipf-like word frequencies."""

    def __init__(self, language: str = "ka", seed: int = 0):
        super().__init__(language)
        lengths = [1] * 8 + [2] * 60 + [3] * 600 + [4] * 3_000 + [5] * 6_000
        self.vocabulary = list(
            dict.fromkeys(
                "".join(self.choices(SYLLABLES[language], k=n)) for n in lengths
            )
        )
        self._weights = list(
            accumulate(1 / (rank + 3) for rank in range(len(self.vocabulary)))
        )
        self.seed(seed)

    def words(self, count: int) -> list[str]:
        return self.choices(self.vocabulary, cum_weights=self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a document DataFrame from `texts`, with sequential IDs starting at 0."""
    return create_local_df(
        spark,
        [(doc_id, text, "ka", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return document rows with nulls in every column, blank and very long texts, duplicate IDs and duplicate rows."""
    generator = TextGenerator(seed=99)
    duplicate_row = (5, generator.text(60), "ka", "web")
    return [
        (None, None, None, None),
        (None, generator.text(50), "ka", "web"),
        (0, None, "ka", "web"),
        (1, "", "ka", None),
        (2, " \t\n", None, "web"),
        (3, generator.text(40_000), "ka", "books"),
        (4, "ka" * 100_000, "ka", "books"),
        duplicate_row,
        duplicate_row,
        (5, generator.text(70), "ka", "web"),
        (-(2**63), "12 + 3 = 15 \0 \U0001f600", "sh", "web"),
        (2**63 - 1, TextGenerator("sh").text(80), "sh", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, make_edge_case_rows(), DOCUMENT_SCHEMA)
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
