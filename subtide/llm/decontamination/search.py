"""Searching every passage of a corpus for the items of a benchmark.

The benchmark is taken in blocks of bounded size. For each, the corpus is written once as numbers of the
block's words, the latent space is fitted on all passages, and each passage is compared with the block's
passages by cosine. A short quotation hardly moves the cosine of its passage, so every run of words is also
looked up among the items' runs. The surroundings of every close pair and of every shared run are then
checked exactly. No text is shuffled.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from subtide.llm.common.batches import with_computed_columns
from subtide.llm.common.rows import (
    document_key,
    lookup_join,
    unique_column_name,
    utf8_bytes,
)
from subtide.llm.common.words import WordHasher
from subtide.llm.decontamination.checks import ContaminationRules
from subtide.llm.decontamination.index import BenchmarkIndex, encode_term_ids
from subtide.llm.decontamination.latent import fit_term_vectors, to_word_batch
from subtide.operators.frames import create_local_df, union_all
from subtide.storage.scratch import materialize, staged

MATCH_SCHEMA = "item_id long, lcs_share double, longest_quote int, answer_found boolean, cosine double"


class RetrievalConfig(NamedTuple):
    """The latent space's `rank`, the `min_cosine` of a candidate, and the benchmark text taken per block."""

    rank: int = 128
    min_cosine: float = 0.55
    block_bytes: int = 1 << 21
    seed: int = 0
    power_iterations: int = 0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    rules: ContaminationRules = ContaminationRules(),
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """One row per document of `docs` (doc_id, text) and item of `benchmark` (item_id, text) that it gives away.

    The columns are the document's `key` and those of `LEAK`, for the best place in the document. Words are
    runs of letters and digits in lower case, so layout and punctuation hide nothing. `answer` names the
    benchmark's column of answers; without one, an item's last five words stand in. Items and quotations that
    stand word for word are found under any `retrieval`, so their cosine may be below its `min_cosine`.
    """
    keyed = docs.select(document_key().alias("key"), utf8_bytes("text").alias("text"))
    answers = utf8_bytes(answer) if answer else lit(b"")
    items = benchmark.select(
        col("item_id").cast("long"),
        utf8_bytes("text").alias("text"),
        answers.alias("answer"),
    )
    items = materialize(items.filter("length(text) > 0").distinct())
    blocks = ceil(
        (items.selectExpr("sum(length(text) + length(answer))").first()[0] or 0)
        / retrieval.block_bytes
    )

    found = [
        keyed.select("key").limit(0),
        create_local_df(docs.sparkSession, [], MATCH_SCHEMA),
    ]
    for number in range(blocks):
        block = items.filter(pmod(xxhash64(*items.columns), lit(blocks)) == number)
        found.extend(_search_block(keyed, block, rules, retrieval))
    return union_all(found).distinct()


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """For each row of `docs`: doc_id, contaminated, all item_ids among its `leaks`, and the `LEAK` of the closest.

    Null and empty texts are clean, and long texts are searched in full. Rows with null or repeated ids are
    judged by their own text. Null, empty and repeated benchmark items add nothing, ties go to the larger
    item_id, and with an empty benchmark all is clean. Other columns are ignored; no rows give no rows.
    """
    closest = F.max(
        struct("lcs_share", "longest_quote", "answer_found", "item_id", "cosine")
    ).alias("closest")
    per_document = leaks.groupBy("key").agg(
        closest, sort_array(collect_set("item_id")).alias("item_ids")
    )
    return lookup_join(
        docs.select(document_key().alias("key")), per_document, "key"
    ).selectExpr(
        "key.doc_id",
        "closest IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "closest.*",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, that `flag_contaminated` calls clean."""
    key = unique_column_name(docs, "key")
    # Once written, the keys are broadcast if they are few; else adaptive execution splits any crowded partition.
    leaking = materialize(leaks.select(col("key").alias(key)).distinct())
    return (
        docs.withColumn(key, document_key()).join(leaking, key, "left_anti").drop(key)
    )


def _search_block(
    docs: DataFrame,
    block: DataFrame,
    rules: ContaminationRules,
    retrieval: RetrievalConfig,
) -> list[DataFrame]:
    """The stored leaks of one block of items; nothing if the items have no words."""
    table, splitter = block.toArrow(), WordHasher()
    in_texts, in_answers = (
        [words.values for words in splitter.split(table[name])]
        for name in ("text", "answer")
    )
    if not any(map(len, in_texts)):
        return []
    vocabulary = np.unique(np.concatenate(in_texts + in_answers))

    @arrow_udf("array<int>")
    def to_terms(texts: pa.Array) -> pa.Array:
        return encode_term_ids(texts, vocabulary)

    with staged(
        docs.sparkSession, docs.select("key", to_terms("text").alias("terms"))
    ) as corpus:
        items = block.select(to_terms("text").alias("terms"))
        term_vectors = fit_term_vectors(
            corpus,
            items,
            len(vocabulary) + 1,
            retrieval.rank,
            retrieval.seed,
            retrieval.power_iterations,
        )
        index = BenchmarkIndex(table, vocabulary, term_vectors, rules)

        def compute(terms: pa.Array) -> Iterator[tuple]:
            return zip(index.leaks(to_word_batch(terms), retrieval.min_cosine))

        searched = with_computed_columns(
            corpus, f"leaks array<struct<{MATCH_SCHEMA}>>", compute, col("terms")
        )
        return [materialize(searched.select("key", inline("leaks")))]
