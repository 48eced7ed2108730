"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage consumes the previous stage's output and fits any models it needs on that data. Every stage
except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from subtide.llm.decontamination.search import drop_contaminated, find_contamination
from subtide.llm.language import fit_language_model, filter_by_language_score
from subtide.llm.mixing.balance import sample_balanced
from subtide.llm.sharding import assign_shards
from subtide.llm.simhash import drop_near_duplicates
from subtide.llm.tables import read_table
from subtide.storage.scratch import materialize

MIN_LANGUAGE_SCORE = 0.6
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 2
MIXING_EXPONENT = 0.7
SHARDS = 40
SEED = 0


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the predicted language and drop documents with no letters or a low language score."""
    return filter_by_language_score(docs, fit_language_model(docs), MIN_LANGUAGE_SCORE)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to rebalance word counts across sources, languages and topics."""
    return sample_balanced(docs, exponent=MIXING_EXPONENT, seed=SEED)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shuffled shards, adding `row_number`, `shard` and `slot` columns."""
    return assign_shards(docs, SHARDS, SEED)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
