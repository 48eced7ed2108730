"""Balance a raw corpus across sources, languages and clustered topics, using word counts as token counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from subtide.llm.common.rows import document_key
from subtide.llm.mixing.raking import (
    Mixture,
    Targets,
    fit_mixture,
    sample_mixture,
    temperature_scaled_targets,
)
from subtide.llm.mixing.topics import TopicModel, fit_topics, with_profiles, with_topics
from subtide.storage.scratch import materialize, staged

DIMENSIONS = ("topic", "lang", "source")


def balance_report(
    docs: DataFrame,
    targets: Targets | None = None,
    exponent: float = 0.7,
    topics: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling decision for each row of `docs` (doc_id, text, lang, source).

    The output columns are doc_id, source, lang, topic, n_words, probability and sampled.

    Dimensions missing from `targets` default to `temperature_scaled_targets` with `exponent`. Null and empty
    texts have zero weight and are sampled with their cell's probability; long texts are weighted by their full
    word count. Null sources and languages keep their share. Rows with the same id and text share a random draw;
    all others are sampled independently. Other columns are ignored, and empty input returns no rows.
    """
    metadata_df, _, mixture = _fit_topics_and_mixture(
        docs, targets or {}, exponent, topics, seed
    )
    decisions_df = sample_mixture(metadata_df, mixture, seed, "key")
    return decisions_df.select(
        "key.doc_id", "source", "lang", "topic", "n_words", "probability", "sampled"
    )


def sample_balanced(
    docs: DataFrame,
    targets: Targets | None = None,
    exponent: float = 0.7,
    topics: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs` that `balance_report` marks as sampled, with all their columns.

    Profiles are recomputed to avoid shuffling the texts in a join with the sampling decisions.
    """
    _, model, mixture = _fit_topics_and_mixture(
        docs, targets or {}, exponent, topics, seed
    )
    packed_df = docs.select(
        struct("*").alias("row"), document_key().alias("key"), "source", "lang", "text"
    )
    decisions_df = sample_mixture(with_topics(packed_df, model), mixture, seed, "key")
    return decisions_df.filter("sampled").select("row.*")


def _fit_topics_and_mixture(
    docs: DataFrame, targets: Targets, exponent: float, topics: int, seed: int
) -> tuple[DataFrame, TopicModel, Mixture]:
    keyed_df = docs.select(document_key().alias("key"), "source", "lang", "text")
    with staged(docs.sparkSession, with_profiles(keyed_df).drop("text")) as profiles_df:
        model = fit_topics(profiles_df, topics, seed=seed)
        metadata_df = materialize(with_topics(profiles_df, model).drop("profile"))
    default_targets = temperature_scaled_targets(
        metadata_df,
        [name for name in DIMENSIONS if name not in targets],
        "n_words",
        exponent,
    )
    return (
        metadata_df,
        model,
        fit_mixture(metadata_df, {**default_targets, **targets}, "n_words"),
    )
