"""Jobs that run each corpus operator on its full table with production parameters."""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from subtide.llm.common.rows import utf8_bytes
from subtide.llm.decontamination.search import find_contamination, flag_contaminated
from subtide.llm.embeddings import group_similar_embeddings
from subtide.llm.extraction.consensus import extract_main_text
from subtide.llm.language import fit_language_model, identify_languages
from subtide.llm.mixing.balance import balance_report
from subtide.llm.quality.classifier import fit_quality, score_quality
from subtide.llm.sharding import assign_shards
from subtide.llm.simhash import simhash_groups
from subtide.llm.tables import read_table
from subtide.llm.tokens.counting import count_tokens
from subtide.llm.warc.reader import payload_digests, read_archives
from subtide.llm.warc.writer import write_archives
from subtide.storage.scratch import create_session_folder

# Per-document overhead in a shard: an id and a length.
RECORD_HEADER_BYTES = 16

# DuckDB query that produces the same result as `page_archive`.
PAGE_ARCHIVE_SQL = (
    resources.files(__package__)
    .joinpath("sql/page_archive.sql")
    .read_text(encoding="utf-8")
)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's doc_id hashes into `fold`; a null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def benchmark_contamination(
    spark: SparkSession, data_dir: str, answer: str | None = None
) -> DataFrame:
    """Flag the documents that quote or paraphrase a benchmark item, with the evidence for the closest item.

    `answer` is the name of the benchmark's answer column, if it has one.
    """
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_contamination(docs, read_table(spark, data_dir, "benchmark"), answer)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and language mix; a third of the labels is held out of training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(1, 3).alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least `threshold`, and mark one per cluster as kept."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    exponent: float = 0.7,
    topics: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Compute per-document sampling probabilities that rebalance sources, languages and topics, and draw a sample.

    Each value's target share of words is proportional to its current share raised to `exponent`.
    """
    return balance_report(
        read_table(spark, data_dir, "documents"), None, exponent, topics, seed
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = 40, seed: int = 0
) -> DataFrame:
    """Shuffle documents reproducibly into shards of equal row count, and return each one's position and checksum."""
    sized_docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(utf8_bytes("text")).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(sized_docs, shards, seed).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, at the DOM path chosen by per-host consensus."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    model: str = "piece_bpe_32k.model",
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count every document's tokens with a SentencePiece BPE model, and flag those with more than `limit`.

    The `model` file is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(
            "name the folder of the tokenizer in tokenizer_dir or TOKENIZER_DIR"
        )
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), os.path.join(model_dir, model)
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all web pages as WARC files to the new directory `output_dir`, then read back and list the records."""
    archive_dir = output_dir or f"{create_session_folder(spark)}/archives"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return payload_digests(read_archives(spark, archive_dir))


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document's quality from 0 to 1; a fifth of the labels is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted
    )


def simhash_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Compute every document's SimHash, and cluster documents linked by a Hamming distance of at most `radius`."""
    return simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words, radius
    )
