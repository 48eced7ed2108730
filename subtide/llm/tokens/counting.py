"""Count tokens per document by composing the state maps of its chunks.

Spark splits each text into fixed-size chunks, ignoring word boundaries. Each chunk is independently reduced
to a state map. Only these maps, a few bytes per chunk, are materialized and shuffled, and a parallel
prefix scan composes them.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, regexp_extract_all

from subtide.llm.common.batches import with_computed_columns
from subtide.llm.common.rows import document_key, lookup_join, utf8_bytes
from subtide.llm.tokens.scan import STATE_MAP_TYPE, prefix_scan
from subtide.llm.tokens.transducer import Transducer, load_vocabulary
from subtide.operators.frames import aggregate
from subtide.storage.scratch import materialize


def count_tokens(
    docs: DataFrame,
    model_file: str,
    chunk_chars: int = 1024,
    spread: bool = False,
    block_size: int = 64,
) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and prefix_tokens for each row of `docs` (doc_id, text).

    n_tokens matches the SentencePiece count for the full text using the BPE model in `model_file`, excluding
    BOS and EOS tokens. prefix_tokens[k] is the count for the first k + 1 chunks of `chunk_chars` characters,
    which can be used to truncate the text to a context window. `spread` repartitions the chunks across the
    cluster first, which helps when the corpus consists of a few very large texts. Each scan level composes
    `block_size` maps into one. None of these three settings affects n_tokens.

    Null and empty texts have zero bytes and zero tokens. Every row gets a result, including duplicate rows
    and rows with null or duplicate IDs. Other columns are ignored, and empty input returns no rows.
    """
    if chunk_chars < 1 or block_size < 2:
        raise ValueError(
            "a chunk needs at least one character, and a block at least two maps"
        )
    transducer = Transducer(load_vocabulary(model_file))
    chunk_array = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}"), 0)
    n_bytes = length(utf8_bytes("text")).cast("long")
    chunked = docs.select(
        document_key().alias("key"),
        n_bytes.alias("n_bytes"),
        chunk_array.alias("chunks"),
    )
    chunks = chunked.selectExpr(
        "key",
        "n_bytes",
        "size(chunks) AS length",
        "posexplode_outer(chunks) AS (number, chunk)",
    )
    if spread:
        chunks = chunks.repartition("key", "number")

    def compute_maps(texts: pa.Array) -> Iterator[tuple]:
        return zip(transducer.state_maps(texts.fill_null("").to_pylist()))

    maps = materialize(
        with_computed_columns(
            chunks, f"map {STATE_MAP_TYPE}", compute_maps, col("chunk")
        ).drop("chunk")
    )
    max_chunks = maps.selectExpr("coalesce(max(number) + 1, 0)").first()[0]
    prefixes = prefix_scan(
        maps.filter("n_bytes > 0"), max_chunks, block_size, transducer
    )
    counts = aggregate(
        prefixes,
        ["key"],
        counts="sort_array(collect_list(struct(number, prefix.tokens))).tokens",
    )
    doc_sizes = maps.filter("coalesce(number, 0) = 0").select("key", "n_bytes")
    return lookup_join(doc_sizes, counts, "key").selectExpr(
        "key.doc_id",
        "n_bytes",
        "coalesce(element_at(counts, -1), 0) AS n_tokens",
        "coalesce(counts, array()) AS prefix_tokens",
    )
