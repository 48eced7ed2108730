"""Build word vectors by random indexing and pool them into one feature vector per document.

Each word has a fixed, sparse, random index vector with +1 and -1 entries. Its context vector sums its
neighbours' index vectors over the corpus, so words in similar contexts get similar vectors. Words keep their
case and punctuation, which are strong quality signals, and are hashed into a fixed number of buckets.
Word shapes get context vectors in the same way, as a fallback for words too rare to have a reliable one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from subtide.llm.common.batches import aggregate_matrix
from subtide.llm.common.rows import utf8_bytes
from subtide.llm.common.words import (
    WordHasher,
    map_code_points,
    normalise_rows,
    word_bounds,
)

# Character classes. A word's shape combines the classes of its first character and its last two characters.
SPACE, LOWER, UPPER, DIGIT, STOP, PAUSE, EXCLAMATION, SYMBOL = range(8)
PUNCTUATION = {
    ".": STOP,
    ",": PAUSE,
    ";": PAUSE,
    ":": PAUSE,
    "!": EXCLAMATION,
    "?": EXCLAMATION,
}
NUM_WORD_SHAPES = 8**3
INDEX_ENTRIES = 4
WORD_BATCH_SIZE = 1024


def _encode_character(character: str) -> int:
    """Pack the code point with its character class in the low three bits. Whitespace encodes to 0."""
    if character.isspace():
        return SPACE
    if character.isalpha():
        return ord(character) << 3 | (UPPER if character.isupper() else LOWER)
    return ord(character) << 3 | (
        DIGIT if character.isdigit() else PUNCTUATION.get(character, SYMBOL)
    )


class WordIndexer(WordHasher):
    """Whitespace tokeniser that maps each word to two vector table indices: its hash bucket and its shape."""

    def __init__(self, vocab_size: int):
        super().__init__()
        self._word_lines = vocab_size - NUM_WORD_SHAPES

    def describe(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols = map_code_points(code_points, _encode_character)
        starts, stops = word_bounds(symbols)
        word_ids = (
            self.hashes(symbols, starts, stops) % self._word_lines + NUM_WORD_SHAPES
        )
        shape_ids = (
            (symbols[starts] & 7) << 6
            | (symbols[stops - 2] & 7) << 3
            | symbols[stops - 1] & 7
        )
        return starts, np.column_stack([word_ids, shape_ids]).astype(np.int32)


def index_vectors(vocab_size: int, dimensions: int, seed: int) -> np.ndarray:
    """Return the positions of each index vector's `INDEX_ENTRIES` entries, which alternate between +1 and -1."""
    return np.random.default_rng(seed).integers(
        dimensions, size=(INDEX_ENTRIES, vocab_size), dtype=np.int16
    )


def context_vectors(
    docs: DataFrame, word_buckets: int, dimensions: int, seed: int
) -> np.ndarray:
    """For each shape and word bucket, sum the index vectors of its immediate neighbours across `docs`."""
    vocab_size = NUM_WORD_SHAPES + word_buckets
    index_positions = index_vectors(vocab_size, dimensions, seed)

    def accumulate_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        flat_sums = sums.reshape(-1)
        for words in WordIndexer(vocab_size).split(batch["text"]):
            pair_starts = np.flatnonzero(np.diff(words.owners()) == 0)
            left_ids = words.values[pair_starts].ravel()
            right_ids = words.values[pair_starts + 1].ravel()
            for centres, neighbours in ((left_ids, right_ids), (right_ids, left_ids)):
                row_offsets = centres.astype(np.int64) * dimensions
                neighbours = neighbours.astype(np.int64)
                for entry, positions in enumerate(index_positions):
                    np.add.at(
                        flat_sums,
                        row_offsets + positions.take(neighbours),
                        (-1) ** entry,
                    )

    return aggregate_matrix(
        docs.select(utf8_bytes("text").alias("text")),
        (vocab_size, dimensions),
        accumulate_batch,
    )


def feature_count(vectors: np.ndarray) -> int:
    return 2 * vectors.shape[1] + 3


def pooled_features(texts: pa.Array, vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each text's mean word and shape vectors, mean adjacent cosine similarity for both, and log word count.

    The similarities distinguish a text that repeats words consecutively from one that only has the same vocabulary.
    """
    for words in WordIndexer(len(vectors)).split(texts):
        for token_ids in words.by_text():
            vector_sum = np.zeros(2 * vectors.shape[1])
            similarity_sum = np.zeros(2)
            for start in range(0, len(token_ids), WORD_BATCH_SIZE):
                batch_with_overlap = vectors.take(
                    token_ids[start : start + WORD_BATCH_SIZE + 1].T, axis=0
                )
                batch = batch_with_overlap[:, :WORD_BATCH_SIZE]
                vector_sum += (np.ones(batch.shape[1], np.float32) @ batch).ravel()
                similarity_sum += [
                    np.vdot(sequence[:-1], sequence[1:])
                    for sequence in batch_with_overlap
                ]
            num_words = len(token_ids)
            yield np.concatenate(
                [
                    vector_sum / max(num_words, 1),
                    similarity_sum / max(num_words - 1, 1),
                    [np.log1p(num_words)],
                ]
            )


def fit_word_vectors(
    docs: DataFrame, word_buckets: int = 1 << 15, dimensions: int = 64, seed: int = 0
) -> np.ndarray:
    """Fit unit-length word vectors on all texts of `docs`. The table size is independent of the corpus size.

    Each vector weights the word's context and index vectors equally, so words in similar contexts stay distinct.
    """
    vectors = normalise_rows(
        context_vectors(docs, word_buckets, dimensions, seed).astype(float)
    )
    for entry, positions in enumerate(index_vectors(len(vectors), dimensions, seed)):
        vectors[np.arange(len(vectors)), positions] += (-1) ** entry / np.sqrt(
            INDEX_ENTRIES
        )
    return normalise_rows(vectors).astype(np.float32)
