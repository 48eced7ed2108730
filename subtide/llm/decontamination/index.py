"""Index benchmark items by latent embedding and n-gram, and search batches of texts for them."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subtide.llm.common.words import WordBatch, WordHasher
from subtide.llm.decontamination.checks import (
    MatchEvidence,
    BenchmarkItem,
    ContaminationRules,
)
from subtide.llm.decontamination.latent import (
    PASSAGE_WORDS,
    embed_passages,
    iter_passage_batches,
    to_word_batch,
)
from subtide.llm.decontamination.runs import NgramIndex

# Number of trailing words used as the answer when an item has no explicit answer.
CLOSING_WORDS = 5
# A passage is checked against the matched item section and its two neighbours, which covers a typical item in full.
SECTION_WORDS = 128
# Number of passages scored against all items per batch.
QUERY_BATCH_SIZE = 512
CHECK_CACHE_SIZE = 1 << 15


def encode_term_ids(texts: pa.Array, vocabulary: np.ndarray) -> pa.ListArray:
    """Encode each text as 1-based indices into `vocabulary`, using 0 for out-of-vocabulary words."""
    vocabulary_array = pa.array(vocabulary)
    terms, lengths = [np.zeros(0, np.int32)], [[0]]
    for words in WordHasher().split(texts):
        terms.append(
            pc.index_in(words.values, vocabulary_array).fill_null(-1).to_numpy() + 1
        )
        lengths.append(np.diff(words.offsets))
    return pa.ListArray.from_arrays(
        np.cumsum(np.concatenate(lengths), dtype=np.int32), np.concatenate(terms)
    )


class BenchmarkIndex:
    """An embedding and n-gram index over a `table` of items (item_id, text, answer) that verifies matches with `rules`."""

    def __init__(
        self,
        table: pa.Table,
        vocabulary: np.ndarray,
        term_vectors: np.ndarray,
        rules: ContaminationRules,
    ):
        texts, answers = (
            to_word_batch(encode_term_ids(table[name], vocabulary))
            for name in ("text", "answer")
        )
        self._ids = table["item_id"].to_pylist()
        self._texts = texts.by_text()
        self._answers = answers.by_text()
        self._term_vectors = term_vectors
        self._rules = rules
        self._runs = NgramIndex(
            texts, max(min(rules.min_words, rules.quoted_words), 1), SECTION_WORDS
        )
        batches = list(iter_passage_batches(texts))
        self._places = [
            location
            for batch in batches
            for location in zip(batch.owners.tolist(), batch.starts.tolist())
        ]
        self._vectors = np.concatenate(
            [embed_passages(batch, term_vectors) for batch in batches]
        )
        self._excerpts: dict[tuple[int, int], BenchmarkItem] = {}

    def candidates(
        self, texts: WordBatch, min_cosine: float
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, start in text, item passage index, cosine) for passage pairs that reach `min_cosine`."""
        for passages in iter_passage_batches(texts):
            vectors = embed_passages(passages, self._term_vectors)
            for offset in range(0, len(vectors), QUERY_BATCH_SIZE):
                cosines = vectors[offset : offset + QUERY_BATCH_SIZE] @ self._vectors.T
                rows, columns = np.divmod(
                    np.flatnonzero(cosines >= min_cosine), len(self._vectors)
                )
                hits = (
                    passages.owners[offset + rows],
                    passages.starts[offset + rows],
                    columns,
                    cosines[rows, columns],
                )
                yield from zip(*(values.tolist() for values in hits))

    def leaks(self, texts: WordBatch, min_cosine: float) -> list[list[tuple]]:
        """For each text, return one tuple per matched item: its id, the best `MatchEvidence` fields and the cosine."""
        terms = texts.by_text()
        best_matches: list[dict[int, tuple[MatchEvidence, float]]] = [{} for _ in terms]

        def has_full_match(text_idx: int, item_idx: int) -> bool:
            return (
                item_idx in best_matches[text_idx]
                and best_matches[text_idx][item_idx][0].lcs_share == 1
            )

        # Cache the check, since all n-grams of one quote resolve to the same region.
        @lru_cache(CHECK_CACHE_SIZE)
        def check_region(
            text_idx: int, excerpt: BenchmarkItem, region_start: int, region_end: int
        ) -> MatchEvidence | None:
            return excerpt.leak_in(
                terms[text_idx][region_start:region_end].tolist(), self._rules
            )

        for text_idx, start, passage_idx, cosine in self.candidates(texts, min_cosine):
            item_idx, start_in_item = self._places[passage_idx]
            current_best = best_matches[text_idx].get(item_idx)
            if has_full_match(text_idx, item_idx):
                best_matches[text_idx][item_idx] = max(
                    current_best, (current_best[0], cosine)
                )
            elif evidence := check_region(
                text_idx,
                *self._overlay(len(terms[text_idx]), start, item_idx, start_in_item),
            ):
                best_matches[text_idx][item_idx] = max(
                    current_best or (), (evidence, cosine)
                )

        for text_idx, start, item_idx, starts_in_item in self._runs.matches(texts):
            for start_in_item in map(int, starts_in_item):
                if has_full_match(text_idx, item_idx):
                    break
                evidence = check_region(
                    text_idx,
                    *self._overlay(
                        len(terms[text_idx]), start, item_idx, start_in_item
                    ),
                )
                if evidence and (
                    item_idx not in best_matches[text_idx]
                    or evidence > best_matches[text_idx][item_idx][0]
                ):
                    best_matches[text_idx][item_idx] = evidence, self._cosine(
                        terms[text_idx], start, item_idx, start_in_item
                    )
        return [
            [
                (self._ids[item_idx], *best_evidence, cosine)
                for item_idx, (best_evidence, cosine) in matches.items()
            ]
            for matches in best_matches
        ]

    def _overlay(
        self, text_length: int, start: int, item_idx: int, start_in_item: int
    ) -> tuple[BenchmarkItem, int, int]:
        """Align a text and an item at the given word offsets; return the item excerpt and the text region's bounds."""
        section = start_in_item // SECTION_WORDS
        excerpt_start = max(section - 1, 0) * SECTION_WORDS
        if (item_idx, section) not in self._excerpts:
            item_terms = self._texts[item_idx]
            answer = self._answers[item_idx]
            excerpt_terms = item_terms[
                excerpt_start : (section + 2) * SECTION_WORDS
            ].tolist()
            self._excerpts[item_idx, section] = BenchmarkItem(
                excerpt_terms,
                (answer if len(answer) else item_terms[-CLOSING_WORDS:]).tolist(),
            )
        excerpt = self._excerpts[item_idx, section]
        region_start = start - start_in_item + excerpt_start
        # The margin allows for partially overlapping passages and for words inserted by paraphrasing.
        margin = max(PASSAGE_WORDS // 2, self._rules.quoted_words) + excerpt.length // 4
        region_end = (
            region_start
            + max(excerpt.length, PASSAGE_WORDS)
            + len(self._answers[item_idx])
        )
        return (
            excerpt,
            max(region_start - margin, 0),
            min(region_end + margin, text_length),
        )

    def _cosine(
        self, terms: np.ndarray, start: int, item_idx: int, start_in_item: int
    ) -> float:
        """Return the cosine similarity of the text and item passages starting at the given offsets."""
        text_passage = terms[start:][:PASSAGE_WORDS]
        item_passage = self._texts[item_idx][start_in_item:][:PASSAGE_WORDS]
        pair = WordBatch(
            np.concatenate([text_passage, item_passage]),
            np.cumsum([0, len(text_passage), len(item_passage)]),
        )
        return float(
            np.dot(
                *embed_passages(next(iter_passage_batches(pair)), self._term_vectors)
            )
        )
