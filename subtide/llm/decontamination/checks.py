"""Exact contamination checks for candidate passages: longest common subsequence (LCS), quote and answer match."""

from collections.abc import Sequence
from typing import NamedTuple


class ContaminationRules(NamedTuple):
    """Thresholds for deciding whether a document region is contaminated by a benchmark item.

    Their LCS must have at least `min_words` words; shorter items never match, since they would often
    occur by chance. The region is then contaminated if the LCS covers at least `min_share` of the item, or
    `share_with_answer` when the answer appears verbatim, or if `quoted_words` consecutive words match.
    """

    min_words: int = 8
    min_share: float = 0.65
    share_with_answer: float = 0.45
    quoted_words: int = 13


class MatchEvidence(NamedTuple):
    lcs_share: float
    longest_quote: int
    answer_found: bool


class BenchmarkItem:
    """A benchmark item, or an excerpt of a long one, encoded as term ids."""

    def __init__(self, terms: Sequence[int], answer: Sequence[int] = ()):
        self.length = len(terms)
        self.answer = list(answer)
        self._places: dict[int, list[int]] = {}
        for position, term in enumerate(terms):
            self._places.setdefault(term, []).append(position)
        self._masks = {
            term: sum(1 << position for position in positions)
            for term, positions in self._places.items()
        }

    def common_subsequence(self, region: list[int]) -> int:
        """Return the length of the LCS with `region`, using a bit-parallel algorithm with one bit per item word."""
        unmatched = full_mask = (1 << self.length) - 1
        for mask in filter(None, map(self._masks.get, region)):
            matched = unmatched & mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return self.length - unmatched.bit_count()

    def longest_quote(self, region: list[int]) -> int:
        """Return the length, in words, of the longest common substring of the item and `region`."""
        match_lengths, longest = {}, 0
        for term in region:
            match_lengths = {
                position: match_lengths.get(position - 1, 0) + 1
                for position in self._places.get(term, ())
            }
            longest = max([longest, *match_lengths.values()])
        return longest

    def is_answered_in(self, region: list[int]) -> bool:
        size = len(self.answer)
        return size > 0 and any(
            region[start : start + size] == self.answer
            for start in range(len(region) - size + 1)
        )

    def leak_in(
        self, region: list[int], rules: ContaminationRules
    ) -> MatchEvidence | None:
        lcs_length = self.common_subsequence(region)
        lcs_share = lcs_length / self.length
        is_candidate = (
            lcs_share >= min(rules.min_share, rules.share_with_answer)
            or lcs_length >= rules.quoted_words
        )
        if lcs_length < rules.min_words or not is_candidate:
            return None
        evidence = MatchEvidence(
            lcs_share, self.longest_quote(region), self.is_answered_in(region)
        )
        meets_answer_rule = (
            evidence.answer_found and lcs_share >= rules.share_with_answer
        )
        return (
            evidence
            if lcs_share >= rules.min_share
            or meets_answer_rule
            or evidence.longest_quote >= rules.quoted_words
            else None
        )
