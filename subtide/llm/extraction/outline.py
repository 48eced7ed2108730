"""Score a page's containers and look them up by path, using a structural outline that stores no text."""

import re
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from subtide.llm.extraction.markup import HEADING_TAGS, TEXT_BLOCK_TAGS

# Fraction of a container's prose length propagated to its parent, so that the tightest container scores highest.
DECAY = 0.7
HEADLINE_BONUS, ARTICLE_BONUS = 2.0, 3.0
# A headline belongs to the nearest container with at least this many characters of prose.
BODY_CHARS = 200
NUMBERED_NAME_RE = re.compile(r"\.[^./\d]*\d[^./]*")

NODES_TYPE = "array<struct<parent: int, tag: string, path: string, is_named: boolean, is_article: boolean, prose: int>>"
ROOT = 0


class Node(NamedTuple):
    """An outline element. `parent` is its parent's index, and `prose` is the length of its own non-link text."""

    parent: int
    tag: str
    path: str
    is_named: bool
    is_article: bool
    prose: int


def generalise_path(path: str) -> str:
    """Strip class names and ids containing digits from the path, since they tend to vary between pages."""
    return NUMBERED_NAME_RE.sub("", path)


def subtree_nodes(nodes: Sequence[Node], containers: Collection[int]) -> set[int]:
    """Return the indices of `containers` and all their descendants."""
    subtree = set(containers)
    for index, node in enumerate(nodes):
        if node.parent in subtree:
            subtree.add(index)
    return subtree


class Outline:
    """A page's `nodes`, parents first, and its container `scores`. Text at `boilerplate_paths` is not scored."""

    def __init__(self, nodes: Sequence[Node], boilerplate_paths: Collection[str] = ()):
        self.nodes = nodes
        self._fixtures = boilerplate_paths
        prose_chars = [
            0 if node.path in boilerplate_paths else node.prose for node in nodes
        ]
        for index in range(len(nodes) - 1, ROOT, -1):
            prose_chars[nodes[index].parent] += prose_chars[index] * (
                1 if nodes[index].tag in TEXT_BLOCK_TAGS else DECAY
            )
        self._bonuses = self._markup_bonuses(prose_chars, boilerplate_paths)
        self.scores = {
            container: prose_chars[container] * bonus
            for container, bonus in self._bonuses.items()
        }

    def best(self) -> int:
        """Return the highest-scoring container; ties go to the last in document order."""
        return max(self.scores, key=self.scores.get)

    def lacks_body(self) -> bool:
        """Return whether removing boilerplate leaves no article body and the removed text could itself be the body."""
        best = self.best()
        return bool(
            self.repeated_body([best], [best if self.nodes[best].is_article else ROOT])
        )

    def repeated_body(
        self, containers: Collection[int], extra_roots: Collection[int] = ()
    ) -> Counter[str]:
        """Return the prose length per boilerplate path under `containers` or `extra_roots`.

        The result is empty unless the other prose in `containers` is shorter than both that total and BODY_CHARS.
        """
        subtree = subtree_nodes(self.nodes, containers)
        repeated_chars = Counter()
        content_chars = sum(
            self.nodes[index].prose
            for index in subtree
            if self.nodes[index].path not in self._fixtures
        )
        if content_chars < BODY_CHARS:
            for index in sorted(subtree | subtree_nodes(self.nodes, extra_roots)):
                if self.nodes[index].path in self._fixtures:
                    repeated_chars[self.nodes[index].path] += self.nodes[index].prose
        return repeated_chars if repeated_chars.total() > content_chars else Counter()

    def follow(self, winning_paths: Sequence[str]) -> list[int]:
        """Return the containers at the first winning path that matches the page, if any.

        A generalised path aggregates the votes of all its variants, so variants that also win are tried just before
        it. A path is skipped if it would miss the page's headline or article element, since it then belongs to
        another of the host's templates.
        """
        best = self.best()
        ranks = {path: rank for rank, path in enumerate(winning_paths)}
        for path in sorted(
            ranks,
            key=lambda path: (
                ranks.get(generalise_path(path), 0),
                path == generalise_path(path),
            ),
        ):
            matches = self._at(path)
            if matches and (
                self._bonuses[best] == 1 or max(map(self._bonuses.get, matches)) > 1
            ):
                return matches
        return []

    def _at(self, path: str) -> list[int]:
        """Return all named containers at `path`, as parts of one article, or else the best unnamed or generalised match."""
        paths = {container: self.nodes[container].path for container in self.scores}
        if named := [
            container
            for container, node_path in paths.items()
            if node_path == path and self.nodes[container].is_named
        ]:
            return named
        candidates = [
            index
            for index, node_path in paths.items()
            if self.scores[index] and path in (node_path, generalise_path(node_path))
        ]
        return [max(candidates, key=self.scores.get)] if candidates else []

    def _markup_bonuses(
        self, prose_chars: Sequence[float], boilerplate_paths: Collection[str]
    ) -> dict[int, float]:
        """Compute each container's score multiplier for containing the headline or being marked up as an article."""
        headline_nodes = self._headlines(boilerplate_paths)
        bonuses = {}
        for index, node in reversed(list(enumerate(self.nodes))):
            is_container = node.tag not in TEXT_BLOCK_TAGS
            has_headline = index in headline_nodes and index != ROOT
            if has_headline and (
                not is_container
                or node.tag == "section"
                or prose_chars[index] < BODY_CHARS
            ):
                headline_nodes.add(node.parent)
            if is_container:
                bonuses[index] = (
                    HEADLINE_BONUS**has_headline * ARTICLE_BONUS**node.is_article
                )
        return bonuses

    def _headlines(self, boilerplate_paths: Collection[str]) -> set[int]:
        """Return every h1 or, if there are none, the highest-level heading if it is the only one at that level."""
        content_tags = (
            (index, node.tag)
            for index, node in enumerate(self.nodes)
            if node.path not in boilerplate_paths
        )
        levels = {index: tag for index, tag in content_tags if tag in HEADING_TAGS}
        top_level = min(levels.values(), default="")
        headlines = {index for index, level in levels.items() if level == top_level}
        return headlines if top_level == "h1" or len(headlines) == 1 else set()
