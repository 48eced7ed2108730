"""A parsed page with obvious boilerplate removed: an outline with tag-class paths, and the associated text."""

from collections import defaultdict
from collections.abc import Collection

from subtide.llm.extraction.markup import (
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    ParsedMarkup,
)
from subtide.llm.extraction.outline import Node, subtree_nodes

MENU_LINK_SHARE = 0.6
# Maximum number of segments in a path: the element itself plus its nearest ancestors.
PATH_STEPS = 8


class Page:
    """A page whose `nodes` are its containers, named elements and headings. Other elements merge into their parent."""

    def __init__(self, html: str):
        markup = ParsedMarkup(html)
        node_indices, node_elements = {None: -1}, []
        for element in _remove_boilerplate(markup):
            if (
                element.names
                or element.tag in HEADING_TAGS
                or element.tag not in TEXT_BLOCK_TAGS
            ):
                node_indices[element] = len(node_elements)
                node_elements.append(element)
            else:
                node_indices[element] = node_indices[element.parent]

        self._blocks = []
        prose_chars = [0] * len(node_elements)
        for element, text, link_length in markup.blocks:
            if element in node_indices:
                self._blocks.append((node_indices[element], text))
                prose_chars[node_indices[element]] += len(text) - link_length

        self.nodes, segments = [], {-1: ()}
        for index, element in enumerate(node_elements):
            parent = node_indices[element.parent]
            segments[index] = (
                *segments[parent][1 - PATH_STEPS :],
                ".".join([element.tag, *element.names]),
            )
            # An unnamed heading shares its container's path, so one repeated in every article is not boilerplate.
            path = "/".join(
                segments[
                    (
                        parent
                        if element.tag in HEADING_TAGS and not element.names
                        else index
                    )
                ]
            )
            self.nodes.append(
                Node(
                    parent,
                    element.tag,
                    path,
                    bool(element.names),
                    element.is_article,
                    prose_chars[index],
                )
            )

    def text(
        self, containers: Collection[int], boilerplate_paths: Collection[str] = ()
    ) -> str:
        """Join the text blocks inside `containers`, excluding those at `boilerplate_paths`."""
        included = {
            index
            for index in subtree_nodes(self.nodes, containers)
            if self.nodes[index].path not in boilerplate_paths
        }
        return "\n".join(text for index, text in self._blocks if index in included)

    def parts(self) -> list[tuple[str, str]]:
        """Return (path, text) pairs, excluding the paths of elements marked up as articles."""
        article_paths = {node.path for node in self.nodes if node.is_article}
        blocks_by_path = defaultdict(list)
        for index, text in self._blocks:
            blocks_by_path[self.nodes[index].path].append(text)
        return [
            (path, "\n".join(blocks))
            for path, blocks in blocks_by_path.items()
            if path not in article_paths
        ]


def _remove_boilerplate(markup: ParsedMarkup) -> list[Element]:
    """Return the elements outside menus, adverts, comments and other boilerplate.

    Suspected boilerplate is kept if it wraps the headline and most of the page's prose, as with a
    layout class such as "with-sidebar" or a form around the whole page.
    """
    text_chars = defaultdict(int)
    link_chars = defaultdict(int)
    headline_ancestors = set()
    boilerplate = set()
    for element, text, link_length in markup.blocks:
        text_chars[element] += len(text)
        link_chars[element] += link_length
    page_prose_chars = sum(text_chars.values()) - sum(link_chars.values())
    subtree_prose_chars = defaultdict(
        int,
        {element: size - link_chars[element] for element, size in text_chars.items()},
    )

    for element in reversed(markup.elements[1:]):
        subtree_prose_chars[element.parent] += subtree_prose_chars[element]
        has_headline = element.tag in ("h1", "main") or element in headline_ancestors
        wraps_article = (
            has_headline and 2 * subtree_prose_chars[element] > page_prose_chars
        )
        may_be_menu = not has_headline and (
            element.tag in ("ul", "ol") or element.tag not in TEXT_BLOCK_TAGS
        )
        is_menu = (
            may_be_menu and link_chars[element] > MENU_LINK_SHARE * text_chars[element]
        )
        if (
            element.is_furniture
            or is_menu
            or (element.is_suspect and not wraps_article)
        ):
            boilerplate.add(element)
            continue
        text_chars[element.parent] += text_chars[element]
        link_chars[element.parent] += link_chars[element]
        if has_headline:
            headline_ancestors.add(element.parent)

    for element in markup.elements:
        if element.parent in boilerplate:
            boilerplate.add(element)
    return [element for element in markup.elements if element not in boilerplate]
