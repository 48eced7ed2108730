"""Parse HTML, including malformed markup, into nested elements and text blocks in one linear pass."""

import re
from collections import Counter
from html import unescape

# Groups of HTML element names.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q ruby s samp small span
    strike strong sub sup time tt u var""".split()
)
CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
DOCUMENT_TAGS = frozenset("html head body".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav template".split())
# Elements that can be part of an article but never its container.
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary table tbody tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes, for elements whose end tag is optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo recommended related replies reply share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar trending""".split()
)
# Class/id keywords that indicate an article. A header inside one belongs to the article, not the page.
ARTICLE_WORDS = frozenset("article content entry post story".split())

ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
MARKUP_RE = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z) | [!?][^>]*>?
      | (script|style|title|textarea|noscript|iframe)(?=[\s>]){ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)({ATTRIBUTES_PATTERN})>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
GENERATED_NAME_RE = re.compile(r"(?<![^\W_])[a-zA-Z]*+\d++[a-zA-Z][^\W_]*")
HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits, and no number that large is a valid code point.
OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{1000,};?")


class Element:
    """A block-level element. `is_furniture` flags definite boilerplate; `is_suspect` flags likely boilerplate."""

    def __init__(self, parent: "Element | None", tag: str, attributes: dict[str, str]):
        self.parent, self.tag = parent, tag
        self.names = (
            sorted(attributes.get("class", "").split())
            or attributes.get("id", "").split()
        )
        self.is_article = (
            tag == "article" or attributes.get("itemprop") == "articleBody"
        )
        self.is_furniture = (
            tag in BOILERPLATE_TAGS
            or _is_hidden(attributes)
            or attributes.get("role") in BOILERPLATE_ROLES
        )
        # A heading's id is usually derived from its text and does not indicate its role.
        words = _name_words(
            attributes, ["class"] if tag in HEADING_TAGS else ["class", "id"]
        )
        opens_article = (
            self.is_article or tag == "main" or not ARTICLE_WORDS.isdisjoint(words)
        )
        self.in_article = opens_article or (parent is not None and parent.in_article)
        is_page_header = (tag == "header" or "header" in words) and not self.in_article
        self.is_suspect = (
            tag == "form" or is_page_header or not BOILERPLATE_WORDS.isdisjoint(words)
        )


class ParsedMarkup:
    """A page's `elements`, parents first, and its `blocks` as (element, text, link text length) tuples."""

    def __init__(self, html: str):
        self.elements = [Element(None, "body", {})]
        self.blocks: list[tuple[Element, str, int]] = []
        # Stack of open tags: (tag name, element that owns its text, whether that text is skipped).
        self._open = [("body", self.elements[0], False)]
        self._depths = Counter()
        self._texts, self._linked = [], 0

        parts = MARKUP_RE.split(
            OVERLONG_CHARREF_RE.sub("\N{REPLACEMENT CHARACTER}", html)
        )
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._open[-1][2]:
            self._texts.append(unescape(text))
            if self._depths["a"]:
                self._linked += len(self._texts[-1].strip())

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    (self._open[-1][1], text, min(self._linked, len(text)))
                )
            self._texts, self._linked = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if (
            tag in VOID_TAGS
            or tag in DOCUMENT_TAGS
            or (raw_attrs.endswith("/") and tag not in INLINE_TAGS)
        ):
            if tag in ("br", "hr"):
                self._end_block()
            return
        attributes = (
            {
                name.lower(): value.strip("\"'")
                for name, value in ATTRIBUTE_RE.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        if tag in INLINE_TAGS or tag in CONTROL_TAGS or self._open[-1][2]:
            self._start_inline(tag, attributes)
            return
        self._end_block()
        self._close("p")
        while self._open[-1][1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1][1].tag)
        self.elements.append(Element(self._open[-1][1], tag, attributes))
        self._push(tag, self.elements[-1], False)

    def _start_inline(self, tag: str, attributes: dict[str, str]) -> None:
        _, element, skip_text = self._open[-1]
        # In syntax-highlighted code, a class such as "comment" marks content, not boilerplate.
        in_code = self._depths["pre"] or self._depths["code"]
        is_boilerplate = not in_code and not BOILERPLATE_WORDS.isdisjoint(
            _name_words(attributes, ["class"])
        )
        if tag != "a" or "href" in attributes:
            self._push(
                tag,
                element,
                skip_text
                or is_boilerplate
                or tag in CONTROL_TAGS
                or _is_hidden(attributes),
            )

    def _push(self, tag: str, element: Element, skip_text: bool) -> None:
        self._open.append((tag, element, skip_text))
        self._depths[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "p":
            self._end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with all tags nested inside it."""
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            if self._open[-1][1] is not self._open[-2][1]:
                self._end_block()
            self._depths[self._open.pop()[0]] -= 1


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "style" in attributes and HIDDEN_STYLE_RE.search(attributes["style"]):
        return True
    return "hidden" in attributes or attributes.get("aria-hidden") == "true"


def _name_words(attributes: dict[str, str], keys: list[str]) -> list[str]:
    """Split class names or ids into lowercase words, ignoring generated names such as x7ad3."""
    names = [
        GENERATED_NAME_RE.sub("", attributes[key]) for key in keys if key in attributes
    ]
    return [word.lower() for name in names for word in NAME_WORD_RE.findall(name)]
