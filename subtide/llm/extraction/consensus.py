"""Main-text extraction in which each host's pages vote on the DOM path of the article in their template.

Single-page scoring can fail, for example when a comment thread is longer than the article. Each page therefore
votes for the path of its best container, Spark aggregates the votes per host, and every page is then extracted
at its host's winning paths. Before the vote, a similar aggregation detects boilerplate: text repeated at a path
whose content rarely changes between pages, such as a site-wide notice. Other text at that path is retained, as
is repeated text that is a page's only article body. Such a page does not vote, and the remaining pages are
deduplicated by text, so neither exact duplicates nor near-duplicates inflate the counts.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    inline,
    lower,
    regexp_extract,
    when,
    xxhash64,
)

from subtide.llm.common.batches import with_computed_columns
from subtide.llm.common.rows import lookup_join, utf8_bytes
from subtide.llm.extraction.outline import (
    NODES_TYPE,
    ROOT,
    Node,
    Outline,
    generalise_path,
)
from subtide.llm.extraction.page import Page
from subtide.operators.frames import aggregate
from subtide.storage.scratch import materialize, staged

HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)
# Text is boilerplate if it is on at least this many distinct pages, at a path averaging at least as many per text.
PAGES_PER_BOILERPLATE_TEXT = 4


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.25
) -> DataFrame:
    """Return page_id, url, text and the text's DOM `path` for each row of `pages` (page_id, url, html).

    The text is the article's blocks in document order, joined by newlines, with character references
    decoded and whitespace collapsed; a line break ends a block. A path wins with at least `min_votes` votes
    and `min_share` of its host's votes. Ties go to the more specific path, then are broken alphabetically.

    A page with no host or no winning path falls back to its own best container. Null or empty html
    yields empty text, long pages are not truncated, and rows with null or duplicate ids each get a
    result. Other columns are ignored, and empty input returns no rows.

    A duplicated article next to a dateline is indistinguishable from a site-wide notice next to a short post.
    If no winning path identifies which of the two is the article, both are kept.
    """
    host_pages = pages.select(
        "page_id",
        "url",
        "html",
        regexp_extract(lower("url"), HOST_PATTERN, 1).alias("host"),
    )
    host_pages = host_pages.withColumn("page", xxhash64("host", "html"))
    with staged(
        pages.sparkSession, _build_outlines(host_pages.filter("host != ''"))
    ) as outlines:
        boilerplate, exemptions = _fixtures(outlines, min_share)
        voters = lookup_join(outlines.drop("parts"), boilerplate, "host").join(
            exemptions, "page", "left"
        )
        winners = _select_winning_paths(voters, min_votes, min_share)
        enriched = lookup_join(
            host_pages, boilerplate.join(winners, "host", "full"), "host"
        ).join(exemptions, "page", "left")

    def extract_batch(*columns: pa.Array) -> Iterator[tuple]:
        for html, host_boilerplate, exempt_paths, winning_paths in zip(*columns):
            yield _extract_article(
                _parse_page(html),
                _find_page_boilerplate(host_boilerplate, exempt_paths),
                winning_paths.as_py() or [],
            )

    inputs = utf8_bytes("html"), col("standing"), col("exempt"), col("winners")
    return with_computed_columns(
        enriched, "text string, path string", extract_batch, *inputs
    ).select("page_id", "url", "text", "path")


def _parse_page(html: pa.BinaryScalar) -> Page:
    return Page(html.as_py().decode("utf-8-sig", "replace"))


def _find_page_boilerplate(
    host_boilerplate: pa.ListScalar, exempt_paths: pa.ListScalar
) -> dict[str, dict]:
    """Map a page's boilerplate paths to the min (`fewest`) and max (`most`) page counts of their repeated texts."""
    exempt_set = set(exempt_paths.as_py() or [])
    return {
        stats["path"]: stats
        for stats in host_boilerplate.as_py() or []
        if stats["path"] not in exempt_set
    }


def _extract_article(
    page: Page, boilerplate: Mapping[str, dict], winning_paths: Sequence[str]
) -> tuple[str, str]:
    """Return the page's article text and its path."""
    outline = Outline(page.nodes, boilerplate)
    containers = outline.follow(winning_paths)
    if not containers and outline.lacks_body():
        containers = _find_body_with_boilerplate(outline, boilerplate, winning_paths)
    containers = containers or [outline.best()]
    excluded_paths = set(boilerplate)
    if body_chars := outline.repeated_body(containers):
        # Text that appears on more pages than the body's longest part belongs to the template.
        body_page_count = boilerplate[max(body_chars, key=body_chars.get)]["most"]
        excluded_paths -= {
            path
            for path in body_chars
            if boilerplate[path]["fewest"] <= body_page_count
        }
    return page.text(containers, excluded_paths), page.nodes[containers[0]].path


def _find_body_with_boilerplate(
    outline: Outline, boilerplate: Mapping[str, dict], winning_paths: Sequence[str]
) -> list[int]:
    """Restore boilerplate, least frequent first, until a winning path matches, and return that path's containers.

    If none matches, fall back to the best containers with and without boilerplate.
    """
    for page_count in sorted({stats["fewest"] for stats in boilerplate.values()}):
        excluded_paths = {
            path for path, stats in boilerplate.items() if stats["fewest"] > page_count
        }
        if containers := Outline(outline.nodes, excluded_paths).follow(winning_paths):
            return containers
    best = outline.best()
    return [Outline(outline.nodes).best(), *([best] if outline.scores[best] else [])]


def _build_outlines(host_pages: DataFrame) -> DataFrame:
    """Parse each page into its voting inputs: its `nodes`, and hashes of its full text (`voter`) and its `parts`."""

    def hash_text(text: str) -> int:
        return xxhash.xxh64_intdigest(text) >> 1

    def compute_outlines(htmls: pa.Array) -> Iterator[tuple]:
        for page in map(_parse_page, htmls):
            yield hash_text(page.text([ROOT])), page.nodes, [
                (path, hash_text(text)) for path, text in page.parts()
            ]

    schema = (
        f"voter long, nodes {NODES_TYPE}, parts array<struct<path: string, text: long>>"
    )
    return with_computed_columns(
        host_pages, schema, compute_outlines, utf8_bytes("html")
    ).select("host", "page", "voter", "nodes", "parts")


def _fixtures(outlines: DataFrame, min_share: float) -> tuple[DataFrame, DataFrame]:
    """Return each host's boilerplate paths (`standing`) and, per page, those where it has other text (`exempt`).

    Both lists are bounded by page size, regardless of how many pages and repeated texts a host has. Once
    materialised, the exemptions are broadcast if small; otherwise adaptive query execution splits skewed partitions.
    """
    parts = outlines.select("host", "page", "voter", inline("parts"))
    key_cols = ["host", "path", "text"]
    text_counts = materialize(
        aggregate(parts, key_cols, copies="count(DISTINCT voter)")
    )
    is_repeated = col("copies") >= PAGES_PER_BOILERPLATE_TEXT
    repeat_count = when(is_repeated, col("copies"))
    path_stats = aggregate(
        text_counts,
        key_cols[:2],
        votes="sum(copies)",
        texts="count(*)",
        fewest=F.min(repeat_count),
        most=F.max(repeat_count),
    )
    path_stats = _filter_by_vote_share(
        path_stats.filter(col("votes") >= PAGES_PER_BOILERPLATE_TEXT * col("texts")),
        outlines,
        min_share,
    )

    rare_texts = materialize(
        text_counts.filter(~is_repeated).join(path_stats, key_cols[:2], "left_semi")
    )
    exemptions = aggregate(
        parts.join(rare_texts, key_cols, "left_semi"),
        ["page"],
        exempt="collect_set(path)",
    )
    boilerplate = aggregate(
        path_stats, ["host"], standing="collect_list(struct(path, fewest, most))"
    )
    return materialize(boilerplate), materialize(exemptions)


def _select_winning_paths(
    outlines: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return each host's winning paths, most votes first. A page votes for its best path, exact and generalised."""

    def compute_votes(*columns: pa.Array) -> Iterator[tuple]:
        for nodes, host_boilerplate, exempt_paths in zip(*columns):
            outline = Outline(
                [Node(**node) for node in nodes.as_py()],
                _find_page_boilerplate(host_boilerplate, exempt_paths),
            )
            best = outline.best()
            path = outline.nodes[best].path
            yield (
                [path, generalise_path(path)] if outline.scores[best] else []
            ), outline.lacks_body()

    inputs = col("nodes"), col("standing"), col("exempt")
    page_votes = with_computed_columns(
        outlines, "paths array<string>, abstains boolean", compute_votes, *inputs
    )
    with staged(
        outlines.sparkSession,
        page_votes.filter("NOT abstains").select("host", "voter", "paths"),
    ) as valid_votes:
        path_votes = valid_votes.select("host", "voter", explode("paths").alias("path"))
        vote_counts = aggregate(
            path_votes, ["host", "path"], votes="count(DISTINCT voter)"
        )
        winning_paths = _filter_by_vote_share(
            vote_counts.filter(col("votes") >= min_votes), valid_votes, min_share
        )
    return aggregate(
        winning_paths,
        ["host"],
        winners="sort_array(collect_list(struct(-votes, path))).path",
    )


def _filter_by_vote_share(
    paths: DataFrame, voters: DataFrame, min_share: float
) -> DataFrame:
    """Keep the `paths` whose `votes` are at least `min_share` of their host's distinct `voters`.

    The number of paths kept per host is bounded by page size, regardless of how many pages the host has.
    """
    quorums = aggregate(voters, ["host"], quorum=min_share * count_distinct("voter"))
    return materialize(
        lookup_join(materialize(paths), quorums, "host").filter("votes >= quorum")
    )
