"""Extract the main text of web pages using tag-path ratios (after Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a tag path, and are longer and more punctuated than the text on
other paths. Text statistics are aggregated per path, and the totals and their ratios to element
counts are combined into one score. Scores are smoothed over the path tree so that headings and
lists inherit the score of neighbouring paragraphs, and a threshold selects the paths to keep.
Pages are processed independently, so a crawl takes one scan and no shuffle, regardless of host
skew.
"""

import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.arrays import as_bytes, map_column
from returnrisk.llm.html_blocks import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    BOILERPLATE_KEYWORDS,
    HEADING_TAGS,
    Page,
    TagPath,
    parse_page,
)

PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")
MAX_LINK_DENSITY = 0.5

# Decay factors for propagating a score to the enclosing container and to a nested one.
OUTWARD, INWARD = 0.6, 0.75
# The weight of text outside the headline's container or the declared article.
CROSS_CONTAINER_WEIGHT = 0.05


@dataclass(slots=True)
class _PathStats:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0

    def fused(self, num_parents: int) -> float:
        """Return the geometric mean of length and punctuation: total, per block and per parent.

        An article's paragraphs share one parent, whereas comments and teasers each have their own.
        """
        length = self.chars - self.link_chars + 1
        punctuation = self.marks + 1
        return (length * punctuation) ** (1 / 2) / (
            self.blocks * min(num_parents, self.blocks)
        ) ** (1 / 3)


def _compute_path_stats(page: Page) -> dict[TagPath, _PathStats]:
    path_stats = defaultdict(_PathStats)
    for block in page.blocks:
        stats = path_stats[block.path]
        stats.blocks += 1
        stats.chars += len(block.text)
        stats.link_chars += block.link_chars
        stats.marks += len(PUNCTUATION.findall(block.text))
    return dict(path_stats)


def _compute_subtree_sums(
    page: Page, path_stats: dict[TagPath, _PathStats], metric: str
) -> dict[TagPath, int]:
    sums = defaultdict(
        int, {path: getattr(stats, metric) for path, stats in path_stats.items()}
    )
    for path in reversed(page.paths):
        sums[path.parent] += sums[path]
    return sums


def _find_candidate_paths(page: Page) -> dict[TagPath, _PathStats]:
    """Return per-path statistics, excluding boilerplate and paths with high link density."""
    path_stats = _compute_path_stats(page)
    subtree_chars = _compute_subtree_sums(page, path_stats, "chars")
    article_paths = page.with_descendants(
        path for path in page.paths if path.tag == "article"
    )
    content_ancestors = page.with_ancestors(
        path for path in page.paths if path.tag in ("h1", "main")
    )

    headers, boilerplate = set(), set()
    for path in page.paths:
        markers = path.words & BOILERPLATE_KEYWORDS | {path.tag} & {
            *BOILERPLATE_TAGS,
            "form",
        }
        wraps_page = (
            path in content_ancestors
            and 2 * subtree_chars[path] > subtree_chars[page.paths[0]]
        )
        if markers == {"header"} and path in article_paths:
            headers.add(path)
        elif path.tag in BOILERPLATE_TAGS or markers and not wraps_page:
            boilerplate.add(path)
    bylines = {
        path for path in page.with_descendants(headers) if path.tag not in HEADING_TAGS
    }
    excluded = page.with_descendants(boilerplate) | bylines
    for path, stats in path_stats.items():
        is_title = path.tag in HEADING_TAGS and path in article_paths
        if stats.link_chars > MAX_LINK_DENSITY * stats.chars and not is_title:
            excluded.add(path)
    return {path: stats for path, stats in path_stats.items() if path not in excluded}


def _find_article_root(page: Page, path_stats: dict[TagPath, _PathStats]) -> TagPath:
    """Locate the article's root path from the headline or an ``article`` or ``main`` element."""
    subtree_chars = _compute_subtree_sums(page, path_stats, "chars")
    declared_roots = [
        p
        for tag in ("article", "main")
        for p in page.paths
        if p.tag == tag and subtree_chars[p]
    ]
    headlines = [path for path in path_stats if path.tag == "h1"]
    declared_paths = page.with_descendants(set(declared_roots))
    if not headlines:
        return declared_roots[0] if declared_roots else page.paths[0]
    root = headline = next(
        (path for path in headlines if path in declared_paths), headlines[-1]
    )
    body_stats = {
        path: stats
        for path, stats in path_stats.items()
        if path.tag not in HEADING_TAGS
    }
    chars = _compute_subtree_sums(page, body_stats, "chars")
    blocks = _compute_subtree_sums(page, body_stats, "blocks")
    while root.parent and root.tag not in ("article", "main"):
        # A headline with a single short block is more likely a site name and tagline.
        min_fraction = CROSS_CONTAINER_WEIGHT if blocks[root] > 1 else 1 / 3
        if (
            headline not in declared_paths
            and chars[root] > min_fraction * chars[page.paths[0]]
        ):
            break
        root = root.parent
    return root


def _smooth_scores(
    page: Page, scores: dict[TagPath, float], no_decay_paths: set[TagPath]
) -> dict:
    """Propagate scores up and down the path tree.

    Scores decay at each container boundary, unless the container's parent is in ``no_decay_paths``.
    """

    def should_decay(path: TagPath) -> bool:
        return path.tag in CONTAINER_TAGS and path.parent not in no_decay_paths

    smoothed = defaultdict(float, scores)
    for path in reversed(page.paths[1:]):
        decay = (OUTWARD if path.parent.parent else 0) if should_decay(path) else 1
        smoothed[path.parent] = max(smoothed[path.parent], decay * smoothed[path])
    for path in page.paths[1:]:
        smoothed[path] = max(
            smoothed[path],
            (INWARD if should_decay(path) else 1) * smoothed[path.parent],
        )
    return smoothed


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Return blocks on paths scoring at least ``threshold`` times the best score, one per line."""
    page = parse_page(html)
    path_stats = _find_candidate_paths(page)
    article_root = _find_article_root(page, path_stats)
    article_paths = page.with_descendants({article_root})
    weights = {
        path: 1 if path in article_paths else CROSS_CONTAINER_WEIGHT
        for path in path_stats
    }
    scores = {
        path: weights[path] * stats.fused((path.parent or path).elements)
        for path, stats in path_stats.items()
    }
    smoothed = _smooth_scores(
        page, scores, article_paths if article_root.tag == "article" else set()
    )
    cutoff = threshold * max(
        (score for path, score in scores.items() if path in article_paths), default=0
    )
    selected = {
        path
        for path in path_stats
        if max(scores[path], weights[path] * smoothed[path]) >= cutoff
    }
    return "\n".join(block.text for block in page.blocks if block.path in selected)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``page_id``, ``url``, article ``text`` and ``n_chars`` (in code points) per page.

    Character references are decoded, whitespace within a block is collapsed, and a line break
    element ends a block. Malformed markup is parsed on a best-effort basis. Pages that are null,
    empty or contain only boilerplate (menus, adverts, comments, etc.) produce an empty string.
    """

    def kernel(values: pa.Array) -> list:
        sources = (
            html.decode("utf-8-sig", "replace") for html in as_bytes(values).to_pylist()
        )
        texts = [extract_page_text(html, threshold) for html in sources]
        return [texts, list(map(len, texts))]

    output_schema = "text string, n_chars bigint"
    return map_column(
        pages, ["page_id", "url"], F.col("html"), lambda: kernel, output_schema
    )
