"""Parse an HTML page into text blocks, each with its tag path from the root."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from string import digits

# HTML elements by category. Containers group blocks; non-block elements are treated as inline.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav", "search"}
CONTAINER_TAGS = BOILERPLATE_TAGS | {
    "article",
    "center",
    "div",
    "fieldset",
    "form",
    "main",
    "section",
    "td",
}
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
        "table th tr ul".split()
    )
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "audio button canvas iframe label noscript object select svg template title video".split()
)

# Open blocks that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion disqus foot footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply responses share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)

# Unterminated markup matches to the end of the page, so it is never rescanned.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|textarea)(?=[\s>]).*?(?:</\1[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile("[A-Z]+(?![a-z0-9])|[A-Za-z0-9][a-z0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class TagPath:
    """A path of block elements from the root. ``elements`` counts the elements that share it."""

    parent: "TagPath | None" = None
    tag: str = ""
    words: frozenset[str] = frozenset()
    elements: int = 0


@dataclass(slots=True)
class TextBlock:
    path: TagPath
    text: str
    link_chars: int


@dataclass
class Page:
    """A parsed page: blocks in document order and paths in topological order, root first."""

    blocks: list[TextBlock] = field(default_factory=list)
    paths: list[TagPath] = field(default_factory=lambda: [TagPath()])

    def with_ancestors(self, paths: Iterable[TagPath]) -> set[TagPath]:
        result = set(paths)
        result.update(
            path.parent for path in reversed(self.paths[1:]) if path in result
        )
        return result

    def with_descendants(self, paths: Iterable[TagPath]) -> set[TagPath]:
        result = set(paths)
        result.update(path for path in self.paths if path.parent in result)
        return result


def _parse_attributes(markup: str) -> tuple[frozenset[str], bool]:
    """Return an element's class, id and role names (whole and tokenized) and a hidden flag."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(markup)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}"
    tokens = (word.lower().rstrip(digits) for word in _NAME_WORD.findall(names))
    words = frozenset([*names.split(), *tokens])
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return words, is_hidden or "style" in attrs and bool(
        _HIDDEN_STYLE.search(attrs["style"])
    )


class _BlockParser:
    """Builds a page with one path per element, before equivalent paths are merged."""

    def __init__(self):
        self.page = Page()
        # The current path, and whether the current text is hidden or ignored.
        self._path = self.page.paths[0]
        self._unseen = False
        # Stack of open elements, each with the path and hidden flag to restore when it closes.
        self._open: list[tuple[str, TagPath, bool]] = []
        self._open_tags = defaultdict(int)
        self._texts: list[str] = []
        self._link_chars = 0

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                link_chars = min(self._link_chars, len(text))
                self.page.blocks.append(TextBlock(self._path, text, link_chars))
            self._texts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr") and not self._unseen:
            self.end_block()
        is_empty = tag in VOID_TAGS or tag in IGNORED_TAGS and attributes.endswith("/")
        if is_empty or tag in ("html", "head", "body"):
            return
        is_block = tag in BLOCK_TAGS and not self._unseen
        if is_block:
            self.end_block()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                (open_tag := self._path.tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in tags_to_close
            ):
                self.end(open_tag)
        self._open.append((tag, self._path, self._unseen))
        self._open_tags[tag] += 1
        words, is_hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        if is_hidden or tag in IGNORED_TAGS:
            self._unseen = True
        elif is_block:
            self._path = TagPath(self._path, tag, words)
            self.page.paths.append(self._path)
        elif words & BOILERPLATE_KEYWORDS and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            self._unseen = True

    def end(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, path, self._unseen = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if path is not self._path:
                self.end_block()
                self._path = path

    def text(self, data: str) -> None:
        if not self._unseen:
            self._texts.append(unescape(data))
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0


def _merge_equivalent_paths(page: Page) -> Page:
    """Merge equivalent paths, keeping h1s and their ancestors separate if they are unnamed."""
    headline_ancestors = page.with_ancestors(
        path for path in page.paths if path.tag == "h1"
    )
    paths_by_key, canonical = {}, {}
    for path in page.paths:
        path_key = (canonical.get(path.parent), path.tag, path.words)
        keep_separate = path in headline_ancestors and not path.words
        canonical[path] = paths_by_key.setdefault(
            (path_key, keep_separate), TagPath(*path_key)
        )
        canonical[path].elements += 1
    for block in page.blocks:
        block.path = canonical[block.path]
    return Page(page.blocks, list(paths_by_key.values()))


def parse_page(html: str) -> Page:
    """Parse a page's visible text into blocks.

    Unclosed tags are closed with their parent, and unmatched end tags are ignored.
    """
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(html):
        start, end = match.span()
        if position < start:
            parser.text(html[position:start])
        position = end
        _, slash, tag, attributes = match.groups()
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    parser.end_block()
    return _merge_equivalent_paths(parser.page)
