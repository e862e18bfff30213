"""Parse an HTML page into text blocks and their container elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form header hr li "
        "menu nav ol p pre summary table th tr ul".split()
    )
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Words in a class, id, role or itemprop attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe".split()
)
# Prefixes of names that describe a state or topic rather than the element itself, e.g. "has-sidebar".
_QUALIFIER_WORDS = frozenset("category has is no tag with without".split())
# Suffixes of names that describe a state, e.g. "comments-open".
_STATE_WORDS = frozenset("closed disabled enabled free open".split())
# Names such as "content-sidebar-wrap" list layout regions, and their elements may wrap the article.
_REGION_WORDS = frozenset("footer header menu nav sidebar".split())
_LAYOUT_WORDS = frozenset("content layout main page site".split())
_WRAPPER_KINDS = frozenset("form header layout".split())
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBERING = re.compile(r"\d.*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# A container's score is its own text score plus this fraction of its child containers' scores.
_INHERITANCE_WEIGHT = 0.7


@dataclass
class Container:
    """A candidate article element, spanning the page's blocks from ``first`` to ``last`` (exclusive).

    ``paths`` holds two hashes of the container tags and classes from the root to this element. The exact path
    distinguishes ``col-8`` from ``col-4``. The normalized path strips numbers, so ``post-17`` and ``post-18`` match.
    ``is_declared`` is true if semantic markup identifies the element as the main content.
    """

    paths: tuple[int, int]
    first: int
    is_declared: bool = False
    in_article: bool = False
    last: int = 0
    score: float = 0.0


class _Element(NamedTuple):
    tag: str
    number: int
    hidden_by: str | None
    is_container: bool


def parse_page(html: str) -> "Page":
    """Parse a page, with a second pass if elements classified as boilerplate wrap the article."""
    page = Page(html)
    if not page.wrappers or page.best().is_declared:
        return page
    return max(
        page, Page(html, page.wrappers), key=lambda candidate: candidate.best().score
    )


class Page(HTMLParser):
    """Parses a page into boilerplate-free text ``blocks`` and scored ``containers``, starting with the root.

    ``wrappers`` holds the indexes of the elements enclosing the first content excluded by a page-wide form, an
    unclosed header or a layout name. Elements in ``exempt_indexes`` are not themselves treated as boilerplate.
    """

    def __init__(self, html: str, exempt_indexes: frozenset[int] = frozenset()):
        super().__init__()
        self.blocks: list[str] = []
        self.containers = [Container(paths=(0, 1), first=0)]
        self.wrappers: frozenset[int] = frozenset()
        self._spared = exempt_indexes
        self._elements = 0
        self._wraps_declared = False
        self._open_containers = self.containers[:]
        self._open = [_Element("", 0, None, False)]
        # The container of the most recent block, if that block is an <h1>.
        self._headed: Container | None = None
        self._depth: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
        self.close()
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()
        self.containers[0].last = len(self.blocks)

    def best(self) -> Container:
        """Return the top-scoring container, preferring those with article markup and over 20% of the top score."""
        highest = max(self.containers, key=lambda container: container.score)
        declared = [
            c
            for c in self.containers
            if c.is_declared and c.score > max(highest.score, 0) / 5
        ]
        return max(declared, key=lambda container: container.score, default=highest)

    def text(self, paths: list[int]) -> str:
        """Return the text of the first non-empty path, falling back to the best container's path.

        When several containers share a path, those with high link density are excluded.
        """
        for path in [*paths, self.best().paths[0]]:
            matching = [
                container for container in self.containers if path in container.paths
            ]
            selected = [
                container for container in matching if container.score > 0
            ] or matching
            blocks = [
                block
                for container in selected
                for block in self.blocks[container.first : container.last]
            ]
            if blocks:
                return "\n\n".join(blocks)
        return "\n\n".join(self.blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        attributes = {name: value or "" for name, value in attrs}
        self._elements += 1
        hidden_by = self._hidden_by(tag, attributes)
        is_container = tag in _CONTAINER_TAGS and not hidden_by
        if is_container:
            self._open_container(tag, attributes)
        self._open.append(_Element(tag, self._elements, hidden_by, is_container))
        self._depth[tag] += 1
        self._note_wrappers(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        depth = self._depth[tag]
        while depth and self._depth[tag] == depth:
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden_by:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._depth["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _hidden_by(self, tag: str, attributes: dict[str, str]) -> str | None:
        """Return the reason to exclude the element being opened, if any. Definite reasons override tentative ones."""
        parent_reason = self._open[-1].hidden_by
        if (
            parent_reason == "header"
            and tag in _HEADING_TAGS
            and self._open_containers[-1].in_article
        ):
            return None
        if (
            parent_reason and parent_reason not in _WRAPPER_KINDS
        ) or self._elements in self._spared:
            return parent_reason
        reason = _classify_boilerplate(tag, attributes)
        return (
            parent_reason
            if parent_reason and reason in _WRAPPER_KINDS
            else reason or parent_reason
        )

    def _note_wrappers(self, tag: str, attributes: dict[str, str]) -> None:
        """Record the first excluded article and its ancestors, or else a form wrapping the page's ``nav`` or ``h1``."""
        if self._wraps_declared:
            return
        parent, element = self._open[-2:]
        if element.hidden_by in _WRAPPER_KINDS and _has_article_markup(tag, attributes):
            self.wrappers, self._wraps_declared = (
                frozenset(node.number for node in self._open),
                True,
            )
        elif parent.hidden_by == "form" and tag in ("h1", "nav") and not self.wrappers:
            self.wrappers = frozenset(
                node.number for node in self._open if node.tag == "form"
            )

    def _open_container(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open_containers[-1]
        names = attributes.get("class", "").split() or attributes.get("id", "").split()
        exact_names = {
            name for name in names if name.partition("-")[0] not in _QUALIFIER_WORDS
        }
        normalized_names = {_NUMBERING.sub("", name) for name in exact_names}
        paths = _extend_path(parent.paths[0], tag, exact_names), _extend_path(
            parent.paths[1], tag, normalized_names
        )
        # Include an immediately preceding <h1> as the container's title, unless it is a page-level heading.
        has_title = self._headed is not None and self._headed is not self.containers[0]
        first_block = len(self.blocks) - has_title
        in_article = parent.in_article or tag == "article"
        self.containers.append(
            Container(
                paths, first_block, _has_article_markup(tag, attributes), in_article
            )
        )
        self._open_containers.append(self.containers[-1])

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._depth[element.tag] -= 1
        if element.is_container:
            self._end_block()
            container = self._open_containers.pop()
            if container is self._headed:
                self._headed = None
            # If the container added no blocks after the title, leave the title for the next container.
            container.last = container.first if self._headed else len(self.blocks)
            self._open_containers[-1].score += _INHERITANCE_WEIGHT * container.score

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.blocks.append(text)
            self._headed = self._open_containers[-1] if self._depth["h1"] else None
            self._open_containers[-1].score += len(text) - 2 * self._link_chars
        self._pieces, self._link_chars = [], 0


def _classify_boilerplate(tag: str, attributes: dict[str, str]) -> str | None:
    """Return the first that applies: ``hidden`` or ``named`` (from attributes), a non-content tag, ``layout``, None."""
    kind = tag if tag in _NON_CONTENT_TAGS else None
    if not attributes:
        return kind
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return "hidden"
    if _HIDDEN_STYLE.search(attributes.get("style", "")):
        return "hidden"
    name_attributes = (
        "class",
        "role",
        "itemprop",
        *(() if tag in _HEADING_TAGS else ("id",)),
    )
    for name in " ".join(
        attributes.get(attribute, "") for attribute in name_attributes
    ).split():
        words = [word.lower() for word in _WORD.findall(name)]
        boilerplate_matches = _BOILERPLATE_WORDS.intersection(words)
        if (
            boilerplate_matches
            and words[0] not in _QUALIFIER_WORDS
            and words[-1] not in _STATE_WORDS
        ):
            if not boilerplate_matches <= _REGION_WORDS or _LAYOUT_WORDS.isdisjoint(
                words
            ):
                return "named"
            kind = kind or "layout"
    return kind


def _has_article_markup(tag: str, attributes: dict[str, str]) -> bool:
    return tag in ("article", "main") or attributes.get("role") in ("article", "main")


def _extend_path(parent_path: int, tag: str, names: set[str]) -> int:
    """Compute a child container's path hash from its parent's."""
    return (
        xxhash.xxh3_64_intdigest(
            ".".join([tag, *sorted(names)]).encode(errors="replace"), seed=parent_path
        )
        >> 1
    )
