"""Parse a possibly malformed HTML page into text blocks keyed by root-to-leaf tag path."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Page regions, ordered from least to most likely to contain the main text. FURNITURE is
# boilerplate. SUSPECT is a form or has a boilerplate-like name, but may just be a page wrapper.
FURNITURE, SUSPECT, HEADER, PLAIN, MAIN, ARTICLE = range(6)

# HTML tags grouped by how they affect text extraction.
IGNORED_TAGS = {"html", "head", "body"}
LAYOUT_TAGS = {"div", "td"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr
    picture q rp rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
NON_TEXT_TAGS = set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
# Maps a start tag to the elements it implicitly closes (their end tags are optional).
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that indicate boilerplate around an article.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
BOILERPLATE_WORDS = set(
    """ad ads adsense advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disqus footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply respond search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Classes such as `has-sidebar` describe the layout or the topic, not the element.
LAYOUT_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S+"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class TagPath(NamedTuple):
    """A node in the tag-path tree: its parent's index, page region and headline flag."""

    parent: int
    part: int
    is_headline: bool = False


class Block(NamedTuple):
    """The text between two block boundaries, with its path index and link character count."""

    path: int
    text: str
    link_chars: int


class _Element(NamedTuple):
    tag: str
    block_tag: str
    path: int
    is_mute: bool
    is_link: bool


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's distinct tag paths (root first) and its text blocks in document order.

    Each path segment is a block element identified by its tag, class, id and role, or by position
    for an unnamed layout element. Character references are decoded and whitespace within a block
    is collapsed to one space. Truncated markup at the end of the page is dropped.
    """
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, but the standard library parser may reject it.
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return parser.paths, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.paths = [TagPath(0, PLAIN)]
        self.blocks: list[Block] = []
        self._numbers: dict[tuple, int] = {}
        self._open = [_Element("", "", 0, False, False)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in VOID_TAGS or tag in IGNORED_TAGS:
            return
        is_block = tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS
        if is_block:
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        # Inside code, classes such as `comment` are only for syntax highlighting.
        in_code = not is_block and (parent.block_tag == "pre" or self._n_open["code"])
        names = "" if in_code else _join_element_names(tag, attributes)
        skip_text = parent.is_mute or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        is_link = parent.is_link or (
            tag == "a" and _is_outgoing_link(attributes, parent.block_tag)
        )
        if is_block and not skip_text:
            self.end_block()
            semantic_tag = (
                attributes["role"]
                if attributes.get("role") in ("main", "article")
                else tag
            )
            element = _Element(
                tag, tag, self._extend(parent.path, semantic_tag, names), False, is_link
            )
        else:
            skip_text = skip_text or not _tokenize_names(names).isdisjoint(
                BOILERPLATE_WORDS
            )
            block_tag = parent.block_tag if tag in INLINE_TAGS else tag
            element = _Element(tag, block_tag, parent.path, skip_text, is_link)
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._n_open[tag] - 1
        if target_depth < 0 and tag in ("br", "p"):
            # Browsers insert the missing start tag, which separates the adjacent words.
            self.handle_data(" ")
        while 0 <= target_depth < self._n_open[tag]:
            if self._open[-1].path != self._open[-2].path:
                self.end_block()
            self._n_open[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_mute:
            self._parts.append(data)
            if self._open[-1].is_link and not self._n_open["h1"]:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _extend(self, parent: int, tag: str, names: str) -> int:
        position = len(self.paths) if tag in LAYOUT_TAGS and not names else None
        path_idx = self._numbers.setdefault(
            (parent, tag, names, position), len(self.paths)
        )
        if path_idx == len(self.paths):
            self.paths.append(
                TagPath(
                    parent, _classify_element(tag, _tokenize_names(names)), tag == "h1"
                )
            )
        return path_idx


def _join_element_names(tag: str, attributes: dict[str, str]) -> str:
    """Join an element's class, id and role, skipping a heading id that is just a slug of its text."""
    is_heading_slug = (
        tag in HEADING_TAGS
        and not _tokenize_names(attributes.get("id", "")) <= BOILERPLATE_WORDS
    )
    keys = ("class", "role") if is_heading_slug else ("class", "id", "role")
    return " ".join(attributes[key] for key in keys if key in attributes)


def _is_outgoing_link(attributes: dict[str, str], block_tag: str) -> bool:
    """Return whether an `<a>` is a link rather than a named anchor or a heading permalink."""
    return "href" in attributes and not (
        block_tag in HEADING_TAGS and re.match("#.", attributes["href"])
    )


def _tokenize_names(names: str) -> set[str]:
    return {
        word.lower()
        for word in NAME_WORD_PATTERN.findall(LAYOUT_CLASS_PATTERN.sub("", names))
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _classify_element(tag: str, name_tokens: set[str]) -> int:
    if tag == "main":
        return MAIN
    if tag in BOILERPLATE_TAGS:
        return FURNITURE
    if tag == "form" or name_tokens & BOILERPLATE_WORDS:
        return SUSPECT
    if tag == "header" or "header" in name_tokens:
        return HEADER
    return ARTICLE if tag == "article" else PLAIN
