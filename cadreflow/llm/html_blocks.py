"""Extract text blocks from a web page and hash each element subtree that contains text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Every alternative can terminate at end of input, so malformed markup is scanned only once.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(?P<raw>script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>])
        (?:[^<>]*/>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z))
    |(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?
    |[!?/][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Block elements start a new text block; void elements have no content.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)

_ORDINARY, _ARTICLE, _MAIN, _HEADER, _FURNITURE = range(5)


class Subtree(NamedTuple):
    """A hash of an element's DOM path, tags and text, and the range of blocks it contains."""

    hash: int
    blocks: range


class Page(NamedTuple):
    """Candidate main-content blocks. If `marked`, all are inside an article or main element."""

    blocks: dict[int, str]
    subtrees: list[Subtree]
    marked: bool


def parse_page(html: str, site: str) -> Page:
    """Parse a whole page, tolerating malformed HTML. Subtree hashes are salted with `site`.

    Scripts, styles and elements marked up as boilerplate, such as menus and ads, are excluded.
    """
    parser, position = _PageParser(site), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing, name, attributes = match.groups()
        if closing:
            parser.end(name.lower())
        elif name:
            parser.start(name.lower(), attributes)
    parser.add_text(html[position:])
    return parser.finish()


@lru_cache(maxsize=1024)
def _classify_element(name: str, role: str, labels: str, hidden: bool) -> int:
    if name in ("html", "body"):
        return _ORDINARY
    if not hidden and "main" in (name, role):
        return _MAIN
    # A class such as has-sidebar or tag-social describes the element's content, not its purpose.
    purpose_labels = (
        x for x in labels.split() if not re.match("(has|with|no|tag|category)[-_]", x)
    )
    words = set(re.findall("[a-z]+", " ".join(purpose_labels)))
    if (
        hidden
        or name in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_KEYWORDS
    ):
        return _FURNITURE
    if "article" in (name, role):
        return _ARTICLE
    return _HEADER if name == "header" or "header" in words else _ORDINARY


def _classify_tag(name: str, attributes: str) -> int:
    attrs = {
        key: "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    # Ignore heading ids, which are usually generated from the heading text.
    element_id = "" if name[1:].isdigit() else attrs.get("id", "")
    return _classify_element(
        name, attrs.get("role", ""), f"{attrs.get('class', '')} {element_id}", hidden
    )


@dataclass(slots=True)
class _Element:
    """An open element. `block` is the depth of the nearest block element, including itself."""

    name: str
    block: int
    place: int
    left_out: bool
    in_content: bool
    first_block: int
    children: list[str] = field(default_factory=list)


class _PageParser:
    """Tracks the stack of open elements and hashes each subtree from its children's hashes."""

    def __init__(self, site: str) -> None:
        self._open = [_Element("", 0, xxh64_intdigest(site.encode()), False, False, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._words: list[str] = []
        self._blocks: list[tuple[str, bool]] = []
        self._subtrees: list[tuple[Subtree, bool]] = []

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].left_out:
            # Python rejects integers with thousands of digits, which are invalid code points anyway.
            sanitized = (
                re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
                if "&#" in text
                else text
            )
            self._words.append(unescape(sanitized))

    def start(self, name: str, attributes: str) -> None:
        if is_block := name in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = (
                () if name == "br" else ("p", *_IMPLIED_END_TAGS.get(name, ()))
            )
            while self._open[self._open[-1].block].name in tags_to_close:
                self._close_down_to(self._open[-1].block)
        if name in _VOID_TAGS or (
            not is_block and attributes[-2:] in ("/", " /", '"/', "'/")
        ):
            return
        parent = self._open[-1]
        kind = _classify_tag(name, attributes)
        depth = len(self._open)
        # Keep an article's header, which has its title. A main element may be inside boilerplate.
        is_boilerplate = kind == _FURNITURE or (
            kind == _HEADER and not parent.in_content
        )
        element = _Element(
            name,
            block=depth if is_block else parent.block,
            place=(
                xxh64_intdigest(name.encode(), parent.place)
                if is_block
                else parent.place
            ),
            left_out=is_boilerplate or (parent.left_out and kind != _MAIN),
            in_content=parent.in_content or (is_block and kind in (_ARTICLE, _MAIN)),
            first_block=len(self._blocks),
        )
        self._depths[name].append(depth)
        self._open.append(element)

    def end(self, name: str) -> None:
        if is_block := name in _BLOCK_TAGS:
            self._end_block()
        if depths := self._depths.get(name):
            depth, innermost = depths[-1], self._open[-1]
            # A misnested </b> must not close a paragraph opened after its <b>.
            if is_block or depth > innermost.block or innermost.left_out:
                self._close_down_to(depth)

    def finish(self) -> Page:
        self._end_block()
        self._close_down_to(1)
        marked = any(in_content for _, in_content in self._blocks)
        blocks = {
            i: text
            for i, (text, in_content) in enumerate(self._blocks)
            if in_content == marked
        }
        return Page(
            blocks,
            [tree for tree, in_content in self._subtrees if in_content == marked],
            marked,
        )

    def _end_block(self) -> None:
        if self._words:
            text, self._words = " ".join("".join(self._words).split()), []
            if text:
                block_element = self._open[self._open[-1].block]
                block_element.children.append(text)
                self._blocks.append((text, block_element.in_content))

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.name].pop()
            if element.children:
                # Keep 63 bits so the hash fits Spark's signed long.
                digest = (
                    xxh64_intdigest("\n".join(element.children).encode(), element.place)
                    >> 1
                )
                subtree = Subtree(digest, range(element.first_block, len(self._blocks)))
                self._subtrees.append((subtree, element.in_content))
                self._open[self._open[-1].block].children.append(f"\t{digest}")
