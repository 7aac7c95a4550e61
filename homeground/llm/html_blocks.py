"""Parse an HTML page into a tree of block elements, each with its text and a hash of its subtree.

The parser tolerates malformed markup, runs in linear time and does not recurse. Inline elements are
not nodes: their text is merged into the enclosing block.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Element categories, based on the HTML standard.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "script style title textarea iframe noscript noembed noframes".split()
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that identify boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot
    footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
HEADER_KEYWORDS = frozenset(["header", "head"])
ARTICLE_KEYWORDS = frozenset(["article", "entry", "post", "story"])
MAIN_CONTENT_KEYWORDS = frozenset(["article", "main", "articlebody"])
# Classes with these prefixes describe an element's state or topic, not its role: "has-sidebar", "tag-social".
MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

_TOKEN_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
# Python rejects integer strings with thousands of digits, and eight significant digits already exceed any code point.
_PADDED_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_HINT_ATTRIBUTE_PATTERN = re.compile(
    "class|id|role|hidden|style|itemprop", re.IGNORECASE
)


class ElementHints(NamedTuple):
    """Classification hints parsed from an element's start tag. `furniture` flags boilerplate."""

    name: str
    hidden: bool = False
    furniture: bool = False
    header: bool = False
    main: bool = False


@dataclass(slots=True)
class Block:
    """A node in the block tree.

    `slot` hashes its path from the root (element names and table columns). `digest` hashes that path
    together with the content of its subtree.
    """

    tag: str
    marks: ElementHints
    parent: int
    slot: int
    children: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)


class Run(NamedTuple):
    """Text between two block boundaries, with whitespace collapsed to single spaces."""

    block: int
    text: str
    link_chars: int


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


@lru_cache(4096)
def _parse_element_hints(tag: str, attribute_text: str) -> ElementHints:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    classes = [
        name
        for name in attributes.get("class", "").split()
        if not name.startswith(MODIFIER_PREFIXES)
    ]
    roles = {
        tag,
        attributes.get("role", "").lower(),
        attributes.get("itemprop", "").lower(),
    }
    # Ignore heading ids, which repeat the heading text rather than describe the element's role.
    names = " ".join(
        [
            *classes,
            "" if tag in HEADING_TAGS else attributes.get("id", ""),
            attributes.get("role", ""),
        ]
    )
    keywords = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)}
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return ElementHints(
        name=".".join(
            [tag, *(name for name in classes[:1] if not re.search(r"\d", name))]
        ),
        hidden=tag in NON_PROSE_TAGS
        or is_hidden
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))),
        furniture=tag in BOILERPLATE_TAGS or bool(keywords & BOILERPLATE_KEYWORDS),
        header=bool({tag, *keywords} & HEADER_KEYWORDS)
        and not keywords & ARTICLE_KEYWORDS,
        main=bool(roles & MAIN_CONTENT_KEYWORDS),
    )


class Page:
    """A parsed HTML page, with `blocks` in start-tag order (the root first) and text `runs` in reading order."""

    def __init__(self, html: str | None) -> None:
        self.blocks = [Block("", ElementHints(""), 0, 0)]
        self.runs = []
        self._open, self._open_tags = [0], Counter()
        self._text = []
        self._link_chars = 0
        self._in_link = False
        html, pos = html or "", 0
        for token in _TOKEN_PATTERN.finditer(html):
            if token.start() > pos:
                self._add_text(html[pos : token.start()])
            pos = token.end()
            _, closing, tag, attributes = token.groups()
            if tag and closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[pos:])
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        self._text.append(
            text := (
                unescape(_PADDED_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
        )
        self._link_chars += len(text.strip()) if self._in_link else 0

    def _end_run(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.runs.append(
                Run(self._open[-1], text, min(self._link_chars, len(text)))
            )
            self.blocks[self._open[-1]].parts.append(text)
        self._text, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            self._text.append(" " if tag in ("br", "hr") else "")
            return
        self._in_link |= tag == "a" and "href" in attributes.lower()
        hints = _parse_element_hints(
            tag, attributes if _HINT_ATTRIBUTE_PATTERN.search(attributes) else ""
        )
        if tag in BLOCK_TAGS:
            while (
                innermost := self.blocks[self._open[-1]].tag
            ) == "p" or innermost in IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        elif not (hints.hidden or hints.furniture or hints.main) or attributes.endswith(
            "/"
        ):
            return
        self._end_run()
        parent = self._open[-1]
        self.blocks[parent].children += 1
        path_segment = (
            f"{hints.name} {self.blocks[parent].children}"
            if tag == "td"
            else hints.name
        )
        self._open.append(len(self.blocks))
        self._open_tags[tag] += 1
        self.blocks.append(
            Block(tag, hints, parent, _hash(path_segment, self.blocks[parent].slot))
        )

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in BLOCK_TAGS or tag == "br":
            self._text.append(" ")

    def _close(self) -> str:
        self._end_run()
        self._in_link = False
        block = self.blocks[self._open.pop()]
        self._open_tags[block.tag] -= 1
        if block.parts and self._open:
            block.digest = _hash("\n".join(block.parts), block.slot)
            self.blocks[block.parent].parts.append(f"<{block.digest}")
        return block.tag
