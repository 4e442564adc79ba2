"""Tokenize an HTML page into block-level tags and text blocks.

A token's hash includes its DOM path, so the same tag or text under a different path is a different token.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np

OPEN, CLOSE, TEXT = range(3)
# Token bit flags. FURNITURE marks boilerplate: elements whose markup identifies them as non-article content.
FURNITURE, ARTICLE, CONTAINER, HEADING, HEADLINE, LINKS = (1 << bit for bit in range(6))
# ``parent`` is the token index of the enclosing element's opening tag; ``prose`` counts characters outside links.
TOKEN_DTYPE = np.dtype(
    [
        ("hash", "<i8"),
        ("parent", "<i4"),
        ("prose", "<i4"),
        ("kind", "u1"),
        ("flags", "u1"),
    ]
)

# HTML tags grouped by their effect on text extraction. All other tags are treated as inline.
CONTAINER_TAGS = frozenset(
    "article body center div form html main section table tbody td tr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p pre summary "
    "tfoot th thead ul".split()
).union(CONTAINER_TAGS, HEADING_TAGS, BOILERPLATE_TAGS)
BREAK_TAGS = frozenset(("br", "hr"))
RAW_TEXT_TAGS = ("script", "style")
NON_CONTENT_TAGS = (
    "button",
    "iframe",
    "noscript",
    "select",
    "svg",
    "template",
    "textarea",
    "title",
)
# Maps a start tag to the open elements it implicitly closes, in addition to ``p``.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class, id and role attributes that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe topbar widget".split()
)
# Boilerplate keywords that can also appear on a layout wrapper around the article.
LAYOUT_KEYWORDS = frozenset(("ad", "ads", "sidebar", "widget"))
# A block with at least this fraction of its characters in links is navigation, unless it is a paragraph or heading.
LINK_DENSITY_THRESHOLD = 0.7

_ATTRIBUTES = r"""(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(RAW_TEXT_TAGS)})[\s/>].*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)-\S*")
_DIGITS = re.compile("[0-9]+")


@dataclass(slots=True)
class _Element:
    tag: str
    place: int
    path: bytes
    may_wrap_page: bool = False
    plain_children: Counter = field(default_factory=Counter)


def tokenize_page(markup: str) -> tuple[np.ndarray, list[str]]:
    """Return a page's tokens and text blocks. Accepts any string; unclosed elements are closed at end of input."""
    tokenizer, position = _PageTokenizer(), 0
    for match in _MARKUP.finditer(markup):
        if match.start() > position:
            tokenizer.text(markup[position : match.start()])
        position = match.end()
        if match[3] and match[2]:
            tokenizer.end_tag(match[3].lower())
        elif match[3]:
            tokenizer.start_tag(match[3].lower(), match[4])
    tokenizer.text(markup[position:])
    return tokenizer.finish()


def _hash_path(path: bytes, segment: str) -> bytes:
    return blake2b(path + segment.encode(errors="replace"), digest_size=8).digest()


class _PageTokenizer:
    def __init__(self):
        self.tokens: list[list] = [[0, -1, 0, OPEN, CONTAINER]]
        self.blocks: list[str] = []
        self.open = [_Element("", 0, b"")]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.linked = 0
        self.in_link = False
        self.unseen = None

    def text(self, raw_text: str) -> None:
        if not self.unseen:
            self.pieces.append(html.unescape(raw_text))
            if self.in_link:
                self.linked += len(" ".join(self.pieces[-1].split()))

    def start_tag(self, tag: str, attributes: str) -> None:
        if self.unseen and tag != "body":
            return
        self.unseen = (
            tag if tag in NON_CONTENT_TAGS and not attributes.endswith("/") else None
        )
        if tag in BLOCK_TAGS:
            self._end_block()
            while self.open[-1].tag == "p" or self.open[-1].tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
            self._open(tag, attributes)
        elif tag in BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def end_tag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = None if tag == self.unseen else self.unseen
        elif tag in BLOCK_TAGS:
            self._end_block()
            while self.open_tags[tag] and self._close() != tag:
                continue
        elif tag == "a":
            self.in_link = False

    def finish(self) -> tuple[np.ndarray, list[str]]:
        self._end_block()
        while self.open:
            self._close()
        return np.array(list(map(tuple, self.tokens)), TOKEN_DTYPE), self.blocks

    def _add(
        self,
        digest: bytes,
        parent_index: int,
        kind: int,
        flags: int = 0,
        non_link_chars: int = 0,
    ) -> None:
        self.tokens.append(
            [
                int.from_bytes(digest, signed=True),
                parent_index,
                non_link_chars,
                kind,
                flags,
            ]
        )

    def _open(self, tag: str, attributes: str) -> None:
        parent, (names, is_hidden) = self.open[-1], _parse_attributes(attributes)
        keywords = {
            word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", names))
        } & BOILERPLATE_KEYWORDS
        is_article_header = self.open_tags["article"] and (
            tag == "header" or keywords == {"header"}
        )
        has_boilerplate_hint = (bool(keywords) or tag == "form") and tag not in (
            "html",
            "body",
            "main",
        )
        is_boilerplate = (
            is_hidden
            or (tag in BOILERPLATE_TAGS or has_boilerplate_hint)
            and not is_article_header
        )
        if tag in ("main", "article", "h1") and not is_boilerplate:
            self._acquit_wrappers()

        segment = f"{tag} {_DIGITS.sub('', names)}"
        if tag in ("div", "td") and not names:
            # A layout element with no class, id or role can only be identified by its sibling position.
            parent.plain_children[tag] += 1
            segment += str(parent.plain_children[tag])
        path = _hash_path(parent.path, tag if tag in ("html", "body") else segment)
        may_wrap_page = (
            has_boilerplate_hint
            and not is_hidden
            and tag not in BOILERPLATE_TAGS
            and keywords <= LAYOUT_KEYWORDS
        )
        self.open.append(_Element(tag, len(self.tokens), path, may_wrap_page))
        self.open_tags[tag] += 1
        flags = (
            is_boilerplate * FURNITURE
            | (tag == "article") * ARTICLE
            | (tag in CONTAINER_TAGS) * CONTAINER
        )
        self._add(path, parent.place, OPEN, flags)

    def _acquit_wrappers(self) -> None:
        """Clear the boilerplate flag on content wrappers, such as a page-wide form or ``content-and-sidebar``."""
        for element in self.open:
            if element.may_wrap_page:
                self.tokens[element.place][-1] &= ~FURNITURE

    def _close(self) -> str:
        element, self.in_link = self.open.pop(), False
        self.open_tags[element.tag] -= 1
        self._add(_hash_path(element.path, "/"), element.place, CLOSE)
        return element.tag

    def _end_block(self) -> None:
        if not self.pieces:
            return
        block = " ".join("".join(self.pieces).split())
        element = self.open[-1]
        if block:
            is_heading = element.tag in HEADING_TAGS
            is_link_dense = (
                element.tag != "p"
                and not is_heading
                and self.linked >= LINK_DENSITY_THRESHOLD * len(block)
            )
            flags = (
                is_heading * HEADING
                | (element.tag == "h1") * HEADLINE
                | is_link_dense * LINKS
            )
            self._add(
                _hash_path(element.path, f"\n{block}"),
                element.place,
                TEXT,
                flags,
                len(block) - self.linked,
            )
            self.blocks.append(block)
        self.pieces, self.linked = [], 0


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's space-joined class, id and role values, and whether the element is hidden."""
    if not attributes:
        return "", False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in values or "display:none" in values.get(
        "style", ""
    ).lower().replace(" ", "")
    return (
        " ".join(values[name] for name in ("class", "id", "role") if name in values),
        is_hidden,
    )
