"""Parse possibly malformed or truncated HTML into a tree of block and text nodes."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from enum import IntFlag, auto
from functools import lru_cache
from itertools import batched, count, filterfalse
from typing import NamedTuple


class Cue(IntFlag):
    """An element's likely role, inferred from its tag name and attribute tokens."""

    CONTENT = auto()
    HEADER = auto()
    FOOTER = auto()
    MENU = auto()
    SIDE = auto()
    NOTICE = auto()
    ADVERT = auto()
    FORM = auto()
    COMMENT = auto()
    HIDDEN = auto()


# Tag names, and common words in class, id and role attributes.
CUE_WORDS = {
    Cue.CONTENT: "article main content post entry story body text prose",
    Cue.HEADER: "header masthead head top topbar logo brand",
    Cue.FOOTER: "footer foot bottom copyright contentinfo colophon legal byline meta",
    Cue.MENU: "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tags toolbar",
    Cue.SIDE: "aside sidebar side rail widget complementary related recommended share social",
    Cue.NOTICE: "dialog notice cookie cookies consent gdpr alert popup modal overlay paywall",
    Cue.ADVERT: """ad ads adsbygoogle adsense advert adverts advertisement advertising banner promo
        sponsor sponsored""",
    Cue.FORM: "form button select label newsletter subscribe signup login search",
    Cue.COMMENT: """comment commentlist comments reply replies respond responses discussion feedback
        thread""",
    Cue.HIDDEN: "hidden template svg canvas audio video object",
}

TEXT = "#text"

# Elements that appear inline but are not part of the surrounding text, and may contain blocks.
_EMBEDDED = frozenset(
    "audio button canvas label object select svg template video".split()
)
_INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rt
    ruby s samp small span strike strong sub sup time tt u var""".split()
)
_WITHOUT_CONTENT = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
          .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | [!?/][^>]*+>?
        | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# int() rejects very long digit strings, and eight digits already exceed the maximum code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# CSS modifier classes (e.g. "has-sidebar") and taxonomy or state classes (e.g. "tag-social").
_MODIFIER_CLASS = re.compile(r"(?:has|no|with|without)[-_]")
_TAXONOMY_OR_STATE_CLASS = re.compile(
    r"(?:author|category|format|tag|topic)-|.*-(?:closed|open)$"
)
_CUE_BY_WORD = {
    word: cue.value for cue, words in CUE_WORDS.items() for word in words.split()
}


class Node(NamedTuple):
    """An element or text node. Text nodes with the same `block` belong to one paragraph."""

    parent: int
    tag: str
    cues: int
    text: str
    in_link: bool
    block: int


def parse(page: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with a root whose parent is -1.

    No nodes are created for scripts, styles, comments, the title, or inline elements without a
    cue. Unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """
    builder = _TreeBuilder()
    parts = _MARKUP.split(page.removeprefix("\ufeff"))
    builder.add_text(parts[0])
    for _, closing_slash, tag, attributes, text in batched(
        parts[1:], _MARKUP.groups + 1
    ):
        if tag and closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.nodes


def blocks(nodes: Iterable[Node]) -> dict[int, str]:
    """Concatenate node text by block, normalising whitespace and dropping empty blocks."""
    parts: dict[int, list[str]] = {}
    for node in nodes:
        if node.text:
            parts.setdefault(node.block, []).append(node.text)
    words_by_block = {
        block: "".join(fragments).split() for block, fragments in parts.items()
    }
    return {block: " ".join(words) for block, words in words_by_block.items() if words}


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, "body", 0, "", False, 0)]
        self._open, self._open_tags = [0], Counter()
        self._block = 0
        self._new_blocks = count(1)
        self._filled_blocks = set()
        # Depth of the open element stack when the current link started; 0 outside links.
        self._link_depth = 0
        # Per open element, the number of open nested inline tags of the same name that have no node.
        self._nested = Counter()
        self._open_attributes = [""]

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        if self._block in self._filled_blocks or text.strip():
            if (
                self._block not in self._filled_blocks
                and self._innermost() in _HEADINGS
            ):
                self._drop_anchor_cues(text)
            self._filled_blocks.add(self._block)
            in_link = self._link_depth > 0
            self.nodes.append(Node(self._open[-1], TEXT, 0, text, in_link, self._block))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._block = next(self._new_blocks)
        elif tag in _INLINE:
            if tag == "a":
                self._link_depth = (
                    len(self._open) if "href" in attributes.lower() else 0
                )
            if self._cues_here(tag, attributes) > Cue.CONTENT:
                self._push(tag, attributes)
            elif tag == self._innermost():
                self._nested[self._open[-1]] += 1
        elif tag in _EMBEDDED:
            if not attributes.endswith("/"):
                self._push(tag, attributes)
        elif tag not in _WITHOUT_CONTENT:
            while (
                self._innermost() == "p"
                or self._innermost() in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
            self._block = next(self._new_blocks)
            self._push(tag, attributes)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if tag in _INLINE:
            if tag == self._innermost():
                self._nested[self._open[-1]] -= 1
                if self._nested[self._open[-1]] < 0:
                    self._pop()
        elif self._open_tags[tag]:
            while (closed := self._pop()).tag != tag:
                pass
            self._block = closed.block if tag in _EMBEDDED else next(self._new_blocks)
        elif tag == "p":
            self._block = next(self._new_blocks)

    def _innermost(self) -> str:
        return self.nodes[self._open[-1]].tag

    def _cues_here(self, tag: str, attributes: str) -> int:
        """Return an element's cues, ignoring attributes that are misleading in this context.

        Inline classes and ids in <pre> are only syntax highlighting, and ids in a heading just
        repeat its text.
        """
        if tag in _INLINE and self._open_tags["pre"]:
            return _cues(tag, attributes, ("class", "id"))
        if tag in _HEADINGS or (tag in _INLINE and self._innermost() in _HEADINGS):
            return _cues(tag, attributes, ("id",))
        return _cues(tag, attributes)

    def _drop_anchor_cues(self, heading: str) -> None:
        """Drop the cues derived from a section's id if that id is a slug of its heading.

        Such an id describes the section's topic rather than its role. Sections with a single-word
        id or a comment cue are left unchanged.
        """
        section = self.nodes[self._open[-2]]
        attributes = self._open_attributes[-2]
        if section.cues > Cue.CONTENT and not section.cues & Cue.COMMENT:
            id_words = _words(dict(_ATTRIBUTE.findall(attributes)).get("id", ""))
            if len(id_words) > 1 and id_words == _words(heading):
                cues = _cues(section.tag, attributes, ("id",))
                self.nodes[self._open[-2]] = section._replace(cues=cues)

    def _push(self, tag: str, attributes: str) -> None:
        cues = self._cues_here(tag, attributes)
        self.nodes.append(Node(self._open[-1], tag, cues, "", False, self._block))
        self._open.append(len(self.nodes) - 1)
        self._open_attributes.append(attributes)
        self._open_tags[tag] += 1

    def _pop(self) -> Node:
        node = self.nodes[self._open.pop()]
        self._open_attributes.pop()
        self._open_tags[node.tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return node


@lru_cache(maxsize=1024)
def _cues(tag: str, attributes: str, ignored: tuple[str, ...] = ()) -> int:
    """Return the cue bitmask for a tag and its attributes, excluding those in `ignored`."""
    names = [tag]
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        if (
            attribute in ("class", "id", "role", "itemprop")
            and attribute not in ignored
        ):
            names += filterfalse(_MODIFIER_CLASS.match, value.strip("\"'").split())
        elif (
            attribute == "hidden"
            or (attribute == "aria-hidden" and "true" in value)
            or (attribute == "style" and _INVISIBLE_STYLE.search(value))
        ):
            names.append("hidden")
    structural_cues = _cues_of_names(filterfalse(_TAXONOMY_OR_STATE_CLASS.match, names))
    return structural_cues if structural_cues == Cue.CONTENT else _cues_of_names(names)


def _cues_of_names(names: Iterable[str]) -> int:
    return sum({_CUE_BY_WORD.get(word, 0) for word in _words(" ".join(names))})


def _words(text: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(text)]
