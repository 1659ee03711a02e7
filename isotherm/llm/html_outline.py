"""Parse a possibly malformed HTML page into text fragments and the elements that span them."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import xxhash

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+")

# HTML element categories that affect text extraction: void elements have no content, and block elements break text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "tr": (["tr"], ["table"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "a": (["a"], []),
}


@dataclass
class Element:
    """An HTML element spanning the fragments in ``[start, end)``. The counts and ``digest`` cover its whole subtree.

    The digest hashes tag names and text but not attributes, so highlighting a different menu item does not change it.
    """

    name: str
    attributes: str
    start: int
    in_article: bool
    end: int = 0
    digest: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    longest_unlinked: int = 0
    has_title: bool = False
    has_main: bool = False
    parts: list[str] = field(default_factory=list)

    @property
    def is_block(self) -> bool:
        return self.name in _BLOCK_TAGS


class Outline:
    """A parsed page: decoded text ``fragments``, with spaces at block boundaries, and the ``elements`` containing text.

    Elements are listed in post-order, so children come before their parents.
    """

    def __init__(self, html: str):
        self.fragments: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("", "", 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)

        tokens = _MARKUP_PATTERN.split(html)
        self._add_text(tokens[0])
        for is_end_tag, name, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if is_end_tag:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(name.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_from(1)
        self.n_chars = self._open[0].n_chars

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self.fragments.append(text)
        if stripped := text.strip():
            parent = self._open[-1]
            parent.parts.append(stripped)
            parent.n_chars += len(stripped)
            parent.longest_unlinked = max(parent.longest_unlinked, len(stripped))

    def _start_tag(self, name: str, attributes: str) -> None:
        if name in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, names), default=0)
                for names in _IMPLIED_END_TAGS[name]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if name in _BLOCK_TAGS and (depth := self._depth("head") or self._depth("p")):
            self._close_from(depth)
        if name in _BLOCK_TAGS or name == "br":
            self.fragments.append(" ")
        if (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._depths[name].append(len(self._open))
            in_article = name == "article" or self._open[-1].in_article
            self._open.append(
                Element(name, attributes, len(self.fragments), in_article)
            )

    def _end_tag(self, name: str) -> None:
        if depth := self._depth(name):
            self._close_from(depth)
        if name in _BLOCK_TAGS or name == "br":
            self.fragments.append(" ")

    def _depth(self, name: str) -> int:
        """Return the depth of the innermost open element with this tag name, or 0 if there is none."""
        depths = self._depths[name]
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.name].pop()
            if element.n_chars:
                self._finish(element, self._open[-1])

    def _finish(self, element: Element, parent: Element) -> None:
        content = "\0".join([element.name, *element.parts]).encode()
        element.end, element.digest = (
            len(self.fragments),
            xxhash.xxh3_64_intdigest(content, element.in_article) >> 1,
        )
        if element.name == "a":
            element.n_links, element.n_link_chars, element.longest_unlinked = (
                1,
                element.n_chars,
                0,
            )
        parent.parts.append(str(element.digest))
        parent.n_chars += element.n_chars
        parent.n_link_chars += element.n_link_chars
        parent.n_links += element.n_links
        parent.longest_unlinked = max(parent.longest_unlinked, element.longest_unlinked)
        parent.has_title |= element.has_title or element.name == "h1"
        parent.has_main |= element.has_main or element.name == "main"
        self.elements.append(element)
