"""Parse HTML pages into trees of block elements with text blocks as leaves."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

ROOT, TEXT, CONTROL = "#root", "#text", "#control"

# HTML tag categories. Unlisted tags are treated as block elements.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math nobr picture q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
DOCUMENT_TAGS = {"html", "head", "body"}
CONTROLS = {"button", "input", "select", "textarea"}
SKIPPED_TAGS = (
    set(
        "audio canvas datalist iframe noscript object script style svg template title video".split()
    )
    | CONTROLS
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Maps each start tag to the open elements it implicitly closes. Paragraphs are handled separately.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
} | dict.fromkeys(HEADINGS, HEADINGS)

NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
TRUNCATED_MARKUP_PATTERN = re.compile(r"<[a-zA-Z/!?]")


class Node(NamedTuple):
    """An element or text block.

    `names` holds the space-joined values of `NAMING_ATTRIBUTES`, and `linked` is the number of link text characters.
    """

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    linked: int = 0


class Page(NamedTuple):
    """A parsed page with its `nodes` in document order (root first) and its `title`."""

    nodes: list[Node]
    title: str


def parse(html: str | None) -> Page:
    """Parse any string as HTML, tolerating missing or unmatched end tags and dropping truncated markup."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    return builder.finish()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self._nodes = [Node(-1, 0, ROOT)]
        self._open, self._open_tags = [0], Counter()
        self._pieces, self._title = [], []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        self._skipped = None
        self._skipped_tags = Counter()

    def finish(self) -> Page:
        if not TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            self.close()
        self._end_block()
        return Page(self._nodes, " ".join("".join(self._title).split()))

    def parse_marked_section(self, start, report=1):
        """Treat `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start)

    def handle_starttag(self, tag, attrs):
        if self._skipped and not self._is_ended_by(self._skipped, tag):
            self._skipped_tags[tag] += 1
            return
        self._skipped = None
        attr_map = dict(attrs)
        if tag in CONTROLS:
            self._add(CONTROL)
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag in ("br", "hr"):
            self._end_block()
        if tag in VOID_TAGS or tag in DOCUMENT_TAGS:
            return
        if (
            tag in SKIPPED_TAGS
            or "hidden" in attr_map
            or HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or "")
        ):
            self._skipped, self._skipped_tags = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attr_map
        elif tag not in INLINE:
            self._end_block()
            while self._is_ended_by(self._nodes[self._open[-1]].tag, tag):
                self._close_innermost()
            self._add(
                tag,
                (
                    " ".join(filter(None, map(attr_map.get, NAMING_ATTRIBUTES)))
                    if attr_map
                    else ""
                ),
            )
            self._open.append(len(self._nodes) - 1)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if self._skipped and self._skipped_tags[tag]:
            self._skipped_tags[tag] -= 1
            self._skipped = self._skipped if self._skipped_tags[self._skipped] else None
        elif tag == "a":
            self._in_link = False
        elif tag in DOCUMENT_TAGS:
            self._skipped = None
        elif self._open_tags[tag]:
            self._end_block()
            self._skipped, self._in_link = None, False
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data):
        if self._skipped == "title":
            self._title.append(data)
        elif not self._skipped:
            self._pieces.append(data)
            self._linked += len(data) if self._in_link else 0
            self._after_break = self._after_break and data.isspace()

    @staticmethod
    def _is_ended_by(open_tag: str, start_tag: str) -> bool:
        if open_tag == "p":
            return not (
                start_tag in INLINE
                or start_tag in VOID_TAGS
                or start_tag in SKIPPED_TAGS
            )
        return open_tag in IMPLIED_END_TAGS.get(start_tag, ())

    def _add(self, tag: str, names: str = "", text: str = "", linked: int = 0) -> None:
        self._nodes.append(
            Node(self._open[-1], len(self._open), tag, names, text, linked)
        )

    def _close_innermost(self) -> str:
        tag = self._nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._add(TEXT, text=text, linked=min(self._linked, len(text)))
        self._pieces, self._linked, self._after_break = [], 0, False
