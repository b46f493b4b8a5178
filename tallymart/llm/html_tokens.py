"""Lenient HTML parser that builds a well-formed tree of block elements and text, even from malformed input.

Inline markup is flattened into its text. Scripts, styles and comments are dropped.
"""

import html
import re
from dataclasses import dataclass, field

# Tags grouped by their role in HTML's parsing rules. All other tags are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside audio blockquote button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav object ol p pre section select summary
    svg table tbody td tfoot th thead tr ul video""".split()
)
BREAK_TAGS = frozenset("br hr".split())
HIDDEN_TAGS = frozenset(
    "iframe noembed noframes noscript script style template textarea title".split()
)
WIDGET_TAGS = frozenset("audio button object select svg video".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Any block also closes an open paragraph or heading.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# As in browsers, elements nested beyond this depth become siblings; no text is lost.
MAX_DEPTH = 100

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names such as "has-comments" or "tag-social" describe an element's state or topic, not its purpose.
QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in HIDDEN_TAGS
}


@dataclass
class Text:
    """A text node, with character references decoded and whitespace collapsed."""

    text: str
    link_chars: int


@dataclass
class Element:
    """A block element. ``label`` is the tag name followed by the words in its class, id and role attributes."""

    name: str
    label: str
    children: list["Element | Text"] = field(default_factory=list)


def parse(page: str) -> list[Element | Text]:
    """Parse an HTML page in a single pass and return its top-level blocks."""
    builder, position = _BlockTreeBuilder(), 0
    while markup := MARKUP_PATTERN.search(page, position):
        builder.add_text(page[position : markup.start()])
        position = markup.end()
        tag = (markup[2] or "").lower()
        if markup[1]:
            builder.close(tag)
        elif tag in HIDDEN_TAGS:
            position = (
                position
                if markup[3].endswith("/")
                else END_TAG_PATTERNS[tag].search(page, position).end()
            )
        elif tag:
            builder.open(tag, markup[3])
    builder.add_text(page[position:])
    builder.end_block()
    return builder.open_elements[0].children


class _BlockTreeBuilder:
    def __init__(self):
        self.open_elements = [Element("", "")]
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            self._pieces.append(html.unescape(raw_text))
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.open_elements[-1].children.append(
                Text(text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in BREAK_TAGS:
            self.end_block()
        elif tag in BLOCK_TAGS and not (
            tag in WIDGET_TAGS and attributes.endswith("/")
        ):
            self.end_block()
            tags_to_close = (
                ()
                if tag in WIDGET_TAGS
                else {"p", *HEADING_TAGS, *IMPLIED_END_TAGS.get(tag, ())}
            )
            while (
                self.open_elements[-1].name in tags_to_close
                or len(self.open_elements) > MAX_DEPTH
            ):
                self.open_elements.pop()
            element = Element(tag, " ".join([tag, *_extract_descriptors(attributes)]))
            self.open_elements[-1].children.append(element)
            self.open_elements.append(element)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS or tag in BREAK_TAGS:
            self.end_block()
            self._in_link = False
            for depth in range(len(self.open_elements) - 1, 0, -1):
                if self.open_elements[depth].name == tag:
                    del self.open_elements[depth:]
                    break


def _extract_descriptors(attributes: str) -> list[str]:
    """Return the distinct words in an element's class, id and role. Numbers are dropped because they vary by page."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    words = NAME_PART_PATTERN.findall(
        QUALIFIER_PATTERN.sub(
            "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
        )
    )
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        words.append("hidden")
    return sorted({word.lower() for word in words})
