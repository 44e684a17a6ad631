"""Parse HTML into a simplified DOM tree of block elements, with the visible text in the leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

ANNOTATION_ATTRIBUTE = "data-main-text"
"""Attribute that labels an element of a training page as main text (`yes`) or boilerplate (`no`)."""

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps each cue (an element's likely role) to the tags and the id, class or role keywords that indicate it.
CUES = {
    "content": (
        "article main",
        "article blog body content entry main post prose story text",
    ),
    "menu": (
        "nav menu",
        "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination toolbar",
    ),
    "header": ("header", "brand hdr head header logo masthead topbar"),
    "footer": ("footer", "colophon contentinfo copyright foot footer ftr legal"),
    "sidebar": (
        "aside",
        "aside complementary popular rail recommended related side sidebar trending widget widgets",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup",
    ),
    "advert": (
        "",
        "ad ads adslot adv advert advertisement advertising adverts banner promo sponsor sponsored",
    ),
    "form": (
        "form fieldset",
        "form login newsletter paywall search signup subscribe subscription",
    ),
    "comment": (
        "",
        "comment commentlist comments discussion feedback replies reply respond responses",
    ),
    "extra": ("", "byline meta share sharing social tags tools"),
}
CUE_BITS = {name: 1 << index for index, name in enumerate(CUES)}
BOILERPLATE_MASK = sum(CUE_BITS.values()) - CUE_BITS["content"]

_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noembed noframes noscript object script select style svg template textarea title
    video""".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# Rules for optional end tags: start tag -> (open tags it implicitly closes, containers that limit the scope).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}
_TAG_CUES = {
    tag: CUE_BITS[name] for name, (tags, _) in CUES.items() for tag in tags.split()
}
_WORD_CUES = {
    word: CUE_BITS[name] for name, (_, words) in CUES.items() for word in words.split()
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_STATE_CLASS_PATTERN = re.compile(
    r"(?<![^\s_-])(?:has|no|with|without|category|tag)[-_]\S*"
)


@dataclass(slots=True)
class Node:
    """An element or text node. Nodes are indexed in document order, and `end` is the subtree's exclusive end index."""

    tag: str
    parent: int
    depth: int = 0
    cues: int = 0
    annotation: bool | None = None
    end: int = 0
    controls: int = 0
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    block: int = 0

    @property
    def text(self) -> str:
        """The text of a leaf node. Leaves with the same `block` belong to the same line."""
        return "".join(self.parts)


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements. `holder` is the index of the node that its text is attached to."""

    tag: str
    holder: int
    hidden: bool


@lru_cache(maxsize=4096)
def _extract_attribute_cues(value: str) -> int:
    """Return the cue bitmask for an attribute value.

    State classes such as `has-sidebar` are ignored because they do not describe the element itself.
    """
    words = re.findall(
        "[A-Z]?[a-z]+|[A-Z]+(?![a-z])", _STATE_CLASS_PATTERN.sub("", value)
    )
    return sum({_WORD_CUES.get(word.lower(), 0) for word in words})


class _TreeBuilder(HTMLParser):
    """Builds the node tree in linear time, tolerating unclosed and unmatched tags at any nesting depth."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("html", 0)]
        self._open = [_OpenElement("", 0, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._block_places = [0]
        self._block = 0
        self._in_link = False

    def _innermost(self, *tags: str) -> int:
        return max(
            (self._places[tag][-1] for tag in tags if self._places[tag]), default=0
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS or "-" in tag
        if is_block:
            self._close_implied(tag)
        _, node_index, hidden = self._open[-1]
        self.nodes[node_index].controls += tag in _FORM_CONTROL_TAGS
        if tag in _VOID_TAGS:
            self._block += tag in ("br", "hr") and not hidden
            return

        cues = _TAG_CUES.get(tag, 0)
        annotation = self.nodes[node_index].annotation
        hidden = hidden or tag in _IGNORED_TAGS
        for name, value in attrs:
            if (
                name in ("class", "id", "role", "itemprop")
                and value
                and tag not in ("html", "body")
            ):
                cues |= _extract_attribute_cues(value)
            elif name == "hidden" or (
                name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                hidden = hidden or tag not in ("html", "body")
            elif name == "href":
                self._in_link = self._in_link or tag == "a"
            elif name == ANNOTATION_ATTRIBUTE:
                annotation = value == "yes"
        is_boilerplate = (
            cues & BOILERPLATE_MASK
            and tag != "a"
            and not self._innermost("pre", "code")
        )
        if not hidden and (is_block or is_boilerplate):
            self.nodes.append(
                Node(
                    tag, node_index, self.nodes[node_index].depth + 1, cues, annotation
                )
            )
            node_index = len(self.nodes) - 1
        if is_block:
            self._block += not hidden
            self._block_places.append(len(self._open))
        self._places[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, node_index, hidden))

    def _close_implied(self, tag: str) -> None:
        block = self._open[self._block_places[-1]]
        closes_block = block.tag == "p" or (
            block.tag in HEADINGS and (tag == "p" or tag in HEADINGS)
        )
        if closes_block and block.hidden == self._open[-1].hidden:
            self._close_from(self._block_places[-1])
        if tag in _IMPLICIT_CLOSE_RULES:
            tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES[tag]
            if self._innermost(*tags_to_close) > self._innermost(*scope_tags):
                self._close_from(self._innermost(*tags_to_close))

    def handle_endtag(self, tag: str) -> None:
        stack_index = (
            self._innermost(*HEADINGS) if tag in HEADINGS else self._innermost(tag)
        )
        self._in_link = self._in_link and tag != "a"
        if not stack_index:
            self._block += tag in ("p", "br")
        elif (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or "-" in tag
            or stack_index > self._block_places[-1]
        ):
            self._close_from(stack_index)

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            tag, node_index, hidden = self._open.pop()
            self._places[tag].pop()
            self._in_link = self._in_link and tag != "a"
            if self._block_places[-1] == len(self._open):
                self._block_places.pop()
                self._block += not hidden
            if node_index != self._open[-1].holder:
                self._finish(node_index)

    def _finish(self, node_index: int) -> None:
        """Finalize a closed element: drop it if empty, or collapse it into a leaf if it contains only one text node."""
        node = self.nodes[node_index]
        num_descendants = len(self.nodes) - node_index - 1
        self.nodes[node.parent].controls += node.controls
        if num_descendants == 0:
            self.nodes.pop()
        elif num_descendants == 1 and self.nodes[-1].tag == TEXT:
            leaf = self.nodes.pop()
            node.parts, node.link_chars, node.block = (
                leaf.parts,
                leaf.link_chars,
                leaf.block,
            )
        node.end = len(self.nodes)

    def handle_data(self, data: str) -> None:
        _, node_index, hidden = self._open[-1]
        leaf = self.nodes[-1]
        in_same_block = bool(leaf.parts) and leaf.block == self._block
        if hidden or not data or (data.isspace() and not in_same_block):
            return
        if not (
            in_same_block
            and (data.isspace() or (leaf.tag == TEXT and leaf.parent == node_index))
        ):
            parent = self.nodes[node_index]
            leaf = Node(
                TEXT,
                node_index,
                parent.depth + 1,
                0,
                parent.annotation,
                len(self.nodes) + 1,
                block=self._block,
            )
            self.nodes.append(leaf)
        leaf.parts.append(data)
        if self._in_link:
            leaf.link_chars += len(data.strip())

    def close(self) -> None:
        super().close()
        self._close_from(1)
        self.nodes[0].end = len(self.nodes)


def parse(html: str) -> list[Node]:
    """Parse a page into nodes, root first. Text in scripts, styles, form controls and hidden elements is skipped."""
    builder = _TreeBuilder()
    # Python's parser can raise on `<![...]>`, which browsers read as a comment, and on thousands of digits after `&#`.
    sanitized_html = _NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", html.replace("<![", "<!-["))
    builder.feed(sanitized_html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    builder.close()
    return builder.nodes
