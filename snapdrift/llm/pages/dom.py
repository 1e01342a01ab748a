"""Parse an HTML page into a tree of blocks and the runs of visible text they contain."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags that become nodes, grouped by role. All except controls start a new block.
TAG_ROLES = {
    "container": "body center details div fieldset hgroup",
    "section": "section",
    "figure": "figure",
    "article": "article",
    "main": "main",
    "furniture": "aside dialog footer form menu nav search",
    "header": "header",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 legend summary",
    "paragraph": "p",
    "quotation": "address blockquote caption figcaption pre",
    "list": "dl ol ul",
    "item": "dd dt li",
    "table": "table tbody tfoot thead tr",
    "cell": "td th",
    "control": "button label select textarea",
    "inline": "",
    "text": "",
}
ROLES = {role: role_id for role_id, role in enumerate(TAG_ROLES)}

# Attributes that supply an element's names, mapped to the prefix added to each name.
_ATTRIBUTE_PREFIXES = {"class": ".", "id": "#", "role": "@", "itemprop": "@"}

# Training pages set this attribute to 1 or 0 to mark whether an element is main text.
LABEL_ATTRIBUTE = "data-main-text"

_TAG_TO_ROLE_ID = {
    tag: ROLES[role] for role, tags in TAG_ROLES.items() for tag in tags.split()
}
_BLOCK_TAGS = {tag for tag, role in _TAG_TO_ROLE_ID.items() if role != ROLES["control"]}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)
_MARKUP_START = re.compile(r"<[A-Za-z!?/]")
_LONG_CHAR_REF = re.compile(r"&#([0-9]{9,})")


class Node(NamedTuple):
    """An element, or a text node with sibling elements. The root is its own parent."""

    parent: int
    depth: int
    role: int
    label: bool


class Run(NamedTuple):
    """A span of text with no markup. Runs with the same `block` form one paragraph."""

    node: int
    block: int
    is_link: bool
    text: str


class Page(NamedTuple):
    """A parsed page: nodes (parents before children), their names, and runs in reading order."""

    nodes: list[Node]
    names: list[str]
    runs: list[Run]


def _parse_attributes(
    attributes: list[tuple[str, str | None]],
) -> tuple[str, bool, bool | None]:
    """Return an element's names, whether it is hidden, and its label (None if unlabelled)."""
    names, is_hidden, label = [], False, None
    for attribute, value in attributes:
        if attribute in _ATTRIBUTE_PREFIXES:
            names += [
                _ATTRIBUTE_PREFIXES[attribute] + name for name in (value or "").split()
            ]
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _INVISIBLE_STYLE.search(value or "")
        ):
            is_hidden = True
        elif attribute == LABEL_ATTRIBUTE:
            label = value == "1"
    return " ".join(names), is_hidden, label


class _TreeBuilder(HTMLParser):
    """An HTML parser that, like browsers, tolerates missing, unmatched and misnested end tags."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node(0, 0, ROLES["container"], False)]
        self.names = [""]
        self.runs: list[Run] = []
        # Stack of open elements. Each entry holds the tag, the node that owns its text, whether it
        # is hidden, and the stack index of the innermost open block.
        self._open = [("", 0, False, 0)]
        self._levels: dict[str, list[int]] = {}
        self._block = 0

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (levels[-1] for tag in tags if (levels := self._levels.get(tag))), default=0
        )

    def _close_from(self, level: int) -> None:
        while len(self._open) > level:
            tag, _, is_hidden, _ = self._open.pop()
            self._levels[tag].pop()
            self._block += tag in _BLOCK_TAGS and not is_hidden

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head"):
            self._block += tag == "hr"
            if tag == "br":
                self.handle_data(" ")
            return
        in_non_text = self._open[-1][2] and self._innermost(_NON_TEXT_TAGS)
        if tag in _BLOCK_TAGS and not in_non_text:
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            close_level, scope_level = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_level > scope_level:
                self._close_from(close_level)

        _, node, is_hidden, block_level = self._open[-1]
        names, has_hidden_attr, label = (
            _parse_attributes(attrs) if attrs else ("", False, None)
        )
        is_hidden = is_hidden or has_hidden_attr or tag in _NON_TEXT_TAGS
        # Syntax highlighting uses classes such as "comment" that do not describe page structure.
        is_named = names and tag != "a" and not self._innermost(("pre", "code"))
        if not is_hidden and (tag in _TAG_TO_ROLE_ID or is_named or label is not None):
            parent = self.nodes[node]
            label = parent.label if label is None else label
            role = _TAG_TO_ROLE_ID.get(tag, ROLES["inline"])
            self.nodes.append(Node(node, parent.depth + 1, role, label))
            # Ignore classes on <body>, which describe the whole page rather than a part of it.
            self.names.append(names if tag != "body" else "")
            node = len(self.nodes) - 1
            self._block += tag in _BLOCK_TAGS
        level = len(self._open)
        self._levels.setdefault(tag, []).append(level)
        self._open.append(
            (tag, node, is_hidden, level if tag in _BLOCK_TAGS else block_level)
        )

    def handle_endtag(self, tag: str) -> None:
        if levels := self._levels.get(tag):
            *_, block_level = self._open[-1]
            # An inline end tag such as </b> or </a> does not close blocks opened inside it.
            if (
                tag in _TAG_TO_ROLE_ID
                or tag in _NON_TEXT_TAGS
                or block_level < levels[-1]
            ):
                self._close_from(levels[-1])

    def handle_data(self, data: str) -> None:
        _, node, is_hidden, _ = self._open[-1]
        continues_block = self.runs and self.runs[-1].block == self._block
        if not is_hidden and (continues_block or not data.isspace()):
            self.runs.append(Run(node, self._block, bool(self._levels.get("a")), data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. Some versions of the base class raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Skip a comment, accepting every terminator that browsers accept."""
        return _COMMENT.match(self.rawdata, i).end()

    def close(self) -> None:
        """Drop an unterminated tag, which the base class may parse as text in quadratic time."""
        if not _MARKUP_START.match(self.rawdata):
            super().close()


def _shorten_char_ref(match: re.Match) -> str:
    """Shorten a numeric character reference to stay under Python's int parsing digit limit."""
    return "&#0" + match[1].lstrip("0")[:8]


def parse_page(html: str) -> Page:
    """Parse HTML into a tree, dropping scripts, styles, comments, hidden and truncated tags."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REF.sub(_shorten_char_ref, html))
    builder.close()
    nodes, runs = builder.nodes, builder.runs

    # Move text adjacent to child blocks into its own child node so it can be classified separately.
    non_block_roles = (ROLES["inline"], ROLES["control"])
    n_child_blocks = Counter(
        node.parent for node in nodes if node.role not in non_block_roles
    )
    text_nodes: dict[tuple[int, int], int] = {}
    for i, run in enumerate(runs):
        if run.node in n_child_blocks:
            node = text_nodes.setdefault((run.node, run.block), len(nodes))
            if node == len(nodes):
                parent = nodes[run.node]
                nodes.append(
                    Node(run.node, parent.depth + 1, ROLES["text"], parent.label)
                )
            runs[i] = run._replace(node=node)
    return Page(nodes, builder.names + [""] * len(text_nodes), runs)
