"""Parse HTML tokens into a tree of visible elements, inferring the optional tags that authors may omit."""

import html
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

# Element names from the HTML standard, grouped by how they are parsed and rendered.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
BLOCKS = HEADINGS.union(
    LISTS,
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure".split(),
    "footer form header hgroup hr legend li listing main nav p pre search section summary table xmp".split(),
)
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_UNRENDERED = frozenset(
    "audio canvas datalist defs desc metadata rp template video".split()
)
_IGNORED = frozenset("body colgroup head html".split())
_ROW_GROUPS = frozenset("tbody tfoot thead".split())
_TABLE_CONTAINERS = _ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = _ROW_GROUPS | CELLS | {"caption", "tr"}
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELLS | {"button", "caption", "object"}

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, _SCOPE),
    "optgroup": ({"optgroup", "option"}, _SCOPE),
    "a": ({"a"}, _SCOPE | BLOCKS),
    "table": ({"table"}, _SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
}

# Elements nested deeper than this are flattened into their ancestor at this depth, as in browsers.
MAX_DEPTH = 128

_TAG = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space|text-align)\s*:\s*([a-z-]+)"
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes, supported inline `style` declarations, and child text and element nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    shows_text: bool = True
    is_displayed: bool = True


def build_tree(tokens: Iterable[str]) -> Element:
    """Build the tree of visible elements from tag and text tokens, tolerating invalid nesting."""
    stack = [Element("body")]
    for token in tokens:
        if not (match := _TAG.match(token)):
            _add_text(stack, token)
            continue
        closing_slash = match[1]
        tag = match[2].lower()
        raw_attributes = match[3]
        if tag in _IGNORED:
            continue
        if closing_slash and tag != "br":
            _handle_end_tag(stack, tag)
        else:
            _handle_start_tag(stack, tag, raw_attributes)
            if raw_text := token[match.end() :]:
                _add_text(stack, raw_text)
    return stack[0]


def _find_open_element(
    stack: list[Element], tags: Iterable[str], scope_tags: Iterable[str]
) -> int:
    """Return the depth of the innermost open element in `tags`, or 0 if none is found before reaching `scope_tags`."""
    for depth in range(len(stack) - 1, max(len(stack) - MAX_DEPTH, 0), -1):
        if stack[depth].tag in tags:
            return depth
        if stack[depth].tag in scope_tags:
            break
    return 0


def _handle_start_tag(stack: list[Element], tag: str, raw_attributes: str) -> None:
    if tag in _TABLE_PARTS:
        parent_tags = (
            _TABLE_CONTAINERS
            if tag in CELLS
            else _TABLE_CONTAINERS - {"tr"} if tag == "tr" else {"table"}
        )
        if not (depth := _find_open_element(stack, parent_tags, _TABLE_SCOPE)):
            return
        del stack[depth + 1 :]
        if tag in CELLS and stack[-1].tag != "tr":
            _handle_start_tag(stack, "tr", "")
    while tag in _IMPLIED_ENDS and (
        depth := _find_open_element(stack, *_IMPLIED_ENDS[tag])
    ):
        del stack[depth:]
    if tag in BLOCKS and (depth := _find_open_element(stack, ("p",), _SCOPE)):
        del stack[depth:]

    element = _create_element(tag, raw_attributes, stack)
    is_self_closing = (
        tag in _VOID
        or raw_attributes.endswith("/")
        and (tag == "svg" or _find_open_element(stack, ("math", "svg"), ()))
    )
    if element.is_displayed and len(stack) < MAX_DEPTH:
        _attach(stack, element)
    elif element.is_displayed:
        stack[-1].children.append(Element("div" if tag in _TABLE_PARTS else tag))
        element.children = stack[-1].children
    if not is_self_closing:
        stack.append(element)


def _create_element(tag: str, raw_attributes: str, stack: list[Element]) -> Element:
    """Create an element, resolving its visibility from its own attributes and its parent."""
    parent, element = stack[-1], Element(tag)
    if raw_attributes:
        element.attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
        }
        element.style = dict(
            _DECLARATION.findall(element.attributes.get("style", "").lower())
        )
    visibility = element.style.get("visibility")
    element.shows_text = (
        visibility == "visible"
        or parent.shows_text
        and visibility not in ("collapse", "hidden")
    )
    element.is_displayed = parent.is_displayed and not (
        tag in _UNRENDERED
        or element.style.get(
            "display", "none" if "hidden" in element.attributes else ""
        )
        == "none"
        or tag == "dialog"
        and "open" not in element.attributes
        or _is_collapsed(parent)
        and tag != "summary"
    )
    return element


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes


def _handle_end_tag(stack: list[Element], tag: str) -> None:
    scope_tags = (
        _TABLE_SCOPE
        if tag in _TABLE_PARTS or tag in _TABLE_SCOPE
        else _SCOPE | LISTS if tag == "li" else _SCOPE
    )
    depth = _find_open_element(
        stack,
        HEADINGS if tag in HEADINGS else (tag,),
        () if tag == "template" else scope_tags,
    )
    if not depth:
        if tag == "p":
            _attach(stack, Element("p"))
    elif tag in BLOCKS or scope_tags is _TABLE_SCOPE or not stack[depth].is_displayed:
        del stack[depth:]
    elif any(element.tag in BLOCKS for element in stack[depth:]):
        del stack[depth]
    else:
        del stack[depth:]


def _add_text(stack: list[Element], text: str) -> None:
    parent = stack[-1]
    if (
        parent.shows_text
        and not _is_collapsed(parent)
        and not (parent.tag in _TABLE_CONTAINERS and text.isspace())
    ):
        if "&" in text and parent.tag != "xmp":
            text = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        _attach(stack, text.replace("\0", ""))


def _attach(stack: list[Element], node: Element | str) -> None:
    """Append a node to the current element. Table content misplaced outside a cell is appended to the table itself."""
    is_misplaced = stack[-1].tag in _TABLE_CONTAINERS and (
        isinstance(node, str) or node.tag not in _TABLE_PARTS
    )
    stack[
        (is_misplaced and _find_open_element(stack, ("table",), ())) or -1
    ].children.append(node)
