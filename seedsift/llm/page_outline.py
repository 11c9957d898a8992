"""Parse an HTML page into text blocks and scored containers in a single error-tolerant pass.

Menus, notices and other boilerplate are excluded by tag, role and class name. Time and memory are
linear in the page size, even with deeply nested or unclosed tags.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

PATH_STEPS = 4
# Weight of a block's text length in the scores of its container and the next two ancestors.
ANCESTOR_WEIGHTS = (1.0, 0.6, 0.3)
# Additional weight for containers explicitly marked up as the article or the main content.
SEMANTIC_TAG_WEIGHTS = {"article": 3.0, "main": 0.8}
# Containers without a class may share a path by accident, so they need this fraction of the path's
# top score. Siblings are filtered together by their top score, except directly under the body.
SIBLING_SHARE = 0.2

# HTML tags grouped by how they affect text extraction.
_RAW_TEXT_TAGS = (
    "script style title textarea noscript iframe xmp noembed noframes".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("article center div main section td".split())
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    """address aside blockquote caption dd details dl dt fieldset figcaption figure footer form h1
    h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table th tr ul""".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_SIBLING_CLOSED_TAGS = {"a", "dd", "dt", "li", "td", "th", "tr"}

# Words that indicate boilerplate at the start or end of a class name, id or role.
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply search
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Class name prefixes that describe page state or topic rather than the element's purpose.
_STATE_WORDS = set(
    "active category current even first has is last no odd tag with".split()
)

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
            | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
            | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python rejects integers with thousands of digits; eight digits already exceed any code point.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True)
class _Element:
    tag: str
    skipped: bool
    container: "_Container"


@dataclass(slots=True)
class _Container:
    """A candidate article element, spanning blocks ``first`` to ``end`` (exclusive)."""

    steps: tuple[str, ...]
    parent: "_Container | None"
    first: int
    end: int = 0
    marked: "_Container | None" = None
    mark: str = ""
    credit: float = 0.0
    prose_chars: int = 0

    def family(self) -> tuple[int, str]:
        """Return a key that groups siblings with the same path, unless their parent is the body."""
        return (
            id(self.parent if self.parent and self.parent.parent else self),
            self.steps[-1],
        )


@lru_cache(maxsize=4096)
def _describe_element(tag: str, attributes: str) -> tuple[str, str, frozenset[str]]:
    """Return the normalized path step, semantic role (article or main) and boilerplate markers."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = set()
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS
    for attribute in ("class", "id", "role"):
        for name in attrs.get(attribute, "").split():
            parts = [part.lower() for part in _NAME_PARTS.findall(name)]
            if (
                not parts
                or parts[0] in _STATE_WORDS
                or attribute == "id"
                and tag in _HEADING_TAGS
            ):
                continue
            boilerplate_markers |= {parts[0], parts[-1]} & _BOILERPLATE_WORDS
            if attribute == "class" and not any(map(str.isdigit, name)):
                classes.add("-".join(parts))
    if "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")):
        boilerplate_markers.add("hidden")
    role = next(
        (name for name in SEMANTIC_TAG_WEIGHTS if name in (tag, attrs.get("role"))), ""
    )
    return ".".join([tag, *sorted(classes)]), role, frozenset(boilerplate_markers)


class _OutlineParser:
    def __init__(self):
        self.blocks: list[str] = []
        self.containers = [_Container(("body",), None, 0)]
        self._open = [_Element("", False, self.containers[0])]
        self._depths = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_heading = False

    def text(self, data: str) -> None:
        if not self._open[-1].skipped:
            data = unescape(_LONG_REFERENCE.sub(r"&#\1", data)) if "&" in data else data
            self._pieces.append(data)
            self._link_chars += len(data) if self._depths["a"] else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end("p")
            self._in_heading = tag in _HEADING_TAGS
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
            self.end(tag)
        if tag == "br":
            self.text(" ")
        is_self_closing = (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        )
        if is_self_closing or tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        step, role, boilerplate_markers = _describe_element(tag, attributes)
        parent = self._open[-1]
        container = parent.container
        if container.marked and container.marked.mark == "article":
            # An article's header contains its headline, and nested articles are reader comments.
            boilerplate_markers = boilerplate_markers - {"header"} | (
                {"comment"} if role == "article" else set()
            )
            role = ""
        # Main content is never boilerplate, even inside a form or an unclosed menu.
        skipped = role != "main" and (parent.skipped or bool(boilerplate_markers))
        if tag in _CONTAINER_TAGS and not skipped:
            steps = (*container.steps, step)[-PATH_STEPS:]
            container = _Container(steps, container, len(self.blocks), mark=role)
            container.marked = container if role else container.parent.marked
            self.containers.append(container)
        self._open.append(_Element(tag, skipped, container))
        self._depths[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost element with this tag, if any, and its unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self._finish_block()
        if self._depths[tag]:
            while self._close_innermost() != tag:
                pass

    def finish(self) -> None:
        self._finish_block()
        for element in self._open:
            element.container.end = len(self.blocks)

    def _close_innermost(self) -> str:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._finish_block()
            self._in_heading = False
        element = self._open.pop()
        element.container.end = len(self.blocks)
        self._depths[element.tag] -= 1
        return element.tag

    def _finish_block(self) -> None:
        if not self._pieces:
            return
        block = " ".join("".join(self._pieces).split())
        non_link_chars = max(len(block) - self._link_chars, 0)
        self._pieces, self._link_chars = [], 0
        if not block:
            return
        self.blocks.append(block)
        container = self._open[-1].container
        container.prose_chars += 0 if self._in_heading else len(block)
        if container.marked:
            container.marked.credit += (
                SEMANTIC_TAG_WEIGHTS[container.marked.mark] * non_link_chars
            )
        for weight in ANCESTOR_WEIGHTS:
            if container:
                container.credit += weight * non_link_chars
                container = container.parent


def outline(html: str) -> dict:
    """Return the page's text ``blocks`` and container ``paths``, most likely article path first.

    Containers with the same normalized path are merged into one entry, which combines their
    ``spans`` and is ranked by their highest score.
    """
    parser, position = _OutlineParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    parser.finish()
    return {"blocks": parser.blocks, "paths": _rank_paths(parser.containers)}


def _rank_paths(containers: list[_Container]) -> list[dict]:
    for child in reversed(containers[1:]):
        child.parent.prose_chars += child.prose_chars
    for child in reversed(containers[1:]):
        # Prefer a parent that adds only headings: it has the child's text plus the headline.
        parent = child.parent
        if parent.parent and parent.prose_chars == child.prose_chars and not child.mark:
            adds_blocks = parent.end - parent.first > child.end - child.first
            parent.credit = max(
                parent.credit, child.credit + (1 if adds_blocks else -0.01)
            )

    path_scores = Counter()
    sibling_scores = Counter()
    spans = defaultdict(list)
    for container in containers:
        sibling_key = container.family()
        path_scores[container.steps] = max(
            path_scores[container.steps], container.credit
        )
        sibling_scores[sibling_key] = max(sibling_scores[sibling_key], container.credit)
    for container in containers:
        steps, first, count = (
            container.steps,
            container.first,
            container.end - container.first,
        )
        sibling_score = sibling_scores[container.family()]
        is_low_scoring = (
            steps[-1] in ("div", "td")
            and sibling_score < SIBLING_SHARE * path_scores[steps]
        )
        is_nested = (
            spans[steps]
            and first < spans[steps][-1]["first"] + spans[steps][-1]["count"]
        )
        if count and not is_low_scoring and not is_nested:
            spans[steps].append({"first": first, "count": count})
    ranked_paths = (steps for steps, score in path_scores.most_common() if score > 0)
    return [
        {"path": " > ".join(steps), "spans": spans[steps]} for steps in ranked_paths
    ]
