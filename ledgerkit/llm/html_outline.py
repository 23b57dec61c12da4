"""Parse possibly malformed HTML into text blocks and the hashed element subtrees that span them."""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import xxhash

# Matches a tag, comment or declaration. Unclosed markup extends to the end of the page, as in a browser.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Element categories from the HTML standard.
_HIDDEN_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class name keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_ROLE_BY_TAG = {
    "article": "article",
    "form": "form",
    "h1": "title",
    "header": "header",
    "main": "main",
}
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_ADVERT_WORDS = frozenset("ad ads advert advertisement adverts sponsored".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor "
    "subscribe topbar".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
# Words that only describe position or presentation. A name with any other word, like `share-price`, may be a topic.
_LAYOUT_WORDS = _CONTENT_WORDS | frozenset(
    "area articles bar block body bottom box button buttons col container form global icons inline inner item left "
    "links list page panel posts primary reader right section site slot stories text thread top unit user widget "
    "wrap wrapper".split()
)
# Class names such as `has-sidebar` or `tag-social` are modifiers and do not identify the element itself.
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())


@dataclass(slots=True, eq=False, repr=False)
class Subtree:
    """An HTML element spanning the page's text blocks from `start` to `stop` (exclusive)."""

    tag: str
    start: int = 0
    # Derived from the tag or ARIA role: "furniture" (boilerplate), "header", "form", "article", "main" or "title".
    role: str | None = None
    # Derived from the class or id: "named furniture", the weaker "furniture word", "header" or "named content".
    hint: str | None = None
    # Hash of the class or id that produced the hint.
    name: int = 0
    # First class with digits removed. Distinguishes the element from its siblings, whatever the class means.
    label: str = ""
    stop: int = 0
    # Content hash of the parent's tag and the subtree's tags and text. Excludes attributes.
    digest: int = 0
    # Structural hash of the subtree's element types. Ignores their text, order and count.
    shape: int = 0
    # `place` hashes the path from the root; `slot` combines that path with `shape`.
    place: int = 0
    slot: int = 0
    parts: list[str] = field(default_factory=list)
    # Nearest block-level descendants that contain text.
    children: list["Subtree"] = field(default_factory=list)


class Outline(NamedTuple):
    """A page's ordered text blocks, the link text length of each, and the block-level elements that contain text."""

    blocks: list[str]
    link_chars: list[int]
    subtrees: list[Subtree]
    root: Subtree


def text_digest(parts: list[str]) -> int:
    """Hash `parts` to a value that fits a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest("\0".join(parts).encode()) - 2**63


def _classify_name(name: str) -> tuple[int, str | None, str]:
    """Return the priority (lowest wins), hint and normalized words of a class name or id."""
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
    hints = {
        "named furniture": words & _BOILERPLATE_WORDS
        and not words - _BOILERPLATE_WORDS - _LAYOUT_WORDS,
        "header": "header" in words and not words & _ARTICLE_WORDS,
        "furniture word": words & _BOILERPLATE_WORDS,
        "named content": words & _CONTENT_WORDS,
    }
    matches = (
        (rank, hint)
        for rank, hint in enumerate(hints)
        if hints[hint] and not words & _MODIFIER_WORDS
    )
    return *next(matches, (len(hints), None)), " ".join(sorted(words))


@lru_cache(4096)
def _classify_attributes(classes: str, identifier: str) -> tuple[str | None, int, str]:
    _, hint, words = min(map(_classify_name, [*classes.split(), identifier]))
    return (
        hint,
        text_digest([words]),
        re.sub("[0-9]+", "", "".join(classes.split()[:1])),
    )


def _described(tag: str, raw_attributes: str) -> tuple:
    """Return an element's role, plus its hint, name and label if it is block-level and has attributes."""
    role = "furniture" if tag in _BOILERPLATE_TAGS else _ROLE_BY_TAG.get(tag)
    if not raw_attributes or (tag == "a" and raw_attributes.count("=") == 1):
        return (role,)
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    aria_role = attributes.get("role", "").lower()
    style = attributes.get("style", "").lower().replace(" ", "")
    if (
        aria_role in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or "display:none" in style
    ):
        role = "furniture"
    elif aria_role in ("article", "main") and role != "furniture":
        role = aria_role
    classes = attributes.get("class", "")
    if tag in _INLINE_TAGS:
        # To keep sentences intact, a class only removes inline text if it is exactly an advert keyword.
        return ("furniture" if classes in _ADVERT_WORDS else role,)
    return role, *_classify_attributes(classes, attributes.get("id", ""))


def _assign_sibling_slots(parent: Subtree) -> None:
    """Set each child's `place` and `slot` from its rank among same-shape siblings: first, second, later or last."""
    children_by_shape = defaultdict(list)
    for child in parent.children:
        children_by_shape[child.shape].append(child)
    for siblings in children_by_shape.values():
        for index, child in enumerate(siblings):
            rank = "last" if 0 < index == len(siblings) - 1 else min(index, 2)
            child.place = text_digest(
                [f"{parent.place} {rank} {child.tag}", child.label]
            )
            child.slot = child.place ^ child.shape


class _OutlineBuilder:
    def __init__(self) -> None:
        self.outline = Outline([], [], [], Subtree(""))
        self._open = [self.outline.root]
        self._open_blocks = [self.outline.root]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._muted = 0

    def text(self, fragment: str) -> None:
        if not self._muted:
            self._pieces.append(html.unescape(fragment))
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._open_tags["a"] else 0
            )

    def _end_block(self) -> None:
        if self._pieces:
            if block := " ".join("".join(self._pieces).split()):
                self.outline.blocks.append(block)
                self.outline.link_chars.append(self._link_chars)
                self._open[-1].parts.append(block)
            self._pieces, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        element = self._open[-1]
        if element.tag in _INLINE_TAGS:
            self._muted -= element.role == "furniture"
        else:
            self._end_block()
            self._open_blocks.pop()
        self._open_tags[self._open.pop().tag] -= 1
        if element.parts:
            element.stop = len(self.outline.blocks)
            element.digest = text_digest(
                [self._open[-1].tag, element.tag, *element.parts]
            )
            self._open[-1].parts.append(str(element.digest))
            if element.tag not in _INLINE_TAGS:
                child_shapes = sorted({str(child.shape) for child in element.children})
                element.shape = text_digest([element.tag, element.label, *child_shapes])
                self._open_blocks[-1].children.append(element)
                self.outline.subtrees.append(element)
        return element.tag

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag == "a":
            self.close("a")
        elif tag not in _INLINE_TAGS:
            self.close("p")
            while tag in _CLOSED_BY.get(self._open[-1].tag, ()):
                self._close_innermost()
        self._open.append(
            Subtree(tag, len(self.outline.blocks), *_described(tag, raw_attributes))
        )
        self._open_tags[tag] += 1
        if tag in _INLINE_TAGS:
            self._muted += self._open[-1].role == "furniture"
        else:
            self._open_blocks.append(self._open[-1])

    def close(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while self._close_innermost() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self._end_block()

    def finish(self) -> Outline:
        self._end_block()
        while len(self._open) > 1:
            self._close_innermost()
        self.outline.root.stop = len(self.outline.blocks)
        for parent in (self.outline.root, *reversed(self.outline.subtrees)):
            if parent.children:
                _assign_sibling_slots(parent)
        return self.outline


def outline(page: str) -> Outline:
    """Parse `page`, decoding character references, collapsing whitespace and skipping non-rendered content."""
    builder = _OutlineBuilder()
    position = int(page.startswith("\ufeff"))
    while match := _MARKUP_PATTERN.search(page, position):
        if match.start() > position:
            builder.text(page[position : match.start()])
        position = match.end()
        closing_slash, tag, raw_attributes = match.groups("")
        tag = tag.lower()
        if tag in ("", "html", "head", "body"):
            continue
        if closing_slash:
            builder.close(tag)
        elif raw_attributes.endswith("/") and (
            tag in _HIDDEN_TAGS or tag in _BOILERPLATE_TAGS
        ):
            continue
        elif tag in _HIDDEN_TAGS:
            end_tag = re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE).search(
                page, position
            )
            position = end_tag.end() if end_tag else len(page)
        else:
            builder.open(tag, raw_attributes)
    builder.text(page[position:])
    return builder.finish()
