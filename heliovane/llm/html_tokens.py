"""Tokenize a web page into tags and runs of words, each labelled with the kind used to look up its weight."""

import html
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

WORD, LINK_WORD = "#word", "#link-word"
# Pseudo-tags: a placeholder for removed boilerplate, and the start or end of a marked article.
FURNITURE, BOUNDARY = "#furniture", "#boundary"
# Token zones: inside the article identified by the markup, outside it, or on a page with no marked article.
INSIDE = "inside"
BESIDE = "beside"
UNMARKED = "unmarked"

# Elements that don't end a block of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font g i img input ins kbd label mark nobr "
    "option path picture q rp rt ruby s samp select small source span strike strong sub sup svg time tt u use var "
    "wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_SECTION_TAGS = frozenset("article aside footer form header main nav section".split())

# Boilerplate is identified by an element's tag name, its role, or a word in its class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header "
    "masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# Classes that describe a state or topic, such as "has-sidebar", rather than the element's purpose.
_STATE_CLASS = re.compile(r"(?<![^\s_-])(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
_MARKUP = re.compile(
    r"""(?P<text> (?: [^<]++ | <(?![a-z/!?]) )++ )
      | <!(?=--) .*? (?: --> | \Z)
      | <(?P<raw> script|style|title|textarea|noscript|iframe) (?=[\s/>]) .*? (?: </(?P=raw) (?=[\s/>]) [^>]* >? | \Z)
      | <(?P<slash> /?) (?P<name> [a-z][^\s/>]*) (?P<attributes> (?: [^>=]++ | =\s*"[^"]*" | =\s*'[^']*' | = )*+ ) >?
      | <[^>]* >?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Tag names and roles that identify the main content. Higher values are more specific.
_CONTENT_MARKERS = {"main": 1, "article": 2}


class Token(NamedTuple):
    """A tag, or a run of `size` words with its `text`. Tokens with the same `block` number form one paragraph."""

    zone: str
    kind: str
    size: int
    text: str
    block: int


@dataclass(slots=True)
class _Element:
    name: str
    attributes: str = ""
    parent: "_Element | None" = None
    # Index of the nearest block-level element in the stack of open elements.
    block_depth: int = 0
    in_link: bool = False
    n_words: int = 0
    has_headline: bool = False
    is_furniture: bool = False
    mark: int = 0


# A parse event: the start or end of an element, or a direct child text node with its word count.
_Event = tuple[_Element, str, int]
_START, _END = -1, -2


def tokenize_html(source: str, use_hints: bool = True) -> list[Token]:
    """Tokenize a page, skipping scripts, styles and comments. Runs in linear time, even on malformed HTML.

    With `use_hints`, elements marked up as boilerplate (menus, adverts, reader comments, etc.) are removed, and an
    `article` or `main` element defines the zones. Otherwise, the page is treated as if built from plain `div`s.
    """
    root, events = _parse(source)
    elements = (
        [element for element, _, size in events if size == _START] if use_hints else []
    )
    for element in elements:
        _apply_markup_hints(element, root.n_words)
    max_mark = max(
        (
            element.mark
            for element in elements
            if element.n_words and not element.is_furniture
        ),
        default=0,
    )

    tokens, block = [], 0
    for element, text, size in events:
        container = element if size >= 0 else element.parent
        if element.is_furniture and (
            container.is_furniture or size == _END or element.name in INLINE_TAGS
        ):
            continue
        if size >= 0:
            kind = LINK_WORD if element.in_link else WORD
        else:
            kind = "div" if element.name in _SECTION_TAGS else element.name
            kind = (
                FURNITURE
                if element.is_furniture
                else BOUNDARY if container.mark < max_mark == element.mark else kind
            )
            size, block = 1, block + (element.name not in INLINE_TAGS)
        zone = (
            UNMARKED
            if not max_mark
            else INSIDE if container.mark == max_mark else BESIDE
        )
        tokens.append(Token(zone, kind, size, text, block))
    return tokens


def extract_paragraphs(tokens: Sequence[Token]) -> dict[int, str]:
    """Return the text of each non-empty block, keyed by block number, with whitespace collapsed."""
    blocks = groupby(tokens, key=lambda token: token.block)
    texts = (
        (block, " ".join("".join(token.text for token in group).split()))
        for block, group in blocks
    )
    return {block: text for block, text in texts if text}


def _parse(source: str) -> tuple[_Element, list[_Event]]:
    """Parse a page into its root element and ordered events. Tolerates missing, unmatched or misplaced end tags."""
    stack = [_Element("")]
    depths = defaultdict(list)
    events = []

    def close_elements(depth: int) -> None:
        while len(stack) > depth:
            closed = stack.pop()
            depths[closed.name].pop()
            closed.parent.n_words += closed.n_words
            closed.parent.has_headline |= closed.has_headline or closed.name in (
                "h1",
                "main",
            )

    for text, _, slash, name, attributes in _MARKUP.findall(source):
        name, top = name.lower(), stack[-1]
        if text:
            text = _unescape_html(text)
            events.append((top, text, n_words := len(text.split())))
            top.n_words += n_words * (not top.in_link)
        elif slash:
            # Ignore end tags with no open element, and inline end tags that would close a block element.
            if depths[name] and (
                name not in INLINE_TAGS or depths[name][-1] > top.block_depth
            ):
                events.append((stack[depths[name][-1]], "", _END))
                close_elements(depths[name][-1])
        elif name:
            open_block = stack[top.block_depth].name
            if name not in INLINE_TAGS and (
                open_block == "p"
                or (open_block == name and name in _SIBLING_CLOSED_TAGS)
            ):
                close_elements(top.block_depth)
            parent = stack[-1]
            block_depth = parent.block_depth if name in INLINE_TAGS else len(stack)
            element = _Element(
                name, attributes, parent, block_depth, parent.in_link or name == "a"
            )
            events.append((element, " " if name == "br" else "", _START))
            if name not in _VOID_TAGS and not _SELF_CLOSING.search(attributes[-2:]):
                depths[name].append(len(stack))
                stack.append(element)
    close_elements(1)
    return stack[0], events


def _apply_markup_hints(element: _Element, n_page_words: int) -> None:
    """Set an element's boilerplate flag and content marker level. Its parent must be processed first."""
    name, parent = element.name, element.parent
    element.is_furniture, element.mark = parent.is_furniture, parent.mark
    if parent.is_furniture or name in ("html", "body"):
        return
    boilerplate_hints = {name} & _BOILERPLATE_TAGS
    mark = _CONTENT_MARKERS.get(name, 0)
    if element.attributes:
        attrs = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(element.attributes)
        }
        # Ignore heading ids: they are generated from the heading text and don't describe the element's purpose.
        names = " ".join(
            attrs.get(key, "")
            for key in ("class", "role", "id")[: 2 if name in HEADING_TAGS else 3]
        )
        if name != "main":
            boilerplate_hints |= {
                word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", names))
            } & _BOILERPLATE_WORDS
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        ):
            boilerplate_hints.add("hidden")
        mark = mark or _CONTENT_MARKERS.get(attrs.get("role"), 0)
    # Keep an article's header, since it contains the headline. An element with both the headline and most of the
    # page's words is a layout wrapper, even if it is named like boilerplate.
    is_wrapper = (
        element.has_headline
        and 2 * element.n_words > n_page_words
        and not boilerplate_hints & {"header", "hidden"}
    )
    element.is_furniture = (
        bool(boilerplate_hints - {"header"} if parent.mark else boilerplate_hints)
        and not is_wrapper
    )
    # A small article without a headline is a teaser for another page.
    is_teaser = not element.has_headline and 10 * element.n_words < n_page_words
    element.mark = max(parent.mark, 0 if is_teaser else mark)


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integer strings with thousands of digits. Truncate to eight, already beyond the Unicode range.
    return html.unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )
