"""Parse a web page into a list of elements and separate boilerplate from the main content."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter

PATH_SEPARATOR = ">"

# HTML tags, grouped by how they affect text extraction.
_IGNORED_TAGS = frozenset("html head body".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noframes".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LIST_TAGS = frozenset("div dl ol section table ul".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_PARAGRAPH_CLOSING_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figure footer "
    "form header hr li main menu nav ol p pre section table td th tr ul".split()
)
# Other open elements that a start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion disqus foot footer gdpr legal login masthead "
    "menu menubar modal nav navbar navigation newsletter notice notification overlay pager "
    "pagination paywall popular popup promo rail recommended related replies reply respond "
    "responses search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar trending widget".split()
)
# Keywords that also appear in compound names, such as "cookiebar" and "sitefooter".
_BOILERPLATE_PREFIXES = (
    "breadcrumb",
    "cookie",
    "footer",
    "newsletter",
    "related",
    "sidebar",
)
_BOILERPLATE_SUFFIXES = ("footer", "menu")
_ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())

_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes that describe a specific page or its state, rather than a position in the site template.
_MODIFIER_CLASS_RE = re.compile(r"(?:author|category|has|is|no|tag|with)[-_]")
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS_RE = re.compile(r"\d+")

_SCORE_PROPAGATION_FACTOR = 0.5
_ARTICLE_BONUS = 1.5
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.75


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the text nodes `start:end`. Its counts include its descendants."""

    tag: str
    step: str
    parent: Element | None
    start: int
    end: int = 0
    is_furniture: bool = False
    is_suspect: bool = False
    is_header: bool = False
    is_article: bool = False
    is_promising: bool = False
    in_link: bool = False
    holds_main: bool = False
    titles: int = 0
    paragraphs: int = 0
    prose: int = 0
    link_text: int = 0
    links: int = 0
    score: float = 0.0

    def lineage(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent

    @property
    def path(self) -> str:
        """The tag and class path from the body, with page-specific numbers normalized."""
        return PATH_SEPARATOR.join(
            reversed([element.step for element in self.lineage()])
        )


class Page:
    """A lenient, linear-time HTML parser that closes unclosed tags and ignores unmatched end tags."""

    def __init__(self, source: str):
        self._elements = [Element("body", "body", None, 0)]
        self._pieces: list[tuple[str, Element]] = []
        self._current = self._elements[0]
        self._open_tags = Counter()
        self._parse(source)
        self._add_up_sizes()
        self._mark_furniture()

    def best_containers(self, count: int) -> list[Element]:
        """Return the top non-overlapping containers, scored by text length discounted for depth."""
        for element in self._elements:
            element.score = 0.0
        for text, element in self._pieces:
            if not element.is_furniture:
                element.score += len(text.strip()) * (0.1 if element.in_link else 1)
        containers = [self._elements[0]]
        for element in reversed(self._elements[1:]):
            is_container = element.tag in _CONTAINER_TAGS or element.is_article
            is_container &= not element.is_furniture
            element.parent.score += element.score * (
                _SCORE_PROPAGATION_FACTOR if is_container else 1
            )
            if is_container:
                element.score *= _ARTICLE_BONUS ** (
                    element.is_promising + 2 * element.is_article
                )
                containers.append(element)
        selected = []
        for element in sorted(containers, key=lambda node: (-node.score, node.start)):
            if len(selected) == count or not element.score:
                break
            if all(
                element.end <= other.start or other.end <= element.start
                for other in selected
            ):
                content_root = next(
                    (node for node in element.lineage() if node.is_article), element
                )
                content_root.score = element.score
                selected.append(content_root)
        return selected

    def at_path(self, path: str) -> list[Element]:
        """Return the content elements matching `path`, plus any adjacent title and paragraphs."""
        segments = path.split(PATH_SEPARATOR)
        depths: dict[Element | None, int] = {None: 0}
        for element in self._elements:
            depth = depths.get(element.parent, len(segments))
            if depth < len(segments) and segments[depth] == element.step:
                depths[element] = depth + 1
        matches = [
            element for element, depth in depths.items() if depth == len(segments)
        ]
        matches = _drop_ambiguous_paths(
            [element for element in matches if not element.is_furniture]
        )
        if not matches or any(element.titles for element in matches):
            return matches
        return sorted(matches + self._loose_parts(matches[0]), key=attrgetter("start"))

    def text(self, containers: list[Element]) -> str:
        words = []
        for container in containers:
            text_nodes = self._pieces[container.start : container.end]
            words += "".join(
                text for text, parent in text_nodes if not parent.is_furniture
            ).split()
        return " ".join(words)

    def _loose_parts(self, body: Element) -> list[Element]:
        """Return the title preceding an article body.

        If the parent is marked as content, also return the sibling paragraphs after the title.
        """
        wrapper = body.parent
        if not wrapper:
            return []
        siblings = [
            node
            for node in self._elements[1:]
            if not node.is_furniture
            and (node.parent.parent if node.parent.is_header else node.parent)
            is wrapper
        ]
        title_tags = ("h1", "h2") if wrapper.is_promising else ("h1",)
        titles = [
            node
            for node in reversed(siblings)
            if node.tag in title_tags and node.end <= body.start
        ]
        if not titles or not wrapper.is_promising:
            return titles[:1]
        title = min(titles, key=attrgetter("tag"))
        return [
            title,
            *(node for node in siblings if node.tag == "p" and node.start >= title.end),
        ]

    def _parse(self, source: str) -> None:
        position = 0
        while markup := _MARKUP_RE.search(source, position):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if closing:
                self._close(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._open(tag, attributes)
            elif not attributes.endswith("/"):
                end_tag = re.compile(rf"(?i)</{tag}(?:>|[\s/][^>]*>?)").search(
                    source, position
                )
                position = end_tag.end() if end_tag else len(source)
        self._add_text(source[position:])
        for element in self._current.lineage():
            element.end = len(self._pieces)

    def _add_text(self, text: str) -> None:
        if text:
            self._pieces.append((_decode_character_references(text), self._current))

    def _open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            if tag in _PARAGRAPH_CLOSING_TAGS:
                self._close("p")
            for implied_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._current.tag == implied_tag:
                    self._close(implied_tag)
            self._pieces.append((" ", self._elements[0]))
        if (
            tag in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        element = Element(tag, tag, self._current, len(self._pieces))
        _classify_element(element, attributes)
        self._elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def _close(self, tag: str) -> None:
        open_count = self._open_tags.get(tag, 0)
        while open_count and self._open_tags[tag] == open_count:
            self._current.end = len(self._pieces)
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent
        if tag not in _INLINE_TAGS:
            self._pieces.append((" ", self._elements[0]))

    def _add_up_sizes(self) -> None:
        for text, element in self._pieces:
            if element.in_link:
                element.link_text += len(text.strip())
            elif element.tag not in _HEADING_TAGS:
                element.prose += len(text.strip())
        for element in reversed(self._elements[1:]):
            if not element.is_furniture:
                parent = element.parent
                parent.prose += element.prose
                parent.link_text += element.link_text
                parent.links += element.links
                parent.holds_main |= element.holds_main
                parent.titles += element.titles
                parent.paragraphs += element.paragraphs

    def _mark_furniture(self) -> None:
        """Flag boilerplate elements and their descendants, except headings in an article's header."""
        in_article, in_article_header = set(), set()
        for element in self._elements[1:]:
            parent = element.parent
            is_boilerplate = element.is_furniture or self._looks_like_furniture(element)
            if element.is_article or parent in in_article:
                in_article.add(element)
            in_main_content = parent.tag == "main" or (
                element.is_promising and parent.is_promising
            )
            belongs_to_article = (
                element in in_article or in_main_content
            ) and not parent.is_furniture
            is_article_header = element.is_header and belongs_to_article
            if is_article_header or (
                parent in in_article_header and not is_boilerplate
            ):
                in_article_header.add(element)
            is_headline = element in in_article_header and element.tag in _HEADING_TAGS
            element.is_furniture = (
                is_boilerplate or parent.is_furniture
            ) and not is_headline

    def _looks_like_furniture(self, element: Element) -> bool:
        """Return whether an element is likely boilerplate.

        An element containing the main section is exempt regardless of its name, as is a
        non-header element containing the title and most of the body text.
        """
        if element.holds_main:
            return False
        root = self._elements[0]
        contains_article = (
            0 < element.titles == root.titles and 2 * element.prose > root.prose
        )
        is_menu = (
            element.tag in _LIST_TAGS
            and element.links >= _MENU_LINKS
            and element.link_text
            > _MENU_LINK_SHARE * (element.link_text + element.prose)
        )
        return element.is_header or (
            (element.is_suspect or is_menu) and not contains_article
        )


def _drop_ambiguous_paths(matches: list[Element]) -> list[Element]:
    """Filter elements that share a path down to the likely article content.

    A path alone cannot distinguish an article from teasers, or one unnamed layout container from
    another.
    """
    if len(matches) < 2:
        return matches
    best = max(
        matches,
        key=lambda node: (bool(node.titles and node.paragraphs > 1), node.prose),
    )
    if best.is_article and best.titles:
        return [element for element in matches if element.titles]
    in_content = any(node.is_promising or node.is_article for node in best.lineage())
    return (
        [best]
        if best.step in ("div", "td") and best.paragraphs and not in_content
        else matches
    )


def _is_boilerplate_keyword(word: str) -> bool:
    is_compound = word.startswith(_BOILERPLATE_PREFIXES) or word.endswith(
        _BOILERPLATE_SUFFIXES
    )
    return is_compound or word in _BOILERPLATE_KEYWORDS


def _classify_element(element: Element, source: str) -> None:
    """Set an element's flags, initial counts and path segment from its tag and attributes."""
    tag = element.tag
    element.is_furniture = tag in _BOILERPLATE_TAGS
    element.is_suspect = tag == "form"
    element.is_header = tag == "header"
    element.is_article = tag == "article"
    element.is_promising = element.holds_main = tag == "main"
    element.titles = int(tag == "h1")
    element.paragraphs = int(tag == "p")
    element.links = int(tag == "a" and "href" in source.lower())
    element.in_link = bool(element.links) or element.parent.in_link
    if not source:
        return
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE_RE.findall(source)
    }
    element.is_furniture |= (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
    )
    element.is_article |= attributes.get("itemprop") == "articleBody"
    element.holds_main |= attributes.get("role") == "main"
    classes = [
        name
        for name in attributes.get("class", "").split()
        if not _MODIFIER_CLASS_RE.match(name)
    ]
    element_id = attributes.get("id", "")
    role = attributes.get("role", "")
    if not (classes or element_id or role):
        return
    words = {
        word.lower()
        for word in _NAME_TOKEN_RE.findall(" ".join([*classes, element_id, role]))
    }
    # A heading's id is usually a slug of its text, so it could match a keyword by accident.
    if classes or tag not in _HEADING_TAGS:
        element.is_suspect |= any(map(_is_boilerplate_keyword, words))
        element.is_header |= "header" in words
        element.is_promising |= not words.isdisjoint(_ARTICLE_KEYWORDS)
    class_selectors = sorted({_DIGITS_RE.sub("0", f".{name}") for name in classes})
    selector = "".join(class_selectors) or (
        element_id and _DIGITS_RE.sub("0", f"#{element_id}")
    )
    element.step = tag + selector.replace(PATH_SEPARATOR, "")


def _decode_character_references(text: str) -> str:
    """Unescape HTML character references, replacing oversized numeric ones first.

    Python rejects integer strings with thousands of digits, which are not valid code points anyway.
    """
    if "&" not in text:
        return text
    return html.unescape(re.sub(r"&#[0-9]{100,};?", "�", text))
