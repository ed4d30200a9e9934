"""Parse an HTML page into container elements, each with a DOM path and a main-content score."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from operator import attrgetter

# Tags grouped by role. Containers are block elements that may hold the whole article.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li menu nav ol p pre summary table tbody tfoot
    th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe menu nav noscript object script select style
    svg template textarea title video""".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class, id and role attributes that indicate article content or boilerplate.
_ARTICLE_KINDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _ARTICLE_KINDS | frozenset("body content main prose text".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer form gdpr header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)

# Ignore auto-generated names and state or topic names, which don't describe an element's role.
_IGNORED_NAME = re.compile(r"[0-9][a-zA-Z]|^(?:category|has|no|tag|with|without)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])[0-9]+|[0-9]{3,}")
_TAG_START = re.compile(r"<[a-zA-Z/!?]")
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Paths are truncated to this many innermost segments.
_MAX_PATH_DEPTH = 8

# The fraction of a container's score added to its parent, and the multiplier per article signal.
_NESTED_SHARE = 0.5
_ARTICLE_SCORE_BOOST = 1.5

# The minimum link count and link density for an element to be classified as a menu.
_MENU_MIN_LINKS = 3
_MENU_LINK_DENSITY = 0.7


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its span in the page's text nodes and aggregate content statistics."""

    tag: str
    parent: "Element | None"
    start: int
    end: int | None = None
    classes: str = ""
    words: frozenset[str] = frozenset()
    steps: tuple[str, ...] = ()
    block: "Element | None" = None
    in_link: bool = False
    article: "Element | None" = None
    dropped: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    title_chars: int = 0
    titles_itself: bool = False
    holds_main: bool = False
    score: float = 0

    @property
    def path(self) -> str:
        """The DOM path of tags and classes, outermost first, without positions or serial numbers."""
        return ">".join(self.steps)

    def merit(self) -> float:
        """Return the content score, boosted once for each article signal."""
        signals = (
            self.title_chars > 0,
            self.tag == "article",
            bool(self.words & _ARTICLE_WORDS),
        )
        return self.score * _ARTICLE_SCORE_BOOST ** sum(signals)


class Outline(HTMLParser):
    """A parsed HTML page. Accepts any string; unclosed elements are closed with their parent."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self._strings: list[tuple[str, Element]] = []
        self._open = Element("body", None, 0, steps=("page",))
        self._open.block = self._open
        self._elements = [self._open]
        self._open_tags: Counter[str] = Counter()
        self.feed(_sanitize_html(html))
        self.close()
        self._weigh()
        self.containers = [
            e for e in self._elements if e.tag in _CONTAINER_TAGS and not e.dropped
        ]

    def best(self) -> Element | None:
        """Return the most likely article container, if any, based on this page alone."""
        best = max(self.containers, key=Element.merit)
        if not best.score:
            return None
        if best.article:
            return best.article
        ancestor = best
        article_chars = sum(part.chars for part in self._with_sequels(best))
        while (
            ancestor.parent
            and ancestor.parent.chars - ancestor.parent.title_chars <= article_chars
        ):
            ancestor = ancestor.parent
            if (
                ancestor.tag in _CONTAINER_TAGS
                and ancestor.title_chars
                and not best.title_chars
            ):
                return ancestor
        return best

    def paths(self) -> list[str]:
        """Return the distinct container paths in sorted order."""
        return sorted({element.path for element in self.containers})

    def text_at(self, path: str) -> str | None:
        """Return the text of the best container at ``path`` and its matching siblings, or None."""
        matches = [element for element in self.containers if element.path == path]
        return (
            self._text(self._with_sequels(max(matches, key=Element.merit)))
            if matches
            else None
        )

    def is_titled_text(self, path: str) -> bool:
        """Return whether a container at ``path`` has both an h1 heading and other text."""
        return any(
            0 < e.title_chars < e.chars and e.path == path for e in self.containers
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self._open.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._open.block.tag)
        if tag in _BLOCK_TAGS or tag == "br":
            self._strings.append((" ", self._open))
        if tag in _VOID_TAGS or tag in ("html", "head"):
            return
        parent = self._open
        element = Element(tag, parent, len(self._strings), steps=parent.steps)
        if attrs:
            _read_attributes(element, dict(attrs))
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = element if tag == "article" else parent.article
        element.in_link = parent.in_link or element.links > 0
        if tag in _CONTAINER_TAGS and tag != "body":
            class_names = sorted(
                set(_SERIAL_NUMBER.sub("#", element.classes.lower()).split())
            )
            element.steps = (
                *parent.steps[1 - _MAX_PATH_DEPTH :],
                ".".join([tag, *class_names]),
            )
        self._open = element
        self._open_tags[tag] += 1
        self._elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag] and tag != "body":
            self._close(tag)
        if tag in _BLOCK_TAGS or tag == "br":
            self._strings.append((" ", self._open))

    def handle_data(self, data: str) -> None:
        self._strings.append((data, self._open))
        self._open.chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the standard library rejects unknown section types."""
        return self.parse_bogus_comment(i, report)

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` and its descendants. An inline tag never closes a block."""
        while tag in _BLOCK_TAGS or self._open.tag not in _BLOCK_TAGS:
            closed, self._open = self._open, self._open.parent
            closed.end = len(self._strings)
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    def _weigh(self) -> None:
        """Aggregate content statistics and scores bottom-up, dropping boilerplate."""
        page_chars = sum(
            e.chars for e in self._elements if e.tag not in _NON_CONTENT_TAGS
        )
        for element in self._elements:
            element.link_chars = element.chars * element.in_link
            element.score = element.chars - element.link_chars
        for element in reversed(self._elements[1:]):
            if element.tag == "h1":
                element.title_chars = element.chars
                element.parent.titles_itself = element.parent.tag != "body"
            element.holds_main |= element.tag == "main"
            element.dropped |= _is_boilerplate(element, page_chars)
            if not element.dropped:
                parent = element.parent
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.title_chars += element.title_chars
                parent.holds_main |= element.holds_main
                parent.score += element.score * (
                    _NESTED_SHARE if element.tag in _CONTAINER_TAGS else 1
                )
        for element in self._elements[1:]:
            element.dropped |= element.parent.dropped

    def _with_sequels(self, container: Element) -> list[Element]:
        """Return a container and its matching siblings, since an article may span several.

        Siblings match on tag, classes and keywords. Those without a class may be unrelated layout
        columns, so they are included only if they are sections or their parent has an article
        keyword or a direct h1 child.
        """
        parent = container.parent or container
        parent_is_article = parent.words & _ARTICLE_KINDS or parent.titles_itself
        if container.tag == "article" or not (
            container.classes or container.tag == "section" or parent_is_article
        ):
            return [container]
        get_signature = attrgetter("parent", "tag", "classes", "words")
        return [
            element
            for element in self.containers
            if get_signature(element) == get_signature(container)
        ]

    def _text(self, containers: Sequence[Element]) -> str:
        parts = (
            "".join(
                text
                for text, owner in self._strings[container.start : container.end]
                if not owner.dropped
            )
            for container in containers
        )
        return " ".join(" ".join(parts).split())


def _sanitize_html(html: str) -> str:
    """Strip an unterminated final tag, as browsers do, and truncate long numeric character references.

    The standard library parser takes quadratic time on the former and raises on the latter.
    """
    if unterminated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: unterminated_tag.start()]
    return _LONG_NUMERIC_CHARREF.sub(r"&#\1", html)


def _read_attributes(element: Element, attributes: dict[str, str | None]) -> None:
    element.classes = attributes.get("class") or ""
    names = (
        f"{element.classes} {attributes.get('id') or ''} {attributes.get('role') or ''}"
    )
    semantic_names = " ".join(
        name for name in names.split() if not _IGNORED_NAME.search(name)
    )
    element.words = frozenset(
        word.lower() for word in _NAME_WORD.findall(semantic_names)
    )
    element.links = int(element.tag == "a" and "href" in attributes)
    style = attributes.get("style") or ""
    element.dropped = "hidden" in attributes or bool(_INVISIBLE_STYLE.search(style))


def _is_boilerplate(element: Element, page_chars: int) -> bool:
    """Return whether an element is a menu, ad, form or similar that doesn't wrap the article."""
    if element.tag in _NON_CONTENT_TAGS:
        return True
    has_article_title = element.title_chars and (
        element.article or element.words & _ARTICLE_KINDS
    )
    if element.tag == "body" or element.holds_main or has_article_title:
        return False
    if element.tag in _BOILERPLATE_WORDS or element.words & _BOILERPLATE_WORDS:
        body_chars = element.chars - element.link_chars - element.title_chars
        return (
            element.tag == "header"
            or not element.title_chars
            or 2 * body_chars < page_chars
        )
    # A div with a class and only link text is a teaser or an ad, regardless of the class name.
    is_link_only_div = (
        element.tag == "div" and element.classes and element.link_chars == element.chars
    )
    return (
        element.tag in ("div", "ol", "section", "td", "ul")
        and element.links >= (1 if is_link_only_div else _MENU_MIN_LINKS)
        and element.link_chars >= _MENU_LINK_DENSITY * element.chars
        and not element.title_chars
    )
