"""Parse an HTML page into containers with generalised DOM paths, content scores and text."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

ROOT_PATH = "body"

# HTML tags grouped by their role in text extraction.
_CONTAINERS = set("article body div form main section td".split())
_BLOCKS = _CONTAINERS | set(
    "address aside blockquote br caption center dd details dialog dl dt fieldset figcaption figure "
    "footer h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody "
    "tfoot th thead tr ul".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "aside audio button canvas datalist dialog footer iframe menu nav noscript object script "
    "select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that usually indicate an article, a header or other boilerplate.
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_HEADER_WORDS = {"banner", "header", "masthead", "topbar"}
_BOILERPLATE_WORDS = _HEADER_WORDS | set(
    "ad ads advert advertisement advertising adverts alert aside breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog discussion footer gdpr login "
    "menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "recommended related replies reply search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)

_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Long numbers ("post-1234") are page-specific, while short ones ("col-8") describe the layout.
_INSTANCE_PART = re.compile(r"(?<=[-_])[0-9]{3,}|[0-9]{5,}")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile(r"<[A-Za-z!/?]")
# Python rejects integers with thousands of digits. Eight digits are enough to keep a character
# reference out of the Unicode range.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")

_MAX_PATH_DEPTH = 64
_TITLE_BONUS = 3


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    depth: int = 0
    path: str = ""
    in_link: bool = False
    in_code: bool = False
    is_article: bool = False
    in_article: bool = False
    is_site_header: bool = False
    is_article_header: bool = False
    after_title: bool = False
    clutter: bool = False
    suspect: bool = False
    doubtful: bool = False

    # Aggregated over the element and its descendants, excluding boilerplate.
    chars: int = 0
    title_chars: int = 0
    link_chars: int = 0
    links: int = 0
    mains: int = 0
    headings: int = 0
    weight: float = 0.0
    holds_story: bool = False


class PageOutline(HTMLParser):
    """A lenient HTML parser that accepts any text, including missing or unmatched end tags."""

    def __init__(self, html: str) -> None:
        super().__init__()
        body = _Element("body", path=ROOT_PATH)
        self._elements = [body]
        self._open = [body]
        self._open_blocks = [body]
        self._open_tags = Counter()
        self._after_title = False
        # Text runs paired with their element. None marks a block boundary.
        self._runs: list[tuple[_Element, str] | None] = []
        self.feed(
            _LONG_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
        )
        # If the page is truncated inside a tag or comment, close() would emit that markup as text.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self.scores = self._score_containers()

    def best_path(self) -> str | None:
        """Return the highest-scoring container path, or None if the page has no text."""
        top_path = max(self.scores, key=self.scores.get)
        return top_path if self.scores[top_path] else None

    def text_at(self, path: str | None) -> str:
        """Return the text of the containers at ``path``, one line per block, without boilerplate.

        If any of them has a title, those without one are skipped as coincidental matches.
        """
        matching = [
            node for node in self._elements if node.path == path and not node.clutter
        ]
        outermost = [
            node for node in matching if not node.parent or node.parent.path != path
        ]
        selected = {
            node for node in outermost if 0 < node.title_chars < node.chars
        } or set(outermost)
        for element in self._elements:
            if element.parent in selected and not element.clutter:
                selected.add(element)
        blocks = [[]]
        for run in self._runs:
            if run is None:
                blocks.append([])
            elif run[0] in selected:
                blocks[-1].append(run[1])
        return "\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCKS:
            self._runs.append(None)
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag not in _VOID_TAGS:
            element = _create_child(
                self._open[-1], tag, {name: value or "" for name, value in attrs}
            )
            element.after_title = self._after_title
            self._after_title |= (
                tag == "h1" and element.in_article and not element.doubtful
            )
            self._elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in _BLOCKS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._runs.append(None)
        # Closing an inline element doesn't close the blocks that were opened inside it.
        closes_blocks = tag in _BLOCKS or tag in _NON_CONTENT_TAGS
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1].tag in _BLOCKS:
                if not closes_blocks:
                    return
                self._open_blocks.pop()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        self._runs.append((element, data))
        num_chars = len(data.strip())
        if element.in_link:
            element.link_chars += num_chars
        else:
            element.chars += num_chars
            element.weight += num_chars

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(start, report)

    def _score_containers(self) -> Counter[str]:
        """Score each container path by its amount of non-link text.

        Text has full weight in its own container, and the weight halves with each enclosing one.
        An article, or the smallest container with both a title and other text, is a *story*: all
        of its text has full weight and is multiplied by a bonus.
        """
        element_scores = {}
        for element in reversed(self._elements):
            is_container = element.tag in _CONTAINERS
            parent = element.parent
            if element.tag == "h1":
                element.title_chars = element.chars
            has_own_title = (
                not element.holds_story and 0 < element.title_chars < element.chars
            )
            is_story = parent and is_container and (has_own_title or element.is_article)
            if is_container:
                element_scores[element] = (
                    _TITLE_BONUS * element.chars if is_story else element.weight
                )
            element.clutter = parent and (element.clutter or _is_boilerplate(element))
            if parent and not element.clutter:
                parent.chars += element.chars
                parent.title_chars += element.title_chars
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.mains += element.mains
                parent.headings += element.headings
                parent.weight += element.weight / 2 if is_container else element.weight
                parent.holds_story |= bool(is_story or element.holds_story)

        path_scores = Counter()
        for element in self._elements:
            element.clutter = element.clutter or bool(
                element.parent and element.parent.clutter
            )
            if element in element_scores and not element.clutter:
                path_scores[element.path] += element_scores[element]
        return path_scores


def _create_child(parent: _Element, tag: str, attributes: dict[str, str]) -> _Element:
    is_link = tag == "a" and "href" in attributes
    # In syntax-highlighted code, a class such as "comment" is a token type, not boilerplate.
    in_code = parent.in_code and tag not in _BLOCKS
    words = set() if in_code else _name_words(tag, attributes)
    is_article = tag == "article" or not _ARTICLE_WORDS.isdisjoint(words)
    in_article = parent.in_article or is_article or tag == "main"
    is_header = tag == "header" or not _HEADER_WORDS.isdisjoint(words)
    is_hidden = "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )
    element = _Element(
        tag,
        parent,
        parent.depth,
        parent.path,
        in_link=parent.in_link or is_link,
        in_code=in_code or tag in ("code", "pre"),
        is_article=is_article,
        in_article=in_article,
        is_site_header=is_header and not in_article,
        is_article_header=is_header
        and parent.is_article
        and words & _BOILERPLATE_WORDS <= {"header"},
        clutter=tag in _NON_CONTENT_TAGS or is_hidden,
        suspect=tag == "form" or is_header or not _BOILERPLATE_WORDS.isdisjoint(words),
        links=int(is_link),
        mains=int(tag == "main"),
        headings=int(tag in _HEADINGS),
    )
    may_be_boilerplate = element.clutter or (
        element.suspect and not element.is_article_header
    )
    element.doubtful = parent.doubtful or may_be_boilerplate
    # Containers beyond the depth limit reuse their ancestor's path, which keeps paths short.
    if tag in _CONTAINERS and parent.depth < _MAX_PATH_DEPTH:
        label = (attributes.get("class") or attributes.get("id", "")).lower()
        classes = sorted(set(_INSTANCE_PART.sub("#", label).split()))
        element.depth, element.path = parent.depth + 1, ".".join(
            [f"{parent.path}/{tag}", *classes]
        )
    return element


def _name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Extract the words in an element's class, id and role that indicate its purpose.

    A heading's id is ignored because it only repeats the heading text.
    """
    attribute_names = ("class", "role") if tag in _HEADINGS else ("class", "id", "role")
    attribute_text = " ".join(
        attributes[name] for name in attribute_names if name in attributes
    )
    words = (
        _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", attribute_text))
        if attribute_text
        else ()
    )
    return {word.lower() for word in words}


def _is_boilerplate(element: _Element) -> bool:
    """Return whether an element is boilerplate, based on its name or link density.

    Elements that contain the title or ``main`` are exempt. In an article's own header, a heading of
    any level counts as the title. Elsewhere, headings after a confirmed article title don't count.
    """
    mostly_links = element.links >= 3 and element.link_chars > 4 * element.chars
    is_menu = mostly_links and element.tag in ("div", "ol", "section", "td", "ul")
    if element.is_article_header:
        contains_title = element.headings
    else:
        contains_title = element.title_chars and not (
            element.is_site_header or element.after_title
        )
    return (element.suspect or is_menu) and not (contains_title or element.mains)
