"""Parse a web page into lines of text and flag the boilerplate around its article."""

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

MAX_LINK_DENSITY = 0.7
MIN_ARTICLE_CHARS = 120

# HTML tags grouped by role.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "button canvas iframe noscript script select style svg template textarea title".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set("blockquote caption dd dt figcaption li p pre".split())
BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
GROUP_TAGS = set("dl ol table tbody tfoot thead tr ul".split())
SECTION_TAGS = set(
    "address article body center details div fieldset figure form main section".split()
)
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | GROUP_TAGS
    | SECTION_TAGS
    | {"hr", "html", "summary", "td", "th"}
)
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Modifier classes such as "has-comments" or "tag-social" do not identify an element's role.
DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with|without)[-_]|comments[-_](?:open|closed))\S*"
)
ARTICLE_NAMES = set("article entry post story".split())
# Boilerplate hints that also appear on elements wrapping the whole page.
WRAPPER_HINTS = {"form", "sidebar"}
# Comment section headings in English, German, French and Spanish.
COMMENTS_HEADING = re.compile(
    r"(?i)(?:(?:\d+ |reader |user )?(?:comments|kommentare|commentaires|comentarios)"
    r"|\d+ (?:comment|responses?|reply|replies)|leave a (?:comment|reply))[\s\d():]*"
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element spanning lines `start` to `end` (exclusive).

    `path` hashes the tags and classes from the root to this element. `n_prose` counts its
    characters, excluding headings, links and nested boilerplate. `signs` holds its boilerplate
    hints, `furniture` flags it as boilerplate, and `unseen` means its text is skipped.
    """

    tag: str
    parent: "Element | None" = None
    block: "Element | None" = None
    article: "Element | None" = None
    path: int = 0
    start: int = 0
    end: int = 0
    n_prose: int = 0
    signs: Set[str] = frozenset()
    has_class: bool = False
    unseen: bool = False
    furniture: bool = False
    holds_title: bool = False


@dataclass
class Line:
    """The text of one block, with counts of linked characters, links and tags since the last line."""

    text: str
    n_linked: int
    n_links: int
    n_tags: int
    block: Element

    def ratio(self) -> float:
        """Return the text-to-tag ratio, treating link text and boilerplate as markup."""
        return (
            max(1, len(self.text) - self.n_linked)
            / max(1, self.n_tags)
            * self.is_content()
        )

    def is_content(self) -> bool:
        """Return whether the line is neither boilerplate nor a menu.

        High link density indicates a menu, except for a single link in a heading or paragraph.
        """
        is_link_dense = self.n_linked > MAX_LINK_DENSITY * len(self.text)
        is_menu = is_link_dense and (
            self.n_links > 1 or self.block.tag not in HEADING_TAGS | {"p"}
        )
        return not (self.block.furniture or is_menu)

    def is_heading(self) -> bool:
        return self.block.tag in HEADING_TAGS

    def container(self) -> Element:
        """Return the nearest multi-line container, such as the parent of a paragraph."""
        element = self.block
        while element.parent and (
            element.tag in PROSE_TAGS | GROUP_TAGS or element.end - element.start < 2
        ):
            element = element.parent.block
        return element


class _PageParser(HTMLParser):
    """Convert parser events into lines, recording the enclosing block of each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("html")
        root.block = root
        self._elements = [root]
        self._open = [root]
        self._n_open = Counter()
        self._lines: list[Line] = []
        self._pieces: list[str] = []
        self._n_linked = self._n_links = self._n_tags = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_line()
        while tag in BLOCK_TAGS and (open_tag := self._open[-1].block.tag) in {
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        }:
            self._close(open_tag)
        self._n_tags += 1
        self._n_links += tag == "a"
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            self._start(tag, dict(attrs))

    def handle_endtag(self, tag):
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data):
        if self._open[-1].unseen:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._after_break = False
            self._n_linked += len(" ".join(data.split())) if self._n_open["a"] else 0

    def parse_marked_section(self, i, report=True):
        """Parse `<![...>` as a comment, as browsers do. The base class raises on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> tuple[list[Line], list[Element]]:
        """Close any open elements and return the parsed lines and elements."""
        self.close()
        self._end_line()
        for element in self._open:
            element.end = len(self._lines)
        return self._lines, self._elements

    def _start(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        path_hash = hash((parent.path, tag, attributes.get("class")))
        element = Element(tag, parent, path=path_hash, start=len(self._lines))
        element.has_class = bool(attributes.get("class"))
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.article = element if tag == "article" else parent.article
        element.signs = self._furniture_signs(tag, attributes)
        element.unseen = (
            parent.unseen
            or tag in IGNORED_TAGS
            or "hidden" in attributes
            or bool(HIDDEN_STYLE.search(attributes.get("style") or ""))
            or (bool(element.signs) and tag not in BLOCK_TAGS)
        )
        ancestor = element if tag in ("h1", "main") else None
        while ancestor and not ancestor.holds_title:
            ancestor.holds_title, ancestor = True, ancestor.parent
        self._elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1

    def _furniture_signs(self, tag: str, attributes: dict[str, str | None]) -> set[str]:
        # Classes and ids on headings and syntax-highlighted code are unrelated to page layout.
        if (
            tag in ("html", "body", "main")
            or tag in HEADING_TAGS
            or self._n_open["pre"]
        ):
            return set()
        names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        words = set(map(str.lower, NAME_WORD.findall(DESCRIPTIVE_CLASS.sub("", names))))
        hints = words & BOILERPLATE_NAMES
        if tag in BOILERPLATE_TAGS or tag == "form":
            hints.add(tag)
        # Keep a header inside an article, since it contains the title.
        in_article = (
            self._n_open["article"] or self._n_open["main"] or words & ARTICLE_NAMES
        )
        return hints - {"header"} if in_article else hints

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed descendants."""
        while True:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            element.end = len(self._lines)
            self._n_open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            counts = self._n_linked, self._n_links, self._n_tags
            self._lines.append(Line(text, *counts, self._open[-1].block))
            self._n_tags = 0
        self._pieces, self._n_linked, self._n_links = [], 0, 0


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Return the page's lines and elements in document order, with boilerplate flagged."""
    parser = _PageParser()
    parser.feed(html)
    lines, elements = parser.finish()
    _mark_boilerplate_by_hints(lines, elements)
    _mark_comments(lines, elements)
    for element in elements[1:]:
        element.furniture = element.furniture or element.parent.furniture
    return lines, elements


def _mark_boilerplate_by_hints(lines: list[Line], elements: list[Element]) -> None:
    """Flag elements that have boilerplate hints, unless they wrap the article.

    A wrapper contains most of the prose left after removing other boilerplate. It must also contain
    the title, or be a form or sidebar layout that has a heading and spans nearly the whole page.
    """
    for line in lines:
        line.block.n_prose += (
            0 if line.is_heading() else max(0, len(line.text) - line.n_linked)
        )
    cumulative_headings = list(
        accumulate((line.is_heading() for line in lines), initial=0)
    )
    for element in reversed(elements[1:]):
        if element.signs:
            spans_page = (
                element.signs <= WRAPPER_HINTS
                and 4 * (element.end - element.start) >= 3 * len(lines)
                and cumulative_headings[element.end]
                > cumulative_headings[element.start]
                and element.n_prose >= MIN_ARTICLE_CHARS
            )
            element.furniture = element.tag in BOILERPLATE_TAGS or not (
                element.holds_title or spans_page
            )
        if not element.furniture:
            element.parent.n_prose += element.n_prose
    for element in elements:
        if element.signs and 2 * element.n_prose <= elements[0].n_prose:
            element.furniture = True


def _mark_comments(lines: list[Line], elements: list[Element]) -> None:
    """Flag reader comments that lack a class hint, using their heading or `<article>` nesting."""
    comment_mask = []
    heading_tag = None
    section_end = 0
    for index, line in enumerate(lines):
        if index >= section_end or (
            heading_tag and line.is_heading() and line.block.tag <= heading_tag
        ):
            heading_tag = None
        if not heading_tag and line.is_heading() and not line.block.holds_title:
            if COMMENTS_HEADING.fullmatch(line.text):
                heading_tag = line.block.tag
                section_end = line.container().end
        comment_mask.append(heading_tag is not None)

    prefix_sums = list(accumulate(comment_mask, initial=0))
    nested_articles = [
        e
        for e in elements
        if e.tag == "article" and e.parent.article and not e.furniture
    ]
    nested_prose_chars = Counter()
    for element in nested_articles:
        nested_prose_chars[element.parent.article] += element.n_prose
    for element in nested_articles:
        parent_article = element.parent.article
        has_own_text = (
            parent_article.n_prose - nested_prose_chars[parent_article]
            >= MIN_ARTICLE_CHARS
        )
        element.furniture = has_own_text and not element.holds_title
    for element in elements[1:]:
        if (
            prefix_sums[element.end] - prefix_sums[element.start]
            == element.end - element.start
            > 0
        ):
            element.furniture = True
