"""Main text extraction from web pages by scoring each page's DOM tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors
with decreasing weight. A container's score is discounted by its link density. The highest-scoring
container is kept, along with any siblings that also look like content. Boilerplate marked up as
menus, adverts, comments and the like is excluded first.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from callsieve.llm.columns import sanitize_text
from callsieve.llm.tasks import map_slices

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr main menu "
    "nav ol section table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg template "
    "textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice outbrain pager pagination popup promo recommended related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split()
)
# Words after these qualifiers are ignored: they say what an element has or is about (e.g. has-sidebar), not what it is.
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python refuses to parse integers with thousands of digits. Eight digits already exceed any valid code point.
_OVERLONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# Fraction of the best container's score that a sibling needs in order to be kept.
_SIBLING_SCORE_RATIO = 0.2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars`` (in code points).

    The text has one line per block of the article, in page order, with character references decoded
    and whitespace collapsed. It is empty if the HTML is null, empty or entirely boilerplate.
    Malformed markup and pages of any length or depth are accepted, and score ties go to the first
    container. Null ids and duplicate rows are passed through, other columns are ignored, and nothing is shuffled.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": list(map(main_text, batch["text"].to_pylist())),
        }

    sanitized = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html").alias("text"),
    )
    extracted = map_slices(
        sanitized, extract_batch, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    classes: str = ""
    hidden: bool = False
    furniture: bool = False
    block: "_Element | None" = None
    article: "_Element | None" = None
    holds: set = field(default_factory=set)
    lines: int = 0
    chars: int = 0
    link_chars: int = 0
    # Total and link character counts, excluding nested link lists.
    prose_chars: int = 0
    prose_link_chars: int = 0
    points: float = 0.0
    kept: bool = False

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def is_link_list(self) -> bool:
        return (
            self.tag in _CONTAINER_TAGS
            and self.tag != "article"
            and self.prose_link_chars > 0.6 * self.prose_chars
        )

    @property
    def is_paragraph(self) -> bool:
        """Whether this is a paragraph tag or a single-line div or blockquote. Many pages use a div per paragraph."""
        return self.tag in _PARAGRAPH_TAGS or (
            self.tag in ("div", "blockquote") and self.lines == 1
        )

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density)


class _PageParser(HTMLParser):
    """Parses a page into elements (parents first) and blocks, each a list of (text, element, in_link) fragments."""

    def __init__(self, html: str):
        super().__init__()
        root = _Element("body", None)
        root.block = root
        self.elements, self.blocks = [root], [[]]
        self._open = [root]
        self._open_tags = Counter()
        self._after_break = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            while self._open[-1].block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._open[-1].block.tag)
        if tag == "a" and self._open_tags["a"]:
            self._close("a")
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        self.blocks[-1].append((data, self._open[-1], self._open_tags["a"] > 0))
        self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        element = _Element(
            tag, parent, attributes.get("class", ""), tag in _NON_CONTENT_TAGS
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = element if tag == "article" else parent.article
        keywords = {tag}
        if attributes:
            attribute_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            for name in attribute_text.split():
                words = map(str.lower, _NAME_WORD_PATTERN.findall(name))
                keywords.update(takewhile(lambda word: word not in _QUALIFIERS, words))
            element.hidden |= (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            element.hidden |= bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            )
        # A header inside an article contains its title. Any other header is site boilerplate.
        is_site_header = "header" in keywords and not element.article
        element.furniture = (
            tag == "form"
            or is_site_header
            or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while True:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
            if closed_tag == tag:
                return

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])


def main_text(html: str) -> str:
    """Return the main text of a single page, with one line per block."""
    page = _PageParser(
        _OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff"))
    )
    _hide_boilerplate(page.elements)
    lines = [line for fragments in page.blocks if (line := _measure_block(fragments))]
    for element in reversed(page.elements[1:]):
        _add_stats_to_parent(element)
    for text, block_element in lines:
        _propagate_paragraph_score(text, block_element)
    # Boost <article> content so that it is selected unless another element scores much higher.
    best = max(
        page.elements,
        key=lambda node: (
            3 * node.score + 5 if node.article and node.score else node.score
        ),
    )
    if not best.score:
        return ""
    _select_main_content(best, page.elements)
    return "\n".join(text for text, block_element in lines if block_element.kept)


def _hide_boilerplate(elements: list[_Element]) -> None:
    """Hide boilerplate elements and their descendants. Wrappers of the main content are exempt, regardless of name."""
    for element in reversed(elements[1:]):
        if element.tag in ("main", "article", "h1", "p"):
            element.holds.add(element.tag)
        element.parent.holds |= element.holds
    for element in elements[1:]:
        has_titled_content = element.holds >= (
            {"h1", "p"} if element.tag == "form" else {"h1", "article"}
        )
        element.hidden |= element.parent.hidden or (
            element.furniture and not has_titled_content and "main" not in element.holds
        )


def _measure_block(
    fragments: list[tuple[str, _Element, bool]],
) -> tuple[str, _Element] | None:
    """Return a block's visible text and enclosing element, and update that element's line and character counts."""
    visible = [fragment for fragment in fragments if not fragment[1].hidden]
    text = " ".join("".join(data for data, _, _ in visible).split())
    if not text:
        return None
    block_element = visible[0][1].block
    link_chars = len(
        " ".join("".join(data for data, _, in_link in visible if in_link).split())
    )
    block_element.lines += 1
    block_element.chars = block_element.prose_chars = block_element.chars + len(text)
    block_element.link_chars = block_element.prose_link_chars = (
        block_element.link_chars + link_chars
    )
    return text, block_element


def _add_stats_to_parent(element: _Element) -> None:
    parent = element.parent
    parent.lines += element.lines
    parent.chars += element.chars
    parent.link_chars += element.link_chars
    if not element.is_link_list:
        parent.prose_chars += element.prose_chars
        parent.prose_link_chars += element.prose_link_chars


def _propagate_paragraph_score(text: str, block_element: _Element) -> None:
    """Score a paragraph and propagate the weighted score to its ancestors.

    It gets one point for reaching 25 characters, one per comma, and up to three more for length.
    """
    points = (
        min(len(text) / 25, 1)
        + sum(map(text.count, ",，、،"))
        + min(len(text) / 100, 3)
    )
    container = (
        block_element.parent.block if block_element.is_paragraph else block_element
    )
    for weight in _ANCESTOR_WEIGHTS:
        container.points += weight * points
        if not container.parent or container.is_link_list:
            break
        container = container.parent.block


def _select_main_content(best: _Element, elements: list[_Element]) -> None:
    """Keep the article enclosing ``best``, or else ``best`` and its content siblings. Nested link lists are excluded."""
    content_root = best.article or best
    while content_root.parent and content_root.parent.chars == content_root.chars:
        content_root = content_root.parent
    for element in elements:
        if element is content_root or element is best:
            element.kept = True
        elif element.parent is content_root.parent:
            element.kept = (
                not best.article
                and element.link_density < 0.25
                and _is_content_sibling(element, content_root, best.score)
            )
        elif element.parent:
            element.kept = element.parent.kept and not element.is_link_list


def _is_content_sibling(
    sibling: _Element, content_root: _Element, best_score: float
) -> bool:
    same_tag_and_classes = bool(content_root.classes) and (
        sibling.tag,
        sibling.classes,
    ) == (content_root.tag, content_root.classes)
    return (
        same_tag_and_classes
        or sibling.tag in _PARAGRAPH_TAGS
        or sibling.score >= max(_SIBLING_SCORE_RATIO * best_score, 5)
    )
