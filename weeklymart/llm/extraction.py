"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and its points propagate to its ancestors with decaying weight.
An element's final score is its points discounted by its link density. The top-scoring element is kept, along with the
siblings that continue its content. Pages are processed independently, in a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.llm import markup
from weeklymart.llm.tasks import prepare_for_udf, map_texts

# Fraction of a paragraph's points propagated to its parent, its grandparent and so on.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Bonus for elements marked as content by tag or by name.
CONTENT_MARKUP_BONUS = 25
# Minimum fractions of the best element's points for keeping a sibling, and for a competing candidate to promote their
# common ancestor to best.
SIBLING_SHARE, RIVAL_SHARE = 0.2, 0.75
MAX_LINK_DENSITY = 0.5
SHORT_BLOCK_CHARS = 25
# An element is a feed (e.g. comments or teasers) if this fraction of its text is in entries that start with a byline.
FEED_SHARE = 0.8
# These character references exceed any valid code point, and Python rejects very long integer strings.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
_SCORE_KEY = attrgetter("score")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from `html`, returning `page_id`, `url`, `text` and `n_chars` for each row of `pages`.

    The text consists of the article's blocks in document order, joined by newlines, with character references decoded
    and whitespace collapsed. It is empty if the page is null, empty or only boilerplate such as menus and notices.
    There is no limit on page length or nesting depth, and malformed markup is repaired. Score ties go to the first
    element. Null IDs and URLs pass through, duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    pages = prepare_for_udf(pages.select("page_id", "url", "html"), "page_id")
    text = map_texts(
        "html", lambda batch: [extract_page_text(html) for html in batch], pa.string()
    )
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


class _Element:
    """A DOM element with statistics for the readable text in its subtree."""

    chars = link_chars = article_chars = blocks = first_block = entries = (
        entry_chars
    ) = 0
    points = 0.0
    holds_title = holds_main = links_away = is_feed = dropped = False

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: _Element | None
    ) -> None:
        self.tag, self.parent = tag, parent
        self.kind = (tag, attributes.get("class"))
        self.role = markup.classify_element(tag, attributes)
        self.in_link = (tag == "a" and "href" in attributes) or bool(
            parent and parent.in_link
        )
        self.in_content = self.role in markup.CONTENT_ROLES or bool(
            parent and parent.in_content
        )
        self.unread = self.role == markup.FURNITURE or bool(parent and parent.unread)
        # The nearest block-level element (possibly this one), to which this element's text is attributed.
        self.block = (
            self if parent is None or tag in markup.BLOCK_TAGS else parent.block
        )
        self.block.links_away |= tag == "a" and not (
            attributes.get("href") or "#"
        ).startswith("#")

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def is_titled_article(self) -> bool:
        return self.role == markup.ARTICLE and self.holds_title

    @property
    def score(self) -> float:
        return (
            self.points + CONTENT_MARKUP_BONUS * (self.role in markup.CONTENT_ROLES)
        ) * (1 - self.link_density)


class _Page(HTMLParser):
    """A parsed page, with `elements` in pre-order and `blocks` as (text, owner element, link character count)."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [_Element("body", {}, None)]
        self.blocks: list[tuple[str, _Element, int]] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0
        self.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in markup.BLOCK_TAGS or tag in markup.BREAK_TAGS:
            self._end_block()
        if tag in markup.NO_CONTENT_TAGS:
            return
        while tag in markup.IMPLICITLY_CLOSED_BY.get(self._open[-1].block.tag, ()):
            self.handle_endtag(self._open[-1].block.tag)
        self._open.append(_Element(tag, dict(attributes), self._open[-1]))
        self._open_tags[tag] += 1
        self.elements.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            if self._open[-1].tag in markup.BLOCK_TAGS:
                if tag in markup.FORMATTING_TAGS:
                    return
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].in_link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def _end_block(self) -> None:
        if self._open[-1].unread:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                (text, self._open[-1].block, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def extract_page_text(html: bytes) -> str:
    """Extract the main text from a single UTF-8 encoded page."""
    page = _Page(html.decode(errors="replace"))
    _aggregate_text_counts(page)
    _drop_boilerplate(page)
    _aggregate_text_counts(page)
    _drop_feeds(page)
    _propagate_scores(page)
    candidates = [
        element for element in page.elements if element.points and element.score
    ]
    if not candidates:
        return ""
    best = _find_best_container(candidates)
    selected = _with_siblings(best, page.elements)
    for element in page.elements:
        if element.parent in selected and (
            element.holds_title or not _is_link_list_or_replies(element, best)
        ):
            selected.add(element)
    return "\n".join(text for text, owner, _ in page.blocks if owner in selected)


def _aggregate_text_counts(page: _Page) -> None:
    for element in page.elements:
        element.chars = element.link_chars = element.article_chars = element.blocks = 0
        element.first_block = len(page.blocks)
    for index, (text, owner, link_chars) in enumerate(page.blocks):
        owner.first_block = min(owner.first_block, index)
        owner.chars += len(text)
        owner.link_chars += link_chars
        owner.blocks += 1
    for element in page.elements[:0:-1]:
        parent = element.parent
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.article_chars += (
            element.chars if element.role == markup.ARTICLE else element.article_chars
        )
        parent.blocks += element.blocks
        parent.first_block = min(parent.first_block, element.first_block)
        parent.holds_title |= element.holds_title or element.tag == "h1"
        parent.holds_main |= (
            element.holds_main
            or element.role == markup.MAIN
            or element.is_titled_article
        )


def _drop_boilerplate(page: _Page) -> None:
    """Drop text blocks in boilerplate elements, preserving article wrappers and the article's own title."""
    _mark_boilerplate(page)
    if wrappers := _find_misclassified_wrappers(page):
        _mark_boilerplate(page, wrappers)
    header_elements = set()
    for element in page.elements[1:]:
        is_article_header = (
            element.role == markup.HEADER
            and element.in_content
            and not element.parent.dropped
        )
        if (is_article_header and element.dropped) or (
            element.parent in header_elements and element.role != markup.SUSPECT
        ):
            header_elements.add(element)
    page.blocks = [
        (text, owner, link_chars)
        for text, owner, link_chars in page.blocks
        if not owner.dropped
        or (owner in header_elements and owner.tag in markup.HEADING_TAGS)
    ]


def _mark_boilerplate(page: _Page, exempt: Collection[_Element] = ()) -> None:
    for element in page.elements[1:]:
        should_drop = element not in exempt and _is_boilerplate(
            element, page.elements[0].chars
        )
        element.dropped = element.parent.dropped or should_drop


def _find_misclassified_wrappers(page: _Page) -> set[_Element]:
    """Find the article wrappers to restore when boilerplate removal leaves no article content.

    These are the elements enclosing a section that starts with a heading and contains most of the page's prose.
    """
    remaining_chars = sum(
        len(text) - link_chars
        for text, owner, link_chars in page.blocks
        if not owner.dropped
    )
    content_elements = (
        element
        for element in page.elements
        if element.in_content or element.tag == "h1"
    )
    if remaining_chars > 4 * SHORT_BLOCK_CHARS or not all(
        element.dropped for element in content_elements
    ):
        return set()
    char_threshold = max(page.elements[0].chars / 2, 10 * SHORT_BLOCK_CHARS)
    wrappers = set()
    for element in page.elements[:0:-1]:
        if element.chars - element.link_chars > char_threshold:
            text, owner, _ = page.blocks[element.first_block]
            if wrappers or (
                owner.tag == "h2" and not markup.FEED_HEADING.fullmatch(text)
            ):
                wrappers.add(element)
    return wrappers


def _is_boilerplate(element: _Element, page_chars: int) -> bool:
    if element.holds_main or element.role not in (markup.HEADER, markup.SUSPECT):
        return False
    wraps_page = (
        element.tag == "form" and element.chars == page_chars > 10 * SHORT_BLOCK_CHARS
    )
    wraps_article = element.holds_title and element.chars > page_chars / 2
    return element.role == markup.HEADER or not (wraps_page or wraps_article)


def _drop_feeds(page: _Page) -> None:
    """Drop comment and teaser feeds not identified by name, if they have a feed heading or follow the article."""
    for element in page.elements[:0:-1]:
        element.is_feed = (
            element.entries > 1 and element.entry_chars >= FEED_SHARE * element.chars
        )
        if element.is_feed or _starts_with_byline(element, page):
            element.parent.entries += element.entries if element.is_feed else 1
            element.parent.entry_chars += element.chars
    if not any(element.is_feed for element in page.elements):
        return

    titled = (
        element
        for element in page.elements
        if element.holds_title and element.blocks > 1
    )
    articles = (
        element
        for element in titled
        if element.chars - element.link_chars > 4 * SHORT_BLOCK_CHARS
    )
    article = min(articles, key=attrgetter("chars"), default=page.elements[0])
    for element in page.elements[1:]:
        element.dropped = element.parent.dropped
        if element.is_feed and not element.holds_title:
            follows_article = (
                element.first_block >= article.first_block + article.blocks
                and element.role is None
            )
            element.dropped |= follows_article or bool(
                markup.FEED_HEADING.fullmatch(page.blocks[element.first_block][0])
            )
    page.blocks = [
        (text, owner, link_chars)
        for text, owner, link_chars in page.blocks
        if not owner.dropped
    ]
    _aggregate_text_counts(page)


def _starts_with_byline(element: _Element, page: _Page) -> bool:
    """Check whether the first block is short and either links off-page or has different markup from the next one."""
    if element.blocks < 2 or element.tag == "tr":
        return False
    (text, owner, _), (_, next_owner, _) = page.blocks[
        element.first_block : element.first_block + 2
    ]
    has_distinct_markup = (
        owner.tag not in markup.PROSE_TAGS and owner.kind != next_owner.kind
    )
    return len(text) <= 3 * SHORT_BLOCK_CHARS and (
        owner.links_away or has_distinct_markup
    )


def _propagate_scores(page: _Page) -> None:
    for text, owner, link_chars in page.blocks:
        points = (
            min(len(text) / SHORT_BLOCK_CHARS, 1)
            + sum(map(text.count, markup.COMMAS))
            + min(len(text) / 100, 3)
        )
        # An element containing only this block is the paragraph itself, so start from its parent.
        ancestor = (
            owner.parent
            if owner.parent and owner.blocks == 1 and owner.role is None
            else owner
        )
        for weight in ANCESTOR_SCORE_WEIGHTS:
            if ancestor:
                ancestor.block.points += weight * points * (1 - link_chars / len(text))
                ancestor = ancestor.block.parent


def _find_best_container(candidates: list[_Element]) -> _Element:
    """Return the top-scoring element, or its enclosing container if it is only one section of the content."""
    best = max(candidates, key=_SCORE_KEY)
    # Prose explicitly marked up as an article or as content takes precedence over other candidates.
    prose = [
        element for element in candidates if element.link_density <= MAX_LINK_DENSITY
    ]
    if titled := [
        element for element in prose if element.is_titled_article and element.blocks > 1
    ]:
        return max(titled, key=_SCORE_KEY)
    best_content = max(
        (element for element in prose if element.in_content),
        key=_SCORE_KEY,
        default=best,
    )
    if (
        best_content.holds_title and best_content.blocks > 1
    ) or best_content.points >= SIBLING_SHARE * best.points:
        best = best_content

    article = best
    while article and article.role != markup.ARTICLE:
        article = article.parent
    if article:
        return article
    candidate_chars = sum(
        element.chars
        for element in candidates
        if element.kind == best.kind and _is_top_candidate(element, best)
    )
    while (
        best.parent
        and best.role != markup.MAIN
        and (best.parent.chars <= candidate_chars or best.tag in markup.FRAGMENT_TAGS)
    ):
        best = best.parent
    return best


def _is_top_candidate(element: _Element, best: _Element) -> bool:
    """Check whether the element is `best`, or shares its grandparent and has comparable points."""
    shares_grandparent = (
        element.parent and best.parent and element.parent.parent is best.parent.parent
    )
    return element is best or bool(
        shares_grandparent and element.points >= RIVAL_SHARE * best.points
    )


def _with_siblings(best: _Element, elements: list[_Element]) -> set[_Element]:
    def is_continuation(sibling: _Element) -> bool:
        if best.role in (markup.ARTICLE, markup.MAIN):
            return sibling.tag == "h1" and not best.holds_title
        # An article starts at its title and does not extend into the next column of a table layout.
        is_outside = sibling.first_block < best.first_block or best.tag == "td"
        if best.holds_title and is_outside and not sibling.holds_title:
            return False
        meets_threshold = (
            sibling.points * (1 - sibling.link_density)
            >= SIBLING_SHARE * best.points
            > 0
        )
        is_title = sibling.holds_title and sibling.blocks == 1 and not best.holds_title
        is_same_kind = sibling.kind == best.kind and (
            best.kind[1] is not None or best.tag == "section"
        )
        is_prose = sibling.tag in markup.PROSE_TAGS or (
            sibling.tag in markup.INSET_TAGS and not best.holds_title
        )
        return sibling.link_density < MAX_LINK_DENSITY / 2 and (
            meets_threshold or is_same_kind or is_title or is_prose
        )

    return {
        best,
        *(
            element
            for element in elements[1:]
            if element.parent is best.parent and is_continuation(element)
        ),
    }


def _is_link_list_or_replies(element: _Element, best: _Element) -> bool:
    """Check whether the element is a link list or a replies section, which HTML represents as nested articles."""
    if element.tag in markup.CONTAINER_TAGS and element.link_density > MAX_LINK_DENSITY:
        return True
    has_own_text = (
        best.role == markup.ARTICLE
        and best.chars - best.article_chars > 4 * SHORT_BLOCK_CHARS
    )
    only_wraps_articles = (
        element.article_chars > 0
        and element.chars - element.article_chars < SHORT_BLOCK_CHARS
    )
    return has_own_text and (element.role == markup.ARTICLE or only_wraps_articles)
