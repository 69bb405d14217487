"""Classify HTML elements by tag, ARIA role and class name."""

from __future__ import annotations

import re
from string import digits


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADING_TAGS = _words("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _words("p pre blockquote")
# Elements that can be part of an article but never its root.
FRAGMENT_TAGS = _words("blockquote dd dl figure li ol tbody ul")
CONTAINER_TAGS = _words("center div dl ol section table ul")
# Elements that appear between an article's paragraphs.
INSET_TAGS = _words("dl figure ol table ul")
BLOCK_TAGS = (
    PROSE_TAGS
    | FRAGMENT_TAGS
    | CONTAINER_TAGS
    | _words(
        "address article aside caption details dialog dt fieldset figcaption footer form header hgroup legend main menu "
        "nav summary tbody td tfoot th thead tr"
    )
)
BREAK_TAGS = _words("br hr")
FORMATTING_TAGS = _words("b big code em font i s small strike strong tt u")
# Void elements, plus the html, head and body elements, which may be unclosed or omitted.
NO_CONTENT_TAGS = BREAK_TAGS | _words(
    "area base body col embed head html img input link meta param source track wbr"
)
# Maps elements whose end tag may be omitted to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": _words("li"),
    **dict.fromkeys(("dt", "dd"), _words("dt dd")),
    **dict.fromkeys(("td", "th"), _words("td th tr tbody tfoot")),
    "tr": _words("tr tbody tfoot"),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}
# Latin, Arabic, ideographic and full-width commas.
COMMAS = ",،、，"
# Matches headings of comment sections (English, German, French and Spanish) and related-article lists.
FEED_HEADING = re.compile(
    r"(?:\d+ |readers?'?s? )?(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)\W*\d*\W*"
    r"|(?:related|more|popular|recent) (?:articles|posts|stories)\W*",
    re.IGNORECASE,
)

# FURNITURE (boilerplate) is always skipped. SUSPECT (likely boilerplate) is dropped unless it wraps the article.
# Only a title can be kept from a HEADER.
FURNITURE = "furniture"
SUSPECT = "suspect"
HEADER = "header"
MAIN, ARTICLE, CONTENT = CONTENT_ROLES = "main", "article", "content"

_BOILERPLATE_TAGS = _words(
    "aside audio button canvas dialog footer iframe label menu nav noframes noscript object script select style svg "
    "template textarea title video"
)
_BOILERPLATE_ROLES = _words(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_SUSPECT_NAMES = _words(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright discussion disqus foot footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice overlay pager pagination popup promo promoted promotion recommended "
    "related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar trending widget"
)
_HEADER_NAMES = _words("head header")
_CONTENT_NAMES = _words("article content entry main post story")
# A class with one of these prefixes describes the layout or the topic, not the element.
_MODIFIERS = _words("category has layout no tag with without")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def classify_element(tag: str, attributes: dict[str, str | None]) -> str | None:
    """Return the element's category based on its tag and attributes, or None if no rule matches."""
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE.search(attributes.get("style") or ""):
        return FURNITURE
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return FURNITURE
    if "main" in (tag, attributes.get("role")):
        return MAIN
    # Ignore heading ids, which are usually derived from the heading text.
    name_tokens = _name_parts(
        attributes.get("class"), None if tag in HEADING_TAGS else attributes.get("id")
    )
    if tag == "form" or name_tokens & _SUSPECT_NAMES:
        # Syntax-highlighted code also uses inline elements named "comment".
        return SUSPECT if tag in BLOCK_TAGS or "comment" in name_tokens else FURNITURE
    if tag == "header" or (name_tokens & _HEADER_NAMES and tag in CONTAINER_TAGS):
        return HEADER
    if "article" in (tag, attributes.get("role")):
        return ARTICLE
    has_content_hint = (
        name_tokens & _CONTENT_NAMES or attributes.get("itemprop") == "articleBody"
    )
    return CONTENT if has_content_hint and tag not in PROSE_TAGS else None


def _name_parts(*attributes: str | None) -> set[str]:
    names = (
        name for attribute in attributes if attribute for name in attribute.split()
    )
    token_lists = (
        [token.lower().rstrip(digits) for token in _NAME_PARTS.findall(name)]
        for name in names
    )
    return {
        token
        for tokens in token_lists
        if tokens and tokens[0] not in _MODIFIERS
        for token in tokens
    }
