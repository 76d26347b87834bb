"""Extract text lines from a single HTML page, removing boilerplate identified by its markup."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape

# Content zones by increasing priority (FURNITURE is boilerplate). Only a page's highest zone is extracted.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{99,};?")

# HTML elements grouped by how they affect text flow.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i s small strike strong tt u".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Elements, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

# Classes with these prefixes describe the page's layout or topic, not the element.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")


def extract_page_lines(html: str | None) -> tuple[list[str], bool]:
    """Return the page's text blocks and whether the markup identifies them as an article.

    Character references are decoded and whitespace is collapsed. Outside an article, link-only blocks are dropped
    as navigation. Unclosed and unmatched tags are tolerated, and parsing time is linear in the page size.
    """
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(html or "")
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_line()
    highest_zone = max(parser.lines, default=UNMARKED)
    return parser.lines.get(highest_zone, []), highest_zone == ARTICLE


@lru_cache(maxsize=1024)
def _classify_zone(tag: str, attributes: str, outer: int) -> int:
    """Return an element's content zone, given its parent's zone ``outer``."""
    attr_values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", ""):
        return FURNITURE
    if tag == "main" or attr_values.get("role") == "main":
        return max(outer, MAIN)
    if outer == FURNITURE or tag in ("html", "body"):
        return outer
    if tag in _BOILERPLATE_TAGS or attr_values.get("role") in _BOILERPLATE_ROLES:
        return FURNITURE

    # Ignore heading ids, which are usually generated from the heading text.
    names = f"{attr_values.get('class', '')} {'' if re.fullmatch('h[1-6]', tag) else attr_values.get('id', '')}".split()
    words = {
        word
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
        for word in re.findall("[a-z]+", name)
    }
    if words & _BOILERPLATE_KEYWORDS or (
        outer == UNMARKED and (tag == "header" or {"header", "site-header"} & {*names})
    ):
        return FURNITURE
    return (
        ARTICLE
        if "article" in (tag, attr_values.get("role"))
        or attr_values.get("itemprop") == "articlebody"
        else outer
    )


class _PageParser:
    """Incremental parser that tracks a page's open elements and collects its text lines by zone."""

    def __init__(self) -> None:
        self.lines: dict[int, list[str]] = {}
        self._stack = [("", UNMARKED)]
        self._open = Counter()
        self._pieces, self._line_zone = [], UNMARKED
        self._in_link = self._has_prose = False

    def add_text(self, text: str) -> None:
        zone = self._stack[-1][1]
        if zone != FURNITURE and text:
            self._pieces.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            self._line_zone = max(self._line_zone, zone)
            self._has_prose = self._has_prose or (
                not self._in_link and any(map(str.isalnum, self._pieces[-1]))
            )

    def end_line(self) -> None:
        if self._pieces:
            line = " ".join("".join(self._pieces).split())
            if line and (self._has_prose or self._line_zone == ARTICLE):
                self.lines.setdefault(self._line_zone, []).append(line)
            self._in_link = self._in_link and not line
            self._pieces, self._line_zone, self._has_prose = [], UNMARKED, False

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br" and self._open["p"]:
                self.close("p")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1][0] == tag:
            self.close(tag)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag not in _BLOCK_TAGS):
            return
        outer = self._stack[-1][1]
        if tag in _FORMATTING_TAGS and (
            outer == FURNITURE or "class" not in attributes
        ):
            return
        zone = _classify_zone(tag, attributes, outer)
        if zone != outer or tag not in _FORMATTING_TAGS:
            self._stack.append((tag, zone))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        elif tag == "a":
            self._in_link = False
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag, _ = self._stack.pop()
            self._open[closed_tag] -= 1
