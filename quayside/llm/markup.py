"""Classification of HTML elements by tag and attributes."""

from __future__ import annotations

import re
from typing import NamedTuple

from quayside.operators.tasks import register_pickle_by_value


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Block-level elements used for prose and for page layout.
PROSE_TAGS = _words(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption address "
    "table caption thead tbody tfoot tr details summary legend"
)
LAYOUT_TAGS = _words(
    "div section article main header footer nav aside form fieldset dialog menu search center td th"
)
BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS | {"br", "hr"}
# Void elements, plus the document wrappers html, head and body.
VOID_TAGS = _words(
    "area base br col embed hr img input link meta param source track wbr html head body"
)
# Elements whose content is neither parsed as markup nor rendered as text.
RAW_TEXT_TAGS = _words("script style title textarea iframe noscript noembed noframes")
# Elements whose content is parsed as markup but not rendered as text.
_NON_CONTENT_TAGS = _words(
    "template svg canvas object video audio select datalist button rp"
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": _words("li"),
    "dt": _words("dt dd"),
    "dd": _words("dt dd"),
    "td": _words("td th tr tbody tfoot"),
    "th": _words("td th tr tbody tfoot"),
    "tr": _words("tr tbody tfoot"),
    "thead": _words("tbody tfoot"),
    "tbody": _words("tbody tfoot"),
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _words("nav aside footer form dialog menu search")
_BOILERPLATE_ROLES = _words(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu menubar"
)
_BOILERPLATE_WORDS = _words(
    "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar "
    "masthead footer foot copyright legal sidebar side aside rail widget related recommended "
    "teaser teasers trending popular ad ads adv advert adverts advertisement advertising banner "
    "sponsor sponsored promo cookie cookies consent gdpr notice popup modal newsletter subscribe "
    "signup login share sharing social comment comments commentlist reply replies respond "
    "responses discussion"
)
_HEADER_WORDS = _words("header head")

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"(?:has|with|no|is|tag|category)[-_]|\w*[0-9][a-z]", re.I)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Role:
    """Bit flags for an element's semantic roles. ``FURNITURE`` marks boilerplate."""

    PROSE = 1
    HEADLINE = 2
    ARTICLE = 4
    MAIN = 8
    HEADER = 16
    FURNITURE = 32
    FORM = 64
    UNNAMED = 128
    HEADING = 256


class Element(NamedTuple):
    """A parsed start tag. ``label`` is the tag plus its first classes, falling back to its id."""

    tag: str
    label: str
    role: int
    hidden: bool
    is_link: bool
    is_empty: bool


def parse_start_tag(tag: str, attribute_text: str) -> Element:
    """Parse a start tag into an :class:`Element`. ``tag`` must be lowercase."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }
    classes = attributes.get("class", "").split()
    aria_role = attributes.get("role", "").lower()
    # Skip state classes (has-sidebar) and generated names (x7ad3); neither indicates a role.
    names = [
        name
        for name in (*classes, attributes.get("id", ""))
        if not _STATE_CLASS.match(name)
    ]
    words = {word.lower() for name in names for word in _WORD.findall(name)}
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    )
    normalized_id = (
        re.sub("[0-9]+", "", attributes.get("id", "")) if tag in LAYOUT_TAGS else ""
    )
    label = ".".join([tag, *(classes[:2] or normalized_id.split())])
    is_heading = re.fullmatch("h[1-6]", tag)
    role_matches = {
        Role.PROSE: tag in PROSE_TAGS,
        Role.HEADLINE: tag == "h1",
        Role.HEADING: is_heading,
        Role.ARTICLE: "article" in (tag, aria_role)
        or attributes.get("itemprop") == "articleBody",
        Role.MAIN: "main" in (tag, aria_role),
        Role.HEADER: tag == "header" or (tag in LAYOUT_TAGS and words & _HEADER_WORDS),
        # A heading's id is a slug of its text, so the id alone does not indicate boilerplate.
        Role.FURNITURE: is_boilerplate and (classes or not is_heading),
        Role.FORM: tag == "form",
        Role.UNNAMED: label in ("div", "td"),
    }
    return Element(
        tag,
        label,
        role=sum(role for role, matches in role_matches.items() if matches),
        hidden=tag in _NON_CONTENT_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", ""))),
        is_link="href" in attributes,
        is_empty=attribute_text.endswith("/") and tag not in BLOCK_TAGS and tag != "a",
    )


register_pickle_by_value(__name__)
