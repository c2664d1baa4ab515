"""Classify HTML elements by tag, ARIA role, microdata, and class and id tokens."""

from __future__ import annotations

import re
from typing import NamedTuple

from earshot.operators.markup import parse_tag_attributes

# Content roles mark the article, the main area or a content-like name. FURNITURE is definite boilerplate; SUSPECT
# is inferred from the name alone, which may mislead. A header is boilerplate unless it belongs to the article.
ARTICLE = "article"
MAIN = "main"
CONTENT = "content"
FURNITURE = "furniture"
SUSPECT = "suspect"
HEADER = "header"
FORM = "form"
PLAIN = "plain"
CONTENT_ROLES = (ARTICLE, MAIN, CONTENT)
SIDE_ROLES = (FURNITURE, SUSPECT, HEADER)

# Tags and ARIA roles for navigation, secondary content, dialogs, controls and embedded objects.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Common class and id tokens for boilerplate, headers and content.
_BOILERPLATE_WORDS = re.compile(
    r"""ads? | adsby\w+ | adsense | adslot | advert\w* | alert | banner | breadcrumbs? | comment(?:s|list|form)?
      | consent | cookies? | copyright | disclaimer | discussion | disqus | foot | footer | gdpr | login | \w*menu
      | modal | \w*nav | navbar | navigation | newsletter | notice | pager | pagination | popup | promo\w* | rail
      | recommended | related | repl(?:y|ies) | respond | share | sharing | side | sidebar | signup | social
      | sponsor\w* | subscribe | toolbar | topbar | widget""",
    re.VERBOSE,
)
_HEADER_WORDS = frozenset({"header", "masthead"})
_CONTENT_WORDS = frozenset({"article", "content", "entry", "main", "post", "story"})
# Boilerplate tokens that only name a page region, and tokens for layout wrappers, as in content-sidebar-wrap.
_SIDEBAR_WORDS = frozenset({"rail", "side", "sidebar", "widget"})
_WRAPPER_WORDS = frozenset({"container", "layout", "wrap", "wrapper"})
# Modifier classes such as has-sidebar, tag-social or comments-open do not indicate an element's role.
_MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with|without)[-_]\S*|\S*[-_](?:closed|disabled|enabled|free|open)(?!\S))"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Traits(NamedTuple):
    role: str
    css_class: str = ""
    is_link: bool = False
    closes_itself: bool = False
    may_wrap_content: bool = False


def _tokenize_names(tag: str, attrs: dict[str, str]) -> set[str]:
    # Ignore heading ids, which are usually generated from the heading text.
    names = f"{attrs.get('class', '')} {'' if tag in HEADINGS else attrs.get('id', '')}"
    return {
        token.lower()
        for token in _WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
    }


def _classify_role(tag: str, attrs: dict[str, str], tokens: set[str]) -> str:
    aria_role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    if (
        is_hidden
        or attrs.get("aria-hidden") == "true"
        or tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
    ):
        return FURNITURE
    if attrs.get("itemprop") == "comment" or attrs.get("itemtype", "").endswith(
        "/Comment"
    ):
        return FURNITURE
    if tag == "form":
        return FORM
    if "main" in (tag, aria_role):
        return MAIN
    if any(map(_BOILERPLATE_WORDS.fullmatch, tokens)):
        return SUSPECT
    if "article" in (tag, aria_role) or attrs.get("itemprop") == "articleBody":
        return ARTICLE
    if tag == "header" or tokens & _HEADER_WORDS:
        return PLAIN if tokens & _CONTENT_WORDS - {"main"} else HEADER
    return CONTENT if tokens & _CONTENT_WORDS else PLAIN


def traits_of(tag: str, attributes: str) -> Traits:
    """Return an element's traits, given its lowercase tag name and raw attribute string."""
    attrs, is_self_closing = parse_tag_attributes(attributes)
    tokens = _tokenize_names(tag, attrs)
    is_layout = bool(tokens & _WRAPPER_WORDS) and not any(
        map(_BOILERPLATE_WORDS.fullmatch, tokens - _SIDEBAR_WORDS)
    )
    role = _classify_role(tag, attrs, tokens)
    is_link = tag == "a" and "href" in attrs
    return Traits(
        role,
        attrs.get("class", ""),
        is_link,
        is_self_closing,
        is_layout or role == FORM,
    )
