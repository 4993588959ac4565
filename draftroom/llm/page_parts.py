"""Web page parts and the HTML tags and CSS class names that commonly identify them."""

import re

# Maps each page part to its semantic HTML tag and commonly used class names.
PARTS = {
    "wrapper": ("div", "wrapper container page site layout row inner content main"),
    "article": (
        "article",
        "article post entry story content main text body post-content",
    ),
    "header": (
        "header",
        "header hdr masthead top topbar site-header branding logo banner",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation breadcrumb breadcrumbs pagination tags toc",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent notice alert popup modal gdpr disclaimer hidden",
    ),
    "advert": (
        "aside",
        "ad ads adsbygoogle adv advert advertisement sponsor sponsored promo",
    ),
    "links": (
        "aside",
        "related share social sharing recommended more popular trending teaser",
    ),
    "sidebar": ("aside", "sidebar side aside widget rail secondary complementary"),
    "form": ("form", "form newsletter subscribe signup search login respond"),
    "comments": (
        "section",
        "comments comment cmt discussion responses replies reply thread feedback",
    ),
    "footer": (
        "footer",
        "footer foot ftr site-footer bottom copyright legal colophon contentinfo",
    ),
}

# Generic class name prefixes and suffixes that do not identify the page part.
NAME_PREFIXES = "left right user page site main post entry article"
NAME_SUFFIXES = "area bar block body box col content item list text wrap"

PART_NAMES = [name for _, names in PARTS.values() for name in names.split()]
_NAME_WORD = re.compile(
    "|".join(
        sorted({*PART_NAMES, *NAME_PREFIXES.split(), *NAME_SUFFIXES.split(), "s"})[::-1]
    )
)
_MIN_INFORMATIVE_WORD_LENGTH = 5

# Boilerplate parts that can appear within a line of text.
INLINE_BOILERPLATE_PARTS = ("notice", "advert", "comments")
INLINE_BOILERPLATE_NAMES = frozenset(
    name for part in INLINE_BOILERPLATE_PARTS for name in PARTS[part][1].split()
)


def split_compound_name(name: str) -> list[str]:
    """Return `name` and the known words it contains, for compounds like `rightsidebar` or `adbox`.

    Short words are included only if the name consists entirely of known words, to avoid false
    positives such as `ad` in `header`.
    """
    words = [] if name.startswith("<") else _NAME_WORD.findall(name)
    min_length = 2 if "".join(words) == name else _MIN_INFORMATIVE_WORD_LENGTH
    return [name, *(word for word in words if len(word) >= min_length)]
