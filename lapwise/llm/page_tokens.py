"""Tokenize an HTML page into a well-nested stream of block tags and text, the input to wrapper induction."""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

from lapwise.llm.tasks import MemoCache

OPEN, CLOSE, TEXT = "open", "close", "text"
# Element roles inferred from markup. FURNITURE is boilerplate. NAMED_FURNITURE is only named like boilerplate and may
# still contain the article. DOUBTFUL has a name that merely mentions a boilerplate word.
PLAIN = "plain"
ARTICLE = "article"
FURNITURE = "furniture"
NAMED_FURNITURE = "named"
DOUBTFUL = "doubtful"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_NON_CONTENT_TAGS = "script|style|title|textarea|noscript|template|iframe|select|button|svg|audio|video|canvas|object"
_MARKUP_RE = re.compile(
    rf"""<(?:
        ({_NON_CONTENT_TAGS})(?=[\s/>]) {_ATTRIBUTES} (?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>|\Z))
      | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES}) >?
      | !-- (?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_BREAK_TAGS = {"br", "hr", "body", "/body", "/p"}
# Tags that never suppress the text after them: void elements, and the root, which a script will unhide.
_NEVER_SUPPRESSED_TAGS = set(
    "area base col embed html img input link meta param source track wbr".split()
)
# Start tag -> (open elements it implicitly closes, elements that prevent this when nested inside them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

# Tags, ARIA roles and class or id words that mark boilerplate around an article.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_ROLES = {
    "alert",
    "alertdialog",
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "navigation",
    "search",
}
_ADVERT_WORDS = {"ad", "ads", "adsbygoogle", "advert", "advertisement", "advertising"}
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sharing sidebar social sponsor "
    "sponsored subscribe widget".split()
)
# Names and headings that suggest reader comments but can also appear within an article.
_AMBIGUOUS_WORDS = {"discussion", "reactions", "responses", "thread"}
COMMENTS_HEADING_RE = re.compile(
    r"[\d\W]*+(?:readers?\W++)?(?:comments?|replies|responses)[\d\W]*+", re.IGNORECASE
)
# A class name made of these words, optionally with "header", overrides the others, as in "content sidebar-left".
_CONTENT_WORDS = {"article", "content", "entry", "post", "story"}
# Generic words ignored when classifying a name: "share-bar" is treated as "share".
_FILLER_WORDS = set(
    "area articles bar block body bottom box button buttons container content form inner item items left link links "
    "list outer panel posts right section slot stories text top unit wrap wrapper".split()
)
# A name that starts with one of these describes the element's state or topic, as in "category-social".
_QUALIFIERS = {"category", "has", "is", "no", "tag", "topic", "with", "without"}
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_TAG_CACHE_SIZE = 1 << 14


def _infer_role_from_names(names: list[str], boilerplate_words: set[str]) -> str:
    """Infer a role from each name's last non-filler word: "related-posts" is boilerplate, "related-work" may not be."""
    name_words = [
        [word.lower() for word in _NAME_WORD_RE.findall(name)] for name in names
    ]
    if any(
        _CONTENT_WORDS.intersection(words)
        and {"header", *_CONTENT_WORDS}.issuperset(words)
        for words in name_words
    ):
        return PLAIN
    keywords = [
        [word for word in words if word not in _FILLER_WORDS] for words in name_words
    ]
    keywords = [words for words in keywords if words and words[0] not in _QUALIFIERS]
    if any(words[-1] in boilerplate_words for words in keywords):
        return NAMED_FURNITURE
    is_ambiguous = any(
        word in boilerplate_words or word in _AMBIGUOUS_WORDS
        for words in keywords
        for word in words
    )
    return DOUBTFUL if is_ambiguous else PLAIN


def _parse_attributes(markup: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE_RE.findall(markup)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _is_hidden_or_ad(start_tag: tuple[str, str]) -> bool:
    """Return whether an inline element is hidden or an ad. Other names are ignored: "comment" may mark a code comment."""
    tag, markup = start_tag
    if tag in _NEVER_SUPPRESSED_TAGS or markup.endswith("/"):
        return False
    attributes = _parse_attributes(markup)
    names = [tag, *attributes.get("class", "").split()]
    return (
        _is_hidden(attributes)
        or _infer_role_from_names(names, _ADVERT_WORDS) == NAMED_FURNITURE
    )


def _parse_start_tag(start_tag: tuple[str, str, bool]) -> tuple[str, str, str]:
    """Return an element's tag, its first class (or id) with digits removed, and its role.

    A heading's id is ignored because it only repeats the heading text.
    """
    tag, markup, in_article = start_tag
    attributes = _parse_attributes(markup)
    names = attributes.get("class", "").split() + (
        [] if tag in HEADING_TAGS else attributes.get("id", "").split()
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES
    )
    is_main = tag in ("article", "main") or attributes.get("role") == "main"
    boilerplate_words = (
        _BOILERPLATE_WORDS if in_article else {"header", *_BOILERPLATE_WORDS}
    )
    role = (
        NAMED_FURNITURE
        if tag == "form"
        else _infer_role_from_names(names, boilerplate_words)
    )
    if _is_hidden(attributes) or is_boilerplate or (tag == "header" and not in_article):
        role = FURNITURE
    elif role != NAMED_FURNITURE and (
        is_main or attributes.get("itemprop") == "articleBody"
    ):
        role = ARTICLE
    return tag, re.sub(r"\d+", "", names[0]) if names else "", role


class _OpenElementStack:
    """The stack of currently open elements. ``muted`` counts the innermost ones whose content is suppressed."""

    def __init__(self):
        self.stack = []
        self.depths = defaultdict(list)
        self.muted = 0

    def __contains__(self, tag: str) -> bool:
        return bool(self.depths[tag])

    def innermost(self, *tags: str) -> int:
        """Return the depth of the innermost element with one of these tags, or -1."""
        return max(
            [self.depths[tag][-1] for tag in tags if self.depths[tag]], default=-1
        )

    def ended_by(self, tag: str) -> int:
        """Return the depth of the element closed by this block-level start or end tag, or -1."""
        if tag.startswith("/"):
            return (
                self.innermost(*HEADING_TAGS)
                if tag[1:] in HEADING_TAGS
                else self.innermost(tag[1:])
            )
        if tag in _IMPLIED_END_TAGS:
            target_depth, scope_depth = (
                self.innermost(*tags) for tags in _IMPLIED_END_TAGS[tag]
            )
            if target_depth > scope_depth:
                return target_depth
        return -1 if tag == "br" else self.innermost("p")

    def push(self, tag: str, is_muted: bool) -> None:
        """Open an element. Descendants of a suppressed element are also suppressed."""
        self.depths[tag].append(len(self.stack))
        self.stack.append(tag)
        self.muted += is_muted or self.muted > 0

    def close_from(self, depth: int) -> list[tuple]:
        """Close the element at this depth, if any, and its descendants; return ``CLOSE`` tokens for unsuppressed ones."""
        n_closed = len(self.stack) - depth if depth >= 0 else 0
        for _ in range(n_closed):
            self.depths[self.stack.pop()].pop()
        close_tokens, self.muted = [(CLOSE, None)] * (n_closed - self.muted), max(
            self.muted - n_closed, 0
        )
        return close_tokens


class Tokenizer:
    """A linear-time HTML tokenizer that caches parsed start tags."""

    def __init__(self):
        self.described = MemoCache(_parse_start_tag, _TAG_CACHE_SIZE)
        self.is_silent = MemoCache(_is_hidden_or_ad, _TAG_CACHE_SIZE)

    def tokens(self, html: str) -> Iterator[tuple]:
        """Yield ``(OPEN, tag_info)``, ``(CLOSE, None)`` and ``(TEXT, (block_text, link_chars))`` tokens.

        Omitted end tags are inferred, except at the end of the page. Inline markup, comments, scripts, styles and
        form controls are dropped, as is anything the markup declares to be boilerplate or hidden. Block text has
        its character references decoded and its whitespace collapsed to single spaces.
        """
        parts = _MARKUP_RE.split(html.removeprefix("\ufeff"))
        elements = _OpenElementStack()
        fragments = [unescape(parts[0])]
        link_chars = 0
        in_link = False
        for tag, markup, text in [
            *zip(parts[2::4], parts[3::4], parts[4::4]),
            ("br", "", ""),
        ]:
            tag = tag.lower() if tag else ""
            name = tag.removeprefix("/")
            if name == "a":
                in_link = tag == "a" and "href" in markup.lower()
            elif name in _BLOCK_TAGS or tag in _BREAK_TAGS:
                if fragments and (block_text := " ".join("".join(fragments).split())):
                    yield TEXT, (block_text, min(link_chars, len(block_text)))
                fragments = []
                link_chars = 0
                in_link = in_link and tag == name
                yield from elements.close_from(elements.ended_by(tag))
                if tag in _BLOCK_TAGS:
                    tag_info = self.described[
                        tag, markup, "article" in elements or "main" in elements
                    ]
                    elements.push(tag, tag_info[2] == FURNITURE)
                    if not elements.muted:
                        yield OPEN, tag_info
            elif tag != name:
                yield from (
                    elements.close_from(elements.innermost(name))
                    if elements.muted
                    else ()
                )
            elif tag and (tag in elements or self.is_silent[tag, markup]):
                # Inline elements are tracked only once a hidden or ad element opens, to find its matching end tag.
                elements.push(tag, is_muted=True)
            if text and not elements.muted:
                fragments.append(unescape(text))
                link_chars += len(text) * in_link
