"""A lenient, single-pass HTML parser that extracts visible text blocks."""

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Block zones inferred from markup, ranked from boilerplate (FURNITURE) to article body.
FURNITURE, UNMARKED, CONTENT, ARTICLE = range(4)

_TAG = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|template|iframe)(?=[\s/>])[^>]*+>?
            ((?:[^<]++|<(?!/\1[\s>]))*+)(?:<[^>]*+>?)?
      | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "has-sidebar" or "tag-cookies" describe the page, not the element.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*")

# HTML elements grouped by how they affect text flow.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
# Tags and class, id or role tokens that commonly indicate boilerplate or content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav object select svg".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())


class Block(NamedTuple):
    text: str
    zone: int
    is_mostly_links: bool


class Page(NamedTuple):
    title: str
    blocks: list[Block]
    # The raw attribute string of each link, for ``parse_attributes``.
    links: list[str]


def parse_page(html: str) -> Page:
    """Split a page into blocks, decoding character references and collapsing whitespace.

    Runs in time linear in the page length, even for malformed or deeply nested markup.
    """
    title, blocks, links = "", [], []
    stack, open_counts, article_depth = [("", UNMARKED)], defaultdict(int), 0
    pending, pending_zone, link_chars = [], FURNITURE, 0

    def flush_block():
        nonlocal pending_zone, link_chars
        # Drop inline boilerplate, such as a share button, without splitting the line.
        raw = "".join([text for text, zone in pending if zone or not pending_zone])
        if text := " ".join(raw.split()):
            blocks.append(Block(text, pending_zone, 2 * link_chars > len(text)))
        pending.clear()
        pending_zone, link_chars = FURNITURE, 0

    def close_tag(name):
        nonlocal article_depth
        closed = None
        while closed != name:
            closed, _ = stack.pop()
            open_counts[closed] -= 1
        if len(stack) <= article_depth:
            article_depth = 0

    parts = iter([*_TAG.split(html), None, None, None, None])
    for text, raw_name, raw_text, tag, attributes in zip(
        parts, parts, parts, parts, parts
    ):
        if text:
            zone = stack[-1][1]
            pending.append((_unescape_html(text), zone))
            if zone > pending_zone and not text.isspace():
                pending_zone = zone
            if open_counts["a"]:
                link_chars += len(text.strip())
        if not tag:
            if raw_name and not title and raw_name.lower() == "title":
                title = " ".join(_unescape_html(raw_text).split())
            continue
        name = tag.lower().removeprefix("/")
        if name in _BLOCK_TAGS:
            if pending:
                flush_block()
            if open_counts["p"] and name != "br":
                close_tag("p")
        if tag[0] == "/":
            if open_counts[name]:
                close_tag(name)
        elif name not in _VOID_TAGS and not (
            name == "svg" and attributes.endswith("/")
        ):
            if name == "a":
                links.append(attributes)
            if open_counts[name] and (
                name == "a" or stack[-1][0] == name and name in _IMPLICITLY_CLOSED_TAGS
            ):
                close_tag(name)
            if (
                name == "article"
                and _classify_zone(UNMARKED, name, attributes) == ARTICLE
            ):
                article_depth = len(stack)
            elif name == "h1" and article_depth:
                # An article containing the headline is not boilerplate, regardless of its ancestors.
                stack[article_depth:] = [
                    (open_tag, ARTICLE) for open_tag, _ in stack[article_depth:]
                ]
                article_depth = 0
            stack.append((name, _classify_zone(stack[-1][1], name, attributes)))
            open_counts[name] += 1
    flush_block()
    return Page(title, blocks, links)


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attribute string, keeping the first value of any duplicate attribute."""
    matches = reversed(_ATTRIBUTE.findall(source))
    return {
        name.lower(): _unescape_html(double or single or unquoted)
        for name, double, single, unquoted in matches
    }


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text))


@lru_cache(4096)
def _classify_zone(outer: int, name: str, source: str) -> int:
    if name in ("html", "body"):
        return outer
    attributes = parse_attributes(source)
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return FURNITURE
    if name == "main" or attributes.get("role") == "main":
        return max(outer, CONTENT)
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    hints = {
        part.lower() for part in _NAME_PART.findall(_DESCRIPTIVE_NAME.sub("", names))
    }
    boilerplate_hints = hints & _BOILERPLATE_NAMES | {name} & _BOILERPLATE_TAGS
    if outer == ARTICLE:
        # Keep headers inside an article, since they contain its headline.
        boilerplate_hints.discard("header")
    if boilerplate_hints or outer == FURNITURE:
        return FURNITURE
    if name == "article" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    return (
        max(outer, CONTENT) if hints & _CONTENT_NAMES and name in _BLOCK_TAGS else outer
    )
