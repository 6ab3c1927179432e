"""Cutting a page into blocks of text, in one pass that tolerates broken markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

BLOCK_TYPE = (
    "struct<text string, link_chars int, container int, is_heading boolean, claim int>"
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)
    | <[!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z]{2})")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML tags grouped by their role in the page.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_BLOCK_TAGS = _HEADING_TAGS.union(
    _CONTAINER_TAGS,
    "address aside blockquote caption center dd details dl dt fieldset figcaption figure footer"
    " form header hr li nav ol p pre summary table th tr ul".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form iframe menu nav object select svg template".split()
)
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies"
    " copyright dialog discussion disqus foot footer gdpr login masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply responses share"
    " side sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
# Keywords indicating that a name describes the layout rather than boilerplate, e.g. "has-sidebar".
_LAYOUT_WORDS = frozenset("and category has no tag with without".split())
# Content priority ranks how likely an element is to hold the main content. The headline's container
# has the lowest priority; the patterns below rank higher, in ascending order.
HEADLINE_PRIORITY = 1
_CONTENT_PRIORITY_PATTERNS = (
    re.compile(r"(article|entry|main|post|story)([-_]?(body|content|text))?|content"),
    re.compile(r"<main>"),
    re.compile(r"<article>"),
)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |all |leave a |reader |user )?"
    r"(comments?|reply|replies|responses|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?",
    re.IGNORECASE,
)
# A comment section is dropped only if an earlier block has at least this many non-link characters.
_MIN_PROSE_CHARS = 70
# The article with the headline is the primary one unless another has this many times as much text.
_DOMINANCE_RATIO = 4


class Block(NamedTuple):
    """Text between two block boundaries."""

    text: str
    link_chars: int
    container: int
    is_heading: bool
    claim: int


class _Element(NamedTuple):
    """An open element. Element ids are offsets into the page, with 0 meaning none.

    ``named`` is the id of the innermost enclosing element with a boilerplate name, and ``article``
    is the id of the innermost enclosing article.
    """

    tag: str = ""
    is_furniture: bool = False
    is_link: bool = False
    heading: str = ""
    claim: int = 0
    container: int = 0
    container_of_children: int = 0
    named: int = 0
    article: int = 0


class _TextRun(NamedTuple):
    """Text between two tags, with its block index and innermost enclosing element."""

    block: int
    text: str
    element: _Element


def blocks_of(page: str) -> list[Block]:
    """Return the page's text blocks in order, excluding those the markup identifies as non-content.

    Drops boilerplate, articles next to or nested in the one with the headline, and any trailing
    comment section under a heading such as "3 comments". ``container`` is the id of a block's
    container element, and ``claim`` is the highest content priority among its ancestors, or 0.
    """
    blocks = []
    content_runs = _drop_secondary_articles(
        _drop_named_boilerplate(list(_iter_visible_runs(page)))
    )
    for _, group in groupby(content_runs, key=lambda run: run.block):
        runs = list(group)
        text = " ".join("".join(run.text for run in runs).split())
        if text:
            link_chars = sum(
                len(" ".join(run.text.split())) for run in runs if run.element.is_link
            )
            first = runs[0].element
            blocks.append(
                Block(
                    text, link_chars, first.container, bool(first.heading), first.claim
                )
            )
    return _truncate_at_comments(blocks)


def _drop_named_boilerplate(runs: list[_TextRun]) -> list[_TextRun]:
    """Drop runs inside elements with a boilerplate name.

    A wrapper such as "sidebar-layout" is kept if it contains the headline and the most text.
    """
    headline_ids = {run.element.named for run in runs if run.element.heading == "h1"}
    wrapper_id = 0
    if headline_ids and 0 not in headline_ids:
        lengths = _count_prose_chars(runs, lambda element: element.named)
        wrapper_id = max(
            [0, *sorted(headline_ids)], key=lambda element_id: lengths[element_id]
        )
    return [run for run in runs if run.element.named in (0, wrapper_id)]


def _drop_secondary_articles(runs: list[_TextRun]) -> list[_TextRun]:
    """Drop articles without a headline (teasers, comments) if a substantial article has one."""
    primary_ids = {
        run.element.article for run in runs if run.element.heading == "h1"
    } - {0}
    other_ids = {run.element.article for run in runs} - primary_ids - {0}
    if not primary_ids or not other_ids:
        return runs
    lengths = _count_prose_chars(runs, lambda element: element.article)
    if max(lengths[i] for i in other_ids) >= _DOMINANCE_RATIO * sum(
        lengths[i] for i in primary_ids
    ):
        return runs
    return [run for run in runs if run.element.article not in other_ids]


def _count_prose_chars(
    runs: list[_TextRun], group_key: Callable[[_Element], int]
) -> Counter[int]:
    """Count the characters outside links and headings, grouped by ``group_key``."""
    lengths = Counter()
    for _, text, element in runs:
        if not element.is_link and not element.heading:
            lengths[group_key(element)] += len(text.strip())
    return lengths


def _truncate_at_comments(blocks: list[Block]) -> list[Block]:
    """Truncate at a comment section heading if prose precedes it and no other heading follows."""
    end = len(blocks)
    for index in reversed(
        [index for index, block in enumerate(blocks) if block.is_heading]
    ):
        if not _COMMENTS_HEADING.fullmatch(blocks[index].text):
            break
        end = index
    max_priority = max((block.claim for block in blocks), default=0)
    has_prose = any(
        len(block.text) - block.link_chars >= _MIN_PROSE_CHARS
        for block in blocks[:end]
        if block.claim == max_priority and not block.is_heading
    )
    return blocks[:end] if has_prose else blocks


def _iter_visible_runs(page: str) -> Iterator[_TextRun]:
    """Yield text runs, skipping hidden elements and boilerplate tags."""
    stack, open_tags = [_Element()], Counter()

    def close_tag(tag: str) -> None:
        target_count = open_tags[tag] - 1
        while open_tags[tag] > max(target_count, 0):
            open_tags[stack.pop().tag] -= 1

    block_index = position = 0
    for markup in _MARKUP.finditer(f"{page}<!>"):
        tag = (markup["tag"] or "").lower()
        text = page[position : markup.start()] + " " * (tag == "br")
        if text and not stack[-1].is_furniture:
            yield _TextRun(block_index, _decode_entities(text), stack[-1])
        position = markup.end()
        block_index += tag in _BLOCK_TAGS
        if markup["end"] or tag in _SIBLING_CLOSED_TAGS and stack[-1].tag == tag:
            close_tag(tag)
        if tag and not markup["end"]:
            if tag in _BLOCK_TAGS:
                close_tag("p")
            if tag not in _VOID_TAGS and not _is_self_closing(markup["rest"]):
                element = _build_child_element(stack[-1], tag, markup["rest"], position)
                stack.append(element)
                open_tags[tag] += 1
                if tag == "h1" and not (
                    element.claim or element.is_furniture or element.named
                ):
                    _mark_headline_container(stack)


def _mark_headline_container(stack: list[_Element]) -> None:
    for depth in reversed(range(len(stack))):
        stack[depth] = stack[depth]._replace(claim=HEADLINE_PRIORITY)
        if stack[depth].tag in _CONTAINER_TAGS:
            break


def _decode_entities(text: str) -> str:
    # Python refuses to parse integers with thousands of digits; they are invalid code points anyway.
    return html.unescape(re.sub(r"&#\d{99,};?", "�", text)) if "&" in text else text


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _build_child_element(
    parent: _Element, tag: str, attributes: str, element_id: int
) -> _Element:
    is_boilerplate, has_boilerplate_name, is_header, priority = _classify_element(
        tag, attributes
    )
    # Keep an article's header, which holds its headline. Some sites wrap the whole page in a form.
    is_boilerplate |= is_header and parent.claim <= HEADLINE_PRIORITY
    resets_boilerplate = tag == "main" or tag == "article" and parent.tag == "form"
    return _Element(
        tag,
        is_furniture=is_boilerplate or parent.is_furniture and not resets_boilerplate,
        is_link=parent.is_link or tag == "a" and "href" in attributes.lower(),
        heading=(
            tag
            if tag in _HEADING_TAGS
            else "" if tag in _BLOCK_TAGS else parent.heading
        ),
        claim=max(parent.claim, priority),
        container=(
            parent.container_of_children if tag in _BLOCK_TAGS else parent.container
        ),
        container_of_children=(
            element_id if tag in _CONTAINER_TAGS else parent.container_of_children
        ),
        named=(
            element_id
            if has_boilerplate_name
            else 0 if resets_boilerplate else parent.named
        ),
        article=element_id if tag == "article" else parent.article,
    )


@lru_cache(maxsize=256)
def _classify_element(tag: str, attributes: str) -> tuple[bool, bool, bool, int]:
    """Return ``(is_boilerplate, has_boilerplate_name, is_header, priority)`` for an element."""
    if tag in ("html", "body"):
        return False, False, False, 0
    attrs = {
        name.lower(): _CAMEL_CASE_BOUNDARY.sub("-", value.strip("\"'")).lower()
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    word_sets = (set(re.findall("[a-z]+", name)) for name in names)
    words = set().union(*(words for words in word_sets if not words & _LAYOUT_WORDS))
    is_hidden = "hidden" in attrs or bool(
        _INVISIBLE_STYLE.search(attrs.get("style", ""))
    )
    has_boilerplate_name = not words.isdisjoint(_BOILERPLATE_WORDS)
    candidates = [f"<{tag}>", *names] if tag in _CONTAINER_TAGS else []
    ranked = enumerate(_CONTENT_PRIORITY_PATTERNS, HEADLINE_PRIORITY + 1)
    priorities = (
        rank for rank, pattern in ranked if any(map(pattern.fullmatch, candidates))
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or is_hidden
    return (
        is_boilerplate,
        has_boilerplate_name,
        "header" in {tag, *words},
        max(priorities, default=0),
    )
