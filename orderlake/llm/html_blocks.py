"""Leaf blocks of HTML pages: runs of text between block-level tags, with what stands around them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: A comment, a tag with its attributes, or another declaration.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>""",
    re.DOTALL,
)
#: The same where a quote was never closed: a tag ends at the next bracket.
UNQUOTED = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>|<[!?/][^>]*+>", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
#: Names of what an element is about rather than what it is, such as the topics of an article.
TOPIC = re.compile(r"\b(category|tag|tags|post|page|author|format|topic|term|type|status)-[^\s\"']+", re.IGNORECASE)

#: Tags within a line of text; all others end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Tags without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is no text of the page; the first group's content has no tags either.
RAW = frozenset("script style textarea title noscript iframe".split())
HIDDEN = frozenset("head template svg math select button object".split())
#: What may stand in a head; anything else ends it, as its closing tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
#: Elements in which a tag that ends in a slash has no content.
FOREIGN = frozenset("svg math".split())
#: Tags that a later one of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


@dataclass(frozen=True)
class Block:
    """A block's text, the characters of it inside links, and the features of its ancestors."""

    text: str
    linked: int
    around: frozenset[str]


def tag_features(tag: str, attributes: str) -> frozenset[str]:
    """A tag's name and the words of its class, id and role.

    Names on the page as a whole say which parts it has, not what a block is, so they don't count.
    """
    found = {f"<{tag}>"}
    if tag not in ("html", "body"):
        for value in NAMED.findall(attributes):
            found.update(WORD.findall(TOPIC.sub(r"\1", html.unescape(value)).lower()))
    return frozenset(found)


def next_markup(page: str, at: int, last: int, pattern: re.Pattern) -> tuple[re.Match | None, re.Pattern]:
    """The next tag or comment, and the pattern to go on with. ``last`` is where the last bracket closes.

    Each place is tried once. A tag that only fails for an open quote would read on to the end of the page, and so
    would all later ones; from there on, quotes are ignored.
    """
    while (at := page.find("<", at)) >= 0:
        if at > last and not page.startswith("<!--", at):
            at = page.find("<!--", at)
            return (pattern.match(page, at) if at >= 0 else None), pattern
        found = pattern.match(page, at)
        if not found and pattern is MARKUP and page[at + 1 : at + 2].isalpha() | page.startswith("</", at):
            found = UNQUOTED.match(page, at)
            pattern = UNQUOTED if found else pattern
        if found:
            return found, pattern
        at += 1
    return None, pattern


def leaf_blocks(page: str | None) -> list[Block]:
    """All blocks of a page in order, those without text left out; none for a null page.

    Character references are decoded, and white space inside a block becomes one space. Text of scripts,
    styles and other hidden elements isn't part of any block. Tags may be unclosed or misplaced.
    """
    page = page or ""
    blocks: list[Block] = []
    own: dict[tuple[str, str], frozenset[str]] = {}
    joined: dict[tuple[frozenset[str], frozenset[str]], frozenset[str]] = {}
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    open_tags: dict[str, int] = {}
    hidden = links = linked = at = 0
    parts: list[str] = []

    def end_block() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                blocks.append(Block(text, linked, stack[-1][1]))
            parts.clear()
        linked = 0

    def close(tag: str) -> None:
        nonlocal hidden, links
        while True:
            last, _ = stack.pop()
            open_tags[last] -= 1
            hidden -= last in HIDDEN
            links -= last == "a"
            if last == tag:
                return

    last, pattern = page.rfind(">"), MARKUP
    while at < len(page):
        found, pattern = next_markup(page, at, last, pattern)
        text = page[at : found.start() if found else len(page)]
        if stack[-1][0] == "head" and text.strip():
            close("head")
        if text and not hidden:
            parts.append(text)
            linked += len(text) if links else 0
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            end_block()
        if stack[-1][0] == "head" and not found[1] and tag not in IN_HEAD:
            close("head")
        if found[1]:
            if open_tags.get(tag):
                close(tag)
        elif found[3].endswith("/") and (tag in FOREIGN or any(map(open_tags.get, FOREIGN))):
            continue
        elif tag in RAW:
            # Up to the closing tag, whatever looks like a tag is content.
            ends = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = page.find(">", ends.end()) + 1 if ends and ends.end() <= last else len(page)
        elif tag not in VOID:
            if tag in SELF_CLOSING and stack[-1][0] == tag:
                close(tag)
            features = own.get((tag, found[3]))
            if features is None:
                features = own[tag, found[3]] = tag_features(tag, found[3])
            # Nested equal tags share one set, so deep pages stay cheap.
            key = (stack[-1][1], features)
            if key not in joined:
                joined[key] = key[0] if features <= key[0] else key[0] | features
            stack.append((tag, joined[key]))
            open_tags[tag] = open_tags.get(tag, 0) + 1
            hidden += tag in HIDDEN
            links += tag == "a"
    end_block()
    return blocks
