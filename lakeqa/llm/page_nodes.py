"""Block elements of a web page as a tree, with the features that tell text from furniture."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

#: Comments, tags and declarations. Quotes count only after "=", and what is left open ends with the page, so no text is read twice.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S)
NAMING = re.compile(r"(?:class|id|role|itemprop|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Their content is no text of the page. In RAW ones it is not even markup, up to the end tag.
RAW = frozenset("script style title textarea iframe".split())
DROPPED = frozenset("noscript template svg object select button".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta q s samp small source span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("hr area base col embed param track".split())
#: What a start tag ends when it is still open.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
BODY_WORDS = frozenset("article body content entry main post prose story text".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement alert banner bar breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright disqus footer form gdpr header login masthead menu nav navbar navigation newsletter notice pagination popup promo promoted related reply respond search secondary share sharing sidebar signup social sponsor sponsored subscribe tags toolbar top widget".split()
)
FURNITURE_TAGS = frozenset("aside dialog footer form header menu nav".split())
#: Inside these an item or cell is their own, not one of a list or table further out.
HOLDERS = frozenset("ul ol menu dl table".split())
FEATURES = 15


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    words: frozenset[str]
    blocks: list[int] = field(default_factory=list)
    children: int = 0
    chars: int = 0
    link_chars: int = 0
    paragraphs: int = 0


def _ends_dropped(tag: str, ending: bool, dropped: list[str], around: list[str]) -> bool:
    """Whether a tag ends the skipped element ``dropped[0]`` that lacks its end tag.

    The end of an element around it does, and so does the next item or cell after the one
    it stands in, or the next button or select.
    """
    if ending:
        return tag not in dropped and tag in around
    if tag in ("button", "select") and tag == dropped[0]:
        return True
    return tag in ENDS and bool(around) and around[-1] in ENDS[tag] and HOLDERS.isdisjoint(dropped)


def parse_page(html: str) -> tuple[list[Node], list[str]]:
    """Nodes in page order (parents first, the root at 0) and the text blocks they own.

    Script, style, comments, buttons and the like are skipped; an element left open ends
    with its parent, and an end tag without a start is ignored. Only script, style, title,
    textarea and iframe reach to their end tag whatever comes before it. References are
    decoded and white space inside a block becomes one space.
    """
    nodes, blocks, stack, pending = [Node("", -1, 0, frozenset())], [], [0], []
    at, links = 0, 0
    dropped: list[str] = []  # the skipped element that is open, and what is open in it

    def close_block() -> None:
        text = " ".join(unescape("".join(t for t, _ in pending)).split())
        if text:
            node = nodes[stack[-1]]
            node.blocks.append(len(blocks))
            blocks.append(text)
            node.chars += len(text)
            node.link_chars += min(len(text), sum(len(t) for t, linked in pending if linked))
            node.paragraphs += len(text) > 80
        pending.clear()

    while match := TAG.search(html, at):
        if match.start() > at and not dropped:
            pending.append((html[at : match.start()], links > 0))
        at = match.end()
        if not match[2]:
            continue
        tag, ending = match[2].lower(), bool(match[1])
        if tag in INLINE:
            if tag == "a":
                links = 0 if ending else 1
            elif tag == "br" and not dropped:
                pending.append((" ", False))
            continue
        if tag in RAW and not (ending or match[3].endswith("/")):
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if tag in RAW or tag == "head":
            continue
        if dropped and _ends_dropped(tag, ending, dropped, [nodes[n].tag for n in stack[1:]]):
            dropped.clear()
        if dropped or tag in DROPPED:
            if not ending and tag not in VOID and not match[3].endswith("/"):
                dropped.append(tag)
            elif ending and tag in dropped:
                while dropped.pop() != tag:
                    pass
            continue
        close_block()
        if ending:
            if any(nodes[n].tag == tag for n in stack[1:]):
                while nodes[stack.pop()].tag != tag:
                    pass
            continue
        ends = ENDS.get(tag, {"p"})
        while nodes[stack[-1]].tag in ends:
            stack.pop()
        if tag in VOID:
            continue
        named = " ".join(NAMING.findall(match[3])) if match[3] else ""
        nodes.append(Node(tag, stack[-1], len(stack), frozenset(w.lower() for w in WORD.findall(named))))
        nodes[stack[-1]].children += 1
        stack.append(len(nodes) - 1)
    if not dropped:
        pending.append((html[at:], False))
    close_block()
    return nodes, blocks


def node_features(nodes: list[Node]) -> list[list[float]]:
    """``FEATURES`` numbers per node: its text density and links, names, depth, siblings and ancestors."""
    chars, links, paragraphs = ([getattr(n, k) for n in nodes] for k in ("chars", "link_chars", "paragraphs"))
    for i in range(len(nodes) - 1, 0, -1):
        for sums in (chars, links, paragraphs):
            sums[nodes[i].parent] += sums[i]
    out: list[list[float]] = []
    for i, node in enumerate(nodes):
        above = out[node.parent] if i else [0.0] * FEATURES
        up = max(node.parent, 0)
        body = len(node.words & BODY_WORDS) + (node.tag in ("article", "main"))
        furniture = len(node.words & FURNITURE_WORDS) + (node.tag in FURNITURE_TAGS)
        values = (
            body,
            furniture,
            max(above[2], body),
            max(above[3], furniture),
            node.tag in ("p", "pre", "blockquote"),
            node.tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
            node.tag in ("li", "ul", "ol"),
            node.depth,
            min(chars[i], 5000),
            links[i] / (chars[i] + 1),
            chars[i] / (chars[0] + 1),
            paragraphs[i],
            nodes[up].children,
            links[up] / (chars[up] + 1),
            chars[up] / (nodes[up].children + 1),
        )
        out.append([float(v) for v in values])
    return out
