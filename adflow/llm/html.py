"""The main text of web pages by minimum cut.

A page is cut into blocks of text. A classifier of simple signs gives each block a cost for being
called content and one for being called boilerplate; they are its capacities to the two terminals
of a graph. Edges between neighbours, and stronger ones between blocks of one parent, make it costly
to part them. The minimum cut is the cheapest labelling of all blocks together.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))""",
    re.S,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is never text of the page.
SILENT = {"script", "style", "title", "noscript", "template", "textarea", "select", "button", "svg", "iframe", "object", "annotation", "canvas", "video", "audio"}
# Those of them that take all that follows if they are never closed; without an end tag the others hide nothing.
RAW = {"script", "style", "title", "textarea", "iframe"}
# Elements that stay inside the line they stand in; all others begin and end blocks.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr "
    "math semantics mrow mi mn mo ms mtext mspace mstyle mfrac msqrt mroot msub msup msubsup munder mover munderover mpadded".split()
)
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr", "br"}
# Elements that end an open paragraph, item or cell of the same kind when they begin.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Evidence for (above 0) or against content that an element gives to all blocks in it.
BY_TAG = {"article": 4.0, "main": 3.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "menu": -8.0, "dialog": -8.0, "header": -4.0}
BY_WORD = dict.fromkeys(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "popup modal overlay newsletter subscribe signup login menu nav navbar navigation breadcrumb breadcrumbs sidebar footer "
    "masthead toolbar share sharing social related recommended comment comments reply replies disqus respond pagination pager "
    "widget copyright search complementary contentinfo alert".split(),
    -8.0,
) | dict.fromkeys("article content story entry post main".split(), 1.5)
# Against content too, but often around a whole page.
FORM = -8.0
# Words of what readers write, which can be longer than the text they write about.
DISCUSSION = {"comment", "comments", "reply", "replies", "disqus", "respond"}


@dataclass
class Block:
    text: str
    parent: int
    evidence: float
    linked: float
    doubts: tuple[Doubt, ...] = ()


@dataclass(eq=False)
class Doubt:
    """A form, or an element whose class, id or role has a word of boilerplate.

    A form can hold a whole page. A word can also say what stands beside the text ("has-sidebar") or
    what it is about ("category-search"). So it doesn't count if the element holds more than ``most`` of all that
    would be content without such words. Half is enough around an article or main element, unless
    the word is one of discussion.
    """

    evidence: float
    discussion: bool
    most: float = 0.9
    held: float = 0.0


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, with what their elements say about them."""
    out: list[Block] = []
    text: list[str] = []
    linked = size = 0
    in_link = False
    stack: list[tuple[str, int, float, tuple[Doubt, ...]]] = [("", 0, 0.0, ())]
    elements = 0
    unclosed: set[str] = set()

    def end_block() -> None:
        nonlocal linked, size, in_link
        if size and (whole := " ".join(unescape("".join(text)).split())):
            out.append(Block(whole, *stack[-1][1:3], linked / size, stack[-1][3]))
        text.clear()
        linked = size = 0
        in_link = False

    at = 0
    while at < len(html):
        found = _MARKUP.search(html, at)
        piece = html[at : found.start() if found else len(html)]
        if piece:
            text.append(piece)
            letters = len(piece.strip())
            size += letters
            linked += letters * in_link
        if not found:
            break
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name in SILENT:
            if not found[1] and not found[3].endswith("/>") and name not in unclosed:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                if end or name in RAW:
                    at = end.end() if end else len(html)
                else:
                    unclosed.add(name)
            continue
        if name in INLINE:
            if name == "a":
                in_link = not found[1]
            elif name == "br":
                text.append(" ")
            continue
        end_block()
        if found[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth:
                del stack[depth:]
            continue
        if stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(name, ()):
            stack.pop()
        if name in VOID:
            continue
        elements += 1
        evidence = BY_TAG.get(name, 0.0)
        if name == "header" and any(tag in ("article", "main") for tag, *_ in stack):
            evidence = 0.0  # a heading of the article, not of the page
        doubts = stack[-1][3]
        if name == "form":
            doubts += (Doubt(FORM, False),)
        if name not in ("html", "body"):
            words = {w.lower() for names in _NAMES.findall(found[3]) for w in _WORD.findall("".join(names))}
            said = {BY_WORD[w] for w in words & BY_WORD.keys()}
            good = max({0.0} | said)
            evidence += good
            if said and min(said) < 0:
                doubts += (Doubt(min(said) - good, bool(words & DISCUSSION)),)
        if name in ("article", "main"):
            for doubt in doubts:
                doubt.most = 0.9 if doubt.discussion else 0.5
        stack.append((name, elements, stack[-1][2] + evidence, doubts))
    end_block()
    weigh_doubts(out)
    return out


def weigh_doubts(found: list[Block]) -> None:
    """Add to each block's evidence what the words of its elements say, where they count."""
    worth = [max(0.0, content_score(block)) * len(block.text) for block in found]
    for block, value in zip(found, worth, strict=True):
        for doubt in block.doubts:
            doubt.held += value
    total = sum(worth)
    for block in found:
        block.evidence += sum(d.evidence for d in block.doubts if d.held <= d.most * total)


def content_score(block: Block) -> float:
    """Above 0: likelier content. Long text with few links is; so is what its elements say."""
    return block.evidence + min(len(block.text), 300) / 150 - 0.5 - 3.0 * block.linked


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes the cheapest cut leaves on the side of the source (scores above 0).

    A node whose score outweighs all its edges is on its own side in any cheapest cut. Its edges then
    only pull at its neighbours' scores, which may settle them too. What is left falls into parts, and
    flows are sought in each part alone.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), weight in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    scores, side, waiting = list(scores), [False] * len(scores), list(range(len(scores)))
    open_ = set(waiting)
    while waiting:
        k = waiting.pop()
        if k in open_ and abs(scores[k]) > sum(near[k].values()) + 1e-9:
            open_.remove(k)
            side[k] = scores[k] > 0
            for other, weight in near[k].items():
                scores[other] += weight if side[k] else -weight
                del near[other][k]
                waiting.append(other)
    while open_:
        part = [open_.pop()]
        for k in part:
            found = near[k].keys() & open_
            part += found
            open_ -= found
        place = {k: i for i, k in enumerate(part)}
        inside = {(place[a], place[b]): weight for a in part for b, weight in near[a].items() if a < b}
        for k, content in zip(part, flow_cut([scores[k] for k in part], inside), strict=True):
            side[k] = content
    return side


def flow_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The same by flows along shortest paths, in time up to the square of the nodes."""
    n = len(scores)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for k, score in enumerate(scores):
        a, b = (source, k) if score > 0 else (k, sink)
        room[a][b], room[b][a] = abs(score), 0.0
    for (a, b), weight in edges.items():
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    while True:
        came, waiting = {source: source}, deque([source])
        while waiting and sink not in came:
            a = waiting.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in came:
                    came[b] = a
                    waiting.append(b)
        if sink not in came:
            return [k in came for k in range(n)]
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(html: str, neighbours: float = 0.3, siblings: float = 0.7) -> str:
    """The content blocks of a page, joined by line breaks."""
    found = blocks(html)
    edges: dict[tuple[int, int], float] = {}
    last_of: dict[int, int] = {}
    for k, block in enumerate(found):
        if k:
            edges[k - 1, k] = neighbours
        if block.parent in last_of:
            pair = last_of[block.parent], k
            edges[pair] = edges.get(pair, 0.0) + siblings
        last_of[block.parent] = k
    content = minimum_cut([content_score(b) for b in found], edges)
    return "\n".join(b.text for b, keep in zip(found, content, strict=True) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, from its whole ``html``.

    The text is empty if the page has none or is null. Other columns are ignored, whatever their
    names; rows need not be unique.
    """
    id_type = pages.select("page_id").schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    given = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    return given.mapInArrow(run, f"page_id {id_type}, url string, text string")
