"""Main text of web pages by differencing with the page of the nearest url.

Pages of one host share their menus, notices and footers.  Pages are sorted by host and
url path, each page is paired with the neighbour whose path agrees with its own for
longest, and the text lines of both are aligned by their longest common subsequence.
Lines in the alignment belong to the site, not to the page, and go.

Differencing alone cannot tell a sentence that two articles share from a footer, or a unique
advert from a paragraph, so markup corrects it where it is clear:

* text in scripts, styles, menus, page headers, footers, sidebars, forms, or in elements
  whose class, id or role names an advert, a notice, comments and the like, is dropped, with
  any articles inside; such a name says nothing if the element is or holds the page's own
  article.  That is one outside such elements, or if there is none, the longest, first of
  those that are not among comments;
* if a page marks its article (``article`` or ``main``), exactly the text inside stays, unless
  differencing shows that the marks are around a part of the site: all lines inside are shared
  with the neighbour, and a paragraph of the page's own stands outside;
* otherwise the other lines stay unless they are shared with the neighbour.

A page with mostly the same paragraphs is a copy and says nothing about the site, so the
nearest page before or after it that is no copy is the neighbour.

White space inside a block becomes one space, character references are decoded, and blocks
are joined by an empty line.  Null and empty pages, and pages without text, give an empty
text.  Urls may be null or repeated.  Very long pages are parsed by one task each, and aligning
two pages takes memory for the square root of one page's lines times the lines of the other.
"""

from __future__ import annotations

import html
import json
import math
import os.path
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored

# Elements without content of their own, elements that start a new block of text, and
# elements that never hold main text.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead title tr ul""".split())
NOISE = frozenset("""title nav footer aside form menu button select option label dialog iframe object audio video
    canvas map""".split())
# Words in class, id and role that mark such parts.
NOISE_NAMES = frozenset("""ad ads adsbygoogle advert advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu menubar modal nav navbar
    navigation newsletter notice pagination popup promo promotion related replies reply respond search share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split())

# Names of parts whose articles are replies to the page's own.
REPLIES = frozenset("comment comments disqus replies reply respond".split())
# Names that tell how a page is laid out, such as has-sidebar or comments-open, not what a part holds.
_LAYOUT = re.compile(r"(?:^|--|__)(?:has|no|with|without)[_-]|[_-](?:open|closed|enabled|disabled)$")

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>
    |<[a-z/!?][^>]*(?:>|\Z)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)|display\s*:\s*none""", re.I)


# Bytes from which a line counts as a paragraph; entries of menus and footers are shorter.
PARAGRAPH = 80


class Line(NamedTuple):
    text: str
    main: bool


@dataclass
class _Mark:
    """An article or main element: the parts around it that are noise by name, and the length of its text."""

    article: bool = False
    replies: bool = False
    around: tuple[int, ...] = ()
    length: int = 0

    def rank(self) -> tuple[bool, bool, int]:
        return self.article and not self.around and self.length > 0, not self.replies, self.length


class _Open(NamedTuple):
    name: str
    noise: bool
    main: bool
    article: bool = False
    named: tuple[int, ...] = ()  # the elements around, itself included, that are noise by name
    replies: bool = False
    mark: _Mark | None = None  # the innermost article or main around


def _names(attributes: str) -> set[str]:
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().split()
    return {word for name in names if not _LAYOUT.search(name) for word in re.split("[_-]+", name)}


def _opened(name: str, attributes: str, outer: _Open, at: int) -> _Open:
    noise = outer.noise or name in NOISE or (name == "header" and not outer.main)
    named, replies, marks = outer.named, outer.replies, name in ("article", "main")
    if attributes and not noise and name not in ("html", "body"):
        noise = bool(_HIDDEN.search(attributes))
        if not marks or outer.article:
            words = _names(attributes)
            if not NOISE_NAMES.isdisjoint(words):
                named = (*named, at)
            replies = replies or not REPLIES.isdisjoint(words)
    return _Open(name, noise, outer.main or marks, outer.article or name == "article", named, replies, outer.mark)


def lines(page: str) -> list[Line]:
    """Text lines outside parts that the markup names as noise, in page order."""
    out: list[tuple[list[tuple[str, tuple[int, ...]]], bool]] = []
    pending: list[tuple[str, tuple[int, ...]]] = []
    stack = [_Open("", False, False)]
    marks = [_Mark()]

    def add(text: str) -> None:
        inner = stack[-1]
        if not inner.noise and text:
            pending.append((text, inner.named))
            if inner.mark and inner.mark.around == inner.named:
                inner.mark.length += len(text.strip())

    def finish() -> None:
        if pending:
            out.append((pending.copy(), stack[-1].main))
            pending.clear()

    at = 0
    for tag in _MARKUP.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name in BLOCKS:
            finish()
        elif name == "br":
            pending.append((" ", ()))
        if not name or name in VOID:
            continue
        if tag["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                del stack[depth:]
        elif name == "body":
            stack[1:] = [_opened(name, "", stack[0], at)]
        elif not tag["attributes"].endswith("/"):
            if name in ("p", "li") and stack[-1].name == name:
                stack.pop()
            outer = stack[-1]
            inner = _opened(name, tag["attributes"], outer, at)
            if name in ("article", "main") and not inner.noise and not outer.article:
                marks.append(_Mark(name == "article", outer.replies, outer.named))
                inner = inner._replace(mark=marks[-1])
            stack.append(inner)
    add(page[at:])
    finish()
    holders = set(max(marks, key=_Mark.rank).around)  # elements named as noise that hold the page's own article
    texts = ((" ".join(html.unescape("".join(t for t, named in parts if holders.issuperset(named))).split()), main)
             for parts, main in out)
    return [Line(text, main) for text, main in texts if text]


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``.

    A row of the alignment table is one integer: a bit of it is 0 where the subsequence grows
    with that line of ``b``.  Few rows are kept; those between are computed again on the way back.
    """
    start = len(os.path.commonprefix([a, b]))
    end = len(os.path.commonprefix([a[start:][::-1], b[start:][::-1]]))
    found = {*range(start), *range(len(a) - end, len(a))}
    both = set(a[start:len(a) - end]) & set(b[start:len(b) - end])
    x = [i for i in range(start, len(a) - end) if a[i] in both]
    y = [t for t in b[start:len(b) - end] if t in both]
    places: dict[str, int] = defaultdict(int)
    for j, line in enumerate(y):
        places[line] |= 1 << j
    full = (1 << len(y)) - 1

    def rows(row: int, lines: list[int]) -> Iterator[int]:
        yield row
        for i in lines:
            grows = row & places[a[i]]
            row = ((row + grows) | (row - grows)) & full
            yield row

    step = math.isqrt(len(x)) + 1
    blocks = [(full, x[:step])]
    while len(blocks) * step < len(x):
        for row in rows(*blocks[-1]):
            pass
        blocks.append((row, x[len(blocks) * step:(len(blocks) + 1) * step]))
    j = len(y)
    for row, block in reversed(blocks):
        table, i = list(rows(row, block)), len(block)
        while i and j:
            if table[i] >> (j - 1) & 1:
                j -= 1
                continue
            i -= 1
            if table[i] >> (j - 1) & 1:
                found.add(block[i])
                j -= 1
    return found


def _is_paragraph(line: str) -> bool:
    return len(line.encode()) >= PARAGRAPH


def copied(own: list[str], other: list[str]) -> bool:
    """Whether two pages have mostly the same paragraphs, or lines if neither has a paragraph."""
    a, b = (Counter(filter(_is_paragraph, page)) for page in (own, other))
    if not a and not b:
        a, b = Counter(own), Counter(other)
    return 2 * (a & b).total() > max(a.total(), b.total())


def own_text(own: list[str], article: list[int], neighbour: list[str]) -> str:
    """Text of a page, given the places of its marked lines and the lines of the nearest page that is no copy of it."""
    shared = common_lines(own, neighbour)
    found = [i for i in range(len(own)) if i not in shared]
    if article and not (shared.issuperset(article) and any(_is_paragraph(own[i]) for i in found)):
        found = article
    return "\n\n".join(own[i] for i in found)


class _Packed(NamedTuple):
    """A page with its lines compressed, as it is dealt and while it waits."""

    host: str
    path: str
    lines: bytes

    def page(self) -> _Page:
        return _Page(self.host, self.path, *json.loads(zlib.decompress(self.lines)))


class _Page(NamedTuple):
    host: str
    path: str
    lines: list[str]
    article: list[int]  # places of the lines inside a marked article


def _written(page: _Page | None) -> str | None:
    return page and json.dumps(page, ensure_ascii=False)


def _read(page: str | None) -> _Page | None:
    return _Page(*json.loads(page)) if page else None


def _turns(page: _Page, other: _Page) -> bool:
    """Whether a run of copies ends between two pages in a row."""
    return other.host != page.host or not copied(page.lines, other.lines)


def _text(page: _Page, before: _Page | None, after: _Page | None) -> str:
    near = [p for p in (before, after) if p and p.host == page.host and not copied(page.lines, p.lines)]
    nearest = max(near, key=lambda p: len(os.path.commonprefix([p.path, page.path])), default=None)
    return own_text(page.lines, page.article, nearest.lines if nearest else [])


def _frames(rows: Iterator[dict]) -> Iterator[pd.DataFrame]:
    while some := list(islice(rows, 200)):
        yield pd.DataFrame(some)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All pages with their lines, compressed because every text is dealt and then stored."""

    def rows() -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_dict("records"):
                found = lines(row.pop("html") or "")
                parsed = [line.text for line in found], [i for i, line in enumerate(found) if line.main]
                yield {**row, "lines": zlib.compress(json.dumps(parsed, ensure_ascii=False).encode(), level=1)}

    return _frames(rows())


def _difference(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of the pages.  Those of one range arrive in url order, and each waits for the next that is no copy.

    A page whose neighbour before or after lies in another range is left ``open``, with what
    is known of ``[page, before, after]``.  One more row has the range's ``edge``: its first and
    last page, the last before the last run of copies and the first after the first run.
    Copies in a row with the very same lines share them in memory while they wait.
    """
    part = TaskContext.get().partitionId()

    def pages() -> Iterator[tuple[dict, _Packed | None]]:
        last = b""
        for batch in batches:
            for row in batch.to_dict("records"):
                own = row.pop("lines")
                last = last if own == last else own
                yield row, _Packed(row.pop("host"), row.pop("path"), last)
        yield {}, None

    def rows() -> Iterator[dict]:
        first = last = earlier = later = None
        ids: dict = {}
        waiting: list[tuple[dict, _Packed]] = []
        for rest, packed in pages():
            page = packed and packed.page()
            if last and (page is None or _turns(last, page)):
                for own, held in waiting:
                    waits, known = held.page(), earlier and page
                    yield {**own, "part": part, "text": _text(waits, earlier, page) if known else None, "edge": None,
                           "open": None if known else [_written(p) for p in (waits, earlier, page)]}
                waiting = []
                if page:
                    earlier, later = last, later or page
            if page:
                waiting.append((rest, packed))
                first, last, ids = first or page, page, rest
        if last:
            edge = [_written(p) for p in (first, last, earlier, later)]
            yield {**ids, "part": part, "text": None, "edge": edge, "open": None}

    return _frames(rows())


def _beyond(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each range the nearest page ``beyond`` its ``entry`` page that is no copy of it.

    Ranges come in the order of walking; ``turn`` is the last page before the run of copies at
    the ``exit``, or null if the whole range is one run.
    """

    def rows() -> Iterator[dict]:
        last = earlier = None
        for batch in batches:
            for row in batch.to_dict("records"):
                beyond = last if last and _turns(_read(row["entry"]), last) else earlier
                yield {"part": row["part"], "beyond": _written(beyond)}
                last, earlier = _read(row["exit"]), _read(row["turn"]) or beyond

    return _frames(rows())


def _close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_dict("records"):
                page, before, after = row.pop("open")
                around = _read(before or row.pop("before")), _read(after or row.pop("after"))
                yield {"page_id": row["page_id"], "url": row["url"], "text": _text(_read(page), *around)}

    return _frames(rows())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page of ``pages(page_id, url, html)``.

    Pages are dealt by ranges of host and path, so a host of any size is spread over tasks.
    Pages at the border of a range get their neighbour from the ranges around it, so the
    texts do not depend on where the borders lie.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1)
    kept = f"page_id {dict(pages.dtypes)['page_id']}, url string"
    texts = f"{kept}, text string"
    keyed = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
    parsed = keyed.mapInPandas(_parse, f"{kept}, host string, path string, lines binary")
    order = ["host", "path", "url", "page_id"]
    dealt = parsed.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(dealt.mapInPandas(_difference, f"{texts}, part int, edge array<string>, open array<string>"), "texts",
                   compression="zstd")

    edges = found.where(F.col("edge").isNotNull())

    def beyond(name: str, walk, entry: int, exit: int, turn: int) -> DataFrame:
        places = {"entry": entry, "exit": exit, "turn": turn}
        ranges = edges.select("part", *[F.col("edge")[i].alias(n) for n, i in places.items()])
        walked = ranges.repartition(1).sortWithinPartitions(walk("part"))
        return walked.mapInPandas(_beyond, "part int, beyond string").withColumnRenamed("beyond", name)

    around = beyond("before", F.asc, 0, 1, 2).join(beyond("after", F.desc, 1, 0, 3), "part")
    left = found.where(F.col("open").isNotNull()).select("page_id", "url", "part", "open").join(around, "part")
    others = found.where(F.col("text").isNotNull()).select("page_id", "url", "text")
    return others.unionAll(left.mapInPandas(_close, texts))
