"""Main text of web pages, through wrappers learned from each host's own pages.

Pages of one host share a template.  Each page is read as a stream of block
tags and texts, and the streams of a host are aligned one after the other:
where a page repeats the group before, the group becomes repeated; where it
has more or fewer groups, they become optional; and texts become slots.  The
result is a wrapper, a regular expression without alternatives, for example
``<article><h1>#</h1>(<p>#</p>)+</article>``.  Its slots are then labelled as
main text or not, once per host, and every page is read through its host's
wrapper.

Every page counts.  Each task merges the shapes of its own pages into one
partial wrapper per host, and partial wrappers are merged in steps, so no task
holds the pages or all the shapes of a host.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotale.session import run_dir

# Groups that the partial wrappers of a host are merged in before these are merged into one.
MERGE_GROUPS = 64

# Wrappers that a task holds unpacked.
OPEN_WRAPPERS = 1000

# Tags inside a line of text; they are no structure.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr "
    "math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle "
    "svg g text tspan path".split()
)
# Elements without end tag, and elements whose content is no markup or never shown.  A head may end without its tag;
# all it can hold is hidden or void by itself, so only its tags are passed over.
VOID = frozenset("area base col embed head hr input link meta param source track".split())
HIDDEN = frozenset("script style noscript template textarea title iframe annotation canvas select".split())
# Hidden elements whose content is no markup: without an end tag they last to the end of the page.
RAW = frozenset("script style textarea title iframe".split())
# Elements that end an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Elements and names in class, id or role that mark what is not the article.  A part of a name, such as the sidebar of
# no-sidebar, marks only what holds no article; such marks begin with a tilde.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog button fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer login menu "
    "modal nav navbar navigation newsletter notice pagination popup promo promoted related respond replies search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_WORDS = frozenset(("article", "main"))
PART = "~"
# Elements that hold the article whatever their names say, but for an article that is named, say, comment.
HOLDERS = frozenset(("html", "body", "main"))

# Blocks nested deeper than this count as parts of the block at this depth; their texts keep their places.
MAX_DEPTH = 100
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)", re.DOTALL
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_HOST = re.compile(r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", re.IGNORECASE)

TEXT = "#"


@dataclass
class Block:
    """An element of a page, or of a wrapper: its name with marks, and what it holds in order."""

    name: str
    inside: list["Block"] = field(default_factory=list)
    text: str = ""
    optional: bool = False
    repeated: bool = False
    main: bool | None = None  # None until labelled

    def packed(self) -> list:
        """The shape for transport: nested lists of names and flags."""
        flags = self.optional + 2 * self.repeated + 4 * bool(self.main)
        return [self.name, flags, [b.packed() for b in self.inside]]

    @staticmethod
    def unpacked(shape: list) -> "Block":
        name, flags, inside = shape
        return Block(name, [Block.unpacked(s) for s in inside], "", bool(flags & 1), bool(flags & 2), bool(flags & 4))

    def expression(self) -> str:
        """The wrapper as a regular expression over tags, with ``#`` for text slots."""
        inner = "".join(b.expression() for b in self.inside)
        own = TEXT if self.name == TEXT else f"<{self.name}>{inner}</{self.name.split('.')[0]}>"
        mark = {(True, True): "*", (True, False): "?", (False, True): "+"}.get((self.optional, self.repeated), "")
        return f"({own}){mark}" if mark else own


def host_of(url: str | None) -> str:
    """The host of an address in lower case; empty when there is none."""
    match = _HOST.match(url or "")
    return match[1].lower() if match else ""


def read_page(html: str | None) -> Block:
    """The block structure of a page; missing end tags are supplied, inline tags belong to the text."""
    root = Block("page")
    stack = [root]
    pieces: list[str] = []

    def end_text() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            stack[-1].inside.append(Block(TEXT, text=text))

    at, html = 0, html or ""
    while match := _TOKEN.search(html, at):
        pieces.append(html[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag in ("br", "img"):
                pieces.append(" ")
            continue
        if tag in HIDDEN and not match[1]:
            closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(html, at)
            if closing or tag in RAW:
                at = closing.end() if closing else len(html)
            continue
        end_text()
        if match[1]:
            if any(b.name.split(".")[0] == tag for b in stack[1:]):
                while stack.pop().name.split(".")[0] != tag:
                    pass
            continue
        if tag in VOID:
            continue
        shut = CLOSES.get(tag, ()) if tag in CLOSES else ("p",)
        while len(stack) > 1 and stack[-1].name.split(".")[0] in {"p", *shut}:
            stack.pop()
        block = Block(".".join([tag, *sorted(_marks(tag, match[3] or ""))]))
        if len(stack) < MAX_DEPTH:
            stack[-1].inside.append(block)
        else:
            block.inside = stack[-1].inside
        stack.append(block)
    pieces.append(html[at:])
    end_text()
    return root


def _marks(tag: str, attributes: str) -> set[str]:
    """What the names in class, id and role say about an element."""
    names = {n for m in _NAMED.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()}
    parts = {w for name in names for w in _WORD.findall(name)}
    marks = parts & MAIN_WORDS
    if tag not in HOLDERS:
        marks |= names & ASIDE_WORDS
        if tag != "article":
            marks |= {PART + w for w in (parts & ASIDE_WORDS) - names}
    return marks


def _holds_article(block: Block) -> bool:
    return any(b.name.split(".")[0] in MAIN_WORDS or _holds_article(b) for b in block.inside)


def _aside(block: Block) -> bool:
    """Whether a block is a menu, footer, side bar, notice, advert, form or comment by its tag or marks."""
    tag, *marks = block.name.split(".")
    if tag in ASIDE_TAGS or not ASIDE_WORDS.isdisjoint(marks):
        return True
    return any(m.startswith(PART) for m in marks) and not _holds_article(block)


def align(wrapper: Block, page: Block) -> list[tuple[Block, Block]]:
    """Match what ``page`` holds with what ``wrapper`` holds, in order, extending the wrapper where they differ.

    A block that repeats the one matched last makes it a repeated group; one
    found further on makes what lies between optional; any other is a new
    optional group.  Returns the matched pairs.
    """
    pairs = []
    last = -1
    matched: set[int] = set()
    names = [b.name for b in wrapper.inside]
    for block in page.inside:
        if last >= 0 and names[last] == block.name and (last + 1 >= len(names) or names[last + 1] != block.name):
            wrapper.inside[last].repeated = True
        elif block.name in names[last + 1 :]:
            last = names.index(block.name, last + 1)
        else:
            last += 1
            names.insert(last, block.name)
            wrapper.inside.insert(last, Block(block.name, optional=True))
        matched.add(id(wrapper.inside[last]))
        pairs.append((wrapper.inside[last], block))
    for block in wrapper.inside:
        if id(block) not in matched:
            block.optional = True
    return pairs


def extend(wrapper: Block, page: Block) -> None:
    """Make ``wrapper`` also describe ``page``, a page or another wrapper."""
    fresh = not wrapper.inside
    for own, block in align(wrapper, page):
        own.repeated |= block.repeated
        own.optional = block.optional or (own.optional and not fresh)
        extend(own, block)


def label(wrapper: Block) -> None:
    """Mark the blocks and slots of ``wrapper`` that hold the article.

    The article lies in elements named or marked article or main, where any of
    them holds text; else it is all text of the page, whatever containers it is
    in.  Menus, footers, side bars, notices, adverts, forms and comments never
    count, and neither do page headers.  They are known by tag, class, id or
    role; a menu without any of these counts as text.
    """

    def holds(block: Block, names: frozenset[str]) -> bool:
        return any(own.name.split(".")[0] in names or holds(own, names) for own in block.inside)

    def page_header(block: Block, outer: Block) -> bool:
        """Whether a header outside articles is the page's: it stands in the body itself or has no heading."""
        tag, above = (b.name.split(".")[0] for b in (block, outer))
        return tag == "header" and (above in ("page", "html", "body") or not holds(block, HEADINGS))

    def find(block: Block) -> Iterator[Block]:
        for own in block.inside:
            tag, *marks = own.name.split(".")
            if _aside(own) or tag == "header":
                continue
            if (tag in MAIN_WORDS or not MAIN_WORDS.isdisjoint(marks)) and holds(own, frozenset(TEXT)):
                yield own
            yield from find(own)

    def clear(block: Block) -> None:
        block.main = False
        for own in block.inside:
            clear(own)

    def mark(block: Block, in_article: bool) -> None:
        block.main = True
        for own in block.inside:
            if not _aside(own) and (in_article or not page_header(own, block)):
                mark(own, in_article)

    clear(wrapper)
    mains = list(find(wrapper))
    articles = [b for b in mains if "article" in b.name.split(".")] or mains
    for block in articles or [wrapper]:
        mark(block, bool(articles))


def learn_wrapper(shapes: list[Block]) -> Block:
    """The labelled wrapper of pages with the given shapes."""
    wrapper = Block("page")
    for shape in shapes:
        extend(wrapper, shape)
    label(wrapper)
    return wrapper


def main_blocks(wrapper: Block, page: Block) -> list[str]:
    """The texts of ``page`` that fill main slots of ``wrapper``, in order.

    Where the page has blocks that the wrapper lacks, the wrapper is extended
    and labelled again.
    """

    def fill(own: Block, inside: Block) -> Iterator[tuple[Block, str]]:
        for slot, block in align(own, inside):
            if block.name == TEXT:
                yield slot, block.text
            else:
                yield from fill(slot, block)

    filled = list(fill(wrapper, page))
    if any(slot.main is None for slot, _ in filled):
        label(wrapper)
    return [text for slot, text in filled if slot.main]


def _shape(page: Block) -> Block:
    """The page without its texts, runs of equal blocks folded into one."""
    folded: list[Block] = []
    for block in map(_shape, page.inside):
        if folded and _same(folded[-1], block):
            folded[-1].repeated = True
        else:
            folded.append(block)
    return Block(page.name, folded, repeated=page.repeated)


def _same(a: Block, b: Block) -> bool:
    return a.name == b.name and len(a.inside) == len(b.inside) and all(map(_same, a.inside, b.inside))


def _names(block: Block) -> str:
    return f"{block.name}{'+' * block.repeated}({''.join(map(_names, block.inside))})"


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """One labelled wrapper per host of ``pages`` (url, html), learned from all of them: ``host`` and ``wrapper`` (packed as JSON)."""

    def learn(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Block] = {}
        seen: set[tuple[str, str]] = set()
        for batch in rows:
            for url, html in zip(batch.column(0), batch.column(1)):
                host, shape = host_of(url.as_py()), _shape(read_page(html.as_py()))
                if (key := (host, _names(shape))) not in seen:
                    seen.add(key)
                    extend(wrappers.setdefault(host, Block("page")), shape)
        part = TaskContext.get().partitionId() % MERGE_GROUPS
        packed = [json.dumps(wrapper.packed()) for wrapper in wrappers.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(wrappers, pa.string()), pa.array([part] * len(packed), pa.int32()), pa.array(packed, pa.string())],
            ["host", "part", "wrapper"],
        )

    def merge(rows: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            merged = []
            for partial in batch.column(2):
                wrapper = Block("page")
                for shape in partial:
                    extend(wrapper, Block.unpacked(json.loads(shape.as_py())))
                if last:
                    label(wrapper)
                merged.append(json.dumps(wrapper.packed()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(merged, pa.string())], ["host", "part", "wrapper"])

    kind = "host string, part int, wrapper string"
    partial = pages.select("url", "html").mapInArrow(learn, kind)
    grouped = partial.groupBy("host", "part").agg(F.sort_array(F.collect_list("wrapper")).alias("wrappers"))
    halfway = grouped.mapInArrow(lambda rows: merge(rows, False), kind)
    whole = halfway.groupBy("host").agg(F.min("part").alias("part"), F.sort_array(F.collect_list("wrapper")).alias("wrappers"))
    return whole.mapInArrow(lambda rows: merge(rows, True), kind).select("host", "wrapper")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page of ``pages`` (page_id, url, html).

    Returns ``page_id``, ``url`` and ``text``: the article's blocks in page
    order, one per line, white space inside a block as single spaces,
    character references decoded.  Pages that are null, empty or without an
    article have an empty text.  Pages without a usable address share one
    wrapper.  Other columns are ignored.
    """
    # Read back from a table of known size, the wrappers are broadcast if small; else Spark can split the join at a large host.
    path = f"{run_dir(pages.sparkSession, 'page_text')}/wrappers"
    learn_wrappers(pages).write.parquet(path)
    wrappers = pages.sparkSession.read.parquet(path)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    joined = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host")).join(wrappers, "host", "left")

    def extract(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str | None, Block] = {}
        for batch in rows:
            texts = []
            for html, packed in zip(batch.column(2), batch.column(3).to_pylist()):
                page = read_page(html.as_py())
                if packed not in wrappers:
                    if len(wrappers) == OPEN_WRAPPERS:
                        wrappers.clear()
                    wrappers[packed] = Block.unpacked(json.loads(packed)) if packed else Block("page")
                found = main_blocks(wrappers[packed], page)
                # A page without the article elements of its host is read by itself.
                texts.append("\n".join(found or main_blocks(learn_wrapper([page]), page)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return joined.select("page_id", "url", "html", "wrapper").mapInArrow(extract, "page_id long, url string, text string")
