"""Extract the main text of web pages by the distribution of text over line blocks.

Markup is stripped into lines, one for each block element. Menus, adverts, forms and the like
leave one empty line, however many stand in a row; the edges of an article or main element leave a gap
as wide as the window. Summed over a sliding window of lines, text length surges from zero
where a run of text starts and dives to zero where it ends. The longest run is the page's
main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.session import ship_package

#: Lines of a block; a gap of as many lines without text separates two runs of text.
WINDOW = 3
#: Characters that a menu entry or a button may have.
MENU_ENTRY = 25
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|head|textarea|iframe|object)\b[^>]*>.*?(?:</\1\s*>|$)|<![^>]*>|<\?[^>]*>",
    re.S | re.I,
)
# A quote opens a value only after an equals sign; elsewhere it is an ordinary character.
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+)>?")
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike "
    "strong sub sup td th time tt u var wbr".split()
)
_VOID = frozenset("br hr img input link meta source wbr area base col embed param track".split())
_BOILERPLATE = frozenset("nav footer aside form button select dialog menu".split())
_MAIN = frozenset(("article", "main"))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.I)
#: Words that mark a part as no main text, and words that may stand beside them in its name.
_MARKED = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|login|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget"
)
#: Parts that may hold more text than the article they belong to.
_DISCUSSION = re.compile(r"comment|disqus|replies", re.I)
_BESIDE = frozenset(
    "area articles bar block body bottom box buttons container form icons inner item left links list main outer page posts "
    "primary right secondary section site slot top wrap wrapper".split()
)


def is_marked(name: str, attributes: str) -> bool:
    """Whether a class, id or role names an element as a menu, an advert or the like.

    Whole names count: ``site-footer`` is a footer, ``has-sidebar`` is no sidebar. The id of a
    heading or of a piece of a line is a link target and says nothing about its text.
    """
    for kind, *values in _NAMES.findall(attributes):
        if kind.lower() == "id" and (name in _HEADINGS or name in _INLINE):
            continue
        for whole in "".join(values).lower().split():
            words = [w for w in re.split(r"[^a-z]+", whole) if w]
            marked = [bool(_MARKED.fullmatch(w)) for w in words]
            if any(marked) and all(m or w in _BESIDE for m, w in zip(marked, words, strict=True)):
                return True
    return False


def _ends(tags: list[re.Match]) -> list[int]:
    """For each start tag the place of the tag that ends its element, or the number of tags."""
    ends, opened = [len(tags)] * len(tags), {}
    for k, tag in enumerate(tags):
        name = tag[2].lower()
        if name in _VOID or (tag[3].endswith("/") and not tag[1]):
            ends[k] = k
            continue
        stack = opened.setdefault(name, [])
        # An unclosed paragraph or list item ends where the next one starts.
        if stack and (tag[1] or name in ("p", "li")):
            ends[stack.pop()] = k
        if not tag[1]:
            stack.append(k)
    return ends


def _removed(page: str, tags: list[re.Match], ends: list[int]) -> set[int]:
    """Start tags of the parts that are no main text.

    A part that holds the page's longest article or main element stays, whatever it is called.
    So does a form or marked part with most of the page's text, except comments on an article.
    """
    sizes, at = [0], 0
    for tag in tags:
        sizes.append(sizes[-1] + len("".join(page[at : tag.start()].split())))
        at = tag.end()
    sizes.append(sizes[-1] + len("".join(page[at:].split())))
    starts = [(k, tag[2].lower(), tag[3]) for k, tag in enumerate(tags) if not tag[1]]
    marked = {k for k, name, rest in starts if "=" in rest and name not in ("body", "html") and is_marked(name, rest)}

    def size(k: int) -> int:
        return sizes[ends[k] + 1] - sizes[k + 1]

    core = max((k for k, name, _ in starts if name in _MAIN and k not in marked), key=size, default=-1)
    if core >= 0 and not size(core):
        core = -1
    removed = set()
    for k, name, rest in starts:
        if k in marked or name in _BOILERPLATE or name == "header":
            most = 2 * size(k) > sizes[-1] and (
                name == "form" or (k in marked and name not in _BOILERPLATE and (core < 0 or not _DISCUSSION.search(rest)))
            )
            if not most and not k <= core < max(ends[k], k + 1):
                removed.add(k)
    return removed


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """Text of each block element, in order, with its length and whether an article or main element holds it.

    Outside of those elements and of headings the text of links has no length. Empty lines stand
    for removed parts and for the edges of articles.
    """
    page = _HIDDEN.sub(" ", page)
    tags = list(_TAG.finditer(page))
    ends = _ends(tags)
    removed = _removed(page, tags, ends)
    lines: list[tuple[str, int, bool]] = []
    held: list[str] = []
    mains = at = k = plain = 0
    linked = heading = False

    def hold(piece: str) -> None:
        nonlocal plain
        held.append(piece)
        if mains or heading or not linked:
            plain += len("".join(piece.split()))

    def close() -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            lines.append((text, plain, mains > 0))
        held.clear()
        plain = 0

    while k < len(tags):
        tag = tags[k]
        hold(page[at : tag.start()])
        at = tag.end()
        end, name = tag[1], tag[2].lower()
        if k in removed and not (name == "header" and mains and not is_marked(name, tag[3])):
            close()
            # Removed parts in a row are one empty line, so that they do not split the text around them.
            if not lines or lines[-1][0]:
                lines.append(("", 0, False))
            last = ends[k]
            if last == len(tags):
                return lines
            at = tags[last].end() if tags[last][1] or last == k else tags[last].start()
            k = last + 1 if tags[last][1] or last == k else last
            continue
        k += 1
        if name in _INLINE:
            if name in ("br", "td", "th"):
                held.append(" ")
            elif name == "a":
                linked = not end
            continue
        close()
        linked, heading = False, name in _HEADINGS and not end
        if name in _MAIN:
            if end and mains:
                mains -= 1
                if not mains:
                    lines += [("", 0, False)] * WINDOW
            elif not end:
                if not mains:
                    lines += [("", 0, False)] * WINDOW
                mains += 1
    hold(page[at:])
    close()
    return lines


def main_text(page: str) -> str:
    """The blocks of the richest run of text, with an empty line between.

    Text length, summed over windows of lines, surges where a run starts and dives where it
    ends. The richest run has the most text in lines longer than a menu entry. If it lies in an
    article or main element, those elements are the main text, all of them and as a whole.
    """
    lines = page_lines(page)
    lengths = np.array([0] * WINDOW + [n for _, n, _ in lines] + [0] * WINDOW)
    blocks = np.convolve(lengths, np.ones(WINDOW, int), "valid") > 0
    surges = np.flatnonzero(blocks[1:] & ~blocks[:-1])
    dives = np.flatnonzero(~blocks[1:] & blocks[:-1])
    runs = []
    for a, b in zip(surges.tolist(), dives.tolist(), strict=True):
        own = lines[a : b + 1 - WINDOW]
        while own and not own[0][1]:
            own = own[1:]
        while own and not own[-1][1]:
            own = own[:-1]
        runs.append((sum(max(0, n - MENU_ENTRY) for _, n, _ in own), sum(n for _, n, _ in own), own))
    if not runs:
        return ""
    *_, best = max(runs, key=lambda r: r[:2])
    if any(inside for _, _, inside in best):
        best = [line for line in lines if line[2]]
    return "\n\n".join(text for text, _, _ in best if text)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without ``html_col`` and with ``text``, the main text of each whole page.

    Character references are decoded and white space within a block becomes one space. Null
    and empty pages, and pages without text, give an empty text. All other columns stay; one
    named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    others = [c for c in pages.columns if c.lower() not in (html_col.lower(), "text")]
    source = pages.select(*others, F.col(html_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py() or "") for x in batch.column(len(others))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return source.mapInArrow(run, source.schema)


def text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every stored web page, without menus, adverts and footers."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
