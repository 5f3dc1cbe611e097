"""Main text of web pages, by their markup and by comparison with a neighbour.

Pages are sorted by host and URL path, so that a page lies next to the one whose
URL is nearest. The lines of both are aligned by their longest common
subsequence, and lines that both have are taken for parts of the site, not of
the page. Markup that states what a part is decides first: menus, adverts, forms
and the like go. An article stays as a whole if the neighbour lacks any of its lines:
articles may quote the same passage, but one that the site repeats on its pages goes.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|title|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var wbr label".split())
# Elements and names by which a page marks what isn't its main text.
OTHER_ELEMENTS = set("head nav aside footer form button dialog menu".split())
OTHER_NAMES = set("ad ads advert advertisement adverts banner sponsored promo promotion cookie cookies consent notice notices "
                  "sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments disqus replies related share "
                  "sharing social popup modal newsletter subscribe subscription login signup widget footer complementary "
                  "contentinfo search".split())
# As these, only outside an article: inside, a header holds its title.
PAGE_NAMES = set("header masthead topbar".split())
SAME_PAGE = 0.5


@dataclass
class Page:
    """Lines of a page outside the parts that its markup sets aside, and the number of the
    article that each is inside, or 0."""

    lines: list[str] = field(default_factory=list)
    article: list[int] = field(default_factory=list)


def read_page(text: str) -> Page:
    """Lines are the blocks of the page, with character references decoded and white
    space turned into single spaces. Tags that are never closed do no harm."""
    page, run, opened, aside, inside, articles = Page(), [], [], 0, 0, 0

    def finish() -> None:
        line = " ".join(html.unescape("".join(run)).split())
        if line:
            page.lines.append(line)
            page.article.append(articles if inside else 0)
        run.clear()

    for token in TOKEN.finditer(text):
        tag = (token[3] or "").lower()
        if not tag:
            if token[0][0] != "<" or token[0] == "<":
                if not aside:
                    run.append(token[0])
            continue
        if tag in INLINE:
            if tag == "br" and not aside:
                run.append(" ")
            if tag != "span":
                continue
        elif not aside:
            finish()
        if token[2]:
            if any(name == tag for name, _, _ in opened):
                while opened:
                    name, other, main = opened.pop()
                    aside, inside = aside - other, inside - main
                    if name == tag:
                        break
        elif tag not in VOID and tag not in ("p", "li", "td", "tr", "th", "dt", "dd", "option") or NAMES.search(token[4]):
            names = {w for m in NAMES.finditer(token[4]) for w in re.split(r"[^a-z0-9]+", m[1].lower())}
            other = tag in OTHER_ELEMENTS or bool(names & OTHER_NAMES) or not inside and (
                tag == "header" or bool(names & PAGE_NAMES))
            main = tag in ("article", "main") or "main" in names and "role" in token[4]
            if tag not in VOID and not token[4].endswith("/"):
                opened.append((tag, int(other), int(main)))
                articles += main and not inside
                aside, inside = aside + other, inside + main
    if not aside:
        finish()
    return page


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``. A row of the usual
    table is one integer, with a bit for each line of ``b``."""
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full, row, rows = (1 << len(b)) - 1, (1 << len(b)) - 1, []
    for line in a:
        met = row & places.get(line, 0)
        row = ((row + met) | (row - met)) & full
        rows.append(row)
    found, i, j = set(), len(a), len(b)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
        elif i > 1 and not rows[i - 2] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


def main_text(page: Page, near: Page | None) -> str:
    """The page's articles if it marks any, else all its lines, without what it shares with
    ``near``: articles of shared lines only, and shared lines outside articles. Pages that
    share half of their text are copies and keep it."""
    own = [i for i, article in enumerate(page.article) if article] or range(len(page.lines))
    shared = common_lines(page.lines, near.lines).intersection(own) if near else set()
    if sum(len(page.lines[i]) for i in shared) >= SAME_PAGE * sum(len(page.lines[i]) for i in own):
        shared = set()
    kept = {page.article[i] for i in own if i not in shared} - {0}
    return "\n".join(page.lines[i] for i in own if i not in shared or page.article[i] in kept)


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", text: str = "html") -> DataFrame:
    """One row per page: ``key``, ``url``, text, n_chars.

    Blocks are joined by line feeds. Null and empty pages give an empty text; a page
    alone on its host is read by its markup only; pages without URL are neighbours
    of each other. Repeated rows are pages of their own; other columns are ignored.
    """
    parts = [F.regexp_extract(F.lower(F.coalesce(F.col(url), F.lit(""))), r"^(?:[a-z]+://)?(?:www\.)?([^/?#]*)([^?#]*)", k)
             for k in (1, 2)]
    kind = pages.schema[key].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []  # at most the last page, whose next neighbour is still to come

        def rows() -> Iterator[tuple]:
            before = None
            for batch in batches:
                columns = [batch.column(i).to_pylist() for i in range(5)]
                for own, address, source, host, path in zip(*columns):
                    row = (own, address, host, path, read_page(source or ""))
                    if waiting:
                        yield before, waiting[0], row
                        before = waiting.pop()
                    waiting.append(row)
            if waiting:
                yield before, waiting[0], None

        out: list[tuple] = []
        size = 0
        for before, row, after in rows():
            same = [x for x in (before, after) if x and x[2] == row[2]]
            near = max(same, key=lambda x: len(os.path.commonprefix([x[3], row[3]])), default=None)
            found = main_text(row[4], near[4] if near else None)
            out.append((row[0], row[1], found, len(found)))
            size += len(found)
            if size > 8 << 20:
                yield batch_of(out)
                out, size = [], 0
        yield batch_of(out)

    source = pages.schema[key].dataType

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(source), pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                          [key, url, "text", "n_chars"])

    sorted_pages = pages.select(key, url, text, parts[0].alias("_host"), parts[1].alias("_path")).repartitionByRange(
        "_host", "_path", key).sortWithinPartitions("_host", "_path", key)
    return sorted_pages.mapInArrow(extract, f"`{key}` {kind}, `{url}` string, text string, n_chars long")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, root, "pages"))
