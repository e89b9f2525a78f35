"""Main text of web pages, found by comparing each page with its nearest neighbour on the host.

A page is cut into lines, one per block of text. Pages are ordered by host and URL path;
each is aligned with the one next to it whose URL shares the longer beginning, by the
longest common subsequence of their lines, and shared lines are deleted: they come from
the site's template. Lines inside a menu, footer, advert or the like are compared by
their place in the markup, as templates fill such places with changing words, and go even
if the neighbour lacks them. A neighbour that is a copy of the page shows no template; the
one on the other side is asked instead.
"""

from __future__ import annotations

import html
import marshal
import re
from bisect import bisect_right
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.words import slices

TEMPLATE, ARTICLE, OTHER = "t", "a", "o"
_WRAPPER = "w"  # template, unless an article begins within: forms and layout classes often enclose whole pages

#: As browsers read them: a quote counts only right after an equals sign, and if it is closed.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<svg\b{_ATTRIBUTES}(?<=/)>|<(script|style)\b{_ATTRIBUTES}>.*?(?:</\1[^>]*>|$)"
    rf"|<(noscript|template|svg|iframe|textarea|select|title)\b{_ATTRIBUTES}>.*?</\2[^>]*>"
    rf"|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})(?:>|$)", re.S | re.I)
_TEMPLATE_TAGS = {"nav", "footer", "aside", "dialog", "menu", "button", "head"}
_ARTICLE_TAGS = {"article", "main"}
_OFTEN_LEFT_OPEN = {"noscript", "template", "svg", "iframe", "textarea", "select", "title"}  # left open, they hold nothing
_INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_NEXT = {"p", "li", "td", "th", "tr", "dt", "dd"}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HEADER_NAME = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
_TEMPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|masthead|footer|"
    r"side-?bar|related|share|social|comments?|respond|replies|subscribe|newsletter|login|signup|search|pagination|complementary|contentinfo)(?:$|[\s_-])", re.I)
_OTHERS_NAME = re.compile(r"(?:^|\s)(?:related|comments?|respond|replies)(?:$|[\s_-])", re.I)  # articles in there are not the page's own
_BLANK = re.compile(r"\s+")


def page_lines(source: str) -> list[tuple[str, str, str]]:
    """Lines of a page as (role, key, text): what the markup says of it, what is compared, and its text."""
    lines: list[tuple[str, str, str]] = []
    open_: list[tuple[str, str]] = []  # elements that are open, each with the role of what it holds
    held: list[str] = []

    def close_line() -> None:
        text = _BLANK.sub(" ", html.unescape("".join(held))).strip()
        held.clear()
        if text:
            role = open_[-1][1] if open_ else OTHER
            role = TEMPLATE if role == _WRAPPER else role
            lines.append((role, "/".join(t for t, _ in open_) if role == TEMPLATE else text, text))

    at = 0
    for m in _TOKEN.finditer(source):
        held.append(source[at : m.start()])
        at = m.end()
        tag = (m[4] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close_line()
        elif tag == "br":
            held.append(" ")
        if tag in _EMPTY or tag in _OFTEN_LEFT_OPEN or tag in _INLINE and not (m[5] and "=" in m[5]):
            continue
        if m[3]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == tag:
                    if tag in _INLINE and open_[i][1] != (open_[i - 1][1] if i else OTHER):
                        close_line()
                    del open_[i:]
                    break
            continue
        if tag in _CLOSED_BY_NEXT and open_ and open_[-1][0] == tag:
            open_.pop()
        role = open_[-1][1] if open_ else OTHER
        names = " ".join(filter(None, (x for n in _NAMES.findall(m[5] or "") for x in n)))
        if role != TEMPLATE:
            header = role == OTHER and (tag == "header" or _HEADER_NAME.search(names))  # in an article it holds the headline
            named = tag not in ("html", "body", *_ARTICLE_TAGS) and (header or _TEMPLATE_NAME.search(names))
            if tag in _TEMPLATE_TAGS or (named or role == _WRAPPER) and _OTHERS_NAME.search(names):
                inner = TEMPLATE
            elif tag == "form" or named:
                inner = _WRAPPER
            else:
                inner = ARTICLE if tag in _ARTICLE_TAGS else role
            if tag in _INLINE and inner != role:
                close_line()
            role = inner
        if tag not in _INLINE or role != (open_[-1][1] if open_ else OTHER):
            open_.append((tag, role))
    held.append(source[at:])
    close_line()
    return lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in a of a longest common subsequence of a and b."""
    low, high = 0, 0
    while low < min(len(a), len(b)) and a[low] == b[low]:
        low += 1
    while high < min(len(a), len(b)) - low and a[-1 - high] == b[-1 - high]:
        high += 1
    found = {*range(low), *range(len(a) - high, len(a))}
    return found | {low + i for i in _common(a[low : len(a) - high], b[low : len(b) - high])}


def _lengths(a: list[str], b: list[str]) -> Iterator[int]:
    """After each line of a, a bit per line of b that is 0 where the common subsequence grows."""
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    for line in a:
        hit = row & places.get(line, 0)
        row = (row + hit | row - hit) & full
        yield row


def _common(a: list[str], b: list[str]) -> list[int]:
    if not a or not b:
        return []
    if len(a) * len(b) > 1 << 28:  # halve a, and cut b where the two halves share most: memory stays small
        half = len(a) // 2
        *_, left = _lengths(a[:half], b)
        *_, right = _lengths(a[half:][::-1], b[::-1])
        best, cut, x, y = -1, 0, 0, len(b) - right.bit_count()
        for j in range(len(b) + 1):
            if x + y > best:
                best, cut = x + y, j
            if j < len(b):
                x += not left >> j & 1
                y -= not right >> len(b) - 1 - j & 1
        return _common(a[:half], b[:cut]) + [half + i for i in _common(a[half:], b[cut:])]
    rows = [(1 << len(b)) - 1, *_lengths(a, b)]
    length = lambda i, j: j - (rows[i] & (1 << j) - 1).bit_count()
    out, j = [], len(b)
    for i in range(len(a), 0, -1):
        while j and rows[i] >> j - 1 & 1:
            j -= 1
        if j and length(i, j) > length(i - 1, j):
            out.append(i - 1)
            j -= 1
    return out[::-1]


def _is_copy(lines: list[tuple[str, str, str]], shared: set[int]) -> bool:
    """Whether a page that shares these lines repeats the content, not just the template.

    It does if it has every line outside the template, or most of the text and half of the
    lines, both of the article elements and of all that is outside the template.
    """
    own = {i for i, (role, _, _) in enumerate(lines) if role != TEMPLATE}
    article = {i for i in own if lines[i][0] == ARTICLE}
    size = lambda places: sum(len(lines[i][2]) for i in places)
    most = lambda places: 2 * size(places & shared) > size(places) and 2 * len(places & shared) >= len(places)
    return own <= shared or most(article) and most(own)


def main_text(lines: list[tuple[str, str, str]], *others: list[tuple[str, str, str]]) -> str:
    """Text of a page without template lines and those it shares with the first other page that is no copy of it."""
    keys = [key for _, key, _ in lines]
    found = (common_lines(keys, [key for _, key, _ in other]) for other in others)
    shared = next((x for x in found if not _is_copy(lines, x)), set())
    return " ".join(text for i, (role, _, text) in enumerate(lines) if role != TEMPLATE and i not in shared)


def _place(cuts: list[str], edges: dict[str, list[int]]):
    """Deal pages to ranges of their key, as packed lines; a range's first and last page also visit its neighbours."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches, "html"):
            out: list[tuple] = []
            for page, url, key, source in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "key", "html"))):
                packed = pack.compress(marshal.dumps(page_lines(source or "")))
                own = bisect_right(cuts, key)
                out += [(part, part != own, key, page, url, packed) for part in [own, *edges.get(key, [])]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*out), (pa.int32(), pa.bool_(), pa.string(), pa.int64(), pa.string(), pa.binary()))],
                ["part", "guest", "key", "page_id", "url", "packed"])
    return run


def _nearest(key: str, *others: tuple | None) -> list[tuple]:
    """The pages on the same host, first the one whose key shares the longer beginning."""
    near = [o for o in others if o and o[2].split("\0")[0] == key.split("\0")[0]]
    return sorted(near, key=lambda o: -len(commonprefix([o[2], key])))


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    before = page = None
    out: list[tuple] = []

    def settle(after: tuple | None) -> None:
        if page and not page[1]:
            out.append((page[3], page[4], main_text(page[5], *(o[5] for o in _nearest(page[2], before, after)))))

    def flush() -> pa.RecordBatch:
        ids, urls, texts = zip(*out) if out else ((), (), ())
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    for batch in slices(batches, "packed", 1 << 20):
        for row in zip(*(batch[c].to_pylist() for c in ("part", "guest", "key", "page_id", "url", "packed"))):
            row = (*row[:5], marshal.loads(unpack.decompress(row[5])))
            new = page is None or page[0] != row[0]
            settle(None if new else row)
            before, page = None if new else page, row
        yield flush()
    settle(None)
    yield flush()


def extract_pages(pages: DataFrame, pages_per_range: int = 1024) -> DataFrame:
    """Rows (page_id, url, text) for every row of pages (page_id, url, html).

    text is the page's main text: character references decoded, white space within a block
    turned into one space, blocks joined by one space; empty if there is none or html is
    null. Pages are paired within their host (a null url counts as an empty one); a page
    alone on its host loses only what its markup calls template. Repeated rows are extracted each. Ranges of the
    URL order are cut at a sample of about 16 keys per range, so that a large host spreads.
    """
    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)://([^/?#]*)([^?#]*)", 0)
    key = F.concat(F.lower(F.regexp_extract(address, r"(?s)://([^/]*)", 1)), F.lit("\0"), F.regexp_extract(address, r"(?s)://[^/]*(.*)", 1),
                   F.lit("\0"), F.lpad(F.coalesce("page_id", F.lit(0)).cast("string"), 20, "0"))
    keyed = pages.select("page_id", "url", key.alias("key"), "html")
    total = pages.select("page_id").count()
    ranges = max(1, total // pages_per_range)
    sample = sorted(r.key for r in keyed.where(F.pmod(F.xxhash64("key"), F.lit(max(1, total // (16 * ranges)))) == 0).select("key").distinct().collect())
    cuts = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)} if sample else set())
    # where each range begins and ends: these pages also go to the range before or after

    @F.pandas_udf("int")
    def part(keys: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts, k) for k in keys])

    ends = keyed.select("key", part("key").alias("part")).groupBy("part").agg(
        F.min("key").alias("first"), F.max("key").alias("last")).orderBy("part").collect()
    edges: dict[str, list[int]] = {}
    for a, b in zip(ends[:-1], ends[1:]):
        edges.setdefault(a["last"], []).append(b.part)
        edges.setdefault(b["first"], []).append(a.part)
    placed = keyed.mapInArrow(_place(cuts, edges), "part int, guest boolean, key string, page_id long, url string, packed binary")
    return placed.repartitionById(len(cuts) + 1, "part").sortWithinPartitions("part", "key").mapInArrow(
        _difference, "page_id long, url string, text string")


def pages_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    found = extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
