"""The main text of web pages by the distribution of text over their lines.

Markup is stripped, and each block element becomes one line. Parts that never
hold an article, by their element, role or class name, leave no line. The text
lengths of neighbouring lines are summed in a sliding window: the article's core
begins where the sums surge and ends where they dive. The core is extended to the
neighbouring lines of running text. Where the page marks an article that holds a
good part of the core, the article ends at the mark instead.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines in a window, and the characters outside links from which a window belongs to the article.
WINDOW, SURGE = 3, 80
#: A mark around less than this share of the core's text is a teaser's, not the article's.
MARKED = 0.3

#: A tag that is never closed ends with the page, so that no character is read twice. Quotes count after an equals sign.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|textarea|title)\b[^>]*+(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*+)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: The attribute itself, outside the values of others, or a style.
HIDDEN = re.compile(r"(?:\"[^\"]*\"|'[^']*'|[^'\"])*?(?:(?<![^\s\"'])hidden(?![^\s=/])|(?<![^\s\"'])style\s*=\s*(?:\"[^\"]*?|'[^']*?|)display\s*:\s*none)", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements outside every article.
OUTSIDE = frozenset("aside button dialog footer form head menu nav select".split())
#: Words in class names, ids and roles of such parts.
OUTSIDE_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent "
    "disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted "
    "recommended related respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split())
#: Words that such names may have besides.
PLACES = frozenset("area bar bottom box container left list main page primary right secondary section site slot top wrapper".split())
#: Parts with articles of their own, which don't belong to the page's article.
FURTHER = frozenset("comment comments disqus promo promoted recommended related respond sponsored".split())
ARTICLE = frozenset(("article", "main"))


def _names(attributes: str) -> list[set[str]]:
    """The words of each class name, id and role."""
    names = " ".join(filter(None, (x for found in NAMES.findall(attributes) for x in found))).lower()
    return [set(filter(None, re.split(r"[^a-z]+", name))) for name in names.split()]


def _outside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in OUTSIDE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", *ARTICLE) or not attributes:
        return False
    return any(words & OUTSIDE_NAMES and words <= OUTSIDE_NAMES | PLACES for words in _names(attributes)) or bool(HIDDEN.match(attributes))


def lines_of(page: str) -> list[tuple[str, int, bool]]:
    """Text, characters outside links, and whether the page marks it as article, of each line.

    An element that encloses an article is never left out, whatever its name;
    only comments and recommendations after the first article are.
    """
    lines, text, plain, at = [], [], 0, 0
    article = links = depth = 0
    skipped, start, further, seen = "", 0, False, False
    tags, enclosing, k = list(TAG.finditer(page)), set(), -1

    def close() -> None:
        nonlocal text, plain
        if line := " ".join(html.unescape("".join(text)).split()):
            lines.append((line, plain, article > 0))
        text, plain = [], 0

    while (k := k + 1) < len(tags):
        found = tags[k]
        if not skipped and found.start() > at:
            text.append(piece := page[at : found.start()])
            plain += 0 if links else len(piece.strip())
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        closing = bool(found[2])
        if skipped:
            # A marked article ends a menu or header that was never closed.
            if tag in ARTICLE and not closing and skipped in ("nav", "header", "head", "menu", "ul"):
                skipped = ""
            elif tag in ARTICLE and not closing and not (further and seen):
                # Read the enclosing element again, this time with its content.
                enclosing.add(start)
                k, at, skipped = start - 1, tags[start].start(), ""
                continue
            elif tag == skipped and tag != "p":
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
                continue
            elif skipped == "p" and tag in BLOCKS:
                skipped = ""
                if closing and tag == "p":
                    continue
            else:
                continue
        seen = seen or tag == "article"
        if not closing and tag not in EMPTY and k not in enclosing and _outside(tag, found[4], article > 0):
            if tag in BLOCKS:
                close()
            skipped, depth, start = tag, 1, k
            further = tag == "aside" or any(words & FURTHER for words in _names(found[4]))
        elif tag in BLOCKS:
            close()
            if tag in ARTICLE:
                article = max(0, article + (-1 if closing else 1))
        elif tag == "br":
            text.append(" ")
        elif tag == "a":
            links = 0 if closing else 1
    if not skipped:
        text.append(page[at:])
        plain += len(page[at:].strip())
    close()
    return lines


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, one to a line; empty if there is none."""
    lines = lines_of(page or "")
    sizes = [plain for _, plain, _ in lines]
    # Without a core, the page is short and any running text is its article.
    dense = [k for k, size in enumerate(sizes) if size and max(sum(sizes[k : k + WINDOW]), sum(sizes[max(0, k + 1 - WINDOW) : k + 1])) >= SURGE]
    begin, end = (dense[0], dense[-1] + 1) if dense else (0, len(lines))
    marked = [line for line, _, inside in lines if inside]
    if marked and sum(plain for _, plain, inside in lines if inside) >= MARKED * sum(sizes[begin:end]):
        return "\n".join(marked)
    if not dense:
        return "\n".join(line for line, plain, _ in lines if plain)
    running = [2 * plain >= len(line) for line, plain, _ in lines]
    while begin and running[begin - 1]:
        begin -= 1
    while end < len(lines) and running[end]:
        end += 1
    return "\n".join(line for line, _, _ in lines[begin:end])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row; a null page has an empty text."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(found, pa.string()), pa.array(list(map(len, found)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet"))
