"""Extract the main text of web pages by the distribution of text over their lines.

Markup is stripped into lines, one per block element. Text lengths are summed over sliding
windows of lines; the text surges where an article begins and dives where it ends. Lines of
menus, adverts, forms and the like are left out first; lines that are mostly links count as
empty, headings aside. Where a page marks its article, only lines within it weigh anything, and
they weigh fully, however short and linked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedsync.llm.tables import prepare_session, read_table

# Lines per window, and the share of the largest stretch that another one needs.
WINDOW = 3
STRETCH_SHARE = 0.2

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<more>(?>[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

# Elements that start a new line.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
SIDE_ELEMENTS = set("nav footer aside form header menu button dialog".split())
SIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promotion related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "complementary contentinfo search alert".split()
)
MAIN_ELEMENTS = ("article", "main")

# Elements whose end tag may be missing: what begins after them, and what they lie in.
CELLS, ROWS = {"td", "th"}, {"tr", "thead", "tbody", "tfoot"}
OPEN_ENDED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS | ROWS, {"table"}),
    "th": (CELLS | ROWS, {"table"}),
    "tr": (ROWS, {"table"}),
}
MAIN_HEADING = re.compile(r"<h1\b", re.IGNORECASE)

# How often a page is read anew because an element's name hid its story.
MISNAMED = 5

RESULT = "page_id long, url string, text string, n_chars long"
RESULT_ARROW = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())]
)


def _is_side(name: str, more: str, in_article: bool) -> bool:
    """Whether an element holds something other than the article."""
    if name in SIDE_ELEMENTS:
        return not (name == "header" and in_article)  # an article's own header has its headline
    if name in ("html", "body", "main") or not more:
        return False
    given = [label for found in NAMES.findall(more) for label in "".join(found).lower().split()]
    if name == "article":
        return any(label.startswith(("comment", "related")) for label in given)  # these are often articles too
    # A layout "with-sidebar" isn't the sidebar.
    own = (label for label in given if not label.startswith(("has-", "with-", "no-")))
    return any(word in SIDE_NAMES for label in own for word in re.split("[_-]", label))


def page_lines(html: str, misnamed: frozenset[int] = frozenset()) -> tuple[list[tuple[str, bool]], bool]:
    """The lines that can belong to an article, with whether each is text, and whether the page marks its article.

    An element named like an advert or a menu is the story nonetheless if it holds the page's
    only main heading together with paragraphs, or within the article. ``misnamed`` tells where
    such elements begin; they are found by reading the page once without them.
    """
    lines: list[tuple[str, bool, bool, bool]] = []
    parts: list[str] = []
    linked = main = side_depth = side_main = side_inner = links = 0
    side_at = side_heading = side_text = 0
    side = ""
    any_main = heading = False

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            lines.append((text, heading or 2 * linked <= len(text), bool(side), main > 0))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw) if "&" in raw else raw
            parts.append(text)
            if links:
                linked += len(text.strip())

    at = 0
    for tag in MARKUP.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name, closes = tag["name"].lower(), bool(tag["close"])
        if name == "br":
            parts.append(" ")
        elif name in BLOCKS or name == "button":
            end_line()
        if name in HEADINGS:
            heading = not closes
        if name == "a":
            links = 0 if closes else 1
        if name in EMPTY or tag["more"].endswith("/") and name not in BLOCKS:
            continue
        if side == "p" and not closes and name in BLOCKS:
            side = ""  # a paragraph ends where the next block starts
        if side in OPEN_ENDED:
            followers, around = OPEN_ENDED[side]
            if name in around:
                side_inner += -1 if closes else 1
            if side_inner < 0 or not side_inner and (closes and name == side or not closes and name in followers):
                side = ""  # it ends with its list or table, or where the next one starts
                if closes and name not in around:
                    continue
            elif name == side:
                continue
        if side:
            side_heading += name == "h1" and not closes
            side_text += name == "p" and not closes
            if side_heading and (side_text or main) and side_at not in misnamed and len(misnamed) < MISNAMED:
                if side not in SIDE_ELEMENTS and len(MAIN_HEADING.findall(html)) == 1:
                    return page_lines(html, misnamed | {side_at})
            if name == side:
                side_depth += -1 if closes else 1
                if not side_depth:
                    side = ""
                continue
            if name in MAIN_ELEMENTS and (side_main or not closes):
                side_main += -1 if closes else 1  # comments and teasers don't mark the page's article
                continue
            if not closes or name not in ("body", "html", *MAIN_ELEMENTS):
                continue
            side = ""  # the element was never closed
        elif not closes and tag.start() not in misnamed and _is_side(name, tag["more"], main > 0):
            side, side_depth, side_main, side_inner = name, 1, 0, 0
            side_at, side_heading, side_text = tag.start(), 0, 0
            continue
        if name in MAIN_ELEMENTS:
            main = max(0, main + (-1 if closes else 1))
            any_main = any_main or not closes
    add(html[at:])
    end_line()
    return [(text, usable) for text, usable, aside, in_main in lines if not aside and (in_main or not any_main)], any_main


def main_text(html: str | None) -> str:
    """The article's lines, joined by newlines; empty if the page has none."""
    lines, marked = page_lines(html or "")
    lengths = [len(text) if usable or marked else 0 for text, usable in lines]
    # A stretch runs from a surge, where text follows an empty window, to the next empty window.
    stretches: list[list[int]] = []
    for k, length in enumerate(lengths):
        if length and (k == 0 or not stretches or not sum(lengths[max(0, k - WINDOW) : k])):
            stretches.append([k, k])
        elif length:
            stretches[-1][1] = k
    sums = [sum(lengths[a : b + 1]) for a, b in stretches]
    kept = [span for span, total in zip(stretches, sums) if total >= STRETCH_SHARE * max(sums)]
    return "\n".join(lines[k][0] for a, b in kept for k in range(a, b + 1) if lengths[k])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            schema=RESULT_ARROW,
        )


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page.

    Character references are decoded and white space within a line becomes one space.
    Null and empty pages give empty text; ids and addresses may be null or repeat. Other
    columns are left out.
    """
    prepare_session(pages.sparkSession)
    return pages.selectExpr(
        "CAST(page_id AS LONG) AS page_id", "CAST(url AS STRING) AS url", "CAST(html AS STRING) AS html"
    ).mapInArrow(_extract, RESULT)


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extracted(read_table(spark, folder, "pages"))
