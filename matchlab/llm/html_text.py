"""The main text of web pages by two passes of block rules.

The first pass splits a page into blocks and decides those with clear
evidence: blocks of page furniture (menus, footers, adverts, forms, comments)
and blocks that are mostly links are dropped; long blocks with few links, and
long blocks of the page's article, are kept. Where most of the long text has
the usual share of stop words, long blocks without it need a neighbour that is
kept; text in other languages, tables and code have no such share. The second
pass gives every undecided block the label of its nearest decided neighbour, so
that a one-word paragraph between paragraphs stays and a stray caption between
menus goes. Short blocks in a row that make up a long text, such as the cells of
a table, are kept together.

A class name or a form can also stand on the frame around the whole page. An
article inside such an element counts as usual, and a mark that all of the
page's text has is ignored.

Character references are decoded, white space within a block becomes one
space, and blocks are joined by a line break. A null or empty page has the
empty text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.session import table_path

#: Elements whose whole content is never text of the page.
RAW = "script|style|noscript|template|svg|math|iframe|object|textarea|select|title|canvas"
#: Elements that hold page furniture. A header inside an article holds the article's title.
FURNITURE = frozenset("nav footer aside form menu dialog button header".split())
#: Elements that mark the page's article.
ARTICLE = frozenset(["article", "main"])
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section
    summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words that name page furniture in class, id and role attributes.
FURNITURE_WORDS = re.compile(
    r"ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumb\w*|sidebar\w*|footer"
    r"|masthead|comments?|commentlist|respond|disqus\w*|cookie\w*|consent|gdpr|notices?|popup|modal|newsletter"
    r"|subscri\w+|social|share|sharing|related|recommend\w*|widget\w*|toolbar|pagination|pager|login|signup|search"
    r"|complementary|contentinfo")
#: Words that only say where or what kind of element it is: ``site-footer`` is furniture, ``search-algorithms`` isn't.
PLACE_WORDS = frozenset("""area article articles bar block blog body bottom box button buttons col column container
    content entry first fixed form global group header icons inner item items last left link links list main mobile
    outer page panel post posts primary right row secondary section site slot sticky sub tools top unit wrap
    wrapper""".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_]+")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Names of elements that hold articles other than the page's own.
OTHER_ARTICLES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|adsense|sponsor\w*|promo\w*|comments?|comment-?list|respond|disqus\w*|related"
    r"|recommend\w*)(?![a-z])|(?<![\w-])(sidebar|widgets?)(?![\w-])", re.I)
#: How surely an element is furniture: a form or a name that mentions furniture, a name that starts with it,
#: a place for other articles, and an element or a hidden part that never holds the page's text.
MENTIONED, NAMED, OTHERS, NEVER = 1, 10**3, 10**6, 10**9
MAY_HIDE = re.compile(r"hidden|display", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NO_DISPLAY = re.compile(r"(?<![\w-])display\s*:\s*none", re.I)
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^'"<>]++|"[^"<]*+"|'[^'<]*+')*+|[^>]*)(?:>|\Z)""", re.S | re.I)

STOP_WORDS = frozenset("""the of and to in a is that for it as was with be by on not he this are or his from at which
    but have an they you were her she there been their has will would
    de la que el en y los se del las un por con no una su para es al lo como más o pero sus le ya
    les des et une du est pour qui dans par sur pas plus au avec ce il sont son ne
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass
    sie nach wird bei einer um am sind noch wie einem über einen""".split())
LONG, FEW_LINKS, MANY_LINKS, STOP_SHARE = 70, 0.2, 0.5, 0.25


def is_hidden(attributes: str) -> bool:
    """Whether an element's own attributes hide it; names and other values that mention it don't count."""
    if not MAY_HIDE.search(attributes):
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").strip().lower()
        if (name == "hidden" and value != "false" or name == "aria-hidden" and value == "true"
                or name == "style" and NO_DISPLAY.search(value)):
            return True
    return False


def furniture_mark(name: str, attributes: str, article: bool) -> int:
    """How surely an element is furniture by itself; 0 if nothing tells so."""
    if name in FURNITURE and name != "form" and not (name == "header" and article) or is_hidden(attributes):
        return NEVER
    mark = (NAMED if article else MENTIONED) if name == "form" else 0
    names = " ".join(NAMES.findall(attributes)) if name not in ARTICLE else ""
    for one in names.replace('"', " ").replace("'", " ").split():
        parts = [part.lower() for part in NAME_PARTS.findall(one)]
        furniture = [bool(FURNITURE_WORDS.fullmatch(part)) for part in parts]
        if any(furniture) and all(known or part in PLACE_WORDS for known, part in zip(furniture, parts)):
            mark = max(mark, NAMED if furniture[0] else MENTIONED)
    return OTHERS if mark and OTHER_ARTICLES.search(names) else mark


def blocks_of(page: str) -> list[tuple[str, int, int, bool]]:
    """Text, characters inside links, sum of furniture marks and in the article, of each block in page order."""
    out: list[tuple[str, int, int, bool]] = []
    stack: list[tuple[str, int, bool]] = []
    held: list[str] = []
    links = in_link = furniture = 0
    article = False

    def close() -> None:
        nonlocal links
        if held and (text := " ".join("".join(held).split())):
            out.append((text, links, furniture, article))
        held.clear()
        links = 0

    def add(raw: str) -> None:
        nonlocal links
        if raw:
            held.append(text := html.unescape(raw))
            links += len(text.strip()) * bool(in_link)

    at = 0
    for m in MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            if m[1] and m[1].lower() == "title":
                close()
            continue
        if name == "br":
            held.append(" ")
        elif name == "a":
            in_link = 0 if m[2] else 1
        if name in BLOCKS:
            close()
            in_link = 0
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                _, furniture, article = stack[depth]
                del stack[depth:]
        elif name in BLOCKS - VOID and name != "p":
            stack.append((name, furniture, article))
            if name in ARTICLE and furniture < (NEVER if name == "main" else OTHERS):
                furniture = 0
            if name not in ("body", "html") and furniture < NEVER:
                furniture += furniture_mark(name, m[4], article)
            article = article or name in ARTICLE
    add(page[at:])
    close()
    return out


def frame_mark(blocks: list[tuple[str, int, int, bool]]) -> int:
    """The furniture mark that all of the page's text has, because it stands on the frame around it."""
    size: Counter = Counter()
    for text, links, mark, article in blocks:
        if mark < NEVER and links <= FEW_LINKS * len(text):
            size[mark, article] += len(text)
    amount: Counter = Counter()
    for (mark, _), n in size.items():
        amount[mark] += n
    marks = [mark for mark, n in amount.items() if n >= LONG]
    if not any(mark < NAMED for mark in marks):
        outside = {article for mark, article in size if mark < NAMED}
        marks = [] if True in outside else [m for m in marks if not outside or size[m, True] >= LONG]
    return min(marks, default=0)


def decide(text: str, links: int, furniture: bool, article: bool) -> bool | None:
    """Whether a block is main text by its own evidence; None if it is too short to tell."""
    density = links / len(text)
    if furniture or density > MANY_LINKS and not article:
        return False
    return len(text) >= LONG and (article or density <= FEW_LINKS) or None


def is_prose(text: str) -> bool:
    """Whether a text has the share of stop words that sentences have in the languages of the list."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words)


def main_text(page: str | None) -> str:
    """The page's main text, one line per block."""
    found = blocks_of(page or "")
    frame = frame_mark(found)
    blocks = [(text, links, mark > frame, article) for text, links, mark, article in found]
    if any(article and not furniture for _, _, furniture, article in blocks):
        blocks = [b if b[3] else (b[0], b[1], True, False) for b in blocks]
    labels = [decide(*b) for b in blocks]
    prose = {i: is_prose(b[0]) for i, b in enumerate(blocks) if labels[i] and not b[3]}
    if 2 * sum(len(blocks[i][0]) for i in prose if prose[i]) >= sum(len(blocks[i][0]) for i in prose):
        labels = [label if prose.get(i, True) else None for i, label in enumerate(labels)]
    nothing = True not in labels
    for undecided, run in groupby(range(len(blocks)), lambda i: labels[i] is None and i not in prose):
        run = list(run)
        size = sum(len(blocks[i][0]) for i in run)
        if undecided and (nothing or size >= LONG) and sum(blocks[i][1] for i in run) <= FEW_LINKS * size:
            for i in run:
                labels[i] = True
    before, near = [], None
    for i, label in enumerate(labels):
        near = (i, label) if label is not None else near
        before.append(near)
    near, kept = None, []
    for i in range(len(blocks) - 1, -1, -1):
        near = (i, labels[i]) if labels[i] is not None else near
        label = labels[i]
        if label is None:
            sides = [(abs(i - n[0]), not n[1]) for n in (before[i], near) if n]
            label = blocks[i][3] or bool(sides) and not min(sides)[1]
        if label:
            kept.append(blocks[i][0])
    return "\n".join(reversed(kept))


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, the main text and its length in characters."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_text(spark.read.parquet(table_path(base_dir, "pages")))
