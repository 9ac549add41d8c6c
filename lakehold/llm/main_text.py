"""The main text of web pages, found by the consensus of each host's pages.

Pages of a host share templates. On each page, the innermost container that holds all prose, other
than that of menus and the like, casts a vote for its path: the tags from the root down with their
classes, numbers left out. The paths with most votes at a host are then used to extract all its
pages, so that a page with little prose, or a long menu, is still cut where its neighbours are.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.llm.text_arrays import slices
from lakehold.llm.url_trust import host_and_path
from lakehold.workspace import new_run_dir

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content isn't markup, and isn't text of the page either.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "object", "annotation", "annotation-xml"}
CONTAINERS = set(
    "html head body main article section div nav header footer aside form ul ol dl table figure blockquote".split()
)
BLOCKS = CONTAINERS | set(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr caption figcaption pre hr address details summary fieldset option".split()
)
SPACES = {"br", "td", "th"}
#: Containers that never belong to the text by their tag, and those that don't by a word in their class,
#: id or role, or as forms, unless they hold most of the page's prose: such words also name whole layouts.
APART_TAGS = set("head nav header footer aside menu button select dialog".split())
APART_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "menu nav navbar navigation newsletter notice pagination popup promo promoted related share sharing sidebar "
    "social sponsor sponsored subscribe widget".split()
)
#: Of these words, the ones for sections that can be longer than the text itself. They stand apart at any
#: length if the title, main or article element is elsewhere on the page.
LONG_WORDS = set(
    "ad ads advert advertisement comment comments consent cookie cookies newsletter notice popup promo promoted "
    "related sponsor sponsored subscribe".split()
)
#: Words that also name parts of an article, as in "post-header" or "share-price". Within a longer name
#: they only count beside one of FRAME_WORDS, as in "site-header" or "share-buttons".
WEAK_WORDS = set("header share".split())
FRAME_WORDS = set(
    "bar box button buttons container global icon icons inner link links main nav page panel site social this tools "
    "top widget wrap wrapper".split()
)
#: Containers that no word sets apart.
TEXT_TAGS = set("html body main article".split())
#: How a container is named: as text, as something apart, as that with a long text, or apart by its tag.
TEXT, NAMED, LONG, ALWAYS = range(4)
#: Characters of a path beyond which its beginning is replaced by a digest.
LONGEST_PATH = 1000
#: Paths that a host's pages are extracted by at most, and the share of votes that each needs.
PATHS, LEAST_VOTES = 5, 0.02


@dataclass
class Container:
    """`prose` is what its own blocks hold outside links; `titles` (with main elements) and `articles` are in it."""

    path: str
    parent: int
    kind: int = TEXT
    titles: int = 0
    articles: int = 0
    prose: int = 0
    apart: bool = False


@dataclass
class Page:
    """Containers, the root first, and blocks of text with the number of their container."""

    containers: list[Container] = field(default_factory=lambda: [Container("", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _apart_words(value: str) -> set[str]:
    """The words in a class, id or role that name something apart from the text."""
    found = set()
    for name in value.split():
        parts = set(re.split(r"[^a-z]+", name)) - {""}
        words = APART_WORDS & parts
        if parts <= WEAK_WORDS or parts & FRAME_WORDS or not words <= WEAK_WORDS:
            found |= words
    return found


def _named(tag: str, attributes: str, in_article: bool) -> tuple[str, int]:
    """A container's step in a path, and its kind. An article's own header holds its title and lead."""
    apart = tag in APART_TAGS and not (tag == "header" and in_article)
    kind, classes = ALWAYS if apart else NAMED if tag == "form" else TEXT, ""
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values).lower()
        words = _apart_words(value) if tag not in TEXT_TAGS else ()
        if words:
            kind = max(kind, NAMED if LONG_WORDS.isdisjoint(words) else LONG)
        if name.lower() == "class":
            classes = "".join(f".{word}" for word in sorted(re.sub(r"\d+", "#", value).split()))
    return tag + classes, kind


def _sums(page: Page, least: int) -> list[int]:
    """The prose in each container and those within it, without containers of kind `least` or above."""
    sums = [container.prose for container in page.containers]
    for i in range(len(sums) - 1, -1, -1):
        container = page.containers[i]
        if container.kind >= least:
            sums[i] = 0
        elif i:
            sums[container.parent] += sums[i]
    return sums


def _set_apart(page: Page) -> None:
    """Decide which containers stand apart from the text."""
    root = page.containers[0]
    for container in reversed(page.containers[1:]):
        page.containers[container.parent].titles += container.titles
        page.containers[container.parent].articles += container.articles
    for container in page.containers:
        if container.kind == LONG and (container.titles or root.titles + root.articles == container.articles):
            container.kind = NAMED
    least = LONG
    sums = _sums(page, least)
    if not sums[0]:
        least = ALWAYS
        sums = _sums(page, least)
    for i, container in enumerate(page.containers[1:], 1):
        few = container.kind != TEXT and 2 * sums[i] <= sums[0]
        container.apart = page.containers[container.parent].apart or container.kind >= least or few


def _says(part: str) -> bool:
    """Whether there is more than signs and spaces, such as those between links."""
    return any(map(str.isalnum, html.unescape(part) if "&" in part else part))


def read_page(text: str) -> Page:
    """Split markup into blocks of text. Unclosed and stray tags are taken as browsers take them, roughly."""
    page, parts, prose = Page(), [], 0
    stack: list[tuple[str, int]] = [("", 0)]
    opened: Counter[str] = Counter()
    at, in_link, in_title, size = 0, False, False, len(text)
    last = text.rfind(">") + 1  # no tag ends beyond

    def end_block() -> None:
        nonlocal prose
        words = " ".join(html.unescape("".join(parts)).split())
        if words:
            page.blocks.append((stack[-1][1], words))
            page.containers[stack[-1][1]].prose += prose
        parts.clear()
        prose = 0

    while at < size:
        found = TAG.search(text, at, last)
        part = text[at : found.start() if found else size]
        if part:
            parts.append(part)
            if not in_link and _says(part):
                prose += len(part)
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if tag in RAW and not found[1]:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(text, at)
            at = close.end() if close else size
        elif tag == "a":
            in_link = not found[1] and not in_title
        elif tag in SPACES:
            parts.append(" ")
        elif tag in BLOCKS:
            end_block()
            in_link, in_title = False, tag == "h1" and not found[1]
            page.containers[stack[-1][1]].titles += in_title
            if tag not in CONTAINERS:
                continue
            if not found[1]:
                name, kind = _named(tag, found[3], opened["article"] > 0)
                parent = stack[-1][1]
                above = page.containers[parent]
                path = above.path if len(above.path) < LONGEST_PATH else hashlib.md5(above.path.encode()).hexdigest()
                path = f"{path}>{name}" if path else name
                page.containers.append(Container(path, parent, kind, tag == "main", tag == "article"))
                stack.append((tag, len(page.containers) - 1))
                opened[tag] += 1
            elif opened[tag]:
                while stack[-1][0] != tag:
                    opened[stack.pop()[0]] -= 1
                opened[stack.pop()[0]] -= 1
    end_block()
    _set_apart(page)
    return page


def best_path(page: Page) -> str | None:
    """The path of the innermost container that holds all prose of the page that doesn't stand apart."""
    prose = [0 if container.apart else container.prose for container in page.containers]
    for i in range(len(prose) - 1, 0, -1):
        prose[page.containers[i].parent] += prose[i]
    best = 0
    for i in range(1, len(prose)):
        if page.containers[i].parent == best and prose[i] == prose[best] > 0:
            best = i
    return page.containers[best].path if prose[best] else None


def text_at(page: Page, path: str | None) -> str | None:
    """The blocks in containers with this path, one to a line; none if the page has no such container."""
    inside: list[bool] = []
    for container in page.containers:
        inside.append(not container.apart and (container.path == path or container.parent >= 0 and inside[container.parent]))
    return "\n".join(text for i, text in page.blocks if inside[i]) if any(inside) else None


def keeps_prose(page: Page, path: str) -> bool:
    """Whether containers with this path hold all prose of the page that doesn't stand apart."""
    inside: list[bool] = []
    for container in page.containers:
        inside.append(container.path == path or container.parent >= 0 and inside[container.parent])
    return all(held or container.apart or not container.prose for held, container in zip(inside, page.containers))


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Every row's id, `url` and `text`, the page's main text with one block to a line.

    A page is cut by its own best path if that is one of its host's winning ones, or else by the first of
    these that loses none of its prose, or else by its own after all. Null and empty pages, and pages without
    prose, have an empty text. Pages without a host vote together.
    """
    path = new_run_dir(pages.sparkSession, "main-text")
    host, _ = host_and_path(F.col(f"`{url_column}`"))
    columns = zip((id_column, url_column, html_column), ("id", "url", "html"))
    pages = pages.select(*[F.col(f"`{column}`").alias(name) for column, name in columns], host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [best_path(read_page(text or "")) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["host", "path"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string").where("path is not null")
    votes.groupBy("host", "path").agg(F.count("*").alias("votes")).write.parquet(path)
    votes = pages.sparkSession.read.parquet(path)
    of_host = Window.partitionBy("host")
    place = F.row_number().over(of_host.orderBy(F.desc("votes"), "path"))
    votes = votes.select("*", place.alias("place"), F.sum("votes").over(of_host).alias("total"))
    winners = votes.where((F.col("place") <= PATHS) & (F.col("votes") >= LEAST_VOTES * F.col("total")))
    winners = winners.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "path"))).alias("paths"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            texts = []
            for text, paths in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                page = read_page(text or "")
                own, paths = best_path(page), paths or []
                tried = [own] if own in paths else [*(path for path in paths if keeps_prose(page, path)), own]
                texts.append(next(filter(None, (text_at(page, path) for path in tried if path is not None)), ""))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])

    joined = pages.join(winners, "host", "left").select("id", "url", "html", "paths.path")
    kind = pages.schema["id"].dataType.simpleString()
    return joined.mapInArrow(extract, f"id {kind}, url string, text string").withColumnRenamed("id", id_column)
