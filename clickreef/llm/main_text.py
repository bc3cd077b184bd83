"""The article of a web page, without the menus, notices and other furniture that surround it."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickreef.session import run_folder

#: Length in words of the passages that count as repeated.
PASSAGE_WORDS = 4

#: A comment, a declaration, or a tag with its slash, name and attributes.
#: No part of a tag runs past the next ``<``, so reading a page takes time in proportion to its length.
TAG = re.compile(r"<(?:!--(?:>|.*?(?:-->|\Z))|[!?][^<>]*>|(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+|[^<>]*)>)", re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements nested deeper than this don't count as parents.
DEEPEST = 200
#: Elements whose content isn't text of the page.
SILENT = frozenset("script style title noscript template textarea iframe svg math object select button datalist audio video canvas".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol optgroup p pre search section summary table tbody td tfoot th thead tr ul".split()
)
ARTICLE = frozenset(("article", "main"))
FURNITURE = frozenset("nav aside form menu dialog search".split())
#: Furniture around an article; within one they hold its title and notes.
EDGES = frozenset(("header", "footer"))
#: Words in an element's class, id or role that name furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe".split()
)


def names_furniture(attributes: str) -> bool:
    values = ("".join(groups) for groups in NAMED.findall(attributes))
    return any(part.lower() in FURNITURE_NAMES for value in values for part in NAME_PART.findall(value))


def page_blocks(page: str) -> list[tuple[str, bool, bool]]:
    """Text blocks of a page in order: the text, whether the article holds it, and whether markup names it furniture.

    Tags left open are closed by the next tag that ends their parent, as browsers do.
    A page without an article element has its article in the element that directly holds most
    of its paragraphs' text.
    """
    blocks, words, stack = [], [], [("", False, False, 0)]
    paragraphs: dict[int, int] = {}
    at = serial = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            holders = [number for _, _, _, number in stack]
            if stack[-1][0] in ("p", "b", "i", "em", "strong", "a", "span"):
                inner = max((i for i, entry in enumerate(stack) if entry[0] == "p"), default=0)
                paragraphs[holders[inner - 1]] = paragraphs.get(holders[inner - 1], 0) + len(text)
            blocks.append((text, stack[-1][1], stack[-1][2], holders))

    def leave(depth: int) -> None:
        del stack[depth:]

    for tag in iter(lambda: TAG.search(page, at), None):
        words.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            words.append(" ")
        if name in BLOCKS:
            close()
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                leave(depth)
            continue
        if name in SILENT:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in EMPTY:
            continue
        if name in BLOCKS:
            inner = {"li": ("ul", "ol", "menu"), "p": ("td", "th", "table")}
            closes = "li" if name == "li" else "p"
            open_one = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in (closes, *inner[closes])), 0)
            if stack[open_one][0] == closes:
                leave(open_one)
        _, in_article, furniture, _ = stack[-1]
        serial += 1
        if name in ARTICLE and not in_article:
            in_article, furniture = True, any(entry[0] in FURNITURE for entry in stack)
        elif name not in ("html", "body"):
            furniture = furniture or name in FURNITURE or (name in EDGES and not in_article) or names_furniture(tag[3])
        if len(stack) < DEEPEST:
            stack.append((name, in_article, furniture, serial))
    words.append(page[at:])
    close()
    if not any(in_article for _, in_article, _, _ in blocks) and paragraphs:
        body = max(paragraphs, key=lambda number: (paragraphs[number], -number))
        return [(text, body in holders, furniture) for text, _, furniture, holders in blocks]
    return [(text, in_article, furniture) for text, in_article, furniture, _ in blocks]


def repeated_passages(outside: DataFrame) -> DataFrame:
    """Where the passages of a block also occur on another page of the same host.

    ``outside`` has a row for each different block of a host, with the lowest and
    highest page that has it. The suffixes of all blocks, cut to ``PASSAGE_WORDS``, are sorted by
    host and text, which brings equal passages together; the sorted stream then shows
    which of them come from more than one page. Blocks shorter than a passage count as a whole.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - PASSAGE_WORDS, F.lit(0)))
    suffixes = outside.select("host", "low", "high", "text", "words", F.explode(starts).alias("start")).select(
        "host", F.array_join(F.slice("words", F.col("start") + 1, PASSAGE_WORDS), " ").alias("suffix"), "low", "high",
        F.xxhash64("text").alias("block"), "start",
    )

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passage, page, waiting = None, None, []
        for batch in batches:
            found = []
            for host, suffix, low, high, block, start in zip(*(c.to_pylist() for c in batch.columns)):
                if (host, suffix) != passage:
                    passage, page, waiting = (host, suffix), low, []
                if waiting is not None and low == high == page:
                    waiting.append((low, block, start))
                    continue
                found += (waiting or []) + [(low, block, start)]
                waiting = None
            columns = list(zip(*found)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32())], ["low", "block", "start"]
            )

    in_order = suffixes.repartitionByRange("host", "suffix").sortWithinPartitions("host", "suffix", "low")
    return in_order.mapInArrow(shared, "low bigint, block bigint, start int")


def unique_runs(pages: DataFrame) -> DataFrame:
    """What is left of the text around the articles without passages that other pages of the host share.

    ``pages`` needs ``page``, ``host`` and ``html``. Returns ``page`` and ``runs``, its (place, text) pairs.
    """

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, host, source in zip(*(c.to_pylist() for c in batch.columns)):
                places: dict[tuple[str, bool], list[int]] = {}
                for place, (text, in_article, furniture) in enumerate(page_blocks(source)):
                    if not in_article:
                        places.setdefault((text, furniture), []).append(place)
                rows += [(page, host, text, furniture, at) for (text, furniture), at in places.items()]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["page", "host", "text", "furniture", "places"])

    found = pages.select("page", "host", "html").mapInArrow(around, "page bigint, host string, text string, furniture boolean, places array<int>")
    blocks = found.groupBy("host", "text").agg(
        F.min("page").alias("low"), F.max("page").alias("high"), F.bool_or("furniture").alias("furniture"), F.min_by("places", "page").alias("places")
    ).withColumn("words", F.split("text", " "))
    covered = repeated_passages(blocks).groupBy("low", "block").agg(F.collect_set("start").alias("starts"))
    unique = blocks.where("low = high and not furniture").withColumn("block", F.xxhash64("text")).join(covered, ["low", "block"], "left")

    def is_unique(word: Column, at: Column) -> Column:
        return ~F.coalesce(F.exists("starts", lambda start: (start <= at) & (at < start + PASSAGE_WORDS)), F.lit(False))

    left = unique.select(F.col("low").alias("page"), "places", F.array_join(F.filter("words", is_unique), " ").alias("text")).where("text <> ''")
    runs = left.select("page", F.explode("places").alias("place"), "text")
    return runs.groupBy("page").agg(F.collect_list(F.struct("place", "text")).alias("runs"))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: its article, block by block in page order, one line each.

    Text inside the article stays, also where other pages have the same text, except for elements
    that markup names as furniture (menus, forms, adverts, reader comments and the like). Text around it
    goes through a suffix array of each host: passages that several pages of
    the host share are its template and go; runs that only one page has stay, unless markup names them furniture.

    ``pages`` needs ``page_id``, ``url`` and ``html``; each row gives one row, repeated rows included.
    Null and empty pages, and pages without text, give an empty text. Pages with a null url share one
    host. Returns ``page_id``, ``url``, ``text`` and ``n_chars``.
    """
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    keyed = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"), F.xxhash64("page_id", "url", "html").alias("page")
    )
    # written, not only planned: Spark then knows the size, and joins without moving the pages while it is small
    folder = run_folder(spark, "unique_runs")
    unique_runs(keyed).write.parquet(folder)
    runs = spark.read.parquet(folder)

    def articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, own in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                kept = {run["place"]: run["text"] for run in own or []}
                for place, (text, in_article, furniture) in enumerate(page_blocks(source)):
                    if in_article and not furniture:
                        kept[place] = text
                texts.append("\n".join(kept[place] for place in sorted(kept)))
            lengths = pa.array([len(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])

    joined = keyed.join(runs, "page", "left").select(F.col("page_id").cast("bigint"), "url", "html", "runs")
    return joined.mapInArrow(articles, "page_id bigint, url string, text string, n_chars bigint")
