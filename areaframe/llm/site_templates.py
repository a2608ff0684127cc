"""Main text of web pages by removing what a site repeats.

Every element subtree of a page is hashed, and Spark counts on how many different pages of a host
each occurs. Subtrees that many pages share are the site's template and are deleted. What is left
of elements that the page itself declares to be no article, such as menus and forms, goes as well,
so that rare adverts and hosts with few pages give clean text too. Inside an article, prose that
recurs is a quotation and stays; only boxes that recur are deleted there.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from hashlib import blake2b
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaframe.llm.written import written

MIN_PAGES = 5
#: Shorter blocks, such as dates and counters, tell pages apart only together.
OWN_CHARS = 25

#: Elements that break lines, and so end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body br center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "title tr ul".split()
)
#: Elements whose content is no prose of the article.
NO_TEXT = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head iframe input map menu nav noscript object option "
    "script select style svg template textarea title video".split()
)
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
#: Inside an article these hold its prose; elsewhere anything may belong to the template.
PROSE = frozenset("b blockquote code dd dt em h1 h2 h3 h4 h5 h6 i li ol p pre span strong table tbody td th thead tr ul a".split())
#: Elements that the start of another of the same group ends.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Parts of class, id and role names that mark boilerplate.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|respond|replies|disqus|consent|contentinfo|cookies?|copyright|footer|gdpr|"
    r"login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notification|pagination|paywall|popup|promo\w*|related|"
    r"search|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_\d-])",
    re.I,
)
#: The same for elements within a line, where other such names belong to the text, as in highlighted code.
MARKED_INLINE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|promo\w*|share|sharing|social|sponsor\w*)(?:$|[\s_\d-])", re.I)
MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][a-zA-Z0-9:-]*))")
#: A quote opens a value only after an equals sign and if it is closed anywhere.
ATTRIBUTES = re.compile(r"(?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: The same without ids: those of headings and within articles are anchors made from titles.
CLASSED = re.compile(NAMED.pattern.replace("class|id|role", "class|role"), re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HIDDEN = re.compile(r"(?:^|\s)(?:hidden(?=\s|$|=)|aria-hidden\s*=\s*[\"']?true)", re.I)


#: Base and modulus of the hashes of block sequences.
BASE, MODULUS = 0x9E3779B97F4A7C15, (1 << 89) - 1


class Element:
    __slots__ = ("name", "start", "dropped", "in_article")

    def __init__(self, name: str, start: int, dropped: bool, in_article: bool):
        self.name, self.start, self.dropped, self.in_article = name, start, dropped, in_article


class PageReader:
    """Reads a page in one pass whose time grows with its length alone, however broken or deeply nested it is.

    Markup is read leniently: an end tag closes what was left open in its element, and ends of
    elements that are not open are skipped.
    """

    def __init__(self, html: str):
        self.blocks: list[tuple[str, bool, bool]] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self.article = False
        self.parts: list[str] = []
        self.stack = [Element("", 0, False, False)]
        self.open: Counter[str] = Counter()
        self.hashes = [0]  # of all blocks up to each
        self.muted: tuple[str, int] | None = None  # a dropped element within a line, and the depth that it stands in
        self.again = 0  # elements of its name open inside it
        self.read(html)

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        self.parts.clear()
        if text:
            self.hashes.append((self.hashes[-1] * BASE + _number(text.encode("utf-8", "surrogatepass"))) % MODULUS)
            self.blocks.append((text, not self.stack[-1].dropped, self.stack[-1].in_article))

    def close(self) -> None:
        self.end_block()
        element = self.stack.pop()
        self.open[element.name] -= 1
        if self.muted and len(self.stack) < self.muted[1]:
            self.muted = None
        inside = element.in_article and element.name not in ARTICLE
        eligible = element.name not in ("html", "body") and element.name not in ARTICLE
        prose = inside and element.name in PROSE and not element.dropped
        end = len(self.blocks)
        if eligible and element.start < end and not prose:
            content = (self.hashes[end] - self.hashes[element.start] * pow(BASE, end - element.start, MODULUS)) % MODULUS
            self.subtrees.append((_number(f"{element.name} {end - element.start} {content}".encode()), element.start, end))

    def end_tag(self, name: str) -> None:
        if self.muted and name == self.muted[0]:
            self.again -= 1
            if self.again < 0:
                self.muted = None
        elif name in BLOCKS or name in NO_TEXT:
            if self.open[name]:
                while self.stack[-1].name != name:
                    self.close()
                self.close()
            self.end_block()

    def start_tag(self, name: str, attributes: str) -> None:
        inline = name not in BLOCKS and name not in NO_TEXT
        if inline:
            if self.muted:
                self.again += name == self.muted[0]
            elif attributes and any(MARKED_INLINE.search("".join(m)) for m in CLASSED.findall(attributes)):
                self.muted, self.again = (name, len(self.stack)), 0
            return
        names = CLASSED if self.stack[-1].in_article or name in HEADINGS else NAMED
        marks = any(MARKED.search("".join(m)) for m in names.findall(attributes)) if attributes else False
        self.end_block()
        if name in BLOCKS and self.stack[-1].name == "p":
            self.close()
        while self.stack[-1].name in CLOSES.get(name, ()):
            self.close()
        above = self.stack[-1]
        if name in ARTICLE and not above.dropped:
            self.article = True
        dropped = name in NO_TEXT or (name == "header" and not above.in_article) or (
            (marks or bool(HIDDEN.search(attributes))) and name not in ("html", "body", *ARTICLE)
        )
        self.stack.append(Element(name, len(self.blocks), above.dropped or dropped, above.in_article or name in ARTICLE))
        self.open[name] += 1

    def read(self, html: str) -> None:
        at, size = 0, len(html)
        while at < size:
            found = MARKUP.search(html, at)
            if not self.muted:
                self.parts.append(html[at : found.start() if found else size])
            if not found:
                break
            comment, ends, name = found.groups()
            if comment:
                end = html.find("-->", found.end())
                at = size if end < 0 else end + 3
                continue
            attributes = ATTRIBUTES.match(html, found.end()) if name else None
            end = attributes.end() if name else html.find(">", found.end())
            if not 0 <= end < size:  # markup that never ends is text
                self.parts.append(html[found.start() :])
                break
            at = end + 1
            name = (name or "").lower()
            if ends:
                self.end_tag(name)
            elif name in RAW:
                closing = re.compile(f"</{name}", re.I).search(html, at)
                end = html.find(">", closing.end()) if closing else -1
                at = size if end < 0 else end + 1
                self.end_block()
            elif name in VOID:
                if name in BLOCKS:
                    self.end_block()
            elif name:
                self.start_tag(name, attributes[0])
        self.end_block()
        while len(self.stack) > 1:
            self.close()


def read_page(html: str) -> tuple[list[tuple[str, bool]], list[tuple[int, int, int]]]:
    """The blocks of text and the element subtrees of a page.

    Blocks are (text, whether it may be main text) in page order, references decoded and white
    space made single. Text may be main text unless its element is declared to be something else
    or it stands outside the article of a page that has one.
    Subtrees are (hash, first block, block after the last) of elements that may be template.
    """
    page = PageReader(html)
    return [(text, kept and (inside or not page.article)) for text, kept, inside in page.blocks], page.subtrees


def _number(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "big", signed=True)


def read_main_text(html: str | None) -> dict:
    """What may be main text of a page, and the subtrees that hold any of it.

    ``texts`` are the blocks, packed as they take most of the room that a page needs, and subtree
    ``hashes[i]`` holds those from ``starts[i]`` up to ``ends[i]``. ``contents`` are hashes by which
    pages are told apart, of the longest block first.
    """
    blocks, subtrees = read_page(html or "")
    before = list(accumulate((int(kept) for _, kept in blocks), initial=0))
    texts = [text for text, kept in blocks if kept]
    held = [(h, before[start], before[end]) for h, start, end in subtrees if before[start] < before[end]]
    longest = sorted({text for text in texts if len(text) >= OWN_CHARS}, key=lambda x: (-len(x), x)) or [" ".join(texts)]
    return {
        "texts": zlib.compress("\n".join(texts).encode("utf-8", "surrogatepass")),
        "hashes": [h for h, _, _ in held],
        "starts": [start for _, start, _ in held],
        "ends": [end for _, _, end in held],
        "contents": [_number(text.encode("utf-8", "surrogatepass")) for text in longest],
    }


def without_template(page: dict, template: set[int]) -> str:
    """The blocks that stand in no subtree of ``template``, joined by a space."""
    texts = zlib.decompress(page["texts"]).decode("utf-8", "surrogatepass").split("\n")
    inside = [0] * (len(texts) + 1)
    for subtree, start, end in zip(page["hashes"], page["starts"], page["ends"]):
        if subtree in template:
            inside[start] += 1
            inside[end] -= 1
    return " ".join(text for text, depth in zip(texts, accumulate(inside)) if not depth)


def main_text_of(html: str | None, template: set[int]) -> str:
    """Main text of a page without the subtrees in ``template``; empty for null."""
    return without_template(read_main_text(html), template)


def template_subtrees(found: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """(__host, __page, __template): for each page the hashes of its subtrees that its host repeats.

    ``found`` has __host, __page (a key of the html), __hashes and __contents, as
    :func:`read_main_text` gives them. A subtree is template if it recurs on
    ``min_pages`` different pages. Pages count as different if their rarest blocks of main text
    differ, the longest of equally rare ones, so neither do copies of one page make its content a
    template, nor does a long notice on all pages make them look alike.
    """
    key = ["__host", "__page"]
    blocks = found.select(*key, F.posexplode("__contents").alias("place", "block"))
    contents = (
        blocks.join(blocks.groupBy("__host", "block").agg(F.count("*").alias("pages")), ["__host", "block"])
        .groupBy(*key)
        .agg(F.min(F.struct("pages", "place", "block"))["block"].alias("content"))
    )
    subtrees = found.select(*key, F.explode("__hashes").alias("subtree"))
    repeated = (
        subtrees.join(contents, key)
        .select("__host", "content", "subtree")
        .distinct()
        .groupBy("__host", "subtree")
        .count()
        .where(F.col("count") >= min_pages)
        .select(F.col("__host").alias("host"), F.col("subtree").alias("template"))
    )
    return (
        subtrees.join(repeated, (F.col("__host") == F.col("host")) & (F.col("subtree") == F.col("template")))
        .groupBy(*key)
        .agg(F.collect_set("subtree").alias("__template"))
    )


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html", min_pages: int = MIN_PAGES, keep: list[str] | None = None
) -> DataFrame:
    """``pages`` with text, the main text of each page; a column of this name is replaced.

    White space inside a block becomes one space, and blocks are joined by one. Null and empty
    pages have an empty text. Pages without a readable host share one. Repeated rows are read
    each on its own. Only the columns in ``keep`` are returned if it is given; without the html,
    which is read once, less is written and shuffled.
    """
    columns = [c for c in (pages.columns if keep is None else keep) if c != "text"]
    parts = "texts binary, hashes array<long>, starts array<int>, ends array<int>, contents array<long>"

    @F.pandas_udf(parts)
    def read(htmls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([read_main_text(h) for h in htmls], columns=["texts", "hashes", "starts", "ends", "contents"])

    host = F.xxhash64(F.coalesce(F.try_parse_url(F.col(url), F.lit("HOST")), F.lit(""))).alias("__host")
    found = pages.select(
        F.struct(*columns).alias("__row") if columns else F.lit(None).alias("__row"),
        host,
        F.coalesce(F.xxhash64(html), F.lit(0)).alias("__page"),
        read(F.col(html)).alias("__read"),
    )
    names = ("texts", "hashes", "starts", "ends", "contents")
    found = written(found.select("__row", "__host", "__page", *[F.col(f"__read.{n}").alias(f"__{n}") for n in names]), "pages")

    @F.pandas_udf("string")
    def main_text(texts: pd.Series, hashes: pd.Series, starts: pd.Series, ends: pd.Series, templates: pd.Series) -> pd.Series:
        rows = zip(texts, hashes, starts, ends, templates)
        return pd.Series([without_template(dict(zip(names, row)), set() if row[4] is None else set(row[4])) for row in rows], dtype=object)

    return (
        found.drop("__contents")
        .join(template_subtrees(found, min_pages), ["__host", "__page"], "left")
        .select("__row", main_text("__texts", "__hashes", "__starts", "__ends", "__template").alias("__text"))
        .select(*[F.col("__row")[c].alias(c) for c in columns], F.col("__text").alias("text"))
    )


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The article text of every web page, without what its site repeats."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_main_text(pages, keep=["page_id", "url"]).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
