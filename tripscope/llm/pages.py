"""The main text of web pages, without the parts that a site's pages have in common.

Container elements are hashed with all they hold and counted per host; those that recur on many of its pages are
the site's template and go. Elements whose kind or naming marks them as navigation, adverts, notices, forms or
comments go on any page.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import texts
from tripscope.session import stored

#: Pages of a host, and their share of all its pages, that must have an element before it counts as template.
TEMPLATE_PAGES = 10
TEMPLATE_SHARE = 0.05
_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that are skipped up to their end tag, and those that stand in a line of text, with all they hold.
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.IGNORECASE) for name in "script style template noscript iframe title textarea".split()}
_EMBEDDED = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in "svg math select object video audio".split()}
_DRAWN = {"svg", "math"}
_ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
#: Containers that a site may repeat, elements that never hold main text, and those that do.
_CONTAINERS = set("div section ul ol dl table aside header footer nav form figure".split())
_DROPPED = set("nav footer aside form button dialog menu svg select object video audio annotation annotation-xml".split())
_MAIN = {"main", "article"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CODE = {"pre", "code"}
#: Words that mark an element as something else than main text if its class, id, role or label has no others than
#: these and general ones: "share-buttons" does, "has-sidebar" and "related-work" don't.
_NAMED = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup "
    "comment comments disqus replies respond menu nav navbar navigation breadcrumb breadcrumbs pagination pager sidebar complementary contentinfo footer masthead toolbar widget "
    "related recommended share sharing social search login".split()
)
_GENERAL = set("area articles bar block body box button buttons container form item items links list posts section wrap wrapper".split())
_REMARKS = set("comment comments replies respond".split())


def _attributes(marks: str) -> dict[str, str]:
    return {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(marks)}


def _named(attributes: dict[str, str], kinds: tuple[str, ...], wanted: set[str] = _NAMED) -> bool:
    """Whether a class or another whole name consists of wanted and general words."""
    names = [n for k in kinds if k in attributes for n in (attributes[k].split() if k == "class" else [attributes[k]])]
    found = [{w for w in re.split(r"[\W\d_]+", n.lower()) if w} for n in names]
    return any(words & wanted and words <= wanted | _GENERAL for words in found)


class Page:
    """A page's elements in page order, each after its parent, and its text pieces with the element they are in."""

    def __init__(self, html: str) -> None:
        self.html = html
        self.names, self.parents, self.starts, self.ends, self.marks = [""], [-1], [0], [len(html)], [""]
        self.main = [False]  # whether an element is a main part or article, or in one
        self.held: list[set[str]] = [set()]  # which of main, article and headings are in an element
        self.pieces: list[tuple[int, str | None]] = []  # None parts blocks
        within = [""]  # the outermost embedded element that an element is or is in
        closed: dict[str, int] = {}  # where the last end tag of an embedded element is
        stack, read = [0], 0
        while m := _TAG.search(html, read):
            if m.start() > read:
                self.pieces.append((stack[-1], html[read : m.start()]))
            read = m.end()
            if m["name"] is None:
                continue
            name = m["name"].lower()
            outer = within[stack[-1]]
            empty = m["more"].endswith("/") and (name in _DRAWN or outer in _DRAWN)
            if name in _RAW and not m["end"]:
                if not empty:
                    end = _RAW[name].search(html, read)
                    read = end.end() if end else len(html)
                continue
            inline = name in _INLINE or name in _EMBEDDED or bool(outer)
            if name == "br":
                self.pieces.append((stack[-1], " "))
            elif not inline:
                self.pieces.append((stack[-1], None))
            if name in _VOID or empty:
                continue
            if name in _EMBEDDED and not m["end"]:
                if name not in closed:
                    closed[name] = max((e.start() for e in _EMBEDDED[name].finditer(html)), default=-1)
                if closed[name] < read:  # never closed
                    continue
            if m["end"]:
                if name in (self.names[i] for i in stack[1:]):
                    while True:
                        last = stack.pop()
                        self.ends[last] = m.end()
                        if self.names[last] == name:
                            break
                continue
            if not inline and "p" in (open_p := [self.names[i] for i in stack]):
                at = len(open_p) - 1 - open_p[::-1].index("p")
                if not any(self.names[i] in _CONTAINERS | _MAIN for i in stack[at:]):  # a block ends an open paragraph
                    for i in stack[at:]:
                        self.ends[i] = m.start()
                    del stack[at:]
            main = name in _MAIN and not (name == "article" and _named(_attributes(m["more"]), ("class",), _REMARKS))  # comments can be articles
            if main or name in _HEADINGS:
                for i in stack:
                    self.held[i].add(name)
            self.main.append(main or self.main[stack[-1]])
            self.held.append({name} if main or name in _HEADINGS else set())
            within.append(outer or (name if name in _EMBEDDED else ""))
            self.names.append(name)
            self.parents.append(stack[-1])
            self.starts.append(m.start())
            self.ends.append(len(html))
            self.marks.append(m["more"])
            stack.append(len(self.names) - 1)
        if read < len(html):
            self.pieces.append((stack[-1], html[read:]))

    def containers(self) -> dict[int, int]:
        """Elements that may be template, with a hash of all they hold.

        None is in a main part or article, holds one, or holds over half of the page.
        """
        found = {}
        for i, name in enumerate(self.names):
            if name in _CONTAINERS and not self.main[i] and not self.held[i] & _MAIN and 2 * (self.ends[i] - self.starts[i]) <= len(self.html):
                found[i] = xxhash.xxh64_intdigest(self.html[self.starts[i] : self.ends[i]].encode("utf-8", "replace")) - (1 << 63)
        return found

    def _other(self, i: int, code: bool) -> bool:
        """Whether an element is no main text by its kind or naming.

        Names don't count for elements that are or hold a main part, an article or a page's title, nor for
        headings and parts of code, whose comments are named. Sections often take their id from their heading,
        so an id doesn't count if there is one.
        """
        name, marks, held = self.names[i], self.marks[i], self.held[i]
        core = bool(held & {*_MAIN, "h1"})
        if name in _DROPPED and not (name == "form" and core) or name == "header" and not self.main[i]:
            return True
        if not marks or name in ("html", "body"):
            return False
        found = _attributes(marks)
        if "hidden" in found or _HIDDEN.search(found.get("style", "")):
            return True
        return not (core or code or name in _HEADINGS) and _named(found, ("class", "role", "aria-label") if held else ("class", "role", "aria-label", "id"))

    def text(self, template: set[int]) -> str:
        """The main text: white space in a block is one blank, blocks are lines."""
        shared = {i for i, h in self.containers().items() if h in template} if template else set()
        gone, code = [False], [False]
        for i in range(1, len(self.names)):
            p = self.parents[i]
            code.append(code[p] or self.names[i] in _CODE)
            gone.append(gone[p] or i in shared or self._other(i, code[p]))
        focused = any(a and not g for a, g in zip(self.main, gone))
        blocks, block = [], []
        for i, piece in [*self.pieces, (0, None)]:
            if piece is None:
                if words := unescape("".join(block)).split():
                    blocks.append(" ".join(words))
                block = []
            elif not gone[i] and (self.main[i] or not focused):
                block.append(piece)
        return "\n".join(blocks)


def _host(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def main_text(frame: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", pages: int = TEMPLATE_PAGES, share: float = TEMPLATE_SHARE) -> DataFrame:
    """``id``, ``url`` and ``text``, the main text of each page, which is empty if there is none.

    If a page marks its main part or article, only that counts, and all of it, however many copies the site has.
    On other pages an element is template if at least ``pages`` pages of the host and the share ``share`` of them
    have it, unless it holds over half of the page. Null html counts as empty; pages without a host form one site;
    repeated rows each give a row; other columns are not carried.
    """
    rows = frame.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("text"))
    keyed = rows.select("id", "url", "text", F.xxhash64("id", "url", "text").alias("page"), _host("url").alias("host"))

    def hashes(batch: pa.RecordBatch) -> dict:
        found = [[None, *sorted(set(Page(t or "").containers().values()))] for t in batch.column("text").to_pylist()]
        return {"page": batch.column("page"), "host": batch.column("host"), "parts": found}

    parts = texts.per_slice(keyed.select("page", "host", "text"), hashes, "page long, host string, parts array<long>").select("page", "host", F.explode("parts").alias("part"))
    held = stored(parts.distinct(), "page-parts")
    sizes = held.where("part is null").groupBy("host").agg(F.count("*").alias("all"))  # each page has one null part
    common = held.where("part is not null").groupBy("host", "part").agg(F.count("*").alias("pages")).where(F.col("pages") >= pages)
    template = stored(common.join(sizes, "host").where(F.col("pages") >= F.col("all") * share).select("host", "part"), "templates")
    own = stored(held.join(template, ["host", "part"]).groupBy("page").agg(F.collect_list("part").alias("template")), "page-templates")

    def extract(batch: pa.RecordBatch) -> dict:
        known = batch.column("template").to_pylist()
        found = [Page(t or "").text(set(k or ())) for t, k in zip(batch.column("text").to_pylist(), known)]
        return {"id": batch.column("id"), "url": batch.column("url"), "text": found}

    return texts.per_slice(keyed.join(own, "page", "left").select("id", "url", "text", "template"), extract, "id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
