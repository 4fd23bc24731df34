"""Main text of web pages, with site templates deduced from equivalence classes.

Each text block of a page is a token: its words and the path of elements it stands in.
Tokens of a host that occur on exactly the same pages form an equivalence class. A class
that spans much of the host is template, not content. Where such classes fill most of
what a path holds, the path is a fixed part of the template; the other paths are slots
that pages fill with their own text. Occurrence vectors are summed hashes, so a host of
any size is one aggregate and no page list is ever gathered.

An ``article`` or ``main`` element says where the slots of interest are, and elements
that are menus, adverts, comments and the like by name or class are left out. Pages
without such an element rely on the template alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.sizing import broadcast_if_small
from riskframe.llm.common import each, stored, table

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "object", "svg", "annotation", "annotation-xml", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "meter", "output", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    "math", "menclose", "merror", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mroot", "mrow", "ms", "mspace",
    "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics",
}
#: Elements, and words of a class, id or role, that never hold main text.
NOISE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
NOISE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent", "notice", "popup", "modal",
    "newsletter", "subscribe", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "comment", "comments", "respond",
    "share", "social", "related", "complementary", "contentinfo", "search", "dialog", "alert",
}
#: These are part of an article when they stand in one.
OUTER_NOISE = {"header", "masthead"}
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
NOISE, PLAIN, MAIN = 0, 1, 2

#: A class is template if it spans so many pages and such a share of the host; a path is fixed if such a share of it is template.
MIN_PAGES, MIN_SPAN, MIN_FIXED = 3, 0.5, 0.5
#: Hosts whose template paths are sent to every task, at most.
MAX_HOSTS = 100_000


#: Marks of an element: it is noise by name, by its class words or as a form, or outside an article only.
HARD, SOFT, FORM, OUTER = 1, 2, 3, 4


def _marks(tag: str, attributes: str) -> tuple[int, bool]:
    """Why an element may be noise, and whether it is an article."""
    words: set[str] = set()
    named = {}
    for name, value in ATTRIBUTE.findall(attributes):
        own = set(re.split(r"[^a-z]+", value.lower()))
        named[name.lower()] = own
        words |= own
    main = tag in ("article", "main") or "main" in named.get("role", ()) or "articlebody" in named.get("itemprop", ())
    if tag in NOISE_TAGS:
        return FORM if tag == "form" else HARD, main
    # Words within a sentence have classes of their own, such as the comments in a code listing.
    if tag in ("html", "body", "main") or tag in INLINE:
        return 0, main
    return SOFT if words & NOISE_WORDS else OUTER if tag == "header" or words & OUTER_NOISE else 0, main


def _roles(marked: list[tuple[int, int, bool]], sizes: list[int]) -> list[int]:
    """Role of the text in each marked element, given as (parent, mark, is an article).

    Class words and forms do not make noise of what holds the article: where an article
    dropped for them has more text than all that is kept, it is taken back with what is
    around it. The one with the least noise around it counts, so comments stay out.
    """
    free: set[int] = set()

    def around(k: int) -> list[int]:
        found = []
        while k:
            found.append(k)
            k = marked[k][0]
        return found

    def roles() -> list[int]:
        out = [PLAIN]
        for k, (parent, mark, main) in enumerate(marked[1:], 1):
            above = out[parent]
            noise = mark in (HARD, SOFT, FORM) and k not in free or mark == OUTER and above != MAIN
            out.append(NOISE if above == NOISE or noise else MAIN if main else above)
        return out

    def kept(out: list[int]) -> int:
        return sum(n for n, r in zip(sizes, out) if r == MAIN) or sum(n for n, r in zip(sizes, out) if r == PLAIN)

    if not any(mark in (SOFT, FORM) for _, mark, _ in marked):
        return roles()
    articles = [k for k, x in enumerate(marked) if x[2]]
    free.update(a for k in articles for a in around(k) if marked[a][1] == FORM)
    strict = roles()
    lost = [k for k in articles or range(1, len(marked)) if strict[k] == NOISE and not any(marked[a][1] == HARD for a in around(k))]
    if not lost or not articles and kept(strict):
        return strict
    if articles:
        noise = {k: 2 * sum(marked[a][1] == SOFT for a in around(k)[1:]) + (marked[k][1] == SOFT) for k in lost}
        least = min(noise.values())
        lost = [k for k in lost if noise[k] == least]
    else:
        lost = [max(lost, key=sizes.__getitem__)]
    free.update(a for k in lost for a in around(k))
    taken = roles()
    more = sum(n for n, a, b in zip(sizes, strict, taken) if b == MAIN != a)
    return taken if not articles or more > kept(strict) else strict


def blocks(html: str) -> list[tuple[int, str, str]]:
    """(role, path, text) of each text block in page order, white space collapsed."""
    found: list[tuple[int, str, str]] = []
    marked: list[tuple[int, int, bool]] = [(0, 0, False)]
    stack: list[tuple[str, int, str]] = [("", 0, "")]
    text: list[str] = []
    place, path, at = 0, "", 0

    def close() -> None:
        words = " ".join(unescape("".join(text)).split())
        if words:
            found.append((place, path, words))
        text.clear()

    def take(piece: str) -> None:
        nonlocal place, path
        if piece:
            now = stack[-1]
            if now[1] != place and text:
                close()
            if not text or not "".join(text).strip():
                place, path = now[1], now[2]
            text.append(piece)

    while tag := TAG.search(html, at):
        take(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if tag[1] or tag[4]:
            if name not in INLINE:
                close()
            if any(x[0] == name for x in stack[1:]):
                while stack.pop()[0] != name:
                    pass
            continue
        attributes = tag[3] or tag[6] or ""
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            if not attributes.endswith("/"):
                at = end.end() if end else len(html)
            continue
        if name == "br":
            take(" ")
            continue
        if name not in INLINE:
            close()
            if name in CLOSES_P and any(x[0] == "p" for x in stack):
                while stack.pop()[0] != "p":
                    pass
            elif name in ("li", "tr", "td", "th", "dt", "dd", "option") and stack[-1][0] == name:
                stack.pop()
        if name not in VOID:
            above = stack[-1]
            own = above[1]
            mark, main = _marks(name, attributes)
            if mark or main and not (name in INLINE and marked[own][2]):
                own = len(marked)
                marked.append((above[1], mark, main))
            stack.append((name, own, above[2] if name in INLINE else f"{above[2]}/{name}"))
    take(html[at:])
    close()
    sizes = [0] * len(marked)
    for place, _, words in found:
        sizes[place] += len(words)
    roles = _roles(marked, sizes)
    return [(roles[place], path, words) for place, path, words in found]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.int32()), ("path", pa.string()), ("text", pa.string())]))
    for batch in batches:
        pages = [[dict(zip(("role", "path", "text"), b)) for b in blocks(html or "")] for html in each(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pages, kind)], ["page", "blocks"])


def fixed_paths(parsed: DataFrame) -> DataFrame:
    """``host, fixed``: the paths of each host that its template fills."""
    page = F.monotonically_increasing_id()
    tokens = parsed.select("host", page.alias("at"), F.explode(F.array_distinct(F.transform("blocks", lambda b: F.struct(b["path"].alias("path"), F.coalesce(b["words"], F.xxhash64(b["text"])).alias("words"))))).alias("token"))
    seen = tokens.groupBy("host", "token.path", "token.words").agg(
        F.count("*").alias("pages"), F.sum(F.xxhash64("at").cast("decimal(38,0)")).alias("vector")
    )
    classes = seen.groupBy("host", "vector", "pages").agg(F.count("*").alias("tokens"))
    sizes = parsed.groupBy("host").agg(F.count("*").alias("host_pages"))
    valid = classes.join(sizes, "host").where((F.col("pages") >= MIN_PAGES) & (F.col("pages") >= MIN_SPAN * F.col("host_pages"))).select("host", "vector", "pages", F.lit(1).alias("valid"))
    share = F.sum(F.when(F.col("valid") == 1, F.col("pages")).otherwise(0)) / F.sum("pages")
    paths = seen.join(valid, ["host", "vector", "pages"], "left").groupBy("host", "path").agg(share.alias("share"))
    return paths.where(F.col("share") >= MIN_FIXED).groupBy("host").agg(F.collect_set("path").alias("fixed"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text`` of every page, blocks joined by an empty line.

    A null html counts as empty; a page without main text gets the empty text. Pages with
    a null url share one nameless host. Repeated rows stay repeated.
    """
    page = F.struct(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"))
    # Noise is never returned, so a hash of its text is enough to tell template from content.
    noise = lambda b: b["role"] == NOISE
    short = F.transform("blocks", lambda b: F.struct(
        b["role"].alias("role"), b["path"].alias("path"), F.when(~noise(b), b["text"]).alias("text"), F.when(noise(b), F.xxhash64(b["text"])).alias("words")
    ))
    parsed = stored(
        pages.select(page.alias("page"), F.col(html_col).alias("html"))
        .mapInArrow(_parse, "page struct<page_id: bigint, url: string>, blocks array<struct<role: int, path: string, text: string>>")
        .select("page.*", F.coalesce(F.regexp_extract("page.url", r"^\w+://([^/?#]+)", 1), F.lit("")).alias("host"), short.alias("blocks")),
        "page-blocks", compression="zstd",
    )
    fixed = broadcast_if_small(stored(fixed_paths(parsed), "page-templates"), MAX_HOSTS)
    # Only pages without an article need their host's template.
    article = F.exists("blocks", lambda b: b["role"] == MAIN)
    own = F.filter("blocks", lambda b: b["role"] == MAIN)
    rest = F.filter("blocks", lambda b: (b["role"] == PLAIN) & ~F.coalesce(F.array_contains("fixed", b["path"]), F.lit(False)))
    text = lambda chosen: F.array_join(F.transform(chosen, lambda b: b["text"]), "\n\n").alias("text")
    return parsed.where(article).select("page_id", "url", text(own)).unionByName(
        parsed.where(~article).join(fixed, "host", "left").select("page_id", "url", text(rest))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    return main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
