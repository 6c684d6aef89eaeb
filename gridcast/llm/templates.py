"""Main text of web pages, by deducing the template that a host's pages share.

Tokens are elements, told apart by their path and class. Each has an occurrence
vector: how often it stands in each page of the host. Tokens with the same vector form
an equivalence class; a class is valid if its tokens keep one order in every page.
Valid classes nest along their paths into the host's template, and the text between
template elements fills its slots. Slots of menus, adverts and the like are known by
their elements; of the others, those with a real share of the host's text are content,
and so is all that stands with them and the page's title in one container.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.reputation import host
from gridcast.llm.saved import saved
from gridcast.sources.tables import read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/<>]*)((?:"[^"]*"|'[^']*'|[^'"<>])*)>""", re.IGNORECASE | re.DOTALL)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img br".split())
# Elements that end an open element of the same group when they start.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",)}
CONTENT = frozenset(("article", "main"))
ASIDE = frozenset("nav header footer aside form button select menu dialog iframe object head".split())
# Words in a class, id or role that name what is not part of the main text.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header masthead menu navbar nav navigation newsletter notice notices pagination popup promo related respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
# Template elements that one broadcast may hold; more are joined by a shuffle.
MAX_BROADCAST_ELEMENTS = 500_000


@lru_cache(100_000)
def _element(above: int, tag: str, attributes: str) -> tuple[int, bool, bool]:
    """Role of an element under the role ``above``, and whether its tag and its labels put it aside from the main text."""
    labels = " ".join(sorted("".join(m).lower() for m in LABEL.findall(attributes)))
    words = frozenset(re.findall(r"[a-z]+", labels))
    role = xxhash.xxh64_intdigest(f"{above}/{tag} {re.sub('[0-9]+', '0', labels)}".encode())
    return role - 2**64 if role >= 2**63 else role, tag in ASIDE, bool(words & ASIDE_WORDS) and tag not in CONTENT | {"html", "body"}


def _labelled_aside(marks: list[list[int]], articles: set[int]) -> list[bool]:
    """Whether text directly in each mark stands aside by the labels around it.

    A mark is a labelled element or an article, as the mark around it (an earlier one)
    and the size of its text; the first one is the page. Labels also name wrappers of
    the whole page: those around its longest article or, without one, around most of
    its text put nothing aside.
    """
    for above, size in reversed(marks[1:]):
        marks[above][1] += size
    longest = max(articles, key=lambda i: marks[i][1], default=0)
    wrappers = {0} if longest and marks[longest][1] else {i for i, (_, size) in enumerate(marks) if 2 * size > marks[0][1]}
    while longest:
        wrappers.add(longest)
        longest = marks[longest][0]
    aside = [False] * len(marks)
    for i in range(1, len(marks)):
        aside[i] = aside[marks[i][0]] or i not in wrappers and i not in articles
    return aside


def blocks(html: str) -> tuple[list[tuple[tuple[int, ...], bool, bool, str]], list[int]]:
    """Text blocks of a page and the roles of its elements, both in page order.

    A block has the roles around it, whether it lies in an article, whether it is a main
    heading, and its text, with character references decoded and white space made single. Text of elements that
    stand aside is left out.
    """
    found, within, roles, text = [], [], [], []
    marks, articles = [[0, 0]], set()
    # Open elements: tag, role, aside, inside an article, mark.
    stack: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]

    def flush() -> None:
        words = " ".join("".join(text).split())
        if words:
            found.append((tuple(e[1] for e in stack[1:] if e[0] not in INLINE), stack[-1][3], any(e[0] == "h1" for e in stack), words))
            within.append(stack[-1][4])
            marks[stack[-1][4]][1] += len(words)
        text.clear()

    def close(depth: int) -> None:
        if any(e[0] not in INLINE for e in stack[depth:]):
            flush()
        del stack[depth:]

    at = 0
    for m in MARKUP.finditer(html):
        if not stack[-1][2]:
            text.append(unescape(html[at:m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                close(depth)
            continue
        if tag not in INLINE:
            ending = ENDS.get(tag, ()) + ("p",)
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in ending or stack[i][0] in (
                "table", "ul", "ol", "dl", "div", "section", "article", "select")), 0)
            if depth and stack[depth][0] in ending:
                close(depth)
            flush()
        elif tag in ("br", "img", "wbr"):
            text.append(" ")
        role, aside, labelled = _element(stack[-1][1], tag, m[4])
        if tag not in INLINE:
            roles.append(role)
        if tag not in VOID and not m[4].endswith("/"):
            mark = stack[-1][4]
            if tag in CONTENT or labelled and tag not in INLINE:
                marks.append([mark, 0])
                mark = len(marks) - 1
                if tag in CONTENT:
                    articles.add(mark)
            stack.append((tag, role, aside or labelled and tag in INLINE or stack[-1][2], tag in CONTENT or stack[-1][3], mark))
    if not stack[-1][2]:
        text.append(unescape(html[at:]))
    flush()
    aside = _labelled_aside(marks, articles)
    return [block for block, mark in zip(found, within) if not aside[mark]], roles


def _profile(html: str) -> list[dict]:
    """Each distinct element of a page: how often and when first it occurs, its text's size, the element above, and if it has a title."""
    found, roles = blocks(html)
    profile = {r: {"role": r, "times": 0, "first": i, "chars": 0, "above": 0, "title": False} for i, r in reversed(list(enumerate(roles)))}
    for r in roles:
        profile[r]["times"] += 1
    for around, _, title, text in found:
        for above, r in zip((0, *around), around):
            profile[r]["chars"] += len(text)
            profile[r]["above"] = above
            profile[r]["title"] |= title
    return sorted(profile.values(), key=lambda x: x["first"])


def container(elements: list[dict]) -> int:
    """The lowest element around all the given ones, each with its ``role`` and the one ``above``; 0 is the page."""
    below: dict[int, list[int]] = {}
    for e in elements:
        below.setdefault(e["above"], []).append(e["role"])
    at = 0
    while len(below.get(at, ())) == 1 and below[at][0] in below:
        at = below[at][0]
    return at


def main_text(html: str, template: set[int], slots: set[int], holder: int | None = None) -> str:
    """Text of the content slots and of their container ``holder``, blocks joined by an empty line.

    Text in an article always counts. A page that fills no content slot gives all
    text that does not stand aside.
    """
    found, _ = blocks(html)
    kept = [text for around, article, _, text in found
            if article or holder in (0, *around) or next((r for r in reversed(around) if r in template), None) in slots]
    return "\n\n".join(kept or [text for *_, text in found])


def deduce_templates(pages: DataFrame, support: int = 3, share: float = 0.1) -> DataFrame:
    """``host, template, slots, holder``: element roles of each host's template, its content slots and their container.

    ``pages`` has ``host, html``. A class needs ``support`` pages, or all pages of a
    smaller host; a content slot needs ``share`` of the host's text.
    """
    @F.arrow_udf("array<struct<role: long, times: int, first: int, chars: int, above: long, title: boolean>>")
    def profiles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("role", pa.int64()), ("times", pa.int32()), ("first", pa.int32()), ("chars", pa.int32()),
                                   ("above", pa.int64()), ("title", pa.bool_())]))
        for batch in batches:
            yield pa.array((_profile(x.as_py() or "") for x in batch), kind)

    seen = saved(pages.select("host", F.uuid().alias("page"), profiles("html").alias("elements")))
    each = seen.select("host", "page", F.inline("elements"))
    hosts = seen.groupBy("host").agg(F.count("*").alias("pages"))
    vectors = each.groupBy("host", "role").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("support"), F.sum("chars").alias("chars"),
        F.max(F.when(F.col("chars") > 0, F.struct("above", "role"))).alias("place"), F.max("title").alias("title"))
    frequent = vectors.join(hosts, "host").where(F.col("support") >= F.least(F.lit(support), "pages"))
    # The order of a class's tokens in a page, in one number; one order in all pages makes it valid.
    orders = (each.join(frequent.select("host", "role", "vector"), ["host", "role"]).groupBy("host", "vector", "page")
              .agg(F.xxhash64(F.transform(F.array_sort(F.collect_list(F.struct("first", "role"))), lambda x: x["role"])).alias("order")))
    valid = orders.groupBy("host", "vector").agg((F.min("order") == F.max("order")).alias("valid")).where("valid")
    text = frequent.groupBy("host").agg(F.max("chars").alias("all_chars"))

    @F.arrow_udf("long")
    def holders(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((container(x) for x in batch.to_pylist()), pa.int64())

    # Titles are short but belong to the main text, and so does what stands between the two.
    large = F.col("chars") >= share * F.col("all_chars")
    return (frequent.join(valid.withColumn("valid", F.lit(True)), ["host", "vector"], "left").join(text, "host").groupBy("host").agg(
        F.collect_set(F.when(F.col("valid"), F.col("role"))).alias("template"),
        F.collect_set(F.when(F.col("valid") & large, F.col("role"))).alias("slots"),
        F.collect_set(F.when(large | F.col("title"), F.col("place"))).alias("places"))
        .select("host", "template", "slots", F.when(F.size("places") > 0, holders("places")).alias("holder")))


def extract(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with a column ``text``: the main text of each whole page, '' if there is none.

    NULL pages are empty. Pages without a host share one template.
    """
    known = saved(deduce_templates(pages.select(host(F.col(url)).alias("host"), F.col(html).alias("html"))))
    known = known.select(F.col("host").alias("_host"), F.col("template").alias("_template"), F.col("slots").alias("_slots"),
                         F.col("holder").alias("_holder"))
    if (known.agg(F.sum(F.size("_template"))).first()[0] or 0) <= MAX_BROADCAST_ELEMENTS:
        known = F.broadcast(known)

    @F.arrow_udf("string")
    def texts(html: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pages, templates, slots, holders in html:
            yield pa.array((main_text(p.as_py() or "", set(t.as_py() or ()), set(s.as_py() or ()), h.as_py())
                            for p, t, s, h in zip(pages, templates, slots, holders)), pa.string())

    return (pages.join(known, host(F.col(url)) == F.col("_host"), "left")
            .withColumn("text", texts(F.col(html), F.col("_template"), F.col("_slots"), F.col("_holder")))
            .drop("_host", "_template", "_slots", "_holder"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    return extract(read_table(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
