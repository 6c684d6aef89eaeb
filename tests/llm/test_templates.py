"""Main texts of invented sites with and without articles, and of the given pages."""
import html
import re

from gridcast.llm.templates import extract, main_text, page_texts

SHOP = """<html><head><title>t</title><style>p{}</style></head><body><div class="top menu"><a href=/>Home</a></div>
<div class="body7"><h2>Offer %d</h2><p>First&nbsp;&amp; best %s<br>line<p>Second <b>bo</b>ld <!-- no --> text</div>
<div id="comments"><p>I liked it</p></div><script>var t="</p>";</script><form><p>Send</p></form></body></html>"""


def plain(page):
    """Articles of the given pages: their headings and paragraphs, which never nest."""
    article = re.search(r"<article>(.*?)</article>", page or "", re.DOTALL)
    parts = re.split(r"<p>|</p>|<h1>|</h1>", article[1]) if article else []
    texts = [" ".join(html.unescape(re.sub(r"<[^>]*>", lambda m: " " if m[0] == "<br>" else "", p)).split()) for p in parts]
    return "\n\n".join(t for t in texts if t)


def test_given_pages(spark, sf):
    pages = {r.page_id: r for r in spark.read.parquet(f"{sf}/pages.parquet").collect()}
    rows = page_texts(spark, sf).collect()
    assert len(rows) == len(pages)
    for r in rows:
        assert r.text == plain(pages[r.page_id].html) and r.n_chars == len(r.text) and r.url == pages[r.page_id].url


def test_site_without_articles_and_odd_pages(spark):
    rows = [(i, f"http://shop.test/{i}", SHOP % (i, "x" * i), "old") for i in range(8)]
    odd = [(90, "http://shop.test/n", None), (91, None, "<p>loose &lt;text"), (92, "http://one.test", "just <i>te</i>xt < 3"), (93, "", "")]
    pages = spark.createDataFrame(rows + [(*r, "old") for r in odd], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract(pages).collect()}
    assert got == {i: f"Offer {i}\n\nFirst & best {'x' * i} line\n\nSecond bold text".replace("best  ", "best ") for i in range(8)} | {
        90: "", 91: "loose <text", 92: "just text < 3", 93: ""}
    assert extract(pages.limit(0)).collect() == []


def test_short_parts_beside_long_paragraphs_stay(spark):
    page = ("<body><div class=menu>Home</div><div class=page><div class=top><h1>Title %d</h1></div><p class=lead>Lead</p><div class=text><h2>Part</h2><p>%s</p>"
            "<ul><li>one<li>two</ul><blockquote>Said</blockquote><table><tr><td>cell</table></div></div><div class=legal>Rights</div></body>")
    rows = [(f"http://plain.test/{i}", page % (i, "long text " * 100)) for i in range(5)]
    got = {r.url[-1]: r.text.split("\n\n") for r in extract(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got == {str(i): [f"Title {i}", "Lead", "Part", ("long text " * 100).strip(), "one", "two", "Said", "cell"] for i in range(5)}


def test_wrappers_of_the_whole_page_do_not_stand_aside():
    body = "<h1>Title</h1><p>" + "long text " * 50 + "</p><div class=sidebar>Other</div>"
    text = "Title\n\n" + ("long text " * 50).strip()
    comments = "<div class=comments>" + "<article>I liked it</article>" * 30 + "</div>"
    for around in ("content-sidebar-wrap", "site has-sidebar", "no-sidebar"):
        for inner in ("article", "main", "div"):
            page = f'<div class="{around}"><{inner}>{body}</{inner}></div><div class=ad>Buy</div>'
            assert main_text(page, set(), set()) == text
        assert main_text(f'<div class="{around}"><article>{body}</article>{comments}</div>', set(), set()) == text


def test_broken_markup_takes_linear_time():
    for page in ("<a " * 100_000, "<p><b>" * 3_000 + "x", "<div>" * 3_000, "<div class=ad>x" * 3_000, "&amp" * 100_000, '<a x="' * 30_000):
        main_text(page, set(), set())
