import os
import random
import re
from html import unescape

from tripscope.llm import pages


def text(html, template=()):
    return pages.Page(html).text(set(template))


def test_main_text_of_marked_and_unmarked_pages():
    article = "<body><nav>Menu</nav><article><h1>A &amp; B</h1><p>one <b>two</b>\n three<br>four<p>five</article><footer>F</footer></body>"
    assert text(article) == "A & B\none two three four\nfive"
    assert text("<div class='ad'>x</div><p>kept</p><div id=comments>c<p>d</p></div><form>f</form>tail") == "kept\ntail"
    assert text("<article>a<aside>b</aside><div class='comment-list'>c</div><script>var t='</p>';</script><!-- x --></article>") == "a"
    assert text("<p>1 < 2 &lt;b&gt; &copy;&nbsp;x") == "1 < 2 <b> © x"
    assert text("") == text("<p></p>") == text("<script>never closed") == ""
    assert text('<p title="a>b">x</p></div></p>y') == "x\ny"
    assert text("<ul><li>a<li>b</ul><table><tr><td>c</td><td>d</td></tr></table>") == "a\nb\nc\nd"


def test_names_that_only_mention_other_parts_keep_their_text():
    assert text('<article class="post category-social"><h2 id="related-work">Related work</h2><p>a</p></article>') == "Related work\na"
    assert text('<main class="has-sidebar">a<div class="share-buttons">b</div><div class="sidebar"><h3>c</h3></div></main>') == "a"
    assert text('<div id="page" class="with-sidebar"><p>a</p></div><article class="social">b</article>') == "b"
    assert text('<div id="page" class="with-sidebar"><p>a</p></div>') == "a"
    assert text('<div class="banner"><h1>a</h1>b</div><section id="comments"><h2>Comments</h2>in a language</section>') == "a\nb\nComments\nin a language"
    assert text('<form id="page"><main>a<div class="comments-area"><h2>b</h2><article class="comment-body">c</article></div></main></form>') == "a"
    assert text('<article data-title="the hidden class=ad cost">a<pre>x = 1 <span class="token comment"># b</span><button>Copy</button></pre></article>') == "a\nx = 1 # b"
    assert text('<p>a</p><p hidden>b</p><p style="display: none">c</p>') == "a"


def test_text_after_elements_without_an_end_tag_stays():
    assert text('<p>a <svg class="icon"/> b</p><p>c</p>') == text('<p>a <math/> b</p><p>c</p>') == "a b\nc"
    assert text("<video-player src=x></video-player><p>a</p><select-box>b</select-box><p>c</p>") == "a\nb\nc"
    assert text("<p>a</p><video src=x><p>b</p><object data=y><p>c</p>") == "a\nb\nc"
    assert text("<p>a <svg><title/><path d='M0'/><style/><g><text>x</text></g><svg></svg>y</svg> b</p><!--><p>c</p>") == "a b\nc"
    assert text("<p>a <select><option>x<option>y</select> b <video>x<p>y</p></video>c</p>") == "a b c"


def test_formulas_are_text():
    formula = "<math><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='tex'>x=2</annotation></math>"
    assert text(f"<article><p>Let {formula} hold.</p></article>") == "Let x=2 hold."


def test_elements_shared_by_many_pages_of_a_host_go(spark):
    page = lambda i: f"<div>Our site since 1999</div><div><p>Story {i} " + "word " * 30 + f"</p></div><div>box {i % 2}</div>"
    rows = [(i, f"https://Site.example/{i}", page(i), "x") for i in range(12)] + [(50, "http://other.example", page(50), "x")]
    rows += [(60, None, None, "x"), (61, "", "", "x"), (None, "http://site.example:80/a", page(3), "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.id: r.text for r in pages.main_text(frame).collect()}
    assert len(got) == len(rows)
    for i in range(12):
        assert got[i] == f"Story {i} " + " ".join(["word"] * 30) + f"\nbox {i % 2}"
    assert got[50].startswith("Our site since 1999\nStory 50") and got[60] == got[61] == "" and got[None].startswith("Story 3")
    assert pages.main_text(spark.createDataFrame([], frame.schema)).count() == 0


def test_copies_of_an_article_keep_their_parts(spark):
    shared = "<ul><li>first point</li><li>second point</li></ul>"
    marked = lambda i: f"<div>Menu</div><article>{shared}<p>Story {i} " + "word " * 30 + "</p></article>"
    plain = lambda i: f"<div>Menu</div>{shared if i < 12 else ''}<p>Story {i} " + "word " * 30 + "</p>"
    rows = [(i, "http://a.example", marked(i)) for i in range(12)] + [(100 + i, "http://b.example", plain(i)) for i in range(300)]
    got = {r.id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(12):
        assert got[i] == got[100 + i] == f"first point\nsecond point\nStory {i} " + " ".join(["word"] * 30)
    assert got[399].startswith("Story 299")


def test_articles_of_stored_pages_are_whole(spark, sf001):
    frame = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    html = {r.page_id: r.html for r in frame.collect()}
    for r in pages.main_text(frame).collect():
        inner = re.search("<article>(.*)</article>", html[r.id], re.DOTALL)[1]
        lines = [" ".join(unescape(re.sub("<[^>]*>", " " if "br" in x else "", x)).split()) for x in re.split("</?(?:p|h1)>", re.sub("</?b>", "", inner.replace("<br>", " ")))]
        assert r.text == "\n".join(x for x in lines if x)


def test_main_text_needs_no_article_tag(spark, sf001):
    frame = spark.read.parquet(os.path.join(sf001, "pages.parquet")).select("page_id", "url", "html")
    renamed = frame.selectExpr("page_id", "url", "regexp_replace(html, '<(/?)(?:article|main)>', '<$1div>') as html")
    assert not renamed.where("html like '%<article>%'").count()
    assert sorted(map(tuple, pages.main_text(renamed).collect())) == sorted(map(tuple, pages.main_text(frame).collect()))


def test_template_parts_equal_a_plain_count(spark):
    draw = random.Random(3)
    parts = [f"<div>part {i} {'word ' * (i % 7)}</div>" for i in range(60)]
    rows = [(i, f"http://{'ab'[i % 3 == 0]}.example/{i}", [parts[min(int(draw.expovariate(0.12)), 59)] for _ in range(8)]) for i in range(240)]
    frame = spark.createDataFrame([(i, url, "".join(held)) for i, url, held in rows], "page_id long, url string, html string")
    want = {}
    for i, url, held in rows:
        site = [set(h) for _, u, h in rows if u[:8] == url[:8]]
        common = {p for p in held if (n := sum(p in h for h in site)) >= 10 and n >= 0.05 * len(site)}
        want[i] = "\n".join(" ".join(re.sub("<[^>]*>", "", p).split()) for p in held if p not in common)
    assert {r.id: r.text for r in pages.main_text(frame).collect()} == want
    assert any(want.values()) and not all(len(t.split("\n")) == 8 for t in want.values())
