"""Main texts of web pages. All pages are made up for these tests."""

import re

import pytest

from roadwatch.llm.webpages import Page, with_main_text


def text(source):
    page = Page(source)
    return page.text(page.root, frozenset())


@pytest.mark.parametrize("source,want", [
    ("", ""), ("<", "<"), ("<!-- open", ""), ("1 < 2 &amp;&lt; 3 &am", "1 < 2 &< 3 &am"),
    ("<p>a <b>b</b>c<br>d\n\n e&nbsp;f</p><p> </p>g", "a bc d e f\ng"),
    ("<body class='has-sidebar'><div class=sidebar>menu</div><p class=ad>ad<p>kept", "kept"),
    ("<title>t</title><script>var p = '</p>'; x < 3</script><style>p{}</style>kept<script>open", "kept"),
    ("<form><p>some long text</p><button>send</button></form>", "some long text"),
    ("<header>site</header><main><h1>a</h1><form>name</form>b</main><footer>c</footer>", "a\nb"),
    ("<article><header><h1>a</h1></header><p>b<aside>c</aside><section id=comments><article>long comment</article></section></article>", "a\nb"),
    ("<article class=teaser>short</article><article><p>the long one</article>", "the long one"),
    ("<article><p>a</p></div><ul><li>b<li>c</ul><table><tr><td>d<td>e</table></article>f", "a\nb\nc\nd\ne"),
    ('<a title="x > y">link</a><p hidden>h</p><p aria-hidden=true>i</p><div role="navigation">n</div>', "link"),
])
def test_what_belongs_to_the_article(source, want):
    assert text(source) == want


def test_deep_and_broken_pages():
    for source in ("<div>" * 20_000 + "x", "<p>" * 20_000 + "x", "<b>" * 20_000 + "x", '<a ="' * 20_000 + ">", "<a " * 20_000, "</p>" * 20_000 + "x"):
        assert text(source) in ("x", "", ">")


def rows(spark, pages):
    df = spark.createDataFrame([(i, url, html, "old") for i, (url, html) in enumerate(pages)], "page long, url string, html string, text string")
    return {r.page: r.text for r in with_main_text(df.repartition(3)).collect()}


def test_what_a_host_repeats_goes(spark):
    notice = "<div><p>We use your data.</p><p>Read more</p></div>"
    page = lambda i, extra=notice: f"<title>Title {i}</title><div>{extra}<div><p>Text {i}</p><p>Standing phrase {i // 3}</p></div></div>"
    many = [("http://a.example/" + str(i), page(i)) for i in range(6)]
    few = [("http://b.example/" + str(i), page(i)) for i in range(4)]
    copies = [("http://User@C.example:80/" + str(i), page(1)) for i in range(9)]
    got = rows(spark, many + few + copies + [(None, page(3)), (None, None), ("no url", ""), many[0]])
    want = lambda i: f"Text {i}\nStanding phrase {i // 3}"
    assert [got[i] for i in range(6)] == [want(i) for i in range(6)]
    whole = lambda i: "We use your data.\nRead more\n" + want(i)
    assert [got[i] for i in range(6, 10)] == [whole(i) for i in range(4)]
    assert {got[i] for i in range(10, 19)} == {whole(1)}
    assert [got[i] for i in range(19, 23)] == [whole(3), "", "", want(0)]


def test_paragraphs_of_an_article_stay_though_they_recur(spark):
    page = lambda i: f"<h1>{i}</h1><nav>menu</nav><article><p>Often quoted.</p><div>Subscribe!</div><p>Text {i}</p></article>"
    got = rows(spark, [("https://a.example/", page(i)) for i in range(5)])
    assert got == {i: f"Often quoted.\nText {i}" for i in range(5)}


def test_empty_table(spark):
    assert rows(spark, [("http://a", "x")]) == {0: "x"}
    none = spark.createDataFrame([], "url string, html string, template int, page int")
    assert with_main_text(none).columns == ["url", "html", "template", "page", "text"]
    assert with_main_text(none).count() == 0


def test_each_page_has_its_article(spark, sf001):
    """The pages' articles are marked, so a pattern finds them too."""
    from html import unescape

    from roadwatch.llm.queries import page_texts

    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = page_texts(spark, sf001).collect()
    assert len(got) == len(pages)
    for r in got:
        article = re.search("<article>(.*)</article>", pages[r.page_id], re.S)[1].replace("<br>", " ")
        blocks = (" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)
