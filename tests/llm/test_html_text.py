import random
import time

import pytest

from voltgrid.llm import html_text


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>a<p>b<br>c", "a\nb c"), ("<article><h1>T</h1><p><b>x<br><p>y</p></article>", "T\nx\ny"),
    ("<body><nav>menu</nav><article>one <i>two</i>three</article><footer>f</footer>", "one twothree"),
    ("<script>var a='<p>no</p>';</script><div>yes</div><style>p{}</style>", "yes"), ("<p>cut off <a href='x", "cut off"),
    ("<article>text<div class='reader-comments'><article>a much longer comment by a reader</article></div></article>", "text"),
    ("<header>site</header><main><header><h1>Title</h1></header><p>body</p><aside>side</aside></main>", "Title\nbody"),
    ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"), ("<p>5 < 6 and &#x41;&eacute;  z</p>", "5 < 6 and Aé z"),
    ("<div class=cookie-notice>we use cookies</div><p title='a > b'>text</p><!-- <p>no</p> -->", "text"), ("<!-- open <p>no", ""),
])
def test_main_text(html, text):
    assert html_text.main_text(html or "") == text


@pytest.mark.parametrize("html, text", [
    ("<div class='content-sidebar-wrap'><p>story</p></div><p>end</p>", "story\nend"), ("<div class=has-sidebar><article>story</article></div>", "story"),
    ("<p>intro</p><div class='elementor-widget-text-editor'>story</div>", "intro\nstory"),
    ("<div class=widget><main>story</main></div><p>a longer text beside it</p>", "story"),
    ("<div class=widget><article>the whole story</article></div><p>other words beside it</p>", "the whole story"),
    ("<div class=sidebar><p>most of the text of this page</p></div><p>end</p>", "most of the text of this page\nend"),
    ("<div class=sidebar><article>teaser</article></div><p>a story that stands in no article element</p>", "a story that stands in no article element"),
    ("<p>story</p><div class='comments-area'><article>a comment longer than the story</article></div>", "story"),
    ("<p>a story</p><div class='site-footer'>foot</div><div id=ad-300x250>buy</div>", "a story"),
])
def test_names_of_parts(html, text):
    assert html_text.main_text(html) == text


def test_deep_and_long_pages():
    assert html_text.main_text("<div>" * 20_000 + "deep" + "</div>" * 20_000) == "deep"
    assert len(html_text.main_text("<p>" + "word " * 200_000)) == 999_999


def test_template_is_found_by_recurrence_alone(spark):
    """Nothing in these made-up pages names the template's elements."""
    rng = random.Random(3)
    body = lambda: " ".join(rng.choices("river house stone child garden music".split(), k=60))
    rows, want = [], {}
    for i in range(40):
        site, text = f"https://www.site{i % 2}.example/{i}", body()
        if i > 35:
            text = want[i - 2]
        want[i] = text
        rows.append((i, site, f"<div>Top of site {i % 2}</div><div><p>{text}</p></div><section><div>Bottom {i % 2}</div></section>", "x"))
    rows += [(100, "https://rare.example/1", "<div>Seen once</div><p>" + "z " * 40 + "</p>", "x"), (None, None, None, None), (101, None, "", "x"), (5, rows[5][1], rows[5][2], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_text.extract_text(pages).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    assert {i: texts[i] for i in want} == want
    assert texts[100].startswith("Seen once\nz") and texts[None] == texts[101] == ""


def test_recurring_article_text_stays(spark):
    """Made-up sites with repeated rows, copied articles and a table that few of many pages share."""
    rng = random.Random(5)
    body = lambda n=40: " ".join(rng.choices("river house stone child garden music".split(), k=n))
    sections = [body() for _ in range(3)]
    split = "".join(f"<section>{s}</section>" for s in sections)
    rows, want = [], []

    def add(site, html, text):
        rows.append((len(rows), f"https://{site}.example/{len(rows)}", html))
        want.append(text)

    for i in range(6):
        add("rows", f"<div>{sections[0]}</div><div>{sections[1]}</div><div>{sections[2]}</div>", "\n".join(sections))
        add("copies", f"<div>Top of the site</div><article>{split}</article><p>Visit {i}</p>", "\n".join(sections))
        own = body()
        add("lists", f"<div>Top of the site</div><main><p>{own}</p><ul><li>one<li>two</ul></main>", f"{own}\none\ntwo")
    for i in range(80):
        own = body()
        add("hot", f"<div>Top of the site</div><p>{own}</p>" + "<table><tr><td>shared by few</table>" * (i < 6), own + "\nshared by few" * (i < 6))
    texts = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [texts[i] for i in range(len(rows))] == want


def test_empty_table(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("wrapper", ["form", "dialog open", "form class='page-form'"])
def test_a_page_inside_a_form_keeps_its_text(wrapper):
    story = "".join(f"<p>Sentence {i} of the story.</p>" for i in range(9))
    login = "<form>Sign in here <input name=user></form>"
    for body in (f"<article>{story}</article>", f"<div>{story}</div>"):
        page = f"<body>{login}<{wrapper}><nav>Home</nav>{body}<button>Save</button></{wrapper.split()[0]}></body>"
        assert html_text.main_text(page) == "\n".join(f"Sentence {i} of the story." for i in range(9))


def test_long_pages_of_open_elements_take_linear_time():
    start = time.process_time()
    assert html_text.main_text("<article>" * 9_000 + "text").endswith("text")
    assert html_text.main_text("<b>x" * 250_000).startswith("xx")
    assert html_text.main_text("<p>" + "<i>x" * 100_000 + "</u>" * 100_000).startswith("xx")
    assert time.process_time() - start < 30
