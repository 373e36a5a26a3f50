"""Main text of pages whose markup and wording are made up for the test."""

import random

from housegap.llm.main_text import main_text
from housegap.llm.page_blocks import Page


def _rows(spark, pages):
    table = spark.createDataFrame([(i, u, h, "clash") for i, (u, h) in enumerate(pages)],
                                  "page_id long, url string, html string, site string")
    return {r.page_id: (r.text, r.n_chars) for r in main_text(table).collect()}


def test_a_sites_template_is_told_by_its_few_versions(spark):
    rng = random.Random(1)
    menus = [f"<div class=x1><ul><li>Home {i}<li>About</ul></div>" for i in range(4)]
    words = [f"word{i}" for i in range(500)]
    pages, want = [], {}
    for i in range(60):
        said = [" ".join(rng.choices(words, k=12)) for _ in range(rng.randint(1, 5))]
        body = "".join(f"<p>{p}</p>" for p in said)
        pages.append((f"http://site{i % 2}.org/{i}", f"<html><body>{rng.choice(menus)}<div class=x2 id=post-{i}><h2>T {i}</h2>{body}"
                                                     "<div class=x3>All rights reserved</div></div></body></html>"))
        want[i] = "\n".join([f"T {i}", *said])
    assert {i: text for i, (text, _) in _rows(spark, pages).items()} == want


def test_declared_parts_and_odd_pages(spark):
    pages = [
        ("http://a.org/", "<title>T</title><header>Site</header><nav>Menu</nav><main class='with-sidebar'><header><h1>A &lt;b&gt;</h1></header>"
                          "<p>One\n  two<br>three &amp four<p>Five<script>var x = '<p>no</p>'</script><form>Send</form>"
                          "<ol class='comment-list'><li>Nice!</ol></main><footer>End</footer>"),
        (None, None), ("x", ""), ("http://a.org/2", "no markup < at all"), ("http://a.org/3", "<nav>only a menu</nav>"),
        ("http://a.org/4", "<p>cut off in a <a href='"), ("http://a.org/5", "<p>" + "long " * 50_000), ("x", ""),
        ("http://a.org/6", "<form id=page><h1>Framed</h1><p>Text</form>"),
    ]
    texts = ["A <b>\nOne two three & four\nFive", "", "", "no markup < at all", "", "cut off in a", ("long " * 50_000).strip(), "",
             "Framed\nText"]
    assert _rows(spark, pages) == {i: (t, len(t)) for i, t in enumerate(texts)}
    assert _rows(spark, pages[:1])[0][0] == texts[0]


def test_no_pages_give_no_rows(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_a_site_of_equal_pages_keeps_their_text(spark):
    pages = [("http://a.org/", "<nav>Menu</nav><div><p>Same</p></div>")] * 30
    assert set(_rows(spark, pages).values()) == {("Same", 4)}


def test_broken_markup_is_read_in_linear_time():
    for part in ("<nav", "<p a=", "<script ", "<!--", "<a '\">", "<div>", "<li>", "<dl><p>"):
        assert Page(part * 30_000 + "x")
