"""Main text of pages made up for these tests."""

from __future__ import annotations

import math
import random
import time
from itertools import product

from staybook.llm.page_text import PageModel, PageTree, default_model, extract_main_text, main_text

PARAGRAPH = "<p>" + "Some words of an article that go on for a while. " * 4 + "</p>"
CLEAN = ("Some words of an article that go on for a while. " * 4).strip()


def text(html):
    return main_text(html, default_model())


def test_everything_around_the_article_goes():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a></li></ul></nav><div class="cookie-notice">{PARAGRAPH}</div>
    <article><h1>Caf&eacute; &amp;&amp; more</h1>{PARAGRAPH}<div class="ad">Buy <b>this</b></div><p>short</p>
    <form><p>Name</p><input></form><section id="comments">{PARAGRAPH}</section></article>
    <aside class="sidebar">{PARAGRAPH}</aside><footer>&copy; us</footer></body></html>"""
    assert text(page) == f"Café && more\n\n{CLEAN}\n\nshort"


def test_unclosed_elements():
    page = "<nav><a>x</a></nav><article><h1>Head</h1><p><b>One\n  two.<br><p>Three<ul><li>a<li>b</ul></article><footer>no</footer>"
    assert text(page) == "Head\n\nOne two.\n\nThree\n\na\n\nb"


def test_head_without_end_tag():
    for body in ("<body>", "", "<img src=x>"):
        page = f"<html><head><meta charset=utf-8><title>T</title><style>p{{}}</style>{body}<article>{PARAGRAPH}</article></html>"
        assert text(page) == CLEAN


def test_formula_in_a_sentence():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>x = 1</annotation></semantics></math>"
    assert text(f"<article>{PARAGRAPH}<p>Let {formula} hold.</p></article>") == f"{CLEAN}\n\nLet x=1 hold."


def test_long_article_without_semantic_tags():
    page = f'<div class="menu"><a>Home</a></div><div class="post-content">{PARAGRAPH * 300}</div><div class="footer">end</div>'
    assert text(page) == "\n\n".join([CLEAN] * 300)


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "x"
    assert text("") == "" and isinstance(text("<<<>&</p>"), str)
    assert len(PageTree(deep).tags) == 3001 and isinstance(text(deep), str)
    rows = spark.createDataFrame([(1, None, "x"), (2, f"<article>{PARAGRAPH}</article>", "y"), (3, "", "z")], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_main_text(rows).select("page_id", "text", "n_chars").orderBy("page_id").collect()] == [(1, "", 0), (2, CLEAN, len(CLEAN)), (3, "", 0)]
    assert extract_main_text(rows.limit(0)).count() == 0


def test_pages_with_odd_markup():
    model = default_model()
    text = "A long walk through the woods, with rain and a little sun. " * 4
    page = lambda inner: f"<html><body><main><article><p>{text}</p>{inner}</article></main></body></html>"
    plain = main_text(page(""), model)
    assert plain == text.strip()
    for inner in ('<![if gte mso 9]><![endif]>', "<![foo[ bar ]]>", "<!-- open <b>b", "<!doctype", "</nav></div>"):
        assert main_text(page(inner), model).startswith(plain) and "open" not in main_text(page(inner), model)
    assert main_text(page("").replace("<p>", '<p data-content="text">'), model) == plain


def test_time_grows_with_the_page_not_with_its_depth():
    start = time.process_time()
    PageTree("<div>" * 20_000 + "</span></section>" * 20_000 + "text")
    assert time.process_time() - start < 5


def test_probabilities_equal_a_sum_over_all_labellings():
    pick, chance = random.Random(5), lambda x: 1 / (1 + math.exp(-x))
    for _ in range(20):
        html, depth = "", 0
        for _ in range(7):
            for _ in range(pick.randrange(depth + 1)):
                html, depth = html + "</div>", depth - 1
            html, depth = html + f'<div class="{pick.choice("abc")}">', depth + 1
        tree = PageTree(html)
        model = PageModel({f: pick.uniform(-2, 2) for f in "abc"}, pick.uniform(0, 3), pick.uniform(-3, 0))
        own = [sum(model.features.get(f, 0) for f in found) for found in tree.features()]
        total, main = 0.0, [0.0] * len(own)
        for labels in product((0, 1), repeat=len(own)):
            weight = math.exp(sum(x for x, label in zip(own, labels) if label))
            for label, parent in zip(labels[1:], tree.parents[1:]):
                under = chance(model.under_main if labels[parent] else model.under_other)
                weight *= under if label else 1 - under
            total += weight
            main = [m + weight * label for m, label in zip(main, labels)]
        assert all(math.isclose(p, m / total, rel_tol=1e-6) for p, m in zip(model.probabilities(tree), main))
