import random
from html import escape

import pytest

from churnkit.llm.main_text import extract_articles, main_text

SCHEMA = "page_id long, url string, html string, text string"


def words(rng, low, high):
    return " ".join(rng.choice(["river", "café", "of", "the", "R&D", "<tag>", "wood", "is", "3 > 2"]) for _ in range(rng.randrange(low, high)))


def links(n):
    return "<ul>" + "".join(f"<li><a href='/{k}'>Topic {k}</a></li>" for k in range(n)) + "</ul>"


def page(rng, wrap, blocks):
    """A page made up for the test: ``wrap`` opens and closes the article, everything around it is to go."""
    body = "".join(f"<{tag} class='x'>\n {escape(text)} </{tag}>" for tag, text in blocks)
    around = ["<div class='ad'>Buy now</div>", "<div id=cookie-notice><p>We use cookies on this site.</p></div>", "<form><label>Mail</label></form>"]
    rng.shuffle(around)
    return (
        f"<!DOCTYPE html><html><head><title>Title</title><script>var a = '</p><p>';</script></head><body class='has-sidebar'><header><h2>Site</h2></header>"
        f"<nav>{links(9)}</nav>{around[0]}{wrap[0]}{body}{around[1]}{wrap[1]}<aside><p>{words(rng, 5, 30)}</p></aside>{around[2]}"
        f"<section class='comments'><h3>Comments</h3><p>{words(rng, 5, 60)}</p></section><footer>&copy; Site</footer></body></html>"
    )


@pytest.mark.parametrize("wrap", [
    ("<article>", "</article>"), ("<main>", "</main>"), ("<form><article><header><h1>Top</h1></header>", "</article></form>"),
    ("<div class='post'>", "</div>"), ("<div><div class='top'><h1>Top</h1></div><div>", "</div></div>"),
])
def test_articles_in_many_frames(wrap):
    rng = random.Random(12)
    for _ in range(30):
        blocks = [("h1", "A heading"), *(("p", words(rng, 20, 90)) for _ in range(rng.randrange(2, 9))), ("p", "Short."), ("li", "one item"), ("p", words(rng, 30, 90))]
        want = ["Top"] * ("Top" in wrap[0]) + [text for _, text in blocks]
        assert main_text(page(rng, wrap, blocks)).split("\n\n") == want


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<nav>Home</nav>", ""), ("no tags", "no tags"), ("<p>a&nbsp;<b>b</b>\n<br>c&amp;lt;<p>d", "a b c&lt;\n\nd"),
    ("<article><table><tr><td>1</td><td>2</td></tr></table><pre>x\n  y</pre></article>", "1 2\n\nx y"),
    ("<p>a</p><!-- <p>b", "a"), ("<p>a</p><![endif]><p>b</p><a href='", "a\n\nb"), ("<p>a</p><script>b", "a"), ("<p>1 < 2</p>", "1 < 2"),
])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_very_long_pages():
    assert main_text("<p>x" * 100_000).count("x") == 100_000
    for sign in ("<!--", "<a ", "</a", "<![", "&#", "<script></"):
        main_text(sign * 200_000)


def test_tables(spark):
    html = "<article><h1>é</h1><p>ok</p></article>"
    rows = [(1, None, html, "x"), (1, None, html, "x"), (None, "u", None, "x")]
    found = extract_articles(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, None, "é\n\nok", 5)] * 2 + [(None, "u", "", 0)]
    assert extract_articles(spark.createDataFrame([], SCHEMA)).collect() == []
