import random

import pytest

from incrementum.llm.main_text import Page, main_text, match_trees


def extracted(spark, pages):
    rows = [(i, url, source, "x") for i, (url, source) in enumerate(pages)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def sentence(rng, n=12):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_semantic_pages(spark):
    rng = random.Random(1)
    pages, want = [], []
    for i in range(12):
        blocks = [sentence(rng) for _ in range(rng.randint(1, 5))]
        menu = "".join(f"<li><a href='/{w}'>{w}</a>" for w in sentence(rng, 4).split())
        body = "".join(f"<p>{b}" for b in blocks)
        pages.append((
            "http://News.example.com/a",
            f"<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var t='</p>';</script></head><body class='no-sidebar'>"
            f"<header>{sentence(rng)}</header><nav><ul>{menu}</ul></nav><!-- <p>x</p> --><div class='ad'>{sentence(rng)}</div>"
            f"<div class='with-sidebar'><article><header><h1>Title &amp; {i}</h1></header>{body}<form>Send<input></form>"
            f"<section class='comments'><p>{sentence(rng)}</section></article></div><footer>&copy; {sentence(rng)}</footer>",
        ))
        want.append("\n".join([f"Title & {i}", *blocks]))
    assert extracted(spark, pages) == want


def test_template_of_plain_divisions(spark):
    """Without telling names, the menu and the closing line are found by standing on every page."""
    rng = random.Random(2)
    pages, want = [], []
    for _ in range(9):
        blocks = [sentence(rng, 30) for _ in range(rng.randint(2, 6))]
        body = "".join(f"<p>{b}</p>" for b in blocks)
        pages.append(("http://plain.example.com/", f"<div><ul><li>Home<li>World<li>Sport</ul></div><div><h2>From our desk</h2>{body}</div><div><b>All rights reserved</b></div>"))
        want.append("\n".join(blocks))
    assert extracted(spark, pages) == want


def test_copies_do_not_look_like_a_template(spark):
    page = "<body><article><h1>One</h1><p>Same text on all pages.</p></article></body>"
    assert extracted(spark, [("http://a.example/", page)] * 8) == ["One\nSame text on all pages."] * 8


@pytest.mark.parametrize("source, want", [
    (None, ""), ("", ""), ("   ", ""), ("plain &lt;text&gt;", "plain <text>"), ("<p>a<br>b&nbsp; c</p>tail", "a b c\ntail"),
    ("<article><p>a <b>b</i> c<p>d</article>", "a b c\nd"), ("<p>5 < 6 and <", "5 < 6 and <"), ("<script>if (a<b) x", ""),
    ("<table><tr><td>a<td>b<tr><td><p>c</table>", "a\nb\nc"), ("<div>" * 3000 + "deep", "deep"), ("<article>in<p>x</p>out</article>", "in\nx\nout"),
    ("<p><b>Head.<br><p>next</p>", "Head.\nnext"), ("<p hidden>no</p><p>yes", "yes"),
])
def test_single_pages(spark, source, want):
    assert extracted(spark, [(None, source)]) == [want]


def test_long_page_and_empty_table(spark):
    source = "<article>" + "<h2>head</h2><p>text of a part</p>" * 4000 + "</article>"
    assert extracted(spark, [("http://long.example/", source)]) == ["\n".join(["head", "text of a part"] * 4000)]
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_matching_keeps_order():
    def brute(a, b):
        """The size of the largest matching of two trees given as (label, children)."""
        if a[0] != b[0]:
            return 0
        def best(x, y):
            return 0 if not x or not y else max(best(x[1:], y), best(x, y[1:]), best(x[1:], y[1:]) + brute(x[0], y[0]))
        return 1 + best(a[1], b[1])

    def tree(rng, depth=0):
        return ("page" if not depth else rng.choice("ab"), [tree(rng, depth + 1) for _ in range(rng.randint(0, 3))] if depth < 3 else [])

    def written(t, depth=0):
        return " ".join([f"{depth}{t[0]}", *(written(c, depth + 1) for c in t[1])])

    rng = random.Random(4)
    for _ in range(300):
        a, b = tree(rng), tree(rng)
        pairs = match_trees(written(a), written(b))
        assert len(pairs) == brute(a, b) and len({*pairs.values()}) == len(pairs)
        assert [*map(pairs.get, sorted(pairs))] == sorted(pairs.values())


def test_equal_neighbours_are_one_node():
    page = Page("<ul><li>a<li>b<li>c</ul><div><p>x<p>y</div>")
    tree, place = page.tree()
    assert tree == "0#page 1ul 2li 1div 2p"
    assert [place[n] for n, _, _ in page.texts] == [2, 2, 2, 4, 4]
