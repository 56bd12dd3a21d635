"""Article extraction on made-up pages of several layouts."""

import html
import random
import re

from moteflow.llm.articles import page_articles, text_blocks, with_article

LONG = "the quick brown fox jumps over the lazy dog while the rain falls on the old stone bridge and nobody minds at all today"
MENU = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("home", "news", "about us"))


def extract(spark, *pages):
    table = spark.createDataFrame([(i, p, "kept") for i, p in enumerate(pages)], "page_id long, html string, text string")
    rows = sorted(with_article(table).collect(), key=lambda r: r.page_id)
    assert all(r.text == "kept" for r in rows)
    return [r.article_text for r in rows]


def test_marked_articles_are_kept_whole(spark):
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><header><h2>Site</h2></header>
        <nav><ul>{MENU}</ul></nav><div class="cookie-notice"><p>{LONG}</p></div>
        <article><header><h1>A &amp; B</h1></header><p>Short.</p><p><b>{LONG}<br>next&nbsp;
        line<p>x &lt; y<script>var t = "</p>";</script><aside>{LONG}</aside><form><label>{LONG}</label></form></article>
        <section id="comments"><article class="comment"><p>{LONG}</p></article></section><footer>{LONG}</footer>"""
    assert extract(spark, page) == [f"A & B\nShort.\n{LONG} next line\nx < y"]


def test_unmarked_articles_are_found_by_their_blocks(spark):
    page = f"""<body><div><ul>{MENU}</ul></div><div><h1>All about the fox and the dog</h1><p>{LONG}</p><p>Indeed so.</p>
        <p>{LONG} {LONG}</p></div><div class="ad">{LONG}</div><div><ul>{MENU}</ul></div></body>"""
    assert extract(spark, page) == [f"All about the fox and the dog\n{LONG}\nIndeed so.\n{LONG} {LONG}"]


def test_odd_pages(spark):
    deep = "<div>" * 20_000 + LONG
    found = extract(spark, None, "", "   ", "<", "<nav>menu</nav>", "<article>one", deep, "<article><p>" + LONG * 5000, "</div></p><article>é 🎉</article>")
    assert found[:6] == ["", "", "", "<", "", "one"] and found[6] == LONG
    assert found[7] == " ".join((LONG * 5000).split()) and found[8] == "é 🎉"


def test_held_out_pages(spark):
    """Blocks of random pages, none of them in the labelled table, are told apart in at least 95 of 100 cases."""
    rng = random.Random(4)
    right = total = 0
    for _ in range(200):
        parts = [(f"{rng.choice('abc')}{i} " * rng.randint(12, 90), True) for i in range(rng.randint(3, 9))]
        menu = [(f"<a href='/'>{'m' * rng.randint(1, 5)} {i}</a>", False) for i in range(rng.randint(3, 6))]
        blocks = text_blocks("".join(f"<div>{t}</div>" for t, _ in [*menu, *parts, *menu]))
        kept = extract_plain(blocks)
        total += len(blocks)
        right += sum(k == main for k, (_, main) in zip(kept, [*menu, *parts, *menu]))
    assert right >= 0.95 * total


def extract_plain(blocks):
    from moteflow.llm.articles import block_features, trained_tree
    return trained_tree().decide(block_features(blocks)).tolist()


def test_whole_table(spark, odd_dir):
    pages = {r.page_id: r for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    rows = page_articles(spark, odd_dir).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search("<article>(.*)</article>", pages[row.page_id].html or "", re.S)
        lines = re.split("</?(?:p|h1)>", re.sub("</?b>", "", article[1]).replace("<br>", " ")) if article else []
        assert row.text == "\n".join(filter(None, (" ".join(html.unescape(line).split()) for line in lines)))
        assert row.n_chars == len(row.text) and row.url == pages[row.page_id].url
