"""Tests that articles are extracted in full and without boilerplate, using synthetic sites."""

import html
import random
import re

import pyarrow as pa
import pytest

from quayside.llm.page_outline import PageParser
from quayside.llm.pruning import SiteNode, composite_importance
from quayside.llm.queries import page_main_texts
from quayside.llm.style_tree import extract_main_text
from tests.llm.support import (
    write_data_dir,
    random_text,
    read_rows,
    collect_rows,
    without_broadcasts,
)

# Layouts with semantic tags or class names, so that a single page is enough for extraction.
DESCRIPTIVE_LAYOUTS = {
    "semantic": """<header><h1>{fixed}</h1><nav>{menu}</nav></header><main><article><header>
        <h1><a href=/self>{title}</a></h1></header>{opening}<div class=ad>{random}</div>{rest}
        <footer>{random}</footer></article><section id=comments>{comments}</section></main>
        <aside><article><p>{random}</article></aside><footer>{fixed}</footer>""",
    "named": """<div class=cookieNotice>{fixed}</div><div class="wrap has-sidebar"><div id=content>
        <h1>{title}</h1><div class=lead>{opening}</div><div class=text>{rest}</div></div>
        <div class=comment-list>{comments}</div><div class=sidebar><p>{random}</div></div>
        <form><label>{fixed}</label><input></form>""",
    "form": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{lines}<td class=promo>{random}
        <tr><td class=footer>{fixed}</table></form>""",
    "sections": """<nav>{menu}</nav><div class=post><h1>{title}</h1><section>{opening}</section>
        <aside>{random}</aside><section>{rest}</section></div>""",
}
# Layouts whose boilerplate can only be detected by comparing pages from the same site.
OPAQUE_LAYOUTS = {
    "classes": """<div class=q>{menu}</div><div class=w><p>{long_fixed}</div><div class=e>
        <h1>{title}</h1>{opening}<p class=r>{fixed}</p>{rest}<div class=t><p>{fixed}</div></div>
        <div class=y>{comments}</div><div class=u>{random}</div>""",
    "bare": """{maybe}<div>{menu}</div><div><h1>{title}</h1>{opening}<div>{fixed}</div>{rest}</div>
        <div><p>{long_fixed}</p></div>""",
    "appended": """<div class=f><h2>{title}</h2><div class=g>{opening}{rest}
        <div class=h><h3>Read on</h3><p>{random}</div><div class=i>{comments}</div></div></div>""",
    "cells": """<div class=a><p>{long_fixed}</div><div class=b><h1>{title}</h1>{cells}</div>
        <div class=c>{comments}</div>""",
}


def generate_page(rng, layout):
    title, *paragraphs = [
        random_text(rng, 6),
        *(random_text(rng, 40) for _ in range(rng.randint(2, 9))),
    ]
    comment_template = "<div class=k><div class=n>{}</div><p>{}</p></div>"
    parts = {
        "title": title,
        "opening": f"<p>{paragraphs[0]}</p>",
        "rest": "".join(f"<p>{text}" for text in paragraphs[1:]),
        "lines": "<br><br>".join(paragraphs),
        "cells": "".join(f"<div class=z>{text}</div>" for text in paragraphs),
        "menu": "".join(
            f"<li><a href=/{n}>{random_text(rng, 2)}</a>" for n in range(6)
        ),
        "comments": "".join(
            comment_template.format(random_text(rng, 2), random_text(rng, 50))
            for _ in range(rng.randint(0, 6))
        ),
        "random": random_text(rng, 12),
        "fixed": random_text(random.Random(0), 25),
        "long_fixed": random_text(random.Random(1), 500),
        "maybe": rng.choice(["", "<div>Closed on Sundays</div>"]),
    }
    return layout.format(**parts), "\n".join([title, *paragraphs])


def pages_table(rows):
    urls, pages, expected_texts = (
        pa.array([row[i] for row in rows], pa.string()) for i in range(3)
    )
    null_ids = pa.nulls(len(rows), pa.int64())
    return pa.table(
        {
            "page_id": null_ids,
            "url": urls,
            "html": pages,
            "keep": expected_texts,
            "text": null_ids,
        }
    )


def assert_extracts(spark, rows):
    result = collect_rows(extract_main_text(spark.createDataFrame(pages_table(rows))))
    assert len(result) == len(rows)
    assert [
        (row["url"], row["text"][:300]) for row in result if row["text"] != row["keep"]
    ] == []


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a <b>b</b>c\n\t d&nbsp;&amp;&#233;&#x1F642;&lt;p&gt;<p> <p>e",
            ["a bc d &é🙂<p>", "e"],
        ),
        (
            "<title>t</title><script>'</p>'</script>a<!-- <p> -->b<style>p{}</STYLE >c",
            ["abc"],
        ),
        ("<p title='a>b'>1 < 2 <3</p>x<br>y</div>z", ["1 < 2 <3", "x", "y", "z"]),
        (
            "<p>a<span hidden>x</span><button>y</button>b<div style='display: none'><p>z</div>",
            ["ab"],
        ),
        ("<ul><li>a<li>b</ul><svg/>c<script>never closed", ["a", "b", "c"]),
        ("a&#" + "0" * 5000 + "98;<!-- never closed", ["ab"]),
    ],
    ids=range(6),
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [block.text for block in PageParser().read(page).blocks] == blocks


def test_presentation_diversity_increases_composite_importance():
    leaf = SiteNode(
        0,
        1,
        0,
        styles=1,
        presentation=0,
        novelty=0.2,
        link_share=0.5,
        chars=9,
        blocks=1,
    )
    root = leaf._replace(parent=-1, chars=0, styles=3, presentation=0.5)
    assert composite_importance([root, leaf]) == pytest.approx(
        [0.1 + 0.9 * 0.19 * 0.5, 0.1]
    )


def test_extracts_main_text_across_site_layouts(spark):
    rng = random.Random(2)
    rows = [
        (
            f"https://{name.upper() if n % 2 else name}.example:80/{n}",
            *generate_page(rng, layout),
        )
        for name, layout in (DESCRIPTIVE_LAYOUTS | OPAQUE_LAYOUTS).items()
        for n in range(40)
    ]
    rows += [
        (f"http://{name}{n}.example", *generate_page(rng, layout))
        for name, layout in DESCRIPTIVE_LAYOUTS.items()
        for n in range(10)
    ]
    with without_broadcasts(spark):
        assert_extracts(spark, rows + [rows[170]] * 300)


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    rows_by_id = {
        row["page_id"]: row for row in collect_rows(page_main_texts(spark, sample_dir))
    }
    for page in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected, row = "\n".join(filter(None, blocks)), rows_by_id[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            expected,
            len(expected),
        )


def test_handles_edge_case_pages(spark):
    rng = random.Random(3)
    lines = [f"line {number}" for number in range(50_000)]
    boilerplate = "<div class=x>The same on every page</div>"
    rows = [
        ("http://a.example", None, ""),
        ("http://a.example", "", ""),
        ("http://b.example", "<nav>Home</nav><footer>Imprint</footer>", ""),
        (None, "plain text", "plain text"),
        (None, "<p>See <a href=x>this<p>Left open", "See this\nLeft open"),
        (
            None,
            "<div class=sidebar-left><p>No headline</p><nav>Home</nav></div>",
            "No headline",
        ),
        ("not a url", "<div>" * 5000 + "deep", "deep"),
        ("http://c.example", "<a <a " * 50_000, ""),
        ("http://d.example", "".join(f"<p>{line}" for line in lines), "\n".join(lines)),
        *[("http://e.example", *generate_page(rng, DESCRIPTIVE_LAYOUTS["named"]))] * 2,
        *(
            (f"http://f.example/{n}", f"<div class=ad>{n}</div><div>Same</div>", "Same")
            for n in "ab"
        ),
        *(
            (f"http://g.example/{n}", f"{boilerplate}<div>{n}</div>", n)
            for n in ("First", "Second", "")
        ),
    ]
    assert_extracts(spark, rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert page_main_texts(
        spark, write_data_dir(tmp_path, pages=pages_table([]))
    ).isEmpty()
