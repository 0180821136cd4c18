"""Test main text extraction on synthetic HTML pages with various layouts."""

import html
import math
import re
import time

import numpy as np
import pytest

from tests.compare import collect_by_key, collect_sorted_rows
from wardlink.llm import html_text
from wardlink.llm.html_lines import parse_lines
from wardlink.llm.html_text import (
    extract_main_text,
    smoothed_ratios,
    upper_cluster,
    with_main_text,
)
from wardlink.llm.queries import page_texts, read_table
from wardlink.session import create_small_dataframe

FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the lower town was under water. "
    * 4
)
SECOND_PARAGRAPH = (
    "Crews worked in shifts to clear the drains and to carry sand to the old bridge. "
    * 3
)
BLOCKS = [
    "Flood",
    FIRST_PARAGRAPH.strip(),
    "Nobody was hurt.",
    SECOND_PARAGRAPH.strip(),
    "More soon.",
]
TITLE = "<h1>Flood</h1>"
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in BLOCKS[1:])
LINKS = "<ul>" + "<li><a href='/x'>Another story</a></li>" * 6 + "</ul>"
OTHER = "<p>" + "This sentence is not part of the article at all. " * 30 + "</p>"
COMMENT_HTML = (
    "<p>I disagree with this piece, which is wrong about nearly everything it says.</p>"
)
COMMENT_THREAD = f"<div class=c><b>ann</b> <i>today</i>{COMMENT_HTML * 2}</div>" * 12

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <header>{TITLE}</header>{PARAGRAPHS}<footer>Filed under weather</footer></article>
        <section id=comments><article>{OTHER}</article></section></main><aside>{OTHER}</aside>""",
    "named divs": f"""<div class="page sidebar-left"><div id=cookieNotice>We use cookies.</div>
        <div class=story>{TITLE}<div class=body>{PARAGRAPHS}<div class="ad-slot">Buy now</div></div>
        </div><div class=user-comments>{OTHER}</div></div><div class=site-footer>{OTHER}</div>""",
    "nameless divs": f"""<div>{LINKS}</div><div>Sign up today</div><div>{LINKS}</div>
        <div>{TITLE}{PARAGRAPHS}{LINKS}</div><div>{LINKS}</div><div>Made in 2020</div>""",
    "table": f"<table><tr><td>{LINKS}<td class=c>{TITLE}{PARAGRAPHS}<tr><td>Made in 2020</table>",
    "divs as paragraphs": f"""<div class=a>{LINKS}</div><div class=b>{TITLE}
        {PARAGRAPHS.replace("p>", "div>")}</div><div class=c>Made in 2020</div>""",
    "sections": f"""<div>{TITLE}<section><p>{FIRST_PARAGRAPH}<p>{BLOCKS[2]}</section>
        <section><p>{SECOND_PARAGRAPH}<p>{BLOCKS[4]}</section></div>{LINKS}<div>Made in 2020</div>""",
    "inside a form": f"""<form>{LINKS}<div>{TITLE}{PARAGRAPHS}<form>Your mail: <input></form>
        <p hidden>Secret</p><script>var end = "</p>";</script><![odd]><!-- note --></div></form>""",
    "comments under a heading": f"""<div>{TITLE}{PARAGRAPHS}</div>
        <div><h3>12 Comments</h3>{COMMENT_THREAD}</div>""",
    "nameless comments": f"<div class=a>{TITLE}{PARAGRAPHS}</div><div class=b>{COMMENT_THREAD}</div>",
    "comments as inner articles": f"""<article>{TITLE}{PARAGRAPHS}
        <section><article>{COMMENT_HTML}</article><article>{COMMENT_HTML}</article></section></article>""",
    "comments as later articles": f"""<article><h2>Flood</h2>{PARAGRAPHS}</article>
        <div>{f"<article>{COMMENT_HTML * 2}</article>" * 8}</div>""",
    "article named after its comments": f"""<article class="post comments-open">{TITLE}
        {PARAGRAPHS}</article><div id=comments>{OTHER}</div>""",
    "header of a post": f"""<header><h1>Site</h1></header>
        <div class=post><header>{TITLE}</header>{PARAGRAPHS}</div>""",
    "advert inside a paragraph": f"""<article>{TITLE}
        {PARAGRAPHS.replace("</p>", "<span class=advert>Buy now</span></p>")}</article>""",
    "post with a modifier": f"""{LINKS}<div class="post share-enabled"><h2>Flood</h2>
        {PARAGRAPHS}<div class=share>Share this</div></div>""",
    "post with a doubtful name": f"{LINKS}<div class=social-post><h3>Flood</h3>{PARAGRAPHS}</div>",
    "form around a second-rank title": f"""<header><h1>Site</h1></header><form>{LINKS}
        <div><h2>Flood</h2>{PARAGRAPHS}</div></form>""",
    "long comments inside": f"""<article>{TITLE}{PARAGRAPHS}
        <section id=user-comments>{OTHER}</section></article>""",
    "related links inside": f"""<article>{TITLE}{PARAGRAPHS}
        <section id=related><h2>Related</h2>{LINKS}</section></article>""",
}

# Only the text-to-tag ratios distinguish the teasers from the article paragraphs.
TEASER = "<p>Our autumn sale has begun, and every reader gets a month for free.</p>"
NON_SEMANTIC_PAGE = f"{LINKS}{TEASER}{LINKS}{TITLE}{PARAGRAPHS}{LINKS}{TEASER}{LINKS}<p>Made in 2020</p>"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<html><head><title>Site</title><style>p{{}}</style><body>{LAYOUTS[layout]}"
    assert extract_main_text(page).split("\n") == BLOCKS


def test_keeps_body_when_summary_is_next_to_title():
    page = f"<div class=top>{TITLE}<p>{FIRST_PARAGRAPH * 2}</p></div><div class=rest>{OTHER}</div>"
    assert extract_main_text(OTHER) in extract_main_text(page)


def test_comment_section_ends_at_next_heading_of_same_level():
    page = f"<article>{TITLE}<h2>Comments</h2>{COMMENT_HTML}<h2>Later</h2>{PARAGRAPHS}</article>"
    assert extract_main_text(page).split("\n") == ["Flood", "Later", *BLOCKS[1:]]


@pytest.mark.parametrize(
    "tail",
    ["<b><div>" + "<i>" * 20_000 + "</b>" * 20_000, "<a " * 50_000],
    ids=["stray", "open"],
)
def test_parses_malformed_pages_in_linear_time(tail):
    start_time = time.process_time()
    assert extract_main_text(f"<p>Some words.</p>{tail}") == "Some words."
    assert time.process_time() - start_time < 10


def test_decodes_entities_and_collapses_whitespace():
    page = "<article><p> a&amp;b\n\t<b>&lt;c</b>&#62; <i>é</i>t&eacute;<br>next <p>&amp;amp;"
    assert extract_main_text(page) == "a&b <c> été\nnext\n&amp;"


@pytest.mark.parametrize(
    "page", ["", " ", "</p></div>", "<nav>Home</nav>", "<script>a", LINKS]
)
def test_page_without_article_returns_empty_text(page):
    assert extract_main_text(page) == ""


def test_handles_edge_case_pages_duplicates_and_column_name_collisions(spark):
    long_page = "<p>Some words here.</p>" * 20_000
    nested_page = "<div><b>" * 5000 + "Deep"
    rows = [(None, "plain"), (1, None), (1, None), (2, long_page), (3, nested_page)]
    pages_df = create_small_dataframe(
        spark, rows, "page_id bigint, html string"
    ).selectExpr("*", "1 AS text")
    assert collect_sorted_rows(with_main_text(pages_df), "page_id", "text") == [
        (None, "plain"),
        (1, ""),
        (1, ""),
        (2, "\n".join(["Some words here."] * 20_000)),
        (3, "Deep"),
    ]
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, sample):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = collect_by_key(read_table(spark, sample, "pages"), "page_id", "html")
    expected = {page_id: extract_article_text(page) for page_id, page in pages.items()}
    assert collect_by_key(page_texts(spark, sample), "page_id", "text") == expected


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    ("part", "blocks"),
    [
        (
            "<section id=discussion><h2>Discussion</h2><p>Rain.</section>",
            "Discussion|Rain.",
        ),
        (
            "<section id=related-work><h2>Related work</h2><p>None.</section>",
            "Related work|None.",
        ),
        (
            "<section id=cookie-recipes><h2>Cookies</h2><p>Bake.</section>",
            "Cookies|Bake.",
        ),
        (
            f"<section id=discussion><p>{FIRST_PARAGRAPH}</section>",
            FIRST_PARAGRAPH.strip(),
        ),
        ("<h2 id=social-impact>Social impact</h2>", "Social impact"),
        ("<table><tr><th>Day<th>Level<tr><td>1<td>4 m</table>", "Day|Level|1|4 m"),
        ("<ul><li><a href=/map>A map</a></ul>", "A map"),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(wrapper, part, blocks):
    page_prefix = f"{LINKS}<{wrapper}>{TITLE}{PARAGRAPHS}<p>{FIRST_PARAGRAPH}</p>{part}"
    expected = [*BLOCKS, FIRST_PARAGRAPH.strip(), *blocks.split("|")]
    actual = extract_main_text(
        f"{page_prefix}<p>{SECOND_PARAGRAPH}</p></{wrapper}>{LINKS}"
    )
    assert actual.split("\n") == [*expected, SECOND_PARAGRAPH.strip()]
    assert (
        "href" in part
        or extract_main_text(f"{page_prefix}</{wrapper}>{LINKS}").split("\n")
        == expected
    )


def test_removing_unmarked_boilerplate_requires_smoothing_and_clustering(monkeypatch):
    assert extract_main_text(NON_SEMANTIC_PAGE).split("\n") == BLOCKS
    for name, override in {
        "SMOOTHING": 0.01,
        "upper_cluster": lambda ratios: -1,
    }.items():
        with monkeypatch.context() as patch:
            patch.setattr(html_text, name, override)
            assert "autumn sale" in extract_main_text(NON_SEMANTIC_PAGE)


@pytest.mark.parametrize(
    "page", [NON_SEMANTIC_PAGE, *LAYOUTS.values()], ids=["unmarked", *LAYOUTS]
)
def test_smoothed_ratios_and_cluster_threshold_match_reference(page):
    lines, _ = parse_lines(page)
    raw_ratios = [math.log(1 + line.plain / max(line.tags, 1)) for line in lines]
    gaussian_kernel = {offset: math.exp(-(offset**2) / 2) for offset in range(-3, 4)}
    expected = [
        sum(
            gaussian_kernel.get(index - n, 0) * ratio
            for n, ratio in enumerate(raw_ratios)
        )
        / sum(gaussian_kernel.values())
        for index in range(len(raw_ratios))
    ]
    ratios = smoothed_ratios(lines, np.array([line.plain for line in lines]))
    assert ratios == pytest.approx(expected)

    def within_cluster_sse(threshold):
        values = np.append(ratios, 0)
        return sum(
            len(cluster) * cluster.var()
            for cluster in (values[values < threshold], values[values >= threshold])
        )

    assert upper_cluster(ratios) == min(ratios[ratios > 0], key=within_cluster_sse)
