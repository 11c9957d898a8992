"""Tests for main text extraction. The pages, hosts and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from seedsift.llm import jobs
from seedsift.llm.main_text import extract_main_text
from seedsift.llm.page_outline import outline
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import read_rows

LONG_TEXT = random_text(1, 60)
SINGLE_PAGES = {
    f"""<header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">{LONG_TEXT}</div>
    <main><article class="post tag-social"><header><h1>Title</h1></header><p>One <b>bold</b>ly
      said.<p>Two<br>lines<div class=adSlot>Buy</div><form>Join</form><ul><li>A<li>B</ul>
      <article>First!</article><footer>Tags</footer></article>
    <section id="comments">{LONG_TEXT}</section></main><aside>{LONG_TEXT}</aside>""": (
        "Title\n\nOne boldly said.\n\nTwo lines\n\nA\n\nB"
    ),
    '<title>T</title><script>"</p><p>x"</script><!-- <p>y --><P title="a>b">1 < 2</P>': "1 < 2",
    "<p>&lt;b&gt; &amp;amp; &#233;&#xe9;&eacute; a&nbsp; b &am</p>": "<b> &amp; ééé a b &am",
    f"<div><h1>Title</h1><div><p>{LONG_TEXT}</p></div></div><div>Imprint</div>": f"Title\n\n{LONG_TEXT}",
    "<div class=a><p>Part one</div><hr><div class=a><p>Part two</div>": "Part one\n\nPart two",
    "<form><nav><main><p>Text<p hidden>No<p style='display: none'>No": "Text",
    "<article><table><tr><td>a<td>b</table><svg/>c</article></div>d<a href='": "a\n\nb\n\nc",
    "<p>&#" + "9" * 5000 + "; &#00000000065;": "� A",
    "<div>" * 50_000 + "deep" + "</span>" * 50_000: "deep",
    "<article>" + "<p>word" * 20_000: "\n\n".join(["word"] * 20_000),
    "<ul><li><a href=/a>Only</a><li><a href=/b>links</a></ul>": "",
    "plain text": "plain text",
    "": "",
    None: "",
}


def extract_texts(pages) -> list[str]:
    rows = sorted(extract_main_text(pages).collect())
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


def test_extracts_best_container_from_standalone_page(spark):
    pages = table(
        spark, "pages", [(n, None, page) for n, page in enumerate(SINGLE_PAGES)]
    )
    assert extract_texts(with_conflicting_columns(pages)) == list(SINGLE_PAGES.values())


def test_keeps_short_paragraphs_within_article(spark):
    long = random_text(2, 140)
    short = random_text(3, 14)
    post = f"<div class=post><div>{long}</div><div>{short}</div></div>"
    expected = {
        post: [long, short],
        f"<div class=post><table><tr><td>{short}<td>{long}</table></div>": [
            short,
            long,
        ],
        f"{post}<div class=post><div>{LONG_TEXT}</div><div>End</div></div>": [
            long,
            short,
            LONG_TEXT,
            "End",
        ],
        f"<div><div>{long}</div><div>{short}</div></div><div><div>Imprint": [
            long,
            short,
        ],
        f"<div>{long}</div><div>Imprint</div>": [long],
    }
    pages = table(spark, "pages", [(n, None, page) for n, page in enumerate(expected)])
    assert [text.split("\n\n") for text in extract_texts(pages)] == list(
        expected.values()
    )


@given(
    st.lists(
        st.sampled_from(
            "< > </ = ' & <!-- div p a article main nav td script x".split() + [" "]
        )
    )
)
def test_spans_stay_in_bounds_for_malformed_html(fragments):
    page = outline("".join(fragments))
    spans = [span for path in page["paths"] for span in path["spans"]]
    assert all(
        0 < span["count"] <= len(page["blocks"]) - span["first"] for span in spans
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_host_rule_selects_article_over_longer_comments(spark, request, broadcast):
    def make_page(page_id, host, article_words, article_class="story"):
        article = f'<div class="{article_class} n{page_id}"><p>{random_text(page_id, article_words)}</div>'
        return (
            page_id,
            f"https://{host}/{page_id}",
            f'{article}<div class="talk"><p>{LONG_TEXT}</div>',
        )

    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    rows = [
        make_page(n, "big.example", 200, "story" if n % 3 else "recipe")
        for n in range(300)
    ]
    rows += [
        make_page(300, "BIG.example", 5),
        make_page(301, "big.example", 5, "recipe"),
    ]
    rows += [
        (302, "https://big.example/", "<p>Other layout"),
        make_page(303, "small.example", 5),
    ]
    expected = [
        *(random_text(n, 200) for n in range(300)),
        random_text(300, 5),
        random_text(301, 5),
    ]
    assert extract_texts(table(spark, "pages", rows)) == [
        *expected,
        "Other layout",
        LONG_TEXT,
    ]


def test_duplicate_rows_null_ids_and_empty_tables(spark):
    pages = table(spark, "pages", [(None, "http://a.example/", "<p>Text")] * 4)
    assert [row.text for row in extract_main_text(pages).collect()] == ["Text"] * 4
    assert extract_texts(table(spark, "pages", [])) == []


def test_job_extracts_article_text(spark, small_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_rows(small_dir, "pages")
    }
    result_df = jobs.extract_page_texts(spark, small_dir).select("page_id", "text")
    assert dict(result_df.collect()) == expected
