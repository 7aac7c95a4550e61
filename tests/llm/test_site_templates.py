import pytest

from homeground.llm.html_blocks import Page
from homeground.llm.site_templates import extract_text, main_text
from tests.llm.corpora import sort_rows, generate_words, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
BODY = (
    "A paragraph that is longer than all the furniture around it, by quite a few words."
)


def generate_sentence(seed, num_words=12):
    return " ".join(generate_words(seed, num_words))


@pytest.mark.parametrize(
    "html, expected",
    [
        ("", ""),
        ("plain  text\n1 < 2 &amp; 3 &#x3E; 2", "plain text 1 < 2 & 3 > 2"),
        (
            "<title>T</title><script>t='</p>'</script><style>p{}</style><!-- <p>c --><p>a<b>b</b>c<br>d<p>e",
            "abc d e",
        ),
        (
            "<p title='a>b'>kept<svg><text>no</text></svg> <span hidden>no</span><button>no</button> too",
            "kept too",
        ),
        (
            "<header>Site</header><article><header><h1>H</h1></header><p>a<footer>by</footer></article>after",
            "H a",
        ),
        (
            f"<main><article><h1>H</h1>{BODY}<div id=comments><article>c</article></div></article>x</main>",
            f"H {BODY}",
        ),
        (
            f"<div class='cookieNotice'>n</div><div class='has-sidebar'><p>{BODY}<aside>s</aside></div>",
            BODY,
        ),
        (
            f"<form><div><a href=1>Home</a> <a href=2>Us</a></div><div><h1>H</h1><p>{BODY}</div>x</form>",
            f"H {BODY}",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><p><a href=x>f</a>",
            "a b c d e f",
        ),
        (
            f"<div><h1>H</h1><p>{BODY}<p>more</div><div>"
            + f"<div><b>Reader</b><p>{BODY}</div>" * 5,
            f"H {BODY} more",
        ),
        (f"<table><tr><td>Teaser<td>{BODY}<br>more<td>Offer</table>", f"{BODY} more"),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd", id="endless references"
        ),
        ("<p>cut off <a href='x", "cut off"),
        pytest.param(
            "<div>" * 20_000 + "deep" + "</p>" * 20_000 + "<a '" * 20_000,
            "deep",
            id="deep and broken",
        ),
    ],
)
def test_extracts_main_text_from_single_page(html, expected):
    assert main_text(Page(html)) == expected


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted"]
)
def test_removes_unmarked_boilerplate_by_frequency_and_preserves_shared_content(
    spark, max_broadcast_bytes
):
    slogan, licence, rows, expected = (
        generate_sentence("slogan"),
        generate_sentence("licence"),
        [],
        [],
    )
    for n in range(90):
        article_id = max(
            n, 50
        )  # Most pages duplicate one article, which must not be classified as a template.
        blocks = [
            generate_sentence(f"title{article_id}", 4),
            generate_sentence(article_id, 60),
            licence if article_id % 5 == 0 else generate_sentence(-article_id),
        ]
        html = f"""<div><div>{slogan}</div><h1>{blocks[0]}</h1><p>{blocks[1]}</p><center>{generate_sentence(f"offer{n % 4}")}
            </center><p>{blocks[2]}</p><p>Printed by our site.</p></div>"""
        rows.append((n, f"https://Big.example/{n}", html))
        expected.append(" ".join(blocks))
    edge_cases = [
        (100, "https://small.example/", f"<div><div>{slogan}"),
        (None, None, "<p>x"),
        (101, "y", None),
    ]
    rows, expected = [*rows, *edge_cases, rows[0]], [
        *expected,
        slogan,
        "x",
        "",
        expected[0],
    ]

    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "host", "template", "text", "row"
    )
    result_df = extract_text(pages_df, max_broadcast_bytes=max_broadcast_bytes).select(
        "page_id", "url", "host", "text"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (*row[:2], "extra", text) for row, text in zip(rows, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
