"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import pytest

from rollbook.llm.html_text import extract_main_text, labelled_blocks, train_block_tree
from rollbook.llm.jobs import page_texts, read_table
from rollbook.llm.thresholds import Leaf
from tests.llm.support import prose, with_clashing_columns
from tests.support import create_df, collect_rows

FIRST = prose(1, 45)
SECOND = prose(2, 60)
OTHER = prose(3, 50)
BODY = f"<h1>The title</h1><p>{FIRST}</p><p>Short one.</p><p>{SECOND}</p>"
MAIN_TEXT = f"The title {FIRST} Short one. {SECOND}"
LINKS = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a><li><a href=/c>Shop</a></ul>"
)

LAYOUTS = {
    "semantic": f"""<head><title>Tab</title><style>p {{}}</style></head><header><h1>Site</h1>
        </header><nav>{LINKS}</nav><main><article>{BODY}<footer>Filed under x</footer></article>
        <section id=comments><article><p>{OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><form><label>Your email</label></form><footer>© x</footer>""",
    "furniture in the article": f"""<article>{BODY}<div class="adSlot">{OTHER}</div>
        <script>var end = "</p>";</script><!-- note --><p hidden>{OTHER}</p>
        <div class=share-bar><a href=/s>Share</a> this</div><button>More</button></article>""",
    "classes only": f"""<div id=top-menu>{LINKS}</div><div class=cookie-notice>{OTHER}</div>
        <div class=post-content>{BODY}</div><div class=sidebar>{OTHER}</div>
        <div>{OTHER[:60]}</div>""",
    "wrapped": f"""<body class=has-sidebar><form><div class=with-sidebar><div class=sidebar>{LINKS}
        </div><article>{BODY}</article></div></form>""",
    "no marks": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>{LINKS}<td>© 2001 Example</table>",
    "meaningless names": f"""<div class=x1>{OTHER}</div><div class=x2><h1>Site</h1>{LINKS}</div>
        <div class=x3>{BODY}</div><div class=x4><p>{OTHER}</p><p>{OTHER}</p></div><div>© x</div>""",
    "one flat level": f"<p>{OTHER}</p>{LINKS}<p>Buy now</p>{BODY}{LINKS}<p>© 2001 Example</p>",
    "misleading names": f"""<article class="post tag-social"><header>{BODY[:18]}By me</header>
        {BODY[18:]}</article><div id=replies>{OTHER * 9}</div>""",
    "teaser beside the text": f"<main>{BODY}</main><article>Read this as well</article>",
}


@pytest.fixture(scope="module")
def extract(spark):
    tree = train_block_tree(labelled_blocks(spark))

    def extract_texts(*html_pages: str | None) -> list[str]:
        pages_df = with_clashing_columns(
            create_df(spark, "html string", [(page,) for page in html_pages])
        )
        return [row.text for row in extract_main_text(pages_df, tree).collect()]

    return extract_texts


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layout(extract, layout):
    assert extract(LAYOUTS[layout]) == [MAIN_TEXT]


def test_handles_html_entities_whitespace_and_malformed_markup(extract):
    cases = {
        "<article><p> a&amp;b &lt;i&gt;&nbsp;&#233;\n&#x1F600; </p>": "a&b <i> é 😀",
        "<article><p>un<b>like</b>ly<br>next <a href=x>link</a>": "unlikely next link",
        "<article><p><b>open<p>second</i></div></article><footer>end": "open second",
        "<article><p class=ad>buy<p>kept<![odd[ x ]]></article>": "kept",
        f"<article>&#{'0' * 5000}65; &#{'9' * 5000};": "A \ufffd",
        "just text": "just text",
        "<nav>only a menu</nav>": "",
        "": "",
        None: "",
    }
    assert extract(*cases) == list(cases.values())


def test_long_deeply_nested_pages_are_not_truncated(extract):
    page = "<article>" + "<div>" * 20_000 + "<p>word</p>" * 50_000
    assert extract(page, page) == [" ".join(["word"] * 50_000)] * 2


def test_empty_training_set_keeps_all_blocks(spark):
    assert train_block_tree(labelled_blocks(spark).limit(0)) == Leaf(True)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    pages_df = page_texts(spark, sample_dir).join(
        read_table(spark, sample_dir, "pages"), "page_id"
    )
    for page_html, text, n_chars in collect_rows(
        pages_df.select("html", "text", "n_chars")
    ):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        assert text == " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert n_chars == len(text)
