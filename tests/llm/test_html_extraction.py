"""Test tree CRF inference against brute force, and main text extraction on unseen pages. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from terrasift.llm import jobs
from terrasift.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from terrasift.llm.page_layouts import generate_labelled_pages
from terrasift.llm.tree_crf import Forest, edge_marginals
from tests.helpers import frame, collect_tuples
from tests.llm.corpora import (
    assert_input_columns_preserved,
    stored,
    with_clashing_columns,
)

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower streets of the town stood under a metre of water."
SECOND_PARAGRAPH = "Volunteers filled sandbags at the school while the council opened the sports hall to those who had to leave."
COMMENT_TEXT = (
    "I remember the last flood very well, and it was far worse than this one, whatever the papers may say. "
    * 4
)
ARTICLE = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Nobody was hurt.</p><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\nNobody was hurt.\n\n{SECOND_PARAGRAPH}"
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/sport">Sport</a></ul>'
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">The Courier</a></h1><p>News since 1900</p><nav>{MENU}</nav></header>
        <div id="cookieBanner">We use cookies to improve your experience. <button>Accept</button></div>
        <main><article>{ARTICLE}<div class="ad-slot">Buy one pump, get one free, this week only.</div>
        <footer>Filed under weather</footer></article>
        <section id="comments"><h2>2 comments</h2><article><p>{COMMENT_TEXT}</p></article></section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><footer>&copy; The Courier</footer>""",
    "named": f"""<div id="page" class="has-sidebar"><div class="top-menu">{MENU}</div>
        <div class="post">{ARTICLE}<div class="share"><a href="#">Share</a></div></div>
        <div class="comment-list"><div><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div></div>
        <form><p>Get our news by mail every morning.</p><input><button>Join</button></form>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div><div class="site-footer">All rights reserved.</div></div>""",
    "bare": f"""<div class="x1">{MENU}</div><div class="x2"><div class="x3">{ARTICLE}</div>
        <div class="x4"><h3>More</h3>{MENU}</div></div><div class="x5">&copy; 2020 The Courier</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>&copy; 2020 The Courier</table>",
    "flat": f"<nav>{MENU}</nav>{ARTICLE}<footer>The Courier</footer>",
    "tagged": f'<nav>{MENU}</nav><article class="post category-social tag-ads">{ARTICLE}</article><footer>x</footer>',
    "split": f"""<article><header><h1>Flood</h1></header><div class="entry-content">{ARTICLE.partition("</h1>")[2]}
        <aside>{COMMENT_TEXT}</aside></div><div class="comments"><p>{COMMENT_TEXT}</p></div></article>""",
    "fragment": ARTICLE,
}
COMMENT_THREAD = "".join(
    f"<div><span>{name}, 3 May</span><p>{COMMENT_TEXT}</p></div>"
    for name in ("Ann", "Bo", "Cy")
)
EMBEDDED_ELEMENTS = {
    "closed video": '<video src="a.mp4"/>',
    "audio": "<audio><p>Cannot be played.</p></audio>",
    "frame never closed": '<iframe src="map.html">',
    "nested drawing": "<svg><svg><text>Axis</text></svg><text>Label of the chart</text></svg>",
    "inline advert": '<span class="ad">Buy one pump, <span>get one</span> free.</span>',
    "served advert": '<ins class="adsbygoogle">Buy one pump, get one free.</ins>',
}
COMMENT_SECTIONS = {
    "hosted": f'<div id="disqus_thread"><p>{COMMENT_TEXT}</p></div>',
    "foreign": f'<div class="kommentare">{COMMENT_THREAD}</div>',
    "nameless": f'<ol class="q7">{COMMENT_THREAD.replace("div>", "li>")}</ol>',
    "custom": f'<comment-list class="comments"><p>{COMMENT_TEXT}</p></comment-list>',
    "headed": f"<section><h2>Comments</h2><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></section>",
}
for tag in ("article", "div"):
    LAYOUTS |= {
        f"{name} in {tag}": f"<{tag}>{ARTICLE.replace('hurt', element + 'hurt')}"
        for name, element in EMBEDDED_ELEMENTS.items()
    }
    LAYOUTS |= {
        f"{name} comments after {tag}": f"<{tag}>{ARTICLE}</{tag}>{section}"
        for name, section in COMMENT_SECTIONS.items()
    }
LAYOUTS |= {
    f"{name} between": ARTICLE.replace("<p>Nob", f"{element}<p>Nob")
    for name, element in EMBEDDED_ELEMENTS.items()
}
LAYOUTS |= {
    f"{name} comments inside": f"<article>{ARTICLE}{COMMENT_SECTIONS[name]}"
    for name in ("hosted", "custom", "headed")
}
LAYOUTS["unsigned comments"] = (
    f'<article>{ARTICLE}</article><div class="kommentare"><p>{COMMENT_TEXT * 9}</p></div>'
)
EDGE_CASE_PAGES = {
    None: "",
    "": "",
    f"<nav>{MENU}</nav><footer>Nothing here</footer>": "",
    "<article><p>a&nbsp;&amp;\n b&#233;<B>o</B>ld<br>x": "a & béold x",
    "<article><p>&lt;p&gt; 1 < 2<P title='>'>next": "<p> 1 < 2\n\nnext",
    '<article><p>a<script>"</p>"</script><!-- <p>b --><span hidden><span>c</span>d</span>e<style>f': "ae",
    '<article><pre>x = 1 <span class="comment"># one</span></pre>': "x = 1 # one",
    '<article><p>a<audio src="a.mp3">x</p><p>b<audio>y</audio>': "a\n\nb",
    "Just words, and no markup at all.": "Just words, and no markup at all.",
    "<div>" * 3000 + ARTICLE: MAIN_TEXT,
    f"<article>{ARTICLE * 3000}</article>": "\n\n".join([MAIN_TEXT] * 3000),
}


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on the built-in layouts only, since an empty crawl yields no labelled pages."""
    return fit_content_model(label_by_markup(frame(spark, "html string", [])))


def test_edge_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5])
    depths = np.array([0, 1, 2, 2, 1, 0])
    features = rng.normal(size=(6, 4))
    weights = rng.normal(size=(4, 3, 3))
    expected = np.zeros((3, 3, 6))
    for states in map(np.array, product(range(3), repeat=6)):
        parent_states = np.where(depths > 0, states[parents], 0)
        expected[parent_states, states, range(6)] += np.exp(
            (features * weights[:, parent_states, states].T).sum()
        )
    actual = edge_marginals(Forest(parents, depths), features, weights)
    np.testing.assert_allclose(actual, expected / expected.sum(axis=(0, 1)), atol=1e-12)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    assert model.main_texts(pa.array([LAYOUTS[layout]])).to_pylist() == [MAIN_TEXT]


def test_accuracy_on_held_out_layouts(model):
    pages, expected = zip(*generate_labelled_pages(300, seed=1))
    assert (
        np.mean(
            np.array(model.main_texts(pa.array(pages))) == np.array(expected, object)
        )
        >= 0.9
    )


def test_handles_edge_case_pages(spark, model):
    pages = with_clashing_columns(
        frame(
            spark,
            "html string, text int",
            [(page, 0) for page in [*EDGE_CASE_PAGES] * 2],
        )
    )
    rows = extract_main_text(pages, model).collect()
    assert [row.text for row in rows] == [*EDGE_CASE_PAGES.values()] * 2
    assert_input_columns_preserved(rows)
    assert extract_main_text(pages.limit(0), model).collect() == []


@pytest.mark.parametrize("padding", [0, 300_000])
def test_training_labels_determine_extracted_content(spark, padding):
    def build_page(word):
        return f"<article><p>{FIRST_PARAGRAPH}</p></article>{' ' * padding}<aside><p>{word}</p></aside>"

    labelled = frame(
        spark,
        "html string, main_text string",
        [(build_page(word), word) for word in SECOND_PARAGRAPH.split()],
    )
    assert fit_content_model(labelled, n_layouts=0).main_texts(
        pa.array([build_page("new")])
    ).to_pylist() == ["new"]


def test_job_extracts_article_blocks_from_sample_pages(spark, learning_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    texts = {
        page_id: extract_article_text(page)
        for page_id, page in stored(learning_dir, "pages", "page_id", "html").items()
    }
    actual = jobs.extract_pages(spark, learning_dir, sample_pages=20).select(
        "page_id", "text", "n_chars"
    )
    assert sorted(collect_tuples(actual)) == [
        (page_id, text, len(text)) for page_id, text in texts.items()
    ]
