import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapdrift.llm import queries
from snapdrift.llm.pages.boosting import fit_boosted_trees
from snapdrift.llm.pages.dom import LABEL_ATTRIBUTE, parse_page
from snapdrift.llm.pages.extraction import (
    decode_tree,
    extract_main_text,
    fit_extractor,
    extract_text_batch,
    render_text,
)
from snapdrift.llm.pages.features import Forest
from snapdrift.llm.pages.layouts import composed_page, generate_synthetic_pages
from tests.llm import sites
from tests.llm.corpus import prose, add_conflicting_columns

ONE = prose(1, 60)
TWO = prose(2, 45)
OTHER = prose(3, 70)
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
ARTICLE = f"<h1>Title</h1><p>{ONE}<p>{TWO}</p>"

# Hand-written test pages. None of these layouts appears in the training data.
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{NAV_LINKS}</ul></nav></header>
        <div class="cookie-banner"><p>{OTHER}</p><button>OK</button></div>
        <main><article>{ARTICLE}<div class="share-buttons"><a href="#">Share</a></div></article>
        <section id="comments"><h2>3 replies</h2>
        {f"<article><p>{OTHER}</p></article>" * 3}</section>
        </main><aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
    "interrupted": f"""<article><h1>Title</h1><aside>{OTHER}</aside><p>{ONE}</p>
        <div class="adSlot">{OTHER}</div><script>write("<p>no</p>")</script><p hidden>no
        <form><p>Get our letters</p><input></form><p>{TWO}</p><!-- <p>no</p> --></article>""",
    "classes": f"""<body class="has-sidebar"><div id="top-menu"><ul>{NAV_LINKS}</ul></div>
        <div class="wrap"><div class="sidebar"><p>{OTHER}</p></div>
        <div class="post-content">{ARTICLE}</div>
        <div class="comment-list"><p>{OTHER}</p></div></div>
        <div id="pageFooter">All ours.</div>""",
    "unnamed": f"""<div class="x1"><ul>{NAV_LINKS}</ul></div><div class="x2">{ARTICLE}</div>
        <div class="x3"><h3>More</h3><ul>{NAV_LINKS}</ul></div><div class="x4">&copy; Us</div>""",
    "table": f"""<table><tr><td><ul>{NAV_LINKS}</ul><td>{ARTICLE}
        <tr><td colspan=2><a href="/">Imprint</a> | <a href="/">Contact</a></table>""",
    "inside a form": f"<form><nav><ul>{NAV_LINKS}</ul></nav><article>{ARTICLE}</article></form>",
    "bare": f"<html><head><title>no</title><style>p{{}}</style><body>{ARTICLE}",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    assert extract_text_batch([LAYOUTS[layout]], model) == [f"Title\n\n{ONE}\n\n{TWO}"]


@pytest.mark.parametrize("name", sites.ADVERSARIAL_LAYOUTS)
def test_extraction_is_robust_to_misleading_class_names(model, name):
    for seed in range(3):
        page, expected_words = sites.filled(sites.ADVERSARIAL_LAYOUTS[name], seed)
        assert extract_text_batch([page], model)[0].split() == expected_words


def test_word_precision_and_recall_on_hand_written_sites(model):
    pages, expected = zip(
        *map(sites.filled, (sites.VARIED_LAYOUTS | sites.ADVERSARIAL_LAYOUTS).values())
    )
    actual = [text.split() for text in extract_text_batch(pages, model)]
    true_positives = np.array(
        [sum("z" not in word for word in words) for words in actual]
    )
    assert len(pages) >= 30
    assert np.mean(true_positives / list(map(len, actual))) > 0.95
    assert np.mean(true_positives / list(map(len, expected))) > 0.95


@pytest.mark.parametrize("depth", [0, 7, 8, 300])
def test_block_breaks_are_independent_of_nesting_depth(depth):
    page = parse_page(f"<b>{'<i>' * depth}<div>one</b> block</div>next")
    assert render_text(page, [True] * len(page.nodes)) == "one block\n\nnext"


def test_collapses_only_ascii_whitespace(model):
    page = f"<article><p>{ONE} 5&nbsp;km \x1c\u2003 \r\n\x0c\x0b end"
    assert extract_text_batch([page], model) == [f"{ONE} 5\xa0km \x1c\u2003 end"]


def test_blocks_are_decoded_trimmed_and_joined(model):
    page = """<nav><a href="/">Home</a></nav><ARTICLE><h1> A &amp; B </h1>
        <p>un<b>broken</b> <i>words</i>,\n\t&lt;p&gt; &#x1F600; &eacute;<br>next<p><b>open
        <h2>Part</h2><ul><li>one<li>two <a href="/">link</a></ul>loose<blockquote>said</blockquote>
        <p> </p><pre><code>x = 1 <span class="comment"># why</span></code></pre></ARTICLE>"""
    blocks = ["A & B", "unbroken words, <p> \U0001f600 é next", "open", "Part", "one"]
    blocks += ["two link", "loose", "said", "x = 1 # why"]
    assert extract_text_batch([page], model) == ["\n\n".join(blocks)]


def test_exact_match_rate_on_held_out_synthetic_pages(model):
    pages = [composed_page(seed) for seed in range(10_000, 10_400)]
    parsed_pages = map(parse_page, pages)
    expected = [
        render_text(page, [node.label for node in page.nodes]) for page in parsed_pages
    ]
    actual = extract_text_batch(
        [re.sub(f' {LABEL_ATTRIBUTE}="."', "", page) for page in pages], model
    )
    assert (
        np.mean(
            [
                actual_text == expected_text
                for actual_text, expected_text in zip(actual, expected)
            ]
        )
        > 0.9
    )


def test_page_texts_extracts_sample_articles_exactly(
    spark, sample_dir, model, tmp_path
):
    model.save(spark, f"{tmp_path}/model")
    pages = queries.read_table(spark, sample_dir, "pages")
    result = queries.page_texts(spark, sample_dir, f"{tmp_path}/model")
    assert result.columns == ["page_id", "url", "text", "n_chars"]
    rows = result.join(pages.select("page_id", "html"), "page_id").collect()
    assert len(rows) == pages.count()
    for row in rows:
        assert row.n_chars == len(row.text)
        article = "".join(re.findall("(?s)<article>(.*)</article>", row.html or ""))
        blocks = (
            re.sub("<.*?>", " ", block) for block in re.split("</?(?:p|h1)>", article)
        )
        texts = (" ".join(html.unescape(block).split()) for block in blocks)
        assert row.text == "\n\n".join(filter(None, texts))


def test_handles_empty_malformed_deeply_nested_and_long_pages(spark, model):
    paragraphs = [prose(seed, 20) for seed in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{NAV_LINKS}</ul></nav><footer>Ours</footer>", ""),
        ("<script>unclosed", ""),
        *[(f"<![if x]></p></div><article><p>{ONE}<", f"{ONE}<")] * 2,
        (f"<article>{'<div>' * 5_000}<p>{ONE}", ONE),
        (f"<article><p>{'<p>'.join(paragraphs)}", "\n\n".join(paragraphs)),
    ]
    pages = add_conflicting_columns(
        spark.createDataFrame(cases, "html string, expected string")
    )
    rows = extract_main_text(pages.withColumn("text", pages.html), model).collect()
    assert [row.text for row in rows] == [expected for _, expected in cases]
    assert extract_main_text(pages.limit(0), model).count() == 0


@pytest.mark.parametrize("opening", ['<a href="/', "<a ", "<!-- ", "<![", "<?", "</"])
def test_drops_unterminated_markup_in_linear_time(model, opening):
    # These pages are intentionally truncated.
    pages = [f"<article>{ARTICLE}{opening * n_repeats}" for n_repeats in (1, 100_000)]
    assert extract_text_batch(pages, model) == [f"Title\n\n{ONE}\n\n{TWO}"] * 2


def test_malformed_comments_and_long_character_references_match_browser_parsing(model):
    malformed_html = (
        f"a<!-->b<!--->c<!-- <p>no --!>d &#{'0' * 5_000}65; &#{'9' * 5_000}; &amp"
    )
    assert extract_text_batch([f"<article><p>{ONE} {malformed_html}"], model) == [
        f"{ONE} abcd A \ufffd &"
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!&#;[-= x", "<p>", "</p>", "<li>", "<svg>", "</b>", "<td>"]
        )
    )
)
def test_returns_string_for_arbitrary_markup(model, fragments):
    assert isinstance(extract_text_batch(["".join(fragments)], model)[0], str)


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), min_size=8, max_size=8).map(np.array))
def test_decode_tree_returns_minimum_cost_consistent_labeling(scores):
    forest = Forest([parse_page("<div><div><p>a<p>b</div><p>c</div><div><p>d</div>")])

    def is_consistent(labels: np.ndarray) -> bool:
        has_content = forest.own_chars + forest.among_children(labels) > 0
        return (labels <= labels[forest.parent] & has_content).all()

    def compute_cost(labels: np.ndarray) -> int:
        is_reachable = labels[forest.parent] | (forest.depth == 0)
        return np.abs(scores)[is_reachable & (labels != (scores > 0))].sum()

    candidates = filter(is_consistent, map(np.array, product([False, True], repeat=8)))
    decoded = decode_tree(forest, scores.astype(float))
    assert is_consistent(decoded) and compute_cost(decoded) == min(
        map(compute_cost, candidates)
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 6_000))
    labels = (features[0] > 0.3) & (features[2] < 0.6) | (features[1] > 0.9)
    trees = fit_boosted_trees(features[:, :4_000], labels[:4_000], n_trees=20, depth=3)
    assert np.mean((trees.log_odds(features[:, 4_000:]) > 0) == labels[4_000:]) > 0.97
