from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playweave.llm.chain_crf import ChainCrf, compute_marginals
from playweave.llm.html_blocks import parse_page
from playweave.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from playweave.llm.html_features import extract_block_features
from playweave.llm.jobs import main_texts
from playweave.llm.ragged import Ragged
from tests.llm.texts import make_prose, deterministic_settings

LABELLED_SCHEMA = "html STRING, main_text STRING"


def labelled_page(seed, n_paragraphs=None):
    """Return a synthetic (html, main_text) pair using semantic tags, class names or plain divs."""
    rng = Random(seed)
    n_lines = 1 + (n_paragraphs or rng.randint(2, 6))
    title, *lines = [
        make_prose(rng.random(), rng.randint(8, 60)) + "." for _ in range(n_lines)
    ]

    def render_section(tag, class_name, content):
        variants = [
            f"<{tag}>{content}</{tag}>",
            f"<div class={class_name}>{content}</div>",
        ]
        return [*variants, f"<div>{content}</div>"][seed % 3]

    links = (
        "<ul>"
        + "".join(f"<li><a href=/>{make_prose(i, 2)}</a>" for i in range(4))
        + "</ul>"
    )
    html = (
        f"<title>{title}</title>{render_section('nav', 'menu', links)}"
        + render_section("article", "post", f"<h1>{title}</h1><p>{'<p>'.join(lines)}")
        + render_section(
            "aside", "comments", f"<p>{make_prose(seed, rng.randint(5, 50))}.</p>"
        )
        + render_section("footer", "legal", f"&copy; {make_prose(seed, 9)}.")
    )
    return html, "\n".join([title, *lines])


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(labelled_page, range(90)), (None, "text"), ("<p>text", None), ("", "")]
    return fit_extractor(spark.createDataFrame(rows, LABELLED_SCHEMA))


# The malformed HTML below is synthetic.
@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (None, []),
        ("<p>a <b>b</b>c<br>d\n\t e<p><i>f</div>g", ["a bc d e", "fg"]),
        ("x &amp;lt; &#233;&nbsp;&copy 1 < 2", ["x &lt; é © 1 < 2"]),
        ("<script>s = '</p>'</script><style>p {}</style><!-- <p>no -->yes", ["yes"]),
        (
            "<div>before<p>inside</p>after</div><hr>end",
            ["before", "inside", "after", "end"],
        ),
        ("<svg><title>icon</title></svg><svg/><a title='a > b'>link</a>", ["link"]),
        (f"<![odd]><p>&#{'9' * 5000};", ["�"]),
    ],
    ids=["null", "unclosed", "references", "unread", "mixed", "attributes", "hostile"],
)
def test_parses_pages_into_normalized_text_blocks(html, texts):
    assert [block.text for block in parse_page(html).blocks] == texts


# The malformed HTML below is synthetic.
@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<div><video src=a>no player</div><p>story", ["story"]),
        ("<nav><svg><path></nav><p>story", ["story"]),
        ("<svg><svg></svg><text>label</text></svg>story", ["story"]),
        (
            "<div><template><div>a</div><template></template>b</template>story</div>",
            ["story"],
        ),
        ("<p>one <noscript><p>enable it</p></noscript>story", ["one story"]),
    ],
)
def test_skips_ignored_elements_and_keeps_surrounding_text(html, texts):
    assert [block.text for block in parse_page(html).blocks] == texts


def test_mathml_and_custom_elements_do_not_split_blocks():
    html = "<x-card>a</x-card><p>if <math><mi>x</mi></math> is <x-tip>odd</x-tip>, stop<div>b</div>"
    assert [block.text for block in parse_page(html).blocks] == [
        "a",
        "if x is odd, stop",
        "b",
    ]


def test_omitted_end_tags_do_not_nest_elements():
    page = parse_page("<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f")
    assert [block.element.parent.tag for block in page.blocks] == ["ul"] * 3 + [
        "tr"
    ] * 3
    assert page.blocks[0].element.parent is page.blocks[2].element.parent


@deterministic_settings
@given(
    st.lists(
        st.sampled_from("< </ > <! -- [ & # ; = ' p h1 li td div a x".split() + [" "])
    )
)
def test_extracts_features_for_every_block_of_arbitrary_markup(fragments):
    page = parse_page("".join(fragments))
    assert len(extract_block_features(page)) == len(page.blocks)


@pytest.mark.parametrize("length", [1, 2, 7])
def test_viterbi_and_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(size=length)
    transitions = rng.normal(size=(2, 2))
    paths = np.array(list(product((0, 1), repeat=length)))
    path_scores = paths @ scores + [
        sum(transitions[i] for i in pairwise(path)) for path in paths
    ]
    crf = ChainCrf(
        {str(i): score for i, score in enumerate(scores.tolist())}, transitions.tolist()
    )
    assert (
        crf.decode([[str(i)] for i in range(length)])
        == paths[path_scores.argmax()].tolist()
    )

    chains = Ragged.of_lengths(np.tile(scores, 2), [length, 0, length])
    marginals, transition_counts = compute_marginals(chains, transitions)
    path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
    np.testing.assert_allclose(marginals, np.tile(path_probs @ paths, 2))
    assert transition_counts[0, 1] == pytest.approx(
        2 * path_probs @ (np.diff(paths) == 1).sum(axis=1)
    )


def test_extracts_main_text_from_held_out_and_edge_case_pages(make_table, model):
    rows = [*map(labelled_page, range(100, 160)), *[labelled_page(3, 5000)] * 2]
    nested_html, nested_text = labelled_page(6)
    rows += [
        ("<div>" * 20_000 + nested_html, nested_text),
        (None, ""),
        ("", ""),
        ("<html></html>", ""),
    ]
    pages = make_table(rows, LABELLED_SCHEMA)
    extracted_df = extract_main_text(pages, model)
    assert extracted_df.columns == [*pages.columns, "text", "n_chars"]
    actual = Counter(
        (row.html, row.text, row.n_chars) for row in extracted_df.collect()
    )
    assert actual == Counter((html, text, len(text)) for html, text in rows)


def test_untrained_model_extracts_no_text(make_table):
    empty_df = make_table([], LABELLED_SCHEMA)
    untrained = fit_extractor(empty_df)
    assert extract_main_text(empty_df, untrained).collect() == []
    assert (
        extract_main_text(make_table([labelled_page(0)], LABELLED_SCHEMA), untrained)
        .first()
        .text
        == ""
    )


def test_label_by_markup_requires_article_element(spark):
    (semantic_html, text), (class_based_html, _) = labelled_page(0), labelled_page(1)
    pages = spark.createDataFrame(
        [(semantic_html,), (class_based_html,), (None,)], "html STRING"
    )
    assert [row.main_text for row in label_by_markup(pages).collect()] == [
        text,
        None,
        None,
    ]


def test_weakly_supervised_extractor_generalizes_to_unlabelled_pages(spark, out):
    pages = {seed: labelled_page(seed) for seed in range(60) if seed % 3 < 2}
    rows = [(seed, None, html) for seed, (html, _) in pages.items()]
    df = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    df.write.parquet(f"{out}/pages.parquet")
    actual = {row.page_id: row.text for row in main_texts(spark, out).collect()}
    assert actual == {seed: text for seed, (_, text) in pages.items()}
