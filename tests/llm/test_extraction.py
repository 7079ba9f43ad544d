"""Main text extraction tests. All pages are synthetic, and some are deliberately malformed."""

import html
import random
import re
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier

from exitcast.errors import MissingClassError
from exitcast.llm import element_names, extraction, layouts, queries
from exitcast.llm.dom import FEATURES, DomForest
from tests.llm import sample_pages
from tests.llm.support import prose, collect_sorted_rows, table, with_clashing_columns

ARTICLE = ["The title", prose(1, 60), "Short.", prose(2, 45), prose(3, 80)]
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Page {i}</a>' for i in range(6)) + "</ul>"
BODY_TEMPLATE = (
    f"<h1>{ARTICLE[0]}</h1>"
    + "".join(f"<p>{block}</p>" for block in ARTICLE[1:3])
    + "{}<p>{}<p>{}</p>"
)
HAND_WRITTEN_PAGES = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><div class="cookie-notice">{prose(4, 30)}</div>
        <main><article>{BODY_TEMPLATE.format(f'<div class="ad">{prose(5, 15)}</div>', *ARTICLE[3:])}</article>
        <section id="comments"><h3>Replies</h3><article><p>{prose(6, 150)}</p></article></section></main>
        <aside><p>{prose(7, 70)}</p></aside><form><label>Mail</label><button>Send</button></form>
        <footer><p>{prose(8, 20)}</p></footer>""",
    "named": f"""<div id="topMenu">{MENU}</div><div class="row">
        <div class="post-body">{BODY_TEMPLATE.format("", *ARTICLE[3:])}</div>
        <div class="sidebar"><p>{prose(7, 70)}</p></div></div><div class="comment"><p>{prose(6, 60)}</p></div>
        <div class="site_footer">{prose(8, 20)}</div>""",
    "bare": f"""<div>{MENU}</div><div><div>{BODY_TEMPLATE.format("", *ARTICLE[3:])}</div><div>{MENU}</div></div>
        <div>{prose(8, 8)} <a href="/">Imprint</a></div>""",
    "plain": BODY_TEMPLATE.format("", *ARTICLE[3:]),
    "table": f"""<table><tr><td>{MENU}</td></tr><tr><td>{BODY_TEMPLATE.format("", *ARTICLE[3:])}</td></tr>
        <tr><td>{prose(8, 6)} <a href="/">Imprint</a></td></tr></table>""",
    "unnamed section of comments": f"""<main><article>{BODY_TEMPLATE.format("", *ARTICLE[3:])}</article>
        <section><h2>Replies</h2><article class="comment"><p>{prose(6, 60)}</p></article></section></main>""",
}
ARTICLE_HTML = BODY_TEMPLATE.format("", *ARTICLE[3:])
TITLE, PARAGRAPHS = ARTICLE_HTML.split("</h1>")


def wrap_in_boilerplate(content: str) -> str:
    return f"<nav>{MENU}</nav>{content}<footer>{prose(8, 10)}</footer>"


def make_page_with_inset(inset: str) -> str:
    return wrap_in_boilerplate(
        f"<article>{BODY_TEMPLATE.format(inset, *ARTICLE[3:])}</article>"
    )


HAND_WRITTEN_PAGES |= {
    **{
        f"{tag} of the class {name}": wrap_in_boilerplate(
            f'<{tag} class="{name}">{ARTICLE_HTML}</{tag}>'
        )
        for name in (
            "post has-comments",
            "post tag-legal",
            "post category-social",
            "content with-sidebar",
        )
        for tag in ("article", "div")
    },
    "title in a header": wrap_in_boilerplate(
        f'<article><header class="entry-header">{TITLE}</h1></header>{PARAGRAPHS}</article>'
    ),
    "advert in a span": make_page_with_inset(
        '<span class="ad">Buy <span>this</span> now</span>'
    ),
    "advert in an ins": make_page_with_inset(
        f'<ins class="advert">{prose(5, 15)}</ins>'
    ),
    "advert in a sentence": wrap_in_boilerplate(
        f"<article>{ARTICLE_HTML.replace('Short', 'Sh<span class=ad>Buy now</span>ort')}</article>"
    ),
    "custom element": make_page_with_inset(
        f'<cookie-banner class="cookie-notice">{prose(5, 15)}</cookie-banner>'
    ),
    "hidden before a class": make_page_with_inset(
        f'<div hidden class="x">{prose(5, 30)}</div>'
    ),
    "comment list": wrap_in_boilerplate(
        f'<article>{ARTICLE_HTML}</article><ol class="commentlist"><li><p>{prose(6, 60)}</ol>'
    ),
    "comment thread": wrap_in_boilerplate(
        f'<article>{ARTICLE_HTML}<div id="disqus_thread"><p>{prose(6, 60)}</div></article>'
    ),
}


@pytest.fixture(scope="module")
def extractor(spark):
    return extraction.fit_extractor(layouts.generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a&amp;amp; &#x41;<b>b</b>\n\t c<br>d&nbsp;<P>e < f",
            ["a&amp; Ab c d", "e < f"],
        ),
        (
            '<script>x="</p><p>no"</SCRIPT ><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        ("<div>a<div>b</span></p></div>c<hr>d</div></div>e", ["a", "b", "c", "d", "e"]),
        (
            "<!DOCTYPE html><title>no</title><svg/>a<p>b<!-- never closed <p>no",
            ["a", "b"],
        ),
        ('<p>a<a href="never closed', ["a"]),
    ],
)
def test_parses_text_blocks(page, blocks):
    assert [text for text in DomForest([page]).texts if text] == blocks


def test_features_describe_subtrees_attributes_and_siblings():
    forest = DomForest(
        ["", '<div class="sideBar ad"><ul><li><a>ab</a><li>cd.</ul></div><p>12345']
    )
    weights = dict.fromkeys(element_names.hash_name_tokens("ad"), -2.0)
    nodes = pd.DataFrame(forest.features(weights), columns=FEATURES)
    assert forest.parents.tolist() == [0, 1, 1, 2, 3, 4, 3, 6, 1, 8]
    sidebar, last_item = nodes.loc[2], nodes.loc[6]
    assert (
        sidebar.n_chars,
        sidebar.n_blocks,
        sidebar.page_share,
        sidebar.naming_odds,
        sidebar.own_mark,
    ) == (5, 2, 0.5, -6, -1)
    assert sidebar.link_density == pytest.approx(0.4)
    assert nodes.boilerplate_marks_above.tolist()[1:9] == [0, 1, 1, 1, 1, 1, 1, 0]
    assert last_item[
        ["depth", "n_siblings", "sibling_place", "sibling_mean_chars"]
    ].tolist() == [3, 1, 1, 2]


def test_named_inline_elements_are_nodes_within_their_block():
    forest = DomForest(
        [
            '<p>a<i id=x>b</i> <b class="y">c</b><u title="hidden">d</u><img class=z>, e<p><s hidden>f</s>g'
        ]
    )
    assert [text for text in forest.texts if text] == ["a", "b", "c", "d, e", "f", "g"]
    assert forest.kept_texts(np.ones(len(forest.texts), bool)) == ["ab cd, e\n\nfg"]
    assert forest.kept_texts(~np.isin(forest.texts, ["c", "f"])) == ["ab d, e\n\ng"]


def test_learns_element_names_from_training_pages(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        elements = [
            f'<p class="inhalt n{seed}">{prose(seed, 30)}',
            f'<p class="reklame n{seed}">{prose(~seed, 30)}',
        ]
        return "".join(elements[:: 1 if seed % 2 else -1]), prose(seed, 30)

    fitted_extractor = extraction.fit_extractor(
        table(
            spark, map(make_labelled_page, range(30)), "html string, main_text string"
        ),
        n_trees=2,
    )
    unseen_page = f'<p id="reklamebox">{ARTICLE[1]}<p id="hauptInhalt">{ARTICLE[3]}'
    assert fitted_extractor.extract(pa.array([unseen_page])).to_pylist() == [ARTICLE[3]]


def test_exported_trees_match_mllib_margins_after_reload(spark, tmp_path, extractor):
    nodes = extraction._build_training_nodes(
        layouts.generate_labelled_pages(spark, 30), extractor.token_weights
    )
    model = GBTClassifier(maxIter=3, maxDepth=4).fit(nodes)
    extraction._from_mllib_model(model, 4, extractor.token_weights).save(
        spark, str(tmp_path / "model")
    )
    loaded = extraction.load_extractor(spark, str(tmp_path / "model"))
    predictions = model.transform(nodes).collect()
    expected = [np.log(row.probability[1] / row.probability[0]) for row in predictions]
    assert loaded.log_odds(
        np.array([row.features for row in predictions])
    ) == pytest.approx(expected)
    assert loaded.token_weights == extractor.token_weights


@pytest.mark.parametrize("seed", range(20))
def test_tree_decoding_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    parents = np.array([0, *(rng.randrange(node) for node in range(1, 9))])
    log_odds = np.array([rng.gauss(0, 1) for _ in parents])
    masks = (np.array([True, *mask]) for mask in product([False, True], repeat=8))
    best_mask = max(
        (mask for mask in masks if mask[parents[mask]].all()),
        key=lambda mask: log_odds[mask].sum(),
    )
    assert extraction.decode_tree(parents, log_odds).tolist() == best_mask.tolist()


def test_precision_and_recall_on_held_out_layouts(extractor):
    pages, main_texts = zip(
        *map(layouts.labelled_page, range(10_000, 10_400)), strict=True
    )
    actual = [
        set(text.split("\n\n"))
        for text in extractor.extract(pa.array(pages)).to_pylist()
    ]
    expected = [set(text.split("\n\n")) for text in main_texts]
    n_correct_chars = sum(
        len("".join(predicted & ground_truth))
        for predicted, ground_truth in zip(actual, expected, strict=True)
    )
    assert all(
        n_correct_chars / sum(len("".join(blocks)) for blocks in block_sets) > 0.97
        for block_sets in (actual, expected)
    )


@pytest.mark.parametrize("style", HAND_WRITTEN_PAGES)
def test_extracts_article_from_hand_written_pages(extractor, style):
    assert (
        extractor.extract(pa.array([HAND_WRITTEN_PAGES[style]]))[0]
        .as_py()
        .split("\n\n")
        == ARTICLE
    )


@pytest.mark.parametrize("system", sample_pages.PAGES)
def test_extracts_article_from_common_cms_layouts(extractor, system):
    assert (
        extractor.extract(pa.array([sample_pages.PAGES[system]]))[0]
        .as_py()
        .split("\n\n")
        == sample_pages.ARTICLE_BLOCKS
    )


def test_edge_case_rows(spark, extractor):
    paragraphs = [prose(i, 30) for i in range(5_000)]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    nested_page = (
        "<div>" * 20_000
        + HAND_WRITTEN_PAGES["semantic"]
        + "</p>" * 20_000
        + "<a " * 20_000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (4, long_page),
        (None, nested_page),
        *[(5, "<article><p>é 😀</p>")] * 2,
    ]
    pages = with_clashing_columns(
        table(spark, rows, "page_id bigint, html string")
    ).selectExpr("*", "1 AS text")
    texts = ["", "", "", "\n\n".join(paragraphs), "\n\n".join(ARTICLE), "é 😀", "é 😀"]
    expected = [
        (key, text, len(text)) for (key, _), text in zip(rows, texts, strict=True)
    ]
    assert collect_sorted_rows(
        extraction.extract_main_text(pages, extractor)
    ) == sorted(expected, key=repr)
    assert extraction.extract_main_text(pages.limit(0), extractor).collect() == []
    assert extraction.extract_main_text(pages, extractor, ["text"]).columns == [
        "_text",
        "text",
        "n_chars",
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("<p>a", None)]])
def test_rejects_training_data_with_missing_class(spark, rows):
    with pytest.raises(MissingClassError):
        extraction.fit_extractor(table(spark, rows, "html string, main_text string"))


def test_main_texts_query_extracts_articles(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    extracted_df = pages.join(queries.main_texts(spark, data_dir), "page_id", "left")
    for page, text in extracted_df.select("html", "text").collect():
        fragments = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", fragment)).split())
            for fragment in fragments
        )
        assert text == "\n\n".join(filter(None, blocks))
