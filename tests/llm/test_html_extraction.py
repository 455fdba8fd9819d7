"""Test HTML block parsing, the CRF against brute-force enumeration, and article extraction on held-out pages."""

import html
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    PAGE_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)
from theragraph.llm.block_features import extract_block_features
from theragraph.llm.corpus import read_corpus
from theragraph.llm.crf import Chain, Crf, fit_crf, viterbi
from theragraph.llm.dom import parse_page
from theragraph.llm.html_extraction import (
    extract_articles,
    label_pages,
    train_extractor,
)
from theragraph.llm.page_layouts import generate_page
from theragraph.llm.queries import page_articles

# Hand-written templates. {a0}, {a1}, ... are article blocks, {h} is the headline, and {x0}, {x1}, ... are boilerplate.
PAGE_TEMPLATES = [
    """<header><h1><a href=/>Site</a></h1><p>{x0}</p></header><nav><a href=/a>One</a> <a href=/b>Two</a></nav>
    <main><article><header><h1>{h}</h1></header><p>{a0}<p>{a1}<aside><p>{x1}</p></aside><ul><li>{a2}<li>{a3}</ul>
    <section id=comments><h3>Comments</h3><article><p>{x2}</p></article><article><p>{x3}</p></article></section>
    </article></main><footer><p>{x4}</p></footer>""",
    """<body class="has-sidebar"><div id=cookieBar>{x0}</div><div class=wrap><div class=sidebar><p>{x1}</p></div>
    <div class=post-body><h2>{h}</h2><p>{a0}</p><div class="ad banner">{x2}</div><blockquote>{a1}</blockquote>
    <p>{a2}</p><p>{a3}</p></div><div class=comment><div class=content>{x3}</div></div></div>
    <div id=footer>{x4}</div>""",
    """<form id=page><table><tr><td colspan=2><a href=/>Home</a> | <a href=/a>About</a><tr><td><a href=/b>{x0}</a><br>
    <a href=/c>More</a><td><h1>{h}</h1><p>{a0}<p>{a1}<p>{a2}<p>{a3}<tr><td>&copy; 2020 Example</table></form>""",
    """<div class=c1><a href=/>Home</a> <a href=/a>News</a></div><div class=c2><h1>{h}</h1><div>{a0}</div>
    <div>{a1}</div><div>{a2}</div><div>{a3}</div></div><div class=c3><div class=c4><b>ann</b><p>{x0}</p></div>
    <div class=c4><b>bo</b><p>{x1} {x2}</p></div></div><div class=c5>{x3}</div>""",
]
HTML_FRAGMENTS = "<p> </p> <div> </div> <b> </b> <a href> </a> <li> <td> <tr> <h1> <br> <svg> </svg> <i/> <![ <!-- &# < > x ."


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_extractor(label_pages(read_corpus(spark, small_dir, "pages")))


def extract_texts(spark, model, sources) -> list[str]:
    pages = with_conflicting_columns(
        table(
            spark, [(i, None, source) for i, source in enumerate(sources)], PAGE_SCHEMA
        )
    )
    return [
        row.text for row in extract_articles(pages, model).orderBy("page_id").collect()
    ]


def path_scores(model: Crf, chain: Chain) -> dict[tuple, float]:
    def score_path(path: tuple) -> float:
        active_features = [
            (model.features[name], label)
            for names, label in zip(chain.features, path)
            for name in names
        ]
        emission_score = sum(model.emission[pair] for pair in active_features)
        return emission_score + sum(
            model.transition[step, a, b]
            for step, a, b in zip(chain.steps[1:], path, path[1:])
        )

    return {
        path: score_path(path)
        for path in itertools.product(range(3), repeat=len(chain.steps))
    }


def random_chains() -> list[Chain]:
    rng = random.Random(1)
    return [
        Chain(
            [rng.sample("abcd", 2) for _ in range(n)],
            rng.choices(range(2), k=n),
            rng.choices(range(3), k=n),
        )
        for n in (3, 0, 1, 5, 2, 4)
    ]


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            "<title>T</title><script>a='</p>'</script><style>p{}</style><!-- c -->one",
            ["one"],
        ),
        (
            "<p>a &amp;lt; b&nbsp;\n <b>c</b>d<p>&#233;&#x1F600;&copy",
            ["a &lt; b cd", "é😀©"],
        ),
        ("<div>a<p>b</p>c<br>d<br> <br>e</div>", ["a", "b", "c d", "e"]),
        ("<b><p>a</b>b</i></td>c", ["abc"]),
        (
            "<p>a<span hidden>x</span><button><div>y</div></button>b<div style='display: none'>z</div>c",
            ["ab", "c"],
        ),
        ("<![odd]>a &#" + "9" * 5000 + "; <a href='unfinished", ["a �"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_parses_text_blocks(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS.split(),
                " ",
                "<div hidden>",
                "<article>",
                "long text " * 9,
            ]
        ),
        max_size=40,
    )
)
def test_extracts_features_from_arbitrary_markup(fragments):
    page = parse_page("".join(fragments))
    assert all(
        block.element.start <= index < block.element.end
        for index, block in enumerate(page.blocks)
    )
    assert len(extract_block_features(page)[0]) == len(page.blocks)


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    chains = random_chains()
    model = Crf(
        dict(zip("abcd", range(4))), rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3))
    )
    for chain, labels in zip(chains, viterbi(model, chains), strict=True):
        scores = path_scores(model, chain)
        assert scores[tuple(labels)] == pytest.approx(max(scores.values()))


def test_training_maximizes_regularized_log_likelihood():
    chains = random_chains()
    model = fit_crf(chains, 3, 2, iterations=300)

    def compute_objective() -> float:
        chain_scores = [path_scores(model, chain) for chain in chains]
        log_likelihood = sum(
            scores[tuple(chain.labels)] for chain, scores in zip(chains, chain_scores)
        )
        log_likelihood -= sum(
            np.logaddexp.reduce([*scores.values()]) for scores in chain_scores
        )
        return (
            log_likelihood
            - ((model.emission**2).sum() + (model.transition**2).sum()) / 2
        )

    optimum = compute_objective()
    for weights in (model.emission, model.transition):
        for index, delta in itertools.product(np.ndindex(weights.shape), (-0.05, 0.05)):
            weights[index] += delta
            assert compute_objective() < optimum
            weights[index] -= delta


def test_extracts_articles_from_hand_written_templates(spark, model):
    rng, sources, articles = random.Random(2), [], []
    for template in PAGE_TEMPLATES * 5:
        parts = {
            f"{kind}{i}": generate_text(rng, rng.randint(15, 60), "cc")
            for kind in "ax"
            for i in range(5)
        }
        parts["h"] = "Заголовок дня"
        sources.append(template.format(**parts))
        articles.append(
            "\n\n".join(
                " ".join(parts[name].split()) for name in ("h", "a0", "a1", "a2", "a3")
            )
        )
    assert extract_texts(spark, model, sources) == articles


def test_f1_score_on_held_out_layouts(spark, model):
    rng = random.Random(3)
    sources, articles = zip(
        *(
            generate_page(generate_text(rng, 3000, "bb").split(), rng)
            for _ in range(200)
        )
    )
    actual, expected = (
        {
            (page, block)
            for page, text in enumerate(texts)
            for block in text.split("\n\n")
        }
        for texts in (extract_texts(spark, model, sources), articles)
    )
    assert 2 * len(actual & expected) / (len(actual) + len(expected)) > 0.97


def test_edge_case_pages(spark, model):
    paragraphs = [f"Paragraph {i} of a very long story goes on." for i in range(20_000)]
    long_page = (
        f"<nav><a href=/>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article>"
    )
    menu = "<nav><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></nav>"
    assert (
        extract_texts(spark, model, [None, "", " \n", menu, long_page, long_page])
        == [""] * 4 + ["\n\n".join(paragraphs)] * 2
    )


def test_training_succeeds_without_usable_pages(spark):
    for pages in (
        table(spark, [], PAGE_SCHEMA),
        table(spark, [(None, None, None), (1, "", "no markup")], PAGE_SCHEMA),
    ):
        assert (
            len(
                extract_articles(
                    pages, train_extractor(label_pages(pages, layouts=5))
                ).collect()
            )
            == pages.count()
        )
    assert extract_texts(
        spark,
        train_extractor(table(spark, [], "html string, text string")),
        ["<p>text"],
    ) == [""]


def test_extracts_articles_from_sample_data(spark, medium_dir):
    def parse_article(source: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    pages = read_corpus(spark, medium_dir, "pages").collect()
    expected = [
        (page_id, url, parse_article(source), len(parse_article(source)))
        for page_id, url, source in pages
    ]
    assert sorted(map(tuple, page_articles(spark, medium_dir).collect())) == sorted(
        expected
    )
