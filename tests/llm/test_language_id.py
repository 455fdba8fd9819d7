"""Test language identification on mixtures with known proportions and on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.made_up import (
    SYLLABLES,
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from theragraph.llm.language_id import (
    fit_proportions,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from theragraph.llm.queries import document_languages


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return train_language_model(
        table(
            spark,
            [
                (i, generate_text(rng, 200, lang), lang)
                for i, lang in enumerate([*SYLLABLES] * 20)
            ],
        )
    )


def predict_languages(spark, model, texts) -> list:
    return (
        identify_languages(table(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )


def test_proportions_maximize_likelihood():
    rng = np.random.default_rng(1)
    likelihoods = rng.random((2, 300), np.float32) ** 6 + 1e-3
    lengths = np.array([100, 1, 199])
    likelihoods[:, 100] = (0.2, 1)
    proportions, scores = fit_proportions(likelihoods, lengths, np.ones((2, 3), bool))
    grid = np.linspace(0, 1, 1001)[:, None]
    for doc_likelihoods, proportion, score in zip(
        np.split(likelihoods, [100, 101], axis=1), proportions[0], scores
    ):
        grid_scores = np.log(
            grid * doc_likelihoods[0] + (1 - grid) * doc_likelihoods[1]
        ).sum(axis=1)
        assert (proportion, score) == pytest.approx(
            (grid_scores.argmax() / 1000, grid_scores.max()), abs=0.01
        )


def test_recovers_language_proportions_from_full_text(spark, model):
    rng = random.Random(2)
    mixtures = [
        {"aa": 300, "bb": 700},
        {"cc": 100, "aa": 30, "bb": 70},
        {"bb": 20_000, "cc": 60_000},
        {"aa": 500},
    ]
    texts = [
        " ".join(
            generate_text(rng, num_words, lang) for lang, num_words in mixture.items()
        )
        for mixture in mixtures
    ]
    for mixture, row in zip(mixtures, predict_languages(spark, model, texts)):
        proportions = {
            lang: num_words / sum(mixture.values())
            for lang, num_words in mixture.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
        assert row.lang_pred == max(proportions, key=proportions.get)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.02)


def test_single_foreign_word_does_not_add_language(spark, model):
    (row,) = predict_languages(
        spark, model, [generate_text(random.Random(3), 100) + " жилова"]
    )
    assert dict(row.languages) == {"aa": 1.0}


def test_prediction_is_independent_of_other_rows_in_batch(spark, model):
    texts = ["ka ung", "st", "ri жи ge", "x"]
    batch_rows = identify_languages(
        table(spark, list(enumerate(texts))).coalesce(1), model
    ).collect()
    assert [row[4:] for row in batch_rows] == [
        predict_languages(spark, model, [text])[0][4:] for text in texts
    ]


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        table(
            spark,
            [(1, "same words", "zz"), (2, "same words", "yy"), (3, "123", "wordless")],
        )
    )
    (row,) = predict_languages(spark, tied_model, ["same"])
    assert (tied_model.languages, row.lang_pred, row.score) == (["yy", "zz"], "yy", 0.5)


def test_training_sample_limit_keeps_rare_languages(spark):
    rng = random.Random(4)
    rows = [(i, generate_text(rng, 20), "aa") for i in range(300)] + [
        (0, generate_text(rng, 20, "bb"), "bb")
    ]
    rows += [(1, generate_text(rng, 20, "cc"), "cc")] * 900
    assert train_language_model(
        table(spark, rows), documents_per_language=5
    ).languages == ["aa", "bb", "cc"]


def test_edge_case_rows(spark):
    rng = random.Random(5)
    docs = with_conflicting_columns(
        table(
            spark,
            edge_case_documents()
            + [(200, f"{generate_text(rng, 50)} {generate_text(rng, 50, 'bb')}")],
        )
    )
    trained_model = train_language_model(docs)
    rows = identify_languages(docs, trained_model).collect()
    for row in rows[:-1]:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred == ((row.lang or "aa") if has_letters else "und")
            and (row.score > 0.6) == has_letters
        )
    filtered_docs = filter_by_language(docs, trained_model)
    assert (
        filtered_docs._jdf.queryExecution().executedPlan().toString().count("evaluate(")
        == 1
    )
    assert filtered_docs.collect() == [
        input_row for input_row, row in zip(docs.collect()[:-1], rows) if row.score
    ]
    assert {
        row.lang
        for row in filter_by_language(docs, trained_model, languages=["bb"]).collect()
    } == {"bb"}


def test_empty_input_and_empty_training_set(spark):
    empty_model = train_language_model(table(spark, []))
    assert predict_languages(spark, empty_model, []) == []
    assert predict_languages(spark, empty_model, ["some words"])[0][4:] == (
        "und",
        0.0,
        [],
    )


def test_held_out_accuracy(spark, medium_dir):
    labels = {
        row.doc_id: row.lang
        for row in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    }
    rows = document_languages(spark, medium_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, "kaki rami", "leaked" if zlib.crc32(str(i).encode()) % 4 == 2 else "aa")
        for i in range(20)
    ]
    table(spark, [*rows, (None, "kaki", "leaked")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        (row.lang_pred, row.score)
        for row in document_languages(spark, str(tmp_path)).collect()
    } == {("aa", 1.0)}
