"""Tests for the byte-level CNN language classifier: gradients, held-out accuracy and predictions on edge cases."""

import zlib

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.byte_cnn import ByteCNN
from tallyhouse.llm.language import identify_languages, train_language_model
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

LABELLED_DOCUMENTS = [
    (n, generate_text(n, 60, language), language)
    for n in range(40)
    for language in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "zz"), (2, "12 34", "zz"), (3, "unlabelled", None)]
    return train_language_model(
        make_documents_df(spark, LABELLED_DOCUMENTS + invalid_rows, ", lang string"),
        steps=120,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCNN(
        *[array.astype(float) for array in vars(ByteCNN.untrained(3, 2, rng)).values()]
    )
    windows = rng.integers(0, 20, (4, 9))
    labels = np.array([0, 1, 2, 1])
    for param, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        direction = rng.normal(size=param.shape) * (
            network.within_width if param is network.filters else 1
        )
        losses = []
        for step in (1e-7, -2e-7, 1e-7):
            param += step * direction
            losses.append(
                -np.log(network.probabilities(windows)[range(4), labels]).mean()
            )
        assert (losses[0] - losses[1]) / 2e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        )


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = dict(read_table_rows(corpus_dir, "documents", "doc_id", "lang"))
    predictions = queries.language_id(spark, corpus_dir).collect()
    assert sorted(row[:2] for row in predictions) == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_preserves_input_columns_and_marks_text_without_letters_undetermined(
    spark, model
):
    assert model.languages == tuple(SYLLABLES)
    rows = [*make_edge_case_rows(), (12, "4711 %$ 🪁")]
    predictions = identify_languages(
        with_clashing_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert [(row.doc_id, row.text) for row in predictions] == rows and {
        row.verdict for row in predictions
    } == {"own"}
    assert [
        (row.lang_pred, row.score) for row in predictions[:3] + predictions[-1:]
    ] == [("und", 0.0)] * 4
    assert [row.lang_pred for row in predictions[5:12]] == [
        "aa",
        "aa",
        "bb",
        "cc",
        "aa",
        "aa",
        "aa",
    ]


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = generate_text(1, 2_000, "bb") + " " + generate_text(2, 8_000)
    (row,) = identify_languages(make_documents_df(spark, [(1, text)]), model).collect()
    assert row.lang_pred == "aa" and 0.65 < row.score < 0.85


def test_capped_sample_keeps_rare_language_and_ignores_duplicates_and_order(spark):
    rows = [row for row in LABELLED_DOCUMENTS if row[2] != "cc" or row[0] == 0]
    train_dfs = [
        make_documents_df(spark, train_rows, ", lang string")
        for train_rows in (rows, (rows + rows[:1] * 50)[::-1])
    ]
    first_model, second_model = (
        train_language_model(df, max_documents=12, steps=60) for df in train_dfs
    )
    assert np.array_equal(first_model.network.output, second_model.network.output)
    assert (
        identify_languages(
            make_documents_df(spark, [(1, generate_text(99, 50, "cc"))]), first_model
        )
        .first()
        .lang_pred
        == "cc"
    )


def test_empty_input_returns_no_rows_and_empty_training_set_predicts_undetermined(
    spark, model
):
    empty_df = make_documents_df(spark, [], ", lang string")
    assert identify_languages(empty_df, model).collect() == []
    result_df = identify_languages(
        make_documents_df(spark, [(1, "text")]), train_language_model(empty_df)
    )
    assert_rows_equal(result_df, [(1, "text", "und", 0.0)])
