"""Each corpus pipeline stage handles its injected defects and leaves clean documents unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, cut_repeated_passages, run
from tallyhouse.llm.tables import SCHEMAS
from tallyhouse.scratch import materialize
from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.shops import make_arrow_table, make_df
from tests.together import start_concurrent_checks

PASSAGE = generate_text(1, 90)
CLEAN_DOCUMENTS = {
    n: (generate_text(n, 80, language), language)
    for n, language in zip(range(100, 700), [*SYLLABLES] * 200, strict=True)
}
INJECTED_DOCUMENTS = {
    1: (None, "aa"),
    2: ("12 34 " * 60, "aa"),
    3: (generate_text(3, 20), "aa"),
    4: (generate_text(4, 80).replace(" ", "### "), "aa"),
    5: (generate_text(5, 3000), None),
    6: (generate_text(5, 3000), "aa"),
    7: (generate_text(5, 3000) + " more", "aa"),
    8: (f"{generate_text(8, 200)}<{PASSAGE}", "aa"),
    9: (f"{PASSAGE}>{generate_text(9, 200)}", "aa"),
    10: (PASSAGE, "aa"),
}


def write_corpus(directory, documents: dict) -> str:
    rows = [
        (n, text, language, "web", len(text or ""))
        for n, (text, language) in documents.items()
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["documents"], rows), directory / "documents.parquet"
    )
    labelled_ids = [n for n in documents if n in CLEAN_DOCUMENTS or n == 4]
    quality = pa.array([int(n in CLEAN_DOCUMENTS) for n in labelled_ids], pa.int32())
    pq.write_table(
        pa.table({"doc_id": pa.array(labelled_ids, pa.int64()), "quality": quality}),
        directory / "labels.parquet",
    )
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, CLEAN_DOCUMENTS | INJECTED_DOCUMENTS)
    docs = with_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    columns = docs.columns
    remaining_ids = set(CLEAN_DOCUMENTS | INJECTED_DOCUMENTS)
    for (_, stage), dropped_ids in zip(
        STAGES[:-1], [{1, 2}, {3, 4}, {6, 7}, {10}], strict=True
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert docs.columns == columns and sorted(
            row.doc_id for row in docs.collect()
        ) == sorted(remaining_ids)

    expected = CLEAN_DOCUMENTS | {
        5: (generate_text(5, 3000), "aa"),
        8: (f"{generate_text(8, 200)}<", "aa"),
        9: (f">{generate_text(9, 200)}", "aa"),
    }
    assert {
        row.doc_id: (row.text, row.lang)
        for row in docs.filter("n_chars = length(text)").collect()
    } == expected
    assert {
        piece.doc_id for piece in STAGES[-1][1](spark, docs, data_dir).collect()
    } == remaining_ids


def test_removes_shared_51_word_passage_and_preserves_clean_documents(spark):
    passage = generate_text(2, 51)
    clean_texts = {n: text for n, (text, _) in CLEAN_DOCUMENTS.items()}
    assert len(passage.encode()) < 400
    texts = clean_texts | {
        8: f"{generate_text(8, 200)}<{passage}",
        9: f"{passage}>{generate_text(9, 200)}",
    }
    docs = make_df(
        spark,
        SCHEMAS["documents"],
        [(n, text, "aa", "web", len(text)) for n, text in texts.items()],
    )
    actual = {
        row.doc_id: row.text
        for row in cut_repeated_passages(spark, docs, "unused").collect()
    }
    assert actual == clean_texts | {
        8: f"{generate_text(8, 200)}<",
        9: f">{generate_text(9, 200)}",
    }


@pytest.fixture(scope="module")
def odd_runs(request, spark, tmp_path_factory):
    def prepare(number, rows_left):
        rows = [
            (doc_id, text, None if doc_id == 6 else "aa", None, None)
            for doc_id, text in make_edge_case_rows()
        ]
        docs = with_clashing_columns(make_df(spark, SCHEMAS["documents"], rows))
        data_dir = write_corpus(tmp_path_factory.mktemp("unlabelled"), {})
        return lambda: STAGES[number][1](spark, docs, data_dir).collect()

    yield from start_concurrent_checks(request, prepare)


@pytest.mark.parametrize(
    ("number", "rows_left"), [(0, 10), (1, 7), (2, 9), (3, 8), (4, 13)]
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    request, odd_runs, number, rows_left
):
    assert (
        sum(
            row.asDict().get("piece", 0) == 0
            for row in odd_runs[request.node.name].result()
        )
        == rows_left
    )


def test_drops_only_texts_without_letters_when_language_labels_are_missing(spark):
    docs = make_df(
        spark,
        SCHEMAS["documents"],
        [(doc_id, text, None, None, None) for doc_id, text in make_edge_case_rows()],
    )
    assert [
        row[:2] for row in STAGES[0][1](spark, docs, "unused").collect()
    ] == make_edge_case_rows()[3:]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, {})).collect() == []
