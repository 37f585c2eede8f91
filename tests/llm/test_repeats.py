"""Test suffix-array deduplication against a brute-force reference."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.anchors import _compute_segments
from tallyhouse.llm.difference_cover import find_repeated_ranges, build_suffix_array
from tallyhouse.llm.repeats import remove_repeats
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

SMALL_ALPHABET_BYTES = st.text("ab\0", max_size=60).map(str.encode)


def compute_expected_spans(
    texts: list[bytes], length: int
) -> list[list[tuple[int, int]]]:
    substring_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    spans = []
    for text in texts:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if substring_counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"x" * length
        spans.append([run.span() for run in re.finditer(b"x+", repeat_mask)])
    return spans


def get_segments_outside_spans(
    text: bytes, spans: list[tuple[int, int]]
) -> list[bytes]:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return [
        text[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]


def assert_matches_brute_force(result_df, rows, length: int) -> None:
    texts = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, text), data, spans in zip(
        rows, texts, compute_expected_spans(texts, length), strict=True
    ):
        segments = get_segments_outside_spans(data, spans)
        kept_text = (
            None
            if text is None
            else "".join(segment.decode(errors="ignore") for segment in segments)
        )
        expected.append(
            (
                doc_id,
                [start for start, _ in spans],
                [stop for _, stop in spans],
                b"".join(segments),
                kept_text,
            )
        )
    assert_rows_equal(
        result_df.select(
            "doc_id", "spans.start", "spans.stop", "kept_bytes", "kept_text"
        ),
        expected,
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffix_array_matches_sorted_suffixes(symbols):
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == sorted(
        range(len(symbols)), key=lambda n: symbols[n:]
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=5), st.integers(1, 8))
def test_finds_all_repeated_ranges_without_crossing_text_boundaries(texts, length):
    actual = {
        (text_index, offset)
        for text_index, start, stop in find_repeated_ranges(texts, length)
        for offset in range(start, stop)
    }
    spans = compute_expected_spans(texts, length)
    assert actual == {
        (text_index, offset)
        for text_index, text_spans in enumerate(spans)
        for span in text_spans
        for offset in range(*span)
    }


@settings(deadline=None, max_examples=200)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 6), st.integers(0, 9))
def test_each_substring_is_in_one_segment_and_duplicates_share_a_repeated_anchor(
    text, window_size, extra_length
):
    length = window_size + extra_length
    anchors_by_substring = defaultdict(list)
    anchor_counts = Counter()
    starts = []
    for anchor, start, stop, occurrences in _compute_segments(
        text, length, window_size
    ):
        assert stop - start < length + window_size
        anchor_counts[anchor] += occurrences
        for offset in range(start, stop - length + 1):
            starts.append(offset)
            anchors_by_substring[text[offset : offset + length]].append(anchor)
    assert starts == list(range(len(text) - length + 1))
    assert all(
        len(set(anchors)) == 1 and anchor_counts[anchors[0]] >= min(2, len(anchors))
        for anchors in anchors_by_substring.values()
    )


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    passage = generate_text(20, 200)
    rows = [
        *make_edge_case_rows(),
        (20, f"<{passage[:400]}>"),
        (21, f"[{passage[:400]}]"),
        (22, f"<{passage[500:899]}>"),
    ]
    rows += [
        (23, f"[{passage[500:899]}]"),
        (24, "z" * 400),
        (25, "y" * 401),
        (26, "short"),
        (27, "short"),
    ]
    result_df = remove_repeats(with_clashing_columns(make_documents_df(spark, rows)))
    assert_matches_brute_force(
        result_df.filter("row = 'own' AND digest = 'own' AND `a.b` = 'own'"), rows, 400
    )


def test_skewed_anchors_are_repartitioned_without_data_loss(large_scale_spark):
    rng = random.Random(1)
    passage = generate_text(1, 14, "cc")

    def generate_noise() -> str:
        return "".join(rng.choices("абя🪁", k=rng.randrange(40)))

    rows = [
        (
            n,
            generate_noise()
            + passage[rng.randrange(30) : rng.randrange(35, 90)]
            + generate_noise(),
        )
        for n in range(150)
    ]
    rows += [
        (200 + n, generate_noise() + "ab" * n + generate_noise()) for n in range(20, 45)
    ]
    result_df = remove_repeats(
        make_documents_df(large_scale_spark, rows), length=60, max_anchor_bytes=300
    )
    assert_matches_brute_force(result_df, rows, 60)


def test_reports_shorter_repeats_without_changing_removed_spans(large_scale_spark):
    passage = generate_text(20, 200)
    rows = [
        *make_edge_case_rows(),
        (20, f"<{passage[:250]}>"),
        (21, f"[{passage[:250]}]{passage[600:1000]}"),
    ]
    rows += [
        (22, f"<{passage[300:549]}>"),
        (23, f"[{passage[300:549]}]"),
        (24, passage[600:1000]),
    ]
    result_df = remove_repeats(
        make_documents_df(large_scale_spark, rows), report_length=250
    )
    assert_matches_brute_force(result_df, rows, 400)

    repeated_spans = compute_expected_spans(
        [(text or "").encode() for _, text in rows], 250
    )
    expected = [
        (doc_id, [start for start, _ in spans], [stop for _, stop in spans])
        for (doc_id, _), spans in zip(rows, repeated_spans, strict=True)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "repeated_spans.start", "repeated_spans.stop"),
        expected,
    )


@pytest.mark.parametrize("report_length", [0, 401])
def test_rejects_out_of_range_report_length(spark, report_length):
    with pytest.raises(ValueError, match="report_length"):
        remove_repeats(make_documents_df(spark, []), report_length=report_length)


def test_query_reports_shared_51_word_passage_below_removal_threshold(spark, tmp_path):
    passage = generate_text(30, 51)
    unique_text = generate_text(31, 200)
    assert len(passage) < 400
    rows = [(1, f"<{passage}>"), (2, f"[{passage}]"), (3, unique_text), (4, None)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.suffix_array_dedup(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated"
    )
    assert_rows_equal(
        result_df, [(1, 0, len(passage)), (2, 0, len(passage)), (3, 0, 0), (4, 0, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_query_digests_match_brute_force(spark, small_corpus_dir):
    ids, texts = zip(
        *read_table_rows(small_corpus_dir, "documents", "doc_id", "text"), strict=True
    )
    texts, expected = [text.encode() for text in texts], []
    repeated_byte_counts = [
        sum(stop - start for start, stop in spans)
        for spans in compute_expected_spans(texts, 250)
    ]
    for doc_id, text, spans, n_repeated in zip(
        ids,
        texts,
        compute_expected_spans(texts, 400),
        repeated_byte_counts,
        strict=True,
    ):
        kept_bytes = b"".join(get_segments_outside_spans(text, spans))
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(kept_bytes),
                len(spans),
                digest,
                n_repeated,
            )
        )
    assert any(0 < n_removed < size for _, size, n_removed, _, _, _ in expected)
    assert_rows_equal(queries.suffix_array_dedup(spark, small_corpus_dir), expected)
