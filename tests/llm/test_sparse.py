"""The sparse join, which avoids shuffling most rows, matches a regular join at any bitmap saturation."""

import pytest

from tallyhouse.llm.sparse import sparse_join
from tests.compare import assert_rows_equal
from tests.shops import make_df

ROWS = [(key,) for key in [None, *range(400), *[7] * 200]]
FINDINGS = [(key, "found") for key in [None, *range(0, 400, 7)]]


@pytest.mark.parametrize("bitmap_words", [0, 1, 1000])
def test_sparse_join_does_not_drop_or_duplicate_rows(
    large_scale_spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr("tallyhouse.llm.sparse.MAX_BITMAP_WORDS", bitmap_words)
    left_df = make_df(large_scale_spark, "key bigint", ROWS)
    right_df = make_df(large_scale_spark, "key bigint, note string", FINDINGS)
    expected = [(key, dict(FINDINGS).get(key)) for (key,) in ROWS]
    assert_rows_equal(
        sparse_join(left_df, right_df, ["key"], "left", salted=True), expected
    )
    assert_rows_equal(
        sparse_join(left_df, right_df, ["key"], "inner", once_per_key=True), FINDINGS
    )
