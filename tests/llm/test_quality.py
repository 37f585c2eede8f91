"""Test quality signals against brute force, and risk control against exact binomial sums and synthetic strata."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.quality import (
    SIGNALS,
    RiskControl,
    QualityRule,
    allowed_failures,
    calibrate,
    drop_low_quality,
    evaluate_quality,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.shops import make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
LABELS_SCHEMA = "doc_id bigint, quality bigint"


def compute_expected_signals(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return *counts, len(words) < 50 or 100 * n_repeated > 50 * len(words)


def with_symbols(text: str, interval: int) -> str:
    return " ".join(
        word + "#" * (i % interval == 0) for i, word in enumerate(text.split())
    )


def test_computes_edge_case_signals_and_applies_only_base_rules_without_labels(
    spark, assert_native
):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "a b\n",
        "\n",
        " \r\n",
        "é#",
        "\u00a0",
        "<🪁> ",
    ]
    rows = [
        *make_edge_case_rows(),
        *[(n, "".join(rng.choices(fragments, k=n))) for n in range(40)],
    ]
    unique_words = [f"w{n}" for n in range(60)]
    rows += [(50, " ".join(unique_words[:49])), (51, " ".join(unique_words[:50]))]
    rows += [
        (52, " ".join(unique_words + unique_words[:20])),
        (53, " ".join(unique_words + unique_words[:21])),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "lang", F.lit(None).cast("string")
    )
    result_df = evaluate_quality(
        docs, make_df(spark, LABELS_SCHEMA, [(None, 1), (51, None)])
    )
    expected = [
        (
            doc_id,
            *compute_expected_signals(text),
            not compute_expected_signals(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert [row[-1] for row in expected[-4:]] == [False, True, True, False]
    assert_rows_equal(
        result_df.select("doc_id", *SIGNALS, "base_failed", "kept"), expected
    )
    assert_native(result_df)


def test_allowed_failures_match_exact_binomial_tail(spark):
    def compute_exact_limit(trials: int) -> int:
        rate = Fraction(1, 20)
        terms = (
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(trials // 20 + 1)
        )
        return sum(tail <= Fraction(1, 1000) for tail in accumulate(terms)) - 1

    sizes = [0, 1, 134, 135, 400, 2_000]
    trials_df = make_df(
        spark, "trials bigint", [(size,) for size in [*sizes, 1_000_000]]
    )
    *small_sample_limits, (_, large_sample_limit) = sorted(
        trials_df.select(
            "trials", allowed_failures(F.col("trials"), 0.05, 0.001)
        ).collect()
    )
    assert small_sample_limits == [(size, compute_exact_limit(size)) for size in sizes]
    assert abs(large_sample_limit - (50_000 - 3.09 * math.sqrt(47_500))) < 5


def test_calibrated_cutoffs_meet_risk_bound_across_strata_where_empirical_cutoffs_fail(
    spark,
):
    # Each successive cutoff rejects another 2% of the good documents and a much larger share of the bad ones.
    control = RiskControl(
        0.05, rules=[QualityRule("score", "score", (5.0, 4.0, 3.0, 2.0, 1.0))]
    )
    rng = random.Random(3)
    good_rows = [
        (str(stratum), min(5, rng.randrange(50)), True)
        for stratum in range(60)
        for _ in range(800)
    ]
    bad_rows = [
        (str(stratum), passed, False) for stratum in range(60) for passed in range(5)
    ] * 60
    holdout_df = make_df(
        spark, "stratum string, passed bigint, good boolean", good_rows + bad_rows
    )
    holdout_df = holdout_df.withColumn("passed", F.array("passed"))
    strictness_counts = Counter(
        row.strictness[0] for row in calibrate(holdout_df, control).collect()
    )
    observed_rejections = Counter(
        stratum for stratum, passed, _ in good_rows if passed < 3
    )
    assert min(observed_rejections.values()) <= 0.05 * 800
    assert max(strictness_counts) <= 2 and strictness_counts[0] < 20


def test_calibrates_cutoffs_per_stratum_and_pools_small_strata(large_scale_spark):
    # A symbol in every third word is normal for code but indicates low quality in prose.
    group_specs = [
        ("prose", 0, 1, 300),
        ("prose", 3, 0, 20),
        ("code", 3, 1, 300),
        ("code", 1, 0, 20),
        ("new", 1, None, 5),
    ]
    group_specs += [(None, 0, 1, 150), ("rare", 0, 1, 150), ("rare", 3, 0, 20)]
    rows, labels = [], []
    for stratum, symbol_interval, quality, count in group_specs:
        for doc_id in range(len(rows), len(rows) + count):
            rows.append(
                (
                    doc_id,
                    (
                        with_symbols(generate_text(doc_id, 60), symbol_interval)
                        if symbol_interval
                        else generate_text(doc_id, 60)
                    ),
                    stratum,
                )
            )
            labels.append((doc_id, quality))
    docs = with_clashing_columns(
        make_documents_df(large_scale_spark, rows, ", lang string")
    )
    filtered_df = drop_low_quality(
        docs, make_df(large_scale_spark, LABELS_SCHEMA, labels + labels[:9])
    )
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, quality in labels if quality != 0],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            make_documents_df(spark, [], ", lang string"),
            make_df(spark, LABELS_SCHEMA, []),
        ).collect()
        == []
    )


def test_query_matches_brute_force_signals_and_rejects_low_quality_documents(
    spark, corpus_dir
):
    actual = queries.quality_rules(spark, corpus_dir).collect()
    texts = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    assert sorted(row[:7] for row in actual) == [
        (doc_id, *compute_expected_signals(text)) for doc_id, text in sorted(texts)
    ]
    quality_by_id = dict(read_table_rows(corpus_dir, "labels", "doc_id", "quality"))
    confusion = Counter(
        (quality_by_id.get(row.doc_id), row.kept)
        for row in actual
        if not row.base_failed
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
