"""Tests for the edit-distance embedding, and for near-duplicate detection against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.edit_embedding import (
    FINGERPRINT_DIGITS,
    EditEmbedding,
    bounded_edit_distance,
)
from tallyhouse.llm.fingerprints import compare_texts, cluster_by_edit_distance
from tallyhouse.llm.passage_bands import ShingleBandHasher
from tests.llm.corpora import (
    brute_force_components,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.shops import make_df


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.fixture(scope="module")
def mean_likeness():
    embedding = EditEmbedding(0)

    def compute_mean_similarity(left_texts: list[str], right_texts: list[str]) -> float:
        left, right = (
            "".join(embedding.fingerprints(pa.array(texts)).to_pylist())
            for texts in (left_texts, right_texts)
        )
        return np.mean([a == b for a, b in zip(left, right, strict=True)])

    return compute_mean_similarity


@settings(deadline=None, max_examples=500)
@given(st.text("ab🪁", max_size=12), st.text("ab🪁", max_size=12), st.integers(0, 8))
def test_bounded_edit_distance_matches_levenshtein(left, right, limit):
    distance = levenshtein(left, right)
    assert bounded_edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


def test_bounded_edit_distance_is_exact_at_limit_with_many_edits():
    # Synthetic data: copies with random edits, an added prefix and a truncated end.
    rng = random.Random(3)
    for seed in range(60):
        text = generate_text(seed, rng.randint(30, 90))
        edited = (
            generate_text(-seed, seed % 7)
            + apply_random_edits(text, rng.randint(0, 90), rng)[: -1 - 9 * (seed % 5)]
        )
        distance = levenshtein(text, edited)
        actual = [
            bounded_edit_distance(text, edited, limit)
            for limit in (distance - 1, distance, distance + 1, 1000)
        ]
        assert actual == [None, distance, distance, distance]


def test_similarity_decreases_with_edits_and_is_robust_to_shifts(mean_likeness):
    texts = [generate_text(n, 400) for n in range(60)]
    rng = random.Random(1)
    similarities = [
        mean_likeness(texts, [apply_random_edits(text, edits, rng) for text in texts])
        for edits in (0, 1, 8, 64)
    ]
    unrelated_similarity = mean_likeness(texts, texts[1:] + texts[:1])
    assert (
        similarities[0] == 1
        and similarities[1] > 0.93
        and similarities == sorted(similarities, reverse=True)
    )
    # These texts use only fourteen distinct characters, so even unrelated ones match on a fifth of the fingerprint digits.
    assert unrelated_similarity < 0.25 < similarities[-1]
    assert mean_likeness(texts, ["#" + text for text in texts]) > 0.9


@pytest.mark.parametrize("words", [20, 400, 20_000])
def test_suffix_is_weighted_proportionally_at_any_length(mean_likeness, words):
    texts = [generate_text(n, words) for n in range(10)]
    edited = [
        text[: len(text) * 3 // 4]
        + text[len(text) * 3 // 4 :].upper().replace(" ", "_")
        for text in texts
    ]
    assert mean_likeness(texts, edited) == pytest.approx(0.75 + 0.25 / 16, abs=0.08)


@pytest.mark.parametrize("length", [5_120, 20_480])
@pytest.mark.parametrize("shift", [8, 12, -8, -12])
def test_long_texts_share_band_after_early_insertion_or_deletion(length, shift):
    # Synthetic data: each copy has a word inserted or deleted near its start.
    texts = [generate_text(n, length // 5)[:length] for n in range(100)]
    edited = [
        text[:n] + generate_text(-n, 9)[: max(shift, 0)] + text[n + max(-shift, 0) :]
        for n, text in enumerate(texts)
    ]
    assert all(
        bounded_edit_distance(*pair, 16) == abs(shift)
        for pair in zip(texts, edited, strict=True)
    )
    fingerprints = "".join(
        EditEmbedding(0).fingerprints(pa.array(texts + edited)).to_pylist()
    )
    original_bands, edited_bands = np.frombuffer(fingerprints.encode(), "S16").reshape(
        2, len(texts), -1
    )
    assert (original_bands == edited_bands).any(axis=1).mean() >= 0.9


def test_fingerprint_is_independent_of_batch():
    embedding = EditEmbedding(0)
    texts = [text for _, text in make_edge_case_rows()] + [
        generate_text(n, n % 300) for n in range(700)
    ]
    batch_fingerprints = embedding.fingerprints(pa.array(texts)).to_pylist()
    for i in [*range(13), *range(13, len(texts), 70)]:
        assert embedding.fingerprints(
            pa.array([texts[i]], pa.string())
        ).to_pylist() == [batch_fingerprints[i]]
    assert (
        batch_fingerprints[:2] == ["0" * FINGERPRINT_DIGITS] * 2
        and len(set(batch_fingerprints[1:6])) == 5
    )


def test_only_candidates_are_verified(spark):
    text = generate_text(1, 300)
    others = [
        text,
        text[:900] + text[902:],
        text + generate_text(2, 5) + "#" * 20,
        text + "#" * 220,
        generate_text(2, 300),
    ]
    rows = [*[(text, other) for other in others], (None, "")]
    result_df = make_df(spark, "a string, b string", rows).select(
        compare_texts(F.col("a"), [F.col("b")])["others"][0]
    )
    actual = [
        (comparison.is_candidate, comparison.distance)
        for (comparison,) in result_df.collect()
    ]
    assert actual == [
        (True, 0),
        (True, 2),
        (True, len(generate_text(2, 5)) + 20),
        (True, None),
        (False, None),
        (True, 0),
    ]


@pytest.mark.parametrize("max_percent", [0, 10])
def test_clusters_match_brute_force_banding_and_verification(spark, max_percent):
    rng, rows = random.Random(2), make_edge_case_rows()
    for seed in range(20, 40):
        text = generate_text(seed, 250)
        suffix_variant = text[:-30] + "#" * 30
        variants = [
            text,
            apply_random_edits(text, 3, rng),
            suffix_variant,
            apply_random_edits(suffix_variant, 1, rng),
        ]
        rows += [(100 * seed + n, variant) for n, variant in enumerate(variants)]
    rows += [
        (9000 + n, apply_random_edits(generate_text(99, 250), 1, rng))
        for n in range(40)
    ]
    actual = cluster_by_edit_distance(
        with_clashing_columns(make_documents_df(spark, rows)), max_percent=max_percent
    ).collect()

    texts = list({text or "" for _, text in rows})
    fingerprints = dict(
        zip(
            texts,
            EditEmbedding(0).fingerprints(pa.array(texts)).to_pylist(),
            strict=True,
        )
    )
    shingle_keys = dict(
        zip(texts, map(set, ShingleBandHasher(0).keys(pa.array(texts))), strict=True)
    )

    def is_near_duplicate(left: str, right: str) -> bool:
        shares_band = any(
            fingerprints[left][i : i + 16] == fingerprints[right][i : i + 16]
            for i in range(0, FINGERPRINT_DIGITS, 16)
        )
        is_candidate = shares_band or not shingle_keys[left].isdisjoint(
            shingle_keys[right]
        )
        limit = max(16, max(len(left), len(right)) * max_percent // 100)
        return is_candidate and bounded_edit_distance(left, right, limit) is not None

    components = brute_force_components(texts, is_near_duplicate)
    min_doc_ids = {
        components[text or ""]: doc_id
        for doc_id, text in sorted((row for row in rows if row[0]), reverse=True)
    }
    expected = [
        (doc_id, fingerprints[text or ""], min_doc_ids.get(components[text or ""]))
        for doc_id, text in rows
    ]
    assert sorted(map(repr, map(tuple, actual))) == sorted(map(repr, expected))
    class_ids = {row.doc_id: row.class_id for row in actual}
    assert sum(class_ids[100 * seed + 1] == 100 * seed for seed in range(20, 40)) >= 18
    assert all(
        class_ids[100 * seed + 3] == 100 * seed + (0 if max_percent else 2)
        for seed in range(20, 40)
    )


def test_word_substitution_clusters_match_all_pairs_comparison_at_any_length(spark):
    # Synthetic data: copies in which every 40th, 12th or third word is replaced.
    texts = []
    for seed, length in enumerate([100, 300, 600, 1500, 4000] * 2):
        words, replacements = (
            generate_text(seed, length).split(),
            generate_text(seed + 100, length).split(),
        )
        for interval in (length + 1, 40, 12, 3):
            texts.append(
                " ".join(
                    word if i % interval else replacements[i - 1]
                    for i, word in enumerate(words, start=1)
                )
            )

    def is_near_duplicate(left: str, right: str) -> bool:
        return (
            bounded_edit_distance(left, right, max(len(left), len(right)) // 10)
            is not None
        )

    components = brute_force_components(texts, is_near_duplicate)
    actual = {
        row.doc_id: row.class_id
        for row in cluster_by_edit_distance(
            make_documents_df(spark, enumerate(texts))
        ).collect()
    }
    assert actual == {
        n: min(map(texts.index, components[text])) for n, text in enumerate(texts)
    }
    assert all(
        actual[n + 1] == actual[n + 2] == n != actual[n + 3]
        for n in range(0, len(texts), 4)
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_edit_distance(make_documents_df(spark, [])).collect() == []
