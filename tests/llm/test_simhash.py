"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re

import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tallyhouse.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    brute_force_components,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.shops import make_df


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def compute_expected_components(rows: list[tuple]) -> list[tuple]:
    """Return the document ID, fingerprint, component ID and component size for each row."""
    fingerprints = [simhash(text) for _, text in rows]
    components = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        member_ids = [
            other_id
            for (other_id, _), other in zip(rows, fingerprints, strict=True)
            if other in components[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                fingerprint,
                min((n for n in member_ids if n is not None), default=None),
                len(member_ids),
            )
        )
    return expected


def test_edge_case_groups_match_brute_force(spark):
    long_text = generate_text(30, 3000)
    injected_texts = [
        long_text,
        long_text.upper().replace(" ", "\n"),
        f"{long_text} more",
        "ONE",
        "a b c d e",
    ]
    rows = [*make_edge_case_rows(), *enumerate(injected_texts, start=30)]
    expected = [
        (doc_id, to_signed_int64(fingerprint), *group)
        for doc_id, fingerprint, *group in compute_expected_components(rows)
    ]
    assert [row[2] for row in expected[-5:]] == [30, 30, 30, 4, 34]
    assert_rows_equal(
        find_near_duplicates(with_clashing_columns(make_documents_df(spark, rows))),
        expected,
    )


def test_edges_connect_all_near_duplicates_in_small_buckets_and_across_tiles(
    large_scale_spark,
):
    rng, fingerprints = random.Random(2), set()
    for cluster_size, n_variable_bits in (
        [(2, 64)] * 150 + [(6, 64)] * 20 + [(250, 14), (120, 30)]
    ):
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), n_variable_bits
        )
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(2, 3)))
            for _ in range(cluster_size)
        }
    fingerprints_df = make_df(
        large_scale_spark,
        "fingerprint bigint",
        [(to_signed_int64(value),) for value in fingerprints],
    )
    edges = {
        frozenset((a % 2**64, b % 2**64))
        for a, b in find_near_duplicate_edges(
            fingerprints_df, 4, small_bucket=4, tile=16
        ).collect()
    }

    near_pairs = {
        frozenset((a, b))
        for a in fingerprints
        for b in fingerprints
        if 0 < (a ^ b).bit_count() <= 4
    }
    assert edges < near_pairs
    assert brute_force_components(
        fingerprints, lambda a, b: {a, b} in edges
    ) == brute_force_components(fingerprints, lambda a, b: {a, b} in near_pairs)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(large_scale_spark):
    rows = make_edge_case_rows()
    docs = with_clashing_columns(
        make_documents_df(
            large_scale_spark, [*rows, *[(100 + n, "the same") for n in range(300)]]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [*[rows[n] for n in (0, 3, 4, 5, 7, 8, 10, 11, 12)], (100, "the same")],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_returns_hexadecimal_fingerprints(spark, small_corpus_dir):
    rows = compute_expected_components(
        read_table_rows(small_corpus_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", *group) for doc_id, fingerprint, *group in rows
    ]
    assert_rows_equal(queries.simhash_near_dedup(spark, small_corpus_dir), expected)


def get_broadcast_plans(df) -> list[str]:
    """Return each BroadcastExchange subtree of the initial physical plan as a string."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    plans = []
    while stack:
        node = stack.pop()
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "BroadcastExchange":
            plans.append(node.toString())
    return plans


def materialize_unrelated_fingerprints(spark):
    return materialize(
        spark.range(200, numPartitions=1).selectExpr("xxhash64(id) AS fingerprint")
    )


def test_variant_index_is_not_broadcast_for_small_fingerprint_table(spark):
    edges_df = find_near_duplicate_edges(materialize_unrelated_fingerprints(spark), 4)
    assert [plan for plan in get_broadcast_plans(edges_df) if "Generate" in plan] == []


def test_variant_index_is_not_broadcast_when_joined_to_larger_hot_bucket_table(spark):
    edges_df = find_near_duplicate_edges(
        materialize_unrelated_fingerprints(spark), 4, small_bucket=0
    )
    assert [plan for plan in get_broadcast_plans(edges_df) if "Generate" in plan] == []
