"""Test rendezvous sharding for weighted balance, minimal reassignment and contiguous slots."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    assign_shards,
    equal_weights,
    shard_for_key,
    write_shards,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

WEIGHTS = {0: 1.0, 3: 2.0, 7: 5.0, 9: 0.0}


def measure_shard_moves(spark, old_weights: dict, new_weights: dict) -> Counter:
    counts_df = (
        spark.range(40_000)
        .groupBy(
            shard_for_key(F.col("id"), old_weights),
            shard_for_key(F.col("id"), new_weights),
        )
        .count()
    )
    return Counter(
        {(old, new): count / 40_000 for old, new, count in counts_df.collect()}
    )


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    assert measure_shard_moves(spark, WEIGHTS, WEIGHTS) == pytest.approx(
        {(0, 0): 1 / 8, (3, 3): 2 / 8, (7, 7): 5 / 8}, abs=0.01
    )


@pytest.mark.parametrize(
    ("change", "share"), [({4: 2.0}, 0.2), ({3: 4.0}, 0.15), ({3: 0.0}, 0.25)]
)
def test_weight_change_only_moves_keys_to_or_from_changed_shard(spark, change, share):
    moves = {
        pair: fraction
        for pair, fraction in measure_shard_moves(
            spark, WEIGHTS, WEIGHTS | change
        ).items()
        if pair[0] != pair[1]
    }
    assert all(set(change) < set(pair) for pair in moves)
    assert sum(moves.values()) == pytest.approx(share, abs=0.01)


def test_edge_case_rows_get_contiguous_slots_regardless_of_stripe_size(
    large_scale_spark,
):
    rows = [*make_edge_case_rows(), *[(n % 70, str(n)) for n in range(300)]]
    docs = with_clashing_columns(make_documents_df(large_scale_spark, rows))
    small_stripes_df, large_stripes_df = (
        assign_shards(docs, WEIGHTS, tiebreak=["text"], rows_per_stripe=size)
        for size in (5, 1000)
    )
    assignments = small_stripes_df.collect()
    assert_contiguous_slots(assignments)
    assert len({(row.doc_id, row.shard) for row in assignments}) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert_rows_equal(large_stripes_df.filter("`order` = 'own'"), assignments)
    assert len(assignments) == len(rows)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_slot_assignment_is_distributed_across_tasks(
    large_scale_spark, hot_key
):
    skewed_df = large_scale_spark.range(3000, numPartitions=24).selectExpr(
        f"if(id % 10 = 0, id, {hot_key}) AS doc_id"
    )
    small_stripes_df, large_stripes_df = (
        assign_shards(with_clashing_columns(skewed_df), WEIGHTS, rows_per_stripe=size)
        for size in (50, 5000)
    )
    assignments = small_stripes_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in assignments).values()) < 2000
    assert_contiguous_slots(assignments)
    assert_rows_equal(large_stripes_df, [row[:-1] for row in assignments])


def test_query_orders_duplicate_ids_independently_of_input_order(spark, tmp_path):
    rows = [(1, generate_text(n, 5)) for n in range(20)]
    results = []
    for name, input_rows in (("forward", rows), ("backward", rows[::-1])):
        make_documents_df(spark, input_rows).coalesce(1).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        results.append(queries.rendezvous_shards(spark, str(tmp_path / name)))
    assert_rows_equal(results[0], results[1].collect())


def test_written_shards_are_in_slot_order(large_scale_spark, tmp_path):
    write_shards(
        assign_shards(large_scale_spark.range(500), equal_weights(2), key="id"),
        str(tmp_path / "out"),
    )
    part_files = [
        sorted(shard.glob("part-*")) for shard in tmp_path.glob("out/shard=*")
    ]
    shards = [
        [pq.read_table(file)["slot"].to_pylist() for file in files]
        for files in part_files
    ]
    assert [sum(files, []) for files in shards] == [
        list(range(sum(map(len, files)))) for files in shards
    ]
    assert sum(map(len, shards)) > len(shards) == 2


def test_empty_input_returns_no_rows_and_invalid_weights_are_rejected(spark):
    assert assign_shards(make_documents_df(spark, []), WEIGHTS).collect() == []
    for weights in ({}, {0: 0.0}, {0: 1.0, 1: -1.0}, {0: float("nan")}):
        with pytest.raises(ValueError, match="weights"):
            assign_shards(make_documents_df(spark, []), weights)


def test_query_covers_all_documents_and_reassigns_only_to_new_shard(spark, corpus_dir):
    actual = queries.rendezvous_shards(spark, corpus_dir).collect()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert sorted(row[:3] for row in actual) == sorted(
        (n, len(data) + 8, zlib.crc32(data)) for n, data in texts
    )
    assert {row.shard for row in actual} == set(range(24))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots(actual)
