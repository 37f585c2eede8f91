"""Test table sinks, document writers and scratch storage."""

import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse import LoadError
from tallyhouse.parallel import meanwhile, run_concurrently
from tallyhouse.scratch import (
    materialize,
    materialize_and_clean_up,
    get_scratch_root,
    scratch_space,
)
from tallyhouse.sinks.documents import write_csv_report, write_json_documents
from tallyhouse.sinks.versioned import AppendTable, KeyedTable
from tallyhouse.sinks.warehouse import Warehouse
from tests.compare import assert_rows_equal, read_csv_rows
from tests.shops import make_df

KEY_VALUE_SCHEMA = "key bigint, value bigint"


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_changes=2)
    rng = random.Random(1)
    expected_states = [{}]
    for batch_id in range(5):
        changes = [
            (key, batch_id, rng.random() < 0.3)
            for key in rng.sample([None, *range(5)], 4)
        ]
        table.merge(make_df(spark, f"{KEY_VALUE_SCHEMA}, _deleted boolean", changes))
        merged = expected_states[-1] | {
            key: None if deleted else value for key, value, deleted in changes
        }
        expected_states.append(
            {key: value for key, value in merged.items() if value is not None}
        )
    assert list(tmp_path.glob("snapshot-*"))
    for version, state in enumerate(expected_states):
        assert_rows_equal(table.read(before=version), list(state.items()))


def test_small_changes_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_changes=2)
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(key, 0) for key in range(50)]))
    for batch_id in range(5):
        table.merge(
            make_df(
                spark,
                f"{KEY_VALUE_SCHEMA}, _deleted boolean",
                [(batch_id, None, True), (49, batch_id, False)],
            )
        )
    assert (
        len(list(tmp_path.glob("snapshot-*"))) == 1
        and len(list(tmp_path.glob("folded-*"))) == 2
    )
    assert_rows_equal(table.read(), [*[(key, 0) for key in range(5, 49)], (49, 4)])


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, 10)]))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "id AS key", "if(id = 3, raise_error('lost'), id) AS value"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.merge(failing_df)
    assert_rows_equal(table.read(), [(1, 10)])
    table.merge(make_df(spark, KEY_VALUE_SCHEMA, [(2, 20)]))
    assert_rows_equal(table.read(), [(1, 10), (2, 20)])


def test_appending_existing_version_overwrites_it(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for version, value in [(0, 1), (1, 2), (1, 3)]:
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [(version, value)]), version)
    assert_rows_equal(table.read(), [(0, 1), (1, 3)])


def test_catalog_schema_evolves_when_append_adds_columns(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "growing_shop")
    warehouse.write("items", make_df(spark, "key bigint", [(1,)]), "append")
    warehouse.write("items", make_df(spark, KEY_VALUE_SCHEMA, [(2, 20)]), "append")
    assert_rows_equal(spark.table("growing_shop.items"), [(1, None), (2, 20)])


def test_csv_report_preserves_special_characters_and_row_order_across_files(
    large_scale_spark, tmp_path
):
    texts = [
        "a, b",
        '13" pan',
        " padded ",
        "größe 小型 🪁",
        "back\\slash\\",
        "two\nlines",
        "#1",
        None,
    ]
    texts += [
        '"',
        '""',
        '"quoted"',
        '\\"',
        'a\\,"',
        " ",
        "\t",
        "carriage\rreturn",
        "both\r\nends",
        "\ufeff",
        "nul\0",
    ]
    rows = list(enumerate(texts))
    report_df = make_df(
        large_scale_spark, "id bigint, text string", rows[::-1]
    ).orderBy("id")
    assert_rows_equal(write_csv_report(report_df, str(tmp_path / "report")), rows)
    assert len(list(tmp_path.glob("report/part-*"))) > 1
    assert read_csv_rows(tmp_path / "report")[1:] == [
        [str(row_id), text or ""] for row_id, text in rows
    ]


def test_json_writer_overwrites_only_documents_with_same_name(spark, tmp_path):
    for rows in ([(1, 10), (2, 20)], [(2, None)]):
        written_df = write_json_documents(
            make_df(spark, KEY_VALUE_SCHEMA, rows),
            str(tmp_path),
            F.format_string("doc_%d", "key"),
        )
        assert_rows_equal(written_df, rows)
    assert {
        path.name: json.loads(path.read_text()) for path in tmp_path.glob("[!.]*")
    } == {
        "doc_1.json": {"key": 1, "value": 10},
        "doc_2.json": {"key": 2, "value": None},
    }


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    def list_input_files(df):
        return [Path(file.removeprefix("file://")) for file in df.inputFiles()]

    outer_files = list_input_files(materialize(spark.range(3)))
    with scratch_space(spark):
        (scoped_files,) = run_concurrently(
            spark, [lambda: list_input_files(materialize(spark.range(3)))]
        )
        assert scoped_files and all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in scoped_files
        )
    assert all(map(Path.exists, outer_files)) and not any(
        map(Path.exists, scoped_files)
    )


def test_materialize_and_clean_up_keeps_result_and_deletes_intermediates(spark):
    intermediates = []

    def compute():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0].filter("id > 1")

    assert_rows_equal(materialize_and_clean_up(spark, compute), [(2,)])
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for file in intermediates[0].inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(LoadError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_root_defaults_to_sql_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/shop/"}
    )
    assert get_scratch_root(session) == "file:/shop/tallyhouse-scratch"


def test_concurrent_actions_propagate_exceptions(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        pass
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
