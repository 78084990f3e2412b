"""Test I/O for CSV files, landing directories, stored tables, warehouses and scratch storage."""

import csv
import gzip
import io
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.marketplace import MESSAGES, DST_GAP_TIMESTAMP
from tests.support import assert_rows, collect_column, inject_failure
from tillhouse.runtime import workspace
from tillhouse.runtime.journal import CommitLog
from tillhouse.runtime.session import map_concurrently, session_with_defaults, settings
from tillhouse.sources import keyed
from tillhouse.sources.csv import (
    MISSING_TOKENS,
    PARSE_ERROR_COLUMN,
    read_csv,
    scan_csv,
    write_csv,
)
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import MissingTableError, StoredTable

TYPED_SCHEMA = "zip string, note string, price decimal(18,2), at timestamp_ntz, flag boolean, lat double"
TYPED_ROWS = [
    *(
        ("01310", note, Decimal("-0.10"), DST_GAP_TIMESTAMP, True, -23.649370331644661)
        for note in [*MESSAGES, " a ", '"', '""', "\r", "#x", "a,b"]
    ),
    (None, None, None, None, None, None),
]


def write_csv_file(directory: Path, text: str, filename: str = "table.csv") -> str:
    (directory / filename).write_bytes(text.encode())
    return str(directory / filename)


def test_types_are_inferred_unless_declared(spark, tmp_path):
    text = "zip,n,x,ok,at,note\n01310,1,1.5,True,2024-01-02,a\nNA,,2,false,junk,3\n"
    path = write_csv_file(tmp_path, text)
    inferred_df = read_csv(spark, path)
    assert [
        t for _, t in inferred_df.dtypes
    ] == "bigint bigint double boolean string string".split()
    declared_df = read_csv(
        spark, path, {"note": "int", "zip": "string"}, timestamps=["at"]
    )
    assert declared_df.collect() == [
        ("01310", 1, 1.5, True, datetime(2024, 1, 2), None),
        (None, None, 2.0, False, None, 3),
    ]


def test_integer_parsing_accepts_decimal_point_and_nulls_fractional_values(
    spark, tmp_path
):
    df = read_csv(
        spark, write_csv_file(tmp_path, "score\n5\n40.0\n4.5\n"), {"score": "int"}
    )
    assert collect_column(df, "score") == [5, 40, None]


def test_missing_value_tokens_are_null_even_in_quotes(spark, tmp_path):
    lines = "".join(f'{token},"{token}"\r\n' for token in MISSING_TOKENS)
    df = read_csv(spark, write_csv_file(tmp_path, f"a,b\r\n{lines}"))
    assert df.collect() == [(None, None)] * len(MISSING_TOKENS)


def test_missing_declared_column_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="price"):
        read_csv(spark, write_csv_file(tmp_path, "a\n1\n"), {"price": "int"})


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_csv_file(tmp_path, "mine\n")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))


def test_ordinal_follows_file_order_across_splits(spark, tmp_path):
    path = write_csv_file(tmp_path, "n\n" + "".join(f"{n}\n" for n in range(3_000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_csv(spark, path, multi_line=False, ordinal="line")
        assert df.select(spark_partition_id()).distinct().count() > 1
        assert collect_column(df.orderBy("line"), "n") == list(range(3_000))


def test_multiline_records_are_not_split_across_partitions(spark, tmp_path):
    path = write_csv_file(tmp_path, "note\n" + '"two\nlines"\n' * 1_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert read_csv(spark, path).collect() == [("two\nlines",)] * 1_000


@pytest.mark.parametrize("split_bytes", ["500", "128m"])
def test_parsed_rows_are_independent_of_split_size(spark, tmp_path, split_bytes):
    path = write_csv_file(
        tmp_path, "a,b,c\n" + "1,2,3\n" * 300 + ' \n5" tv,"two\nlines",7" tv\n'
    )
    edge_case_rows = [(" ", None, None), ('5" tv', "two\nlines", '7" tv')]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows(read_csv(spark, path), [("1", "2", "3")] * 300 + edge_case_rows)


@pytest.mark.parametrize("multi_line", [True, False])
def test_record_with_too_many_fields_is_rejected(spark, tmp_path, multi_line):
    malformed = ["o1,12,50,3.00", "o2,1,,", 'o3,"1",,x,y']
    path = write_csv_file(
        tmp_path, "\r\n".join(["id,price,freight", '"a,b,c,d",1', *malformed])
    )
    column_types = {"id": "string", "price": "int", "freight": "int"}
    records_df = scan_csv(spark, path, column_types, multi_line=multi_line)
    assert collect_column(records_df, f"{PARSE_ERROR_COLUMN}.record") == [
        None,
        *malformed,
    ]
    with pytest.raises(Exception, match="o1,12,50"):
        read_csv(spark, path, column_types, multi_line=multi_line).count()


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    write_csv_file(tmp_path, "\ufeffid,price\na,1\n", "1.csv")
    write_csv_file(tmp_path, '\n"price",batch,id\r\n2,7,b', "2.csv")
    write_csv_file(tmp_path, "", "3.csv")
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "4.csv.gz").write_bytes(gzip.compress(b"id\nc\n"))
    df = read_csv(
        spark, str(tmp_path), {"id": "string", "price": "int"}, ordinal="line"
    )
    expected = [("a", 1, None), ("b", 2, 7), ("c", None, None)]
    assert df.orderBy("line").drop("line").collect() == expected


def test_raw_source_resolves_columns_by_name_and_preserves_extra_columns(
    spark, tmp_path
):
    header = "seller_state,rating,seller_id,seller_city,seller_zip_code_prefix"
    write_csv_file(tmp_path, f'{header}\nSP,4,s1,"two\nlines",01310\n', "shops.csv")
    source = RawSource(spark, str(tmp_path), {"raw_sellers": "shops.csv"})
    assert source.read("raw_sellers").collect() == [
        ("SP", 4, "s1", "two\nlines", "01310")
    ]
    with pytest.raises(FileNotFoundError, match="raw_orders"):
        source.read("raw_orders")


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="planted"):
        table.replace(inject_failure(spark.range(100)))
    assert_rows(StoredTable(spark, str(tmp_path)).read(), [(0,), (1,), (2,)])


def test_readers_have_snapshot_isolation(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.where("id > 1"))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)
    (superseded_dir,) = table.superseded_folders()
    assert all(superseded_dir in path for path in snapshot_df.inputFiles())


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(table.read(), [(0,), (1,)])


def test_key_lookup_pushes_down_small_key_sets_and_joins_large_ones(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(100))
    filtered_df = table.read(among=spark.range(2))
    assert (
        "PushedFilters: [In(id"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    monkeypatch.setattr(keyed, "MAX_LISTED_KEYS", 1)
    assert_rows(table.read(among=spark.range(2)), filtered_df.collect())


def test_small_merges_do_not_rewrite_base_files(spark, tmp_path):
    def make_df(start: int, end: int, value_expr: str = "md5(string(id))"):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", f"{value_expr} AS value"
        )

    table = KeyedTable(spark, str(tmp_path), ["id"], max_pending=1)
    table.replace(make_df(0, 10_000))
    base_files = set(table.read().inputFiles())
    for change_no in range(3):
        table.merge(
            make_df(0, 1, f"'{change_no}'"),
            deletes=make_df(change_no + 1, change_no + 2),
        )
    assert_rows(table.read().where("id < 4"), [(0, "2")])
    assert table.read().count() == 9_997
    assert base_files < set(table.read().inputFiles())


def test_new_commit_log_instance_reads_latest_entry(spark, tmp_path):
    writer = CommitLog(spark, str(tmp_path))
    for number in range(12):
        writer.append({"number": number})
        assert CommitLog(spark, str(tmp_path)).latest() == {"number": number}


def test_workspace_uses_checkpoint_dir_and_cleans_up_staged_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in workspace.materialize(spark.range(1)).inputFiles()
    )
    with workspace.staged(spark, spark.range(1)) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file:"))
        assert staged_file.exists()
    assert not staged_file.parent.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_defaults_do_not_override_or_mutate_caller_config(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.minBatchesToRetain"
    with settings(spark, {set_key: "5"}):
        new_session = session_with_defaults(spark, {set_key: "3", unset_key: "3"})
    assert (new_session.conf.get(set_key), new_session.conf.get(unset_key)) == (
        "5",
        "3",
    )
    assert spark.conf.get(unset_key, None) is None
    assert spark.getActiveSession().conf.get(unset_key, None) is None


def test_working_tables_removes_files_and_restores_config_on_exit(spark):
    original_conf = spark.conf.getAll
    with workspace.working_tables(spark) as materialize:
        data_file = Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file:")
        )
        assert data_file.exists()
    assert not data_file.exists() and spark.conf.getAll == original_conf


def test_concurrent_work_finishes_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: results.append(12 // n), [0, 1, 2])
    assert sorted(results) == [6, 12]
