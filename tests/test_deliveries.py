"""Tests for ingesting CSV deliveries and JSON archives. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id, substring_index

from tests.support import to_multiset, make_df
from tierlake.plans.deliveries import DIALECTS, ingest_deliveries
from tierlake.plans.ingest import land
from tierlake.queries import files as queries
from tierlake.schemas import CUSTOMERS, ORDERS, PRODUCTS, QUARANTINED_ORDERS
from tierlake.session import temporary_settings
from tierlake.sources.csv_files import (
    PLAIN_DIALECT,
    QUOTED_DIALECT,
    CsvDelivery,
    filter_feed_files,
    read_with_inferred_schema,
)
from tierlake.sources.external import ExternalRawSource
from tierlake.sources.extract import Extract
from tierlake.sources.json_files import JsonArchive
from tierlake.sources.whole_files import read_delivered_files

HEADER = ",".join(ORDERS.columns)


def write_file(root, path, content):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes(content.encode())


def make_landing_files_df(spark, table, *contents):
    partition_dir = f"{table.path}/{table.folder_key}=2025-01-01"
    rows = [
        (f"{partition_dir}/{n}.{table.format}", content)
        for n, content in enumerate(contents)
    ]
    return make_df(spark, "file_path string, content string", rows)


def parse_with_csv_reader(spark, data_dir, table, *converters):
    for path, content in Extract(spark, data_dir).table("landing_files").collect():
        if path.startswith(table.path):
            _, *records = csv.reader(io.StringIO(content, newline=""))
            for record in filter(None, records):
                values = (
                    convert(text) if text else None
                    for convert, text in zip(converters, record)
                )
                yield (*values, path.split("/")[2].partition("=")[2], path)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quoted_customers_scan_matches_python_csv_reader(spark, data_dir):
    expected = parse_with_csv_reader(spark, data_dir, CUSTOMERS, int, str, str, str)
    assert to_multiset(queries.csv_scan_quoted(spark, data_dir)) == to_multiset(
        expected
    )


def test_inferred_products_scan_matches_python_csv_reader(spark, data_dir):
    expected = parse_with_csv_reader(spark, data_dir, PRODUCTS, int, str, str, float)
    assert to_multiset(queries.csv_scan_inferred(spark, data_dir)) == to_multiset(
        row[:-1] for row in expected
    )


def test_rejects_malformed_customer_records_and_preserves_long_fields(spark):
    long_name = '"\n,' * 50_000
    escaped = long_name.replace('"', '""')
    content = (
        f'customer_id,name,city,state\n1,5" disk,a,b\nx,a,b,c\n2,a\n{2**63},a,b,c\n'
    )
    files_df = make_landing_files_df(
        spark, CUSTOMERS, f'{content}{2**63 - 1},"{escaped}",,""'
    )
    delivery = CsvDelivery(files_df, CUSTOMERS, QUOTED_DIALECT)
    assert to_multiset(delivery.rows().select(CUSTOMERS.columns)) == to_multiset(
        [(1, '5" disk', "a", "b"), (2**63 - 1, long_name, None, None)]
    )
    assert to_multiset(delivery.faults().select("record_no", "fault")) == to_multiset(
        [(2, "bad_customer_id"), (3, "wrong_field_count"), (4, "bad_customer_id")]
    )


def test_every_order_line_is_loaded_or_recorded_as_error(spark, data_dir, tmp_path):
    delivery = CsvDelivery(
        Extract(spark, data_dir).table("landing_files"), ORDERS, PLAIN_DIALECT
    )
    errors_path = str(tmp_path / "faults")
    loaded_counts = Counter(
        row.file_path for row in delivery.load(errors_path).collect()
    )
    errors = spark.read.parquet(errors_path).collect()
    bad_line_counts = Counter(row.file_path for row in errors if row.record is not None)
    files_with_errors = {row.file_path for row in errors}
    for file in delivery.verdicts().collect():
        assert bad_line_counts[file.file_path] == file.bad_lines
        assert loaded_counts[file.file_path] == file.data_lines - file.bad_lines
        assert (file.file_path in files_with_errors) == (
            file.verdict not in ("ok", "no_rows")
        )


def test_loaded_rows_do_not_rescan_source_files(spark, small_dir, tmp_path):
    files_df = Extract(spark, small_dir).table("landing_files")
    loaded_df = CsvDelivery(files_df, ORDERS, PLAIN_DIALECT).load(
        str(tmp_path / "faults")
    )
    assert files_df.inputFiles() and set(files_df.inputFiles()).isdisjoint(
        loaded_df.inputFiles()
    )


def test_infers_schema_across_files_and_resolves_columns_by_name(spark):
    files_df = make_landing_files_df(
        spark, PRODUCTS, "a,b,c,d\n1,2,3,\n", "c,b,a,e.f\nx,2.5e1,,7\n"
    )
    result_df = read_with_inferred_schema(
        filter_feed_files(files_df, PRODUCTS), QUOTED_DIALECT
    ).drop("ingest_date")
    expected_types = {
        "a": "bigint",
        "b": "double",
        "c": "string",
        "d": "bigint",
        "e.f": "bigint",
    }
    assert dict(result_df.dtypes) == expected_types
    expected = [(1, 2.0, "3", None), (None, 25.0, "x", 7)]
    assert to_multiset(result_df.select("a", "b", "c", "`e.f`")) == to_multiset(
        expected
    )


def test_schema_inference_raises_on_wrong_field_count(spark):
    files_df = filter_feed_files(
        make_landing_files_df(spark, PRODUCTS, "a,b\n1,2\n3\n"), PRODUCTS
    )
    with pytest.raises(PySparkException, match="record 2"):
        read_with_inferred_schema(files_df, QUOTED_DIALECT).collect()


def test_reports_malformed_json_and_preserves_large_id_precision(spark):
    record = f'{{"order_id": {2**53 + 1}.0}}'
    truncated = f"[{record}"
    wrong_type = '{"quantity": [1]}'
    contents = [f"[{record}, 5]", truncated, f"{record}\n\n{wrong_type}\n]", "[]"]
    archive = JsonArchive(
        make_landing_files_df(spark, QUARANTINED_ORDERS, *contents), QUARANTINED_ORDERS
    )
    assert to_multiset(archive.rows().select("order_id")) == {(2**53 + 1,): 2}
    assert to_multiset(archive.faults().select("position", "text")) == to_multiset(
        [(2, "5"), (1, truncated), (3, wrong_type), (4, "]")]
    )


def test_raw_layer_matches_ingested_deliveries(lake, awkward_dir):
    spark = lake.spark
    errors_path = ingest_deliveries(
        lake, Extract(spark, awkward_dir).table("landing_files")
    )
    scans = {
        ORDERS: queries.csv_scan_typed,
        CUSTOMERS: queries.csv_scan_quoted,
        PRODUCTS: queries.csv_scan_inferred,
    }
    for table, scan in scans.items():
        assert to_multiset(lake.read(table)) == to_multiset(
            scan(spark, awkward_dir).drop("file_path")
        )
    assert spark.read.parquet(f"{errors_path}/undated_files").collect() == [
        ("raw/orders/readme.txt",)
    ]
    inventory = queries.job_ingest_deliveries(spark, awkward_dir).collect()
    assert sum(row.row_count for row in inventory) == sum(
        lake.read(t).count() for t in scans
    )


def test_rejects_json_with_trailing_content_or_int64_overflow(spark):
    trailing = '{"order_id":1},"quantity":2'
    overflow = f'{{"order_id":{2**63}}}'
    contents = [
        f'{trailing}\n{overflow}\n{{"order_id":3}}',
        f'[{overflow}, {{"order_id":4}}]',
    ]
    archive = JsonArchive(
        make_landing_files_df(spark, QUARANTINED_ORDERS, *contents), QUARANTINED_ORDERS
    )
    assert to_multiset(archive.rows().select("order_id")) == to_multiset([(3,), (4,)])
    errors_df = archive.faults().select("position", "text")
    assert to_multiset(errors_df) == to_multiset(
        [(1, trailing), (2, overflow), (1, overflow)]
    )


def test_redelivery_upserts_by_file_path_and_reports_unmatched_files(lake, small_dir):
    spark = lake.spark
    extract = Extract(lake.spark, small_dir)
    initial_df = extract.table("landing_files")
    followup_df = extract.table("followup_files")
    ingest_deliveries(lake, initial_df)
    errors_path = ingest_deliveries(lake, followup_df)

    unmatched_df = spark.read.parquet(
        f"{errors_path}/undated_files", f"{errors_path}/unclaimed_files"
    )
    matched_df, reported_paths = followup_df.join(
        unmatched_df, "file_path", "left_anti"
    ), to_multiset(unmatched_df)
    assert any(path.endswith(".CSV") for (path,) in reported_paths)
    for table, dialect in DIALECTS.items():
        file_statuses = CsvDelivery(matched_df, table, dialect).verdicts().collect()
        reported_paths += to_multiset((file.file_path,) for file in file_statuses)
        valid_paths = [
            f.file_path
            for f in file_statuses
            if f.verdict not in ("empty", "bad_header")
        ]
        is_resent = col("file_path").isin(valid_paths)
        latest = CsvDelivery(
            initial_df.filter(~is_resent).union(followup_df.filter(is_resent)),
            table,
            dialect,
        )
        assert to_multiset(lake.read(table)) == to_multiset(
            latest.rows().select(table.folder_schema.fieldNames())
        )
    assert reported_paths == to_multiset(followup_df.select("file_path"))


def test_partition_overwrite_is_optional(lake):
    land(lake, ORDERS, make_df(lake.spark, ORDERS, [(1, 1, 1, 1, None, "2025-01-01")]))
    for order_id, replace_dates, expected_ids in [
        (2, False, [1, 2]),
        (3, False, [1, 3]),
        (4, True, [4]),
    ]:
        files_df = make_landing_files_df(
            lake.spark, ORDERS, f"{HEADER}\n{order_id},1,1,1,"
        )
        ingest_deliveries(lake, files_df, replace_dates)
        assert (
            sorted(row.order_id for row in lake.read(ORDERS).collect()) == expected_ids
        )


def test_large_order_file_is_split_across_tasks(spark, tmp_path):
    lines = [f"x,,2,3,4,{n}" for n in range(3000)]
    header = "\N{BYTE ORDER MARK}note," + ",".join(reversed(ORDERS.columns))
    write_file(
        tmp_path,
        "raw/orders/ingest_date=2025-01-01/orders.csv",
        "\r\n".join([header, *lines]),
    )
    expected = to_multiset((n, 4, 3, 2, None, "2025-01-01") for n in range(3000))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        files_df = read_delivered_files(spark, str(tmp_path), split_bytes=1000)
        validated_df = (
            CsvDelivery(files_df, ORDERS, PLAIN_DIALECT)
            .rows()
            .drop("file_path", "file_size_bytes")
        )
        for df in (validated_df, ExternalRawSource(spark, str(tmp_path)).read(ORDERS)):
            assert (
                to_multiset(df) == expected
                and len(to_multiset(df.select(spark_partition_id()))) > 3
            )


def test_reports_empty_and_hidden_local_files(lake, tmp_path):
    landing_dir = tmp_path / "in box"
    partition_dir = "raw/orders/ingest_date=2025-01-01"
    names = [
        "good 100%.csv",
        "_draft.csv",
        ".partial.csv",
        "_old/a.csv",
        "b.csv._COPYING_",
    ]
    for name in names:
        write_file(landing_dir, f"{partition_dir}/{name}", f"{HEADER}\n1,2,3,4,\n")
    for path in (f"{partition_dir}/empty.csv", "_SUCCESS"):
        write_file(landing_dir, path, "")
    errors_path = ingest_deliveries(
        lake, read_delivered_files(lake.spark, str(landing_dir))
    )

    def read_error_report(report_name, *columns):
        name = substring_index("file_path", f"{partition_dir}/", -1)
        return to_multiset(
            lake.spark.read.parquet(f"{errors_path}/{report_name}").select(
                name, *columns
            )
        )

    assert lake.read(ORDERS).collect() == [(1, 2, 3, 4, None, "2025-01-01")]
    rejected_files = [
        ("empty.csv", "empty"),
        ("_draft.csv", "hidden"),
        (".partial.csv", "hidden"),
    ]
    assert read_error_report(ORDERS.name, "fault") == to_multiset(rejected_files)
    assert read_error_report("unclaimed_files") == to_multiset(
        [("_old/a.csv",), ("b.csv._COPYING_",)]
    )
    assert read_error_report("undated_files") == to_multiset([("_SUCCESS",)])


def test_external_raw_source_preserves_quoted_newlines_and_rejects_invalid_header(
    spark, tmp_path
):
    write_file(
        tmp_path,
        "raw/orders/ingest_date=2025-01-01/orders.csv",
        f'{HEADER}\n1,2,3,4,"a\n""b"\n',
    )
    write_file(
        tmp_path, "raw/orders/ingest_date=2025-01-02/orders.csv", f"{HEADER},quantity\n"
    )
    source = ExternalRawSource(spark, str(tmp_path))
    assert source.read(ORDERS, ["2025-01-01"]).collect() == [
        (1, 2, 3, 4, 'a\n"b', "2025-01-01")
    ]
    with pytest.raises(ValueError, match="once each"):
        source.read(ORDERS)
