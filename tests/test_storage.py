from __future__ import annotations

import csv
import json
import logging
import random

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests import shop
from tests.shop import DAY_1, DAY_2, DAY_3
from tests.support import to_multiset, data_files, make_df, to_local_path
from tierlake.audits.reconciliation import file_lineage
from tierlake.plans.ingest import land
from tierlake.schemas import (
    CUSTOMERS,
    GOLD_SALES,
    LAKE_TABLES,
    ORDERS,
    QUARANTINED_ORDERS,
    SILVER_SALES,
)
from tierlake.session import make_scratch_path, temporary_settings
from tierlake.sources import catalog
from tierlake.sources.lake import DataLake
from tierlake.sources.raw import get_latest_date
from tierlake.sources.versioned import VersionedTable

SPARK_ERRORS = (Py4JJavaError, PySparkException)


def write_partition_file(lake, table, date, content):
    partition_dir = to_local_path(lake.location(table)) / f"{table.folder_key}={date}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "made_up.csv").write_bytes(content.encode())


def test_csv_round_trips_special_characters_and_is_readable_by_other_tools(lake):
    # Generate random strings from characters that commonly break CSV parsers.
    alphabet = [
        *"\",\\\n\r\t\0 #a'é",
        "\r\n",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}",
    ]
    rng = random.Random(3)
    rows = [
        (
            customer_id,
            *("".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(3)),
        )
        for customer_id in range(3000)
    ] + [(None, None, None, None), (None, "NA", "null", "x" * 100_000)] * 2
    land(
        lake,
        CUSTOMERS,
        make_df(lake.spark, CUSTOMERS, shop.with_ingest_dates(rows, DAY_1)),
    )

    expected = [(key, *(text or None for text in texts)) for key, *texts in rows]
    assert to_multiset(lake.read(CUSTOMERS)) == to_multiset(
        shop.with_ingest_dates(expected, DAY_1)
    )
    records = []
    for path in data_files(lake, CUSTOMERS, DAY_1):
        with path.open(newline="", encoding="utf-8") as file:
            header, *body = csv.reader(file)
        assert header == CUSTOMERS.columns
        records += body
    assert to_multiset(records) == to_multiset(
        ["" if v is None else str(v) for v in row] for row in rows
    )


def test_reads_raw_files_with_crlf_line_endings(lake):
    write_partition_file(
        lake,
        CUSTOMERS,
        DAY_1,
        'customer_id,name,city,state\r\n1,"Ana, Jr",Natal,RN\r\n',
    )
    assert lake.read(CUSTOMERS).collect() == [(1, "Ana, Jr", "Natal", "RN", DAY_1)]


# Synthetic malformed files: swapped columns, and a string in a numeric column.
@pytest.mark.parametrize(
    "content",
    [
        "order_id,product_id,customer_id,quantity,order_date\n1,2,3,4,x\n",
        "order_id,customer_id,product_id,quantity,order_date\n1,2,3,two,x\n",
    ],
)
def test_malformed_raw_file_raises_on_read(lake, content):
    write_partition_file(lake, ORDERS, DAY_1, content)
    with pytest.raises(SPARK_ERRORS):
        lake.read(ORDERS).collect()


def test_replace_overwrites_only_given_partitions_and_can_empty_them(lake):
    shop.seed_lake(lake, *shop.DAYS)
    files_before = data_files(lake, ORDERS, DAY_1)
    orders_df = make_df(
        lake.spark, ORDERS, shop.with_ingest_dates(shop.ORDER_ROWS[:1], DAY_1, DAY_2)
    )
    lake.replace(ORDERS, orders_df, [DAY_2, DAY_3])
    assert data_files(lake, ORDERS, DAY_1) == files_before
    assert to_multiset(lake.read(ORDERS, [DAY_2, DAY_3])) == to_multiset(
        shop.with_ingest_dates(shop.ORDER_ROWS[:1], DAY_2)
    )
    assert get_latest_date(lake, ORDERS) == DAY_3


def test_readers_and_catalog_ignore_invalid_partition_directories(lake, database):
    shop.seed_lake(lake, DAY_1)
    for invalid_date in ("latest", "2027-02-30", "2027-1-1"):
        write_partition_file(lake, ORDERS, invalid_date, "made up,junk\n1,2\n")
    catalog.publish_tables(lake, database)
    assert lake.dates(ORDERS) == [DAY_1]
    assert to_multiset(
        catalog.read_catalog_table(lake.spark, database, ORDERS)
    ) == to_multiset(lake.read(ORDERS))


def test_invalid_ingest_date_raises_before_any_write(lake):
    with pytest.raises(ValueError):
        land(
            lake,
            ORDERS,
            make_df(
                lake.spark,
                ORDERS,
                shop.with_ingest_dates(shop.ORDER_ROWS, DAY_1, "../.."),
            ),
        )
    with pytest.raises(FileNotFoundError):
        get_latest_date(lake, ORDERS)


def test_quarantine_preserves_null_fields_and_silver_uses_snappy(lake):
    validation = shop.validation(lake.spark)
    lake.replace(QUARANTINED_ORDERS, validation.rejected(), [DAY_1])
    lake.replace(SILVER_SALES, validation.sales(), [DAY_1])
    lines = "".join(
        path.read_text() for path in data_files(lake, QUARANTINED_ORDERS, DAY_1)
    ).splitlines()
    expected_record = dict(
        zip(QUARANTINED_ORDERS.columns, (7, None, 10, 1, DAY_1, [shop.CUSTOMER]))
    )
    assert expected_record in map(json.loads, lines)
    for path in data_files(lake, SILVER_SALES, DAY_1):
        assert pq.read_metadata(path).row_group(0).column(0).compression == "SNAPPY"
        assert pq.read_schema(path).names == SILVER_SALES.columns


def test_versioned_table_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), make_df(spark, "id long", []).schema)
    assert table.read().count() == 0
    for _ in range(3):
        table.write(table.read().unionByName(spark.range(1)))
    with pytest.raises(SPARK_ERRORS):
        table.write(table.read().select(raise_error("stop").cast("long").alias("id")))
    table.write(spark.range(50), version=2)
    assert (table.version, table.read().count()) == (2, 3)


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(
            spark, {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
        ):
            assert make_scratch_path(spark, "lake").startswith(
                "hdfs://cluster/shared/lake_"
            )


def test_publish_warns_on_missing_layers_and_refreshes_partitions(
    lake, database, caplog
):
    shop.seed_lake(lake, DAY_1)
    with caplog.at_level(logging.WARNING):
        catalog.publish_tables(lake, database)
    assert GOLD_SALES.name in caplog.text and ORDERS.name not in caplog.text
    tables = lake.spark.catalog.listTables(database)
    assert {(t.name, t.tableType) for t in tables} == {
        (t.name, "EXTERNAL") for t in LAKE_TABLES
    }
    assert catalog.read_catalog_table(lake.spark, database, GOLD_SALES).count() == 0
    assert catalog.read_catalog_table(lake.spark, database, ORDERS).count() == 14

    land(
        lake,
        ORDERS,
        make_df(
            lake.spark,
            ORDERS,
            shop.with_ingest_dates(shop.ORDER_ROWS[:2], DAY_1, DAY_2),
        ),
    )
    for _ in range(2):
        catalog.publish_tables(lake, database)
        assert catalog.read_catalog_table(lake.spark, database, ORDERS).count() == 4


def test_publish_raises_when_database_points_to_another_lake(lake, database, tmp_path):
    catalog.publish_tables(lake, database)
    with pytest.raises(ValueError, match="another database"):
        catalog.publish_tables(DataLake(lake.spark, str(tmp_path / "other")), database)


def test_lineage_reports_source_file_paths_and_sizes(spark, tmp_path, database):
    lake = DataLake(spark, str(tmp_path))
    shop.seed_lake(lake, DAY_1, DAY_2)
    catalog.publish_tables(lake, database, [ORDERS])
    rows = file_lineage(spark, database).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        lake.read(ORDERS).select("order_id", "ingest_date")
    )
    assert {
        (row.ingest_date, to_local_path(row.source_file), row.file_size_bytes)
        for row in rows
    } == {
        (date, path, path.stat().st_size)
        for date in (DAY_1, DAY_2)
        for path in data_files(lake, ORDERS, date)
    }
    assert file_lineage(spark, database, preview=True).count() == 20


def test_run_statement_writes_separate_results_and_reports_status(lake, database):
    spark = lake.spark
    results_dir = catalog.get_results_dir(lake)
    shop.seed_lake(lake, DAY_1)
    catalog.publish_tables(lake, database, [ORDERS])
    count_sql = "SELECT count(*) AS orders FROM raw_orders"
    parquet_result = catalog.run_statement(spark, count_sql, results_dir, database)
    csv_result = catalog.run_statement(
        spark, count_sql, results_dir, database, result_format="csv"
    )
    assert spark.read.parquet(parquet_result.result_path).collect() == [(14,)]
    assert spark.read.csv(csv_result.result_path).collect() == [("orders",), ("14",)]

    duplicate_columns_result = catalog.run_statement(
        spark, "SELECT 1 AS id, 2 AS ID", results_dir
    )
    assert spark.read.parquet(
        duplicate_columns_result.result_path
    ).first().asDict() == {"id_1": 1, "ID_2": 2}

    ddl_result = catalog.run_statement(
        spark, f"CREATE VIEW n AS {count_sql}", results_dir, database
    )
    assert ddl_result == catalog.StatementResult(catalog.SUCCEEDED)
    assert (
        catalog.run_statement(spark, count_sql, results_dir, warn_only=True).status
        == catalog.FAILED
    )
    with pytest.raises(PySparkException):
        catalog.run_statement(spark, "SELECT * FROM missing", results_dir, database)
    assert spark.catalog.currentDatabase() == "default"
