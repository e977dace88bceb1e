"""Exactly-once tests: streams must stay correct after a crash between batch write and commit."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import shop
from tests.awkward import LOADS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    data_files,
    make_df,
    to_local_path,
    stopping,
)
from tierlake.plans.compaction import compact_silver
from tierlake.plans.ingest import land
from tierlake.queries import streams
from tierlake.schemas import (
    CUSTOMERS,
    INGEST_DATE,
    ORDERS,
    QUARANTINED_ORDERS,
    SILVER_SALES,
)
from tierlake.sources.extract import Extract
from tierlake.sources.filesystem import HadoopFileSystem
from tierlake.sources.keyed import KeyedTable
from tierlake.sources.lake import DataLake
from tierlake.sources.raw import get_latest_dimensions
from tierlake.sources.versioned import VersionedTable
from tierlake.streaming.daily import DailyOrdersStream
from tierlake.streaming.dedup import DistinctOrdersStream
from tierlake.streaming.silver import SilverStream
from tierlake.streaming.totals import CurrentOrdersStream, GoldStream, QualityStream
from tierlake.streaming.waiting import LateArrivingCustomerStream

ORDER_INBOX = replace(ORDERS, path="inbox/orders", format="parquet")
CUSTOMER_INBOX = replace(CUSTOMERS, path="inbox/customers", format="parquet")

OUT_OF_ORDER_LOADS = [LOADS[4:5], LOADS[:2] + LOADS[5:], LOADS[2:4]]


@pytest.fixture
def extract(spark, awkward_dir):
    return Extract(spark, awkward_dir)


def land_loads(lake, extract, table, dates):
    land(lake, table, extract.table(table.name).filter(col(INGEST_DATE).isin(dates)))


@pytest.mark.parametrize(
    ("kind", "options", "statement"),
    [
        (SilverStream, lambda extract: {"snapshots": extract}, streams.ALL_SILVER_SQL),
        (
            QualityStream,
            lambda e: {"dimensions": get_latest_dimensions(e)},
            streams.REASON_COUNTS_SQL,
        ),
        (
            GoldStream,
            lambda extract: {"dimensions": get_latest_dimensions(extract)},
            streams.GOLD_BY_LATEST_SNAPSHOTS_SQL,
        ),
        (DistinctOrdersStream, lambda extract: {}, streams.DISTINCT_ORDERS_SQL),
        (CurrentOrdersStream, lambda extract: {}, streams.CURRENT_PRODUCT_TOTALS_SQL),
        (DailyOrdersStream, lambda extract: {}, streams.DAILY_ORDERS_SQL),
    ],
    ids=["silver", "quality", "gold", "distinct", "current", "daily"],
)
def test_handles_out_of_order_loads_and_batch_replay(
    lake, extract, awkward_dir, kind, options, statement
):
    def make_job():
        return kind(lake, lake.stream(ORDER_INBOX), **options(extract))

    assert make_job().result().count() == 0
    for batch_index, dates in enumerate(OUT_OF_ORDER_LOADS):
        land_loads(lake, extract, ORDER_INBOX, dates)
        if batch_index == 1:
            with stopping(kind, "write_batch", after=True):
                make_job().catch_up()
        else:
            make_job().catch_up()
    assert_matches_sql(make_job().result(), statement, awkward_dir)


def test_recovers_from_crash_between_version_log_and_totals(lake, extract, awkward_dir):
    job = CurrentOrdersStream(lake, lake.stream(ORDER_INBOX))
    for dates in (LOADS[:3], LOADS[3:]):
        land_loads(lake, extract, ORDER_INBOX, dates)
        with stopping(VersionedTable, "write"):
            job.catch_up()
        with stopping(KeyedTable, "add", after=True):
            job.catch_up()
        job.catch_up()
    assert_matches_sql(job.result(), streams.CURRENT_PRODUCT_TOTALS_SQL, awkward_dir)


def test_recovers_from_crash_during_append(lake):
    shop.seed_lake(lake, shop.DAY_1, shop.DAY_2)
    job = SilverStream(lake, lake.stream(ORDERS, max_bytes_per_batch=600))
    with stopping(HadoopFileSystem, "move", after=True):
        job.catch_up()
    job.catch_up()
    rejects = [(*order, reasons) for order, reasons in shop.REJECTED_ORDERS.items()]
    assert to_multiset(lake.read(QUARANTINED_ORDERS)) == to_multiset(
        shop.with_ingest_dates(rejects, shop.DAY_1, shop.DAY_2)
    )
    assert to_multiset(lake.read(SILVER_SALES).select(ORDERS.columns)) == to_multiset(
        shop.VALID_ORDERS * 2
    )


def test_preserves_rows_appended_after_interrupted_compaction(lake):
    shop.seed_lake(lake, shop.DAY_1)
    job = SilverStream(lake, lake.stream(ORDERS))
    job.catch_up()
    lake.replace(SILVER_SALES, lake.read(SILVER_SALES).repartition(3), [shop.DAY_1])
    with stopping(DataLake, "replace", when=lambda target, *args: target is lake):
        compact_silver(lake)
    new_orders_df = make_df(
        lake.spark, ORDERS, shop.with_ingest_dates(shop.VALID_ORDERS, shop.DAY_1)
    )
    DataLake.dated_writer(ORDERS, new_orders_df).mode("append").save(
        lake.location(ORDERS)
    )
    job.catch_up()
    assert compact_silver(lake).first().row_count == 16


def test_running_stream_processes_new_loads(lake):
    shop.seed_lake(lake)
    job = GoldStream(lake, lake.stream(ORDERS), get_latest_dimensions(lake))
    (query,) = job.start("100 milliseconds")
    try:
        for load_count, date in enumerate(shop.DAYS[:2], 1):
            land(
                lake,
                ORDERS,
                make_df(
                    lake.spark, ORDERS, shop.with_ingest_dates(shop.ORDER_ROWS, date)
                ),
            )
            query.processAllAvailable()
            assert job.result().agg(F.sum("revenue")).first()[0] == 50.25 * load_count
    finally:
        query.stop()


def test_every_row_is_aggregated_or_rejected_including_late_loads(lake):
    job = DailyOrdersStream(lake, lake.stream(ORDER_INBOX))
    order_dates_by_load = {
        "2025-06-28": ["2025-06-28", "2025-01-01", "2099-01-01", None],
        "2025-06-29": ["2025-06-29"],
        "2025-06-30": ["2025-01-01", "2024-12-31"],
        "2024-03-02": ["2024-03-01"],
    }
    for load_date, order_dates in order_dates_by_load.items():
        land(
            lake,
            ORDER_INBOX,
            make_df(
                lake.spark, ORDERS, [(1, 1, 1, 2, d, load_date) for d in order_dates]
            ),
        )
        job.catch_up()
    assert to_multiset(
        (str(day), *rest) for day, *rest in job.result().collect()
    ) == to_multiset(
        [
            ("2024-03-01", 1, 2, 0, "2024-03-02"),
            ("2025-01-01", 2, 4, 0, "2025-06-30"),
            ("2025-06-28", 1, 2, 0, "2025-06-28"),
            ("2025-06-29", 1, 2, 0, "2025-06-29"),
        ]
    )
    assert to_multiset(job.set_aside().select("order_date", "reason")) == to_multiset(
        [("2099-01-01", "future"), (None, "undated"), ("2024-12-31", "too_late")]
    )


def test_pending_orders_with_ingest_date_split_across_batches(
    lake, extract, awkward_dir
):
    job = LateArrivingCustomerStream(
        lake, lake.stream(ORDER_INBOX), lake.stream(CUSTOMER_INBOX)
    )
    assert job.result().count() == 0
    snapshots = extract.dates(CUSTOMERS)
    # The second load arrives one batch before the customer snapshot with the same ingest date.
    batches = [
        (LOADS[:2], []),
        (LOADS[2:5], snapshots[:2]),
        ([], snapshots[2:]),
        (LOADS[5:], []),
    ]
    for batch_index, (load_dates, snapshot_dates) in enumerate(batches):
        land_loads(lake, extract, ORDER_INBOX, load_dates)
        land_loads(lake, extract, CUSTOMER_INBOX, snapshot_dates)
        if batch_index == 1:
            with stopping(LateArrivingCustomerStream, "write_batch", after=True):
                job.catch_up()
        job.catch_up()

    result_df = job.result()
    columns = ORDERS.folder_schema.fieldNames()
    assert_matches_sql(result_df, streams.PENDING_ORDERS_SQL, awkward_dir)
    quarantined = to_multiset(lake.read(QUARANTINED_ORDERS).select(columns))
    assert quarantined == to_multiset(
        result_df.filter("status = 'expired'").select(columns)
    )
    pending = to_multiset(result_df.filter("status = 'waiting'").select(columns))
    assert to_multiset(job.admitted()) + quarantined + pending == to_multiset(
        extract.table(ORDERS.name)
    )


def test_reads_old_files_and_ignores_invalid_partition_dates(lake):
    shop.seed_lake(lake, shop.DAY_2)
    job = SilverStream(lake, lake.stream(ORDERS))
    job.catch_up()
    land(
        lake,
        ORDERS,
        make_df(
            lake.spark, ORDERS, shop.with_ingest_dates(shop.ORDER_ROWS, shop.DAY_1)
        ),
    )
    for path in data_files(lake, ORDERS, shop.DAY_1):
        os.utime(path, (1, 1))
    invalid_partition = to_local_path(lake.location(ORDERS)) / "ingest_date=2027-02-30"
    invalid_partition.mkdir()
    (invalid_partition / "junk.csv").write_text("made up,junk\n1,2\n")
    job.catch_up()
    assert (lake.read(SILVER_SALES).count(), lake.read(QUARANTINED_ORDERS).count()) == (
        16,
        12,
    )


@pytest.mark.parametrize("batch_bytes", [1, 10**9])
def test_orders_do_not_expire_early_when_customer_stream_lags(lake, batch_bytes):
    arrivals = [
        (CUSTOMER_INBOX, (1, None, None, None, "2025-01-01")),
        (ORDER_INBOX, (1, 2, 1, 1, None, "2025-01-02")),
        (ORDER_INBOX, (2, 3, 1, 1, None, "2025-01-03")),
        (CUSTOMER_INBOX, (1, None, None, None, "2025-01-04")),
        (CUSTOMER_INBOX, (1, None, None, None, "2025-01-05")),
        (CUSTOMER_INBOX, (2, None, None, None, "2025-01-10")),
        (ORDER_INBOX, (3, 4, 1, 1, None, "2025-04-01")),
    ]
    for table, row in arrivals:
        land(lake, table, make_df(lake.spark, table, [row]))
    input_streams = (
        lake.stream(table, batch_bytes) for table in (ORDER_INBOX, CUSTOMER_INBOX)
    )
    job = LateArrivingCustomerStream(lake, *input_streams)
    for _ in range(2):
        job.catch_up()
    status_df = job.result().select("order_id", "status")
    assert to_multiset(status_df) == to_multiset(
        [(1, "released"), (2, "expired"), (3, "waiting")]
    )
    assert lake.read(QUARANTINED_ORDERS).select("order_id").collect() == [(2,)]
