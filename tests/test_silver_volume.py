from __future__ import annotations

import pyarrow.parquet as pq

from tests.shop import DAY_1
from tests.support import to_multiset, data_files, make_df
from tierlake.schemas import SILVER_SALES


def make_sale_row(order_id, customer_id, product_id):
    details = (2, DAY_1, "Ana", "Recife", "PE", "Pen", "Office", 1.5, 3.0, DAY_1)
    return (order_id, customer_id, product_id, *details)


def test_id_columns_compress_to_under_six_bytes_per_row(lake):
    sales = [
        make_sale_row(10**9 + n, n * 7919 % 50_021, n * 104_729 % 20_011)
        for n in range(20_000)
    ]
    lake.replace(SILVER_SALES, make_df(lake.spark, SILVER_SALES, sales), [DAY_1])
    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in data_files(lake, SILVER_SALES, DAY_1)
    ]
    compressed_bytes = sum(
        group.column(i).total_compressed_size for group in row_groups for i in range(3)
    )
    assert compressed_bytes < 6 * len(sales)
    assert to_multiset(lake.read(SILVER_SALES)) == to_multiset(sales)


def test_boundary_and_null_ids_round_trip(lake):
    ids = [-(2**63), 2**63 - 1, None, 0, -1]
    sales = [
        make_sale_row(order, customer, product)
        for order in ids
        for customer in ids
        for product in ids
    ]
    lake.replace(SILVER_SALES, make_df(lake.spark, SILVER_SALES, sales), [DAY_1])
    assert to_multiset(lake.read(SILVER_SALES)) == to_multiset(sales)
