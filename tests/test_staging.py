from __future__ import annotations

import pyarrow.parquet as pq

from tests import shop
from tests.shop import DAY_1
from tests.support import to_multiset, data_files, to_local_path
from tierlake.plans.pipeline import backfill
from tierlake.schemas import SILVER_SALES
from tierlake.sources.staging import staged_change


def get_compression_codecs(paths):
    return {pq.read_metadata(path).row_group(0).column(0).compression for path in paths}


def test_staged_files_use_zstd_and_silver_keeps_snappy(lake):
    shop.seed_lake(lake, DAY_1)
    backfill(lake)
    expected = to_multiset(lake.read(SILVER_SALES))
    with staged_change(lake, "test") as change:
        change.replace(SILVER_SALES, lake.read(SILVER_SALES), [DAY_1])
        assert get_compression_codecs(
            (to_local_path(lake.root) / "_staging").rglob("*.parquet")
        ) == {"ZSTD"}
    assert get_compression_codecs(data_files(lake, SILVER_SALES, DAY_1)) == {"SNAPPY"}
    assert to_multiset(lake.read(SILVER_SALES)) == expected
