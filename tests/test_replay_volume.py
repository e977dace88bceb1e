from __future__ import annotations

from tests.shop import CUSTOMER, DAY_1
from tests.support import to_multiset, data_files, make_df
from tierlake.schemas import QUARANTINED_ORDERS
from tierlake.sources.staging import staged_change


def test_staged_rejects_are_compressed_and_quarantine_stays_uncompressed(lake):
    rejected_rows = [
        (n, None, n % 50, 1, DAY_1, [CUSTOMER], DAY_1) for n in range(5000)
    ]
    with staged_change(lake, "replay") as change:
        change.replace(
            QUARANTINED_ORDERS,
            make_df(lake.spark, QUARANTINED_ORDERS, rejected_rows),
            [DAY_1],
        )
        staged_bytes = lake.files.size(f"{lake.root}/_staging")
    assert 5 * staged_bytes < lake.files.size(lake.location(QUARANTINED_ORDERS))
    assert {path.suffix for path in data_files(lake, QUARANTINED_ORDERS, DAY_1)} == {
        ".json"
    }
    assert to_multiset(lake.read(QUARANTINED_ORDERS)) == to_multiset(rejected_rows)
