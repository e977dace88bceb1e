from __future__ import annotations

from tests.shop import DAY_1, DAY_2, DAYS
from tests.support import to_multiset, make_df, count_shuffled_rows
from tierlake.operators.dimensions import Dimension
from tierlake.operators.joins import BROADCAST_LIMIT_CONF
from tierlake.session import temporary_settings


def test_counting_and_collapsing_snapshots_share_one_shuffle(spark):
    snapshot_rows = [(key, "same", day) for key in range(500) for day in DAYS] + [
        (1, "same", DAY_2)
    ]
    snapshots_df = make_df(
        spark, "id long, value string, ingest_date string", snapshot_rows
    )
    facts_df = make_df(spark, "id long, ingest_date string", [(1, DAY_1), (1, DAY_2)])
    dimension = Dimension.measure("thing", "id", snapshots_df)
    actual = []

    def run_join():
        actual.extend(dimension.counted("copies").attach(facts_df).collect())

    with temporary_settings(spark, {BROADCAST_LIMIT_CONF: str(dimension.size - 1)}):
        assert count_shuffled_rows(spark, run_join) < 1.5 * len(snapshot_rows)
    assert to_multiset(actual) == to_multiset(
        [(1, DAY_1, "same", 1), (1, DAY_2, "same", 2)]
    )
