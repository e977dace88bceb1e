from __future__ import annotations

import pytest

from tests.shop import DAY_1
from tests.support import NO_BROADCAST_CONF, to_multiset, collect_stage_metrics
from tierlake import session
from tierlake.plans.ingest import ingest_generated
from tierlake.plans.silver import validate_loads, write_gated, write_validated
from tierlake.schemas import SILVER_SALES

SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
}


@pytest.mark.parametrize("write", [write_validated, write_gated])
def test_join_parallelism_scales_with_order_count(lake, monkeypatch, write):
    monkeypatch.setattr(session, "_SORT_ROWS", 100)
    ingest_generated(lake, customers=500, products=500, orders=2000, date=DAY_1)
    expected = to_multiset(
        validate_loads(lake, [DAY_1]).sales().to(SILVER_SALES.folder_schema)
    )
    validation = validate_loads(lake, [DAY_1])
    with session.temporary_settings(
        lake.spark, NO_BROADCAST_CONF | SMALL_PARTITION_CONF
    ):
        stages = collect_stage_metrics(
            lake.spark, lambda: write(lake, validation, [DAY_1])
        )
    (num_tasks,) = (
        stage.numTasks()
        for stage in stages
        if stage.outputRecords() == expected.total()
    )
    assert num_tasks >= 20
    assert to_multiset(lake.read(SILVER_SALES)) == expected
