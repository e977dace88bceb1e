from __future__ import annotations

from tests.shop import DAY_1, DAY_2
from tests.support import to_multiset, data_files, collect_stage_metrics
from tierlake.plans.compaction import compact_silver
from tierlake.plans.ingest import ingest_generated
from tierlake.plans.silver import validate_loads
from tierlake.schemas import SILVER_SALES


def test_compaction_uses_one_task_per_partition_without_shuffling_sales(lake):
    dates = [DAY_1, DAY_2]
    for date in dates:
        ingest_generated(lake, orders=2000, date=date)
    lake.replace(
        SILVER_SALES, validate_loads(lake, dates).sales().repartition(4), dates
    )
    sales_before = to_multiset(lake.read(SILVER_SALES))
    stages = collect_stage_metrics(lake.spark, lambda: compact_silver(lake))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert {stage.numTasks() for stage in stages if stage.outputRecords()} == {2}
    assert [len(data_files(lake, SILVER_SALES, date)) for date in dates] == [1, 1]
    assert to_multiset(lake.read(SILVER_SALES)) == sales_before
