from __future__ import annotations

import gzip
import json

import pytest

from tests.shop import DAY_1
from tests.support import to_multiset, data_files
from tierlake.operators.quality import ValueRule
from tierlake.plans import pipeline, silver
from tierlake.plans.ingest import ingest_generated
from tierlake.plans.progress import RunConfig
from tierlake.schemas import INGEST_DATE, QUARANTINED_ORDERS
from tierlake.sources.catalog import publish_tables, read_catalog_table


@pytest.fixture
def large(lake, monkeypatch):
    """Return a lake with one load above the quarantine compression threshold."""
    monkeypatch.setattr(silver, "_PLAIN_TEXT_ORDERS", 10_000, raising=False)
    ingest_generated(lake, orders=20_000, date=DAY_1)
    return lake


def collect_rejected_rows(validation):
    return to_multiset(
        validation.rejected().select(*QUARANTINED_ORDERS.columns, INGEST_DATE)
    )


def assert_quarantine_compact(lake, expected):
    file_contents = [
        path.read_bytes() for path in data_files(lake, QUARANTINED_ORDERS, DAY_1)
    ]
    assert sum(map(len, file_contents)) < 30 * expected.total()
    lines = (
        line
        for content in file_contents
        for line in gzip.decompress(content).splitlines()
    )
    assert (
        to_multiset((*json.loads(line).values(), DAY_1) for line in lines) == expected
    )
    assert to_multiset(lake.read(QUARANTINED_ORDERS)) == expected


def test_large_quarantine_from_custom_rules_is_compressed_and_queryable(
    large, database
):
    rules = (ValueRule("bulk", "more than five", "quantity > 5"),)
    expected = collect_rejected_rows(RunConfig(rules).validation(large, [DAY_1]))
    pipeline.backfill(large, rules=rules)
    assert_quarantine_compact(large, expected)
    publish_tables(large, database, [QUARANTINED_ORDERS])
    assert (
        to_multiset(read_catalog_table(large.spark, database, QUARANTINED_ORDERS))
        == expected
    )


def test_backfill_switches_quarantine_compression_with_load_size(large):
    for num_orders in (20_000, 2000, 30_000):
        ingest_generated(large, orders=num_orders, date=DAY_1)
        pipeline.backfill(large)
        suffixes = {
            path.suffix for path in data_files(large, QUARANTINED_ORDERS, DAY_1)
        }
        assert suffixes == {".json" if num_orders == 2000 else ".gz"}
        assert to_multiset(large.read(QUARANTINED_ORDERS)) == collect_rejected_rows(
            silver.validate_loads(large, [DAY_1])
        )


@pytest.mark.parametrize(("limit", "status"), [(0.01, "held"), (0.5, "published")])
def test_quality_gate_compresses_large_quarantine_and_counts_all_rejects(
    large, limit, status
):
    validation = silver.validate_loads(large, [DAY_1])
    expected = collect_rejected_rows(validation)
    outcome_df = silver.write_gated(large, validation, [DAY_1], limit)
    expected_sales_count = 0 if status == "held" else 20_000 - expected.total()
    assert to_multiset(outcome_df) == to_multiset(
        [(DAY_1, 20_000, expected.total(), status, expected_sales_count)]
    )
    assert_quarantine_compact(large, expected)


def test_large_quarantine_is_compressed_before_and_after_resume(large):
    validation = silver.validate_loads(large, [DAY_1])
    expected = collect_rejected_rows(validation)
    silver.write_quarantine(large, validation, [DAY_1])
    assert_quarantine_compact(large, expected)
    assert pipeline.resume(large) == [DAY_1]
    assert_quarantine_compact(large, expected)
