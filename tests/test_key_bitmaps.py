from __future__ import annotations

import random

import pytest

from tests.shop import DAY_1, DAY_2, DAY_3
from tests.support import to_multiset, make_df, count_shuffled_rows
from tierlake.operators.dimensions import Dimension
from tierlake.operators.joins import BROADCAST_LIMIT_CONF
from tierlake.operators.quality import ForeignKeyRule, Validation
from tierlake.plans.ingest import ingest_generated
from tierlake.plans.silver import validate_loads
from tierlake.session import temporary_settings


def test_dense_keys_are_validated_without_shuffling_every_key(lake):
    ingest_generated(lake, customers=5000, products=5000, orders=5000, date=DAY_1)
    expected = to_multiset(validate_loads(lake, [DAY_1]).rejected())
    actual = []
    validation = validate_loads(lake, [DAY_1])

    def collect_rejected():
        actual.extend(validation.precounted().rejected().collect())

    with temporary_settings(lake.spark, {BROADCAST_LIMIT_CONF: "20000"}):
        assert count_shuffled_rows(lake.spark, collect_rejected) < 1000
    assert to_multiset(actual) == expected


@pytest.mark.parametrize("step", [1, 1000])
def test_foreign_key_check_is_exact_for_dense_and_sparse_keys(spark, step):
    rng = random.Random(5)
    schema = "id long, ingest_date string"
    keys = [None, -(2**63), 2**63 - 1, *range(-200 * step, 200 * step, step)]
    fact_rows = [(key, day) for key in keys for day in (DAY_1, DAY_2, DAY_3)]
    snapshot_rows = [(key, DAY_2) for key in keys[:3]]
    snapshot_rows += [
        (key, day) for key, day in fact_rows[9:] if day > DAY_1 and rng.random() < 0.5
    ]
    facts_df = make_df(spark, schema, fact_rows)
    with temporary_settings(spark, {BROADCAST_LIMIT_CONF: "2000"}):
        dimension = Dimension.measure(
            "thing", "id", make_df(spark, schema, snapshot_rows * 2)
        )
        assert dimension.has_bitmaps_for(facts_df) == (step == 1)
        validation = Validation(
            facts_df, [dimension], [ForeignKeyRule("unknown", "?", "thing")]
        )
        assert to_multiset(validation.precounted().valid()) == to_multiset(
            snapshot_rows
        )
