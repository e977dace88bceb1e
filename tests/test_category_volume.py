from __future__ import annotations

from tests.support import NO_BROADCAST_CONF, make_df, collect_stage_metrics
from tierlake.models.categories import fill_categories
from tierlake.session import temporary_settings


def test_fill_categories_avoids_shuffling_a_row_per_product_word_and_category(spark):
    num_products, num_categories = 400, 20
    rows = [
        (n, "one two three four five", 5.0, f"kind {n % num_categories}")
        for n in range(num_products)
    ]
    products_df = make_df(
        spark, "product_id long, name string, price double, category string", rows
    )
    with temporary_settings(spark, NO_BROADCAST_CONF):
        stages = collect_stage_metrics(
            spark, lambda: fill_categories(products_df).collect()
        )
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages)
        < num_products * num_categories * 7
    )
