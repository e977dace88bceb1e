"""Enrich facts with dimension attributes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierlake.operators.dimensions import Dimension
from tierlake.operators.joins import HotKeys


def enrich(
    facts: DataFrame,
    dimensions: Sequence[Dimension],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Join each dimension to the facts, always using a left join for those named in `optional`.

    Colliding attribute names are suffixed with the dimension name, so the customer's and the
    product's `name` become `name_customer` and `name_product`.

    Joined attributes add to every later shuffle, so shuffle joins run first, smallest dimension
    first, followed by broadcast joins. Output columns follow the order of `dimensions`.
    """
    hot_keys = hot_keys or HotKeys(facts, [dimension.key for dimension in dimensions])
    name_counts = Counter(
        facts.columns + [name for dim in dimensions for name in dim.attributes]
    )
    renamed_dims = []
    for dimension in dimensions:
        rename_map = {
            name: f"{name}_{dimension.name}"
            for name in dimension.attributes
            if name_counts[name] > 1
        }
        renamed_dims.append(
            dimension.reduced_to(dimension.rows.withColumnsRenamed(rename_map))
        )
    columns = facts.columns + [name for dim in renamed_dims for name in dim.attributes]
    for dimension in sorted(renamed_dims, key=lambda dim: (dim.is_broadcast, dim.size)):
        facts = dimension.attach(
            facts, "left" if dimension.name in optional else how, hot_keys
        )
    return facts.select(columns)


def with_line_total(sales: DataFrame) -> DataFrame:
    """Add `line_total` as quantity times price, unrounded. It is null if either input is null."""
    return sales.withColumn("line_total", col("quantity") * col("price"))
