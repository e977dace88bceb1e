"""Data quality rules that determine which rows are rejected and why."""

from __future__ import annotations

import copy
import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    grouping,
    lit,
    size,
    when,
)

from tierlake.operators.dimensions import Dimension, MissingKeys
from tierlake.operators.enrich import enrich, with_line_total
from tierlake.operators.joins import HotKeys
from tierlake.schemas import INGEST_DATE, REJECTION_REASONS, WEIGHT
from tierlake.session import checkpoint


@dataclass(frozen=True)
class ValueRule:
    """Rejects rows for which the SQL `condition` is true. Rows that evaluate to null pass."""

    name: str
    label: str
    condition: str

    def fails(self) -> Column:
        condition = expr(self.condition)
        return condition.isNotNull() & condition


@dataclass(frozen=True)
class ForeignKeyRule:
    """Rejects rows whose foreign key is missing from the named dimension."""

    name: str
    label: str
    dimension: str

    @property
    def flag(self) -> str:
        return f"_listed_{self.name}"

    def fails(self) -> Column:
        return ~col(self.flag)


Rule = ValueRule | ForeignKeyRule

# Each rule has a name used in reports and a label written to the quarantine files.
BAD_QUANTITY = ValueRule("bad_quantity", "quantidade <= 0", "quantity <= 0")
UNKNOWN_CUSTOMER = ForeignKeyRule(
    "unknown_customer", "cliente_id inexistente", "customer"
)
UNKNOWN_PRODUCT = ForeignKeyRule("unknown_product", "produto_id inexistente", "product")
ORDER_RULES = (BAD_QUANTITY, UNKNOWN_CUSTOMER, UNKNOWN_PRODUCT)


def parse_rules(entries: Iterable[Mapping[str, str]]) -> tuple[Rule, ...]:
    """Build rules from mappings with `name`, `label`, and either `condition` or `dimension`."""
    return tuple(
        (ValueRule if "condition" in entry else ForeignKeyRule)(**entry)
        for entry in entries
    )


def is_rejected() -> Column:
    return size(REJECTION_REASONS) > 0


def concat_reasons() -> Column:
    """Join the rejection reasons with `|`. Valid rows get an empty string."""
    return array_join(REJECTION_REASONS, "|")


def failure_counts(rules: Sequence[Rule] = ORDER_RULES) -> list[Column]:
    """Return one aggregate per rule that counts the tagged rows failing it. Counts may overlap."""
    return [
        count_if(array_contains(REJECTION_REASONS, rule.label)).alias(rule.name)
        for rule in rules
    ]


class Validation:
    """Validates a DataFrame against a set of rules and dimensions.

    All outputs share one hot key detection pass, and none of them deduplicates rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        dimensions: Sequence[Dimension] = (),
        rules: Sequence[Rule] = ORDER_RULES,
    ):
        self.rows = rows
        self.rules = rules
        self.dimensions = {dimension.name: dimension for dimension in dimensions}
        self._key_rules = [rule for rule in rules if isinstance(rule, ForeignKeyRule)]
        for rule in self._key_rules:
            if rule.dimension not in self.dimensions:
                raise ValueError(
                    f"Rule {rule.name} needs the dimension {rule.dimension}"
                )
        self.hot_keys = HotKeys(rows, [dimension.key for dimension in dimensions])
        self._missing: dict[str, MissingKeys] = {}

    def of(self, rows: DataFrame) -> Validation:
        """Return a copy that validates derived `rows`, assuming they have similar hot keys."""
        derived = copy.copy(self)
        derived.rows, derived._missing = rows, {}
        return derived

    def precounted(self) -> Validation:
        """Precompute key counts so that rejected rows can be found without shuffling the input.

        If a dimension's keys cannot be broadcast in any form, a single pass counts the rows per key
        and date. This yields the hot keys and the missing keys, which are usually few.
        """
        referenced_dims = (self.dimensions[rule.dimension] for rule in self._key_rules)
        dims_without_bitmaps = (
            dimension
            for dimension in referenced_dims
            if not dimension.has_bitmaps_for(self.rows)
        )
        large_dims = [
            dimension for dimension in dims_without_bitmaps if dimension.has_many_keys
        ]
        if not large_dims:
            return self
        keys = [dimension.key for dimension in self.dimensions.values()]
        grouped = self.rows.groupingSets(
            [[key, INGEST_DATE] for key in keys], *keys, INGEST_DATE
        )
        grouping_key = coalesce(*(when(grouping(key) == 0, key) for key in keys))
        counts_df = checkpoint(
            grouped.agg(count("*").alias("count"), grouping_key.alias("counted_by"))
        )
        counts_by_key = {
            key: counts_df.filter(col("counted_by") == key) for key in keys
        }
        precounted = copy.copy(self)
        precounted.hot_keys = HotKeys(self.rows, keys, counts_by_key)
        precounted._missing = {
            dimension.name: dimension.missing(counts_by_key[dimension.key])
            for dimension in large_dims
        }
        return precounted

    def _marked(self) -> DataFrame:
        flagged_df = self.rows
        key_lookups = self.dimensions | self._missing
        for rule in self._key_rules:
            flagged_df = key_lookups[rule.dimension].mark(
                flagged_df, rule.flag, self.hot_keys
            )
        return flagged_df

    def _fails_any(self) -> Column:
        return reduce(operator.or_, (rule.fails() for rule in self.rules), lit(False))

    def _with_reasons(self, flagged_df: DataFrame) -> DataFrame:
        # Concatenate arrays because concat supports codegen, whereas array_compact does not.
        empty_array = array().cast("array<string>")
        labels = [
            when(rule.fails(), array(lit(rule.label))).otherwise(empty_array)
            for rule in self.rules
        ]
        flag_cols = [rule.flag for rule in self._key_rules]
        return flagged_df.withColumn(
            REJECTION_REASONS, concat(empty_array, *labels)
        ).drop(*flag_cols)

    def tagged(self) -> DataFrame:
        """Return every row exactly once, with its failed rules' labels in `rejection_reasons`."""
        return self._with_reasons(self._marked())

    def rejected(self) -> DataFrame:
        return self._with_reasons(self._marked().filter(self._fails_any()))

    def valid(self) -> DataFrame:
        return self._marked().filter(~self._fails_any()).select(self.rows.columns)

    def _enriched(self, dimensions: Sequence[Dimension]) -> DataFrame:
        # The inner joins already enforce the foreign keys. The bitmap pre-filter only avoids
        # shuffling rows that the join with a large dimension would drop anyway.
        df = self.rows
        for rule in self.rules:
            if isinstance(rule, ValueRule):
                df = df.filter(~rule.fails())
            elif (dimension := self.dimensions[rule.dimension]).has_bitmaps_for(df):
                df = dimension.mark(df, rule.flag).filter(~rule.fails()).drop(rule.flag)
        unchecked_dims = self.dimensions.keys() - {
            rule.dimension for rule in self._key_rules
        }
        return enrich(df, dimensions, "inner", self.hot_keys, optional=unchecked_dims)

    def sales(self) -> DataFrame:
        """Return the Silver rows: valid orders enriched with dimension attributes and line totals.

        A key that appears twice in a snapshot produces two rows. An unmatched key that no rule
        checks produces one row with null attributes.
        """
        return with_line_total(self._enriched(list(self.dimensions.values())))

    def weighted_sales(self) -> DataFrame:
        """Return sales for aggregation, with no line totals and a `weight` in place of join fan-out.

        Otherwise, a key that is frequent in the orders and duplicated in a snapshot would produce
        a row for every matching pair, only for the aggregation to collapse them again.
        """
        dims_by_count_col = {
            f"_n_{name}": dimension for name, dimension in self.dimensions.items()
        }
        sales_df = self._enriched(
            [dimension.counted(name) for name, dimension in dims_by_count_col.items()]
        )
        weight = math.prod(
            (coalesce(name, lit(1)) for name in dims_by_count_col), start=lit(1)
        )
        return sales_df.withColumn(WEIGHT, weight).drop(*dims_by_count_col)
