"""Exact deduplication in which frequent texts are removed without being shuffled.

A Misra-Gries summary nominates the frequent digests. Their exact sizes and winners are broadcast,
so all their rows are decided where they are read. The other rows are shuffled as digests. Only
built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    equal_null,
    monotonically_increasing_id,
    sha2,
    struct,
)

from tierlake.llm.groups import find_heavy_hitters, is_in_values
from tierlake.llm.tables import (
    KEY_COLUMNS,
    doc_id,
    apply_keep_flags,
    select_key_and_text,
    materialize,
    text_or_empty,
)
from tierlake.llm.words import lower_ascii

_DIGEST_COLUMN = "text_sha256"


def _text_digest() -> Column:
    return sha2(lower_ascii(text_or_empty()), 256).alias(_DIGEST_COLUMN)


def _resolve_duplicates(
    docs: DataFrame, counters: int | None
) -> tuple[DataFrame, DataFrame]:
    """The winners of at most `counters` frequent digests, and the outcome for every row."""
    # Once stored, a row's number is fixed. It breaks ties between rows that share an id.
    number = monotonically_increasing_id().alias("number")
    digests = materialize(
        select_key_and_text(docs).select(*KEY_COLUMNS, _text_digest(), number),
        "digests",
    )
    is_frequent = is_in_values(
        digests, _DIGEST_COLUMN, find_heavy_hitters(digests, _DIGEST_COLUMN, counters)
    )
    winner = F.max(struct("doc_id", "number"))
    size = count("*")

    frequent = digests.filter(is_frequent)
    winners = frequent.groupBy(_DIGEST_COLUMN).agg(
        winner.alias("winner"), size.alias("group_size")
    )
    group = Window.partitionBy(_DIGEST_COLUMN)
    others = digests.filter(~is_frequent).withColumns(
        {"winner": winner.over(group), "group_size": size.over(group)}
    )
    marks = others.unionByName(frequent.join(broadcast(winners), _DIGEST_COLUMN))
    return winners, marks.withColumn("kept", col("number") == col("winner.number"))


def mark_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """One row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are equal if they are identical after lower-casing A-Z. Of equal texts, the row with the
    largest id is kept. `counters` is the size of the summary and has no bearing on the result.

    A null text equals the empty text, and texts of any length are hashed whole. A null id loses to
    every other. Repeated rows count in the group's size, and exactly one row per group is kept
    even if ids tie. Other columns are ignored, and an empty table gives no rows.
    """
    _, marks = _resolve_duplicates(docs, counters)
    keep_id = col("winner.doc_id").alias("keep_id")
    return marks.select("doc_id", keep_id, "group_size", "kept", _DIGEST_COLUMN)


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """The one row of each group that `mark_exact_duplicates` keeps, with all its columns.

    Copies of frequent texts go in the task that reads them. Only the other losers are looked up.
    """
    winners, marks = _resolve_duplicates(docs, counters)
    champions = broadcast(
        winners.select(_DIGEST_COLUMN, "winner.doc_id").toDF("frequent", "champion")
    )
    has_lost = (col(_DIGEST_COLUMN) == col("frequent")) & ~equal_null(
        "doc_id", "champion"
    )
    rows = docs.select(doc_id(), _text_digest(), struct("*").alias("row"))
    return apply_keep_flags(
        rows.join(champions, has_lost, "left_anti").select("row.*"),
        marks.filter("group_size > 1").join(champions, has_lost, "left_anti"),
    )
