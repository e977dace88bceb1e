"""Synthetic text, edge-case rows and pure-Python reference helpers shared by the corpus tests."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ta", "ki", "mo", "nu", "ra", "shi", "ko", "e", "yu", "ha"],
    "bb": ["sch", "ein", "ung", "ber", "ü", "keit", "zu", "ach", "st", "en"],
    "cc": ["ción", "que", "ñ", "ado", "os", "ll", "í", "mente", "ez", "ga"],
}

# Disable AQE partition coalescing so that small tables span multiple tasks, as large ones do.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Column names that the jobs use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "text_hash",
        "size",
        "score",
        "kept",
        "start",
        "rank",
        "count",
        "draw",
        "weight",
    ),
    *(
        "node",
        "digest",
        "payload",
        "repeats",
        "toxic",
        "shard",
        "_salt",
        "_right_doc_id",
        "a.b",
    ),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], add_conflicts: bool = True
) -> DataFrame:
    """Build a DataFrame from (id, text[, lang[, source]]), with conflicting columns by default."""
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows])
    return with_conflicting_columns(docs) if add_conflicts else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return edge-case (id, text) rows.

    Covers null, empty, punctuation-only and very long texts; null, extreme and duplicate ids; and
    fully duplicated rows.
    """
    duplicate_row = (first_id + 6, generate_text("repeated", 90))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n!?"),
        (first_id + 3, generate_text("long", 60_000)),
        (first_id + 4, "x" * 70_000),
        (first_id + 5, "İstanbul ÉCOLE \U0001f600 nul\x00byte end"),
        duplicate_row,
        duplicate_row,
        (first_id + 7, generate_text("one text of a shared id", 90)),
        (first_id + 7, generate_text("another text of that id", 90)),
        (None, generate_text("no id", 90)),
        (None, None),
        (-(2**63), generate_text("smallest id", 20)),
        (2**63 - 1, generate_text("largest id", 20)),
    ]


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def has_python_udf(plan: str) -> bool:
    return bool(re.search("Python|Pandas|InArrow", plan))
