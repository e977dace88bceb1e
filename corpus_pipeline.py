"""Pipeline that turns raw documents into token ids for training.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR contains `documents.parquet` and `benchmark.parquet`; the token store is written to OUTPUT.
Each stage takes the Spark session, the previous stage's output, and DATA_DIR.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tierlake.llm.contamination import drop_contaminated
from tierlake.llm.language import LanguageModel
from tierlake.llm.mixing import SourceMixer, assign_cyclic_weights
from tierlake.llm.near_duplicates import drop_near_duplicates
from tierlake.llm.queries import SOURCE_WEIGHTS, token_checksums, get_tokenizer_path
from tierlake.llm.tables import read_table, workspace
from tierlake.llm.token_store import TokenStore
from tierlake.session import build_session, make_scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the `lang` labels and drop texts that clearly match no language.

    Texts that are null, empty or contain no letters are dropped. Unlabeled texts are classified
    like any other. If no row has a label, the model has no languages and every row is dropped.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each cluster of exact or near duplicates to one row with the smallest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, preserving its id, to match the source weights."""
    return SourceMixer(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token ids for all rows, including duplicates; return each row's offset and checksum."""
    store = TokenStore(spark, output or make_scratch_path(spark, "tokens"))
    store.write(docs, get_tokenizer_path())
    return token_checksums(store)


STAGES = [
    ("identify_languages", identify_languages),
    ("remove_near_duplicates", remove_near_duplicates),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as the next stage's input.

    Every stage except the last preserves all columns regardless of name, operates on whole texts,
    and returns an empty table for empty input. If `output` is omitted, the tokens are written to
    the shared checkpoint directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, write_stage) = STAGES
    with workspace(spark, "corpus") as work:
        for name, stage in filter_stages:
            docs = work.store(stage(spark, docs, sf_dir), name)
        return write_stage(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token store")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    run(spark, args.data_dir, output=args.output)
    TokenStore(spark, args.output).shards().orderBy("shard").show()


if __name__ == "__main__":
    main()
