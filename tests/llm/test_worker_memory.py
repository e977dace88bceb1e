from __future__ import annotations

import gc
import tracemalloc

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from tests.llm.support import documents, generate_text
from tests.support import to_multiset, get_physical_plan
from tierlake.llm.bag_minhash import ShingleBags
from tierlake.llm.language import LanguageModel, SuffixAutomaton
from tierlake.llm.queries import get_tokenizer_path
from tierlake.llm.tables import materialize
from tierlake.llm.tasks import map_partitions
from tierlake.llm.token_encoder import CachedEncoder
from tierlake.llm.token_store import TokenStore


def test_reused_workers_release_tokenizer(spark, tmp_path):
    docs_df = documents(spark, [(n, generate_text(n, 20)) for n in range(20)])
    TokenStore(spark, str(tmp_path)).write(docs_df, get_tokenizer_path())

    def count_live_encoders(batches):
        for _ in batches:
            yield {
                "held": [sum(type(obj) is CachedEncoder for obj in gc.get_objects())]
            }

    num_tasks = 4 * spark.sparkContext.defaultParallelism
    counts_df = map_partitions(
        spark.range(num_tasks, numPartitions=num_tasks),
        count_live_encoders,
        "held long",
    )
    assert to_multiset(counts_df) == {(0,): num_tasks}


def test_identified_documents_are_read_without_python_workers(spark):
    rows = [(1, "the cat"), (1, "the cat"), (1, "123"), (None, "a cat"), (None, None)]
    model = LanguageModel({"en": b"the cat sat on a mat"})
    identified_df = model.keep_identified(documents(spark, rows))
    assert "Python" not in get_physical_plan(identified_df)
    assert to_multiset(identified_df.select("doc_id", "text")) == {
        (1, "the cat"): 2,
        (None, "a cat"): 1,
    }


def test_reused_workers_release_language_automata(spark):
    docs_df = documents(spark, [(n, generate_text(n, 20)) for n in range(20)])
    LanguageModel({"en": b"the cat sat on a mat"}).identify(docs_df).collect()

    def count_live_automata(batches):
        for _ in batches:
            yield {
                "held": [sum(type(obj) is SuffixAutomaton for obj in gc.get_objects())]
            }

    num_tasks = 4 * spark.sparkContext.defaultParallelism
    counts_df = map_partitions(
        spark.range(num_tasks, numPartitions=num_tasks),
        count_live_automata,
        "held long",
    )
    assert to_multiset(counts_df) == {(0,): num_tasks}


def test_worker_batches_are_limited_to_about_one_megabyte(spark):
    def count_batch_rows(batches):
        for batch in batches:
            yield {"texts": [batch.num_rows]}

    texts_df = spark.range(400, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    batch_sizes_df = materialize(
        map_partitions(texts_df, count_batch_rows, "texts long"), "batches"
    )
    counts = [row.texts for row in batch_sizes_df.collect()]
    assert sum(counts) == 400 and max(counts) <= 110


def test_default_vocabulary_encoder_retains_under_45_mib():
    tokenizer_json = Tokenizer.from_file(get_tokenizer_path()).to_str()
    tracemalloc.start()
    encoder = CachedEncoder(tokenizer_json)
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 45 * 2**20
    assert encoder.encode(pa.array([""]), 0).to_pylist() == [[0]]


@pytest.mark.parametrize("largest", [254, 255, 65_534, 65_535, 65_536])
def test_encoder_cache_preserves_max_token_id(largest):
    encoder = CachedEncoder(Tokenizer(WordLevel({"a": 1, "b": largest}, "a")).to_str())
    for _ in range(2):
        assert encoder.encode(pa.array(["b", "a"]), 0).to_pylist() == [
            [largest, 0],
            [1, 0],
        ]


def test_similarity_matrix_peak_memory_is_under_twice_its_size():
    bags = ShingleBags(pa.array([f"one two three {n}" for n in range(1000)]), 1)
    tracemalloc.start()
    matrix = bags.similarity_matrix()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * matrix.nbytes and matrix[0, 1] == 3 / 5
