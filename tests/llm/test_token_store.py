from __future__ import annotations

from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import NO_COALESCE_CONF, documents, edge_case_rows, generate_text
from tests.support import to_multiset, get_physical_plan
from tierlake.llm.queries import get_tokenizer_path
from tierlake.llm.token_encoder import CachedEncoder
from tierlake.llm.token_store import StorageLayout, TokenStore
from tierlake.session import temporary_settings

TEXT_FRAGMENTS = [
    *"aZs'1. \n\t\x00\x1c\x85\xa0é 　語\U0001f600",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        Path(get_tokenizer_path()).with_name(request.param).read_text("utf-8")
    )
    return CachedEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert encoder.encode(pa.array(texts), 7).to_pylist() == expected


def test_round_trip_returns_tokens_in_doc_id_order_with_offsets(spark, tmp_path):
    rows = [
        (n * 37 % 301, generate_text(n, n % 50, "bb")) for n in range(300)
    ] + edge_case_rows()
    store = TokenStore(spark, str(tmp_path / "my tokens"))
    with temporary_settings(spark, NO_COALESCE_CONF):
        store.write(documents(spark, rows), get_tokenizer_path())
    actual = store.read().orderBy("start").collect()

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = [
        (n, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])
        for n, t in rows
    ]
    assert to_multiset((row.doc_id, row.token_ids) for row in actual) == to_multiset(
        expected
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])] and store.shards().count() > 1
    end_offsets = accumulate(len(row.token_ids) for row in actual)
    assert [row.start + row.n_tokens for row in actual] == list(end_offsets)


@pytest.mark.parametrize(
    ("dictionary", "encoding"),
    [(True, "RLE_DICTIONARY"), (False, "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, dictionary, encoding
):
    store = TokenStore(spark, str(tmp_path))
    layout = StorageLayout(row_group_bytes=64_000, page_rows=20, dictionary=dictionary)
    docs_df = documents(spark, [(n, generate_text(n, 80)) for n in range(900)])
    store.write(docs_df, get_tokenizer_path(), 0, layout)
    metadata = pq.read_metadata(next(Path(store.tokens_path).glob("*.parquet")))
    id_chunk, *_, token_chunk = map(
        metadata.row_group(0).column, range(metadata.num_columns)
    )
    assert (
        metadata.num_row_groups > 1
        and id_chunk.has_column_index
        and token_chunk.has_offset_index
    )
    assert (
        "DELTA_BINARY_PACKED" in id_chunk.encodings
        and encoding in token_chunk.encodings
    )

    filtered_df = store.read().filter("doc_id = 555")
    assert "EqualTo(doc_id,555)" in get_physical_plan(filtered_df)
    assert "token_ids" not in get_physical_plan(filtered_df.select("start", "n_tokens"))
    decode = Tokenizer.from_file(get_tokenizer_path()).decode
    assert decode(filtered_df.first().token_ids[:-1]) == generate_text(555, 80)


def test_empty_input_creates_empty_store_that_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), get_tokenizer_path())
    assert store.read().collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store.write(documents(spark, [(1, "text")]), get_tokenizer_path())
