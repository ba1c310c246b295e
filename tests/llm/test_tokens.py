import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglathe.llm import tokens
from loglathe.llm.batches import to_binary_array, mix_hashes
from loglathe.plans.inspection import physical_plan
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import load_public_tokenizer
from tests.llm.corpora import create_docs_df, edge_case_texts, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0 ᠎　'.,!|<aZ1é²ж語😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "word",
]


def read_tokenizer_definition(filename: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")


@pytest.fixture(scope="module")
def tokenizer():
    return load_public_tokenizer()


@pytest.fixture(scope="module")
def encoder():
    return tokens.CachingEncoder(read_tokenizer_definition(tokens.DEFAULT_TOKENIZER))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=30
        ).map("".join),
        max_size=4,
    )
)
def test_pretoken_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    data, pretoken_offsets, doc_offsets = encoder.split(pa.array(texts, pa.string()))
    encoded = encoder.encode(to_binary_array(data, pretoken_offsets)).to_pylist()
    for text, start, end in zip(texts, doc_offsets, doc_offsets[1:]):
        token_ids = np.frombuffer(b"".join(encoded[start:end]), "<u4").tolist()
        assert token_ids == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "table_entries, cached", [(0, 1), (50, 100), (100_000, 100_000)]
)
def test_counts_are_independent_of_lookup_table_and_cache_sizes(
    spark, monkeypatch, tokenizer, table_entries, cached
):
    monkeypatch.setattr(tokens, "CACHE_GENERATION", cached)
    rows = [
        *edge_case_texts().items(),
        (None, "".join(EDGE_CASE_FRAGMENTS)),
        (1, "it's <|endoftext|>"),
        (1, "it's <|endoftext|>"),
    ]
    result_df = tokens.count_tokens(
        with_conflicting_columns(create_docs_df(spark, rows)),
        table_entries=table_entries,
    )
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)), "mine")
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "n_tokens", "tokens"), expected)


def test_count_tokens_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in physical_plan(
        tokens.count_tokens(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )


def test_lookup_table_has_high_hit_rate_and_no_incorrect_counts():
    hashes = mix_hashes(np.arange(1, 20_001))
    token_counts = np.arange(20_000) % 40 + 1
    actual = tokens.TokenCountTable(hashes[:10_000], token_counts[:10_000]).lookup(
        hashes
    )
    assert np.mean(actual[:10_000] > 0) > 0.95 and not actual[10_000:].any()
    assert ((actual == 0) | (actual == token_counts)).all()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.CachingEncoder(read_tokenizer_definition("word_bpe_49k.json"))
