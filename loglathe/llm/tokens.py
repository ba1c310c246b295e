"""Map-side token counting and encoding, with pre-token caching to avoid repeating BPE merges.

A byte-level BPE tokenizer never merges across pre-token boundaries, and a small set of pre-tokens
makes up most of a corpus. Counting uses a two-tier lookup: a compact broadcast table of frequent
pre-tokens, then a bounded cache in each Python worker. The tokenizer only runs when both miss.
Pre-tokens are never shuffled.
"""

import json
import os
import string
import struct
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from loglathe.llm.batches import (
    apply_batch_udf,
    to_binary_array,
    flatten_bytes,
    group_sums,
    slice_batches,
    hash_spans,
)
from loglathe.llm.steps import with_struct_fields

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4
CACHE_GENERATION = 200_000
MAX_CACHED_BYTES = 48
TABLE_ENTRIES = 1 << 17
SAMPLE_DOCUMENTS = 16_000
SAMPLE_TASKS = 4
# Below this code point, letter classification is stable across recent Unicode versions.
SETTLED_LETTERS = 0x0500
# Byte-to-Unicode mapping of byte-level BPE: space and non-printable bytes map to code points from U+0100 up.
INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
ALPHABET = [
    0x100 + INVISIBLE_BYTES.index(byte) if byte in INVISIBLE_BYTES else byte
    for byte in range(256)
]


class CachingEncoder:
    """Tokenizer with a pre-token cache. Once broadcast, each Python worker reuses one instance across tasks."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or config["model"].get("dropout")
            or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            != ("ByteLevel", False)
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                "pre-tokens can be looked up only for plain byte-level BPE tokenizers"
            )
        self._definition = tokenizer_json
        self._tokenizer = None
        self._has_added_words = any(
            token["content"].replace(" ", "a").isalpha() for token in added_tokens
        )
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._opens, self._closes = _boundary_tables(
            "".join(token["content"] for token in added_tokens)
        )

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokenize a batch and return its bytes, the pre-token byte offsets, and each text's offset into those.

        Texts are only split at guaranteed boundaries. Pre-tokens that stay joined, as in "it's", are
        looked up as a single key and produce the same token ids.
        """
        data, text_offsets = flatten_bytes(texts)
        start_levels = np.frombuffer(data.tobytes().translate(self._opens), np.uint8)
        candidates = np.flatnonzero(start_levels[2:] != 0) + 2
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            candidates[
                self._closes[data[candidates - 2], data[candidates - 1]]
                >= start_levels[candidates]
            ]
        ] = True
        is_boundary[text_offsets] = True
        pretoken_offsets = np.flatnonzero(is_boundary)
        return data, pretoken_offsets, np.searchsorted(pretoken_offsets, text_offsets)

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, packed as little-endian 32-bit integers."""
        dict_array = pretokens.dictionary_encode()
        unique_pretokens = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._recent) >= CACHE_GENERATION:
            self._recent, self._older = {}, self._recent
        token_ids = list(map(self._recent.get, unique_pretokens))
        cache_misses = [i for i, ids in enumerate(token_ids) if ids is None]
        for i in cache_misses:
            pretoken = unique_pretokens[i]
            token_ids[i] = self._older.pop(pretoken, None) or self._tokenize(pretoken)
            if len(pretoken) <= MAX_CACHED_BYTES:
                self._recent[pretoken] = token_ids[i]
        return pa.array(token_ids, pa.binary()).take(dict_array.indices)

    def _tokenize(self, pretoken: bytes) -> bytes:
        """Tokenize a cache miss. A plain word is always a single pre-token, so it goes directly to the BPE model."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_padding()
            self._tokenizer.no_truncation()
        text = pretoken.decode(errors="replace")
        word = text.removeprefix(" ")
        if (
            word.isalpha()
            and ord(max(word)) < SETTLED_LETTERS
            and not self._has_added_words
        ):
            ids = [
                token.id
                for token in self._tokenizer.model.tokenize(
                    pretoken.decode("latin-1").translate(ALPHABET)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def _boundary_tables(special_token_chars: str) -> tuple[bytes, np.ndarray]:
    """Build the start-level and end-level lookup tables used to detect pre-token boundaries.

    The start level depends on the byte after a position, and the end level on the two bytes before it.
    A position is a boundary if its start level is nonzero and its end level is at least as high.

    Whitespace (level 1) starts a pre-token after any non-whitespace, and ASCII punctuation (level 2) after
    a letter or digit. Characters in ``special_token_chars`` never start one.
    """
    start_levels = np.zeros(256, np.uint8)
    end_levels = np.ones((256, 256), np.uint8)
    (
        start_levels[list(b" \t\n\r")],
        start_levels[list(string.punctuation.encode())],
        start_levels[list(special_token_chars.encode())],
    ) = (1, 2, 0)
    for char in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
        is_space = char.isspace() or char == "\N{MONGOLIAN VOWEL SEPARATOR}"
        if is_space or (char.isalnum() and ord(char) < SETTLED_LETTERS):
            *leading_bytes, last_byte = char.encode()
            end_levels[
                leading_bytes[-1] if leading_bytes else slice(None), last_byte
            ] = (0 if is_space else 2)
    return start_levels.tobytes(), end_levels


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast[CachingEncoder]:
    """Broadcast an encoder loaded from a ``tokenizers`` file (default: ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``)."""
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(CachingEncoder(path.read_text("utf-8")))


class TokenCountTable:
    """Hash table of token counts keyed by 64-bit pre-token hash, using nine bytes per slot.

    Each key has two candidate slots. If both are occupied, the key is skipped and falls back to the worker caches.
    """

    def __init__(self, hashes: np.ndarray, token_counts: np.ndarray):
        """Build the table. ``hashes`` must be sorted by descending frequency."""
        num_slots = 2 << len(hashes).bit_length()
        self._hashes = np.zeros(num_slots, np.uint64)
        self._lengths = np.zeros(num_slots, np.uint8)
        for shift in (0, 32):
            slots, first_idx = np.unique(self._slots(hashes, shift), return_index=True)
            is_free = self._lengths[slots] == 0
            self._hashes[slots[is_free]], self._lengths[slots[is_free]] = (
                hashes[first_idx[is_free]],
                token_counts[first_idx[is_free]],
            )
            hashes = np.delete(hashes, first_idx[is_free])
            token_counts = np.delete(token_counts, first_idx[is_free])

    def _slots(self, hashes: np.ndarray, shift: int) -> np.ndarray:
        return (hashes >> shift).view(np.int64) & len(self._hashes) - 1

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each pre-token hash, or 0 if it is not in the table."""
        slots = self._slots(hashes, 0)
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        slots[misses] = self._slots(hashes[misses], 32)
        return (self._lengths[slots] * (self._hashes[slots] == hashes)).astype(np.int64)


def build_token_count_table(
    docs: DataFrame, encoder: Broadcast[CachingEncoder], entries: int
) -> TokenCountTable:
    """Build a lookup table of at most ``entries`` frequent pre-tokens.

    The table only affects performance, not results, so a sample of about ``SAMPLE_DOCUMENTS`` texts is
    enough. Each of the ``SAMPLE_TASKS`` tasks returns its most frequent pre-tokens.
    """

    def count_frequent_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in slice_batches(batches, 4 << 20):
            pretokens = to_binary_array(*encoder.value.split(batch["text"])[:2])
            batch_counts = pretokens.filter(
                pc.less_equal(pc.binary_length(pretokens), MAX_CACHED_BYTES)
            ).value_counts()
            counts.update(
                dict(
                    zip(
                        *(
                            field.to_numpy(zero_copy_only=False).tolist()
                            for field in batch_counts.flatten()
                        )
                    )
                )
            )
            if len(counts) > 2 * entries:
                counts = Counter(dict(counts.most_common(entries)))
        top_counts = {
            pretoken: count
            for pretoken, count in counts.most_common(entries)
            if count > 1
        }
        pretokens = pa.array(top_counts, pa.binary())
        data, offsets = flatten_bytes(pretokens)
        hashes = hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64)
        token_counts = (
            pc.binary_length(encoder.value.encode(pretokens)).to_numpy() // ID_BYTES
        )
        yield pa.record_batch(
            {
                "hash": hashes,
                "length": token_counts,
                "count": pa.array(top_counts.values(), pa.int64()),
            }
        )

    sample_df = docs.select("text").sample(
        min(SAMPLE_DOCUMENTS / max(docs.count(), 1), 1.0), seed=0
    )
    partial_counts = (
        sample_df.repartition(SAMPLE_TASKS)
        .mapInArrow(count_frequent_pretokens, "hash long, length int, count long")
        .toArrow()
    )
    total_counts = partial_counts.group_by(["hash", "length"]).aggregate(
        [("count", "sum")]
    )
    top_entries = total_counts.sort_by([("count_sum", "descending")]).slice(0, entries)
    return TokenCountTable(
        top_entries["hash"].to_numpy().view(np.uint64), top_entries["length"].to_numpy()
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    table_entries: int = TABLE_ENTRIES,
) -> DataFrame:
    """Add an ``n_tokens`` column with the number of tokens in the full text, or 0 for null text.

    No special tokens are added and no truncation or padding is applied. A special token that appears in
    the text counts as one token. Rows are counted independently, regardless of their id.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    count_table = docs.sparkSession.sparkContext.broadcast(
        build_token_count_table(docs, encoder, table_entries)
    )

    def count_batch_tokens(batch: pa.RecordBatch) -> dict:
        data, pretoken_offsets, text_offsets = encoder.value.split(batch["text"])
        token_counts = count_table.value.lookup(
            hash_spans(data, pretoken_offsets[:-1], pretoken_offsets[1:])
        )
        misses = np.flatnonzero(token_counts == 0)
        encoded = encoder.value.encode(
            to_binary_array(data, pretoken_offsets).take(misses)
        )
        token_counts[misses] = pc.binary_length(encoded).to_numpy() // ID_BYTES
        return {"n_tokens": group_sums(token_counts, text_offsets)}

    return with_struct_fields(
        docs, apply_batch_udf(count_batch_tokens, "n_tokens long", text=col("text"))
    )
