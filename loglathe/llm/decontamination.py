"""Detect benchmark contamination in training text, allowing for token substitutions.

A spaced seed hashes the tokens at the 1 positions of a mask and ignores those at the 0 positions. The
masks are chosen so that, wherever the allowed substitutions fall in a window, at least one mask placement
avoids all of them. Joining on seeds therefore has no false negatives, and only the windows around a seed
hit are compared token by token. This module uses only built-in Spark functions.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loglathe.functions.text import tokenize
from loglathe.llm.steps import attach, columns_of, stored, with_struct_fields

# Each indexed seed carries at most 63 token hashes, so this caps the broadcast at about 150 MB.
MAX_BROADCAST_SEEDS = 250_000
# For a larger index, document seeds are prefiltered with a bitmap of this many 64-bit words.
FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class MatchConfig:
    """Defines an overlap as a ``window`` of aligned tokens with at most ``substitutions`` mismatches.

    A shorter benchmark item, down to ``min_item_tokens``, is treated as a single window. Its missing
    tokens count against the allowed substitutions, so the shortest items must match exactly.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")
    min_item_tokens: int = 8

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has up to 32 tokens, and more than it has substitutions"
            )
        if not all(mask.startswith("1") and mask.endswith("1") for mask in self.masks):
            raise ValueError("a mask starts and ends with a 1")
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"these masks would miss a window with substitutions at {mismatches}"
                )
        if self.shortest < min(map(len, self.masks)):
            raise ValueError(
                f"these masks would miss an item of {self.shortest} tokens"
            )

    @property
    def shortest(self) -> int:
        """The minimum number of tokens in an overlap."""
        return min(self.min_item_tokens, self.window)

    @property
    def lead(self) -> int:
        """The maximum number of tokens by which a window can start before its seed."""
        return self.window - min(map(len, self.masks))

    @property
    def surroundings(self) -> range:
        """The token offsets, relative to a seed, covered by the windows around it."""
        return range(-self.lead, self.window)


def _token_at(offset: int) -> Column:
    return get("tokens", col("at") + offset)


def _generate_seeds(
    texts: DataFrame, config: MatchConfig, *kept: Column | str
) -> DataFrame:
    """Return one row per mask and token position ``at``, with its ``seed`` and the text's hashed ``tokens``."""
    tokenized = texts.select(
        *kept,
        transform(tokenize("text"), lambda token: xxhash64(token)).alias("tokens"),
    )
    last_position = size("tokens") - config.window + config.lead
    positions = when(size("tokens") >= config.shortest, sequence(lit(0), last_position))
    seeds = [
        xxhash64(
            lit(mask_id),
            *(_token_at(offset) for offset, bit in enumerate(mask) if bit == "1"),
        )
        for mask_id, mask in enumerate(config.masks)
    ]
    return tokenized.withColumn("at", explode(positions)).withColumn(
        "seed", explode(array(*seeds))
    )


def _extract_seed_context(
    seeds: DataFrame, config: MatchConfig, side: str
) -> DataFrame:
    """Replace the full token array with the context tokens around each seed."""
    context = array(*map(_token_at, config.surroundings))
    columns = {
        f"{side}_at": col("at"),
        f"{side}_size": size("tokens"),
        f"{side}_tokens": context,
    }
    return seeds.withColumns(columns).drop("tokens", "at")


def _join_seeds(
    doc_seeds: DataFrame, index: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join document seeds to the benchmark index, broadcasting or prefiltering to avoid shuffling non-matches."""
    if index.count() <= MAX_BROADCAST_SEEDS:
        return _extract_seed_context(
            doc_seeds.join(broadcast(index), "seed"), config, "doc"
        )
    word_index = pmod(shiftright("seed", 6), lit(FILTER_WORDS))
    bit_mask = expr("shiftleft(1L, int(seed & 63))")
    bitmap = index.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    is_set = (word_index == col("word")) & (col("bits").bitwiseAND(bit_mask) != 0)
    return _extract_seed_context(
        doc_seeds.join(broadcast(bitmap), is_set, "left_semi"), config, "doc"
    ).join(index, "seed")


def _document_key_columns() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find every document window that overlaps a window of a benchmark item (``item_id``, ``text``).

    Tokens are lowercased runs of letters and numbers, so matching ignores case, punctuation and spacing.
    Null texts and texts shorter than ``config.shortest`` never match. Returns distinct rows of
    ``doc_id``, ``text_hash`` (which distinguishes texts that share an id), ``item_id``, the token positions
    ``doc_start`` and ``item_start``, and ``substitutions``.
    """
    items = benchmark.select("item_id", "text").distinct()
    index = stored(
        _extract_seed_context(_generate_seeds(items, config, "item_id"), config, "item")
    )
    doc_seeds = _generate_seeds(
        docs,
        config,
        *(column.alias(name) for name, column in _document_key_columns().items()),
    )
    token_matches = zip_with(
        "doc_tokens",
        "item_tokens",
        lambda doc_token, item_token: doc_token == item_token,
    )
    hits = (
        _join_seeds(doc_seeds, index, config)
        .withColumn("agreeing", token_matches)
        .drop("doc_tokens", "item_tokens", "seed")
    )
    # Materializing the few hits keeps the generated loop over all tokens small enough for the JVM to compile.
    windows = stored(hits).withColumn(
        "shift", explode(sequence(lit(0), lit(config.lead)))
    )
    length = least("item_size", lit(config.window))
    for side in ("doc", "item"):
        start = col(f"{side}_at") - config.lead + col("shift")
        in_bounds = start.between(0, col(f"{side}_size") - length)
        windows = windows.filter(in_bounds).withColumn(f"{side}_start", start)
    match_count = size(
        F.filter(
            F.slice("agreeing", col("shift") + 1, length), lambda is_match: is_match
        )
    )
    overlaps = windows.filter(
        match_count >= least(length, lit(config.window - config.substitutions))
    ).select(
        *_document_key_columns(),
        "item_id",
        "doc_start",
        "item_start",
        (length - match_count).alias("substitutions"),
    )
    return stored(overlaps.distinct())


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated`` and the counts of overlapping items (``n_items``) and document windows (``n_windows``).

    Each row is evaluated on its own text, regardless of its id.
    """
    counts = (
        find_overlaps(docs, benchmark, config)
        .groupBy(*_document_key_columns())
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            count_distinct("doc_start").alias("n_windows"),
        )
    )
    joined, matched = attach(docs, stored(counts), _document_key_columns())
    count_columns = (
        coalesce(matched[name], lit(0)).alias(name) for name in ("n_items", "n_windows")
    )
    return with_struct_fields(
        joined,
        struct(matched.isNotNull().alias("contaminated"), *count_columns),
        keep=docs,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that overlap any benchmark item."""
    contaminated_keys = stored(
        find_overlaps(docs, benchmark, config)
        .select(*_document_key_columns())
        .distinct()
    )
    joined, matched = attach(docs, contaminated_keys, _document_key_columns())
    return joined.filter(matched.isNull()).select(*columns_of(docs))
