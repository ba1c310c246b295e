"""Score document quality with a sparse rule ensemble over full-text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from loglathe.llm.batches import (
    TokenizedBatch,
    apply_batch_udf,
    changes,
    distinct_per_group,
    group_sums,
    hash_ngrams,
)
from loglathe.llm.rules import RuleEnsemble, fit_rule_ensemble
from loglathe.llm.steps import stored, with_struct_fields

# Each character class yields one statistic: the fraction of a text's bytes in that class.
CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": ".,;:?'\"()-",
    "symbol_share": "!#$%&*+/<=>@[\\]^_`{|}~",
    "line_break_share": "\n",
}
STATISTICS = (
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "stutter_share",
    "repeated_trigram_share",
    *CHARACTER_CLASSES,
)
MAX_TRAINING_ROWS = 50_000


def _compute_batch_statistics(batch: pa.RecordBatch) -> dict:
    words = TokenizedBatch(batch["text"])
    hashes = words.hashes()
    lengths = words.ends - words.starts
    trigram_starts = np.flatnonzero(words.opens_run(3))
    trigram_offsets = np.searchsorted(trigram_starts, words.bounds)
    _, distinct_trigram_offsets = distinct_per_group(
        hash_ngrams(hashes, trigram_starts, 3), trigram_offsets
    )
    totals = {
        "mean_word_bytes": group_sums(lengths, words.bounds),
        "short_word_share": group_sums(lengths <= 3, words.bounds),
        "distinct_word_share": np.diff(distinct_per_group(hashes, words.bounds)[1]),
        "stutter_share": group_sums(~changes(hashes, words.text_no), words.bounds),
        "repeated_trigram_share": np.diff(trigram_offsets - distinct_trigram_offsets),
    }
    stats = {"n_words": words.counts.astype(float)}
    stats |= {
        name: total / np.maximum(words.counts, 1) for name, total in totals.items()
    }

    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), start=1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(class_lookup.tobytes()), np.uint8
    )
    for class_id, name in enumerate(CHARACTER_CLASSES, start=1):
        count = np.diff(
            np.searchsorted(np.flatnonzero(byte_classes == class_id), words.byte_bounds)
        )
        stats[name] = count / np.maximum(np.diff(words.byte_bounds), 1)
    return stats


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``STATISTICS``, which are language-agnostic (no word lists) and 0 for null or empty text."""
    return apply_batch_udf(
        _compute_batch_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
        text=text,
    )


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Fit a rule ensemble that predicts ``labels.quality`` (0 or 1), using at most ``max_rows`` labelled documents.

    Documents are sampled by a hash of ``doc_id``, so the model does not depend on partitioning. Labels that
    are null, conflicting or have no matching document are ignored. With no valid labels, every score is 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    valid_labels = valid_labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = stored(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features = examples.select(
        "doc_id", "label", text_statistics(col("text")).alias("statistics")
    )
    deduplicated = features.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    sample = (
        deduplicated.select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_rule_ensemble(
        {name: sample[name].to_numpy() for name in STATISTICS},
        sample["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability of high quality. It depends only on the text; null is treated as empty."""
    return with_struct_fields(
        docs, struct(model.probability(text_statistics(col("text"))).alias("score"))
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``min_score``."""
    return docs.filter(model.probability(text_statistics(col("text"))) >= min_score)
