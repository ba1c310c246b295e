"""Equi-joins for a left side that may be skewed toward a few join keys or the null key.

All strategies return the same result as a plain join; they differ only in how the work is distributed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, explode, lit, sequence

from loglathe.functions.numbers import row_salt
from loglathe.operators.keys import null_safe_join
from loglathe.operators.skew import find_skewed_keys
from loglathe.plans.inspection import estimated_bytes, fits_broadcast
from loglathe.plans.reuse import materialize_stats
from loglathe.plans.settings import get_parallelism

SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
MAX_HASH_PARTITION_BYTES = 64 << 20


def _validate_join_type(how: str) -> None:
    if how not in SUPPORTED_JOIN_TYPES:
        raise ValueError(
            f"how must be one of {', '.join(SUPPORTED_JOIN_TYPES)}, not {how!r}"
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key. Either side may be of any size.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled and skewed keys are salted.
    ``sample_of`` is an optional DataFrame with the same skewed keys that is cheaper to scan than ``rows``.
    """
    _validate_join_type(how)
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(
        rows,
        table,
        keys,
        how,
        find_skewed_keys(rows if sample_of is None else sample_of, keys),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: DataFrame | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Join by salting each skewed key's left rows and replicating its right rows to every salt bucket.

    ``heavy`` is an optional precomputed result of ``find_skewed_keys``, and ``hint`` an optional Spark join hint.
    """

    def apply_hint(df: DataFrame) -> DataFrame:
        return df.hint(hint) if hint else df

    _validate_join_type(how)
    heavy = find_skewed_keys(left, keys) if heavy is None else heavy
    if heavy.isEmpty():
        return left.join(apply_hint(right), list(keys), how)
    heavy = broadcast(heavy.withColumnRenamed("salts", "_salts"))
    num_salts = coalesce("_salts", lit(1))
    salted_df = null_safe_join(left, heavy, keys, "left").withColumn(
        "_salt", row_salt(left, num_salts)
    )
    replicated_df = right.join(heavy, list(keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(apply_hint(replicated_df.drop("_salts")), [*keys, "_salt"], how)
        .drop("_salt")
    )


def isolated_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join for skewed keys and a regular join for the remaining keys.

    Skewed rows are never shuffled, at the cost of scanning ``left`` twice. Falls back to a salted
    join if the matching right rows are too large to broadcast.
    """
    _validate_join_type(how)
    skewed_keys_df = find_skewed_keys(left, keys)
    broadcast_keys_df = broadcast(skewed_keys_df.select(*keys))
    skewed_right_df = materialize_stats(
        right.join(broadcast_keys_df, list(keys), "left_semi")
    )
    if not fits_broadcast(skewed_right_df):
        return salted_join(left, right, keys, how, skewed_keys_df)
    skewed_df = null_safe_join(left, broadcast_keys_df, keys, "left_semi").join(
        broadcast(skewed_right_df), list(keys), how
    )
    non_skewed_df = null_safe_join(left, broadcast_keys_df, keys, "left_anti").join(
        right, list(keys), how
    )
    return skewed_df.unionByName(non_skewed_df)


def shuffle_hash_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle hash join with skewed keys salted, using the right side as the build side.

    This avoids a sort, but each right partition must fit in memory. Falls back to sort-merge if the right side is too large.
    """
    fits_in_memory = estimated_bytes(
        right
    ) <= MAX_HASH_PARTITION_BYTES * get_parallelism(right.sparkSession)
    return salted_join(
        left, right, keys, how, hint="shuffle_hash" if fits_in_memory else "merge"
    )


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join with skewed keys salted. It can spill to disk, so it suits inputs of any size."""
    return salted_join(left, right, keys, how, hint="merge")


JOIN_STRATEGIES = {
    "lookup": lookup,
    "shuffle_hash": shuffle_hash_join,
    "sort_merge": sort_merge_join,
    "salted": salted_join,
    "isolated": isolated_join,
}
