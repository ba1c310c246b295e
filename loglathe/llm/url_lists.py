"""Point-in-time matching of crawled URLs against blocklists and allowlists.

Each list is a change log, which is converted to validity intervals. Captures are equi-joined on their
domains and path prefixes to every entry that ever applied to them. An as-of join then picks the most
recently started interval, so a frequently crawled host does not fan out over its entry's history.
Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    call_function,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    replace,
    rtrim,
    sequence,
    struct,
    transform,
    trim,
    unix_micros,
    when,
)

from loglathe.llm.steps import attach, stored, with_struct_fields
from loglathe.llm.urls import host_of, path_of, query_of
from loglathe.operators.ordered import with_window_measures, previous_value, running_max

# Ordered from least to most specific.
SCOPES = ("domain", "host", "prefix", "url")
ENTRY_KEY_COLUMNS = ("list_name", "verdict", "scope", "target")


def _normalize_target() -> Column:
    pattern = trim("pattern")
    url = when(pattern.rlike(r"^[\w+.-]+://"), pattern).otherwise(
        concat(lit("http://"), pattern)
    )
    return (
        when(col("scope").isin("domain", "host"), host_of(url))
        .when(
            col("scope") == "prefix",
            concat(host_of(url), rtrim(path_of(url), lit("/"))),
        )
        .when(col("scope") == "url", concat(host_of(url), path_of(url), query_of(url)))
    )


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log to per-entry intervals from ``valid_from`` (inclusive) to ``valid_to`` (null if active).

    Each change has ``list_name``, ``verdict`` (block or allow), ``scope``, ``pattern``, ``action`` (add or
    remove) and ``changed_at``. Scope 'domain' includes subdomains, 'host' does not, 'prefix' matches whole
    path segments and 'url' matches a single URL; scheme and port are ignored. Changes with a null or unknown
    value are dropped, and redundant adds and removes are no-ops. On equal timestamps, remove takes precedence.
    """
    is_valid_change = col("verdict").isin("block", "allow") & col("action").isin(
        "add", "remove"
    )
    changed_at = col("changed_at").cast("timestamp")
    valid_df = (
        changes.filter(is_valid_change)
        .select(
            *ENTRY_KEY_COLUMNS[:3],
            _normalize_target().alias("target"),
            changed_at.alias("at"),
            "action",
        )
        .dropna()
    )
    states_df = stored(
        valid_df.groupBy(*ENTRY_KEY_COLUMNS, "at").agg(
            bool_and(col("action") == "add").alias("listed")
        )
    )
    lagged_df = with_window_measures(
        states_df, ENTRY_KEY_COLUMNS, ["at"], before=previous_value("listed")
    )
    transitions_df = lagged_df.filter(col("listed") != coalesce("before", lit(False)))
    transitions_df = stored(transitions_df.withColumn("backwards", -unix_micros("at")))
    intervals_df = with_window_measures(
        transitions_df, ENTRY_KEY_COLUMNS, ["backwards"], valid_to=previous_value("at")
    ).filter("listed")
    return stored(
        intervals_df.select(
            *ENTRY_KEY_COLUMNS, col("at").alias("valid_from"), "valid_to"
        )
    )


def _expand_match_targets(fetches_df: DataFrame) -> DataFrame:
    """Explode each fetched URL into every (``scope``, ``target``) join key that a list entry could match."""

    def make_join_key(scope: str, target: Column) -> Column:
        return struct(lit(scope).alias("scope"), target.alias("target"))

    def make_substring_keys(
        scope: str, text: Column, separator: str, direction: int
    ) -> Column:
        num_segments = length(text) - length(replace(text, lit(separator))) + 1
        return transform(
            sequence(lit(1), num_segments),
            lambda count: make_join_key(
                scope,
                call_function(
                    "substring_index", text, lit(separator), direction * count
                ),
            ),
        )

    url = col("url")
    host = col("host")
    host_and_path = concat("host", "path")
    parsed_df = fetches_df.withColumns({"host": host_of(url), "path": path_of(url)})
    exact_keys = array(
        make_join_key("host", host),
        make_join_key("url", concat(host_and_path, query_of(url))),
    )
    join_keys = concat(
        make_substring_keys("domain", host, ".", -1),
        make_substring_keys("prefix", host_and_path, "/", 1),
        exact_keys,
    )
    return parsed_df.select(*fetches_df.columns, inline(join_keys))


def match_active_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the matching entries active at each distinct (``url``, ``fetched_at``), one row each with its interval."""
    fetches_df = (
        captures.select("url", col("fetched_at").cast("timestamp").alias("at"))
        .dropna()
        .distinct()
    )
    candidates_df = _expand_match_targets(fetches_df).join(
        stored(intervals.select(*ENTRY_KEY_COLUMNS).distinct()), ["scope", "target"]
    )
    period = struct("valid_from", "valid_to").alias("period")
    interval_starts_df = intervals.select(
        *ENTRY_KEY_COLUMNS, col("valid_from").alias("at"), period
    )
    # Interval rows have a null url, so they sort before captures with the same timestamp.
    timeline_df = stored(
        candidates_df.unionByName(interval_starts_df, allowMissingColumns=True)
    )
    as_of_df = with_window_measures(
        timeline_df, ENTRY_KEY_COLUMNS, ["at", "url"], latest=running_max("period")
    )
    is_active = col("latest").isNotNull() & ~(
        col("latest.valid_to") <= col("at")
    ).eqNullSafe(True)
    matched_df = as_of_df.filter(col("url").isNotNull() & is_active)
    return matched_df.select(
        "url", col("at").alias("fetched_at"), *ENTRY_KEY_COLUMNS, "latest.*"
    )


def flag_blocked_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``blocked``, the deciding entry (``list_name``, ``scope``, ``target``, ``listed_since``) and ``n_entries``.

    Among the entries that match a capture's ``url`` and are active at its ``fetched_at``, the most specific takes
    precedence: by scope, then by target length. Ties prefer allow over block, then the first list by name. Captures
    with no matching entry, no timestamp or no absolute URL are not blocked. All rows are kept, and existing columns
    with the same names are replaced.
    """
    precedence = struct(
        (-array_position(lit(list(SCOPES)), col("scope"))).alias("breadth"),
        (-length("target")).alias("shortness"),
        (col("verdict") == "block").alias("blocked"),
        *("list_name", "scope", "target"),
        col("valid_from").alias("listed_since"),
    )
    active_df = match_active_entries(captures, build_validity_intervals(changes))
    decisions_df = active_df.groupBy("url", "fetched_at").agg(
        F.min(precedence).alias("entry"), F.count("*").alias("n")
    )
    join_keys = {"url": col("url"), "fetched_at": col("fetched_at").cast("timestamp")}
    joined_df, decision = attach(captures, stored(decisions_df), join_keys)
    output_fields = struct(
        decision["entry"]["blocked"].eqNullSafe(True).alias("blocked"),
        *(
            decision["entry"][name].alias(name)
            for name in ("list_name", "scope", "target", "listed_since")
        ),
        coalesce(decision["n"], lit(0)).alias("n_entries"),
    )
    return with_struct_fields(joined_df, output_fields, keep=captures)
