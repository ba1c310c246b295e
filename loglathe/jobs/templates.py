"""Mine message templates from unstructured logs.

Obvious values are masked first: numbers, paths, addresses, quoted text and anything following
an equals sign. This leaves far fewer distinct masked messages (shapes) than lines. The remaining
variables are inferred from the shapes: a position is variable if many distinct tokens occur there
between the same two neighbours. No pairwise comparison of lines is needed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    lit,
    ltrim,
    md5,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from loglathe.functions.syslog import parse_syslog_fields
from loglathe.functions.text import words
from loglathe.operators.joins import lookup
from loglathe.plans.layout import spread
from loglathe.plans.reuse import materialized, materialize_stats
from loglathe.schemas import read_with_table_schema
from loglathe.sinks.files import write_files

WILDCARD = "<*>"
# Optional prefix before the message body: up to six header fields, then ``program[pid]: ``.
PROGRAM_TAG_PATTERN = r"\A(?:\S++ ++){0,6}?[^\s\[]++\[\d+\]: "
# Patterns for obvious values, mapped to their masks: quoted text, text after '=', and tokens with a digit, '/' or '@'.
VALUE_MASKS = {
    r'"[^"]*+"': WILDCARD,
    r"=[^ ]*+": f"={WILDCARD}",
    r" [^ =/-9@]*+[/-9@][^ =]*+(?!=)": f" {WILDCARD}",
}
WILDCARD_RUN_PATTERN = r"(?<!\S)<\*>(?: <\*>(?!\S))++"
# The same token followed by a wildcard, repeated three or more times, as in stack trace frames.
REPEATED_FRAME_PATTERN = r"(?<!\S)(\S++ <\*>)(?: \1(?!\S)){2,}+"
CONTEXT_COLUMNS = ["place", "before", "after"]


def normalize_message(line: str) -> Column:
    """Return a line's message with the header stripped, obvious values masked and whitespace normalized."""
    message = regexp_replace(
        parse_syslog_fields(line)["message"], PROGRAM_TAG_PATTERN, ""
    )
    message = concat_ws(" ", lit(""), words(message))
    for pattern, mask in VALUE_MASKS.items():
        message = regexp_replace(message, pattern, mask)
    return ltrim(message)


def _mask_variable_tokens(shapes_df: DataFrame, min_variants: int) -> DataFrame:
    """Replace the tokens at variable positions in each ``template`` with the wildcard."""
    tokenized_df = shapes_df.select("shape_id", split("template", " ").alias("words"))
    padded_tokens = concat(array(lit("")), "words", array(lit("")))
    token_count = size("words")
    trigrams = arrays_zip(
        F.slice(padded_tokens, 1, token_count).alias("before"),
        col("words").alias("word"),
        F.slice(padded_tokens, 3, token_count).alias("after"),
    )
    tokens_df = tokenized_df.select(
        "shape_id", posexplode(trigrams).alias("place", "use")
    ).select("shape_id", "place", "use.*")
    # Without a literal token on either side, the tokens at a position may belong to unrelated messages.
    has_literal_neighbour = ~col("before").isin("", WILDCARD) | ~col("after").isin(
        "", WILDCARD
    )
    variant_counts_df = (
        tokens_df.filter(has_literal_neighbour)
        .groupBy(*CONTEXT_COLUMNS)
        .agg(count_distinct("word").alias("variants"))
    )
    variable_positions_df = materialize_stats(
        variant_counts_df.filter(col("variants") >= min_variants)
    )
    masked_token = (
        when(col("variants").isNotNull(), WILDCARD).otherwise(col("word")).alias("word")
    )
    template = array_join(
        sort_array(collect_list(struct("place", masked_token)))["word"], " "
    )
    return (
        lookup(tokens_df, variable_positions_df, CONTEXT_COLUMNS)
        .groupBy("shape_id")
        .agg(template.alias("template"))
    )


def assign_templates(
    lines_df: DataFrame, min_variants: int = 5, passes: int = 2
) -> DataFrame:
    """Return each distinct ``line_id`` with its ``template`` and a ``template_id`` hashed from the template.

    A position needs ``min_variants`` distinct tokens to be variable. Each extra pass finds variables adjacent to earlier ones.
    """
    distinct_df = spread(lines_df.select("line_id", "line").distinct())
    normalized_df = distinct_df.select(
        "line_id", normalize_message("line").alias("template")
    )
    normalized_df = materialized(
        normalized_df.withColumn("shape_id", unhex(md5("template")))
    )
    shapes_df = normalized_df.select("shape_id", "template").distinct()
    for _ in range(passes):
        shapes_df = _mask_variable_tokens(materialized(shapes_df), min_variants)
    collapsed_template = regexp_replace(
        regexp_replace("template", WILDCARD_RUN_PATTERN, WILDCARD),
        REPEATED_FRAME_PATTERN,
        "$1",
    )
    shapes_df = shapes_df.withColumn("template", collapsed_template)
    shapes_df = materialized(shapes_df.withColumn("template_id", xxhash64("template")))
    return lookup(normalized_df.drop("template"), shapes_df, ["shape_id"]).select(
        "line_id", "template_id", "template"
    )


def discover_templates(
    spark: SparkSession, source: str, output: str, min_variants: int = 5
) -> DataFrame:
    """Write a catalogue of a log's templates with their line counts, and return each line's template."""
    assignments_df = assign_templates(
        read_with_table_schema(spark, source, "syslog_lines"), min_variants
    )
    catalogue_df = assignments_df.groupBy("template_id", "template").agg(
        count("*").alias("line_count"), F.min("line_id").alias("example_line_id")
    )
    write_files(catalogue_df, output)
    return assignments_df
