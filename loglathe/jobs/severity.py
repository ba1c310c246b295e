"""Predict the severity of lines that have no priority, so that they can also be routed.

The model is multinomial naive Bayes with add-one smoothing, stored as a table of word counts per
severity. Training is a single aggregation, prediction is a single join, and vocabulary size is unbounded.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    when,
)

from loglathe.functions.syslog import SEVERITY_COUNT, strip_priority, priority, severity
from loglathe.functions.text import tokenize
from loglathe.operators.joins import lookup
from loglathe.plans.layout import spread
from loglathe.plans.reuse import persisted
from loglathe.schemas import read_with_table_schema
from loglathe.sinks.files import write_files
from loglathe.sinks.inspection import observe_counters
from loglathe.tables.versioned import VersionedTable

log = logging.getLogger(__name__)

LETTERS_PATTERN = r"\p{L}+"
SEVERITY_COLUMNS = [f"severity_{level}" for level in range(SEVERITY_COUNT)]
# Appended once to every text, so its counts are the number of lines per severity (the class priors).
PRIOR_TOKEN = ""
# Scores are fixed-point integers in units of 1e-9, so their sums do not depend on the order of addition.
SCORE_SCALE = 1e9
IMPOSSIBLE_SCORE = -(1 << 62)


def extract_labelled_texts(lines_df: DataFrame) -> DataFrame:
    """Return each distinct line's ``text`` and ``actual`` severity, which is null if the line has no priority."""
    distinct_df = spread(
        lines_df.filter(col("line").isNotNull()).select("line_id", "line").distinct()
    )
    return distinct_df.select(
        "line_id",
        severity(priority("line")).alias("actual"),
        strip_priority("line").alias("text"),
    )


def _explode_words() -> Column:
    return explode(array_append(tokenize("text", LETTERS_PATTERN), PRIOR_TOKEN)).alias(
        "word"
    )


def train(texts_df: DataFrame) -> DataFrame:
    """Build the model by counting the occurrences of each word per ``actual`` severity."""
    counts = (
        count_if(col("actual") == level).alias(name)
        for level, name in enumerate(SEVERITY_COLUMNS)
    )
    return texts_df.select("actual", _explode_words()).groupBy("word").agg(*counts)


def predict(texts_df: DataFrame, model: DataFrame) -> DataFrame:
    """Return each line's most likely severity as ``predicted``. Out-of-vocabulary words are ignored."""
    is_word = col("word") != PRIOR_TOKEN
    smoothed_totals = (
        model.filter(is_word)
        .agg(*(F.sum(col(name) + 1) for name in SEVERITY_COLUMNS))
        .first()
    )

    def compute_log_score(name: str, smoothed_total: int | None) -> Column:
        count = col(name)
        weight = when(is_word, (count + 1) / (smoothed_total or 1)).when(
            count > 0, count
        )
        return coalesce(
            (F.log(weight) * SCORE_SCALE).cast("long"), lit(IMPOSSIBLE_SCORE)
        ).alias(name)

    scores_df = model.select(
        "word", *map(compute_log_score, SEVERITY_COLUMNS, smoothed_totals)
    )
    scored_words_df = lookup(
        texts_df.select("line_id", "actual", _explode_words()), scores_df, ["word"]
    )
    total_scores = array(*(coalesce(F.sum(name), lit(0)) for name in SEVERITY_COLUMNS))
    best_severity = array_position(total_scores, array_max(total_scores)) - 1
    return scored_words_df.groupBy("line_id", "actual").agg(
        best_severity.cast("int").alias("predicted")
    )


def learn_severity(
    spark: SparkSession, source: str, model: str, output: str, hold_out_every: int = 5
) -> float | None:
    """Train and save a model, and write its predictions for all lines outside the training set.

    Labelled lines whose id is a multiple of ``hold_out_every`` are held out. Returns the holdout accuracy.
    """
    model_table = VersionedTable(spark, model)
    is_training = col("actual").isNotNull() & (col("line_id") % hold_out_every != 0)
    with persisted(
        extract_labelled_texts(read_with_table_schema(spark, source, "syslog_lines"))
    ) as texts_df:
        model_table.overwrite(train(texts_df.filter(is_training)))
        is_correct = (col("actual") == col("predicted")).cast("double")
        predictions_df, metrics = observe_counters(
            predict(texts_df.filter(~is_training), model_table.read()),
            accuracy=avg(is_correct),
        )
        write_files(predictions_df, output)
    log.info("accuracy on the held-out lines: %s", metrics.get["accuracy"])
    return metrics.get["accuracy"]


def predict_severity(spark: SparkSession, source: str, model: str, output: str) -> None:
    """Use a saved model to write a predicted severity for each unlabelled line."""
    texts_df = extract_labelled_texts(
        read_with_table_schema(spark, source, "syslog_lines")
    ).filter(col("actual").isNull())
    write_files(predict(texts_df, VersionedTable(spark, model).read()), output)
