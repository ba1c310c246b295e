import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, struct

from loglathe.llm.quality import fit_quality_rules, score_quality, text_statistics
from loglathe.llm.queries import quality_scores
from loglathe.llm.rules import RuleEnsemble, fit_rule_ensemble, holds
from loglathe.operators.local import create_local_df
from tests.comparing import rows_of
from tests.llm.corpora import (
    create_docs_df,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_per_class_recall_on_held_out_documents(spark, larger_sample_dir):
    labels = dict(
        rows_of(
            pq.read_table(
                f"{larger_sample_dir}/labels.parquet", columns=["doc_id", "quality"]
            )
        )
    )
    predictions = rows_of(
        quality_scores(spark, larger_sample_dir)
        .filter("held_out")
        .select("doc_id", "predicted")
    )
    for label in (0, 1):
        is_correct = [
            predicted == label
            for doc_id, predicted in predictions
            if labels.get(doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_learns_conjunction_with_few_rules_and_spark_matches_numpy(spark):
    features = dict(zip("abcd", np.random.default_rng(0).uniform(size=(4, 3000))))
    labels = ((features["a"] > 0.5) & (features["b"] <= 0.3)).astype(float)
    model = fit_rule_ensemble(
        {name: column[:2000] for name, column in features.items()}, labels[:2000]
    )
    assert 0 < len(model.weights) < 20
    assert RuleEnsemble.from_json(model.to_json()) == model

    log_odds = model.intercept + sum(
        weight * holds(rule, features) for rule, weight in model.weights.items()
    )
    assert np.mean((log_odds > 0)[2000:] == labels[2000:]) > 0.98
    features_df = create_local_df(
        spark, zip(*features.values()), "a double, b double, c double, d double"
    )
    spark_scores = [
        score
        for (score,) in rows_of(features_df.select(model.probability(struct(*"abcd"))))
    ]
    assert spark_scores == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_statistics_cover_the_whole_text(spark):
    docs_df = create_docs_df(
        spark, [(1, generate_text(1, 50_000) + " ##" * 50_000), (2, None)]
    ).orderBy("doc_id")
    long_stats, null_stats = (
        row[0] for row in docs_df.select(text_statistics(col("text"))).collect()
    )
    assert (
        long_stats.n_words == 100_000
        and long_stats.stutter_share == pytest.approx(0.5, abs=0.01)
        and long_stats.symbol_share > 0.1
    )
    assert set(null_stats) == {0}


def test_scores_edge_case_rows_and_sampling_is_partition_independent(spark):
    rows = [
        (2000 + i, generate_text(i, 40) if i % 2 else "buy " * 40) for i in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in rows] + [
        (2000, 1),
        (2001, 1),
        (2002, None),
        (None, 1),
        (9999, 0),
    ]
    rows += [*edge_case_texts().items(), (None, "no id"), rows[0]]
    docs_df = with_conflicting_columns(create_docs_df(spark, rows))
    labels = create_labels_df(spark, labels)
    model = fit_quality_rules(docs_df, labels, max_rows=60)
    assert model == fit_quality_rules(
        docs_df.repartition(7), labels.repartition(2), max_rows=60
    )
    scored_rows = rows_of(score_quality(docs_df, model).select("text", "score"))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[None] == scores[""]
        and scores["buy " * 40] < 0.5 < scores[generate_text(1, 40)]
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1)], 2 / 3), ([(1, 0), (2, 1)], 0.5)]
)
def test_uninformative_training_data_gives_constant_score(spark, labels, score):
    docs_df = create_docs_df(spark, [(1, "same"), (2, "same")])
    scored_df = score_quality(
        docs_df, fit_quality_rules(docs_df, create_labels_df(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 2)
