"""Turn raw documents into packed training sequences in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage reads the previous stage's output, and its result is written as Parquet to the shared
checkpoint directory. All stages except the last return the ``documents`` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from loglathe.llm.decontamination import drop_contaminated
from loglathe.llm.jaccard import drop_near_duplicates
from loglathe.llm.packing import pack_chunks, tokenize_and_chunk
from loglathe.llm.passages import remove_repeated_passages
from loglathe.llm.quality import drop_low_quality, fit_quality_rules
from loglathe.llm.queries import SEQUENCE_TOKENS, read_training_labels
from loglathe.llm.steps import ARROW_BATCH_SETTINGS, stored
from loglathe.schemas import read_table
from loglathe.session import build_session
from loglathe.sinks.files import write_files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    """Select the document columns from a stage's input.

    The caller triggers the write, so the Arrow batch size is set on the session, unless already configured.
    """
    conf = docs.sparkSession.conf
    for key, default in ARROW_BATCH_SETTINGS.items():
        conf.set(key, conf.get(key, default))
    return docs.select(*DOCUMENT_COLUMNS)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail quality rules fitted on ``labels``. Null text is scored as empty text."""
    model = fit_quality_rules(docs, read_training_labels(spark, sf_dir))
    return drop_low_quality(_documents(docs), model)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each cluster of exact and near duplicates. Texts with no words are never clustered."""
    return drop_near_duplicates(_documents(docs), shingle_words=5, threshold=0.8)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 20-word spans that occur earlier, dropping a document only if this removes all of its words."""
    deduped_df = remove_repeated_passages(_documents(docs), window=20)
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    retained_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return retained_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a ``benchmark`` item. Null and very short texts never match."""
    return drop_contaminated(_documents(docs), read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a sequence."""
    chunks_df = tokenize_and_chunk(_documents(docs), SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_chunks(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    write_files(
        run(build_session("corpus-pipeline"), arguments.data_dir), arguments.output
    )
