"""Small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loglathe.operators.local import create_local_df

# Column names that collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "marks",
    "size",
    "digest",
    "bucket",
    "tokens",
    "seed",
    "start",
    "n_words",
    "score",
    "removed",
    "a.b",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocab_size)}é"[: rng.choice((5, 6))] for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
    return " ".join(words)


def edge_case_texts() -> dict[int, str | None]:
    """Return exact and near duplicates, shared passages at every alignment, and periodic, empty and very long texts."""
    base_text = generate_text(1, 300)
    passage = generate_text(2, 23)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "one  two\n",
        None,
        "",
        base_text,
        base_text,
        base_text.upper(),
    ]
    texts += [
        base_text.replace(" ", "\x0b\r\n"),
        base_text.replace(" ", " "),
        "\x00 " * 70,
        "la " * 400,
        "a" * 700,
    ]
    texts += [
        "ab " * 19,
        "ab " * 19,
        "日本語 のテキスト 😀 " * 30,
        "x" * 90 + "1 " + passage,
        "x" * 90 + "2 " + passage,
    ]
    texts += [apply_random_edits(base_text, seed, seed % 9) for seed in range(30)]
    texts += [
        f"{generate_text(100 + offset, offset)} {passage} {generate_text(200 + offset, offset % 4)}"
        for offset in range(28)
    ]
    texts += [generate_text(3, 30_000) + " " + base_text + " " + generate_text(3, 40)]
    doc_ids = random.Random(0).sample(range(-50, 1000), len(texts) - 2) + [
        -(2**63),
        2**63 - 1,
    ]
    return dict(zip(doc_ids, texts))


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def load_sample_texts(
    data_dir: str, table_name: str = "documents"
) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))
