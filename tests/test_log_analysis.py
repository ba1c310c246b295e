"""Tests for the template mining, severity classification and reporting jobs, using synthetic log lines."""

import random
from string import ascii_lowercase

from loglathe.jobs.log_reports import report_on_lines
from loglathe.jobs.severity import learn_severity, predict_severity
from loglathe.jobs.templates import discover_templates
from loglathe.tables.versioned import VersionedTable
from tests.building import at, write_table
from tests.comparing import assert_rows_equal

PATTERNS = {
    "user {word} signed in from {address}": "user <*> signed in from <*>",
    "user {word} signed out after {number} minutes": "user <*> signed out after <*> minutes",
    "moved {word} to shelf {word} took={number}ms": "moved <*> to shelf <*> took=<*>",
    'search "{word} {word}" failed on /{word}/{word}': "search <*> failed on <*>",
    **{
        f"{verb} {{number}} rows": f"{verb} <*> rows"
        for verb in ("read", "wrote", "lost", "kept", "sent", "held")
    },
    "crashed" + " at {address}" * 3: "crashed at <*>",
    "halted" + " at {address}" * 4000 + " today": "halted at <*> today",
    "disk is full": "disk is full",
    "disk is slow": "disk is slow",
}
HEADERS = [
    "<13>Jun  9 01:02:03 box-1 app[7]: ",
    "<13>2025-06-09T01:02:03Z box app[7]: ",
    "",
]


def write_syslog_table(path, texts: list[str | None]) -> str:
    return write_table(
        path,
        "syslog_lines",
        [(line_id, 1, at(0), None, text) for line_id, text in enumerate(texts)],
    )


def test_discover_templates_recovers_source_patterns(spark, tmp_path, output):
    rng = random.Random(5)

    class RandomValues(dict):
        def __missing__(self, placeholder: str) -> str:
            number = rng.randrange(999)
            word = "".join(rng.choices(ascii_lowercase, k=6))
            return {"word": word, "number": str(number), "address": f"10.0.0.{number}"}[
                placeholder
            ]

    patterns = rng.choices(list(PATTERNS), k=400)
    texts = [
        rng.choice(HEADERS)
        + pattern.format_map(RandomValues())
        + rng.choice(["", " \r"])
        for pattern in patterns
    ]
    assignments_df = discover_templates(
        spark, write_syslog_table(tmp_path / "lines.parquet", texts), output
    )
    assert_rows_equal(
        assignments_df.select("line_id", "template"),
        list(enumerate(map(PATTERNS.get, patterns))),
    )
    templates_df = spark.read.parquet(output).select("template", "line_count")
    assert_rows_equal(
        templates_df,
        [(template, patterns.count(pattern)) for pattern, template in PATTERNS.items()],
    )


def test_saved_model_predicts_severity_of_new_lines(spark, tmp_path, output):
    model_path = str(tmp_path / "model")
    training_path = write_syslog_table(
        tmp_path / "old.parquet",
        ["<11>disk failed", "<14>page served", "<14>page cached"] * 20,
    )
    assert (
        learn_severity(spark, training_path, model_path, str(tmp_path / "held out"))
        == 1
    )
    new_lines_path = write_syslog_table(
        tmp_path / "new.parquet", ["DISK 7 failed again", "<8>known", "12345", None]
    )
    predict_severity(spark, new_lines_path, model_path, output)
    assert_rows_equal(spark.read.parquet(output), [(0, None, 3), (2, None, 6)])


def test_report_rerun_reuses_parsed_lines_and_leaves_cache_empty(
    spark, tmp_path, output
):
    parsed_path = str(tmp_path / "parsed")
    report_on_lines(
        spark,
        write_syslog_table(tmp_path / "lines.parquet", ["<34>x"]),
        parsed_path,
        output,
    )
    report_on_lines(spark, str(tmp_path / "no such input"), parsed_path, output)
    assert_rows_equal(
        VersionedTable(spark, output).read(),
        [("severity", 2, 1, 1), ("facility", 4, 1, 1), ("hour", 0, 1, 1)],
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
