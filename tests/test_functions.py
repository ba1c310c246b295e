import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from loglathe.functions.access_log import search_phrase_decoder
from loglathe.functions.events import event, get_header, with_headers
from loglathe.functions.numbers import inclusive_range, row_salt
from loglathe.functions.strict_json import event_array, object_fields
from loglathe.functions.syslog import priority, parse_syslog_fields
from loglathe.functions.text import to_tsv_line, tokenize, decode_utf8
from loglathe.operators.local import create_local_df
from tests.building import at
from tests.comparing import rows_of

NO_PRIORITY = (None, None, None, None, None)


def apply(spark, values: list, data_type: str, *columns) -> list[tuple]:
    return rows_of(
        create_local_df(spark, zip(values), f"value {data_type}").select(*columns)
    )


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        (
            "<34>Oct 11 22:14:15 box su: failed ",
            (34, 4, 2, "Oct 11 22:14:15", "box", "su: failed "),
        ),
        ("<191>Jan  1 00:00:00 名 ", (191, 23, 7, "Jan  1 00:00:00", "名", "")),
        ("<0>Jan  1 00:00:00 box", (0, 0, 0, None, None, "Jan  1 00:00:00 box")),
        ("<192>Oct 11 22:14:15 box x", (*NO_PRIORITY, "<192>Oct 11 22:14:15 box x")),
        ("hello syslog", (*NO_PRIORITY, "hello syslog")),
        (None, (*NO_PRIORITY, None)),
    ],
)
def test_syslog_line_is_parsed_into_fields(spark, line, fields):
    assert apply(spark, [line], "string", *parse_syslog_fields("value").values()) == [
        fields
    ]


def test_priority_accepts_only_0_to_191(spark):
    cases = [(number, width) for width in (1, 2, 3) for number in range(10**width)]
    actual = apply(
        spark,
        [f"<{number:0{width}}>x" for number, width in cases],
        "string",
        priority("value"),
    )
    assert actual == [(number if number <= 191 else None,) for number, _ in cases]


def test_tokenize_returns_lowercase_alphanumeric_tokens(spark):
    actual = apply(
        spark, ["Read_Timeout: 5ms, ÉTÉ 日志!", "?!", None], "string", tokenize("value")
    )
    assert actual == [(("read", "timeout", "5ms", "été", "日志"),), ((),), (None,)]


def test_decode_utf8_replaces_invalid_bytes_like_python(spark):
    # Synthetic, deliberately malformed UTF-8.
    boundary_bytes = [
        0x41,
        0x80,
        0x8F,
        0x90,
        0xA0,
        0xBF,
        0xC0,
        0xC2,
        0xE0,
        0xED,
        0xF0,
        0xF4,
        0xFF,
    ]
    values = [
        bytes([b1, b2, b3])
        for b1 in boundary_bytes
        for b2 in boundary_bytes
        for b3 in boundary_bytes
    ]
    assert apply(spark, values, "binary", decode_utf8("value")) == [
        (data.decode(errors="replace"),) for data in values
    ]


def test_tsv_line_distinguishes_null_from_literal_null_marker(spark):
    actual = apply(
        spark, ["a\tb\r\n", "\\N", "", None], "string", to_tsv_line(lit(1), "value")
    )
    assert actual == [("1\ta\\tb\\r\\n",), ("1\t\\\\N",), ("1\t",), ("1\t\\N",)]


def test_headers_are_set_replaced_and_removed(spark):
    events_df = spark.range(7, 8).select(
        *event(lit("text"), a="id", b=lit("old"), c=lit("kept"), d=lit(None))
    )
    updated_df = events_df.withColumn(
        "headers", with_headers(a=lit(None), b=lit("new"))
    )
    assert events_df.first().headers == {"a": "7", "b": "old", "c": "kept"}
    assert tuple(updated_df.select("*", get_header("a")).first()) == (
        {"b": "new", "c": "kept"},
        b"text",
        None,
    )


def test_inclusive_range_never_descends(spark):
    assert apply(spark, [3, 1, 0, None], "int", inclusive_range(1, "value")) == [
        ((1, 2, 3),),
        ((1,),),
        ((),),
        ((),),
    ]


def test_identical_rows_get_different_salts_across_partitions(spark):
    duplicates_df = spark.range(64, numPartitions=32).select(
        lit("same").alias("text"), create_map().alias("headers")
    )
    salts = rows_of(duplicates_df.select(row_salt(duplicates_df, 4)))
    assert set(salts) == {(0,), (1,), (2,), (3,)}
    assert salts == rows_of(duplicates_df.select(row_salt(duplicates_df, 4)))


@pytest.mark.parametrize(
    ("line", "phrase"),
    [
        (b"GET /?q=a+b%2B%C3%A9&x=1", "a b+é"),
        (b"/?x=1&q=50% 200", "50%"),
        (b"/?q=", ""),
        (b"/?Q=a", None),
        (None, None),
    ],
)
def test_search_phrase_is_decoded_in_one_pass(line, phrase):
    assert search_phrase_decoder()(line) == phrase


@pytest.mark.parametrize(
    ("payload", "problem"),
    [
        (None, "no payload"),
        (b'["\xff"]', "invalid UTF-8"),
        (b"[] []", "malformed JSON"),
        (b"[NaN]", "malformed JSON"),
        (b"[" * 100_000, "nested too deeply"),
        (b"{}", "not an array"),
        (b"[1]", "event is not an object"),
        (b'[{"body": 1}]', "event has no string body"),
        (
            b'[{"body": "", "headers": {"a": 1}}]',
            "headers are not an object of strings",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_payload_is_rejected_with_reason(payload, problem):
    assert event_array(payload) == {"problem": problem}


@given(
    st.lists(
        st.fixed_dictionaries(
            {"headers": st.dictionaries(st.text(), st.text()), "body": st.text()}
        )
    )
)
def test_event_array_round_trips_through_json(events):
    assert event_array(json.dumps(events).encode()) == {"events": events}


def test_lone_surrogate_becomes_replacement_character():
    assert object_fields(b'{"a\\ud800": "\\udc00"}') == {
        "fields": [("a�", "string", "�", None)]
    }
