"""All WARC records in these tests are synthetic, including the corrupt ones."""

import gzip

from loglathe.llm.warc import parse_records, read_records, resolve_revisits
from loglathe.operators.local import create_local_df
from tests.comparing import assert_rows_equal

LAST_MODIFIED_HEADER = "Last-Modified: Wed, 01 Jan 2025 00:00:00 GMT"


def record(kind, name, page, second, status, *headers, body=b"", fields=()):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    warc_headers += [f"WARC-Target-URI: http://a.example/{page}"] * (page is not None)
    warc_headers += (
        []
        if second is None
        else [f"WARC-Date: 2025-01-02T00:{second // 60:02}:{second % 60:02}Z"]
    )
    return "\r\n".join([*warc_headers, "", ""]).encode() + block


def response(name, page, second, *headers, status=200, **more):
    return record(
        "response",
        name,
        page,
        second,
        status,
        *headers,
        **{"body": name.encode(), **more},
    )


def revisit(name, page, second, *headers, fields=()):
    profile = (
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
    )
    return record(
        "revisit", name, page, second, 304, *headers, fields=[profile, *fields]
    )


def resolved(spark, records):
    raw_df = create_local_df(
        spark,
        [(data, "mine", "mine") for data in records],
        "record binary, key string, url string",
    )
    return resolve_revisits(parse_records(raw_df.repartition(3)))


def test_revisit_resolution_outcomes(spark, no_broadcast):
    responses = [
        *[response("a1", "a?x=1&y=2", 10, 'ETag: "1"')] * 2,
        response(
            "a2",
            "a?x=1&y=2",
            20,
            'etag:  "2" ',
            LAST_MODIFIED_HEADER,
            fields=["WARC-Payload-Digest: sha1:AA"],
        ),
        response("a3", "a?x=1&y=2", 30, 'ETag: "3"', status=500),
        response("a4", "a?x=1&y=2", 31, 'ETag: "4"', fields=["WARC-Truncated: time"]),
        response("a5", "a?x=1&y=2", 32, 'ETag: "5"')[:-1],
        response("b1", "b", 10, 'ETag: W/"1"'),
        response("b2", "b", 10, 'ETag: W/"1"'),
        response("n1", None, 1),
        record(
            "revisit",
            "other profile",
            "b",
            50,
            200,
            fields=["WARC-Profile: identical-payload-digest"],
        ),
        record("request", "request", "b", 50, 200),
        None,
        b"",
        b"\xff\xfe not a record",
    ]
    page = "x/../a?y=2&utm_source=z&x=1#top"
    cases = [
        (page, 10, ['ETag: "1"'], [], "no_response", None),
        (page, 20, ['ETag: "1"'], [], "resolved", "a1"),
        (page, 21, ['ETag: "1"', LAST_MODIFIED_HEADER], [], "validator_mismatch", "a2"),
        (page, 40, ['ETag: W/"2"'], [], "resolved", "a2"),
        (page, 40, [LAST_MODIFIED_HEADER], [], "resolved", "a2"),
        (page, 40, ["Last-Modified: later"], [], "validator_mismatch", "a2"),
        (
            page,
            40,
            ['ETag: "2"'],
            ["WARC-Payload-Digest: sha1:BB"],
            "validator_mismatch",
            "a2",
        ),
        (page, 15, [LAST_MODIFIED_HEADER], [], "unverifiable", "a1"),
        (page, 15, [], [], "resolved", "a1"),
        (page, None, [], [], "no_response", None),
        ("b", 11, ['ETag: W/"1"'], [], "resolved", "b2"),
        ("b", 11, ['ETag: "1"'], [], "validator_mismatch", "b2"),
        ("c", 11, [], [], "no_response", None),
        (None, 11, [], [], "no_response", None),
    ]
    revisits = [
        revisit(f"r{n}", *case[:2], *case[2], fields=case[3])
        for n, case in enumerate(cases)
    ]
    expected = [
        (
            f"r{n}",
            outcome,
            response_id,
            response_id.encode() if outcome == "resolved" else None,
        )
        for n, (*_, outcome, response_id) in enumerate(cases)
    ]
    result_df = resolved(spark, responses + revisits + revisits[:2])
    assert_rows_equal(
        result_df.select("record_id", "outcome", "response_id", "payload"), expected
    )


def test_revisit_updates_only_allowed_headers(spark):
    preserved_headers = ["Content-Length: 1", "Set-Cookie: a", "Set-Cookie: b"]
    response_record = response(
        "p", "a", 1, "Cache-Control: old", *preserved_headers, "cache-control: older"
    )
    revisit_record = revisit(
        "r",
        "a",
        2,
        "Content-Length: 0",
        "CACHE-CONTROL: public,\r\n max-age=5",
        "Connection: close",
        "Age: 1",
    )
    expected_headers = "\r\n".join(
        [*preserved_headers, "CACHE-CONTROL: public, max-age=5", "Age: 1"]
    )
    assert_rows_equal(
        resolved(spark, [response_record, revisit_record]).select("headers"),
        [(expected_headers,)],
    )


def test_resolves_revisits_skewed_to_one_url(spark, no_broadcast):
    records = [
        (revisit if second % 400 else response)(str(second), "hot", second)
        for second in range(1200)
    ]
    expected = [
        (str(second), str(second // 400 * 400).encode())
        for second in range(1200)
        if second % 400
    ]
    assert_rows_equal(resolved(spark, records).select("record_id", "payload"), expected)


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []).count() == 0


def test_payloads_round_trip_through_plain_and_gzip_files(spark, tmp_path):
    bodies = [b"", b"\r\n\r\nWARC/1.1\r\n\xff\x00", bytes(range(256)) * 4000]
    records = [
        response(str(n), "é", n, body=body) + b"\r\n\r\n"
        for n, body in enumerate(bodies)
    ]
    (tmp_path / "plain.warc").write_bytes(b"stray line\n".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "empty.warc").touch()
    parsed_df = parse_records(read_records(spark, str(tmp_path))).select(
        "file_name", "url", "truncated", "payload"
    )
    file_names = ("plain.warc", "packed.warc.gz")
    assert_rows_equal(
        parsed_df,
        [
            (name, "http://a.example/é", False, body)
            for name in file_names
            for body in bodies
        ],
    )
