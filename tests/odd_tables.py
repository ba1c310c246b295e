"""Small edge-case tables covering nulls, duplicates, ties, boundary values, invalid bytes and skewed keys.

All data is synthetic, including the deliberately corrupted text.
"""

import hashlib
import random
from datetime import datetime
from decimal import Decimal

from tests.building import SECONDS_PER_DAY, at

SYSLOG_HEADER = "Jun  9 01:02:03 alpha"
SYSLOG_LINES = [
    f"<34>{SYSLOG_HEADER} app[1]: read_timeout=5 TIMEOUT a=b=c =x k= 9z=1",
    f"<191>{SYSLOG_HEADER} ",
    f"<0>{SYSLOG_HEADER}",
    f"<007>{SYSLOG_HEADER}  two spaces\r",
    f"<192>{SYSLOG_HEADER} too high",
    f"<1234>{SYSLOG_HEADER} too long",
    "<13>Dec 99 77:88:99 höst\t名 text after a wide sender",
    "<13>Jun  9 01:02:03 a>b\nc line feed in the sender\nand in the text\n",
    "<83>jun  9 01:02:03 alpha lower-case month, timeouts",
    "<11>Jun  9 01:02:03  no sender",
    "<3>",
    "<>empty",
    "<٣>not an ASCII digit",
    " <3>leading space",
    "x\n<3>second line",
    "no header 😀 timeout é=1 _=\u00a0a=2\tb=3",
    "",
    " ",
    None,
]
FILES = {
    "plain.log": b"one\ntwo\n",
    "same.log": b"one\ntwo\n",
    "_hidden.log": b"a b\r\n\r\n\n\nlone\rreturn",
    ".dot.log": b"\n",
    "日志 (copy).LOG": "日志 naïve 😀\n".encode() * 40,
    "a+b%20c[1]{x}*?:#.log.gz": b"\xef\xbb\xbfmark \xff\xfe cut \xe4\xb8\n\xed\xa0\x80 \xf0\x9f\x98\n\x00\x0b\xa0\n",
    "empty.log": b"",
    "done.log.COMPLETED": b"old\n",
    "lost.log": None,
}
PAYLOADS = [
    r'[{"headers":{"b":"2","a":"1","B":"","a!":"&=","😀":"x","ｚ":"y"},"body":" x\né "}]'.encode(),
    b' [ {"body":"","headers":null,"extra":[1,{"x":null}]}, {"body":"\\ud83d\\ude00","headers":{}} ]\r\n',
    b"[]",
    b'[{"body":"fine"},{"body":7}]',
    b'[{"body":"fine"},null]',
    b'[{"body":null}]',
    b'[{"Body":"wrong case"}]',
    b'[{"body":"x","headers":{"a":1}}]',
    b'[{"body":"x","headers":{"a":null}}]',
    b'[{"body":"x","headers":[]}]',
    b'[{"body":"x","headers":""}]',
    b'{"body":"not an array"}',
    b'[[{"body":"nested"}]]',
    b'[{"body":"x"}] trailing',
    b'[{"body":"x"}][]',
    b'[{"body":"x"},]',
    b'[{"body":"x","n":NaN}]',
    b"[{'body':'single quotes'}]",
    b'[{"body":"raw\ttab"}]',
    b'[{"body":"\xff"}]',
    b'[{"body":"cut',
    b"",
    None,
]
APP_EVENTS = [
    b'{"a":{"b":[1,1,{"c":true},[false,"x",null]],"e":{},"f":[]},"A":"\\t\\u00e9","n":-1.5e2,"":{"":0},"p.q":"1"}',
    b'{"big":123456789012345678901234567890,"deep":'
    + b'{"d":' * 30
    + b"1"
    + b"}" * 30
    + b"}",
    b"{}",
    b'[{"a":1}]',
    b'"text"',
    b'{"a":1} {"b":2}',
    b'{"a":01}',
    b'{"a":Infinity}',
    b'{"a":"\xc3"}',
    b'{"a":',
    None,
]
USER_LOGS = [
    b"10.0.0.1 Ann GET /Find/find?q=a+b%20c%2B%zz%4&q=second 200 12",
    b"10.0.0.1 - POST /?x=1&q= 007 -",
    b"- - - - 404 123456789012345678",
    b"c u GET /caf\xc3\xa9/\xff?q=%C3%a9%ff%E4%B8\xad%%41%2541 200 1",
    b"c u GET /?Q=upper&aq=1 200 1234567890123456789",
    b"c u GET /two words?q=x\ny 200 1",
    b"c  GET / 200 1",
    b"c u GET / - 1",
    b"c u GET / 200 1\n",
    b"c\tx u\n GET /// 200 1",
    b"",
    None,
]
TEXTS = [
    "Of the the, THE\nthe of  the: de la de_la with und que",
    "Of the the, THE\nthe of  the: de la de_la with und que",
    "İstanbul ΟΔΟΣ straße ½ x² ٣ 日本語 e\u0301a 𝐀b with1 wither",
    "the of la de",
    "que " * 300,
    "?!",
    "",
    None,
]
VALUES = ["a", "b", "", None, "tab\tline\nslash\\", "é😀"]
KEYS = ["hot", "hot", "hot", "Hot", "hot ", "ключ", "", "\uff5a", "😀", None]


def _generate_syslog_lines(rng: random.Random) -> list[tuple]:
    timestamps = [
        at(0),
        at(600, -1),
        at(600),
        at(3600),
        at(SECONDS_PER_DAY, -1),
        at(SECONDS_PER_DAY),
        at(SECONDS_PER_DAY + 7),
    ]
    host_ids = [1, 1, 1, 2, 3, 20, 45, -5, 999, None]
    rows = [
        (i - 3, rng.choice(host_ids), rng.choice(timestamps), "udp", line)
        for i, line in enumerate(SYSLOG_LINES * 6)
    ]
    return [
        (2**63 - 1, -(2**63), at(-1e10), None, "\ufeffbyte order mark first"),
        *rows,
        *rows[:10],
        *[rows[0]] * 50,
    ]


def _generate_log_hosts() -> list[tuple]:
    cycles = {1: 2, 2: 3, 3: 1, 4: 1, 5: 4, 6: 6, 7: 6}
    chain_ends = {-5: 777, 8: -5, 9: None, 10: None}
    chain = {host: host - 1 for host in range(11, 90)}
    environments = ["test", "TEST", " test", "prod", "", None]
    services = ["shop", "Shop", "", None, "8"]
    return [
        (
            host,
            f"host-{host % 4}",
            services[host % 5],
            services[host % 3],
            environments[host % 6],
            host % 9 or None,
            next_hop,
        )
        for host, next_hop in {**cycles, **chain_ends, **chain}.items()
    ]


def _generate_heartbeats(rng: random.Random) -> list[tuple]:
    states = ["ready", "ready", "READY", "busy", "", None]
    rows = [
        (
            1,
            at(rng.randrange(40) * 315),
            rng.choice(states),
            rng.choice([None, -1, 5, 9]),
        )
        for _ in range(60)
    ]
    rows += [
        (2, at(0), "ready", 4),
        (2, at(630), "ready", 4),
        (2, at(1260, 1), "busy", 4),
        (3, at(5), None, None),
    ]
    rows += [
        (4, at(20_000), "\uff5a", 1),
        (4, at(20_000), "😀", 1),
        (5, at(20_000 - 630), "ready", 2**62),
    ]
    return rng.sample(rows, len(rows))


def _generate_topic_messages(rng: random.Random) -> list[tuple]:
    updates = [b"old text", b"New TEXT text \xff!", b"", None]
    values_by_topic = {
        "user_log": USER_LOGS * 3,
        "app_events": APP_EVENTS * 2,
        "doc_updates": updates * 8,
        "User_Log": [b"x"],
    }
    rows = [
        (
            rng.randrange(60),
            topic,
            i % 3 - 1,
            i + 1,
            at(rng.randrange(4) * 30),
            key,
            value,
        )
        for topic, messages in values_by_topic.items()
        for i, value in enumerate(messages)
        for key in [rng.choice(["a", "A", "b", "c", "d", "e", "", None])]
    ]
    return rng.sample(rows, len(rows))


def _generate_consumer_reads(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    positions = [row[1:4] for row in messages if row[2] < 1] + [
        ("user_log", 0, 0),
        ("user_log", 9, 1),
        ("gone", 0, 1),
    ]
    positions += [("user_log", 0, 2)] * 30
    rate_by_group = {"archiver": 0.2, "indexer": 0.3, "Indexer": 0.0}
    rows = []
    for read_id in range(150):
        group = rng.choices(list(rate_by_group), [10, 20, 1])[0]
        read_at = at(rng.randrange(5) * 30, rng.choice([-1, 0, 0, 1]))
        rows.append(
            (
                read_id,
                group,
                None,
                *rng.choice(positions),
                read_at,
                rng.random() < rate_by_group[group],
            )
        )
    return rows


def _generate_topic_segments(rng: random.Random) -> list[tuple]:
    return [
        (
            topic,
            partition,
            base_offset,
            rng.choice([at(0), at(5), at(SECONDS_PER_DAY, -1), at(SECONDS_PER_DAY)]),
        )
        for topic in ("user_log", "doc_updates", "gone")
        for partition in (-1, 0, 1)
        for base_offset in (2, 5, 6, 7, 14, 20, 29)
    ]


def _generate_kv_commands(rng: random.Random) -> list[tuple]:
    operations = ["set", "set", "SET", "Delete", "delete", " set", "incr", None]
    rows = [
        (
            seq,
            at(SECONDS_PER_DAY, rng.choice([-1, 0, 1])),
            rng.choice(operations),
            rng.choice(KEYS),
            rng.choice(VALUES),
        )
        for seq in range(-20, 400, 3)
    ]
    return rng.sample(rows + rows[:30], len(rows) + 30)


def _generate_order_requests(rng: random.Random) -> list[tuple]:
    amounts = [
        None,
        Decimal("0.00"),
        Decimal("-0.01"),
        Decimal("5.00"),
        Decimal("5.00"),
        Decimal("9999999999.99"),
    ]
    channels = [
        "app",
        "web",
        "Web",
        " web ",
        "test",
        "TEST",
        " test",
        "",
        " ",
        None,
        "a/b=c%+é*",
        "007",
    ]
    rows = [
        (
            request_id,
            rng.choice([1, 1, 2, -3, None]),
            rng.choice([1, 1, 1, 2, 3, 4, 5, 99, None]),
            rng.choice(
                [at(0), at(0), at(1), at(SECONDS_PER_DAY, -1), at(SECONDS_PER_DAY)]
            ),
            rng.choice([1, 1, 2, 3, 7, 0, -2, None]),
            rng.choice(amounts),
            rng.choice(channels),
        )
        for request_id in range(-1, 200)
    ]
    rows += [(300, 7, 6, at(3), 1025, None, None), (301, 8, 7, at(3), None, None, None)]
    return rng.sample(rows + rows[:20] + [rows[5]] * 80, len(rows) + 100)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    messages = _generate_topic_messages(rng)
    digests = [hashlib.md5(content or b"").hexdigest() for content in FILES.values()]
    digests[1:5] = [digests[1].upper(), None, digests[3] + " ", "not hex"]
    content_types = [
        "application/json",
        "Application/JSON; charset=utf-8",
        " application/json",
        "",
        None,
    ]
    prices = [100.5, 0.0, -3.0, None, float("nan"), float("inf"), float("-inf")]
    return {
        "syslog_lines": _generate_syslog_lines(rng),
        "log_hosts": _generate_log_hosts(),
        "heartbeats": _generate_heartbeats(rng),
        "spool_files": [
            (
                name,
                rng.choice([1, 1, None]),
                at(rng.choice([0, 3599, 3600])),
                content,
                digest,
            )
            for (name, content), digest in zip(FILES.items(), digests)
        ],
        "http_posts": [
            (
                payload_index * 5 + type_index - 4,
                rng.choice([1, 2, None]),
                at(rng.choice([0, 7200])),
                content_type,
                payload,
            )
            for payload_index, payload in enumerate(PAYLOADS)
            for type_index, content_type in enumerate(content_types)
        ],
        "topic_messages": messages,
        "topic_segments": _generate_topic_segments(rng),
        "consumer_reads": _generate_consumer_reads(rng, messages),
        "kv_snapshot": [
            ("hot", "a"),
            ("Hot", None),
            ("untouched", None),
            ("", ""),
            ("ключ", "é😀"),
        ],
        "kv_commands": _generate_kv_commands(rng),
        "stock_levels": [
            (
                1,
                'tab\t"quoted"\\N\r\n😀',
                "toys",
                ["a", None, "a", "|"],
                Decimal("0.05"),
                40,
            ),
            (2, None, "toys", [], Decimal("-0.05"), 11),
            (3, "", "toys", None, None, 10),
            (4, " padded ", "Toys", [""], Decimal("9999999999.99"), None),
            (5, "\\N", None, [None], Decimal("0.00"), -3),
            (6, "plenty", "toys", ["x"], None, 2**31 - 1),
            (7, "owed", "", ["x"], Decimal("1.00"), -(2**31)),
        ],
        "order_requests": _generate_order_requests(rng),
        "documents": list(enumerate(TEXTS, start=-1)),
        "benchmark": list(
            enumerate(
                [
                    "THE of the",
                    "of, the",
                    "que",
                    "que missing",
                    "x² İstanbul",
                    "...",
                    "",
                    None,
                ]
            )
        ),
        "pages": list(
            enumerate([None, "b", "a", "a", "A", " a", "", "😀", "\uff5a", None] * 12)
        ),
        "region": [(0, "North"), (1, None)],
        "nation": [(0, "Alpha", 0), (1, "Beta", 1), (2, "Gamma", 9), (3, None, None)],
        "customer": [
            (key, "name", nation) for key, nation in enumerate([0, 1, 2, 3, 77, None])
        ],
        "part": [(1, "part", "Brand#1"), (2, "part", "brand#1"), (3, "part", None)],
        "orders": [
            (1, 1, "O", 1.0, datetime(1999, 12, 31, 23, 59)),
            (2, 1, "O", 1.0, datetime(2000, 1, 1)),
            (3,),
        ],
        "lineitem": [
            (
                rng.choice([1, 1, 2, 3, 9]),
                rng.choice([1, 2, 3, 9, None]),
                1,
                1,
                1.0,
                rng.choice(prices),
                discount,
            )
            for discount in [0.1, 0.0, None, float("nan")] * 25
        ],
    }
