"""A small synthetic dataset covering the edge cases that the schemas allow.

Values are sampled from small pools and timestamps from a coarse grid, so ties, duplicates, nulls and gaps exactly
at a threshold are common. The malformed JSON and base64 strings are deliberately corrupted for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from pyspark.sql.types import DoubleType, TimestampNTZType

from tests import samples
from tests.samples import Row, at, format_iso, payload_of
from trailhouse import schemas

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [None, "", "U1", " u1", "ü", "\uff5e", "\U0001f600"]
USERS = [f"u{i}" for i in range(24)]
DAY_OFFSETS = [0, 1, 6, 7, 8, 21, 30, 31, 35, 36, 38, 40, 61, 65]
EVENT_INTERVALS = [
    timedelta(0),
    timedelta(milliseconds=1),
    *(timedelta(minutes=minutes) for minutes in (1, 1, 5, 30, 60)),
]

EVENT_TYPES = [
    *[schemas.PAGEVIEW] * 7,
    *schemas.FORM_EVENTS * 2,
    *schemas.PURCHASE_STEPS[1:] * 2,
    schemas.SIGNED_UP,
    schemas.EXPERIMENT_VIEWED,
    "pageview",
    "",
    None,
]
REFERRERS = [
    None,
    "",
    "https://Find.test/q?x=://y",
    "http://A.TEST:8443/",
    "app://",
    "junk",
    "x://É.test#top",
]
AGENTS = [
    None,
    "",
    "Fox/12.1 Mobile",
    "Fox/x/3 TABLET mobile",
    "RoBot",
    "/7",
    "Fox/\u0663",
]
PROPERTIES = {
    "amount": [
        None,
        "",
        "10",
        "-0.5",
        "12.34",
        "12.345",
        "12,50",
        "1e3",
        "5\n",
        "999999999999.99",
        "1000000000000",
    ],
    "currency": [None, "", "eur", "EUR", "usd", "ß"],
    "order_id": [None, "", *(f"o{i}" for i in range(60))],
    "product_id": [None, "", "p1", "p2", "p3"],
    "plan": [None, None, None, "", "free", "Free", "pro"],
    "campaign": [
        None,
        None,
        None,
        None,
        None,
        "",
        "start",
        "won",
        "spring",
        "\uff5e",
        "\U0001f600",
    ],
    "experiment": [None, "colour", "layout"],
    "arm": [None, "control", "b", "B"],
    "is_trial": [None, "", "true", "false"],
    "quantity": [None, "1", "-2", "30"],
    "odd.name": [None, None, "\U0001f600x"],
    "never_filled": [None],
}

TIMESTAMP_STRINGS = [
    "2025-03-09T02:30:00",
    "2025-03-09 02:30",
    "2025-03-09T02:30Z",
    "2025-03-09",
    "2025-03-09T23:30+05:30",
    "2025-03-09T23:30:59.9999999-19:00",
    "1969-12-31T23:59:59.5Z",
    "2024-02-29T00:00:00Z",
    "2025-02-29T00:00:00Z",
    "2025-03-09T24:00:00Z",
    "2025-03-09T02:30:60Z",
    "2025-03-09T02:30:00Z\n",
    "2025-03-09Z",
    "2025-03-09T02:30:00+0200",
    "20250309T023000",
    "2025",
    "",
    None,
    1741487400000,
]
EXTRA_JSON_FIELDS = [
    '"plan":"a","Plan":"b","PLAN":null',
    '"n":12,"x":1.5,"t":true,"s":"12","st":"true","so":"{}"',
    '"list":[1, "a b", null],"nested":{"z":1, "a":{"user_id":"x"}}',
    '"a.b":"1","a b":"2","a`b":"3","größe":"4","":"5","${env:HOME}":"6","it\'s":"7","_erase":"8"',
    '"event_day":"d","load_id":"l","table_generation":"g","overflow_properties":"o","User_Id":"U","properties":"p"',
    '"event_time":"1999-01-01T00:00:00Z","ip_address":"forged","count":7',
    '"twice":1,"twice":"2","host":"first","host":"last"',
    '"text":"q\\"\\\\ \\u00e9\\n\\ud83d\\ude00 }]","never":null',
    '"session_id":5,"event_type":["x"]',
    '"event_type":null,"referrer":""',
]
INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "42",
    '"{}"',
    '[{"user_id":"u"}]',
    "{'user_id':'u'}",
    '{"user_id":"u",}',
    '{"user_id":"u"',
    '{"user_id":"u"};',
    '{"user_id":"u"}]',
    '{"user_id":"u"},{"user_id":"u"}',
    '{"user_id":"u","x":NaN}',
    '{"user_id":"u","x":01}',
    '{"user_id":"u\tv"}',
]
COOKIES = [
    None,
    "theme=dark",
    "userId=c1; sessionId=s1",
    " sessionId=s2 ;  userId=c2== ",
    "userId=; userId=c3; sessionId=",
    "olduserId=x; userid=y; x=userId=z; userId =w",
    "userId=c4; userId=c5",
]
URLS = [
    None,
    "about:blank",
    "/a",
    "https://a.test",
    "https://a.test#/x",
    "http://a.test:81?x=/y",
    "https://a.test/b/?q={1|2}#/c",
]

LEGACY_EVENTS_SCHEMA = schemas.build_schema(
    event_id=schemas.LONG,
    ts=TimestampNTZType(),
    user_id=schemas.LONG,
    event_type=schemas.TEXT,
    value=DoubleType(),
    props=schemas.TEXT,
)


def write_edge_case_dataset(folder: Path, seed: int = 1, keep_rows: bool = True) -> str:
    """Write every table to ``folder`` as Parquet. If ``keep_rows`` is false, write empty tables."""
    rng = Random(seed)
    events = _events(rng)
    tables = {
        "stored_events": (events, samples.events_schema(events)),
        "stored_identifies": (
            _generate_identify_events(rng, events),
            schemas.IDENTIFIES,
        ),
        "browser_activity": (_generate_activity(rng), schemas.ACTIVITY),
        "api_requests": (_generate_requests(rng), schemas.REQUESTS),
        "stream_records": (_generate_raw_records(rng), schemas.RECORDS),
        "gateway_log": (_generate_gateway_log(rng), schemas.GATEWAY_LOG),
        "erasure_requests": (_generate_erasure_requests(), schemas.ERASURE_REQUESTS),
        "events": (_generate_legacy_events(rng), LEGACY_EVENTS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        samples.write_parquet(
            folder / f"{name}.parquet", rows if keep_rows else [], schema
        )
    return str(folder)


def _user(rng: Random) -> str | None:
    return rng.choice(["guest", rng.choice(USERS), rng.choice(USERS + EDGE_CASE_IDS)])


def _random_timestamp(rng: Random) -> datetime:
    return at(days=rng.choice(DAY_OFFSETS), hours=rng.choice([0, 5.5, 6, 12, 23.5]))


def _events(rng: Random) -> list[Row]:
    rows = []
    for _ in range(150):
        timestamp = _random_timestamp(rng)
        user_id = _user(rng)
        session_id = rng.choice(
            ["kiosk"] * 15 + [None, "", *(f"s{i}" for i in range(45))]
        )
        clock_skew_ms = rng.choice([0, 0, 60_000, 60_001, -60_001, 10**10])
        for _ in range(rng.randint(1, 14)):
            timestamp += rng.choice(EVENT_INTERVALS)
            user_id = user_id if rng.random() < 0.9 else _user(rng)
            rows.append(
                samples.event(
                    timestamp,
                    event_type=rng.choice(EVENT_TYPES),
                    user_id=user_id,
                    session_id=session_id,
                    client_event_time=timestamp
                    - timedelta(
                        milliseconds=clock_skew_ms + rng.choice([0, 0, 0, 60_001])
                    ),
                    ip_address=rng.choice([None, "", "192.0.2.1", "192.0.2.2"]),
                    host=rng.choice(
                        ["a.test"] * 6 + ["A.test:8443", "a.test/", "", None]
                    ),
                    path=rng.choice(
                        ["/"] * 4
                        + [
                            "",
                            "/p/x/1",
                            "/p/x/2",
                            "/p/y/1",
                            "/\uff5e",
                            "/\U0001f600",
                            None,
                        ]
                    ),
                    referrer=rng.choice(REFERRERS),
                    user_agent=rng.choice(AGENTS),
                    **{name: rng.choice(values) for name, values in PROPERTIES.items()},
                )
            )
    for ip_address, interval_seconds in (("fast", 2), ("borderline", 60 / 29)):
        for i in range(40):
            timestamp = at(
                days=7, hours=23.99, milliseconds=round(i * interval_seconds * 1000)
            )
            rows.append(
                samples.event(timestamp, ip_address=ip_address, session_id=ip_address)
            )
    retried_events = [
        {
            **row,
            **dict.fromkeys(
                ("event_time", "server_event_time"), row["event_time"] + delay
            ),
            "ip_address": None,
        }
        for row in rng.sample(rows, 40)
        for delay in [rng.choice([timedelta(0), timedelta(days=1)])]
    ]
    return rows + retried_events + rng.sample(rows, 60)


def _generate_identify_events(rng: Random, events: list[Row]) -> list[Row]:
    rows = [
        samples.identify(
            event["user_id"],
            rng.choice([f"{event['user_id']}@mail.test"] * 5 + [_user(rng), None, ""]),
            event["event_time"] + rng.choice(EVENT_INTERVALS),
            session_id=event["session_id"],
            host=rng.choice(["a.test", "login.test", None]),
            ip_address=event["ip_address"],
        )
        for event in rng.sample(events, 70)
    ]
    rows += [
        samples.identify(f"seat{i}", f"seat{i + 1}", _random_timestamp(rng))
        for i in range(20)
    ]
    rows += [samples.identify(f"ring{i}", f"ring{(i + 1) % 4}") for i in range(4)]
    rows += [samples.identify("a-tail", "ring2"), samples.identify("alone", "alone")]
    return rows + rng.sample(rows, 10)


def _generate_activity(rng: Random) -> list[Row]:
    actions = [
        "load",
        "load",
        "popstate",
        "hashchange",
        "submit",
        "focus",
        "blur",
        "identify",
        "LOAD",
        None,
    ]
    reserved_key_cases = [
        '{"path":null,"user_id":"x","a":1}',
        '{"Path":"ok"," path":"ok"}',
        '{"host":null,"user_agent":"mine"}',
    ]
    properties = [
        None,
        "{}",
        *reserved_key_cases,
        *INVALID_JSON_OBJECTS[:10],
        *(f"{{{fields}}}" for fields in EXTRA_JSON_FIELDS),
    ]
    return [
        samples.action(
            rng.choice(actions + ["track"] * 6),
            at(
                days=rng.choice([-30_000, 6, 7]),
                hours=rng.choice([0, 5.5, 23.99]),
                microseconds=999,
            ),
            browser_id=rng.choice(["kiosk", f"b{rng.randrange(40)}"]),
            url=rng.choice(URLS),
            referrer=rng.choice(REFERRERS),
            user_agent=rng.choice(AGENTS),
            cookie=rng.choice(COOKIES),
            event_type=rng.choice([None, "", "Pageview", "Clicked"]),
            properties=rng.choice(properties),
            new_user_id=_user(rng),
        )
        for _ in range(300)
    ]


def _generate_request_body(rng: Random, **fields: object) -> str:
    def random_id() -> object:
        return rng.choice([_user(rng)] * 12 + [7, "7", True, "true", ["u"], "[1]"])

    ids = {
        name: random_id()
        for name in ("user_id", "prev_user_id", "new_user_id")
        if rng.random() < 0.95
    }
    client_time = rng.choice(
        [format_iso(_random_timestamp(rng)), rng.choice(TIMESTAMP_STRINGS)]
    )
    payload = {
        "event_type": rng.choice(["Pageview", "Clicked"]),
        **ids,
        "client_event_time": client_time,
        **fields,
    }
    body = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )
    if rng.random() < 0.1:
        body = '{"user_id":3,"prev_user_id":"stale",' + body[1:]
    return (
        body[:-1]
        + "".join(
            f",{extra}" for extra in rng.sample(EXTRA_JSON_FIELDS, rng.randint(0, 2))
        )
        + "}"
    )


def _generate_requests(rng: Random) -> list[Row]:
    bodies = [
        None,
        "{}",
        *INVALID_JSON_OBJECTS,
        *(f" {_generate_request_body(rng)}\r\n" for _ in range(20)),
    ]
    rows = [samples.request(body) for body in bodies]
    for _ in range(250):
        route = rng.choice(["/track"] * 12 + ["/identify"] * 4 + ["/track/", "", None])
        method = rng.choice(["POST"] * 15 + ["OPTIONS", "post", "GET"])
        received_at = at(
            days=rng.choice([6, 7]), microseconds=rng.choice([-1, 0, 1500, 10**9])
        )
        origin = rng.choice([None, "null", "https://LAST", "http://a.test:81"])
        rows.append(
            samples.request(
                _generate_request_body(rng),
                route,
                method=method,
                received_at=received_at,
                origin=origin,
            )
        )
    return rows


def _generate_raw_records(rng: Random) -> list[Row]:
    def generate_data() -> str:
        server_time = rng.choice(
            [format_iso(_random_timestamp(rng))] * 3 + [rng.choice(TIMESTAMP_STRINGS)]
        )
        return _generate_request_body(
            rng, server_event_time=server_time, ip_address="192.0.2.9"
        )

    valid_data = json.dumps(
        dict.fromkeys(
            ("server_event_time", "client_event_time"), format_iso(at(days=66))
        )
    )
    envelopes = [
        *INVALID_JSON_OBJECTS,
        f'{{"data":{valid_data}}}',
        '{"type":"event"}',
        *(
            f'{{"type":"event","data":{data}}}'
            for data in (
                "null",
                "{}",
                '"{}"',
                "5",
                f"[{valid_data}]",
                json.dumps(valid_data),
            )
        ),
        *(
            f'{{"type":{record_type},"data":{valid_data}}}'
            for record_type in ("null", '""', '"Event"', "7", '["event"]', '{"a": 1}')
        ),
        f'{{"type":"event","data":{valid_data},"data":5}}',
        f'{{"type":"alias","data":5,"more":[{{}}],"data":{valid_data},"type":"event"}}',
        f'{{"type":"event","data":{valid_data}}} x',
        *(
            f'{{"type":"{rng.choice(["event"] * 3 + ["identify"])}","data":{generate_data()}}}'
            for _ in range(250)
        ),
    ]
    padded = payload_of('{"type":"event","data":{}}'.ljust(28))
    payloads = [
        *map(payload_of, envelopes),
        payload_of(b'{"type":"\xff"}'),
        *(
            padded.rstrip("="),
            padded.replace("=", " "),
            f"{padded[:8]}\r\n\r\n{padded[8:]}",
            f"%{padded[1:]}",
        ),
    ]
    return [
        samples.raw_record(
            payload,
            shard_id=f"shard-{len(payload) % 3}",
            partition_key=["guest", "guest", "", "u1", "\uff5e"][len(payload) % 5],
            arrived_at=at(days=6, seconds=rng.choice([-1, 0, 59, 60, 5000])),
        )
        for payload in payloads + rng.sample(payloads, 20)
    ]


def _generate_gateway_log(rng: Random) -> list[Row]:
    invalid_times = [
        None,
        "-",
        "31/Apr/2025:00:00:00 +0000",
        "09/mar/2025:00:00:00 +0000",
        "09/Mar/2025:00:00:60 +0000",
    ]
    rows = []
    for i in range(300):
        timestamp = at(
            days=6, hours=rng.choice([0, 6, 23.5]), seconds=rng.choice([0, 299, 300])
        )
        formatted_time = f"{timestamp:%d/Mar/%Y:%H:%M:%S} {rng.choice(['+0000'] * 6 + ['-0730', '+0200'])}"
        rows.append(
            {
                "request_id": f"r{i}",
                "request_time": rng.choice([formatted_time] * 30 + invalid_times),
                "http_method": rng.choice(["POST"] * 5 + ["OPTIONS", "post", None]),
                "resource_path": rng.choice(
                    ["/track", "/track", "/identify", "/admin", "-", None]
                ),
                "status": rng.choice(
                    ["200"] * 9
                    + ["400", "499", "500", "599", "600", "-", "20", "200\n", None]
                ),
                "response_length": rng.choice(
                    ["17", "0", "-", "-1", "9" * 12, "9" * 13, None]
                ),
                "integration_error_message": rng.choice(
                    ["-", "-", "", None, "KeyError"]
                ),
            }
        )
    return rows + rng.sample(rows, 40)


def _generate_erasure_requests() -> list[Row]:
    user_ids = [
        None,
        "",
        "u1",
        "u1",
        "U2",
        "nobody",
        "guest@mail.test",
        "u3@mail.test",
        "ring1",
    ]
    return [
        {"erasure_id": i, "user_id": user_id, "requested_at": at()}
        for i, user_id in enumerate(user_ids)
    ]


def _generate_legacy_events(rng: Random) -> list[Row]:
    props = [
        None,
        '{"legacy_event_id":"x","Legacy_Event_Id":"y"}',
        "[1]",
        *(f"{{{extra}}}" for extra in EXTRA_JSON_FIELDS),
    ]
    return [
        {
            "event_id": rng.randrange(30),
            "ts": rng.choice(
                [
                    None,
                    datetime(2025, 3, 9, 2, 30),
                    datetime(2024, 1, 1, 23, 59, 59, 999_999),
                ]
            ),
            "user_id": rng.choice([None, 0, -5, 2**62]),
            "event_type": rng.choice([None, "view", "View", "click"]),
            "props": rng.choice(props),
        }
        for _ in range(80)
    ]
