"""Synthetic tables covering the edge cases that their schemas allow.

A few clients send many pings with identical timestamps, exactly on, just before and just after
every time boundary the jobs use. The data is skewed: one client sends a third of the pings. Any
struct, list, entry or field can be null, strings differ only in case, whitespace or Unicode
normalization form, and numbers far exceed the 32-bit range.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta

from pingtally.sources.schemas import COMPONENTS
from tests.support.tables import (
    at,
    make_baseline_ping,
    make_core_ping,
    make_migration_ping,
    make_upload,
)

_CLIENTS = [None, "", " ", "a", "A", "a\x00b", "é", "é", "\U0001f600", "～"]
_CLIENTS += [f"client-{number}" for number in range(60)]
_BUILDS = [
    None,
    "",
    "7",
    "007",
    "8",
    "10",
    "10\n",
    "10 ",
    "-3",
    "٣",
    "9" * 18,
    "9" * 19,
    "dev",
]
_VERSIONS = [
    None,
    "",
    "1",
    "1",
    "2",
    "2",
    "02",
    "2 ",
    "2\n",
    "10",
    "9" * 9,
    "9" * 10,
    "v" * 2400,
]
_SYSTEMS = [None, "9", "9.0", "10"]
_DEVICES = [None, "", "Phone", "phone", "Phone ", "Café", "Café", "a\x00b", "a\x00c"]
_CODES = [1, 1, 1, 2, 2, 3, 0, -1, 2**32 + 1, 2**63 - 1, 2**63 - 2, -(2**63)]
_DURATIONS = [0, 1, 4, 5, 6, 49, 50, -1, -5, -6, 10**9, 2**53 + 3, -(2**53) - 3]
_DAYS = [
    "01-06",
    "01-09",
    "01-10",
    "01-13",
    "01-20",
    "01-27",
    "01-31",
    "02-01",
    "02-03",
    "02-04",
]
_LIVE_DAYS = ["02-07", "02-08", "02-09", "02-10"]
_MINUTES = [0, 0, 15, 30, 60, 90, 120, 720, 1380, 1410, 1425]
_DELAY_MINUTES = [0, -5, 15, 60, 1440, 10080, 30_000_000]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {"migration_uploads": generate_edge_case_uploads()}
    for ping_type, make_ping in (
        ("migration", _random_migration_ping),
        ("baseline", _random_baseline_ping),
        ("core", _random_core_ping),
    ):
        stable = _generate_pings_with_duplicates(
            rng, make_ping, _DAYS + _LIVE_DAYS, 450
        )
        live = _generate_pings_with_duplicates(rng, make_ping, _LIVE_DAYS, 250)
        overlapping = [
            ping for ping in stable if ping["submission_timestamp"] >= at("02-07")
        ]
        tables[f"{ping_type}_stable"] = stable
        tables[f"{ping_type}_live"] = live + rng.sample(
            overlapping, len(overlapping) // 2
        )
    return tables


def _generate_pings_with_duplicates(
    chance: random.Random, make_ping: Callable, days: list[str], count: int
) -> list[dict]:
    pings = [
        make_ping(chance, _random_client_id(chance), _random_timestamp(chance, days))
        for _ in range(count)
    ]
    for ping in pings:
        ping["document_id"] = f"{chance.choice(_CLIENTS[1:])}{chance.getrandbits(48):x}"
    resent = [
        ping | {"submission_timestamp": _random_timestamp(chance, days)}
        for ping in pings[::10]
    ]
    # A document ID can be resent with a different payload, provided the timestamp also differs.
    modified = [
        make_ping(
            chance,
            _random_client_id(chance),
            ping["submission_timestamp"] + timedelta(seconds=7),
        )
        | {"document_id": ping["document_id"]}
        for ping in pings[5::15]
    ]
    pings += resent + modified + pings[::8] + pings[:1] * 20
    chance.shuffle(pings)
    return pings


def _random_client_id(chance: random.Random) -> str | None:
    return "clone" if chance.random() < 1 / 3 else chance.choice(_CLIENTS)


def _random_timestamp(chance: random.Random, days: list[str]) -> datetime:
    jitter = chance.choice([0, 0, 0, 1, -1])
    return at(chance.choice(days)) + timedelta(
        minutes=chance.choice(_MINUTES), microseconds=jitter
    )


def _random_migration_ping(
    chance: random.Random, client: str | None, time: datetime
) -> dict:
    def sample_component_values(values: list, probability: float) -> dict:
        return {
            name: chance.choice(values)
            for name in COMPONENTS
            if chance.random() < probability
        }

    keys = chance.choices(
        [*COMPONENTS, "__other__", "History", None], k=chance.randrange(12)
    )
    entries = [
        (key, chance.choice(_VERSIONS)) if chance.random() < 0.95 else None
        for key in keys
    ]
    flags = chance.choice(
        [[False], [False], [False] * 9 + [True], [False, True], [True]]
    )
    ping = make_migration_ping(
        client,
        time,
        build=chance.choice(_BUILDS),
        os=chance.choice(_SYSTEMS),
        device=chance.choice(_DEVICES),
        seq=chance.choice([None, -1, 2**63 - 1, *range(12)]),
        ended=time.replace(microsecond=0)
        - timedelta(minutes=chance.choice(_DELAY_MINUTES)),
        failure_codes=sample_component_values(_CODES, chance.choice([0, 0.5])),
        success_codes=sample_component_values(_CODES, chance.choice([0, 0.3])),
        durations=sample_component_values(
            [None, *_DURATIONS], chance.choice([0.1, 0.6])
        ),
        versions=entries if chance.random() < 0.9 else None,
        **sample_component_values(flags, chance.choice([0, 0.5, 0.8, 1])),
    )
    _nullify_random_fields(chance, ping["metrics"], list(ping["metrics"]))
    return _nullify_random_fields(chance, ping, ["client_info", "ping_info", "metrics"])


def _random_baseline_ping(
    chance: random.Random, client: str | None, time: datetime
) -> dict:
    return _nullify_random_fields(
        chance, make_baseline_ping(client, time), ["client_info"]
    )


def _random_core_ping(
    chance: random.Random, client: str | None, time: datetime
) -> dict:
    ping = make_core_ping(
        f"waiting-{chance.randrange(30)}" if chance.random() < 0.2 else client,
        time,
        app=chance.choice(["Legacy"] * 12 + ["legacy", None]),
        channel=chance.choice(["beta"] * 12 + ["beta ", None]),
        version=chance.choice([None, "", "68.1", "68.2"]),
        os=chance.choice([*_SYSTEMS[:-1], "4"]),
        device=chance.choice([*_DEVICES[:-1], "Old phone"]),
    )
    return _nullify_random_fields(chance, ping, ["metadata", "normalized_os"])


def _nullify_random_fields(
    chance: random.Random, record: dict, field_names: list[str]
) -> dict:
    record.update({name: None for name in field_names if chance.random() < 0.03})
    return record


def generate_edge_case_uploads() -> list[dict]:
    """Return test uploads, most of which have deliberately corrupted bodies."""

    def make_metric_json(group: str, name: str, value: str) -> str:
        return f'{{"metrics": {{"{group}": {{"migration_{name}": {value}}}}}}}'

    valid_body = json.dumps(
        {
            "client_info": {
                "client_id": "café",
                "app_build": "7",
                "extra": [1, {"a": None}],
            },
            "ping_info": {"seq": 3, "end_time": "2020-02-09T09:59:00Z"},
            "metrics": {
                "boolean": {
                    "migration_fxa_any_failures": True,
                    "migration_Fxa_any_failures": "x",
                },
                "timespan": {
                    "migration_fxa_total_duration": {"value": -7, "unit": "ms"}
                },
                "counter": {
                    "migration_fxa_any_failures": None,
                    "": 1,
                    'quo"te.d': {"a": 1},
                },
                "Boolean": {"migration_fxa_any_failures": 1},
            },
        }
    )
    values = [
        "true",
        "false",
        "null",
        '"true"',
        '""',
        '"1"',
        "0",
        "-0",
        "1",
        "1.0",
        "1e2",
    ]
    values += ["[]", "[1]"]
    values += [
        "{}",
        '{"value": 1}',
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        str(-(2**63) - 1),
    ]
    malformed = [
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": -Infinity}',
        '{"a": 01}',
        '{"a": +1}',
    ]
    malformed += [
        '{"a": .5}',
        '{"a": 1.}',
        '{"a": 1,}',
        '{"a": [1,]}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
    ]
    malformed += [
        '{"a": True}',
        '{"a": "\\u12"}',
        "{} // note",
        "/* note */ {}",
        "﻿{}",
        " {}",
    ]
    malformed += [
        "{}{}",
        "{} {}",
        "{},{}",
        "{}]",
        "{}}",
        "{} x",
        "{}\x00",
        "{}\x0c",
        "{",
        "}",
        "{,}",
    ]
    malformed += [
        '{},{"seal": "1"}]',
        '{"_seal": "1"} {}',
        '{"a": "b}',
        '{"a":}',
        '{"a": {"b": 1}',
    ]
    bodies = [
        None,
        "",
        " ",
        "null",
        "1",
        '"{}"',
        "[]",
        "[{}]",
        "<p>Offline</p>",
        *malformed,
    ]
    bodies += [
        "{}",
        " \t\r\n{}\n",
        '{"seal": {"a": 1}}',
        '{"_mistyped": "x"}',
        '{"a": 1e999}',
    ]
    bodies += ['{"metrics": null}', '{"metrics": {"boolean": null}}']
    bodies += [
        '{"Metrics": {"x": {"y": 1}}}',
        '{"_seal": {"a": 1}}',
        '{"_rejected": "x"}',
    ]
    bodies += [
        '{"metrics": {"text": "{\\"a\\": 1}", "list": [{"a": 1}], "new": {"\\u00e9": null}}}'
    ]
    bodies += [
        valid_body,
        valid_body[:-1],
        valid_body[:40],
        valid_body * 2,
        json.dumps(json.loads(valid_body), indent=2),
    ]
    bodies += [
        valid_body.replace("_fxa_", "_\\u0066xa_"),
        json.dumps({"log": "x" * 100_000}),
    ]
    bodies += [
        '{"a": ' + "9" * 60 + "}",
        '{"ping_info": {"end_time": "2020-02-09T11:00+01:00"}}',
    ]
    for value in values:
        bodies.append(make_metric_json("boolean", "search_any_failures", value))
        bodies.append(make_metric_json("counter", "logins_success_reason", value))
        bodies.append(make_metric_json("timespan", "history_total_duration", value))
        bodies.append(
            make_metric_json(
                "timespan", "history_total_duration", f'{{"value": {value}}}'
            )
        )

    timestamps = ["02-08 23:59:59.999999", "02-09 00:00", "02-09 10:30"]
    uploads = [
        make_upload(body, timestamps[index % 3]) for index, body in enumerate(bodies)
    ]
    blank_id_uploads = [
        make_upload(body, document=doc_id)
        for body in (valid_body, None)
        for doc_id in (None, "", " ")
    ]
    return uploads + blank_id_uploads
