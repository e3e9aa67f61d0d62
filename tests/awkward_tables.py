"""Small edge-case tables with ties, nulls, duplicates, boundary values and text that breaks parsers.

All data is synthetic, including the corrupted messages and files. Values are sampled from
small pools with a fixed seed, so that otherwise rare collisions occur frequently.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from tests.support import when

NAN = float("nan")
MICROSECOND = timedelta(microseconds=1)
CSV_QUOTING_CASES = ['a "b", c', "back\\slash\\", "two\nlines", "cr\r\nlf"]
TEXTS = [None, "", " ", "ann", "Ann", " ann ", *CSV_QUOTING_CASES, "Жанна", "😀", "#1"]
FIELDS = ["name", "email", "role"]


def boundary_timestamps(*boundaries: str) -> list[datetime]:
    return [
        when(boundary) + offset * MICROSECOND
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]


def with_duplicates(rows: list, rng: Random) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(all_rows)
    return all_rows


def retail_sales(rng: Random) -> list[tuple]:
    pick = rng.choice
    rows = [
        (
            pick([None, "", "T1", "T2", "😀", "\ufffd"]),
            pick([None, "", "hot", "hot", "hot", "hot", *(f"c{n}" for n in range(12))]),
            pick([None, "", "A", "A", "a", "B", "C", "D", "😀"]),
            pick([None] * 25 + ["pen", "cup", ""]),
            pick([None, None, 0.0, 2.5, 2.5, 1.005, 4.0, NAN]),
            pick([None, None, 0.0, 1.0, 1.0, 2.0, 3.0, -1.5, 0.4, 2.0**31, NAN]),
            pick([None, None, 0.0, 5.0, 7.0, 0.01, 0.02, 1.005, -2.675, NAN]),
            pick(TEXTS),
            pick(TEXTS),
            pick(
                [
                    None,
                    *(
                        date(2024, 12, 20) + timedelta(days=n)
                        for n in (0, 0, 1, 7, 8, 15, 40)
                    ),
                ]
            ),
            pick([None, True, False]),
        )
        for _ in range(400)
    ]
    return with_duplicates(rows, rng)


def user_events(rng: Random) -> list[tuple]:
    pick = rng.choice
    timestamps = boundary_timestamps(
        "2025-03-09 02:30",
        "2025-05-05",
        "2025-09-24",
        "2025-10-01 03:00",
        "2025-10-09",
        "2025-11-02",
    )
    rows = [
        (
            pick([7, 2**40, -1, *[rng.randrange(150)] * 4]),
            pick(["login", "Login", "", "purchase"]),
            pick([0, 5, -3, 2**33]),
            pick(timestamps),
            rng.randrange(1, 7),
        )
        for _ in range(400)
    ]
    return with_duplicates(rows, rng)


def _random_statement(rng: Random) -> tuple:
    fields = rng.sample([*FIELDS, "Name"], rng.randrange(4))
    timestamp = rng.choice(
        boundary_timestamps("2025-10-30", "2025-10-30 12:00", "2025-10-31")
    )
    return timestamp, rng.choice(["", "op"]), fields, *rng.choices(TEXTS, k=3)


def accounts(rng: Random) -> dict[str, list]:
    pick = rng.choice
    emails = [None, "", *(f"{n}@example.com" for n in range(150))]
    timestamps = [
        None,
        *boundary_timestamps(
            "2025-03-09 02:30", "2025-10-01", "2025-10-30", "2025-10-31"
        ),
    ]
    audit_log = []
    for row_id in rng.sample(range(-5, 900), 250):
        field = pick([*FIELDS, *FIELDS, "Email", None])
        values = rng.choices(emails if field == "email" else TEXTS, k=2)
        audit_log.append(
            (
                row_id,
                pick([None, 0, *range(-4, 70)]),
                pick(timestamps),
                pick(TEXTS),
                field,
                *values,
            )
        )
    updates_by_id = [
        (row_id, pick([0, pick(range(-4, 70))]), *_random_statement(rng))
        for row_id in rng.sample(range(999), 200)
    ]
    return {
        "app_users": [
            (user_id, pick(TEXTS), pick(emails), pick(TEXTS), pick(timestamps))
            for user_id in range(-4, 60, 2)
        ],
        "user_updates": with_duplicates(updates_by_id, rng),
        "name_updates": [
            (row_id, pick(TEXTS), *_random_statement(rng))
            for row_id in rng.sample(range(999), 150)
        ],
        "users_audit": audit_log,
    }


def documents(rng: Random) -> dict[str, list]:
    pick = rng.choice
    registration_dates = [
        None,
        when("2023-01-01"),
        when("2023-01-01"),
        *boundary_timestamps("2024-01-02 12:00", "2024-01-05 12:00"),
    ]
    event_times = [
        None,
        when("2023-11-05 01:30"),
        *boundary_timestamps(
            "2024-01-17 12:00", "2024-01-21 12:00", "2024-02-04 12:00"
        ),
    ]

    def generate_body() -> dict:
        user_info = pick(
            [
                None,
                *[
                    {
                        "email": pick([None, "", "a@example.com"]),
                        "registration_date": pick(registration_dates),
                    }
                ]
                * 9,
            ]
        )
        return {
            "event_type": pick(TEXTS),
            "event_time": pick(event_times),
            "user_info": user_info,
            "payload": pick(TEXTS),
        }

    source = [
        {"doc_id": doc_id, "user_id": pick([None, 1, *range(80)]), **generate_body()}
        for doc_id in range(400)
    ]
    archive = {
        row["user_id"]: row
        for row in source
        if row["user_id"] is not None and row["user_id"] % 4
    }
    modified_archive = [
        row | dict([pick(list(generate_body().items()))]) if rng.random() < 0.4 else row
        for row in archive.values()
    ]
    rng.shuffle(source)
    return {
        "user_documents": source,
        "archived_users": [*modified_archive, {"user_id": 500, "doc_id": 1}],
    }


def logins(rng: Random) -> dict[str, list]:
    pick = rng.choice
    event_times = [
        None,
        *boundary_timestamps(
            "1970-01-01", "2025-10-20 10:00", "2025-10-23", "2106-02-07 06:28:16"
        ),
    ]
    malformed_payloads = [
        None,
        b"",
        b" ",
        b"\xff{}",
        b"null",
        b"7",
        b'"x"',
        b"[]",
        b'[{"user":"a"}]',
        b"{}",
        b'{"user":"a"',
    ]
    valid_payload = b'{"user":"a","event":"b","timestamp":1}'
    malformed_payloads += [
        valid_payload + b" x",
        valid_payload + b"," + valid_payload,
        valid_payload + b"]",
        valid_payload.replace(b'"', b"'"),
        valid_payload.title(),
    ]

    def generate_payload() -> bytes | None:
        fields = {
            "user": pick([*TEXTS, 5]),
            "event": pick(["login"] * 5 + ["", None, ["login"]]),
            "timestamp": pick(
                [
                    0,
                    1760954400.999999,
                    1761177600,
                    1.7612e9,
                    2**32 - 0.5,
                    2**32,
                    -0.5,
                    "1",
                    True,
                    None,
                ]
            ),
            "meta": {"user": "other"},
        }
        sampled_fields = rng.sample(list(fields.items()), pick([3, 4, 4, 4]))
        return (
            pick(malformed_payloads)
            if rng.random() < 0.2
            else json.dumps(dict(sampled_fields), ensure_ascii=pick([0, 1])).encode()
        )

    outbox = [
        (
            login_id,
            pick([*TEXTS, "x" * 40_000]),
            pick(["login", "signup", "", None]),
            pick(event_times),
            pick([None, 0, 0, 1]),
        )
        for login_id in range(-3, 300, 2)
    ]
    arrival_times = boundary_timestamps("2025-10-20", "2025-10-21", "2025-10-25")
    return {
        "user_logins": [
            (*row[:4], None if row[4] is None else bool(row[4])) for row in outbox
        ],
        "login_topic": [
            (
                n % 3,
                100 + n,
                pick([None, 5, pick(range(150))]),
                generate_payload(),
                pick(arrival_times),
            )
            for n in range(500)
        ],
    }


def _random_csv(rng: Random, header: list[str], pools: list[list]) -> bytes:
    out = io.StringIO()
    records = [
        [rng.choice(pool) for pool in pools] + ["surplus"]
        for _ in range(rng.choice([0, 5, 25]))
    ]
    for record in [
        header,
        *(record[: len(header) + rng.choice([-1, 0, 0, 0, 1])] for record in records),
    ]:
        line_ending = rng.choice(["\n", "\r\n"])
        out.write(line_ending if rng.random() < 0.1 else "")
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(out, lineterminator=line_ending, quoting=quoting).writerow(record)
    return (
        rng.choice(["", "\ufeff"])
        + rng.choice([out.getvalue(), out.getvalue().rstrip("\r\n")])
    ).encode()


def files(rng: Random) -> dict[str, list]:
    pick = rng.choice
    numbers = [
        "",
        "2",
        "2",
        "+3.",
        ".5",
        "-1e1",
        "2.50",
        "NaN",
        "n/a",
        "12,5",
        " 4",
        "1d",
        "Infinity",
    ]
    dates = ["", "2025-01-31", "2025-02-01", "2025-02-30", "2025-1-5", "31.12.2024"]
    pools = {
        "order_id": ["1", "+2", "-3", "", "9223372036854775807"],
        "product": [
            "laptop",
            "telephone",
            "Laptop",
            " laptop",
            "",
            "a\nlaptop",
            'tablet 9"',
        ],
        "amount": numbers,
        "date": dates,
        "paid": ["TRUE", "false", ""],
        "big": ["1", "9223372036854775808"],
        "": [""],
        'a,"b"': TEXTS,
    }
    headers = [
        rng.choices([*pools, "product", "product"], k=rng.randrange(2, 8))
        for _ in range(50)
    ]
    bodies = [
        _random_csv(rng, header, [pools[name] for name in header]) for header in headers
    ]
    bodies += [
        b"",
        b"\r\n\n",
        b"\xef\xbb\xbf",
        "product\nчай".encode("cp1251"),
        b"Product;amount\nlaptop;1",
    ] * 2
    names = [f"sales_2025-10-01_00:{n:02d}:99" for n in range(len(bodies))]
    files_by_path = {
        f"data/{'archive/' * (n % 2)}{name}.csv": body
        for n, (name, body) in enumerate(zip(names, bodies))
    }
    edge_case_patterns = [
        "{}_filter.csv",
        "{}.csv.tmp",
        "{}xcsv",
        "held/{}.csv",
        "archive/{}.csv",
        "_{}.csv",
        "a/b/c/{}.csv",
    ]
    files_by_path |= {
        f"data/{pattern.format(names[0])}": b"product\nlaptop\n"
        for pattern in edge_case_patterns
    }
    files_by_path[f"data/{names[0]}.csv"] = b"product\ntelephone\n"
    flags = ["tRUE", "no", ""]
    retail_pools = [
        TEXTS,
        TEXTS,
        ["A", "B", ""],
        ["", "", "", "pen"],
        *[numbers] * 3,
        TEXTS,
        TEXTS,
        dates,
        flags,
    ]
    files_by_path |= {
        f"retail/{'late/' * (n % 2)}export:{n}.csv": _random_csv(
            rng, list("abcdefghijk"), retail_pools
        )
        for n in range(20)
    }

    keys = ["log"] * 8 + [
        "Log",
        "a/b c+%41.txt",
        "sales_/_filter.csv",
        "sales_é 1%20:_filter.csv",
        "sales__filter.csv",
    ]
    keys += [f"{name}_filter.csv" for name in names[:20]] + [
        f"{names[21]}_filter.csv.bak"
    ]
    timestamps = boundary_timestamps("2025-10-27", "2025-10-28 03:00", "2025-10-29")
    contents = [b"", b"a", b"\xff\x00", b"product\nlaptop\n"]
    versions = [
        (n, pick(keys), pick(timestamps), pick(contents))
        for n in rng.sample(range(-9, 900), 120)
    ]
    return {
        "landing_files": [
            (path, pick(timestamps), body) for path, body in files_by_path.items()
        ],
        "object_versions": versions,
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    tables = {"retail_sales": retail_sales(rng), "user_events": user_events(rng)}
    return tables | accounts(rng) | documents(rng) | logins(rng) | files(rng)
