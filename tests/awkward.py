"""Generate a small edge-case dataset. All data is synthetic, including the corrupt records.

The data is skewed: one user makes a third of the calls. Timestamps cluster on window, hour and day
boundaries, and some rows are duplicated or arrive late.
"""

import json
import random
from pathlib import Path

from callgauge.schemas import API_TOPICS, METHODS, ROLES
from tests import builders as make

NUM_USERS = 40
PATHS = [
    "",
    "status",
    "films/1",
    "films/22?at=3/4",
    "7/8/9x/",
    "films/٣",
    "films/5\n",
    "//ADMIN?x",
    "admın/keys",
    "review/9",
    'say "é"\t\\',
    "～",
    "\U0001f6001/2",
    "\U0001f600",
]
BOUNDARY_SECONDS = [
    0,
    0,
    0,
    0.001,
    1,
    5,
    5.001,
    10,
    25,
    29.999,
    30,
    30.001,
    55,
    59.999,
    60,
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return make.write_tables(
        folder,
        api_frames=_generate_frames(rng),
        enriched_messages=_generate_messages(rng),
        user_store=_store(),
        user_file_lines=_generate_file_lines(),
        call_history=_generate_history(rng),
        abuse_reviews=_generate_reviews(rng),
        recent_calls=[make.call(n, n % NUM_USERS, 30 * 86_400 + n) for n in range(100)],
        day_reviews=[
            (n, make.uid(n), make.at(0), make.at(n), None) for n in range(NUM_USERS)
        ],
    )


def _generate_bursts(
    rng: random.Random, count: int, starts: list[float]
) -> list[tuple[int, float]]:
    """Return (user number, seconds) pairs in arrival order, with about 5% arriving late."""
    calls = []
    for _ in range(count):
        user_number = 0 if rng.random() < 1 / 3 else rng.randrange(NUM_USERS)
        start = rng.choice(starts)
        calls += [
            (user_number, start + rng.choice(BOUNDARY_SECONDS))
            for _ in range(rng.randint(1, 16))
        ]
    span = max(starts) - min(starts)
    return sorted(
        calls, key=lambda c: c[1] + (rng.random() < 0.05) * rng.uniform(0, span)
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Insert duplicates at random positions after their originals, repeating one row many times."""
    rows = list(rows)
    for row in rng.sample(rows, len(rows) // 15) + [rng.choice(rows)] * 12:
        rows.insert(rng.randint(rows.index(row) + 1, len(rows)), row)
    return rows


def _log_start_times() -> list[float]:
    return [
        86_400 + seconds
        for seconds in (-3630, -630, -300, -60, -30, 0, 240, 270, 600, 3600)
    ]


def _next_offset(rng: random.Random, offsets: dict, partition: object) -> int:
    offsets[partition] = offsets.get(partition, 2**33 - 70) + rng.choice(
        [1] * 30 + [2, 5, 200]
    )
    return offsets[partition]


def _generate_frames(rng: random.Random) -> list[tuple]:
    invalid_utf8_paths = [b"a\xff", b"a\xfe", b"\xe2\x82", b"\xf0\x9f\x98x\xc0\xaf"]
    paths = [b"status"] * 25 + [path.encode() for path in PATHS] + invalid_utf8_paths
    rows, offsets = [], {}
    for user_number, seconds in _generate_bursts(rng, 90, _log_start_times()):
        value = make.payload(
            user_number, rng.choice([1] * 12 + [2, 3, 4]), rng.choice(paths)
        )
        if rng.random() < 0.08:
            value = rng.choice(
                [None, b"", value[:15], value[:16], value[:16] + b"\x81"]
            )
        topic = rng.choice([*API_TOPICS * 10, "API-V1"])
        partition = rng.randrange(2)
        offset = _next_offset(rng, offsets, (topic, partition))
        seconds += rng.choice([0] * 5 + [0.000_001, 0.000_999])
        rows.append(make.frame(offset, seconds, value, topic, partition))
    return _with_duplicates(rng, rows)


def _corrupt_document(rng: random.Random, document: dict) -> dict | bytes | None:
    text = json.dumps(document).encode()
    call = document["apiUsageEvent"]
    user = document["user"]
    return rng.choice(
        [
            None,
            b"",
            b"null",
            text[:-1],
            text + b" x",
            text + text,
            b"[" + text + b"]",
            text.replace(b'"', b"'"),
            text.replace(b"example", b"\xc9xample"),
            {**document, "user": None},
            {**document, "user": None},
            {**document, "user": {}},
            {**document, "user": ""},
            {**document, "user": {**user, "role": "user"}},
            {**document, "user": {**user, "userId": user["userId"] + "\n"}},
            {**document, "apiUsageEvent": {**call, "method": "GET"}, "user": None},
            {**document, "apiUsageEvent": {**call, "method": "GET"}},
            {**document, "apiUsageEvent": []},
            {**document, "timestamp": str(document["timestamp"])},
            {**document, "timestamp": 1.5},
            {**document, "timestamp": None},
        ]
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows, offsets = [], {}
    for user_number, seconds in _generate_bursts(rng, 90, _log_start_times()):
        changes = rng.choice(
            [{}] * 8 + [{"name": ""}, {"name": "Ünal\n"}, {"role": ROLES[1]}]
        )
        value = make.document(user_number, seconds, rng.choice(PATHS), **changes)
        if rng.random() < 0.1:
            value["apiUsageEvent"]["userId"] = make.uid(user_number).upper()
        if rng.random() < 0.01:
            value["timestamp"] = rng.choice([-1, 0])
        if rng.random() < 0.12:
            value = _corrupt_document(rng, value)
        partition = rng.randrange(3)
        lag = rng.choice([0, 0.0005, -2, 30, 30.001, 700])
        key = rng.choice([None] * 8 + [b"", b"k\xff"])
        offset = _next_offset(rng, offsets, partition)
        rows.append(make.record(offset, value, seconds + lag, partition, key))
    return _with_duplicates(rng, rows)


def _store() -> list[tuple]:
    keys, values = zip(*map(make.entry, range(30)))
    return [
        *(
            make.entry(user_number, role=ROLES[user_number % 3])
            for user_number in [*range(15), 90]
        ),
        make.entry(15, name="Unknown", email=" T1@Example.org "),
        make.entry(16, name="", email="", plan="trial"),
        make.entry(17, userId=make.uid(3).upper(), email="t17@campus.test"),
        make.entry(91, email="t91@campus.test"),
        make.entry(92, email="t92@Campus.test"),
        make.entry(18, role="Admin"),
        make.entry(19, email=None),
        make.entry(20, userId="1-2-3-4-5"),
        (keys[21], None),
        (keys[22], values[22] + "}"),
        (keys[23], "7"),
        (keys[24].upper(), values[24]),
        (keys[25] + "\n", values[25]),
    ]


def _generate_file_lines() -> list[tuple]:
    row = make.csv_row
    chain = [
        row(n, email=f"T{n + step}@example.org")
        for n in range(100, 112)
        for step in (0, 1)
    ]
    return [
        *make.file_lines(
            7, row(27), row(18), row(28, role=" User"), row(29, name='"open'), "a,b"
        ),
        *make.file_lines(
            8,
            row(27, name='"Doe, ""J"""'),
            "",
            row(30, userId=make.uid(30).upper(), name="", email='""'),
            row(30),
            row(31, name='5" \\ disk '),
            row(2, name="Renamed"),
            row(21),
            row(24),
            row(5, email="t100@example.org"),
            *chain,
        ),
        *make.file_lines(9),
        *make.file_lines(
            10, make.HEADER, row(32), row(33) + ",", row(34, name='"a"b'), " "
        ),
        (11, 1, row(35)),
    ]


def _generate_history(rng: random.Random) -> list[tuple]:
    days = [0, 1, 2, 3, 7, 8, 9, 18, 19, 20]
    starts = [
        day * 86_400 + s for day in days for s in (-30, 0, 1860, 3570, 3600, 5460.001)
    ]
    calls = [
        (user_number, seconds, rng.choice(PATHS[:4] * 6 + PATHS))
        for user_number, seconds in _generate_bursts(rng, 150, starts)
    ]
    login_bursts = {
        0: (1, 2, 3),
        30: (1, 2),
        60: (2, 3, 4),
        90: (3, 4),
        120: (8, 9),
        150: (8, 9, 1),
    }
    calls += [
        (n, second, "login") for second, users in login_bursts.items() for n in users
    ] * 6
    incomplete_details = [
        (None, None, None),
        (None, "", "User"),
        ("Tester", None, None),
        ("", "", ""),
    ]
    rows = []
    for index, (user_number, seconds, path) in enumerate(calls):
        defaults = (
            f"Tester {user_number}",
            f"t{user_number}@example.org",
            ROLES[user_number % 3],
        )
        details = rng.choice([defaults] * 20 + incomplete_details)
        version = (
            API_TOPICS[seconds > user_number * 50_000]
            if user_number % 2
            else rng.choice(API_TOPICS)
        )
        method = rng.choice(METHODS)
        rows.append(
            make.call(
                2**34 + 3 * index, user_number, seconds, path, method, version, details
            )
        )
    return _with_duplicates(rng, rows)


def _generate_reviews(rng: random.Random) -> list[tuple]:
    verdicts = [
        (rng.randrange(NUM_USERS), rng.choice([True, False, None])) for _ in range(60)
    ]
    verdicts += [(103, True), (109, True), (999, True)]
    return [
        (
            review_id,
            make.uid(user_number),
            make.at(86_400 * rng.randint(36, 39)),
            abusive,
        )
        for review_id, (user_number, abusive) in enumerate(verdicts)
    ]
