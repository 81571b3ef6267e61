"""A small edge-case dataset. All rows, including malformed lines, are synthetic test data."""

import random
from datetime import datetime, timedelta, timezone

from tests.support import add_line_numbers

GUEST_USER_ID = 7
USERS = [GUEST_USER_ID, -3, 0, 2**32 + 7, 2**63 - 1, *range(100, 155)]
ARTISTS = [7, -(2**63), 0, 2**32 + 7, *range(10, 56)]

_NAMES = [
    *(
        "The Vols",
        "Vols, The",
        "the  vols ",
        "VOLS",
        "The The",
        "the",
        "the x, the",
        "x, the",
    ),
    *(
        "Bjørn Café",
        "bjørn café",
        "Bjørn Cafe",
        "Жофи Затеен",
        "ЖОФИ ЗАТЕНЕ",
        "жофи затеен",
    ),
    *(
        "Marrow",
        "Narrow",
        "Arrow",
        "Marrow",
        "Marow",
        "aMrrow",
        "Marrwo",
        "Barrow",
        "Marrows",
    ),
    *(
        "クソミヤ𝄞",
        "クソミ𝄞ヤ",
        "la" * 900,
        "la" * 899 + "al",
        'Say "Hi", \\o/',
        "Tab\tName",
    ),
    *(
        None,
        "",
        "  ",
        "null",
        "[untitled]",
        "[Untitled]",
        "The [untitled]",
        "line\nbreak, the",
    ),
]
_ALIASES = [
    *(
        (11, 10),
        (12, 10),
        (13, 12),
        (14, 14),
        (15, 14),
        (16, 17),
        (16, 18),
        (16, None),
        (None, 3),
    ),
    *(
        (40, 41),
        (41, 42),
        (42, 40),
        (39, 41),
        (5, 39),
        (44, 45),
        (45, 44),
        (50, 9999),
        (11, 10),
    ),
    *((1000 + i, 1001 + i) for i in range(20)),
]
_BAD_NUMBERS = [
    "",
    "1.0",
    "1e3",
    "ten",
    "9223372036854775808",
    "١٢",
    "+",
    "1_0",
    "0x10",
    "--1",
]
_START = datetime(2024, 3, 1, 22, tzinfo=timezone.utc)


def make_edge_case_tables():
    rng = random.Random(5)
    artist_updates = [(10, "Renamed"), (11, None), (20, "Marrow"), (777, "Unplayed")]
    return {
        "plays": _random_plays(rng, 1800)
        + [(900, 10, -1), (900, 11, 0), (901, 888, 0)],
        "later_plays": _random_plays(rng, 300)
        + [(902, 10, 3), (902, 20, -1), (903, 10, 0)],
        "artists": add_line_numbers([*zip(ARTISTS, _NAMES), *artist_updates]),
        "artist_aliases": add_line_numbers(_ALIASES),
        "user_factors": _factors(rng, [*USERS, 904]),
        "artist_factors": _factors(rng, ARTISTS),
        "submissions": _add_duplicates(
            rng, [_random_submission(rng, i) for i in range(700)]
        ),
        "rec_requests": _add_duplicates(
            rng, [_random_request(rng, i) for i in range(120)]
        ),
        **_random_dumps(rng),
    }


def _user(rng):
    return GUEST_USER_ID if rng.random() < 1 / 3 else rng.choice(USERS)


def _artist(rng):
    return ARTISTS[int(len(ARTISTS) * rng.random() ** 2)]


def _maybe_null(rng, value):
    return None if rng.random() < 0.04 else value


def _random_plays(rng, n):
    counts = [-1, 0, 1, 1, 2, 3, 7, 40, 300_000]
    rows = [(_user(rng), _artist(rng), rng.choice(counts)) for _ in range(n)]
    return [tuple(_maybe_null(rng, value) for value in row) for row in rows]


def _factors(rng, ids):
    """Generate factor vectors, some of them zero or identical.

    Components are multiples of 1/8, so scores are exact and often tie.
    """
    rows = []
    for rank in (2, 10, 20):
        for key in ids:
            random_vector = [rng.randint(-8, 8) / 8 for _ in range(rank)]
            features = rng.choices(
                [random_vector, [0.0] * rank, [0.5] * rank], [8, 1, 1]
            )[0]
            if key == GUEST_USER_ID or rng.random() < 0.85:
                rows.append((key, rank, features))
    return rows


def _random_timestamp(rng):
    """Return a timestamp on a ten-minute grid, or a microsecond later, to hit exact boundaries."""
    is_off_grid = rng.randrange(8) == 7
    return _START + timedelta(minutes=10 * rng.randrange(60), microseconds=is_off_grid)


def _random_submission(rng, submission_id):
    timestamp = _random_timestamp(rng)
    played_at = timestamp.replace(year=1969) if rng.random() < 0.03 else timestamp
    received_at = timestamp + timedelta(minutes=rng.choice([-90, 0, 1, 60, 61, 20_000]))
    by_name = rng.random() < 0.15
    name = rng.choice([*_NAMES, "Nobody"]) if by_name else None
    artist_id = None if by_name else _artist(rng)
    user_id = _maybe_null(rng, _user(rng))
    played_at = _maybe_null(rng, played_at)
    return submission_id, user_id, artist_id, name, played_at, received_at


def _random_request(rng, request_id):
    user_id = 5555 if rng.random() < 0.04 else _maybe_null(rng, _user(rng))
    return request_id, user_id, _random_timestamp(rng)


def _add_duplicates(rng, events):
    with_duplicates = (
        events + rng.sample(events, len(events) // 8) + events[:1] * (len(events) // 2)
    )
    rng.shuffle(with_duplicates)
    return with_duplicates


def _random_dumps(rng):
    plays = [f"{_user(rng)} {_artist(rng)} {rng.randint(-1, 9)}" for _ in range(600)]
    plays += [
        "\t100  10\t3 ",
        "100\x0b11\x0c+003",
        "100 12 1 extra",
        "100 10",
        "100,10,3",
    ]
    plays += ["100 10 3", "-9223372036854775808 10 1", "0" * 30 + "5 10 1"]
    names = [
        f"{key}\t{name}"
        for key, name in zip(ARTISTS[2:], _NAMES[:-1])
        if name is not None
    ]
    names += [
        "7\tThe Vols",
        " +060 \t padded ",
        "61\t",
        "62",
        "63 Name",
        "61\tLater\tField",
    ]
    aliases = ["11\t10", "12\t20", "21\t10", "21\t22", "23\t23", "13\t13"]
    aliases += [" 24 \t+025\tchecked", "26 10", "27\t\x0b1"]
    blanks = ["", " ", "\t", " \t\x0c"]
    return {
        "play_lines": add_line_numbers(
            plays + blanks + [f"100 10 {bad}" for bad in _BAD_NUMBERS]
        ),
        "artist_lines": add_line_numbers(
            names + blanks + [f"{bad}\tName" for bad in _BAD_NUMBERS]
        ),
        "alias_lines": add_line_numbers(
            aliases + blanks + [f"27\t{bad}" for bad in _BAD_NUMBERS]
        ),
    }
