"""Small edge-case input tables. All values, including the corrupted text, are synthetic.

The data is skewed: one user and one song each account for about a third of the plays. Timestamps
are coarse-grained to produce ties and boundary values, and every nullable column contains nulls.
"""

import random
from datetime import datetime, timedelta

GENRES = ["Pop", "Rock", "Jazz"]
MOODS = ["Happy", "Sad", "Chill"]

_EDGE_CASE_IDS = [
    "",
    " 0000000a",
    "0000000B",
    "00000042",
    "00000e17",
    "é",
    "\uffff",
    "😀",
    "0000000c\n",
]
_USERS = [f"{number:08x}" for number in range(30)] + _EDGE_CASE_IDS
_SONGS = [f"{number:08x}" for number in range(100, 140)] + _EDGE_CASE_IDS
_TITLES = [
    *[
        None,
        "",
        " ",
        "NULL",
        "007",
        "Café",
        "CAFE\u0301",
        "a  b",
        " A\u00a0b",
        "a\r\nb",
    ],
    *['say "hi", twice', "back\\", "#1", "\ufeffmark"],
]
_ARTISTS = [None, "", "Ann", "ann ", "Bob", "Cy", "Di", "Øy"]
_DURATIONS = [None, -5, 0, 11, 12, 119, 120, 300, 301, 900, 900, 1800]
_WEIGHTS = [None, -1.0, 0.0, 0.1, 0.1, 0.25, 0.9, 1e-12, float("inf"), float("nan")]

_LOG_LINES = [
    "00123456,12345e67,2025-04-06 10:00:00,120",
    '"a","b","2025-03-09 02:30:00","-7"',
    '"a,""x""",b,,',
    '"","","",""',
    ",,,",
    " a , b ,2025-04-06 10:00:00,0000000000012",
    "a,b,2025-04-06 10:00:00,-2147483648",
    "a,b,2025-04-06 10:00:00,2147483648",
    "a,b,2025-04-06 10:00:00,+5",
    "a,b,2025-04-06 10:00:00, 5",
    "a,b,2025-04-06 10:00:00,٥",
    "a,b,2025-02-29 10:00:00,5",
    "a,b,2025-04-06 24:00:00,5",
    "a,b,2025-04-06 23:59:60,5",
    "a,b,2025-04-06T10:00:00,5",
    "a,b,2025-4-6 10:00:00,5.0",
    "user_id,song_id,timestamp,duration_sec",
    "",
    "a;b;c;d",
    "a,b,c",
    "a,b,,,",
    'a,"b,,',
    'a,b"c,,',
    'a,"b"c,,',
    'a,"' + 'x""' * 20_000 + '",,',
]
_SONG_LINES = [
    "00000001,Title,Ann,Pop,Happy",
    '00000001,"Other, ""again""",Ann,Pop,Happy',
    '00000002,"ends in \\",NULL, Pop ,',
    ",No id,Ann,Pop,Sad",
    '"",No id,Ann,Pop,Sad',
    "00000003,Too,many,fields,in,here",
    "00000003,😀\u2028,Øy,,",
    '00000004,"open,Ann,Pop,Sad',
    "00000005\tTabs\tAnn\tPop\tSad",
    "",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    logs = [_make_play(rng, _make_log_time(rng)) for _ in range(3000)]
    logs += rng.choices(logs, k=100) + [logs[0]] * 200
    return {
        "listening_logs": logs,
        "songs_metadata": [
            (song_id, *_make_song_details(rng)) for song_id in _SONGS[4:]
        ]
        + [("unplayed", "Unplayed", "Ed", "Polka", "Eerie")],
        "incoming_plays": _make_incoming_plays(rng, logs),
        "song_updates": _make_song_updates(rng),
        "user_preferences": _make_preferences(rng),
        "log_csv_lines": _make_file_lines(
            rng, "user_id,song_id,timestamp,duration_sec", _LOG_LINES
        ),
        "song_csv_lines": _make_file_lines(
            rng, "song_id,title,artist,genre,mood", _SONG_LINES
        ),
        "catalog_terms": [(term, "genre") for term in [*GENRES, "JAZZ"]]
        + [(term, "mood") for term in MOODS],
        "erasure_requests": [
            (request_id, user_id, None)
            for request_id, user_id in [
                *enumerate(["0000000a", " 0000000B ", "nobody", "", None])
            ]
            * 2
        ],
    }


def _make_log_time(rng: random.Random) -> datetime | None:
    if rng.random() < 0.03:
        return rng.choice(
            [None, datetime(1969, 12, 31, 23, 59, 59), datetime(2035, 1, 1)]
        )
    hour = rng.choice([0, 2, 4, 5, 12, 13, 18, 23])
    offset = timedelta(
        minutes=15 * rng.randrange(4), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    return datetime(2025, 3, 1, hour) + timedelta(days=rng.randrange(34)) + offset


def _make_play(rng: random.Random, played_at: datetime | None) -> tuple:
    user_id = _USERS[0] if rng.random() < 0.33 else rng.choice([*_USERS, None])
    song_id = _SONGS[5] if rng.random() < 0.33 else rng.choice([*_SONGS, None])
    return (
        user_id,
        song_id,
        played_at,
        2**31 - 1 if rng.random() < 0.002 else rng.choice(_DURATIONS),
    )


def _make_song_details(rng: random.Random) -> tuple:
    genre = rng.choice([*GENRES * 4, None, "", " pop", "jazz", "Polka"])
    mood = rng.choice([*MOODS * 4, "Sad", "Sad", None, "", "happy", "Sad "])
    return rng.choice(_TITLES), rng.choice(_ARTISTS), genre, mood


def _make_incoming_plays(rng: random.Random, logs: list[tuple]) -> list[tuple]:
    """Generate three days of incoming plays spanning a DST transition, sorted by arrival time."""
    delays = [0, 0, 900, 1800, 3600, 5 * 3600, 86_400, 86_401, -1, 900_000]
    rows = []
    for _ in range(500):
        received_at = datetime(2025, 3, 8) + timedelta(minutes=15 * rng.randrange(288))
        play = _make_play(rng, received_at - timedelta(seconds=rng.choice(delays)))
        rows.append((*play, received_at))
        if rng.random() < 0.15:
            extra_play = rng.choice(
                [play, play, rng.choice(logs), _make_play(rng, None)]
            )
            rows.append(
                (*extra_play, received_at + timedelta(hours=rng.choice([0, 3, 23])))
            )
    return sorted(rows, key=lambda row: row[-1])


def _make_song_updates(rng: random.Random) -> list[tuple]:
    timestamps = [timestamp for _ in range(25) if (timestamp := _make_log_time(rng))]
    song_ids = [_SONGS[5]] * 10 + _SONGS[:15] + ["new", ""]
    rows = [
        (
            update_id,
            rng.choice(song_ids),
            rng.choice(timestamps),
            rng.random() < 0.25,
            *_make_song_details(rng),
        )
        for update_id in range(120)
    ]
    return rows + rng.choices(rows, k=15)


def _make_preferences(rng: random.Random) -> list[tuple]:
    categories = [("genre", genre) for genre in [*GENRES, "pop", ""]]
    categories += [("mood", mood) for mood in [*MOODS, "Eerie"]] + [("tempo", "Fast")]
    user_ids = [*_USERS[::2], "no plays"]
    return [
        (rng.choice(user_ids), *rng.choice(categories), rng.choice(_WEIGHTS))
        for _ in range(250)
    ]


def _make_file_lines(rng: random.Random, header: str, lines: list[str]) -> list[tuple]:
    files = {
        "b.csv": [header, *lines],
        "A 1+1%.csv": ["\ufeff" + header, *rng.sample(lines, len(lines) // 2)],
        "only_header.csv": [header],
    }
    return [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
