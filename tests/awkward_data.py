"""A small dataset covering the edge cases that can occur in the inputs.

All data, including the deliberately malformed CSV lines, is synthetic. Vector values are
multiples of 1/8, so that scores and ties are exact in floating point.
"""

import math
import random
from datetime import datetime, timedelta
from itertools import pairwise

from tests.helpers import book

HOT_USER_ID = 2**40 + 1
HOT_BOOK_ID = -(2**62)
USER_IDS = [HOT_USER_ID, 2**63 - 1, -7, 0, 2**32, *range(100, 135)]
BOOK_IDS = [HOT_BOOK_ID, 2**63 - 2, 0, 2**32, *range(1, 57)]
EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, 0.0, 2.5, 6.0, -1.0]
EDGE_CASE_TITLES = [
    None,
    " ",
    "",
    'Say "hi", ok',
    "a\\b",
    "\uff5e",
    "\U0001f4da",
    "e\u0301",
    "\u00e9",
]


def make_edge_case_tables():
    rng = random.Random(7)
    user_vectors = _vectors(rng, USER_IDS[:-4])
    book_vectors = _vectors(rng, BOOK_IDS[:-5])
    return {
        "ratings": _ratings(rng),
        "books": _books(rng),
        "tag_names": _make_tag_names(),
        "book_tags": _make_book_tags(rng),
        "to_read": [_random_pair(rng) for _ in range(400)],
        "rating_feed": _make_rating_feed(rng),
        "score_requests": [(2**50 - i, *_random_pair(rng)) for i in range(60)],
        "csv_lines": _make_csv_lines(),
        "user_vectors": user_vectors,
        "book_vectors": book_vectors,
        "cluster_centres": _make_centres(book_vectors),
        "network_weights": _make_network_weights(rng),
    }


def _random_pair(rng):
    user_id = (
        HOT_USER_ID if rng.random() < 1 / 3 else rng.choice([*USER_IDS, None, 999])
    )
    return user_id, (
        HOT_BOOK_ID if rng.random() < 1 / 3 else rng.choice([*BOOK_IDS, None, 999])
    )


def _random_rating(rng):
    return (
        rng.choice(EDGE_CASE_RATINGS)
        if rng.random() < 0.15
        else float(rng.randint(1, 5))
    )


def _ratings(rng):
    rows = [(*_random_pair(rng), _random_rating(rng)) for _ in range(900)]
    all_books_ratings = [(100, book_id, 3.0) for book_id in BOOK_IDS]
    most_books_ratings = [(101, book_id, 4.0) for book_id in BOOK_IDS[4:]]
    return [
        *rows,
        *all_books_ratings,
        *most_books_ratings,
        (555, 1, None),
        (556, 998, 5.0),
        (557, 997, 4.0),
    ]


def _books(rng):
    rows = [book(None, 1, "No id")]
    for book_id in BOOK_IDS[:-2] + BOOK_IDS[:12]:
        title = (
            rng.choice(EDGE_CASE_TITLES)
            if rng.random() < 0.4
            else f"Book {book_id % 20}"
        )
        authors = rng.choice([None, "Ash", "Ash, Birch", "Cedar, Cedar"])
        rows.append(
            book(book_id, rng.choice([None, 5, 5, 5, *range(30)]), title, authors)
        )
    # These two titles sort one way in UTF-8 and the other way in UTF-16.
    return [
        *rows,
        book(7, None, "\uff5e"),
        book(7, 2**45, "\U0001f4da"),
        book(777, 3, None),
    ]


def _make_tag_names():
    rows = [(tag_id, f"tag-{tag_id % 12}") for tag_id in range(16)]
    return [
        *rows,
        (3, "Zed"),
        (3, "a, b"),
        (4, None),
        (16, None),
        (None, "no id"),
        (5, "tag-5"),
    ]


def _make_book_tags(rng):
    ext_ids = [None, 5, 5, 5, 5, 2**45, 404, *range(25)]
    tag_ids = [None, 0, 0, 0, *range(19)]
    counts = [None, -1, 3, 2**62]
    return [tuple(map(rng.choice, (ext_ids, tag_ids, counts))) for _ in range(350)]


def _make_rating_feed(rng):
    events = []
    for event_id in range(300):
        # The time range crosses midnight and the daylight saving gap in North America.
        rated_at = datetime(2024, 3, 9, 22) + timedelta(minutes=20 * rng.randrange(20))
        received_at = rated_at + timedelta(days=rng.choice([0, 0, 0, 400]))
        events.append(
            (event_id, *_random_pair(rng), _random_rating(rng), rated_at, received_at)
        )
    events += rng.sample(events, 40)
    rng.shuffle(events)
    return events


def _vectors(rng, ids):
    """Generate vectors: a third identical, two zero and one outlier; dimension 0 is constant."""
    vectors = [[0.0] + [rng.randint(-6, 8) / 8 for _ in range(49)] for _ in ids]
    for index in range(5, len(ids), 3):
        vectors[index] = vectors[0]
    vectors[3] = vectors[9] = [0.0] * 50
    vectors[4] = [64 * value for value in vectors[6]]
    return list(zip(ids, vectors))


def _make_centres(book_vectors):
    """Build cluster centres, including a duplicate, a single-book cluster and an empty cluster."""
    ids = [2**40, 3, -1, 8, 5]
    centres = [book_vectors[index][1] for index in (0, 0, 1, 4, 7)]
    return [*zip(ids, centres), (6, [1000.0] * 50)]


def _make_network_weights(rng):
    return [
        (
            layer,
            unit,
            [rng.gauss(0, 0.4 if layer else 0.02) for _ in range(n_inputs)],
            rng.gauss(0, 0.3),
            "softmax" if layer == 3 else "relu",
        )
        for layer, (n_inputs, n_units) in enumerate(pairwise([2, 32, 10, 10, 6]))
        for unit in range(n_units)
    ]


def make_book_csv_line(book_id, ext_id, title, n_fields=23):
    fields = [
        book_id,
        ext_id,
        "3",
        "x",
        "99999999999",
        "007",
        "",
        '"Ash, Birch"',
        "-50",
        title,
    ]
    return ",".join([*fields, "edition", "eng", "4.25", *["1"] * (n_fields - 13)])


def _make_csv_lines():
    files = [
        ("ratings", ["1,2,3", "-1,-2,-3.50", "1,2,3", f"{'9' * 18},007,0.{'3' * 400}"]),
        ("ratings", [f"{line},1,5" for line in range(60)]),
        (
            "ratings",
            ["user_id,book_id,rating", "1,2,3", "", "1,2", "1,2,3,", "1,,3", " 1,2,3"],
        ),
        (
            "ratings",
            [
                "1,2,NaN",
                '1,2,"3"',
                "1,2,3.",
                "1,2,.5",
                "1,2,1e3",
                "+1,2,3",
                "1,\u0662,3",
            ],
        ),
        ("ratings", ["1,2,3\u2028", f"{'9' * 19},1,1", "4,5,1"]),
        (
            "ratings_with_header",
            ["Rating,x,BOOK_ID,user_id", "4.5,a,2,1", ",,,", "4,b,2", "x,,2,1"],
        ),
        (
            "ratings_with_header",
            ["user_id,book_id,rating,", *(f"{i},1,5," for i in range(50))],
        ),
        ("ratings_with_header", ["user_id,book_id,rating,RATING", "1,2,3,4.0"]),
        ("ratings_with_header", ["user_id,boo\u212a_id,rating", "1,2,3"]),
        ("ratings_with_header", ["user_id,book_id,rating"]),
        ("ratings_with_header", ["", "", "1"]),
        (
            "books",
            [
                make_book_csv_line("1", "10", '"Say ""hi"", ok"'),
                make_book_csv_line('"2"', '""', " spaced\\ "),
                make_book_csv_line("3", "", '""'),
                make_book_csv_line("900", "1", '"' + 'long"" ' * 5000 + '"'),
                make_book_csv_line("901", "1", "next\u2028line\u0085\U0001f4da"),
                make_book_csv_line("", "1", "No id"),
                make_book_csv_line("4", "x", "Bad external id"),
                make_book_csv_line("4", "1", '"Unclosed'),
                make_book_csv_line("4", "1", 'Bare " quote'),
                make_book_csv_line("4", "1", '"Text" after'),
                make_book_csv_line("4", "1", "Short", 22),
                make_book_csv_line("4", "1", "Long", 24),
                "",
            ],
        ),
        (
            "books",
            [
                make_book_csv_line("1", "1", "Later"),
                make_book_csv_line("777", "1", ""),
                "book_id,ext_id",
            ],
        ),
        (
            "tags",
            ["1,plain", '"2","a, ""b"""', "3,", '4,""', "5, 007 ", "1,plain", '6,""""'],
        ),
        (
            "tags",
            [
                "tag_id,tag_name",
                "7,a,b",
                '8,"open',
                "9",
                "",
                ",x",
                '10,"a" ',
                "11,#\x00",
            ],
        ),
        (
            "book_tags",
            ["1,2,3", "1,2", "1,2,", "1,2,-4,x", "1,2,3.0", "1,2, 3", "1,2,3\u0085"],
        ),
        ("book_tags", ["1", "", "x,2,3", "1,2x,3", '"1",2,3', "1,2,3"]),
    ]
    rows = [
        (file_id, line_no, kind, line)
        for file_id, (kind, lines) in enumerate(files, start=2**33)
        for line_no, line in enumerate(lines, start=1)
    ]
    row_without_header = (1, 2, "ratings_with_header", "user_id,book_id,rating")
    return [*rows, row_without_header]
