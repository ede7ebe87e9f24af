"""Generate a small e-commerce dataset that covers edge cases in every input table.

All data is synthetic, including the malformed lines and log entries. It contains nulls, NaN, duplicates,
ties, extreme IDs and timestamps, and key skew: one user and one product each account for a third of the ratings.
"""

import random
from datetime import UTC, datetime, timedelta

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
USERS = [7, 0, -3, LARGEST, SMALLEST, 2**32 + 7, *range(10, 34)]
PRODUCTS = [5, 0, -9, LARGEST, SMALLEST, 2**32 + 5, *range(100, 140)]
NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_SCORES = [0.0, -1.0, 10.0, 3.0000001, 1.25, NAN, INFINITY, -INFINITY]
EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    21_599,
    9_999_999_999,
    10_000_000_000,
    1_704_067_199_000,
    LARGEST,
    SMALLEST,
]
LABELS = [
    "tea",
    "Tea",
    " tea\t",
    "cup",
    "pot",
    "mug",
    "jar",
    "é",
    "é",
    "　茶",
    "～",
    "😀",
    "",
    " ",
]
NAMES = ["茶杯", " padded ", '"a ""b"" c', "", "～", "😀", "zebra"]
EDGE_CASE_FIELDS = [
    "",
    " ",
    "x",
    "+7",
    "007",
    "7.0",
    "4.",
    ".5",
    "4.5e0",
    "1e999",
    "NaN",
    "Infinity",
    "4d",
    "0x1p2",
    "-0",
]
EDGE_CASE_FIELDS += [
    "٧",
    "7\x7f",
    " 7",
    " 7\r",
    "9223372036854775808",
    "-9223372036854775808",
    "1_0",
    "7\n8",
    "+",
    ".",
]
EDGE_CASE_KEY_IDS = ["07", "+7", " 7", "-0", "7:old", "", "9" * 20]
START = datetime(2024, 1, 31, 22, 0, tzinfo=UTC)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return randomly ordered rows for all twelve input tables, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    ratings = [tuple(gen.or_null(value) for value in gen.rating()) for _ in range(500)]
    non_null_ratings = [rating for rating in ratings if None not in rating]
    events = gen.with_repeats(
        [gen.rating() for _ in range(250)] + non_null_ratings[:10]
    )
    products = [
        (
            product,
            *map(
                gen.or_null,
                (gen.choice(NAMES), gen.choice(NAMES), gen.labels(), gen.labels()),
            ),
        )
        for product in PRODUCTS[:-4] + PRODUCTS[:8]
    ]
    tables = {
        "ratings": gen.with_repeats(ratings) + [(None, None, None, None)] * 2,
        "products": gen.with_repeats(products),
        "rating_events": [
            (3 * i - 50, gen.moment(i), *event) for i, event in enumerate(events)
        ],
        "rating_lines": list(
            enumerate(gen.texts(",", [*non_null_ratings[:20], *events]), 1)
        ),
        "product_lines": [(2 * i, gen.product_line()) for i in range(80)],
        "rating_messages": [
            (i * 5, gen.moment(i), gen.or_null("key"), gen.or_null(text))
            for i, text in enumerate(gen.texts("|", [*events, *non_null_ratings[:40]]))
        ],
        "app_logs": [
            (i * 2, gen.moment(i), gen.or_null(gen.log_line(text)))
            for i, text in enumerate(gen.texts("|", events))
        ],
        "recent_lists": [
            (
                key,
                gen.texts(
                    ":",
                    [gen.rating()[1:3] for _ in range(gen.choice([0, 1, 5, 21, 30]))],
                ),
            )
            for key in [f"userId:{user}" for user in (*USERS[:20], *EDGE_CASE_KEY_IDS)]
            + ["userid:7", "cart:7"]
        ],
        "product_recs": [
            (
                product,
                gen.recs(
                    [other for other in PRODUCTS if other != product],
                    [0, 1, 3, 8, 22, 40],
                ),
            )
            for product in PRODUCTS[:-5]
        ],
        "stream_recs": [
            (
                4 * i - 9,
                gen.moment(gen.randrange(280)),
                gen.hot_or_any(USERS),
                gen.recs(PRODUCTS, [0, 2, 20]),
            )
            for i in range(50)
        ],
        "product_factors": gen.factors(PRODUCTS[:-6] + [999]),
        "user_factors": gen.factors(USERS[:-5] + [888]),
    }
    return {name: gen.sample(rows, len(rows)) for name, rows in tables.items()}


class _EdgeCaseGenerator(random.Random):
    def or_null(self, value):
        return None if self.random() < 0.06 else value

    def sometimes(self, default, edge_cases: list):
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def hot_or_any(self, ids: list[int]) -> int:
        return ids[0] if self.random() < 1 / 3 else self.choice(ids)

    def with_repeats(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 8)

    def moment(self, step: int) -> datetime:
        return START + timedelta(
            minutes=10 * (step // 2), microseconds=999_999 * (step // 4 % 2)
        )

    def rating(self) -> tuple:
        score = self.sometimes(self.randint(2, 10) / 2, EDGE_CASE_SCORES)
        rated_at = self.sometimes(
            int(START.timestamp()) + 3_600 * self.choice([-1_500, -750, -1, 0, 2, 30]),
            EDGE_CASE_TIMESTAMPS,
        )
        return self.hot_or_any(USERS), self.hot_or_any(PRODUCTS), score, rated_at

    def labels(self) -> str:
        return "|".join(self.choices(LABELS, k=self.randint(1, 8)))

    def text(self, separator: str, values) -> str:
        fields = [
            self.sometimes(str(value), [*EDGE_CASE_FIELDS, *[f"\t{value} "] * 9])
            for value in values
        ]
        return separator.join(
            self.sometimes(
                fields, [[], [" "], fields[:-1], [*fields, "extra"], [*fields, "", ""]]
            )
        )

    def texts(self, separator: str, records: list[tuple]) -> list[str]:
        return [self.text(separator, record) for record in records]

    def product_line(self) -> str:
        values = [
            self.hot_or_any(PRODUCTS),
            self.choice(NAMES),
            "1,2",
            "X-1",
            "http://img.example/a,b.jpg",
        ]
        return self.text("^", [*values, self.labels(), self.labels()])

    def log_line(self, payload: str) -> str:
        marker = "PRODUCT_RATING_PREFIX:"
        well_formed_lines = [f"INFO shop - {marker}{payload}"] * 5
        return self.choice(
            [
                *well_formed_lines,
                f"{marker} {payload}{marker}junk",
                f"trace\n{marker}{payload}\n",
                marker.lower() + payload,
                "",
            ]
        )

    def recs(self, products: list[int], lengths: list[int]) -> list[dict]:
        scores = [0.3, 0.6, 0.6001, 0.7, 0.7, 0.75, 0.9, 1.0]
        return [
            {"product_id": product, "score": self.choice(scores)}
            for product in self.sample(products, self.choice(lengths))
        ]

    def factors(self, ids: list[int]) -> list[tuple]:
        centroids = [[self.gauss(0.1, 0.4) for _ in range(50)] for _ in range(3)]
        vectors = [
            [round(value + self.gauss(0, 0.3), 4) for value in self.choice(centroids)]
            for _ in ids
        ]
        vectors[6:10] = [
            [0.0] * 50,
            vectors[0],
            [2 * value for value in vectors[0]],
            [-abs(value) for value in vectors[1]],
        ]
        return list(zip(ids, vectors))
