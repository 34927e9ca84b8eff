"""Generate small random test tables with deliberately corrupted values.

Values are sampled from low-cardinality pools so that ties, duplicates and key collisions are common.
"""

import json
import random
from datetime import datetime, timedelta

from postloom.sources.schemas import (
    BOOLEAN,
    EXPORT_ROW,
    INPUT_SCHEMAS,
    INT,
    LANDED_AT,
    PAYLOAD_HASH,
    POST_COUNTS,
    USER_COUNTS,
)
from tests.support import make_envelope

SEARCH_CONFIGS = [
    {"collection_name": collection, "search_query": query}
    for collection, query in [
        ("raw_movie", "movie"),
        ("raw_movie_again", "movie"),
        ("raw_season", "season 8"),
        ("raw_finale", "ep. 6 (finale)"),
        ("raw_marks", "it's 100%/é "),
        ("raw_number", "007"),
        ("raw_blank", ""),
        ("raw_unused", "nothing"),
    ]
]

_WEIGHTS = {
    "sentiment": {
        "positive": {"": 0, "good": 3, "fine": 1, "mixed": 2, "k": 5, "zero": 0},
        "neutral": {"": 1, "fine": 1, "movie": 1},
        "negative": {"": 0, "bad": 3, "mixed": 2, "good": -1},
    },
    "emotion": {
        "joy": {"": 0, "good": 1},
        "anger": {"": 0, "bad": 1},
        "sadness": {"": -1, "tears": 4},
    },
    "topic": {
        "music": {"": 0, "song": 4, "go": 9},
        "film": {"": 0, "movie": 2, "song": 2},
        "sports": {"": -1},
    },
    "entity": {
        "person": {"": 0, "kel": 2, "bad": -2},
        "location": {"": 1, "kel": 2, "varrow": 3, "zero": 0},
    },
}
LEXICON = [
    {"task": task, "label": label, "token": token, "weight": weight}
    for task, labels in _WEIGHTS.items()
    for label, tokens in labels.items()
    for token, weight in tokens.items()
]

_WORDS = "good GOOD bad Bad fine mixed zero tears song movie Kel Varrow 007 it's don't café K 🔥 ｚ".split()
_WORDS += [
    "season 8",
    "ep. 6 (finale)",
    "it's 100%/é ",
    "a\nb",
    "c\r\nd",
    '"q",',
    "back\\slash",
    "İ",
    "\t",
]
_POST_IDS = ["", " ", "9", "10", "010", "é", "🔥", "ｚ", *map(str, range(100, 160))]
_USER_IDS = ["", "@", "9", "10", "🔥", "ｚ", *(f"u{i}" for i in range(30))]
_TAGS = ["", "a", "A", "b", "c", "É", "é", "é", "🔥", "ｚ", " ", "x y"]
_LINKS = ["", "/path", "a.example", "a.example/1", "A.example/2/3", "b.example/…"]
_COUNTS = [0, 0, 1, 1, 2, 7, -3, 2**31 - 1]
_GOOD_TIMES = [
    "2023-05-01 10:00:00",
    "2023-05-01T10:00:00.1Z",
    "2023-05-01T10:00:00.999999Z",
]
_GOOD_TIMES += [
    "2023-03-12 02:30:00",
    "2024-02-29 23:59:59",
    "1500-01-01 00:00:00",
    "9999-12-31 23:59:59",
]
_BAD_TIMES = [
    "",
    "2023-05-01",
    "2023-05-01T10:00:00Z",
    "2023-05-01T10:00:00.1234567Z",
    "2023-02-30 10:00:00",
]
_BAD_TIMES += [
    "2023-05-01 24:00:00",
    "2023-05-01 23:59:60",
    " 2023-05-01 10:00:00",
    "2023-05-01 10:00:00\n",
]
_BAD_TIMES += [
    "2023-5-1 10:00:00",
    "0000-01-01 00:00:00",
    "2023-05-01 10:00:00.5",
    "２０２３-05-01 10:00:00",
]
_INGESTION_TIMES = [
    "2023-05-02T10:00:00.9Z",
    "2023-05-02T10:00:01.0Z",
    "2023-05-09T00:00:00.0Z",
    "",
    ' a,"b"\r\n\\ ',
]

MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    '"text"',
    '{"id":"1"',
    '{"id":"1"} x',
    '{"id":"1"}{"id":"2"}',
]
MALFORMED_JSON += [
    '{"id":"1"}]',
    '{"id":"1"},{}',
    "{'id':'1'}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1,}',
    '{"a":"x\ny"}',
]

_EXPORT_COLUMNS = {
    "status_id": _POST_IDS,
    "text": _WORDS,
    "Text": ["-0", "2.50", "2.5", "9" * 19],
    "favorite_count": ["1.0", "", "007", "7"],
    "is_quote": ["", "TRUE", "true", "False"],
    "quoted_verified": ["TRUE", "true"],
    'a.b, "c"': ["", "-0", "0"],
}
_FORUM_COLUMNS = {
    "Entry No": _POST_IDS[:12],
    "member.id": _USER_IDS[:5],
    "posted": [
        "30/02/2023 10:00:00",
        "1/05/2023 10:00:00",
        "01/05/2023 24:00:00",
        "12/03/2023 02:30:00",
    ],
    "locale": ["und", "🔥🔥", "en"],
    "body": ["", 'good, "a"\r\nb', "bad"],
    "upvotes": ["2147483648", "-3", "07", "7"],
    "answers": [" 1", "0", "0", "1"],
    "keywords": ["", ";", "a;A;;É", " b;🔥;ｚ"],
}


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.06):
        return None if self.random() < null_rate else value

    def pick(self, pool):
        return self.maybe(self.choice(pool))

    def some(self, factory, max_size: int = 3):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))], 0.15
        )

    def hot(self, pool):
        """Sample with skew: return the last value (the hot key) a third of the time, otherwise a random one."""
        return pool[-1] if self.random() < 1 / 3 else self.choice(pool)

    def text(self) -> str:
        padding = self.choice(["", "", "", "", "🔥" * 510, "é " * 300])
        return padding + self.choice([" ", " ", "", "_"]).join(
            self.choices(_WORDS, k=self.randint(0, 6))
        )

    def raw_time(self):
        return self.pick(_GOOD_TIMES if self.random() < 0.8 else _BAD_TIMES)

    def language(self):
        return self.pick(["en"] * 12 + ["EN", "es", "und", "", "🔥🔥"])

    def api_post(self) -> dict:
        def make_annotation():
            probability = self.pick([0.5, 0.9, 0.9000001, 1.0])
            return {
                "probability": probability,
                "type": self.pick(_TAGS),
                "normalized_text": self.pick(_TAGS),
            }

        def make_context_field():
            return self.maybe({"name": self.pick(_TAGS)})

        entities = {
            "annotations": self.some(make_annotation),
            "hashtags": self.some(lambda: {"tag": self.pick(_TAGS)}),
            "mentions": self.some(
                lambda: {"id": self.pick(_USER_IDS), "username": self.pick(_TAGS)}
            ),
            "urls": self.some(lambda: {"display_url": self.pick(_LINKS)}),
        }
        return {
            "id": self.pick(_POST_IDS),
            "author_id": self.pick(_USER_IDS),
            "created_at": self.raw_time(),
            "lang": self.language(),
            "text": self.pick([self.text(), self.text(), "good"]),
            "public_metrics": self.maybe(
                {name: self.maybe(self.choice(_COUNTS), 0.02) for name in POST_COUNTS}
            ),
            "entities": self.maybe(entities),
            "context_annotations": self.some(
                lambda: {"domain": make_context_field(), "entity": make_context_field()}
            ),
        }

    def api_user(self) -> dict:
        text_fields = {
            name: self.pick(_TAGS)
            for name in ("name", "username", "description", "location")
        }
        metrics = self.maybe({name: self.pick([0, 1]) for name in USER_COUNTS})
        return {"id": self.pick(_USER_IDS), **text_fields, "public_metrics": metrics}

    def export_payload(self) -> dict:
        profile_counts = (
            "followers_count",
            "friends_count",
            "statuses_count",
            "listed_count",
        )
        return {
            "status_id": self.pick(_POST_IDS),
            "user_id": self.pick(_USER_IDS),
            "created_at": self.raw_time(),
            "lang": self.language(),
            "text": self.maybe(self.text()),
            **{
                name: self.pick(_COUNTS) for name in ("retweet_count", "favorite_count")
            },
            **{name: self.pick([0, 1]) for name in profile_counts},
            **{
                name: self.pick(_TAGS)
                for name in ("name", "screen_name", "description", "urls_t.co")
            },
            "mentions_user_id": self.maybe(self.choice(["1 2", "3", ""]), 0.5),
            "mentions_screen_name": self.maybe(self.choice(_TAGS), 0.5),
            "urls_url": self.maybe(self.choice(_LINKS), 0.6),
            "hashtags": self.maybe(
                " ".join(self.choices(_TAGS, k=self.randint(0, 3))), 0.5
            ),
            "reply_to_status_id": self.maybe(self.choice([*_POST_IDS, "absent"]), 0.6),
            "is_quote": self.pick([True, False]),
        }

    def csv_body(self) -> str | None:
        def make_cell(data_type) -> str:
            if data_type == INT:
                valid = ["", "0", "-5", "007", '"12"', '""', "2147483647"]
                invalid = ["2147483648", "1.0", " 1", "x", "٣"]
            elif data_type == BOOLEAN:
                valid = ["", "TRUE", "false", '"True"', '""']
                invalid = ["1", "yes", "TRUE "]
            else:
                value = self.choice(
                    [self.text()[-40:], " ", "NA", "#x", "\\", '"', "\r", "\x00", ""]
                )
                valid = [
                    '"' + value.replace('"', '""') + '"',
                    "",
                    "NA",
                    " padded ",
                    "#1",
                    "a\\",
                    "null",
                ]
                invalid = ['"open', 'in"side', '"a"b', ' "a"', "a\nb", "a,b"]
            return self.choice(invalid if self.random() < 0.004 else valid)

        cells = [make_cell(field.dataType) for field in EXPORT_ROW]
        return self.pick(
            [",".join(cells)] * 12
            + [",".join(cells[1:]), ",".join(EXPORT_ROW.names), ""]
        )

    def csv_file(self, pools: dict[str, list[str]]) -> str | None:
        def format_row(cells: list[str]) -> str:
            quoted = (
                (
                    '"' + cell.replace('"', '""') + '"'
                    if set(cell) & set('",\r\n')
                    else cell
                )
                for cell in cells
            )
            return ",".join(quoted) + self.choice(
                ["\n", "\r\n", "\r", "\n\n"] * 5 + [",\n"]
            )

        header = self.sample(list(pools), len(pools) - self.choice([0, 0, 1]))
        content = "".join(
            map(
                format_row,
                [
                    header,
                    *([self.hot(pools[name]) for name in header] for _ in range(30)),
                ],
            )
        )
        truncated = content[: self.randrange(len(content))]
        return self.pick(
            [content] * 5 + ["\ufeff" + content, truncated, content + '"', ""]
        )

    def json_value(self, depth: int = 0):
        scalars = [None, True, 1, 2.5, 10**30, "1", "", "é\n"]
        if depth > 3 or self.random() < 0.5:
            return self.choice(scalars)
        children = [self.json_value(depth + 1) for _ in range(self.randint(0, 3))]
        return (
            children
            if self.random() < 0.5
            else dict(zip(self.sample(["a", "A", "a.b", "b", "", "id"], 3), children))
        )

    def json_body(self) -> str | None:
        base_fields = {
            "id": self.pick(_POST_IDS),
            "text": self.maybe(self.text()),
            "edit_history_tweet_ids": ["1", 2, None],
        }
        document = {
            name: value for name, value in base_fields.items() if self.random() < 0.9
        }
        document[
            self.choice([*base_fields, "ID", "extra", "extra", "geo", "geo", ""])
        ] = self.json_value()
        body = json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        return self.choice(MALFORMED_JSON) if self.random() < 0.25 else body

    def tweet(self) -> dict:
        start = datetime(2023, *self.choice([(3, 11), (3, 19), (4, 16), (4, 23)]))
        return {
            "tweet_id": self.hot(_POST_IDS[:-8]),
            "source": self.choice(["twitter", "dataset"]),
            "search_query": self.choice(
                ["movie", "movie", "season 8", "Movie", "", "007", "it's 100%/é "]
            ),
            "user_id": self.hot(_USER_IDS),
            "created_at": start
            + timedelta(
                hours=self.choice([0, 1, 24, 26, 27, 48]),
                seconds=self.choice([0, -1, 9]),
            ),
            "language": self.choice(["en", "en", "en", "es"]),
            "text": self.choice([self.text(), self.text(), "good"]),
            **{name: self.choice(_COUNTS) for name in POST_COUNTS},
            "sentiment": self.choice(
                ["positive", "negative", "negative", "neutral", "Positive", ""]
            ),
            **{
                task: self.choice(["", *_WEIGHTS[task]])
                for task in ("emotion", "topic", "entity")
            },
        }


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)

    def generate_with_duplicates(factory, count: int) -> list:
        records = [factory() for _ in range(count)]
        return rng.sample(
            records + rng.choices(records, k=count // 4), count + count // 4
        )

    def make_raw_record(record_id: int, payload: dict | None, **columns) -> dict:
        metadata = {
            PAYLOAD_HASH: json.dumps(payload),
            LANDED_AT: rng.choice(_INGESTION_TIMES),
        }
        return make_envelope(record_id, payload, **metadata, **columns)

    def make_api_page() -> dict | None:
        posts = rng.some(rng.api_post, 14)
        users = rng.some(rng.api_user, 9)
        return rng.maybe({"data": posts, "includes": rng.maybe({"users": users})})

    def make_child_rows(**pools) -> list[dict]:
        return generate_with_duplicates(
            lambda: {
                "tweet_id": rng.hot(_POST_IDS),
                **{c: rng.choice(pools[c]) for c in pools},
            },
            160,
        )

    def make_warehouse_user() -> dict:
        text_fields = {
            name: rng.choice(_TAGS) for name in ("name", "username", "description")
        }
        return {
            "user_id": rng.choice(_USER_IDS[:-6]),
            **text_fields,
            **{name: rng.randint(0, 1) for name in USER_COUNTS},
        }

    def make_source_files() -> list[dict]:
        files = [
            ("dataset", "csv", f"raw_{i % 2}", rng.csv_file(_EXPORT_COLUMNS))
            for i in range(12)
        ]
        files += [
            ("forum", "csv", "raw_forum", rng.csv_file(_FORUM_COLUMNS))
            for _ in range(12)
        ]
        lines = [
            *(json.dumps(make_api_page()) for _ in range(20)),
            *(rng.json_body() or "" for _ in range(20)),
        ]
        files.append(("twitter", "jsonl", "raw_api", "\r\n".join(lines + lines[:3])))
        columns = INPUT_SCHEMAS["source_files"].names
        return [
            dict(zip(columns, (i, *file))) for i, file in enumerate(files + files[::5])
        ]

    collections = [config["collection_name"] for config in SEARCH_CONFIGS[:-1]] + [
        "raw_unconfigured"
    ]
    bodies = [("csv", body) for body in generate_with_duplicates(rng.csv_body, 200)]
    bodies += [("json", body) for body in generate_with_duplicates(rng.json_body, 200)]
    return {
        "search_configs": SEARCH_CONFIGS,
        "label_lexicon": LEXICON,
        "source_records": [
            {
                "record_id": i,
                "sync_no": rng.choice([1, 2, 4, 7, 9]),
                "source_format": source_format,
                "body": body,
            }
            for i, (source_format, body) in enumerate(bodies)
        ],
        "raw_api_pages": [
            make_raw_record(i, payload)
            for i, payload in enumerate(generate_with_duplicates(make_api_page, 50))
        ],
        "raw_dataset_rows": [
            make_raw_record(i, payload, collection_name=rng.choice(collections))
            for i, payload in enumerate(
                generate_with_duplicates(lambda: rng.maybe(rng.export_payload()), 250)
            )
        ],
        "wh_tweets": generate_with_duplicates(rng.tweet, 300),
        "wh_users": generate_with_duplicates(make_warehouse_user, 80),
        "wh_mentions": make_child_rows(
            user_id=_USER_IDS + ["v1", "v2"], username=_TAGS
        ),
        "wh_hashtags": make_child_rows(tag=_TAGS),
        "wh_urls": make_child_rows(display_url=_LINKS),
        "wh_annotations": make_child_rows(type=_TAGS[:3], annotation=_TAGS),
        "wh_context_annotations": make_child_rows(domain=_TAGS[:3], entity=_TAGS),
        "source_files": make_source_files(),
        "themed_posts": [
            post | {"row_id": i}
            for i, post in enumerate(generate_with_duplicates(rng.tweet, 200))
        ],
    }
