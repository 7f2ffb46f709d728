"""Small input tables covering edge cases. All texts and malformed lines are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.comparison import arrow_table
from topicmill.functions.text import ENGLISH_STOP_WORDS
from topicmill.sources.tables import SCHEMAS

CORPUS_START = 1707091200
WEEK_START = dt.datetime(2024, 3, 18, tzinfo=dt.timezone.utc)

LARGE_TOPICS = [
    "hot",
    "Space",
    "space",
    'é."quoted"',
    "😀",
    "ﬁne",
    "",
    "*",
    "food",
    "cars",
    "art",
]
SMALL_TOPICS = [f"small{i}" for i in range(14)]
EDGE_CASE_TEXTS = [
    None,
    "",
    "the and of",
    "😀😀",
    "neverseen",
    "[deleted]",
    "Naïve CAFÉ isn’t here İstanbul Kelvin",
    "x" * 3000,
    "crowd",
    "crowd smallonly",
    "smallonly",
    "twin",
    "line\nbreak\tand\x00control",
]
MALFORMED_LINES = [
    "",
    " \t",
    "[]",
    "null",
    "17",
    '"text"',
    '{"id":1,"text":"cut',
    "not json",
    "{}",
]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write the input tables as Parquet. Omitted tables are empty, except stop words, which default to English."""
    tables.setdefault(
        "stop_words", [{"word": word} for word in sorted(ENGLISH_STOP_WORDS)]
    )
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    """Write skewed tables where one topic, text, user and parent each account for about a third of the rows."""
    rng = random.Random(7)
    comments = _generate_comments(rng)
    messages = _generate_messages(rng)
    lines = [_serialize_message(message) for message in messages]
    return write_tables(
        output_dir,
        forum_comments=comments,
        comment_lines=_to_line_records(_generate_dump_lines(rng, comments)),
        messages=messages,
        archive_lines=_to_line_records(_generate_archive_lines(rng, lines)),
        stream_records=_generate_stream_records(rng, lines),
    )


def _generate_text(rng: random.Random, topic: str, n_words: int) -> str:
    """Generate a mix of topic-specific words, words shared with an adjacent topic, and common words."""
    topic_index = (LARGE_TOPICS + SMALL_TOPICS).index(topic)
    prefixes = [
        f"own{topic_index}_",
        f"own{topic_index}_",
        f"pair{topic_index // 2}_",
        "common",
    ]
    return " ".join(
        rng.choice(prefixes) + str(rng.randrange(9)) for _ in range(n_words)
    )


def _generate_comments(rng: random.Random) -> list[dict]:
    topics = ["hot"] * 100 + LARGE_TOPICS * 24
    bodies = [(topic, _generate_text(rng, topic, 14)) for topic in topics]
    bodies += [
        (topic, f"crowd smallonly {_generate_text(rng, topic, 2)}")
        for topic in SMALL_TOPICS
    ]
    bodies += [("hot", text) for text in EDGE_CASE_TEXTS[:9] if text != "neverseen"]
    bodies += [
        ("twin_a", "twin " * 101),
        ("twin_b", "twin " * 101),
        ("at_limit", "twin " * 100),
    ]
    bodies += [("silent", "the"), ("silent", None), (None, "orphan words")]
    rows = [
        {
            "id": f"c{i}",
            "subreddit": topic,
            "body": body,
            "created_utc": CORPUS_START + rng.randrange(28 * 86400),
            "retrieved_on": 1000,
            "score": rng.choice([None, -3, 8]),
        }
        for i, (topic, body) in enumerate(bodies)
    ]
    refetched = [
        row | {"retrieved_on": 2000, "body": "[removed]"} for row in rows[::40]
    ]
    return rows + rows[::50] + refetched


def _generate_dump_lines(rng: random.Random, comments: list[dict]) -> list[str]:
    records = [
        row
        | {
            "retrieved_on": rng.choice([None, 500, 1000, "3000", 3000]),
            "body": f"edit{i}",
        }
        for i, row in enumerate(rng.choices(comments[::8], k=90))
    ]
    records += [
        {
            "id": f"n{i}",
            "subreddit": topic,
            "body": _generate_text(rng, topic, 9),
            "edited": 1709.5,
        }
        for i, topic in enumerate(LARGE_TOPICS * 2)
    ]
    records += [
        {
            "id": "fresh",
            "subreddit": "new",
            "body": "neverseen " * 120,
            "score": "many",
        },
        {
            "subreddit": "mute",
            "body": 5,
            "quoted": {"subreddit": "x", "body": "y"},
            "tags": [],
        },
        {"id": 9, "subreddit": 9, "body": "numbers", "gilded": 2**63, "stickied": 1},
    ]
    small_topic_comment = next(
        row for row in comments if row["subreddit"] == SMALL_TOPICS[-1]
    )
    records.append(small_topic_comment | {"subreddit": "food", "retrieved_on": 9000})
    return [f" {json.dumps(row)}\r" for row in records] + MALFORMED_LINES


def _generate_messages(rng: random.Random) -> list[dict]:
    texts = [_generate_text(rng, "hot", 5)] * 110 + EDGE_CASE_TEXTS * 3
    texts += [_generate_text(rng, topic, 3) for topic in LARGE_TOPICS * 14]
    rng.shuffle(texts)
    rows = [_generate_message(rng, i, text) for i, text in enumerate(texts)]

    # Add a long chain of stop-word-only replies, a cycle with a reply attached, and a self-reply.
    parent_ids = {1000: None, **{n: n - 1 for n in range(1001, 1040)}}
    parent_ids |= {2000: 2002, 2001: 2000, 2002: 2001, 2003: 2002, 2004: 2004}
    for msg_id, parent_id in parent_ids.items():
        text = _generate_text(rng, "art", 6) if parent_id is None else "the"
        rows.append(
            _generate_message(rng, msg_id, text)
            | {"reply_to_id": parent_id, "lang": "en"}
        )
    rows += [row | {"text": rng.choice([row["text"], "twin"])} for row in rows[:300:20]]
    return [row | {"delivery_id": i - 5} for i, row in enumerate(rows)]


def _generate_message(rng: random.Random, msg_id: int, text: str | None) -> dict:
    created_at = WEEK_START + dt.timedelta(
        days=rng.choice([0, 1, 3]), minutes=30 * rng.randrange(30)
    )
    delay = dt.timedelta(seconds=rng.choice([-5, 0, 2, 3600, 3601, 200_000]))
    return {
        "msg_id": msg_id,
        "received_at": created_at + delay,
        "created_at": None if rng.random() < 0.05 else created_at,
        "user_id": rng.choice([1, 1, 1, None, 2, 3, 4, 5, rng.randrange(2**40)]),
        "lang": rng.choice(["en"] * 16 + ["EN", "en ", "fr", None]),
        "text": text,
        "reply_to_id": rng.choice([None, 1000, rng.randrange(400)]),
        "hashtags": rng.choice([None, [], ["Été", "été", None, ""], ["Tag", "other"]]),
        "country": rng.choice([None, "NA", "US", "unknown", "*"]),
    }


def _serialize_message(message: dict) -> str:
    created_at = message["created_at"]
    fields = {
        "id": message["msg_id"],
        "text": message["text"],
        "lang": message["lang"],
        "timestamp_ms": created_at and str(round(created_at.timestamp() * 1000)),
        "user": {"id": message["user_id"], "lang": "en"},
        "place": message["country"] and {"country": message["country"]},
    }
    return json.dumps(fields, ensure_ascii=message["msg_id"] % 2 == 0)


def _generate_archive_lines(rng: random.Random, message_lines: list[str]) -> list[str]:
    lines = [
        rng.choice(["", " ", "\t"]) + line + rng.choice(["", "\r"])
        for line in message_lines
    ]
    lines += [json.dumps({"delete": {"id": rng.randrange(400)}}) for _ in range(60)]
    lines += MALFORMED_LINES + [
        '{"delete":{"id":"3"}}',
        '{"delete":4}',
        '{"text":"twin","lang":"en"}',
        '{"text":7,"lang":"en"}',
        '{"text":"twin","shared_status":{"lang":"en"}}',
        '{"id":9001,"text":"twin","lang":"en","delete":{"id":9001}}',
    ]
    rng.shuffle(lines)
    return lines


def _generate_stream_records(
    rng: random.Random, message_lines: list[str]
) -> list[dict]:
    lines = message_lines + [message_lines[1]] * 150 + MALFORMED_LINES
    lines.append(
        '{"id":"7","text":"twin","timestamp_ms":"123456789012345","user":3,"place":[]}'
    )
    payloads = [line.encode() for line in lines] + [None, b'{"text":"\xff"}']
    rng.shuffle(payloads)
    return [
        {
            "shard_id": rng.choice([0, 0, 1, 7]),
            "log_offset": 2**33 + 3 * i,
            "appended_at": WEEK_START + dt.timedelta(hours=12 * rng.randrange(14)),
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]


def _to_line_records(lines: list[str]) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": f"part-{line_id // 100}.json", "line": line}
        for line_id, line in enumerate(lines)
    ]
