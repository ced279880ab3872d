"""All conversations in these tests are synthetic."""

import math
import random
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagelake.llm.chat import (
    PART_FIELDS,
    content_part,
    compute_conversation_digests,
    escape,
    format_conversations,
    unescape,
)
from pagelake.llm.documents import SCHEMAS
from pagelake.llm.jobs import formatted_chats, with_text_parts
from pagelake.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS

CONTROL_TAGS = ["<turn>", "</turn>", "<body>", "<image>", "<audio>", "<document>"]
PART_DDL = ", ".join(f"{name}: {data_type}" for name, data_type in PART_FIELDS.items())


def make_adversarial_texts(count):
    rng = random.Random(0)
    fragments = [
        *CONTROL_TAGS,
        "<",
        "\\",
        "/",
        "turn>",
        "image>",
        "\n",
        "$1",
        "é\U0001f600",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(count)]


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    result = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        result[conv_id] = len(turns), digests[0], len(loss_text), digests[1]
    return result


def collect_digests(segments):
    return {
        row.conv_id: row[1:5]
        for row in compute_conversation_digests(segments).collect()
    }


def test_escaping_round_trips_and_leaves_no_control_tags(spark):
    plain_text = r"if a < b && c > \d then <b>bold</b>"
    texts = spark.createDataFrame(
        [[text] for text in [plain_text, *make_adversarial_texts(3_000)]], ["text"]
    )
    rows = texts.select(
        "text", escape(F.col("text")), unescape(escape(F.col("text")))
    ).collect()
    assert rows[0][1] == plain_text
    for text, escaped, restored in rows:
        assert restored == text and not any(tag in escaped for tag in CONTROL_TAGS)


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    assert collect_digests(formatted_chats(spark, sample_dir)) == reference_digests(
        map(dict.values, rows)
    )


@pytest.mark.parametrize("turns_per_segment", [3, 128])
def test_edge_case_rows_round_trip_for_any_segment_size(
    spark, byte_counter, turns_per_segment
):
    roles = ["user", "assistant", None, "tool\n<body>", "assistant"]
    texts = EDGE_CASE_TEXTS + make_adversarial_texts(600)
    rows = [(n % 4 or None, n - 20, roles[n % 5], text) for n, text in enumerate(texts)]
    rows += [(9, 1, "user", "b"), (9, 1, "assistant", "a"), (9, 1, "assistant", "a")]
    rows += [(9, None, "assistant", "no number")]
    turns = with_text_parts(spark.createDataFrame(rows, SCHEMAS["conversations"]))
    conflicting_df = turns.withColumns(
        dict.fromkeys(("pieces", "tokens", "segment"), F.lit("other"))
    )
    segments = format_conversations(
        conflicting_df, byte_counter, turns_per_segment=turns_per_segment
    )
    assert collect_digests(segments) == reference_digests(rows)


def test_many_tied_turns_are_split_into_bounded_segments(spark, byte_counter):
    turns = spark.range(100_000).selectExpr(
        "1L AS conv_id",
        "if(id % 2 = 0, NULL, 5L) AS turn",
        "if(id % 3 = 0, 'user', 'assistant') AS role",
        "if(id % 5 < 2, 'same', string(id)) AS text",
    )
    segments = materialize(format_conversations(with_text_parts(turns), byte_counter))
    assert segments.count() == math.ceil(100_000 / 128)
    assert collect_digests(segments) == reference_digests(turns.collect())


def test_turn_with_many_parts_has_correct_offsets(spark, byte_counter):
    parts = F.array_repeat(content_part("text", text=F.lit("é")), 100_000).alias(
        "parts"
    )
    turns = spark.range(1).selectExpr("id conv_id", "id turn", "'assistant' role")
    (row,) = format_conversations(turns.select("*", parts), byte_counter).collect()
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "é"
    ] * 100_000


def test_attachments_become_placeholders_excluded_from_loss_spans(spark, byte_counter):
    image = {"type": "image", "uri": "cat.png", "width": 1024, "height": 513}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 1.5}
    split_tag_parts = [
        {"type": "text", "text": "<"},
        {"type": "text", "text": "image>"},
    ]
    rows = [
        (
            1,
            0,
            "user",
            [{"type": "text", "text": "é <image>"}, image, {"type": "x", "uri": "x"}],
        ),
        (
            1,
            1,
            "assistant",
            [*split_tag_parts, audio, {"type": "document", "pages": 2}, None],
        ),
        (1, 2, "user", None),
    ]
    turns = spark.createDataFrame(
        rows, f"conv_id bigint, turn int, role string, parts array<struct<{PART_DDL}>>"
    )
    (row,) = format_conversations(turns, byte_counter).collect()
    assert row.formatted == (
        "<turn>user<body>é <\\image>\n<image>\n<document></turn>\n"
        "<turn>assistant<body><\nimage>\n<audio>\n<document>\n</turn>\n"
        "<turn>user<body></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "<",
        "image>",
        "",
    ]
    assert [
        (row.formatted[a.start : a.end], a.type, a.uri, a.tokens)
        for a in row.attachments
    ] == [
        ("<image>", "image", "cat.png", 4 * 256),
        ("<document>", "document", "x", 768),
        ("<audio>", "audio", "purr.wav", 2 * 25),
        ("<document>", "document", None, 2 * 768),
    ]
    text_bytes = len("useré<\\image>assistant<image>user".encode())
    assert row.expanded_tokens == text_bytes + 3 * 3 + sum(
        a.tokens for a in row.attachments
    )


def test_empty_input_returns_no_rows(spark, byte_counter):
    turns = with_text_parts(spark.createDataFrame([], SCHEMAS["conversations"]))
    assert collect_digests(format_conversations(turns, byte_counter)) == {}
