"""All conversations in these tests are synthetic."""

import random
from hashlib import sha256
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagelake.llm.conversation_repair import (
    EditCosts,
    repair_conversations,
    build_repair_report,
)
from pagelake.llm.documents import SCHEMAS
from pagelake.llm.jobs import repaired_chats
from pagelake.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.llm.plain_repair import exhaustive_repair, reference_report
from tests.support.tables import assert_same_rows

ROLES = ["system", "user", "assistant", "tool"]


def make_turns_df(spark, rows):
    conflicting_columns = (
        "segment",
        "position",
        "turns",
        "cost",
        "entry",
        "conversation",
        "is_repeat",
    )
    turns = spark.createDataFrame(rows, SCHEMAS["conversations"]).coalesce(2)
    return turns.withColumns(dict.fromkeys(conflicting_columns, F.lit("other")))


def test_short_conversations_match_exhaustive_search(spark):
    turn_templates = list(product(ROLES, ["done {}.", "cut {}", " "]))
    conversations = [*product(turn_templates), *product(turn_templates, repeat=2)]
    conversations += random.Random(0).sample(
        list(product(turn_templates, repeat=3)), 25
    )
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, conversation in enumerate(conversations)
        for turn, (role, text) in enumerate(conversation)
    ]
    expected = reference_report(rows, exhaustive_repair)
    assert reference_report(rows) == expected
    assert_same_rows(
        build_repair_report(repair_conversations(make_turns_df(spark, rows))), expected
    )


def test_sample_matches_reference_repair(spark, sample_dir):
    rows = map(
        dict.values, pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    )
    assert_same_rows(
        build_repair_report(repaired_chats(spark, sample_dir)), reference_report(rows)
    )


@pytest.mark.parametrize("turns_per_segment", [4, 256])
def test_edge_case_rows_match_reference_for_any_segment_size(spark, turns_per_segment):
    rng = random.Random(1)
    roles = [*ROLES, *ROLES[1:3] * 2, None, "", "User", "admin", "?"]
    texts = [*EDGE_CASE_TEXTS[:7], "Really?! \r\n", "so.\xa0"]
    texts += [f"{i}{'.' * (i % 3)}" for i in range(40)]
    rows = [
        (
            conv_id or None,
            rng.choice([None, *range(-3, size)]),
            *map(rng.choice, (roles, texts)),
        )
        for conv_id, size in enumerate(
            [60, 17, 16, *(rng.randint(1, 14) for _ in range(200))]
        )
        for _ in range(size)
    ]
    rows += rows[::9] + [(1, 2, "user", text) for text in EDGE_CASE_TEXTS * 2]
    rows += [(-1, None, "user", "Same.")] * 30 + [(-2, None, None, None)] * 9
    segments = repair_conversations(
        make_turns_df(spark, rows), turns_per_segment=turns_per_segment
    )
    assert_same_rows(build_repair_report(segments), reference_report(rows))


def test_repair_preserves_turn_numbers_and_respects_edit_costs(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello!"),
        (1, 3, "user", "Why"),
    ]
    (default_repair,) = repair_conversations(make_turns_df(spark, rows)).collect()
    assert (
        default_repair.audit,
        default_repair.cost,
        default_repair.gaps,
        default_repair.illegal,
    ) == ("KIKD", 7, 1, 1)
    assert default_repair.turns == [rows[0][1:], (None, "user", ""), rows[1][1:]]
    (no_delete_repair,) = repair_conversations(
        make_turns_df(spark, rows), EditCosts(delete=50)
    ).collect()
    assert (no_delete_repair.audit, no_delete_repair.cost) == ("KIKKI", 9)
    with pytest.raises(ValueError, match="must not be free"):
        EditCosts(insert=0)


def test_long_conversation_without_turn_numbers_is_distributed_across_tasks(
    spark, as_on_a_cluster
):
    size = 50_000
    turns = spark.range(size).selectExpr(
        "1L AS conv_id",
        "bigint(NULL) AS turn",
        "'user' AS role",
        "printf('%05d.', id) AS text",
    )
    segments = materialize(
        repair_conversations(turns).withColumn("task", F.spark_partition_id())
    )
    assert segments.select("task").distinct().count() > 4
    # The cheapest repair keeps the first turn of each pair and relabels the second as assistant.
    lines = (f"{'assistant' if i % 2 else 'user'}:{i:05}." for i in range(size))
    digest = sha256("\n".join(lines).encode()).hexdigest()
    expected = (1, 0, 0, 0, 0, size - 1, 3 * size // 2, "KR" * (size // 2), digest)
    assert_same_rows(build_repair_report(segments), [expected])


def test_expected_conversation_without_turns_is_reported_as_empty(spark):
    segments = repair_conversations(make_turns_df(spark, []))
    assert segments.collect() == []
    expected = make_turns_df(
        spark, [(conv_id, 0, "user", "Hi.") for conv_id in (None, 7, 7)]
    )
    empty_report = (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    assert_same_rows(
        build_repair_report(segments, expected),
        [(None, *empty_report), (7, *empty_report)],
    )
