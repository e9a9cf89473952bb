"""Tests for conversation repair. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.llm.transcripts import (
    VALID_ROLE_SEQUENCE,
    best_script_brute_force,
    best_script_dp,
    detect_faults,
    reference_summary,
)
from tests.support import row_multiset, collect_tuples
from tillbook.llm.conversations import (
    plan_repairs,
    repair_conversations,
    summarize_repairs,
)
from tillbook.llm.role_viterbi import EditCosts, ViterbiDecoder
from tillbook.session import overridden

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = (
    ["user"] * 4 + ["assistant"] * 4 + ["system", "system", "tool", "admin", "", None]
)


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable AQE partition coalescing, which would hide rows shuffled to the wrong partition."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def random_rows(rng, length):
    texts = [
        f"Say {rng.randrange(3 * length)}{rng.choice(['.', '!', '? ', '', ', '])}"
        for _ in range(length)
    ]
    return [
        (rng.choice(ROLES), rng.choice([text] * 12 + ["", " \n", None]))
        for text in texts
    ]


def decode(rows, costs=EditCosts()):
    """Run the Viterbi decoder and return the total cost, edit script and peak number of unresolved rows."""
    decoder, nodes, max_unresolved = ViterbiDecoder(costs), [], 0
    for row, fault in zip(rows, detect_faults(rows)):
        nodes += decoder.push(row, row[0], fault)
        max_unresolved = max(max_unresolved, len(decoder.unresolved))
    edits = [edit for node in nodes + decoder.finish() for edit in node.edits]
    return (
        sum(edit.cost for edit in edits),
        "".join(edit.name[0].upper() for edit in edits),
        max_unresolved,
    )


def reference_summaries(rows):
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(tuple(turn))
    return {
        (conv_id, *reference_summary(turns)): 1
        for conv_id, turns in conversations.items()
    }


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(1, 1, 1, 0),
        EditCosts(rerole=1, delete=9, insert=2, truncated=4),
    ],
)
def test_decoder_finds_lexicographically_first_min_cost_script(costs):
    rng = random.Random(1)
    for _ in range(150):
        rows = random_rows(rng, rng.randrange(4))
        assert (
            decode(rows, costs)[:2]
            == best_script_dp(rows, costs)
            == best_script_brute_force(rows, costs)
        )
    for _ in range(1500):
        rows = random_rows(rng, rng.randrange(40))
        assert decode(rows, costs)[:2] == best_script_dp(rows, costs)


def test_decoder_emits_edits_incrementally():
    valid_rows = [("system", "Go.")] + [
        (("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(20_000)
    ]
    cost, script, max_unresolved = decode(valid_rows)
    assert (cost, set(script)) == (0, {"K"}) and max_unresolved < 6
    assert decode(random_rows(random.Random(2), 20_000))[2] < 60


def test_long_running_tie_is_resolved_by_last_row():
    user_turns = [("user", f"Turn {turn}.") for turn in range(301)]
    for suffix in (
        [],
        [("user", "More.")],
        [("assistant", "Done.")],
        [("tool", "Ran.")],
    ):
        for prefix in ([], [("assistant", "Hello.")]):
            rows = prefix + user_turns + suffix
            assert decode(rows)[:2] == best_script_dp(rows)


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Be kind."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("tool", "Hello."),
        ("user", " "),
        ("user", "So"),
    ]
    turns = table(
        spark, [(1, 2 * turn, *row) for turn, row in enumerate(messages)], TURNS_SCHEMA
    )
    # Deleting the last turn costs the same as keeping it and inserting a reply; deletion wins the lexicographic tie-break.
    assert collect_tuples(summarize_repairs(plan_repairs(turns)))[0][:-1] == (
        1,
        5,
        1,
        1,
        1,
        4,
        11,
        "KKDRDD",
    )
    assert sorted(
        collect_tuples(
            repair_conversations(turns, EditCosts(truncated=0)), "turn", "role", "text"
        )
    ) == [
        (0, "system", "Be kind."),
        (1, "user", "Hi?"),
        (2, "assistant", "Hello."),
        (3, "user", "So"),
        (4, "assistant", ""),
    ]


def test_edge_case_repairs_are_independent_of_chunk_size(spark):
    rng = random.Random(3)
    rows = [
        (conv_id, rng.choice([None, *range(-3, 30)]), *row)
        for conv_id in [None, *range(300)]
        for row in random_rows(rng, rng.randrange(25))
    ]
    rows += rng.choices(rows, k=200) + [
        (-1, None, None, None),
        (-2, 0, "user", generate_text(1, 700_000)),
    ]
    turns = with_conflicting_columns(table(spark, rows, TURNS_SCHEMA)).withColumns(
        dict.fromkeys(["piece", "fault"], F.lit(7))
    )
    unchunked_edits = plan_repairs(turns)
    assert row_multiset(summarize_repairs(unchunked_edits)) == reference_summaries(rows)
    for chunk_size in (1, 4):
        assert row_multiset(plan_repairs(turns, piece_rows=chunk_size)) == row_multiset(
            unchunked_edits
        )
    repaired = defaultdict(dict)
    for conv_id, turn, role, _ in collect_tuples(repair_conversations(turns)):
        repaired[conv_id][turn] = role[0]
    assert all(
        VALID_ROLE_SEQUENCE.fullmatch(
            "".join(roles[turn] for turn in range(len(roles)))
        )
        for roles in repaired.values()
    )


def test_skewed_conversation_with_duplicate_rows_is_split_across_partitions(spark):
    rows = [
        (1, turn, *row) for turn, row in enumerate(random_rows(random.Random(4), 4000))
    ]
    rows += [(1, 50, "user", "Again.")] * 4000
    edits = plan_repairs(table(spark, rows, TURNS_SCHEMA), piece_rows=100)
    assert (
        max(
            count
            for _, count in edits.groupBy(F.spark_partition_id()).count().collect()
        )
        < len(rows) / 3
    )
    assert row_multiset(summarize_repairs(edits)) == reference_summaries(rows)


def test_handles_empty_input_and_rejects_zero_cost_edits(spark):
    assert summarize_repairs(plan_repairs(table(spark, [], TURNS_SCHEMA))).isEmpty()
    with pytest.raises(ValueError):
        EditCosts(insert=0)
