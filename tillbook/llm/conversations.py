"""Repair chat transcripts with a minimum-cost sequence of edits so that their roles alternate.

Turns are sorted and streamed through the ``role_viterbi`` decoder without loading a whole conversation into memory.
Conversations too long for one task are split into chunks (the ``piece`` column). Each chunk reports the best path
between every pair of states, and a pass over these small summaries resolves the states at the chunk boundaries. The
chunks are then decoded in parallel, with the same result as decoding sequentially.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.hashing import fingerprint
from tillbook.llm.role_viterbi import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    OPENING,
    STATES,
    TRUNCATED,
    EditCosts,
    ViterbiDecoder,
    Node,
    closing_cost,
)
from tillbook.operators.joins import broadcast_if_small, join_back
from tillbook.operators.ranking import with_row_number
from tillbook.sources.scratch import materialize

_WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_CHUNK_KEY = ["conv_id", "piece"]
_TURN_ORDER = ["turn", "role", "text"]
_BATCH_ROWS, _BATCH_CHARACTERS = 10_000, 2**22

# Output schemas of the partition functions, excluding ``conv_id``.
_PATHS_SCHEMA = (
    "piece long, entry int, preference int, exit int, cost long, steps long, turns long"
)
_BOUNDARIES_SCHEMA = "piece long, entry int, exit int, first_step long, first_turn long"
_EDITS_SCHEMA = (
    "step long, edit string, cost long, fault string, old_turn long, old_role string, turn long, role string, "
    "text string"
)
_SUMMARY_SCHEMA = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


def plan_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_rows: int = 20_000
) -> DataFrame:
    """Compute each conversation's minimum-cost edit script from ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row is one zero-based ``step``, with its ``edit`` (keep, rerole, delete or insert) and ``cost``, the
    input row's ``fault``, ``old_turn``, ``old_role`` and ``text``, and the new ``turn`` and ``role`` unless deleted.
    The fault is the first that applies of blank, duplicate (same role and text as an earlier row) and truncated (not
    ending in ``.!?``). Blank and duplicate rows are always deleted. Roles are identified by their first letter. Ties
    between equal-cost scripts are broken lexicographically.

    Rows are ordered by turn, role and text, nulls first, so a repeated row is flagged as a duplicate. Null and empty
    texts are blank, long texts are kept in full, a null role is never valid, and null ids form one conversation. Other
    columns are ignored, and empty input gives an empty result. ``piece_rows`` is the maximum number of rows per
    conversation chunk and does not affect the result.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long"), "role", "text")
    turn_counts = rows.groupBy("conv_id").count()
    oversized_ids = broadcast_if_small(
        materialize(turn_counts.where(F.col("count") > piece_rows).select("conv_id"))
    )
    unsplit_turns = join_back(rows, oversized_ids, ["conv_id"], "left_anti")
    unsplit_turns = _with_faults(
        unsplit_turns.withColumns({"piece": F.lit(0), "first_piece": F.lit(0)})
    )
    defaults = {
        "entry": F.lit(OPENING),
        "exit": F.lit(None).cast("int"),
        "first_step": F.lit(0),
        "first_turn": F.lit(0),
    }
    edits = _decode_chunks(unsplit_turns.withColumns(defaults), costs)
    if oversized_ids.isEmpty():
        return edits
    # A unique tiebreaker lets runs of identical rows be split across chunks; their order doesn't affect the result.
    rows_with_id = rows.withColumn("ticket", F.monotonically_increasing_id())
    chunks = _split_into_chunks(
        join_back(rows_with_id, oversized_ids, ["conv_id"], "left_semi"),
        costs,
        piece_rows,
    )
    return edits.union(_decode_chunks(chunks, costs))


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Apply the edits from ``plan_repairs``, renumbering turns from 0. Inserted turns have empty text."""
    return (
        plan_repairs(turns, costs)
        .where(F.col("edit") != DELETE)
        .select("conv_id", "turn", "role", "text")
    )


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Summarize the faults and edits of each conversation in the output of ``plan_repairs``.

    ``gaps`` counts missing turn numbers between the minimum and maximum; ``blank``, ``duplicate`` and ``truncated``
    count faults; and ``illegal`` counts invalid role transitions. ``audit`` concatenates the first letter of each edit,
    and ``repaired_sha256`` hashes the repaired ``role:text`` lines. The hash must be computed sequentially, so each
    conversation streams through a single task, which buffers one letter per step.
    """
    sorted_edits = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    projected = sorted_edits.select(
        "conv_id", "edit", "cost", "fault", "old_turn", "old_role", "role", "text"
    )
    return _map_partitions_batched(projected, _generate_summaries, _SUMMARY_SCHEMA)


def _with_faults(chunks: DataFrame) -> DataFrame:
    """Add the ``fault`` column, using a window that also colocates each chunk in one partition.

    ``first_piece`` is the earliest chunk containing a row with the same role and text.
    """
    last_char = F.right(
        F.btrim(F.coalesce("text", F.lit("")), F.lit(_WHITESPACE_CHARS)), F.lit(1)
    )
    dedup_key = F.struct("role", "text")
    is_duplicate = (
        F.lag(dedup_key).over(
            Window.partitionBy(*_CHUNK_KEY).orderBy("role", "text", "turn")
        )
        == dedup_key
    )
    fault = (
        F.when(F.col("ending") == "", BLANK)
        .when(is_duplicate | (F.col("first_piece") < F.col("piece")), DUPLICATE)
        .when(~F.col("ending").isin(*_SENTENCE_TERMINATORS), TRUNCATED)
    )
    return chunks.withColumn("ending", last_char).withColumn("fault", fault)


def _split_into_chunks(rows: DataFrame, costs: EditCosts, piece_rows: int) -> DataFrame:
    """Split long conversations into chunks, adding ``piece``, ``fault`` and the ``_BOUNDARIES_SCHEMA`` columns."""
    numbered = with_row_number(rows, [*_TURN_ORDER, "ticket"], within=["conv_id"])
    chunk_id = F.floor((F.col("position") - 1) / piece_rows).alias("piece")
    chunked = materialize(
        numbered.select(
            "conv_id", chunk_id, *_TURN_ORDER, fingerprint("role", "text").alias("said")
        )
    )
    first_occurrences = chunked.groupBy("conv_id", "said").agg(
        F.min("piece").alias("first_piece")
    )
    chunks = materialize(
        _with_faults(join_back(chunked, first_occurrences, ["conv_id", "said"]))
    )
    roles = (
        chunks.repartition(*_CHUNK_KEY)
        .sortWithinPartitions(*_CHUNK_KEY, *_TURN_ORDER)
        .select(*_CHUNK_KEY, "role", "fault")
    )
    paths = _map_partitions_batched(
        roles, partial(_find_survivor_paths, costs=costs), _PATHS_SCHEMA
    )
    paths = paths.repartition("conv_id").sortWithinPartitions(
        *_CHUNK_KEY, "entry", "preference"
    )
    boundaries = broadcast_if_small(
        materialize(
            _map_partitions_batched(
                paths,
                partial(_resolve_chunk_boundaries, costs=costs),
                _BOUNDARIES_SCHEMA,
            )
        )
    )
    return join_back(chunks, boundaries, _CHUNK_KEY).repartition(*_CHUNK_KEY)


def _decode_chunks(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    sorted_turns = chunks.sortWithinPartitions(*_CHUNK_KEY, *_TURN_ORDER)
    projected = sorted_turns.select(
        *_CHUNK_KEY, "entry", "exit", "first_step", "first_turn", *_TURN_ORDER, "fault"
    )
    return _map_partitions_batched(
        projected, partial(_generate_edits, costs=costs), _EDITS_SCHEMA
    )


def _generate_edits(rows: Iterable[tuple], costs: EditCosts) -> Iterator[tuple]:
    decoder = ViterbiDecoder(costs)

    def decode_chunk(
        chunk: Iterable[tuple], entry_state: int, exit_state: int | None
    ) -> Iterator[Node]:
        decoder.restart(entry_state)
        for *_, turn, role, text, fault in chunk:
            yield from decoder.push((fault, turn, role, text), role, fault)
        yield from decoder.finish(exit_state)

    for (conv_id, _, entry_state, exit_state, step, turn), chunk in groupby(
        rows, itemgetter(slice(6))
    ):
        for node in decode_chunk(chunk, entry_state, exit_state):
            for edit in node.edits:
                fault, old_turn, old_role, text = (
                    (None, None, None, "") if edit.name == INSERT else node.row
                )
                new_turn_and_role = (
                    (None, None)
                    if edit.name == DELETE
                    else (turn, edit.role or old_role)
                )
                yield conv_id, step, edit.name, edit.cost, fault, old_turn, old_role, *new_turn_and_role, text
                step, turn = step + 1, turn + (edit.name != DELETE)


def _find_survivor_paths(rows: Iterable[tuple], costs: EditCosts) -> Iterator[tuple]:
    """Yield the Viterbi survivor paths for each chunk and entry state, ranked lexicographically by edit script."""
    decoders = {entry_state: ViterbiDecoder(costs) for entry_state in STATES}
    for key, chunk in groupby(rows, itemgetter(0, 1)):
        for entry_state, decoder in decoders.items():
            decoder.restart(entry_state)
        for *_, role, fault in chunk:
            for decoder in decoders.values():
                decoder.push(None, role, fault)
        for entry_state, decoder in decoders.items():
            for rank, node in enumerate(decoder.survivors):
                yield *key, entry_state, rank, node.state, node.cost, node.steps, node.turns


def _resolve_chunk_boundaries(
    routes: Iterable[tuple], costs: EditCosts
) -> Iterator[tuple]:
    """Find the best path from each state in a backward pass, then trace the chunk boundaries from ``OPENING``."""
    for conv_id, conv_paths in groupby(routes, itemgetter(0)):
        chunks = [list(chunk) for _, chunk in groupby(conv_paths, itemgetter(1))]
        cost_to_go, best_paths = [closing_cost(state, costs) for state in STATES], []
        for chunk in reversed(chunks):
            candidates = [[] for _ in STATES]
            for _, _, entry_state, rank, exit_state, cost, steps, turns in chunk:
                candidates[entry_state].append(
                    (cost + cost_to_go[exit_state], rank, exit_state, steps, turns)
                )
            best_paths.append(
                [min(state_candidates) for state_candidates in candidates]
            )
            cost_to_go = [best[0] for best in best_paths[-1]]
        state, step, turn = OPENING, 0, 0
        for chunk_id, best in enumerate(reversed(best_paths)):
            *_, exit_state, steps, turns = best[state]
            yield conv_id, chunk_id, state, (
                exit_state if chunk_id + 1 < len(chunks) else None
            ), step, turn
            state, step, turn = exit_state, step + steps, turn + turns


def _generate_summaries(edits: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, steps in groupby(edits, itemgetter(0)):
        counts, audit, digest = Counter(), bytearray(), sha256()
        prev_turn = None
        prev_initial = None
        separator = ""
        for _, edit, cost, fault, old_turn, old_role, role, text in steps:
            audit.append(ord(edit[0].upper()))
            counts["cost"] += cost
            if edit != INSERT:
                initial = (old_role or " ")[0]
                counts[fault] += 1
                counts["illegal"] += (
                    prev_initial is not None
                    and prev_initial + initial not in _VALID_ROLE_TRANSITIONS
                )
                counts["gaps"] += (
                    0 if prev_turn is None else max(old_turn - prev_turn - 1, 0)
                )
                prev_turn, prev_initial = old_turn, initial
            if edit != DELETE:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
        metrics = [counts[name] for name in ("gaps", *FAULTS, "illegal", "cost")]
        yield conv_id, *metrics, audit.decode(), digest.hexdigest()


def _map_partitions_batched(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` per partition, emitting its rows (``conv_id`` plus ``schema_ddl``) in bounded Arrow batches."""
    schema = StructType(
        [rows.schema["conv_id"], *StructType.fromDDL(schema_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for row in func(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            buffer.append(row)
            buffered_chars += sum(len(value) for value in row if isinstance(value, str))
            if len(buffer) == _BATCH_ROWS or buffered_chars >= _BATCH_CHARACTERS:
                yield pa.record_batch(list(map(list, zip(*buffer))), arrow_schema)
                buffer, buffered_chars = [], 0
        if buffer:
            yield pa.record_batch(list(map(list, zip(*buffer))), arrow_schema)

    return rows.mapInArrow(process_partition, schema)
