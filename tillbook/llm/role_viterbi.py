"""Minimum-cost edits that make a conversation's roles alternate, using survivor-coalescence Viterbi decoding.

A valid conversation is either empty or has at most one system turn followed by user/assistant pairs. For each of this
grammar's four states, the *survivor* is the lowest-cost edit script that reaches it. Survivors are the leaves of a
reference-counted backpointer tree, so a branch with no surviving descendants is released immediately. Once all
survivors share an ancestor, the edits up to that ancestor are final, and are emitted and dropped from the buffer.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

DELETE = "delete"
INSERT = "insert"
KEEP = "keep"
REROLE = "rerole"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit type, plus the penalty for retaining a ``truncated`` turn. Keeping a turn costs 0."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "An edit must cost at least 1, and a truncated turn at least 0."
            )


class Edit(NamedTuple):
    """A single edit operation. ``role`` is the role assigned to an inserted or relabelled turn."""

    name: str
    cost: int
    role: str | None = None


@dataclass(eq=False)
class Node:
    """A backpointer node with the ``edits`` applied to one ``row`` and the running totals of its edit script."""

    state: int
    parent: "Node | None" = None
    row: object = None
    edits: tuple[Edit, ...] = ()
    cost: int = 0
    steps: int = 0
    turns: int = 0
    references: int = 1


class ViterbiDecoder:
    """Decodes a conversation row by row, buffering only the rows where survivor paths have not yet merged.

    ``survivors`` is sorted lexicographically by edit script. All scripts end at the same row, so none is a prefix of
    another, and comparing list positions is equivalent to comparing their full unresolved suffixes.
    """

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._moves = {
            (role_initial, fault): [
                list(_moves(state, role_initial, fault, costs)) for state in STATES
            ]
            for role_initial in ("s", "u", "a", None)
            for fault in (*FAULTS, None)
        }
        self.restart()

    def restart(self, state: int = OPENING) -> None:
        """Reset the decoder to start a new conversation or resume one from ``state``."""
        self.survivors = [Node(state)]
        self.unresolved: deque[list[Node]] = deque()

    def push(self, row: object, role: str | None, fault: str | None) -> list[Node]:
        """Extend the survivors by one row and return the newly finalized nodes, oldest first."""
        transitions = (
            self._moves.get((role and role[0], fault)) or self._moves[None, fault]
        )
        best = {}
        for rank, node in enumerate(self.survivors):
            for edits, cost, state in transitions[node.state]:
                candidate = (node.cost + cost, rank, edits, state)
                if state not in best or candidate < best[state]:
                    best[state] = candidate
        # Once the dialogue has started, a path can follow any other for one insertion plus one deletion, so paths that
        # trail by more can't be optimal. Without this pruning, a path that deletes every row would never merge.
        dialogue_costs = [
            best[state][0] for state in (AFTER_USER, AFTER_ASSISTANT) if state in best
        ]
        max_cost = (
            min(dialogue_costs, default=float("inf"))
            + self._costs.insert
            + self._costs.delete
        )
        selected = sorted(
            (rank, edits, cost, state)
            for cost, rank, edits, state in best.values()
            if cost <= max_cost
        )
        parents = self.survivors
        self.survivors = [
            _create_child_node(parents[rank], row, edits, cost, state)
            for rank, edits, cost, state in selected
        ]
        for parent in parents:
            _release_node(parent)
        self.unresolved.append(self.survivors)
        return self._coalesced()

    def finish(self, state: int | None = None) -> list[Node]:
        """Return the remaining nodes of the best script ending in ``state``, or by default in a valid final state."""

        def total_cost(node: Node) -> int:
            return node.cost + closing_cost(node.state, self._costs)

        best_node = min(
            (node for node in self.survivors if state in (None, node.state)),
            key=total_cost,
        )
        for node in self.survivors:
            if node is not best_node:
                _release_node(node)
        closing = (
            [Node(AFTER_ASSISTANT, edits=_closing_edits(best_node.state, self._costs))]
            if state is None
            else []
        )
        return self._coalesced() + closing

    def _coalesced(self) -> list[Node]:
        finalized = []
        while (
            self.unresolved
            and len(
                live_nodes := [node for node in self.unresolved[0] if node.references]
            )
            == 1
        ):
            self.unresolved.popleft()
            live_nodes[0].parent = None
            finalized += live_nodes
        return finalized


def closing_cost(state: int, costs: EditCosts) -> int:
    """Return the cost of the insertions needed to complete a conversation that ends in ``state``."""
    return sum(edit.cost for edit in _closing_edits(state, costs))


def _closing_edits(state: int, costs: EditCosts) -> tuple[Edit, ...]:
    missing_roles = {
        AFTER_SYSTEM: ("user", "assistant"),
        AFTER_USER: ("assistant",),
    }.get(state, ())
    return tuple(Edit(INSERT, costs.insert, role) for role in missing_roles)


def _next_role_and_state(state: int) -> tuple[str, int]:
    """Return the next expected role and the resulting state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _moves(
    state: int, role_initial: str | None, fault: str | None, costs: EditCosts
) -> Iterator[tuple[tuple, int, int]]:
    """Yield the edits, cost and next state of each possible transition for a row.

    Two cases are omitted: consecutive insertions, which never help, and an insertion before a deletion, which sorts
    after the equivalent deletion followed by an insertion.
    """
    yield (Edit(DELETE, costs.delete),), costs.delete, state
    if fault in (BLANK, DUPLICATE):
        return
    penalty = costs.truncated if fault == TRUNCATED else 0
    if state == OPENING and role_initial == "s":
        yield (Edit(KEEP, penalty),), penalty, AFTER_SYSTEM
    missing_role, after_insertion = _next_role_and_state(state)
    for prefix, from_state in (
        ((), state),
        ((Edit(INSERT, costs.insert, missing_role),), after_insertion),
    ):
        role, next_state = _next_role_and_state(from_state)
        edits = (
            *prefix,
            (
                Edit(KEEP, penalty)
                if role_initial == role[0]
                else Edit(REROLE, costs.rerole + penalty, role)
            ),
        )
        yield edits, sum(edit.cost for edit in edits), next_state


def _create_child_node(
    parent: Node, row: object, edits: tuple[Edit, ...], cost: int, state: int
) -> Node:
    parent.references += 1
    turns = 0 if edits[-1].name == DELETE else len(edits)
    return Node(
        state, parent, row, edits, cost, parent.steps + len(edits), parent.turns + turns
    )


def _release_node(node: Node | None) -> None:
    while node is not None:
        node.references -= 1
        node = None if node.references else node.parent
