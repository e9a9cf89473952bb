"""Naive reference implementations of conversation repair, used to validate the Viterbi decoder."""

import re
from collections.abc import Sequence
from hashlib import sha256
from itertools import pairwise, product

from tillbook.llm.role_viterbi import EditCosts

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")


def detect_faults(rows: Sequence[tuple]) -> list[str | None]:
    """Return the first fault that applies to each (role, text) row, or None if it has none."""
    faults, seen = [], set()
    for role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text or "")
        if not non_whitespace:
            faults.append("blank")
        else:
            faults.append(
                "duplicate"
                if (role, text) in seen
                else None if non_whitespace[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return faults


def apply_edit_script(script: str, rows: Sequence[tuple]) -> list[tuple]:
    """Return the edited (role, text) rows. Inserted and relabelled turns get the only role that could be valid there."""
    repaired, remaining = [], iter(rows)
    for op in script:
        role, text = (None, "") if op == "I" else next(remaining)
        expected_role = (
            "assistant" if repaired and (repaired[-1][0] or " ")[0] == "u" else "user"
        )
        repaired += [] if op == "D" else [(role if op == "K" else expected_role, text)]
    return repaired


def price(op: str, fault: str | None, costs: EditCosts) -> float:
    if op in "ID":
        return costs.insert if op == "I" else costs.delete
    return (op == "R") * costs.rerole + {None: 0, "truncated": costs.truncated}.get(
        fault, float("inf")
    )


def best_script_brute_force(
    rows: Sequence[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str]:
    """Return the minimum (cost, script) by enumerating all edit scripts with up to two insertions per position."""
    candidates, faults = [], detect_faults(rows)
    for ops, insertions in product(
        product("DKR", repeat=len(rows)), product(("", "I", "II"), repeat=len(rows) + 1)
    ):
        script = "".join(
            insertion + op for insertion, op in zip(insertions, (*ops, ""))
        )
        if VALID_ROLE_SEQUENCE.fullmatch(
            "".join((role or " ")[0] for role, _ in apply_edit_script(script, rows))
        ):
            cost = sum(price(op, fault, costs) for op, fault in zip(ops, faults))
            candidates.append((cost + script.count("I") * costs.insert, script))
    return min(candidates)


def best_script_dp(
    rows: Sequence[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str]:
    """Return the minimum (cost, script) for any length by backward dynamic programming over whole scripts."""
    best = {
        "": (0, ""),
        "s": (2 * costs.insert, "II"),
        "u": (costs.insert, "I"),
        "a": (0, ""),
    }
    next_role = {"": "u", "s": "u", "u": "a", "a": "u"}
    for (role, _), fault in zip(reversed(rows), reversed(detect_faults(rows))):
        best_suffix, best, role_code = best, {}, (role or " ")[0]
        for state in next_role:
            transitions = [("D", state), ("R", next_role[state])] + [
                ("K", role_code)
            ] * (state + role_code in ("s", "u", "su", "ua", "au"))
            best[state] = min(
                (
                    price(op, fault, costs) + best_suffix[dst][0],
                    op + best_suffix[dst][1],
                )
                for op, dst in transitions
            )
        for state in [*next_role, *next_role]:
            best[state] = min(
                best[state],
                (
                    costs.insert + best[next_role[state]][0],
                    "I" + best[next_role[state]][1],
                ),
            )
    return best[""]


def reference_summary(turns: Sequence[tuple]) -> tuple:
    """Return the expected summary for one conversation's (turn, role, text) rows."""
    ordered = sorted(
        turns, key=lambda row: [(value is not None, value) for value in row]
    )
    rows = [row[1:] for row in ordered]
    turn_numbers = {turn for turn, *_ in turns} - {None}
    faults, (cost, script) = detect_faults(rows), best_script_dp(rows)
    role_codes = [(role or " ")[0] for role, _ in rows]
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(role_codes)
        ),
        cost,
        script,
        sha256(
            "\n".join(
                f"{role}:{text}" for role, text in apply_edit_script(script, rows)
            ).encode()
        ).hexdigest(),
    )
