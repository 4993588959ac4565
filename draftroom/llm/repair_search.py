"""Minimum-cost repair of a conversation's role sequence, using depth-first branch and bound.

A conversation is valid if it is empty, or has an optional system message followed by one or more
user/assistant exchanges. Roles are identified by their first letter. The edit operations are Keep,
Rerole, Delete and Insert, and the audit string records the first letter of each edit applied.

The search runs over a sequence of steps, each listing the moves between states of this grammar.
A step represents one message, or a chunk of messages if the conversation is too long for one task.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

STATES = START, PROMPTED, ASKED, ANSWERED = range(4)
ACCEPTING_STATES = (START, ANSWERED)

# For each state, maps the allowed role initials to the next state.
_TRANSITIONS = (
    {"s": PROMPTED, "u": ASKED},
    {"u": ASKED},
    {"a": ANSWERED},
    {"u": ASKED},
)

# For each state, the role assigned by an Insert or Rerole edit.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")

# A message type is a two-character code: the role initial (or OTHER_ROLE), then the condition.
INITIALS, OTHER_ROLE = "sua", "?"
CONDITIONS = SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the penalty for retaining a `truncated` message."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost at least 1, and a truncated message at least 0"
            )


class Move(NamedTuple):
    """An edit sequence that leads to `state`. Moves compare as tuples, and lower is better."""

    cost: int
    audit: str
    state: int


# For each source state, the best move to each reachable state.
Step = Sequence[Sequence[Move]]


def find_min_cost_path(
    steps: Sequence[Step], start: int, ends: Collection[int]
) -> Move | None:
    """Return the minimum (cost, audit) path from `start` through all steps to one of `ends`.

    The move with the lowest bound is explored first to find an incumbent early. A prefix is pruned
    if its lower bound cannot beat the incumbent, or if a better prefix has reached the same step
    and state. The incumbent is optimal once the stack is empty. Returns None if no path exists.
    """
    bounds = _suffix_lower_bounds(steps, ends)
    incumbent = Move(math.inf, "", start)
    best_prefixes: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(bounds[0][start == ASKED], "", 0, 0, start)]
    while stack:
        lower_bound, audit, cost, depth, state = stack.pop()
        if (lower_bound, audit) >= incumbent[:2]:
            continue
        if depth == len(steps):
            incumbent = Move(cost, audit, state) if state in ends else incumbent
            continue
        if best_prefixes.get((depth, state), (math.inf,)) <= (cost, audit):
            continue
        best_prefixes[depth, state] = cost, audit
        next_bounds = bounds[depth + 1]
        branches = (
            (
                cost + delta + next_bounds[dst == ASKED],
                audit + edits,
                cost + delta,
                depth + 1,
                dst,
            )
            for delta, edits, dst in steps[depth][state]
        )
        stack += sorted(branches, reverse=True)
    return incumbent if incumbent.cost < math.inf else None


def compose_steps(steps: Sequence[Step]) -> Step:
    """Combine `steps` into one step that holds the best path between each pair of states."""
    paths = (
        (find_min_cost_path(steps, start, [end]) for end in STATES) for start in STATES
    )
    return [[move for move in moves if move] for moves in paths]


def build_message_steps(costs: EditCosts) -> dict[str, Step]:
    """Build the step for each message type, including any insertions before the message."""

    def iter_moves(start: int, initial: str, condition: str) -> Iterator[Move]:
        for cost, audit, state in _iter_insertions(start, costs):
            yield Move(cost + costs.delete, audit + "D", state)
            if condition in (BLANK, DUPLICATE):
                continue
            cost += costs.truncated if condition == TRUNCATED else 0
            yield Move(
                cost + costs.rerole, audit + "R", _state_after_expected_role(state)
            )
            if initial in _TRANSITIONS[state]:
                yield Move(cost, audit + "K", _TRANSITIONS[state][initial])

    return {
        initial
        + condition: [
            _best_per_state(iter_moves(start, initial, condition)) for start in STATES
        ]
        for initial, condition in product(INITIALS + OTHER_ROLE, CONDITIONS)
    }


def build_closing_step(costs: EditCosts) -> Step:
    """Build the final step, which appends any messages needed to reach an accepting state."""
    return [
        _best_per_state(
            move
            for move in _iter_insertions(start, costs)
            if move.state in ACCEPTING_STATES
        )
        for start in STATES
    ]


def replay_audit(
    audit: str, initials: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Yield (original index, new role) for each message in the repaired conversation.

    The index is None for inserted messages, and the role is None for messages kept unchanged.
    """
    originals = iter(enumerate(initials))
    for edit in audit:
        index, initial = (None, None) if edit == "I" else next(originals)
        if edit != "D":
            yield index, None if edit == "K" else _EXPECTED_ROLE[state]
            state = (
                _TRANSITIONS[state][initial]
                if edit == "K"
                else _state_after_expected_role(state)
            )


def _suffix_lower_bounds(
    steps: Sequence[Step], ends: Collection[int]
) -> list[tuple[float, float]]:
    """Return lower bounds on the cost of each suffix of `steps`, as (user next, assistant next).

    This relaxation tracks only which role is expected next, so it allows system messages anywhere.
    """
    bounds = [
        (0 if set(ends) - {ASKED} else math.inf, 0 if ASKED in ends else math.inf)
    ]
    for step in reversed(steps):
        next_bounds = bounds[-1]
        best = [math.inf, math.inf]
        for state, moves in enumerate(step):
            for cost, _, dst in moves:
                best[state == ASKED] = min(
                    best[state == ASKED], cost + next_bounds[dst == ASKED]
                )
        bounds.append(tuple(best))
    return bounds[::-1]


def _iter_insertions(state: int, costs: EditCosts) -> Iterator[Move]:
    """Yield moves for zero to two insertions. A third would revisit the state after the first."""
    for count in range(3):
        yield Move(count * costs.insert, "I" * count, state)
        state = _state_after_expected_role(state)


def _state_after_expected_role(state: int) -> int:
    return _TRANSITIONS[state][_EXPECTED_ROLE[state][0]]


def _best_per_state(moves: Iterator[Move]) -> list[Move]:
    return list({move.state: move for move in sorted(moves, reverse=True)}.values())
