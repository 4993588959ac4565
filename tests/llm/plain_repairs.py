"""Reference conversation repair: brute force, plus dynamic programming for long conversations."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise, product

from draftroom.llm.repair_search import EditCosts


def find_faults(messages):
    faults, seen = [], set()
    for role, text in messages:
        stripped = text.strip(" \t\n\x0b\x0c\r")
        if not stripped:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def candidate_edits(message, fault, costs):
    """Return the possible edits of one message as (cost, audit, messages) tuples."""
    edits = [(costs.delete, "D", [])]
    if fault not in ("blank", "duplicate"):
        penalty = costs.truncated if fault else 0
        edits.append((penalty, "K", [message]))
        edits += [
            (costs.rerole + penalty, "R", [(role, message[1])])
            for role in ("user", "assistant")
        ]
    return edits


def candidate_insertions(costs):
    sequences = [(), ("user",), ("assistant",), ("user", "assistant")]
    return [
        (costs.insert * len(roles), "I" * len(roles), [(role, "") for role in roles])
        for roles in sequences
    ]


def enumerate_edit_choices(messages, costs):
    choices = [candidate_insertions(costs)]
    for message, fault in zip(messages, find_faults(messages)):
        choices += [candidate_edits(message, fault, costs), candidate_insertions(costs)]
    return choices


def role_initials(messages):
    return "".join(role[:1] or "?" for role, _ in messages)


def has_valid_role_order(messages):
    return re.fullmatch("(s?(ua)+)?", role_initials(messages))


def repair_by_brute_force(messages, costs):
    candidates = (
        zip(*edits) for edits in product(*enumerate_edit_choices(messages, costs))
    )
    repairs = (
        (sum(cost), "".join(audit), sum(output, []))
        for cost, audit, output in candidates
    )
    return min(repair for repair in repairs if has_valid_role_order(repair[2]))


def repair_by_dynamic_programming(messages, costs):
    """Find the minimum-cost repair backwards, keeping the best suffix repair per starting role."""
    best = {"": (0, "", [])}
    for choices in reversed(enumerate_edit_choices(messages, costs)):
        candidates = defaultdict(list)
        for (cost, audit, output), (first_role, suffix) in product(
            choices, best.items()
        ):
            roles = role_initials(output) + (first_role or "$")
            if all(a + b in ("su", "ua", "au", "a$") for a, b in pairwise(roles)):
                candidates[roles[0].strip("$")].append(
                    (cost + suffix[0], audit + suffix[1], output + suffix[2])
                )
        best = {first_role: min(repairs) for first_role, repairs in candidates.items()}
    return min(repair for repair in best.values() if has_valid_role_order(repair[2]))


def reference_report(rows, costs=EditCosts()):
    """Return fault counts, repair cost, audit and digest per ID for (id, turn, role, text) rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    reports = {}
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        turn_numbers = {number for has_number, number, *_ in turns if has_number}
        cost, audit, repaired = repair_by_dynamic_programming(messages, costs)
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(find_faults(messages).count, ("blank", "duplicate", "truncated")),
            sum(
                a + b not in ("su", "ua", "au")
                for a, b in pairwise(role_initials(messages))
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
    return reports
