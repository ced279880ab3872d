"""Reference conversation repair: dynamic programming with full audit strings, and brute force."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

WHITESPACE = " \t\n\x0b\x0c\r"
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")


def find_violations(turns):
    seen, violations = set(), []
    for _, role, text in turns:
        if not text.strip(WHITESPACE):
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(
                None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return violations


def enumerate_turn_edits(role, text, violation):
    """Yield the cost, audit code and resulting turns for each possible edit of a turn."""
    yield 4, "D", ()
    if violation in (None, "truncated"):
        penalty = 3 if violation else 0
        yield penalty, "K", ((role, text),)
        yield 3 + penalty, "R", (("user", text),)
        yield 3 + penalty, "R", (("assistant", text),)


INSERTIONS = [
    (3 * len(roles), "I" * len(roles), tuple((role, "") for role in roles))
    for roles in [
        (),
        ("user",),
        ("assistant",),
        ("user", "assistant"),
        ("assistant", "user"),
    ]
]


def enumerate_repair_choices(turns):
    choices = [INSERTIONS]
    for (_, role, text), violation in zip(turns, find_violations(turns)):
        choices += [list(enumerate_turn_edits(role, text, violation)), INSERTIONS]
    return choices


def encode_roles(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def joined(scripts):
    costs, audits, turns = zip(*scripts)
    return sum(costs), "".join(audits), sum(turns, ())


def exhaustive_repair(turns):
    scripts = map(joined, product(*enumerate_repair_choices(turns)))
    return min(
        script
        for script in scripts
        if VALID_ROLE_PATTERN.fullmatch(encode_roles(script[2]))
    )


def sequential_repair(turns):
    """Find the minimum-cost edit script by dynamic programming over the last repaired role."""
    best_by_role = {"": (0, "", ())}
    for choices in enumerate_repair_choices(turns):
        candidates = defaultdict(list)
        for (last_role, script), choice in product(best_by_role.items(), choices):
            roles = (last_role or "^") + encode_roles(choice[2])
            if all(a + b in ("^s", "^u", "su", "ua", "au") for a, b in pairwise(roles)):
                candidates[roles[-1].strip("^")].append(joined([script, choice]))
        best_by_role = {
            last_role: min(scripts) for last_role, scripts in candidates.items()
        }
    return min(
        script for last_role, script in best_by_role.items() if last_role in ("", "a")
    )


def reference_report(rows, repair_fn=sequential_repair):
    """Build one report row per conversation from ``(conv_id, turn, role, text)`` rows."""
    conversations, report = defaultdict(list), []
    for conv_id, turn_number, role, text in rows:
        conversations[conv_id].append((turn_number, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:]))
        turn_numbers = {turn_number for turn_number, *_ in turns} - {None}
        missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = map(
            find_violations(turns).count, ("blank", "duplicate", "truncated")
        )
        invalid_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, repaired_turns = repair_fn(turns)
        digest = sha256("\n".join(map(":".join, repaired_turns)).encode()).hexdigest()
        report.append(
            (
                conv_id,
                missing_turns,
                *violation_counts,
                invalid_transitions,
                cost,
                audit,
                digest,
            )
        )
    return report
