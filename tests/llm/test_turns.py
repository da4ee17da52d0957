"""Repaired conversations, compared with a search over all edits. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from starforge.llm import turns as T

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
WHITE = " \t\n\v\f\r"


def search(codes: str) -> tuple[int, str]:
    """The cheapest edits of a conversation of turn letters, by trying all edits at every turn from the end on."""
    best = {"": (0, ""), "s": (10, "II"), "u": (5, "I"), "a": (0, "")}
    for code in reversed(codes):
        here = {}
        for _ in range(4):
            for role, then in AFTER.items():
                options = [(2, "D", best[role])]
                if then in here:
                    options.append((5, "I", here[then]))
                if code != "-":
                    more = 5 if code.isupper() else 0
                    options.append((1 + more, "R", best[then]))
                    if code.lower() == then or (code.lower() == "s" and role == ""):
                        options.append((more, "K", best[code.lower()]))
                here[role] = min((cost + rest, letter + audit) for cost, letter, (rest, audit) in options)
        best = here
    return best[""]


def test_auction_finds_the_cheapest_edits():
    draw = random.Random(5)
    for length in [*range(12)] * 40 + [63, 64, 65, 129, 300]:
        codes = "".join(draw.choices("suaxSUAX-", weights=[1, 5, 5, 1, 1, 2, 2, 1, 2], k=length))
        cost, audit, roles = T.cheapest_edits(codes)
        assert (cost, audit) == search(codes), codes
        assert len(roles) == len(audit) and all((role is not None) == (letter in "IR") for letter, role in zip(audit, roles))


CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hello!")],
    2: [(1, "user", "Hello?"), (1, "user", "Hello?"), (4, "assistant", "it breaks o")],
    3: [(None, None, None), (7, "tool", "42."), (9, "assistant", "Yes.")],
    4: [(3, "assistant", " \t"), (2, "assistant", "")],
    5: [(i, "user" if i % 3 else "assistant", f"Turn {i % 50}. ") for i in range(300)],
    None: [(1, "user", "Who?"), (2, "assistant", "Nobody.\n")],
}


def report(rows):
    """The report of one conversation, turn by turn."""
    rows = sorted(((t, r or " ", x or (" " if x is None else "")) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    counts, seen, codes = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), ""
    for _, role, text in rows:
        bare = text.strip(WHITE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        code = role[0] if role[0] in "sua" else "x"
        codes += "-" if fault in ("blank", "duplicate") else code.upper() if fault else code
        if fault:
            counts[fault] += 1
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = search(codes)
    lines, left, last = [], iter(rows), ""
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        last = role[0] if edit == "K" else AFTER[last]
        lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def chats(spark):
    rows = [(conv, *turn, "kept") for conv, turns in CHATS.items() for turn in turns]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")


def test_report_matches_a_plain_search(spark):
    got = {r.conv_id: tuple(r)[1:] for r in T.repair_report(chats(spark)).collect()}
    assert got == {conv: report(turns) for conv, turns in CHATS.items()}


def test_repaired_turns(spark):
    turns = T.repair_conversations(chats(spark)).where("conv_id = 3").orderBy("turn").collect()
    assert [(r.turn, r.edit, r.role, r.text) for r in turns] == [(1, "R", "user", "42."), (2, "K", "assistant", "Yes.")]
    assert T.repair_conversations(chats(spark)).where("conv_id = 4").count() == 0


def test_no_conversations(spark):
    assert T.repair_report(chats(spark).where(F.lit(False))).count() == 0
