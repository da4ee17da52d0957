"""Bring conversations back to a well-formed order of turns, with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Its turns are a path through a lattice: a node says how
many turns have been read and which role was written last; an edge is an edit with an
integer cost. The cheapest path is found by an auction: nodes carry prices, and the
path grows by the best-priced edge or else raises the price of its last node and steps
back. Once prices have settled, exactly the edges of cheapest paths are tight, and the
path of least letters is traced along them.

Only one letter a turn is gathered per conversation to find the edits. Texts stay
where they are and are joined by place, so a very long conversation is no large group.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.sources.storage import freeze

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
# For a turn that breaks off and is not deleted.
TRUNCATED = 5

# The roles written last; the first stands for none.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
# What is still to pay after the last turn: inserted turns that complete the last pair.
_AT_END = (0, 2 * COST[INSERT], COST[INSERT], 0)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
# Turns that are priced at once, from the end of a conversation; keeps the work in proportion to its length.
_STRETCH = 64

# A turn's letter: s, u, a or x by its role's initial, in capitals if its text breaks off, or - if it must go.
_MUST_GO = "-"


def _edges(turn: str, role: int) -> list[tuple[int, str, int, int]]:
    """Edits at a turn after `role`: cost, letter, turns read, role written last; in the letters' order."""
    out = [(COST[DELETE], DELETE, 1, role), (COST[INSERT], INSERT, 0, _NEXT[role])]
    if turn != _MUST_GO:
        more = TRUNCATED if turn.isupper() else 0
        own = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}.get(turn.lower())
        if own == _NEXT[role] or (own == _SYSTEM and role == _NONE):
            out.append((COST[KEEP] + more, KEEP, 1, own))
        out.append((COST[REROLE] + more, REROLE, 1, _NEXT[role]))
    return out


EDGES = {turn: [_edges(turn, role) for role in range(4)] for turn in "suaxSUAX-"}
_LEAST = {turn: min(cost for edges in by_role for cost, _, read, _ in edges if read) for turn, by_role in EDGES.items()}


def _auction(turns: str, prices: list[list[int]]) -> None:
    """Settle the prices of a stretch, given those after it in the last row of `prices`.

    Start prices are a lower bound of what is left to pay, so no edge costs less
    than the difference of its ends' prices; the auction keeps it so. When a path
    reaches the end, the price of its first node is the cheapest cost from there.
    """
    for i in range(len(turns) - 1, -1, -1):
        prices[i] = [min(prices[i + 1]) + _LEAST[turns[i]]] * 4
    for first in range(4):
        path = [(0, first)]
        while path[-1][0] < len(turns):
            at, role = path[-1]
            best, (i, j) = min((cost + prices[at + read][to], (at + read, to)) for cost, _, read, to in EDGES[turns[at]][role])
            if best > prices[at][role]:
                prices[at][role] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append((i, j))


def cheapest_edits(turns: str) -> tuple[int, str, list[str | None]]:
    """The cost of the cheapest edits, their letters (the least in ASCII order) and the role each writes (None: none, or the turn's own)."""
    if not turns:
        return 0, "", []
    prices = [[0] * 4 for _ in turns] + [list(_AT_END)]
    for start in range((len(turns) - 1) // _STRETCH * _STRETCH, -1, -_STRETCH):
        part = prices[start : start + _STRETCH + 1]
        _auction(turns[start : start + _STRETCH], part)
        prices[start : start + len(part) - 1] = part[:-1]
        # From here on, only nodes that tight edges join to the end may be entered; the others are priced out.
        for i in range(min(start + _STRETCH, len(turns)) - 1, start - 1, -1):
            _price_out(turns[i], prices[i], prices[i + 1])

    letters, roles, at, role = [], [], 0, _NONE
    while at < len(turns):
        letter, read, role = next((x, read, to) for cost, x, read, to in EDGES[turns[at]][role] if prices[at][role] == cost + prices[at + read][to])
        letters.append(letter)
        roles.append(_ROLE[role] if letter in (INSERT, REROLE) else None)
        at += read
    while role in (_SYSTEM, _USER):
        role = _NEXT[role]
        letters.append(INSERT)
        roles.append(_ROLE[role])
    return prices[0][_NONE], "".join(letters), roles


def _price_out(turn: str, here: list[int], after: list[int]) -> None:
    """Give nodes that no tight edges join to the end a price that makes no edge to them tight."""
    good = {r for r in range(4) if any(read and here[r] == cost + after[to] for cost, _, read, to in EDGES[turn][r])}
    for _ in range(3):
        good |= {r for r in range(4) if here[r] == COST[INSERT] + here[_NEXT[r]] and _NEXT[r] in good}
    for r in set(range(4)) - good:
        here[r] = 1 << 60


def find_faults(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Rows as conv_id, place, turn, role, text, fault (blank, duplicate, truncated or null) and misplaced.

    Turns are placed by their number, nulls first, then by role and text; place
    begins at 1. A null role or text counts as one space. A turn is blank if it has
    no characters but white space, a duplicate if an earlier turn has its role and
    text, and truncated if its last such character ends no sentence; the first of
    these that holds is its fault. It is misplaced if its role may not follow the
    one before. Other columns are left out.
    """
    space = F.lit(" ")
    rows = rows.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, space).alias("role"), F.coalesce(text_col, space).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial = F.substring("role", 1, 1)
    misplaced = ~F.concat(F.lag(initial).over(in_order), initial).isin("su", "ua", "au")
    placed = rows.withColumns({"place": F.row_number().over(in_order), "misplaced": F.coalesce(misplaced, F.lit(False))})
    # Dealt by conversation already, so this only sorts anew.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(copy, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return placed.select("conv_id", "place", "turn", "role", "text", fault.alias("fault"), "misplaced")


def plan_repairs(faults: DataFrame) -> DataFrame:
    """Per conversation of `find_faults`: conv_id, cost, audit (one letter an edit) and steps (edit, place, role)."""
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    letters = F.transform(F.sort_array(F.collect_list(F.struct("place", letter.alias("letter")))), lambda x: x["letter"])
    turns = faults.groupBy("conv_id").agg(F.array_join(letters, "").alias("turns"))

    def solve(batches):
        for batch in batches:
            solved = [cheapest_edits(x) for x in batch["turns"].to_pylist()]
            audit = "".join(letters for _, letters, _ in solved)
            ends = np.cumsum([0] + [len(letters) for _, letters, _ in solved])
            inserted = np.frombuffer(audit.encode(), np.uint8) == ord(INSERT)
            # The place of an edit's turn: the turns read so far, since its conversation's start.
            read = np.cumsum(np.append(0, ~inserted))
            place = read[1:] - np.repeat(read[ends[:-1]], np.diff(ends))
            steps = pa.StructArray.from_arrays([pa.array(list(audit), pa.string()), pa.array(place, pa.int32(), mask=inserted), pa.array([r for *_, roles in solved for r in roles], pa.string())], ["edit", "place", "role"])
            yield pa.RecordBatch.from_pydict(
                {"conv_id": batch["conv_id"], "cost": pa.array([cost for cost, *_ in solved], pa.int64()), "audit": [letters for _, letters, _ in solved], "steps": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)}
            )

    kind = faults.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(solve, f"conv_id {kind}, cost bigint, audit string, steps array<struct<edit: string, place: int, role: string>>")


def apply_repairs(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, turn (1, 2, ...), edit, role and text; inserted turns have an empty text."""
    steps = plans.select("conv_id", F.posexplode("steps").alias("at", "s")).select("conv_id", "at", "s.*").where(F.col("edit") != DELETE)
    steps = steps.withColumnsRenamed({"conv_id": "conv", "place": "of", "role": "new_role"})
    texts = faults.select("conv_id", "place", "role", "text")
    repaired = steps.join(texts, steps["conv"].eqNullSafe(texts["conv_id"]) & (steps["of"] == texts["place"]), "left")
    turn = F.row_number().over(Window.partitionBy("conv").orderBy("at"))
    return repaired.select(F.col("conv").alias("conv_id"), turn.alias("turn"), "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(rows: DataFrame, **columns: str) -> DataFrame:
    """The turns of every conversation after the cheapest edits, as `apply_repairs` returns them.

    A conversation that loses all its turns has no rows. See `find_faults` for the
    order of turns, nulls and the names of columns.
    """
    faults = freeze(find_faults(rows, **columns), "turns")
    return apply_repairs(faults, plan_repairs(faults))


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines, taken turn by turn, so that no text is gathered."""

    def digest(batches):
        last, state = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if state is not None and conv == last:
                    state.update(b"\n")
                else:
                    if state is not None:
                        done.append((last, state.hexdigest()))
                    last, state = conv, hashlib.sha256()
                state.update(f"{role}:{text}".encode())
            yield table(done, batch.schema.field("conv_id").type)
        if state is not None:
            yield table([(last, state.hexdigest())], batch.schema.field("conv_id").type)

    def table(rows, kind):
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "digest"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "turn").select("conv_id", "role", "text").mapInArrow(digest, f"conv_id {kind}, digest string")


def repair_report(rows: DataFrame, **columns: str) -> DataFrame:
    """Per conversation: its faults, the cheapest edits and a digest of the outcome.

    gaps: turn numbers missing between the first and the last; blank, duplicate,
    truncated: turns by fault; illegal: turns whose role may not follow the one
    before; cost and audit: the edits (D delete, I insert, K keep, R give another
    role); repaired_sha256: of the repaired turns as lines of role:text.
    """
    faults = freeze(find_faults(rows, **columns), "turns")
    plans = freeze(plan_repairs(faults), "repairs")
    # One count of distinct turn numbers a conversation, without gathering them.
    per_turn = faults.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")], F.count_if("misplaced").alias("illegal"))
    counts = per_turn.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")]
    )
    digests = _digests(apply_repairs(faults, plans)).withColumnRenamed("conv_id", "repaired_id")
    report = counts.join(plans.withColumnRenamed("conv_id", "planned_id"), counts["conv_id"].eqNullSafe(F.col("planned_id")))
    report = report.join(digests, report["conv_id"].eqNullSafe(digests["repaired_id"]), "left")
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
