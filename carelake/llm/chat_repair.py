"""Repairs the roles of chat turns at the least cost and renders them.

A legal chat is an optional system turn, then user and assistant in turn, ending
with the assistant.  Dynamic programming over these states finds the cheapest
repair of each conversation: a turn may join the one before it, change its role,
or have an empty turn put before it.

Rows are sorted by conversation and turn over all partitions, so a conversation
of any length is spread over several tasks.  Where one crosses a border, each
part is first reduced to a four by four table of costs between states; the
driver picks the states at the borders from those tables (two for each
partition), and every part is then repaired on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import workspace


START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
SPELLINGS = {"system": SYSTEM, "developer": SYSTEM, "user": USER, "human": USER, "prompter": USER, "assistant": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT, "gpt": ASSISTANT}
MERGE, RELABEL, INSERT = 1, 2, 3
NEVER = 10**9

# Empty turns needed between two states; a state after itself is a merge.
_BETWEEN = {
    (START, SYSTEM): (), (START, USER): (), (START, ASSISTANT): (USER,),
    (SYSTEM, USER): (), (SYSTEM, ASSISTANT): (USER,),
    (USER, ASSISTANT): (), (ASSISTANT, USER): (),
}
_CLOSING = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}
_STEP = [[MERGE if a == b and a else INSERT * len(_BETWEEN[a, b]) if (a, b) in _BETWEEN else NEVER for b in range(4)] for a in range(4)]
_END = [INSERT * len(_CLOSING[state]) for state in range(4)]


def _forward(roles: bytes, before: int) -> tuple[list[int], list[tuple[int, ...]]]:
    """Least cost of each state after the last turn, and each state's best predecessor."""
    costs, steps = [0 if s == before else NEVER for s in range(4)], []
    for role in roles:
        new, back = [NEVER], [0]
        for state in (SYSTEM, USER, ASSISTANT):
            cost, origin = min((costs[s] + _STEP[s][state], s) for s in range(4))
            new.append(min(cost + RELABEL * (role != state), NEVER))
            back.append(origin)
        costs = new
        steps.append(tuple(back))
    return costs, steps


def least_states(roles: bytes, before: int = START, after: int | None = None) -> list[int]:
    """Role of every turn in the cheapest repair.  ``after`` fixes the last one;
    without it the chat ends there.  The lowest state wins a tie."""
    costs, steps = _forward(roles, before)
    state = min(range(1, 4), key=lambda s: (costs[s] + _END[s], s)) if after is None else after
    out = []
    for back in reversed(steps):
        out.append(state)
        state = back[state]
    return out[::-1]


def _borders(parts: list) -> dict[int, tuple[int, int | None, int | None]]:
    """For each partition: the state before its first turn, the state after its
    first conversation and the one after its last, None where it ends there."""
    before = {p.part: START for p in parts}
    after_first: dict[int, int | None] = {p.part: None for p in parts}
    after_last: dict[int, int | None] = {p.part: None for p in parts}
    at = 0
    while at < len(parts):
        run = [parts[at]]
        while at + 1 < len(parts) and run[-1].last == parts[at + 1].first and run[-1].last is not None:
            at += 1
            run.append(parts[at])
            if parts[at].first != parts[at].last:
                break
        else:
            at += 1
        if len(run) == 1:
            continue
        # Best cost from each state to the end of the conversation, from the back.
        tables = [run[0].last_costs, *(p.first_costs for p in run[1:])]
        ahead = [_END]
        for table in reversed(tables[1:]):
            ahead.insert(0, [min(table[4 * s + t] + ahead[0][t] for t in range(4)) for s in range(4)])
        state = START
        for i, (p, table) in enumerate(zip(run, tables)):
            if i:
                before[p.part] = state
            state = min(range(4), key=lambda t: (table[4 * state + t] + ahead[i][t], t))
            if i + 1 < len(run):
                after_last[p.part] = state
                if i or p.first == p.last:
                    after_first[p.part] = state
    return {p.part: (before[p.part], after_first[p.part], after_last[p.part]) for p in parts}


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], int | None]]:
    """Rows of one conversation after another; a row without an id stands alone."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and (row["conv_id"] != rows[-1]["conv_id"] or row["conv_id"] is None):
                yield rows, rows[-1]["conv_id"]
                rows = []
            rows.append(row)
    if rows:
        yield rows, rows[-1]["conv_id"]


def _codes(rows: list[dict]) -> bytes:
    return bytes(SPELLINGS.get((row["role"] or "").strip().lower(), START) for row in rows)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def table(roles: bytes) -> list[int]:
        return [cost for before in range(4) for cost in _forward(roles, before)[0]]

    first = last = None
    part = None
    for rows, conversation in _conversations(batches):
        part = rows[0]["part"]
        last = (conversation, _codes(rows))
        first = first or last
    if last:
        columns = [[part], [first[0]], [table(first[1])], [last[0]], [table(last[1])]]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "first", "first_costs", "last", "last_costs"])


def _opened(state: int) -> str:
    return f"<|im_start|>{ROLES[state]}\n"


def _rendered(rows: list[dict], states: list[int], before: int, ends: bool) -> Iterator[dict]:
    codes = _codes(rows)
    for i, (row, state, code) in enumerate(zip(rows, states, codes)):
        merged = state == before
        added = () if merged else _BETWEEN[before, state]
        text = "\n" if merged else ("<|im_end|>\n" if before else "") + "".join(f"{_opened(s)}<|im_end|>\n" for s in added) + _opened(state)
        text += row["text"] or ""
        if ends and i + 1 == len(rows):
            closing = _CLOSING[state]
            text += "<|im_end|>\n" + "".join(f"{_opened(s)}<|im_end|>\n" for s in closing)
            added = (*added, *closing)
        yield {
            "conv_id": row["conv_id"], "turn": row["turn"], "role": ROLES[state], "merged": merged, "relabelled": state != code,
            "inserted": len(added), "rendered": text,
        }
        before = state


def repair_chats(turns: DataFrame) -> DataFrame:
    """One row for each turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``),
    repaired: its ``role``, whether it was ``merged`` into the turn before or
    ``relabelled``, how many empty turns were ``inserted`` next to it, and its
    ``rendered`` part of the conversation.  The parts of a conversation in turn
    order give its full text.

    Turns with equal numbers follow each other by role and text, those without a
    number come first, and repeated rows are merged like any turns of one role.
    An unknown or null role is relabelled, a null text is empty, and a turn
    without a conversation id is a conversation of its own.  Other columns are
    ignored.
    """
    workspace(turns.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    placed = rows.repartitionByRange(*order[:2], F.xxhash64("role", "text")).sortWithinPartitions(order[0], order[1], F.xxhash64("role", "text"), *order[2:])
    placed = placed.withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    parts = placed.mapInArrow(_summaries, "part int, first long, first_costs array<long>, last long, last_costs array<long>")
    borders = _borders(sorted(parts.collect(), key=lambda p: p.part))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("merged", pa.bool_()), ("relabelled", pa.bool_()), ("inserted", pa.int32()), ("rendered", pa.string())])
        held, out = None, []
        first = True

        def repaired(rows: list[dict], last: bool) -> list[dict]:
            before, after_first, after_last = borders[rows[0]["part"]]
            after = after_last if last else after_first if first else None
            before = before if first else START
            return list(_rendered(rows, least_states(_codes(rows), before, after), before, after is None))

        for rows, _ in _conversations(batches):
            if held:
                out += repaired(held, False)
                first = False
            held = rows
            if len(out) >= 5000:
                yield pa.RecordBatch.from_pylist(out, kind)
                out = []
        if held:
            out += repaired(held, True)
        yield pa.RecordBatch.from_pylist(out, kind)

    return placed.mapInArrow(run, "conv_id long, turn long, role string, merged boolean, relabelled boolean, inserted int, rendered string")
