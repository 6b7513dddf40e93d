"""Cheapest repair of conversations whose turns were lost, repeated or cut off.

A sound conversation may begin with a system turn and goes on with user and
assistant turns by turns, the assistant's last. A turn that is blank or that occurred
before must go; others may stay, change their role or go; missing turns may be
inserted with an empty text.

The repair is a lightest derivation (Knuth's generalisation of Dijkstra's search to
hypergraphs). Items are *usable turns*, and *openings*: a number of turns dealt with
and the role that the repaired text ends with. Deductions join an opening with a
usable turn (keep it, or give it another role) or extend an opening alone (delete the
next turn, insert one). An item weighs its cost and, for equal costs, the letters of
the edits made; no deduction makes that smaller, so an item popped from the agenda is
final, and the search ends with the goal item.

Conversations are streamed in order, in stretches of bounded length. At the end of a
stretch one opening for each role is final; edits that all of them share are settled
and leave, the rest goes on into the next stretch. So memory does not grow with a
conversation, but for a 16-byte mark of each different turn seen.

Null roles and texts count as one space, null turn numbers come first, equal turns are
told apart by role and text, and an empty table gives no rows. Other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from heapq import heappop, heappush
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pipescope.llm.batches import BATCH_BYTES, slices

# Turns searched at a time.
STRETCH = 512
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF_COST = 1
NAMES = {"u": "user", "a": "assistant"}
# Initials that may follow each one; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
SOUND_PAIRS = ("su", "ua", "au")

# An opening that costs this much more than another one cannot win any more: whatever
# follows it can follow the other too, after deleting one turn and inserting one.
HOPELESS = COST[DELETE] + COST[INSERT]
# Stands where an opening's last initial would, in the items of usable turns.
USABLE = "+"

BLANKS = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

EDITS = "turn bigint, role string, text string, fault string, edit string, new_role string, cost int"


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Opening(NamedTuple):
    """A derivation so far: its weight (cost, letters), and per edit the initial of
    the role that the turn ends up with."""

    cost: int
    letters: str
    roles: tuple[str, ...]


def fault_of(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn; notes in ``seen`` that it occurred."""
    visible = text.rstrip(BLANKS)
    if not visible:
        return BLANK
    mark = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    if mark in seen:
        return DUPLICATE
    seen.add(mark)
    return None if visible[-1] in ".!?" else TRUNCATED


def lightest(turns: list[Turn], openings: dict[str, Opening], last: bool) -> dict[str, Opening]:
    """The lightest openings that deal with all ``turns`` and may still win, by the
    initial that they end with; of the ``last`` stretch only the goal."""
    agenda: list[tuple] = []
    for initial, (cost, letters, roles) in openings.items():
        heappush(agenda, (cost, letters, 0, initial, roles))
    for i, t in enumerate(turns):
        if t.fault not in (BLANK, DUPLICATE):
            heappush(agenda, (CUT_OFF_COST if t.fault == TRUNCATED else 0, "", i, USABLE, ()))
    usable: dict[int, int] = {}
    final: dict[tuple[int, str], Opening] = {}
    found: dict[str, Opening] = {}

    def join(i: int, initial: str) -> None:
        """Deductions from an opening and the usable turn that comes next."""
        cost, letters, roles = final[i, initial]
        own = turns[i].role[:1]
        for after in FOLLOWS[initial]:
            if own == after:
                heappush(agenda, (cost + usable[i] + COST[KEEP], letters + KEEP, i + 1, after, (*roles, after)))
            elif after in NAMES:
                heappush(agenda, (cost + usable[i] + COST[REROLE], letters + REROLE, i + 1, after, (*roles, after)))

    while agenda:
        cost, letters, i, initial, roles = heappop(agenda)
        if found and cost > min(o.cost for o in found.values()) + HOPELESS:
            break
        if initial == USABLE:
            usable[i] = cost
            for known in FOLLOWS:
                if (i, known) in final:
                    join(i, known)
            continue
        if (i, initial) in final:
            continue
        final[i, initial] = Opening(cost, letters, roles)
        if i == len(turns):
            found[initial] = final[i, initial]
            if last and initial in COMPLETE:
                return {initial: found[initial]}
        else:
            heappush(agenda, (cost + COST[DELETE], letters + DELETE, i + 1, initial, (*roles, "")))
            if i in usable:
                join(i, initial)
        for after in FOLLOWS[initial]:
            if after in NAMES:
                heappush(agenda, (cost + COST[INSERT], letters + INSERT, i, after, (*roles, after)))
    return found


def shared(openings: Iterable[Opening]) -> int:
    """How many first edits all openings have in common."""
    edits = [list(zip(o.letters, o.roles, strict=True)) for o in openings]
    low, high = min(edits), max(edits)
    return next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))


def repaired(turns: Iterable[tuple[int | None, str, str]]) -> Iterator[tuple]:
    """The edits of one conversation in order, as rows of ``EDITS``."""
    seen: set[bytes] = set()
    openings = {"": Opening(0, "", ())}
    waiting: list[Turn] = []  # turns whose edits are not settled yet
    stretch: list[Turn] = []

    def settle(last: bool) -> Iterator[tuple]:
        nonlocal openings
        openings = lightest(stretch, openings, last)
        waiting.extend(stretch)
        stretch.clear()
        n, used, spent = shared(openings.values()), 0, 0
        one = next(iter(openings.values()))
        for letter, initial in zip(one.letters[:n], one.roles[:n]):
            if letter == INSERT:
                cost = COST[letter]
                yield None, None, "", None, letter, NAMES[initial], cost
            else:
                t = waiting[used]
                used += 1
                cost = COST[letter] + (CUT_OFF_COST if t.fault == TRUNCATED and letter != DELETE else 0)
                role = {KEEP: t.role, DELETE: None}.get(letter, NAMES.get(initial))
                yield t.turn, t.role, t.text, t.fault, letter, role, cost
            spent += cost
        del waiting[:used]
        openings = {i: Opening(o.cost - spent, o.letters[n:], o.roles[n:]) for i, o in openings.items()}

    for turn, role, text in turns:
        stretch.append(Turn(turn, role, text, fault_of(role, text, seen)))
        if len(stretch) == STRETCH:
            yield from settle(last=False)
    yield from settle(last=True)


def arrow_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of bounded size."""
    held, size = [], 0
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, str))
        if size >= BATCH_BYTES:
            yield pack()
            held, size = [], 0
    if held:
        yield pack()


def plain_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for part in slices(batch):
            yield from zip(*(c.to_pylist() for c in part.columns))


def repair(df: DataFrame) -> DataFrame:
    """Every edit of every conversation of ``df`` (conv_id, turn, role, text), in order.

    Returns conv_id and the columns of ``EDITS``: the turn as it was, its fault, what
    was done with it, and the role it has in the repaired conversation (null if it was
    deleted). Rows of a conversation lie one after another in one partition."""
    space = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    turns = df.select("conv_id", F.col("turn").cast("bigint"), space("role"), space("text"))
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {EDITS}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(plain_rows(batches), key=lambda r: r[0])
        return arrow_batches(((c, *edit) for c, rows in conversations for edit in repaired(r[1:] for r in rows)), arrow)

    return turns.mapInArrow(run, schema)


REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def reported(edits: Iterable[tuple]) -> tuple:
    """One row of ``REPORT`` for the edits of a conversation."""
    faults, letters, out = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, [], sha256()
    first = last = before = None
    numbers = illegal = total = lines = 0
    for turn, role, text, fault, edit, new_role, cost in edits:
        letters.append(edit)
        total += cost
        if edit != INSERT:
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            illegal += before is not None and before + role[:1] not in SOUND_PAIRS
            before = role[:1]
            if fault:
                faults[fault] += 1
        if edit != DELETE:
            out.update(("\n" if lines else "").encode() + f"{new_role}:{text}".encode())
            lines += 1
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, *faults.values(), illegal, total, "".join(letters), out.hexdigest()


def report(edits: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``edits`` (straight from ``repair``): missing turn
    numbers, faults, neighbouring roles that may not follow each other, the cost of the
    repair, its edits as letters, and a digest of the repaired text. Conversations named
    in ``conversations`` of which no turn is left are reported as empty ones."""
    key = edits.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, {REPORT}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = groupby(plain_rows(batches), key=lambda r: r[0])
        return arrow_batches(((c, *reported(r[1:] for r in rows)) for c, rows in grouped), arrow)

    out = edits.mapInArrow(run, schema)
    if conversations is None:
        return out
    empty = dict(zip((f.name for f in StructType.fromDDL(REPORT)), reported([])))
    return conversations.select("conv_id").distinct().join(out, "conv_id", "left").fillna(empty)
