"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system message followed by pairs of a user
and an assistant message. Rows are kept, given another role or deleted, and empty
messages inserted, at the least cost. Of equally cheap repairs the one whose list of edits comes
first in the alphabet is taken.

Cost and edits of a partial repair form one integer: the cost in the high digits, the edits'
letters below in fixed places from the left, with zeros after the last. The smaller integer is then
the better repair, so that a shortest path over (row, last role) by plain integer minimum decides everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
TRUNCATED = 1
#: Letters in code-point order; digit 0 pads the end.
LETTERS = "0DIKR"
BITS = 3
#: Rows decided per integer. After as many the paths are ranked, and new integers begin with that rank.
BLOCK = 48
_DIGITS = 2 * BLOCK + 4
#: What may follow a last role ("" before the first message), and the message that must come between.
_NEXT = {"": ("u", "s"), "s": ("u",), "u": ("a",), "a": ("u",)}
_OTHER = {"u": "a", "a": "u"}


def _edits(last: str, initial: str, fault: str) -> Iterator[tuple[str, str, int]]:
    """(edits, new last role, cost) of every sensible way to go on with the next row."""
    yield "D", last, DELETE
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault == "truncated" else 0
    needed = _NEXT[last][0]
    if initial in _NEXT[last]:
        yield "K", initial, KEEP + extra
    elif initial == _OTHER[needed]:
        yield "IK", initial, INSERT + KEEP + extra
    yield "R", needed, REROLE + extra
    yield "IR", _OTHER[needed], INSERT + REROLE + extra


_STEPS = {(last, initial, fault): list(_edits(last, initial, fault)) for last in _NEXT for initial in ["s", "u", "a", ""] for fault in ["", "blank", "duplicate", "truncated"]}


def _letters(weight: int) -> str:
    digits = (weight >> BITS * (_DIGITS - 2 - k) & 7 for k in range(_DIGITS - 1))
    return "".join(LETTERS[d] for d in digits).rstrip("0")


def cheapest_edits(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """(cost, edits) for rows of (role initial, fault).

    No row's edits are the beginning of another path's edits for the same rows, since each path's last
    letter belongs to a row. Paths at a row can therefore be ranked before the rest is known, which bounds
    the integers and makes the time grow with the number of rows only.
    """
    top = BITS * _DIGITS
    ends, history = {"": 0}, []
    for start in range(0, max(1, len(rows)), BLOCK):
        # last role -> (integer, letters in this block, last role before it)
        paths = {last: (weight, 0, last) for last, weight in ends.items()}
        final = start + BLOCK >= len(rows)
        for initial, fault in rows[start : start + BLOCK]:
            ahead = {}
            for last, (weight, used, origin) in paths.items():
                for edits, role, cost in _STEPS[last, initial if initial in _OTHER or initial == "s" else "", fault]:
                    new, place = weight + (cost << top), used
                    for letter in edits:
                        new += LETTERS.index(letter) << BITS * (_DIGITS - 2 - place)
                        place += 1
                    if role not in ahead or new < ahead[role][0]:
                        ahead[role] = new, place, origin
            paths = ahead
        if final:
            for last, missing in (("u", "I"), ("s", "II")):
                if last in paths:
                    weight, used, origin = paths.pop(last)
                    for place in range(used, used + len(missing)):
                        weight += (INSERT << top) + (LETTERS.index("I") << BITS * (_DIGITS - 2 - place))
                    if "a" not in paths or weight < paths["a"][0]:
                        paths["a"] = weight, used + len(missing), origin
        history.append({last: (_letters(weight), origin) for last, (weight, _, origin) in paths.items()})
        ranked = sorted(paths, key=lambda last: paths[last][0] & (1 << top) - 1)
        ends = {last: (paths[last][0] >> top << top) + (rank << BITS * (_DIGITS - 1)) for rank, last in enumerate(ranked)}
    last = min(paths, key=lambda end: paths[end][0])
    cost, edits = paths[last][0] >> top, []
    for block in reversed(history):
        letters, last = block[last]
        edits.append(letters)
    return cost, "".join(reversed(edits))


def apply_edits(rows: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) messages that edits make of rows."""
    names, out, left = {"u": "user", "a": "assistant"}, [], iter(rows)
    for letter in edits:
        needed = names["a" if out and out[-1][0][:1] == "u" else "u"]
        if letter == "I":
            out.append((needed, ""))
            continue
        role, text = next(left)
        if letter != "D":
            out.append((role if letter == "K" else needed, text))
    return out


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_SCHEMA = "conversation {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string, messages array<struct<role: string, text: string>>"


def _repair(rows: list[tuple[int | None, str, str, str]]) -> dict:
    """Faults, edits and messages of one conversation's (turn, role, text, fault if any but a repeat) in order."""
    seen, judged = set(), []
    turns = {turn for turn, *_ in rows} - {None}
    for _, role, text, fault in rows:
        if fault != "blank" and (role, text) in seen:
            fault = "duplicate"
        seen.add((role, text))
        judged.append((role[:1], fault))
    faults = [fault for _, fault in judged]
    cost, edits = cheapest_edits(judged)
    initials = "".join(initial or " " for initial, _ in judged)
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:]))),
        "cost": cost, "edits": edits, "messages": [{"role": r, "text": t} for r, t in apply_edits([(role, text) for _, role, text, _ in rows], edits)],
    }


def _fault(text: Column) -> Column:
    """Blank or truncated, from the last character that isn't white space."""
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    return F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("")


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired messages.

    Columns: conversation; gaps (turn numbers missing between the first and the last); blank, duplicate and
    truncated (rows by their first fault: nothing but white space; role and text seen before; not ending in `.`, `!` or `?`);
    illegal (neighbours other than system-user, user-assistant, assistant-user); cost; edits (D delete, I insert an empty
    message, K keep, R change the role); messages.

    Rows are taken by turn, nulls first, then by role and text. A null role or text counts as one space, so such a text is blank. A null
    conversation is one of its own. Other columns are ignored. An empty table gives an empty result.
    Rows stream through a task in order, so it holds one conversation at a time.
    """
    space = lambda c: F.coalesce(F.col(c), F.lit(" "))
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), space(role).alias("role"), space(text).alias("text"))
    rows = rows.withColumn("fault", _fault(F.col("text")))
    kind = rows.schema["conversation"].dataType.simpleString()

    row = pa.struct([("role", pa.string()), ("text", pa.string())])
    columns = [*((c, pa.int64()) for c in _COUNTS), ("edits", pa.string()), ("messages", pa.list_(row))]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, held, schema = None, [], None
        for batch in batches:
            schema = schema or pa.schema([("conversation", batch.schema.field("conversation").type), *columns])
            done = []
            for key, *row in zip(*(batch.column(c).to_pylist() for c in ("conversation", "turn", "role", "text", "fault"))):
                if held and key != name:
                    done.append({"conversation": name, **_repair(held)})
                    held = []
                name = key
                held.append(tuple(row))
            yield pa.RecordBatch.from_pylist(done, schema)
        if held:
            yield pa.RecordBatch.from_pylist([{"conversation": name, **_repair(held)}], schema)

    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    return ordered.mapInArrow(repaired, _SCHEMA.format(kind))
