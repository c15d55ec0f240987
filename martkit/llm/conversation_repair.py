"""Repairs the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by one or
more exchanges of a user and an assistant turn. Turns may be kept, deleted,
given another role, or inserted. The cheapest edits are found by
iterative-deepening A*: depth-first search, edits in the order of their
letters, under a cost bound that rises until a path fits. States that failed
with some remaining budget are remembered, so that none is searched twice in
vain, and the first path found is the answer: the cheapest, and of equals the
first by its letters.

A long conversation is cut into slices. What each slice costs from every state
to every other is found in parallel; chained together, these costs tell the
state in which every slice begins and what follows after it, so the slices are
then repaired on their own, with the same result as in one piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import stored

#: Log2 of the turns in one slice of a long conversation.
SLICE_BITS = 8
SPACE = " \t\n\x0b\x0c\r"
#: What the repaired turns so far end with.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow each of these, besides a system turn at the start.
NEXT = USER, USER, ASSISTANT, USER
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: What it costs to end a conversation there: the turns that must be inserted.
END = 0, 4, 2, 0
NEVER = 1 << 40
DELETE, INSERT, REROLE = 3, 2, 2


def turn_code(role: str, fault: str) -> str:
    """One letter per turn: `-` if it must go, else its role's initial (`o`
    for any but system, user and assistant), as a capital if it is truncated."""
    if fault in ("blank", "duplicate"):
        return "-"
    letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return letter.upper() if fault else letter


def _estimates(codes: str, end: tuple[int, ...]):
    """A lower bound of the cost from a turn and state on. It counts what a
    turn costs by itself, and one for every two like roles in a row: an edit
    of one turn mends two such places at most, and costs at least two."""
    rest, following = [0], [""]
    for code in reversed(codes):
        own, after = code.lower(), following[-1]
        cost = DELETE if code == "-" else code.isupper() + (REROLE if own in "so" else own == after)
        rest.append(rest[-1] + cost)
        following.append(after if code == "-" else own)
    rest, following = rest[::-1], following[::-1]
    system = [codes.lower().find("s", i) >= 0 for i in range(len(codes) + 1)]
    least = min(end)

    def estimate(turn: int, state: int) -> int:
        role = following[turn]
        if not role:
            return rest[turn] + end[state]
        first = role in "ua" and role != "  ua"[NEXT[state]]
        return rest[turn] + first - REROLE * (state == START and system[turn]) + least

    return estimate


def _edits(code: str, state: int):
    """`(letter, cost, turns consumed, next state)` in the letters' order."""
    yield "D", DELETE, 1, state
    yield "I", INSERT, 0, NEXT[state]
    if code != "-":
        extra, role = code.isupper(), code.lower()
        if role == "s" and state == START:
            yield "K", extra, 1, SYSTEM
        if role == "  ua"[NEXT[state]]:
            yield "K", extra, 1, NEXT[state]
        else:
            yield "R", REROLE + extra, 1, NEXT[state]


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str, state: int = START, end: tuple[int, ...] = END) -> tuple[int, int, str]:
    """`(cost, last state, letters)` of the cheapest edits to the turns
    `codes`, where `end` tells what each last state costs from there on."""
    estimate, failed = _estimates(codes, end), {}
    bound = max(0, estimate(0, state))
    while codes:
        letters, path = [], [(0, state, 0, _edits(codes[0], state))]
        while path:
            turn, at, spent, edits = path[-1]
            for letter, cost, step, after in edits:
                to, left = turn + step, bound - spent - cost
                if estimate(to, after) > left or failed.get((to, after), -1) >= left:
                    continue
                letters.append(letter)
                if to == len(codes):
                    return bound, after, "".join(letters)
                path.append((to, after, spent + cost, _edits(codes[to], after)))
                break
            else:
                failed[turn, at] = bound - spent
                path.pop()
                if letters:
                    letters.pop()
        bound += 1
    return end[state], state, ""


def _crossings(codes: str) -> list[tuple[int, str]]:
    """Cost and letters from each state (first) to each state (second)."""
    gone, found = "D" * len(codes), []
    for start in range(4):
        for end in range(4):
            best = NEVER, ""
            if end in (USER, ASSISTANT):
                cost, _, letters = cheapest_edits(codes, start, tuple(0 if q == end else NEVER for q in range(4)))
                best = cost, letters
            elif start == end:
                best = DELETE * len(codes), gone
            elif (start, end) == (START, SYSTEM):
                best = min(((DELETE * (len(codes) - 1) + code.isupper(), gone[:i] + "K" + gone[i + 1:])
                            for i, code in enumerate(codes) if code in "sS"), default=best)
            found.append(best)
    return found


def _faults(turns: list[dict]) -> list[str]:
    seen, faults = set(), []
    for turn in turns:
        text = turn["text"].strip(SPACE)
        key = turn["role"], turn["text"]
        faults.append("blank" if not text else "duplicate" if turn["again"] or key in seen
                      else "" if text[-1] in ".!?" else "truncated")
        seen.add(key)
    return faults


def _repaired(turns: list[dict], letters: str, state: int) -> Iterator[dict]:
    left = iter(turns)
    for letter in letters:
        turn = {"text": ""} if letter == "I" else next(left)
        if letter == "D":
            continue
        state = SYSTEM if letter == "K" and turn["role"][:1] == "s" else NEXT[state]
        yield {"role": turn["role"] if letter == "K" else ROLES[state], "text": turn["text"]}


REPORT = ("blank long, duplicate long, truncated long, illegal long, first_role string, last_role string, "
          "first_turn long, last_turn long, distinct_turns long, cost long, edits string, "
          "repaired array<struct<role:string,text:string>>")


def _repair_slice(turns: list[dict], start: int, after: tuple[int, ...], last: bool) -> tuple:
    faults = _faults(turns)
    cost, end, letters = cheapest_edits("".join(map(turn_code, (t["role"] for t in turns), faults)), start, after)
    letters, cost = (letters + "I" * (after[end] // INSERT), cost) if last else (letters, cost - after[end])
    roles = [t["role"][:1] for t in turns]
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, roles[0], roles[-1],
            min(numbers, default=None), max(numbers, default=None), len(set(numbers)), cost, letters,
            list(_repaired(turns, letters, start)))


def _chain(slices: list[dict]) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """`(slice, first state, what follows after it)` of one conversation."""
    after = [END]
    for part in reversed(slices[1:]):
        costs = part["costs"]
        after.append(tuple(min(costs[4 * q + end] + after[-1][end] for end in range(4)) for q in range(4)))
    state = START
    for part, follows in zip(slices, reversed(after)):
        yield part["slice"], state, follows
        state = min(range(4), key=lambda end: (part["costs"][4 * state + end] + follows[end], part["ranks"][4 * state + end]))


def _rows(function, names: list[str]):
    """A task that turns every input row, as a dict, into output rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in range(0, batch.num_rows, 1024):
                out = [row for given in batch.slice(few, 1024).to_pylist() for row in function(given)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    return run


def _sliced(turns: DataFrame) -> DataFrame:
    """Long conversations as `(conv, slice, turns, start, after, last)`."""
    order = "conv", "turn", "role", "text"
    ranged = turns.repartitionByRange("conv", "turn", "role", F.substring("text", 1, 40)).sortWithinPartitions(*order)
    placed = stored(ranged.withColumn("place", F.monotonically_increasing_id()))
    same = ["conv", "role", F.sha2("text", 256).alias("digest")]
    first = placed.groupBy(*same).agg(F.min("place").alias("first"))
    marked = placed.withColumn("digest", F.sha2("text", 256)).join(first, ["conv", "role", "digest"]).withColumn(
        "again", F.col("place") > F.col("first"))
    turn = F.struct("place", "turn", "role", "text", "again")
    slices = stored(marked.groupBy("conv", F.shiftright("place", SLICE_BITS).alias("slice")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns")))

    def crossings(row: dict) -> Iterator[tuple]:
        found = _crossings("".join(map(turn_code, (t["role"] for t in row["turns"]), _faults(row["turns"]))))
        by_letters = sorted({letters for _, letters in found})
        yield (row["conv"], row["slice"], [cost for cost, _ in found],
               [by_letters.index(letters) for _, letters in found])

    kind = turns.schema["conv"].dataType.simpleString()
    names = ["conv", "slice", "costs", "ranks"]
    costs = slices.mapInArrow(_rows(crossings, names), f"conv {kind}, slice long, costs array<long>, ranks array<long>")
    chains = costs.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("slice", "costs", "ranks"))).alias("slices"))

    def chained(row: dict) -> Iterator[tuple]:
        final = row["slices"][-1]["slice"]
        return ((row["conv"], number, start, list(after), number == final)
                for number, start, after in _chain(row["slices"]))

    known = chains.mapInArrow(_rows(chained, ["conv", "slice", "start", "after", "last"]),
                              f"conv {kind}, slice long, start long, after array<long>, last boolean")
    return slices.join(known, ["conv", "slice"]).select("conv", "slice", "turns", "start", "after", "last")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The cheapest repair of every conversation in `turns`, one row each; of
    those with over 256 turns one row per slice, ordered by `slice`.

    Columns: `id_col`, `slice`; the turns by their first fault, `blank`,
    `duplicate` (role and text seen earlier) or `truncated` (no `.!?` at the
    end); `illegal` (neighbours whose roles do not follow one another); the
    first and last role initial and turn number and the number of distinct
    ones; `cost`, `edits` (D delete, I insert, K keep, R new role) and
    `repaired`, the turns that result.

    Turns are taken by number, null first, then by role and text. A null role
    or text counts as one space: blank, or a role that cannot stay. Turns
    without an id make up a conversation of their own. Blank and duplicate
    turns are always deleted. Other columns are not read.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = turns.select(F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        blank(role_col).alias("role"), blank(text_col).alias("text"))
    long_ids = stored(rows.groupBy("conv").count().where(F.col("count") > 1 << SLICE_BITS).select(
        F.col("conv").alias("_long")))
    is_long = F.col("conv").eqNullSafe(F.col("_long"))
    turn = F.struct("turn", "role", "text", F.lit(False).alias("again"))
    whole = rows.join(long_ids, is_long, "left_anti").groupBy("conv").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv", F.lit(0).cast("long").alias("slice"), "turns", F.lit(START).cast("long").alias("start"),
        F.array(*map(F.lit, END)).cast("array<long>").alias("after"), F.lit(True).alias("last"))
    if not long_ids.isEmpty():
        kept = F.transform("turns", lambda t: F.struct(t["turn"], t["role"], t["text"], t["again"]))
        whole = whole.unionByName(_sliced(rows.join(long_ids, is_long, "left_semi")).withColumn("turns", kept))

    def repaired(row: dict) -> Iterator[tuple]:
        yield row["conv"], row["slice"], *_repair_slice(row["turns"], row["start"], tuple(row["after"]), row["last"])

    kind = turns.schema[id_col].dataType.simpleString()
    names = [id_col, "slice", *(part.split(" ")[0] for part in REPORT.split(", "))]
    return whole.mapInArrow(_rows(repaired, names), f"`{id_col}` {kind}, slice long, {REPORT}")


def _joints(parts: Column, meets) -> Column:
    """At how many joints of the ordered `parts` the two neighbours `meets`."""
    pairs = F.zip_with(F.slice(parts, 1, F.size(parts) - 1), F.slice(parts, 2, F.size(parts)),
                       lambda a, b: F.coalesce(meets(a, b).cast("long"), F.lit(0).cast("long")))
    return F.aggregate(pairs, F.lit(0).cast("long"), lambda total, x: total + x)


def conversation_report(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of `repaired` (see `repair_conversations`):
    `gaps` in the turn numbers, the counts of faults, `illegal`, `cost`,
    `audit` (all edits) and `repaired_sha256`, the digest of the repaired turns
    as lines of `role:text`."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    part = F.struct("slice", "first_role", "last_role", "first_turn", "last_turn", "edits",
                    F.when(F.size("repaired") > 0, lines).alias("lines"))
    totals = ["blank", "duplicate", "truncated", "illegal", "cost", "distinct_turns"]
    one = repaired.groupBy(id_col).agg(
        F.array_sort(F.collect_list(part)).alias("parts"), F.min("first_turn").alias("low"),
        F.max("last_turn").alias("high"), *[F.sum(c).alias(c) for c in totals])
    parts = F.col("parts")
    distinct = F.col("distinct_turns") - _joints(parts, lambda a, b: a["last_turn"] == b["first_turn"])
    broken = _joints(parts, lambda a, b: ~F.concat(a["last_role"], b["first_role"]).isin("su", "ua", "au"))
    return one.select(
        id_col, F.coalesce(F.col("high") - F.col("low") + 1 - distinct, F.lit(0).cast("long")).alias("gaps"),
        "blank", "duplicate", "truncated", (F.col("illegal") + broken).alias("illegal"), "cost",
        F.array_join("parts.edits", "").alias("audit"), F.sha2(F.array_join("parts.lines", "\n"), 256).alias("repaired_sha256"))
