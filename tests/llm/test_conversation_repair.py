"""Conversation repair against a plain best-first search over whole
conversations. All turns are made up and damaged here on purpose."""

import hashlib
import heapq
import random

import pytest

from martkit.llm import conversation_repair
from martkit.llm.conversation_repair import conversation_report, repair_conversations

SPACE = " \t\n\x0b\x0c\r"
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        body = text.strip(SPACE)
        out.append("blank" if not body else "duplicate" if (role, text) in seen else
                   "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns, wrong):
    """The least `(cost, edits)` and its turns; every path is tried in that order."""
    heap, seen = [(0, "", 0, "", ())], set()
    best = None
    while heap:
        cost, edits, at, last, out = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if at == len(turns) and last in ("", "a"):
            best = min(best or (cost, edits, out), (cost, edits, out))
            continue
        if (at, last, edits) in seen:
            continue
        seen.add((at, last, edits))
        new = NEXT[last]
        heapq.heappush(heap, (cost + 2, edits + "I", at, new[0], out + (f"{new}:",)))
        if at == len(turns):
            continue
        _, role, text = turns[at]
        heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last, out))
        if wrong[at] in ("blank", "duplicate"):
            continue
        extra = wrong[at] == "truncated"
        if role[:1] == new[0] or (role[:1] == "s" and not last):
            heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role[0], out + (f"{role}:{text}",)))
        else:
            heapq.heappush(heap, (cost + 2 + extra, edits + "R", at + 1, new[0], out + (f"{new}:{text}",)))
    return best


def plain(rows):
    turns = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    wrong, numbers = faults(turns), [t for t, _, _ in turns if t is not None]
    cost, edits, out = cheapest(turns, wrong)
    roles = [r[:1] for _, r, _ in turns]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *(wrong.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, edits,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up(rng, length):
    return [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, "s"]),
             rng.choice(["Fine.", "Yes!", "cut", " \n", "", None, "No?", "a.\t", "été", "One.", "Two."])) for _ in range(length)]


@pytest.mark.parametrize("bits,longest", [(8, 7), (1, 7)])
def test_repairs_are_the_cheapest(spark, monkeypatch, bits, longest):
    """With slices of two turns nearly every conversation is cut."""
    monkeypatch.setattr(conversation_repair, "SLICE_BITS", bits)
    rng = random.Random(bits)
    given = {i if i else None: made_up(rng, rng.randint(1, longest)) for i in range(120)}
    rows = [(i, *turn, "x") for i, turns in given.items() for turn in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edits string")
    out = conversation_report(repair_conversations(table.repartition(3))).collect()
    assert {r.conv_id: tuple(r)[1:] for r in out} == {i: plain(turns) for i, turns in given.items()}


def test_a_very_long_conversation(spark):
    """A third of the turns repeat, and one is very long."""
    turns = [(7, i, "user" if i % 2 else "assistant", f"Turn {i if i % 3 else 0}.") for i in range(5000)]
    turns += [(7, 5000, "assistant", "word " * 100_000), (8, 0, "user", "Hi."), (8, 1, "assistant", "Hello.")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    repaired = repair_conversations(table)
    assert repaired.where("conv_id = 7").count() > 10
    long, short = sorted(conversation_report(repaired).collect(), key=lambda r: r.conv_id)
    wrong = faults([turn[1:] for turn in turns[:5001]])
    assert long.duplicate == wrong.count("duplicate") and long.truncated == 1 and long.illegal == 0 and long.gaps == 0
    assert len(long.audit) - long.audit.count("I") == 5001
    assert (short.cost, short.audit) == (0, "KK")


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_report(repair_conversations(table)).collect() == []
