"""Conversation repair against an exhaustive search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

from ledgerflow.llm import turn_repair

BLANKS = " \t\n\x0b\x0c\r"


def search(rows):
    """Faults, cost, edits and repaired digest of ordered (turn, role, text), by trying every edit."""
    seen, kinds, faults, before = set(), [], dict(blank=0, duplicate=0, truncated=0, illegal=0), None
    for _, role, text in rows:
        faults["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
        before, body = role[:1], text.strip(BLANKS)
        kind = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        kinds.append(kind)
        if kind:
            faults[kind] += 1
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(waiting)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return (*faults.values(), cost, audit), hashlib.sha256("\n".join(lines).encode()).hexdigest()
        state = at, roles if roles in ("", "s") else roles[-1]
        if state in done:
            continue
        done.add(state)

        def step(price, letter, consumed, role=None, text=""):
            after = roles + (role[:1] if role else "")
            if re.fullmatch("(s?(ua)*u?)?", after):
                line = (f"{role}:{text}",) if role else ()
                heapq.heappush(waiting, (cost + price, audit + letter, at + consumed, after, lines + line))

        for new in ("user", "assistant"):
            step(5, "I", 0, new)
        if at < len(rows):
            _, role, text = rows[at]
            step(2, "D", 1)
            if kinds[at] in ("", "truncated"):
                extra = 5 if kinds[at] else 0
                if role[:1] in ("s", "u", "a"):
                    step(extra, "K", 1, role, text)
                for new in ("user", "assistant"):
                    step(1 + extra, "R", 1, new, text)


def test_matches_search_on_random_conversations(spark):
    chance = random.Random(5)
    # Made-up turns, many of them broken on purpose.
    chats = {k: sorted(((chance.choice([None, 0, 1, 2, 3, 5, 8]), chance.choice(["user", "assistant", "system", "tool"]),
                         chance.choice(["a.", "b!", "no end", "", " \n", "d?", "e. ", "f.", "g."])) for _ in range(chance.randint(1, 9))),
                       key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2][:64], hashlib.sha256(r[2].encode()).digest()))
             for k in range(300)}
    df = spark.createDataFrame([(k, *row, 1) for k, rows in chats.items() for row in rows],
                               "conv_id long, turn long, role string, text string, kind int").repartition(7)
    plans = turn_repair.plan_repairs(df)
    assert plans.count() == len(chats)
    found = {r["conv_id"]: r for r in plans.collect()}
    digests = {r["conv_id"]: r["repaired_sha256"]
               for r in turn_repair.turn_digests(turn_repair.repaired_turns(df, plans)).collect()}
    for k, rows in chats.items():
        want, digest = search(rows)
        turns = [r[0] for r in rows if r[0] is not None]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        assert tuple(found[k])[1:] == (gaps, *want), rows
        assert digests.get(k, hashlib.sha256(b"").hexdigest()) == digest


def test_long_runs_and_empty_tables(spark):
    cost, audit = turn_repair.cheapest_edits("u" * 100_001)
    assert (cost, len(audit)) == (50_002, 100_001) and set(audit) == {"K", "R", "D"}
    assert turn_repair.cheapest_edits("") == (0, "")
    assert turn_repair.cheapest_edits("-" * 70_000) == (140_000, "D" * 70_000)
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    plans = turn_repair.plan_repairs(none)
    assert plans.count() == 0 and turn_repair.repaired_turns(none, plans).count() == 0


def test_rows_without_values(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hello."), (None, 2, "assistant", "Hi there.")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plans = turn_repair.plan_repairs(chats)
    assert [tuple(r) for r in plans.collect()] == [(None, 0, 1, 0, 0, 1, 2, "DKK")]
    assert [tuple(r)[1:] for r in turn_repair.repaired_turns(chats, plans).collect()] == [
        (0, "user", "Hello.", "K"), (1, "assistant", "Hi there.", "K")]
