"""Repairs against a search over all edit sequences. The conversations are made up for the test."""

import hashlib
import random
import re

from shelfmetrics.llm.turn_repair import conversation_report, repairs

SCHEMA = "conv_id long, turn long, role string, text string, part int"


def brute_force(rows):
    """The least (cost, audit, repaired lines) and the counts of one conversation, row by row."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(t, r or "", x or "") for t, r, x in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        full = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not full else "duplicate" if (role, text) in seen else "truncated" if full[-1] not in ".!?" else "")
        seen.add((role, text))
    may = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {("", 0): (0, "", [])}  # by last initial and rows done
    for done in range(len(rows) + 1):
        for _ in range(3):  # up to three inserts in a row
            for last in ("", "s", "u", "a"):
                if (last, done) in best:
                    cost, audit, out = best[last, done]
                    role = "assistant" if last == "u" else "user"
                    relax(best, (role[0], done), (cost + 5, audit + "I", out + [role + ":"]))
        if done == len(rows):
            break
        _, own, text = rows[done]
        for last in ("", "s", "u", "a"):
            if (last, done) in best:
                cost, audit, out = best[last, done]
                relax(best, (last, done + 1), (cost + 2, audit + "D", out))
                if faults[done] in ("", "truncated"):
                    more = 5 if faults[done] else 0
                    if own[:1] and own[0] in may[last]:
                        relax(best, (own[0], done + 1), (cost + more, audit + "K", out + [f"{own}:{text}"]))
                    role = "assistant" if last == "u" else "user"
                    relax(best, (role[0], done + 1), (cost + more + 1, audit + "R", out + [f"{role}:{text}"]))
    cost, audit, out = min(best[k, len(rows)] for k in ("", "a") if (k, len(rows)) in best)
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in out))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def relax(best, key, found):
    if key not in best or found[:2] < best[key][:2]:
        best[key] = found


def check(spark, conversations):
    rows = [(c, *r, 0) for c, own in conversations.items() for r in own]
    random.Random(3).shuffle(rows)
    found = {r[0]: tuple(r)[1:] for r in conversation_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {c: brute_force(own) for c, own in conversations.items()}


def made_up(rng, length):
    texts = ["", " \n", "yes.", "no", "why?\n", "so!", "well ", "ok\x0b.", "é…"]
    roles = ["user", "assistant", "assistant", "user", "system", None, "tool", "seller", "User"]
    return [(rng.choice([k, k, k, k + 2, None]), rng.choice(roles), rng.choice([*texts, None, f"text {rng.random()}.", f"text {rng.random()}."])) for k in range(length)]


def test_repairs_equal_all_edit_sequences(spark):
    rng = random.Random(1)
    check(spark, {c: made_up(rng, rng.randint(1, 12)) for c in range(400)})


def test_a_conversation_over_many_tasks(spark):
    rng = random.Random(2)
    long = [(k, ["user", "assistant"][k % 2] if rng.random() < 0.9 else "system", f"part {k}" + "." * (rng.random() < 0.9)) for k in range(900)]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # else so few rows are one task
    try:
        edits = repairs(spark.createDataFrame([(2, *r, 0) for r in long], SCHEMA))
        assert edits.select("part").distinct().count() > 5
        check(spark, {1: made_up(rng, 5), 2: long, 3: long[:40], 4: made_up(rng, 9)})
        for seed in range(4):  # short ones too, cut at any place
            check(spark, {c: made_up(random.Random(seed * 10 + c), 12) for c in range(4)})
    finally:
        spark.conf.unset(merging)


def test_empty_tables_and_rows_without_conversation(spark):
    assert conversation_report(spark.createDataFrame([], SCHEMA)).collect() == []
    assert conversation_report(spark.createDataFrame([(None, 1, "user", "x.", 0)], SCHEMA)).collect() == []
