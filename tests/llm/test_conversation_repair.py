"""Conversation repair against trying all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

from medsupply.llm import conversation_repair
from medsupply.llm.conversation_repair import repair_conversations, repair_report


def best_edits(rows):
    """Cheapest edits of ``(initial, fault)`` rows by plain recursion."""

    @lru_cache(None)
    def rest(i, said, inserts):
        ways = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", said):
            ways.append((0, ""))
        follow = {"": "u", "s": "u", "u": "a", "a": "u"}[said[-1:]]
        if inserts < 2:
            cost, edits = rest(i, shortened(said + follow), inserts + 1)
            ways.append((cost + 5, "I" + edits))
        if i < len(rows):
            initial, fault = rows[i]
            stays = 5 * (fault == "truncated")
            cost, edits = rest(i + 1, said, 0)
            ways.append((cost + 2, "D" + edits))
            if fault not in ("blank", "duplicate"):
                cost, edits = rest(i + 1, shortened(said + follow), 0)
                ways.append((cost + 1 + stays, "R" + edits))
                if initial == follow or (initial == "s" and not said):
                    cost, edits = rest(i + 1, shortened(said + initial), 0)
                    ways.append((cost + stays, "K" + edits))
        return min(ways, default=(10**6, ""))

    def shortened(said):
        # Whole pairs behind the first don't change what may follow.
        return re.sub("^(s?)(ua)+", r"\1ua", said)

    return rest(0, "", 0)


def expected(rows):
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    seen, faulty = set(), []
    for _, role, text in rows:
        last = re.findall("[^\x20\x09-\x0d]", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else None if last[0] in ".!?" else "truncated"
        seen.add((role, text))
        faulty.append((role[:1], fault))
    cost, audit = best_edits(tuple(faulty))
    turns = [t for t, _, _ in rows if t is not None]
    said, left = [], list(rows)
    initial = ""
    for edit in audit:
        _, role, text = left.pop(0) if edit != "I" else (None, None, "")
        if edit != "D":
            follow = {"": "user", "s": "user", "u": "assistant", "a": "user"}[initial]
            role = role if edit == "K" else follow
            initial = role[0]
            said.append(f"{role}:{text}")
    count = lambda name: sum(fault == name for _, fault in faulty)
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(faulty, faulty[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest()


def made_up(seed, n):
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut of", "", " \t", None, "É. \n", "Line\none.", "... )"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "ua"]
    return {
        conv: [(draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(1, 9))] for conv in [None, *range(1, n)]
    }


def check(spark, conversations):
    rows = [(conv, *row, "x") for conv, own in conversations.items() for row in own]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(3)
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns).collect()}
    assert got == {conv: expected(own) for conv, own in conversations.items()}
    return turns


def test_edits_are_the_cheapest(spark):
    turns = check(spark, made_up(1, 300))
    edits = repair_conversations(turns)
    assert edits.where("edit != 'I'").count() == turns.count()
    assert repair_report(turns.limit(0)).count() == 0


def test_long_conversations_cross_batches_and_spill(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        long = [(i, ("user", "user", "assistant")[i % 3], f"Turn {i // 2}" + "." * (i % 5 > 0)) for i in range(300)]
        check(spark, {1: long, 2**60 + 1: long[:150], **{k: v for k, v in made_up(2, 30).items() if k not in (1, None)}})
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_a_trail_in_a_file_gives_the_same_edits(monkeypatch):
    def edits():
        trail = conversation_repair.Trail()
        for i in range(1000):
            trail.take("usa"[i % 7 % 3], [None, "truncated", "blank"][i % 11 % 3])
        numbers, last = trail.edits()
        return numbers.tolist(), last

    in_memory = edits()
    monkeypatch.setattr(conversation_repair, "HELD_BYTES", 100)
    assert edits() == in_memory
