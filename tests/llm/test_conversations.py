"""Conversation repair. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from shoplane.llm import conversations
from shoplane.llm.conversations import ASSISTANT, START, chain, edits, repair


def cheapest(rows):
    """Cost and letters by trying every edit, with at most one inserted pair in a row."""
    @cache
    def rest(place, state, inserted):
        found = [(0, "")] if place == len(rows) and state in (START, ASSISTANT) else []
        for letter, cost, used, after in edits(state, rows[place] if place < len(rows) else None):
            if used or inserted < 2:
                more = rest(place + used, after, 0 if used else inserted + 1)
                found += [(cost + more[0], letter + more[1])] if more else []
        return min(found, default=None)

    return rest(0, START, 0)


def test_search_finds_the_first_cheapest_repair_whole_and_in_pieces():
    rnd = random.Random(3)
    for _ in range(400):
        rows = [(rnd.choice("suua "), rnd.choice("    tx")) for _ in range(rnd.randint(0, 9))]
        want = cheapest(tuple(rows))
        assert repair(rows) == want
        size = rnd.randint(1, 4)
        if rows:
            cost, pieces = chain([rows[i:i + size] for i in range(0, len(rows), size)])
            assert (cost, "".join(letters for _, letters in pieces)) == want


def repaired(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return {r.conv_id: r for r in conversations.repair_conversations(table).collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_hand_worked_conversations(spark):
    got = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 1, "user", "Two."),
        (3, 0, "user", "Why?"), (3, 1, "assistant", "So."), (3, 1, "assistant", "So."), (3, 5, "user", " "),
        (4, None, None, None),
        (None, 1, "user", "Is it?"), (None, 2, "assistant", "It is."),
    ])
    assert (got[1].cost, got[1].audit, got[1].repaired_sha256) == (0, "KKK", sha("system:Be kind.\nuser:Hi!\nassistant:Hello."))
    assert (got[2].cost, got[2].audit, got[2].illegal, got[2].repaired_sha256) == (1, "KR", 1, sha("user:One?\nassistant:Two."))
    assert (got[3].gaps, got[3].blank, got[3].duplicate, got[3].cost, got[3].audit) == (3, 1, 1, 4, "KKDD")
    assert (got[4].gaps, got[4].blank, got[4].audit, got[4].repaired_sha256) == (0, 1, "D", sha(""))
    assert (got[None].cost, got[None].audit) == (0, "KK")


def test_long_conversations_do_not_depend_on_the_piece_size(spark, monkeypatch):
    rnd = random.Random(5)
    rows = [(1, i, rnd.choice(["user", "assistant"]), f"turn {i}" + rnd.choice(["", ".", "!"])) for i in range(60)]
    whole = repaired(spark, rows)
    monkeypatch.setattr(conversations, "PIECE", 7)
    assert repaired(spark, rows) == whole
    assert repaired(spark, []) == {}
