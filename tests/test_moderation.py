"""Moderation partitions the input; deny-list edits replay like a sequential loop."""

from __future__ import annotations

import datetime as dt
import random

from shoplane.operators import moderation

T0 = dt.datetime(2026, 3, 1)


def _ids(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "product_id string")


def test_accepted_and_rejected_partition_the_input(spark):
    products = spark.createDataFrame([("a", "A"), ("a", "A"), ("b", "B"), (None, "N"), (" a", "S")],
                                     "product_id string, name string")
    deny = _ids(spark, ["a", None])
    accepted = sorted((r[0] or "") for r in moderation.moderate(products, deny).select("product_id").collect())
    rejected = sorted(r[0] for r in moderation.rejected(products, deny).select("product_id").collect())
    assert accepted == ["", " a", "b"]
    assert rejected == ["a", "a"]
    flags = moderation.flag_banned(products, deny)
    assert flags.where("accepted").count() == 3 and flags.where("NOT accepted").count() == 2


def test_ban_is_idempotent_and_unban_reports(spark):
    deny = _ids(spark, ["a"])
    banned = moderation.ban(deny, _ids(spark, ["a", "b", "b", None]))
    assert sorted(r[0] for r in banned.collect()) == ["a", "b"]
    twice = moderation.ban(banned, _ids(spark, ["a", "b"]))
    assert sorted(r[0] for r in twice.collect()) == ["a", "b"]
    reqs = spark.createDataFrame([(1, "a"), (2, "z"), (3, None)], "command_id bigint, product_id string")
    new, status = moderation.unban(banned, reqs)
    assert sorted(r[0] for r in new.collect()) == ["b"]
    assert {r["command_id"]: r["status"] for r in status.collect()} == {1: "removed", 2: "not_found", 3: "not_found"}


def _brute_force(start, commands):
    state = set(start)
    final_status = {}
    for cid, cmd, pid, _ in sorted(commands, key=lambda c: (c[3], c[0])):
        size = None
        if cmd == "list_banned":
            status, size = "listed", len(state)
        elif cmd == "ban" and pid is not None:
            status = "already_banned" if pid in state else "added"
            state.add(pid)
        elif cmd == "unban" and pid is not None:
            status = "removed" if pid in state else "not_found"
            state.discard(pid)
        else:
            status = "ignored"
        final_status[cid] = (status, size)
    return state, final_status


def test_replay_matches_a_sequential_loop(spark):
    rnd = random.Random(11)
    ids = ["1", "2", "3", " 4", "", "5"]
    start = ["1", "3"]
    commands = []
    for cid in range(1, 300):
        cmd = rnd.choice(["ban", "unban", "list_banned", "Ban", "UNBAN", "delete", "ban", "unban"])
        pid = None if cmd == "list_banned" or rnd.random() < 0.05 else rnd.choice(ids)
        # several commands share a second, so the command id breaks ties
        commands.append((cid, cmd, pid, T0 + dt.timedelta(hours=rnd.randint(0, 200))))
    rnd.shuffle(commands)
    cdf = spark.createDataFrame(commands, "command_id bigint, command string, product_id string, issued_at timestamp")
    deny = _ids(spark, start + [None, "1"])
    want_final, want_status = _brute_force(start, commands)
    got_final = {r[0] for r in moderation.replay_final(deny, cdf).collect()}
    assert got_final == want_final
    got_status = {r["command_id"]: (r["status"], r["size"]) for r in moderation.replay_status(deny, cdf).collect()}
    assert got_status == want_status


def test_records_are_judged_by_the_list_at_their_arrival(spark):
    rng = random.Random(5)
    start = ["a", "b"]
    commands = [(i, rng.choice(["ban", "unban", "BAN", "list_banned"]), rng.choice(["a", "b", "c", None]), T0 + dt.timedelta(hours=rng.randrange(60)))
                for i in range(1, 80)]
    records = [(i, rng.choice(["a", "b", "c", "d", None]), T0 + dt.timedelta(hours=rng.randrange(-5, 70))) for i in range(200)]

    def accepted(product, at):
        listed = product in start
        for _, command, target, issued in sorted(commands, key=lambda c: (c[3], c[0])):
            if issued <= at and target == product and command in ("ban", "unban"):
                listed = command == "ban"
        return product is None or not listed

    got = moderation.flag_banned_at_arrival(
        spark.createDataFrame(records, "n int, product_id string, timestamp timestamp"), _ids(spark, start),
        spark.createDataFrame(commands, "command_id bigint, command string, product_id string, issued_at timestamp")).collect()
    assert sorted((r["n"], r["accepted"]) for r in got) == [(n, accepted(p, at)) for n, p, at in records]
