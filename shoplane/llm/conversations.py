"""Repair of chat transcripts whose turns are missing, repeated, cut off or mislabelled.

A sound conversation may open with a system turn, then alternates user and
assistant and ends with the assistant. Rows are kept, deleted or given another
role, and empty turns are inserted, at the least total cost. Of equally cheap
repairs the one whose edit letters come first in ASCII order counts.

The repair is found by iterative-deepening A*: a depth-first search tries edits in
letter order under a cost bound, which rises until a path is accepted. A
transposition table keeps, for every state that failed, the least cost it is now
known to need.

Conversations of any length are searched in pieces of ``PIECE`` rows. Where a
conversation has several, each is solved for every role state it may start and
end in, and the cheapest chain of pieces is the answer. Every piece ends with the
edit of its last row, so chains compare letter by letter like whole repairs. Only the
final digest reads a conversation in order; it streams over the rows and holds one
batch at a time.

Defined results: null roles and texts count as one space; rows are ordered by turn
(null first), then role and text; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.common import stored
from shoplane.llm.numbering import number_in_order

PIECE = 512
BLANK = r"\x20\x09-\x0D"
KEEP_TRUNCATED, RELABEL, DELETE, INSERT = 5, 1, 2, 5
NEVER = float("inf")

# Role states: START before anything, then what stands last.
START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL_PAIRS = ("su", "ua", "au")
FINE, TRUNCATED, MUST_GO = " ", "t", "x"


def edits(state: int, row: tuple[str, str] | None) -> Iterator[tuple[str, int, int, int]]:
    """The edits possible before or at ``row`` (role initial and fault) in ASCII
    order: letter, cost, rows used up, state after it."""
    if row:
        yield "D", DELETE, 1, state
    yield "I", INSERT, 0, EXPECTED[state]
    if row and row[1] != MUST_GO:
        extra = KEEP_TRUNCATED if row[1] == TRUNCATED else 0
        kept = INITIALS.get(row[0])
        if kept == EXPECTED[state] or (kept == SYSTEM and state == START):
            yield "K", extra, 1, kept
        yield "R", RELABEL + extra, 1, EXPECTED[state]


def repair(rows: list[tuple[str, str]], start: int = START, goal: int | None = None) -> tuple[float, str]:
    """Cost and letters of the first cheapest repair of ``rows`` from the state ``start``.

    With a ``goal`` it must end in that state with the edit of the last row;
    without one, in any state that ends a conversation.
    """
    faults = [0]
    for _, fault in reversed(rows):
        faults.append(faults[-1] + (DELETE if fault != FINE else 0))  # no fault costs less than a deletion
    needed = {}

    def least(place: int, state: int) -> float:
        return needed.get((place, state), faults[len(rows) - place])

    def accepted(place: int, state: int) -> bool:
        return place == len(rows) and (state == goal if goal is not None else state in (START, ASSISTANT))

    def options(place: int, state: int) -> list[tuple[str, int, int, int]]:
        if place == len(rows):
            return [] if goal is not None else list(edits(state, None))
        return list(edits(state, rows[place]))

    # Deleting every row and inserting one pair reaches any state that can be reached at all.
    while (bound := least(0, start)) <= DELETE * len(rows) + 2 * INSERT:
        path = [("", 0, start, bound, iter(options(0, start)))]
        while path:
            _, place, state, left, untried = path[-1]
            if accepted(place, state):
                return bound - left, "".join(step[0] for step in path)
            for letter, cost, used, after in untried:
                if cost + least(place + used, after) <= left:
                    path.append((letter, place + used, after, left - cost, iter(options(place + used, after))))
                    break
            else:
                needed[place, state] = min((cost + least(place + used, after) for _, cost, used, after in options(place, state)), default=NEVER)
                path.pop()
    return NEVER, ""


def chain(pieces: list[list[tuple[str, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the cheapest repair of all pieces in order, and the state each starts in with its letters."""
    if len(pieces) == 1:
        cost, letters = repair(pieces[0])
        return int(cost), [(START, letters)]
    best, steps = {START: (0, 0)}, []  # cost so far, and the rank of the letters so far among the states
    for number, rows in enumerate(pieces):
        goals = [None] if number == len(pieces) - 1 else [START, SYSTEM, USER, ASSISTANT]
        found = {}
        for goal in goals:
            ways = [(*repair(rows, state, goal), state) for state in best]
            found[goal] = min(((best[state][0] + cost, best[state][1], letters, state) for cost, letters, state in ways if cost < NEVER), default=None)
        found = {goal: way for goal, way in found.items() if way}
        order = sorted(found, key=lambda goal: found[goal][1:3])
        best = {goal: (found[goal][0], order.index(goal)) for goal in found}
        steps.append(found)
    state, chosen = None, []
    for found in reversed(steps):
        _, _, letters, before = found[state]
        chosen.append((before, letters))
        state = before
    return int(best[None][0]), chosen[::-1]


def repaired(pieces: Column | str) -> Column:
    """The repair of conversations given as arrays of ``number``, ``initials`` and ``faults``."""
    def one(parts: list[dict]) -> tuple:
        cost, chosen = chain([list(zip(part["initials"], part["faults"], strict=True)) for part in parts])
        initials = "".join(part["initials"] for part in parts)
        illegal = sum(initials[i:i + 2] not in LEGAL_PAIRS for i in range(len(initials) - 1))
        return illegal, cost, "".join(letters for _, letters in chosen), [
            {"number": part["number"], "state": state, "letters": letters} for part, (state, letters) in zip(parts, chosen, strict=True)]

    @F.pandas_udf("illegal long, cost long, audit string, pieces array<struct<number:long,state:int,letters:string>>")
    def of_conversations(arrays: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(parts) for parts in arrays], columns=["illegal", "cost", "audit", "pieces"])

    return of_conversations(pieces)


def repaired_lines(rows: Iterator[tuple]) -> Iterator[str]:
    """Lines ``role:text`` of one conversation: rows of role, text, state and
    letters in order, each piece's letters before its rows."""
    state, letters = START, iter("")

    def inserted() -> Iterator[str]:
        """Empty turns up to the next edit of a row, then that edit."""
        nonlocal state
        for letter in letters:
            if letter != "I":
                yield letter
                return
            state = EXPECTED[state]
            yield f"{NAMES[state]}:"

    for role, text, start, plan in rows:
        if plan is not None:
            yield from inserted()
            state, letters = int(start), iter(plan)
            continue
        *turns, letter = inserted()
        yield from turns
        if letter == "K":
            state = INITIALS[role[0]]
            yield f"{role}:{text}"
        elif letter == "R":
            state = EXPECTED[state]
            yield f"{NAMES[state]}:{text}"
    yield from inserted()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of every conversation's repaired lines; rows come sorted."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    for conv_id, members in groupby(rows, key=lambda row: None if pd.isna(row[0]) else int(row[0])):
        digest, between = hashlib.sha256(), b""
        for line in repaired_lines(row[1:] for row in members):
            digest.update(between + line.encode("utf-8", "surrogatepass"))
            between = b"\n"
        yield pd.DataFrame({"conv_id": pd.array([conv_id], "Int64"), "repaired_sha256": [digest.hexdigest()]})


def fault(text: Column, repeated: Column) -> Column:
    """The first fault of a row, or null."""
    return (F.when(~text.rlike(f"[^{BLANK}]"), "blank").when(repeated, "duplicate")
            .when(~text.rlike(rf"[.!?][{BLANK}]*\z"), "truncated"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``gaps`` counts turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` rows by their first fault;
    ``illegal`` neighbouring roles; ``cost`` and ``audit`` (edit letters) are
    those of the repair, and ``repaired_sha256`` is the digest of its lines.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = rows.withColumn("begins", F.left("text", F.lit(16)))  # text order without sampling whole texts
    rows = stored(number_in_order(rows, ["conv_id", "turn", "role", "begins"], ["conv_id", "turn", "role", "text"]).drop("begins"), "turns")

    same = [F.struct("conv_id").alias("conv"), "role", F.md5("text").alias("content")]
    first = rows.groupBy(*same).agg(F.min("number").alias("number")).select("number", F.lit(False).alias("repeated"))
    marked = (rows.join(first, "number", "left")
              .select(F.struct("conv_id").alias("conv"), "turn", "number", F.left("role", F.lit(1)).alias("initial"),
                      fault(F.col("text"), F.coalesce("repeated", F.lit(True))).alias("fault")))
    marked = stored(marked, "marked-turns")
    counts = marked.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")))

    sign = F.when(F.col("fault").isNull(), FINE).when(F.col("fault") == "truncated", TRUNCATED).otherwise(MUST_GO)
    initial = F.when(F.col("initial").isin(*INITIALS), F.col("initial")).otherwise(" ")
    members = F.sort_array(F.collect_list(F.struct("number", initial.alias("initial"), sign.alias("sign"))))
    pieces = (marked.groupBy("conv", F.floor(F.col("number") / PIECE)).agg(members.alias("rows"))
              .select("conv", F.struct(F.col("rows")[0]["number"].alias("number"), F.array_join("rows.initial", "").alias("initials"),
                                       F.array_join("rows.sign", "").alias("faults")).alias("piece")))
    # The search is the costly part and its input small: a fixed number of tasks keeps all cores on it.
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repairs = pieces.repartition(tasks, "conv").groupBy("conv").agg(F.sort_array(F.collect_list("piece")).alias("pieces")).select("conv", repaired("pieces").alias("repair"))
    repairs = stored(repairs.select("conv", "repair.*"), "repairs")

    plans = repairs.select("conv.conv_id", F.inline("pieces"))
    lines = (rows.select("conv_id", "number", F.lit(1).alias("kind"), "role", "text", F.lit(None).cast("int").alias("state"), F.lit(None).cast("string").alias("letters"))
             .unionByName(plans.withColumn("kind", F.lit(0)), allowMissingColumns=True))
    digests = (lines.repartition("conv_id").sortWithinPartitions("conv_id", "number", "kind")
               .select("conv_id", "role", "text", "state", "letters").mapInPandas(_digests, "conv_id long, repaired_sha256 string"))
    return (counts.join(repairs, "conv").join(digests.select(F.struct("conv_id").alias("conv"), "repaired_sha256"), "conv")
            .select("conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))
