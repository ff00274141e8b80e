"""Repair the structure of conversations: an optional system turn, then user and assistant in alternation.

A conversation's turns are aligned to strings of that grammar with the fewest edits. Keeping a turn costs 0, giving it
the role user or assistant 1, deleting it 2, inserting an empty turn 5. Blank and repeated turns must go. Turns that end
without a full stop, question or exclamation mark cost 5 more where they stay. Of equally cheap repairs the one whose
edits (D, I, K, R in order) read least is taken.

Alignment is by dynamic programming against a target string of each feasible length. The cheapest repair so far limits
the next ones: lengths that need more insertions or deletions are skipped, and cells are filled only in the band around
the diagonal that it leaves. Equally cheap repairs are compared by their edits, read back from the cells.

Turns are sorted over all tasks and aligned in runs of ``RUN`` turns, each from and to every state of the grammar. A pass over
the runs' costs then picks the cheapest chain, so a conversation of any length is aligned by many tasks.

Turns are ordered by turn number, nulls first, then role and text. Null text and role count as a space. Null conversation
ids form one conversation. An empty table gives empty results.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import stored

RUN_BITS = 4
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}
SPACES = " \t\n\x0b\x0c\r"
# grammar states: nothing yet, after the system turn, before a user turn, before an assistant turn
STATES = "^SUA"
# two insertions and a deletion lead from any state to another, so a dearer end never pays off
SLACK = 2 * INSERT + 2 * DELETE
PLAN = "place long, step int, edit string, role string"
COUNTS = "conv_id long, illegal long, cost long, audit string"


def cheapest(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Fewest edits that turn a run into ``target`` and what they are, if they cost ``limit`` at most.

    A turn is the initial of its role (``o``: another), a capital if truncated, or ``x`` if it must go. A run never
    ends with an insertion; those belong to the next one.
    """
    n, m = len(turns), len(target)
    none = limit + 1
    low, high = -(limit // DELETE), limit // INSERT  # how far insertions and deletions leave the diagonal
    rest = [[none] * (m + 1) for _ in range(n + 1)]
    rest[n][m] = 0

    def stays(i: int, j: int) -> int:
        if j == m or turns[i] == "x":
            return none
        same = turns[i].lower() == target[j]
        return (KEEP if same else REROLE if target[j] != "s" else none) + TRUNCATED * turns[i].isupper()

    for i in range(n - 1, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            cost = min(DELETE + rest[i + 1][j], none)
            if j < m:
                cost = min(cost, stays(i, j) + rest[i + 1][j + 1], (INSERT if target[j] != "s" else none) + rest[i][j + 1])
            rest[i][j] = cost
    if rest[0][0] > limit:
        return None
    i = j = 0
    edits = []
    while i < n:
        left = rest[i][j]
        if left == DELETE + rest[i + 1][j]:
            edits.append("D")
        elif j < m and target[j] != "s" and left == INSERT + rest[i][j + 1]:
            edits.append("I")
        else:
            edits.append("K" if turns[i].lower() == target[j] else "R")
        i, j = i + (edits[-1] != "I"), j + (edits[-1] != "D")
    return rest[0][0], "".join(edits)


def targets(start: str, size: int) -> Iterator[tuple[str, str]]:
    """Strings of up to ``size`` roles that the grammar allows from ``start`` on, with the state they end in."""
    yield "", start
    turns = "au" if start == "A" else "ua"
    for length in range(1, size + 1):
        text = (turns * length)[:length]
        yield text, "U" if text[-1] == "a" else "A"
        if start == "^":
            text = "s" + text[:-1]
            yield text, "S" if length == 1 else "U" if text[-1] == "a" else "A"


@functools.lru_cache(1 << 16)
def repairs(turns: str, start: str) -> dict[str, tuple[int, str]]:
    """The cheapest repair of a run from state ``start`` to every state worth ending in."""
    n = len(turns)
    found: dict[str, tuple[int, str]] = {}
    best = DELETE * n + 2 * INSERT
    for target, end in sorted(targets(start, 2 * n + 2), key=lambda t: abs(len(t[0]) - n)):
        limit = min(found[end][0] if end in found else best + SLACK, best + SLACK)
        if max(DELETE * (n - len(target)), INSERT * (len(target) - n)) > limit:
            continue
        repair = cheapest(turns, target, limit)
        if repair and (end not in found or repair < found[end]):
            found[end] = repair
            best = min(best, repair[0])
    return found


def repair_chain(runs: list[str]) -> tuple[int, list[tuple[str, str]], int]:
    """Cost of the cheapest repair of a whole conversation, start state and edits of each run, and insertions at the end.

    States are ranked by their edits so far, which never begin one another; so edits need not be joined to compare them.
    """
    states, steps = {"^": (0, 0)}, []
    for run in runs:
        ways: dict[str, tuple] = {}
        for start, (cost, rank) in states.items():
            for end, (more, edits) in repairs(run, start).items():
                way = (cost + more, (rank, edits), start)
                ways[end] = min(ways.get(end, way), way)
        ranks = {text: i for i, text in enumerate(sorted({w[1] for w in ways.values()}))}
        states = {end: (cost, ranks[text]) for end, (cost, text, _) in ways.items()}
        steps.append({end: (start, text[1]) for end, (_, text, start) in ways.items()})
    added = {"^": 0, "U": 0, "A": 1, "S": 2}
    end = min(states, key=lambda s: (states[s][0] + INSERT * added[s], states[s][1]))
    cost, extra = states[end][0] + INSERT * added[end], added[end]
    chain = []
    for step in reversed(steps):
        start, edits = step[end]
        chain.append((start, edits))
        end = start
    return cost, chain[::-1], extra


def replay(start: str, turns: str, edits: str) -> Iterator[tuple[int, str, str | None]]:
    """Turn number, edit and role given for each edit; deleted turns have no role."""
    state, i = start, 0
    for edit in edits:
        role = None
        if edit != "D":
            if state == "^" and edit == "K" and turns[i].lower() == "s":
                role, state = "s", "S"
            else:
                role = "a" if state == "A" else "u"
                state = "U" if state == "A" else "A"
        yield i, edit, role
        i += edit != "I"


def marked_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """The turns in order: ``place, conv_id, turn, role, text, fault``; ``fault`` is the first that applies."""
    text, end = F.coalesce(F.col(text_col), F.lit(" ")), F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), text.alias("text"))
    rows = rows.withColumn("digest", F.sha2(F.concat_ws("\n", "role", "text"), 256))
    order = ["conv_id", "turn", "role", "digest"]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "turn_repair")
    again = stored(placed.groupBy("conv_id", "digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select(F.col("conv_id").alias("of"), F.col("digest").alias("seen"), "first"), "turn_repair")
    same = (F.col("digest") == F.col("seen")) & F.col("conv_id").eqNullSafe(F.col("of"))
    fault = (F.when(end == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    return placed.join(again, same, "left").select("place", "conv_id", "turn", "role", "text", fault.alias("fault"))


def repair_turns(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edits and totals of the turns of ``marked_turns``.

    The first table has one row per edit: ``place`` of the turn, ``step`` (the order of edits at one place), ``edit`` and
    ``role`` (null where deleted). The second has ``conv_id, illegal, cost, audit`` per conversation, ``illegal`` being the
    number of neighbouring turns whose roles don't follow one another.
    """
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*ROLES), initial).otherwise("o")
    turn: Column = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault").isNotNull(), F.upper(initial))
                    .otherwise(initial))
    run = F.struct("place", turn.alias("turn"), initial.alias("initial"))
    runs = marked.groupBy("conv_id", F.shiftright("place", RUN_BITS).alias("run")).agg(F.sort_array(F.collect_list(run)).alias("r"))
    runs = runs.select("conv_id", F.struct(F.col("r")[0]["place"].alias("place"), F.array_join("r.turn", "").alias("turns"),
                                           F.array_join("r.initial", "").alias("initials")).alias("run"))
    whole = runs.groupBy("conv_id").agg(F.sort_array(F.collect_list("run")).alias("runs"))

    def repair(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, parts in zip(batch["conv_id"], batch["runs"]):
                cost, chain, extra = repair_chain([p["turns"] for p in parts])
                initials = "".join(p["initials"] for p in parts)
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                rows.append((conv, illegal, cost, "".join(e for _, e in chain) + "I" * extra,
                             [(p["place"], start, p["turns"], edits) for p, (start, edits) in zip(parts, chain)]))
            yield pd.DataFrame(rows, columns=["conv_id", "illegal", "cost", "audit", "chain"]).astype({"conv_id": "Int64"})

    def edits(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for place, start, turns, text, last, added in batch.itertuples(index=False):
                steps = list(replay(start, turns, text))
                rows += [(place + i, s, e, ROLES.get(r)) for s, (i, e, r) in enumerate(steps)]
                if last:
                    rows += [(place + len(turns) - 1, len(steps) + j, "I", ROLES["ua"[-added:][j]]) for j in range(added)]
            yield pd.DataFrame(rows, columns=["place", "step", "edit", "role"])

    chain = "array<struct<place: long, start: string, turns: string, edits: string>>"
    repaired = stored(whole.mapInPandas(repair, f"{COUNTS}, chain {chain}"), "turn_repair")
    size = F.aggregate("chain", F.lit(0), lambda n, c: n + F.length(c["edits"]))
    parts = repaired.select(F.posexplode("chain").alias("at", "c"), (F.col("at") == F.size("chain") - 1).alias("last"),
                            (F.length("audit") - size).alias("added"))
    plan = parts.select("c.place", "c.start", "c.turns", "c.edits", "last", "added").mapInPandas(edits, PLAN)
    return plan, repaired.drop("chain")


def repaired_turns(marked: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, step, edit, role, text``, in order of ``place, step``."""
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    role = F.when(F.col("edit") == "K", F.col("kept_role")).otherwise(F.col("role"))
    own = marked.select("place", "conv_id", F.col("role").alias("kept_role"), "text")
    return plan.where("edit <> 'D'").join(own, "place").select("conv_id", "place", "step", "edit", role.alias("role"),
                                                               text.alias("text"))


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, read in order without holding a conversation."""
    def each(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, known, line in batch.itertuples(index=False):
                if digest is None or (conv, known) != current:
                    if digest is not None:
                        done.append((current[0] if current[1] else None, digest.hexdigest()))
                    current, digest = (conv, known), hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "sha256"]).astype({"conv_id": "Int64"})
        if digest is not None:
            last = [(current[0] if current[1] else None, digest.hexdigest())]
            yield pd.DataFrame(last, columns=["conv_id", "sha256"]).astype({"conv_id": "Int64"})

    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select(
        F.coalesce("conv_id", F.lit(0)).alias("conv_id"), F.col("conv_id").isNotNull().alias("known"),
        F.concat_ws(":", "role", "text").alias("line"))
    return rows.mapInPandas(each, "conv_id long, sha256 string")


def repair_summary(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """One row per conversation: faults counted, the cheapest repair and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers between the smallest and the largest.
    """
    marked = stored(marked_turns(turns, conv_col, turn_col, role_col, text_col), "turn_repair")
    plan, totals = repair_turns(marked)
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = marked.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *map(count, ("blank", "duplicate", "truncated")))
    found = digests(repaired_turns(marked, plan))
    tables = [t.withColumnRenamed("conv_id", f"of_{i}") for i, t in enumerate((totals, found))]
    on = lambda i: F.col("conv_id").eqNullSafe(F.col(f"of_{i}"))
    return faults.join(tables[0], on(0)).join(tables[1], on(1), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
