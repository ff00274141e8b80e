import hashlib
import itertools
import random
import re

import pytest

from starmart.llm.turn_repair import repair_chain, repair_summary

GRAMMAR = re.compile("(s?(ua)+)?")


def plain_repair(turns):
    """Cheapest edits by trying them all; ``turns`` as in the module, at most five."""
    best = None
    most = len(turns) + 2
    for inserts in itertools.product(range(3), repeat=len(turns) + 1):
        if sum(inserts) > 2:
            continue
        for ways in itertools.product("DKua", repeat=len(turns)):
            cost, edits, slots = 5 * sum(inserts), "", []
            for i, n in enumerate(inserts):
                edits, slots = edits + "I" * n, slots + ["?"] * n
                if i == len(turns):
                    break
                way, turn = ways[i], turns[i]
                if way != "D" and turn == "x":
                    cost += 10 ** 6
                edits += "R" if way in "ua" else way
                cost += (2 if way == "D" else (way != "K") + 5 * turn.isupper())
                slots += [] if way == "D" else [turn.lower() if way == "K" else way]
            if best is not None and (cost, edits) >= best:
                continue
            for filled in itertools.product("ua", repeat=slots.count("?")):
                it = iter(filled)
                if len(slots) <= most and GRAMMAR.fullmatch("".join(next(it) if s == "?" else s for s in slots)):
                    best = (cost, edits)
                    break
    return best


@pytest.mark.parametrize("run", [1, 2, 16])
def test_cheapest_repair_equals_trying_all_edits(run):
    rng = random.Random(run)
    for _ in range(60):
        turns = "".join(rng.choice("suauaSUAxo") for _ in range(rng.randrange(1, 5)))
        cost, chain, extra = repair_chain([turns[i:i + run] for i in range(0, len(turns), run)])
        assert (cost, "".join(e for _, e in chain) + "I" * extra) == plain_repair(turns), turns


def test_runs_of_any_length_give_the_same_repair():
    rng = random.Random(9)
    for _ in range(20):
        turns = "".join(rng.choice("uauauauaUAxso") for _ in range(60))
        found = set()
        for run in (3, 16, 60):
            cost, chain, extra = repair_chain([turns[i:i + run] for i in range(0, len(turns), run)])
            found.add((cost, "".join(e for _, e in chain) + "I" * extra))
        assert len(found) == 1


def test_summary(spark):
    # conversations made up for the test
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 5, "assistant", "Hello."),
            (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 2, "assistant", "cut off"),
            (3, None, None, None), (None, 1, "user", "Who am I?"), (None, 2, "assistant", "No id."), (4, 1, "assistant", "Alone.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_summary(turns).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (2, 0, 1, 0, 1, 2, "KKKD", sha("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (0, 0, 0, 1, 1, 3, "KRD", sha("user:One.", "assistant:Two.")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Who am I?", "assistant:No id.")),
        4: (0, 0, 0, 0, 0, 2, "D", sha("")),
    }
    assert repair_summary(turns.where("false")).collect() == []


def test_long_conversation_spans_tasks(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000) if i != 1001]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = repair_summary(turns).first()
    assert (found["gaps"], found["illegal"], found["cost"], found["audit"].count("K")) == (1, 1, 2, 2998)
