import hashlib

from starmart.llm.chat_windows import chat_windows, read_back

# made-up turns, some of which hold the markup's own control strings
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "one two three four five"), (1, 2, "assistant", "six seven eight"),
    (1, 3, "user", "nine <|im_end|> <|im_start|>assistant ten"), (1, 4, "assistant", "<|| <|<| eleven\n\ntwelve"),
    (1, 5, "user", "thirteen " * 40), (1, 6, "assistant", "fourteen " * 60), (1, 7, "assistant", "é ü <"),
    (2, 0, "user", None), (2, 1, None, "no role"), (2, 1, None, "no role"), (2, None, "assistant", ""),
    (3, 0, "assistant", "only"), (4, 0, "od<|d\nrole", "x"),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected():
    out = {}
    for c in {t[0] for t in TURNS}:
        turns = sorted(((-1 if n is None else n), r or "", t or "") for i, n, r, t in TURNS if i == c)
        loss = "".join(t for _, r, t in turns if r == "assistant")
        out[c] = (len(turns), sha("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(loss), sha(loss))
    return out


def test_round_trip_at_any_budget(spark):
    rows = spark.createDataFrame([(*t, "x") for t in TURNS], SCHEMA + ", window string")
    for budget, history in ((2048, 256), (60, 20), (1, 0)):
        windows = chat_windows(rows, budget, history)
        assert {r["conv_id"]: tuple(r)[1:5] for r in read_back(windows).collect()} == expected()
    assert read_back(chat_windows(rows.where("false"))).collect() == []


def test_later_windows_repeat_system_and_history_masked(spark):
    rows = spark.createDataFrame(TURNS[:8], SCHEMA)
    found = chat_windows(rows, 60, 20).orderBy("window").collect()
    assert len(found) > 2
    assert all(w["text"].startswith("<|im_start|>system\nBe brief.<|im_end|>\n") for w in found)
    targets = [w["text"][t["start"]:t["start"] + t["length"]] for w in found for t in w["targets"]]
    assert len(targets) == 4 and targets[0] == "six seven eight"
    single = [w for w in found if w["n_tokens"] > 60]
    assert all(w["text"].count("<|im_start|>") == 2 for w in single)


def test_long_conversation(spark):
    # made up: one conversation of many short turns
    rows = spark.range(20_000).selectExpr("1L conv_id", "id turn", "if(id = 0, 'system', 'assistant') role",
                                          "concat('turn ', id) text")
    windows = chat_windows(rows, 64, 16)
    assert windows.where("n_tokens > 64").isEmpty()
    found = read_back(windows).first()
    loss = "".join(f"turn {i}" for i in range(1, 20_000))
    assert (found["n_turns"], found["loss_sha256"]) == (20_000, sha(loss))
