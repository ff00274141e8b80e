"""Training windows of chat conversations under a token budget, marked up and masked.

Each turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break. Marks
that occur inside a role or text are escaped by doubling the bar after ``<``, which ``unescape`` undoes.
Running sums of turn tokens divide a conversation at turn borders: a window takes new turns until the
budget is met, after the system turn and the last turns of the window before, as far as the history
budget allows. Only assistant texts are training targets, each in the one window where it is new;
repeated turns are masked. A turn longer than the budget stays whole, in a window without history.

Turns are ordered by turn number, then role and text; repeated rows are turns of their own. Null roles
and texts count as empty. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
BUDGET = 2048
HISTORY = 256


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n"), F.lit("\n")))


def token_estimate(text: Column) -> Column:
    """Tokens as words and single marks, plus four for the turn's markup."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]")) + 4


def _starts(turns: Column, budget: int, history: int) -> Column:
    """Index of the first new turn of every window, from running sums of turn tokens."""
    room = F.lit(budget) - F.when(turns[0]["role"] == "system", turns[0]["tokens"]).otherwise(0)
    fits = lambda s, t: t["upto"] - s["base"] <= F.when(s["base"] == 0, F.lit(budget)).otherwise(
        F.greatest(room - history, F.lit(1)))
    begin = F.struct(F.lit(0).cast("long").alias("base"), F.array(F.lit(0)).alias("at"))
    step = lambda s, t: F.when(fits(s, t) | (t["no"] == 0), s).otherwise(
        F.struct((t["upto"] - t["tokens"]).alias("base"), F.concat(s["at"], F.array(t["no"])).alias("at")))
    return F.aggregate(turns, begin, step)["at"]


def chat_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: ``conv_id, window, text, n_tokens, first_new, targets``.

    ``conversations`` has ``conv_id, turn, role, text``. ``first_new`` counts the repeated turns at the
    start of the window. ``targets`` lists the spans (``start`` from 0, ``length``, in characters) of
    ``text`` that count for the loss.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                                token_estimate(text).cast("long").alias("tokens"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    turns = (rows.select("*", (F.row_number().over(order) - 1).alias("no"), upto.alias("upto"))
             .groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("no", "role", "text", "tokens", "upto"))).alias("turns")))
    starts, size = F.col("starts"), F.size("turns")
    ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(size))
    bounds = F.arrays_zip(starts.alias("first"), ends.alias("until"))
    # a turn has four tokens at least, so history reaches back no further than this
    low = lambda b: F.greatest(b["first"] - history // 4 - 1, F.lit(0))
    first_turn = lambda b: F.col("turns")[b["first"]]
    cut = F.transform("bounds", lambda b: F.struct(
        b["first"].alias("first"), (first_turn(b)["upto"] - first_turn(b)["tokens"]).alias("before"),
        F.filter(F.slice("turns", F.lit(1), F.least(low(b), F.lit(1))), lambda t: t["role"] == "system").alias("system"),
        F.slice("turns", low(b) + 1, b["until"] - low(b)).alias("turns")))
    spans = (turns.withColumn("starts", _starts(F.col("turns"), budget, history)).withColumn("bounds", bounds)
             .select("conv_id", F.posexplode(cut).alias("window", "cut")).select("conv_id", "window", "cut.*")
             .withColumn("turns", F.concat("system", "turns")))
    lead = F.col("turns")[0]
    system = F.when((lead["no"] == 0) & (lead["role"] == "system"), lead["tokens"]).otherwise(0)
    left = budget - system - (F.element_at("turns", -1)["upto"] - F.col("before"))
    wanted = F.filter("turns", lambda t: (t["no"] >= F.col("first")) | ((t["no"] == 0) & (t["role"] == "system")) | (
        F.col("before") - t["upto"] + t["tokens"] <= F.least(F.lit(history), left)))
    head = lambda t: F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n"))
    parts = F.transform("wanted", lambda t: F.struct(
        head(t).alias("head"), escape(t["text"]).alias("body"),
        ((t["role"] == "assistant") & (t["no"] >= F.col("first"))).alias("target")))
    whole = lambda p: F.length(p["head"]) + F.length(p["body"]) + len(END)
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spot = lambda s, p: F.struct((s["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))
    mask = F.aggregate("parts", begin, lambda s, p: F.struct(
        (s["at"] + whole(p)).alias("at"),
        F.when(p["target"], F.concat(s["spans"], F.array(spot(s, p)))).otherwise(s["spans"]).alias("spans")))
    return spans.withColumn("wanted", wanted).withColumn("parts", parts).select(
        "conv_id", "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        F.aggregate("wanted", F.lit(0).cast("long"), lambda s, t: s + t["tokens"]).alias("n_tokens"),
        F.size(F.filter("wanted", lambda t: t["no"] < F.col("first"))).alias("first_new"),
        mask["spans"].alias("targets"))


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of every conversation recovered from its windows alone.

    ``n_turns`` and ``turns_sha256`` cover role, line break, text, line break of every turn; ``loss_chars``
    and ``loss_sha256`` all text under the loss mask; ``formatted_chars`` the length of all windows.
    """
    marked = F.slice(F.split("text", r"<\|im_start\|>"), F.col("first_new") + 2, F.length("text") + 1)
    role = lambda m: _unescape_role(F.substring_index(m, "\n", 1))
    body = lambda m: unescape(F.substr(m, F.length(F.substring_index(m, "\n", 1)) + 2,
                                       F.length(m) - F.length(F.substring_index(m, "\n", 1)) - 1 - len(END)))
    told = F.transform(marked, lambda m: F.concat(role(m), F.lit("\n"), body(m), F.lit("\n")))
    loss = F.transform("targets", lambda t: unescape(F.substr(F.col("text"), t["start"] + 1, t["length"])))
    parts = windows.select("conv_id", F.struct(
        "window", F.size(marked).alias("n"), F.array_join(told, "").alias("told"),
        F.array_join(loss, "").alias("loss"), F.length("text").alias("chars")).alias("w"))
    merged = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"))
    told, loss = F.array_join("w.told", ""), F.array_join("w.loss", "")
    total = lambda name: F.aggregate(f"w.{name}", F.lit(0).cast("long"), lambda s, n: s + n)
    return merged.select("conv_id", total("n").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                         F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                         total("chars").alias("formatted_chars"))
