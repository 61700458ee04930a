"""Chat conversations as training text: windows under a token budget, with the loss mask of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens (words) of new turns in a window, and of earlier turns repeated before them.
BUDGET = 512
HISTORY = 128
TURN_END = "</turn>\n"
#: Control characters and what stands for them inside roles and texts; backslash first.
ESCAPES = {"\\": "\\b", "#": "\\h", "<": "\\l", ":": "\\c"}


def escape(text: Column) -> Column:
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_chats(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Columns conv_id, window, text, loss and n_repeated: one row per window of a conversation.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as
    empty, turns with equal numbers go by role and text.  Turns are never cut:
    running sums of their tokens start a new window when the budget is full, so
    a turn above the budget has a window of its own.  Later windows first repeat
    a leading system turn and the latest earlier turns within ``history``
    tokens; n_repeated counts them.  loss lists the character spans (start,
    end) of new assistant texts; repeated ones are masked.  A conversation must
    fit into one row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", role.alias("role"), text.alias("text"),
        (F.size(F.split(text, r"\s+")) + 2).alias("tokens")))).alias("turns"))

    start = F.struct(F.lit(0).alias("window"), F.lit(0).alias("used"), F.array().cast("array<int>").alias("windows"))

    def place(state: Column, turn: Column) -> Column:
        full = (state["used"] > 0) & (state["used"] + turn["tokens"] > budget)
        window = F.when(full, state["window"] + 1).otherwise(state["window"])
        return F.struct(window.alias("window"), (F.when(full, 0).otherwise(state["used"]) + turn["tokens"]).alias("used"),
                        F.concat(state["windows"], F.array(window)).alias("windows"))

    placed = grouped.withColumn("windows", F.aggregate("turns", start, place, lambda s: s["windows"]))
    each = placed.select("conv_id", "turns", "windows", F.explode(F.array_distinct("windows")).alias("window")).select(
        "conv_id", "turns", "window", F.array_position("windows", F.col("window")).cast("int").alias("first"),
        F.size(F.filter("windows", lambda w: w == F.col("window"))).alias("n_new"))
    # Earlier turns within the history budget, counted back from the first new one.
    system = (F.col("turns")[0]["role"] == "system") & (F.col("first") > 1)
    sums = F.aggregate(F.reverse(F.slice("turns", F.lit(1), F.col("first") - 1)),
                       F.struct(F.lit(0).alias("used"), F.lit(0).alias("n")),
                       lambda s, t: F.struct((s["used"] + t["tokens"]).alias("used"),
                                             (s["n"] + (s["used"] + t["tokens"] <= history).cast("int")).alias("n")),
                       lambda s: s["n"])
    each = each.withColumn("back", sums).withColumn(
        "lead", (system & (F.col("back") < F.col("first") - 1)).cast("int"))
    shown = F.concat(F.slice("turns", F.lit(1), F.col("lead")),
                     F.slice("turns", F.col("first") - F.col("back"), F.col("back") + F.col("n_new")))
    pieces = F.transform(shown, lambda t: F.struct(
        F.concat(F.lit("### "), escape(t["role"]), F.lit(": ")).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("target")))
    each = each.select("conv_id", "window", pieces.alias("pieces"), (F.col("back") + F.col("lead")).alias("n_repeated"))
    whole = F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END)))
    each = each.withColumns({"text": F.array_join(whole, ""), "lengths": F.transform(whole, F.length)})

    def span(piece: Column, i: Column) -> Column:
        start = F.aggregate(F.slice("lengths", F.lit(1), i), F.lit(0), lambda a, b: a + b) + F.length(piece["head"])
        return F.struct(start.alias("start"), (start + F.length(piece["body"])).alias("end"),
                        (piece["target"] & (i >= F.col("n_repeated"))).alias("new"))

    loss = F.transform(F.filter(F.transform("pieces", span), lambda s: s["new"]),
                       lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return each.select("conv_id", "window", "text", loss.alias("loss"), "n_repeated")


def read_chats(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars.

    The first digest covers role, line feed, text, line feed of every turn
    once, the second all text under the loss mask.
    """
    pieces = F.split("text", TURN_END)
    new = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated"))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, ": ", 1)
        return F.concat(unescape(F.substr(role, F.lit(5))), F.lit("\n"),
                        unescape(F.substr(piece, F.length(role) + 3)), F.lit("\n"))

    masked = F.transform("loss", lambda s: unescape(F.substr("text", s["start"] + 1, s["end"] - s["start"])))
    read = windows.select("conv_id", F.struct(
        "window", F.array_join(F.transform(new, turn), "").alias("turns"), F.array_join(masked, "").alias("targets"),
        F.size(new).alias("n"), F.length("text").alias("chars")).alias("w"))
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    targets = F.array_join("w.targets", "")
    return whole.select(
        "conv_id", F.aggregate("w.n", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_turns"),
        F.sha2(F.array_join("w.turns", ""), 256).alias("turns_sha256"), F.length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets, 256).alias("loss_sha256"),
        F.aggregate("w.chars", F.lit(0).cast("long"), lambda a, b: a + b).alias("formatted_chars"))
