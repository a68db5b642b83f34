"""Formatting conversations into windows of a token budget, with a loss mask.

Turns are written one after another as ``<|role|>``, a line break, the text, ``</s>`` and a line
break.  Control strings inside texts get a backslash after their first character, which reading
back removes.  A long conversation becomes several windows: each repeats the system turn and the
last turns of the window before it, and only the assistant turns that are new count in the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Control strings of this and other common templates, with any backslashes after the first character.
CONTROL = r"(\||/?s>|/?INST\])"
END = "</s>\n"

# Scripts without spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"

# Tokens of a window, and how many of them may repeat turns of the window before.
BUDGET, HISTORY = 2048, 256


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def about_tokens(text: Column) -> Column:
    """About as many tokens as ``text`` has, plus four for the turn's own marks.

    Every six letters of a word and every two digits of a number count as one, and so does each
    other mark and each character of a script that writes no spaces between words.
    """
    return F.regexp_count(text, F.lit(rf"[{UNSPACED}]|[\p{{L}}\p{{M}}&&[^{UNSPACED}]]{{1,6}}|\p{{N}}{{1,2}}|[^\p{{L}}\p{{M}}\p{{N}}\s]")) + 4


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens=about_tokens) -> DataFrame:
    """One row per window: conv_id, window, text, repeated, loss (start and length of each target).

    Windows end between turns.  With prefix sums of tokens, a turn belongs to the half of the
    free budget in which it starts, so that windows stay within ``budget``; a turn above half of
    it has a window of its own, whole even if longer than the budget.  ``repeated`` is the number
    of turns at the start that earlier windows had as new ones; they're outside the loss.

    Turns are ordered by turn, then role and text, so ties and repeated rows keep an order and
    stay.  NULL roles and texts are empty, and a NULL conv_id is one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far, whole = order.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("conv_id")
    t = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    role = F.regexp_replace(escaped(F.col("role")), r"\|(\\*)>", r"|\\$1>")
    t = t.select("*", tokens(F.col("text")).alias("tokens"), F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("head"),
                 escaped(F.col("text")).alias("body"))
    t = t.withColumn("number", F.row_number().over(order)).withColumn(
        "system", (F.col("number") == 1) & (F.col("role") == "system"))
    room = F.greatest(F.lit(2), F.lit(budget - history) - F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(whole)) / 2
    counted = F.when(F.col("system"), 0).otherwise(F.col("tokens"))
    t = (t.withColumn("large", counted > room)
         .withColumn("cell", F.floor((F.sum(counted).over(so_far) - counted) / room)))
    begins = (F.lag("cell").over(order) != F.col("cell")) | F.col("large") | F.lag("large").over(order)
    begins = begins & ~F.col("system") & ~F.coalesce(F.lag("system").over(order), F.lit(True))
    t = t.withColumn("begins", begins.cast("int"))
    t = t.withColumn("window", F.sum("begins").over(so_far)).withColumn("last", F.sum("begins").over(whole))

    to_end = Window.partitionBy("conv_id", "window").orderBy("number").rowsBetween(0, Window.unboundedFollowing)
    kept = (F.sum("tokens").over(to_end) <= history) & (F.col("window") < F.col("last"))
    t = t.withColumn("until", F.when(F.col("system"), F.col("last")).otherwise(F.col("window") + kept.cast("int")))
    t = (t.withColumn("at", F.explode(F.sequence("window", "until"))).withColumn("again", F.col("at") > F.col("window"))
         .withColumn("piece", F.concat("head", "body", F.lit(END))))
    before = Window.partitionBy("conv_id", "at").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head") + 1
    target = F.when((F.col("role") == "assistant") & ~F.col("again"), F.struct(
        F.col("start").cast("int").alias("start"), F.length("body").alias("length")))
    return (t.withColumn("start", start).groupBy("conv_id", F.col("at").alias("window"))
            .agg(F.sort_array(F.collect_list(F.struct("number", "piece"))).alias("pieces"),
                 F.sum(F.col("again").cast("int")).cast("int").alias("repeated"),
                 F.sort_array(F.collect_list(target)).alias("loss"))
            .select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"), "repeated", "loss"))


def read_turns(text: Column, repeated: Column) -> Column:
    """The new turns of a formatted window: an array of (role, text)."""
    parts = F.split(text, END)
    new = F.slice(parts, repeated + 1, F.size(parts) - 1 - repeated)

    def turn(part: Column) -> Column:
        at = F.instr(part, "|>\n")
        role = F.regexp_replace(F.substring(part, F.lit(3), at - 3), r"\|\\(\\*)>", "|$1>")
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(part, at + 3, F.length(part))).alias("text"))
    return F.transform(new, turn)


def conversation_digests(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Per conversation, what its formatted windows hold when read back.

    n_turns and turns_sha256 (role, line break, text, line break of each turn), loss_chars and
    loss_sha256 (the unescaped text under the mask), formatted_chars and n_windows.
    """
    windows = format_conversations(turns, budget, history)
    said = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    under_mask = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s["start"], s["length"])))
    read = windows.withColumn("turns", read_turns(F.col("text"), F.col("repeated"))).select(
        "conv_id", F.size("turns").alias("n"), F.length("text").alias("chars"),
        F.struct("window", F.array_join(said, "").alias("said"), F.array_join(under_mask, "").alias("loss")).alias("part"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_windows"),
        F.sort_array(F.collect_list("part")).alias("parts"))
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
                        F.length(F.array_join("parts.loss", "")).cast("long").alias("loss_chars"),
                        F.sha2(F.array_join("parts.loss", ""), 256).alias("loss_sha256"), "formatted_chars", "n_windows")
