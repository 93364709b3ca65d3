"""Format conversations into training windows of limited size, with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A turn reads <s>role[INST]text</s>. These control strings are escaped inside roles and texts.
OPEN, BODY, CLOSE = "<s>", "[INST]", "</s>"
_ESCAPABLE = r"(<|\[)(\\*)(/?s>|/?INST\])"
_ESCAPED = r"(<|\[)\\(\\*)(/?s>|/?INST\])"
# Tokens that a turn's control strings take.
MARKUP_TOKENS = 4


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of whatever reads as a control string."""
    return F.regexp_replace(text, _ESCAPABLE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape` exactly."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """A quarter of the characters, rounded up."""
    return F.ceil(F.length(text) / 4)


def training_windows(conversations: DataFrame, budget: int = 2048, history: int = 512,
                     tokens=estimated_tokens) -> DataFrame:
    """Cut conversations between turns into windows of at most ``budget`` tokens.

    Every window opens with the conversation's system turn, repeats earlier turns worth up to ``history``
    tokens, and goes on with new turns. Only assistant turns that are new in a window are under its loss
    mask, so each is learned once. A single turn beyond the budget gets a window of its own, uncut.

    Columns: ``conv_id``, ``window`` from 0, ``text``, ``loss`` (array of start and length in code
    points, in escaped text), ``n_repeated`` (leading turns that an earlier window had already).

    Rows are ordered by turn, then role and text; null turns come first. Null roles and texts are empty,
    repeated rows are turns like others, and rows without a conv_id make up one conversation. Other
    columns are ignored.
    """
    by_conv = Window.partitionBy("conv_id")
    in_order = by_conv.orderBy("turn", "role", "text")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    room = F.greatest(F.lit(budget - history) - F.col("system_tokens"), F.lit(2)) / 2
    turns = (conversations
             .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("place", F.row_number().over(in_order))
             .withColumns({"is_system": (F.col("place") == 1) & (F.col("role") == "system"),
                           "tokens": tokens(F.col("text")) + MARKUP_TOKENS})
             .withColumn("system_tokens", F.max(F.expr("if(is_system, tokens, 0)")).over(by_conv))
             .withColumns({"before": F.coalesce(F.sum(F.expr("if(is_system, 0, tokens)")).over(earlier), F.lit(0)),
                           "is_long": ~F.col("is_system") & (F.col("tokens") > room)})
             # New turns share a window while they start in the same half of the room; long ones stand alone.
             .withColumn("stretch", F.struct(F.floor(F.col("before") / room), "is_long",
                                             F.sum(F.col("is_long").cast("int")).over(in_order)))
             .withColumn("opens", ~F.col("is_system") & (F.lag("is_system", 1, True).over(in_order)
                                                         | (F.lag("stretch").over(in_order) != F.col("stretch"))))
             .withColumn("window", F.greatest(F.sum(F.col("opens").cast("int")).over(in_order) - 1, F.lit(0)))
             .withColumn("last_window", F.max("window").over(by_conv)))
    # Any three windows in a row hold more than half the room, which limits how far history reaches.
    start = lambda i: F.min(F.expr("if(is_system, null, before)")).over(by_conv.orderBy("window").rangeBetween(i, i))
    later = F.array(*(F.when(start(i) - F.col("before") <= F.least(F.lit(history), room), F.col("window") + i)
                      for i in (1, 2, 3)))
    shown = (turns
             .withColumn("windows", F.when(F.col("is_system"), F.sequence(F.lit(0), F.col("last_window")))
                         .otherwise(F.concat(F.array("window"), F.array_compact(later))))
             .withColumn("shown_in", F.explode("windows"))
             .withColumns({"is_repeat": F.col("shown_in") != F.col("window"),
                           "head": F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(BODY)),
                           "body": escape(F.col("text"))})
             .withColumn("piece", F.concat("head", "body", F.lit(CLOSE))))
    preceding = Window.partitionBy("conv_id", "shown_in").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    shown = shown.withColumn("offset", F.coalesce(F.sum(F.length("piece")).over(preceding), F.lit(0)))
    span = F.struct((F.col("offset") + F.length("head")).alias("start"),
                    F.length("body").cast("long").alias("length"))
    return (shown.groupBy("conv_id", F.col("shown_in").alias("window"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
                 F.array_sort(F.collect_list(F.when((F.col("role") == "assistant") & ~F.col("is_repeat"), span)))
                 .alias("loss"),
                 F.sum(F.col("is_repeat").cast("int")).alias("n_repeated"))
            .select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"), "loss", "n_repeated"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Take windows apart again: ``turns`` (role and text of those new in the window) and ``learned`` texts."""
    pieces = F.slice(F.split("text", CLOSE, -1), F.col("n_repeated") + 1,
                     F.size(F.split("text", CLOSE, -1)) - 1 - F.col("n_repeated"))
    turn = lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), BODY, 1)).alias("role"),
        unescape(F.substring_index(p, BODY, -1)).alias("text"))
    return windows.withColumns({
        "turns": F.transform(pieces, turn),
        "learned": F.transform("loss", lambda s: unescape(F.substr("text", s["start"] + 1, s["length"])))})


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What each conversation's windows hold, read back from their text: one row for each conversation.

    ``turns_sha256`` covers role, line break, text and line break of every turn; ``loss_sha256`` covers
    all text under the loss mask. Columns also include the number of windows.
    """
    joined = lambda parts: F.array_join(parts, "")
    read = read_windows(training_windows(conversations)).select(
        "conv_id", "window", F.size("turns").alias("n_turns"), F.length("text").alias("n_chars"),
        joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("said"),
        joined("learned").alias("learned"))
    parts = F.array_sort(F.collect_list(F.struct("window", "said", "learned")))
    return (read.groupBy("conv_id")
            .agg(F.sum("n_turns").alias("n_turns"), parts.alias("parts"),
                 F.sum(F.length("learned")).alias("loss_chars"), F.sum("n_chars").alias("formatted_chars"),
                 F.count("*").alias("n_windows"))
            .select("conv_id", "n_turns", F.sha2(joined("parts.said"), 256).alias("turns_sha256"), "loss_chars",
                    F.sha2(joined("parts.learned"), 256).alias("loss_sha256"), "formatted_chars", "n_windows"))
