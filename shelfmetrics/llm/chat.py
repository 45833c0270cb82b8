"""Chat formatting in budgeted windows.

A conversation becomes one or more training texts. Running sums of the turns' tokens
choose where to cut, always between turns. Each later window starts with the system turn
and a little history; those repeated turns give context only, so each assistant text is
under the loss mask once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    r"""Make control strings plain text: ``<|`` gets a backslash in it, ``<\|`` another one."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role is one line without ``<``."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def estimated_tokens(text: Column) -> Column:
    """About four bytes a token, and the marks of a turn."""
    return F.ceil(F.octet_length(text) / 4) + 5


def chat_windows(turns: DataFrame, budget: int = 2048, history_turns: int = 2, history_tokens: int = 512,
                 tokens: Callable[[Column], Column] = estimated_tokens) -> DataFrame:
    """Format conversations (conv_id, turn, role, text): one row for each window.

    Returns conv_id, window (in order), text, loss (start and length of each span that is
    trained on, in code points from 0) and n_repeated (how many turns at the start repeat
    earlier ones). New turns take ``budget`` tokens at most, or are one long turn; turns are
    never cut. Turns go by ``turn``, then role and text; null roles and texts are empty.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("size", tokens(F.col("text"))).select(
        "*", F.row_number().over(ordered).alias("place"),
        F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.first(F.when(F.col("role") == "system", F.struct("role", "text"))).over(ordered).alias("system"))
    # turns inside one stretch of the budget go together; a turn across two stretches is a window of its own
    stretch, end = F.floor((F.col("upto") - F.col("size")) / budget), F.floor((F.col("upto") - 1) / budget)
    rows = rows.withColumn("window", 2 * stretch + (end > stretch).cast("long"))
    rows = rows.withColumn("opens", F.col("window") != F.coalesce(F.lag("window").over(ordered), F.lit(-1)))
    # where a turn is needed: in its own window, and in one that opens soon after it
    own = F.struct(F.col("window"), F.lit(False).alias("repeated"))
    later = [F.when(F.lead("opens", k).over(ordered) & (F.lead("upto", k).over(ordered) - F.lead("size", k).over(ordered) - F.col("upto") + F.col("size") <= history_tokens)
                    & ~((F.col("place") == 1) & F.col("system").isNotNull()),
                    F.struct(F.lead("window", k).over(ordered).alias("window"), F.lit(True).alias("repeated"))) for k in range(1, history_turns + 1)]
    rows = rows.withColumn("uses", F.array_compact(F.array(own, *later)))
    placed = rows.select("conv_id", F.explode("uses").alias("use"), "place", "role", "text", "opens", "system")
    turn = F.struct("place", F.col("use.repeated").alias("repeated"), "role", "text")
    head = F.when(F.col("opens") & (F.col("place") > 1) & ~F.col("use.repeated") & F.col("system").isNotNull(),
                  F.struct(F.lit(0).alias("place"), F.lit(True).alias("repeated"), F.col("system.role").alias("role"), F.col("system.text").alias("text")))
    placed = placed.select("conv_id", F.col("use.window").alias("window"), F.explode(F.array_compact(F.array(turn, head))).alias("turn"))
    windows = placed.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return _formatted(windows)


def _formatted(windows: DataFrame) -> DataFrame:
    def parts(turn: Column) -> Column:
        body = escape(turn["text"])
        header = F.concat(F.lit(BEGIN), escape_role(turn["role"]), F.lit("\n"))
        return F.struct(F.concat(header, body, F.lit(END + "\n")).alias("whole"), F.length(header).alias("header"), F.length(body).alias("body"),
                        ((turn["role"] == "assistant") & ~turn["repeated"]).alias("target"))

    def add(done: Column, part: Column) -> Column:
        span = F.struct((done["at"] + part["header"]).alias("start"), part["body"].alias("length"))
        return F.struct((done["at"] + F.length(part["whole"])).alias("at"), F.when(part["target"], F.array_append(done["loss"], span)).otherwise(done["loss"]).alias("loss"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    return windows.withColumn("parts", F.transform("turns", parts)).select(
        "conv_id", "window", F.array_join(F.transform("parts", lambda p: p["whole"]), "").alias("text"),
        F.aggregate("parts", start, add)["loss"].alias("loss"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(END))
        return F.struct(unescape_role(role).alias("role"), unescape(body).alias("text"))

    marked = F.split(text, BEGIN.replace("|", r"\|"))
    return F.transform(F.slice(marked, F.lit(2), F.size(marked)), turn)


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Format conversations, read the windows back, and hash what they hold.

    One row for each conversation: the turns in order without repeats, the text under the
    loss mask, and the length of all windows. Equal digests before and after a change of
    format or window size show that no turn was lost or trained on twice.
    """
    windows = chat_windows(turns)
    new = F.slice(read_turns(F.col("text")), F.col("n_repeated") + 1, F.size("turns_read"))
    loss = F.array_join(F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s["start"] + 1, s["length"]))), "")
    read = windows.withColumn("turns_read", read_turns(F.col("text"))).withColumn("turns_read", new)
    said = F.array_join(F.transform("turns_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    pieces = read.select("conv_id", F.struct("window", said.alias("said"), loss.alias("loss")).alias("piece"), F.size("turns_read").alias("n"), F.length("text").alias("chars"))
    whole = pieces.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("piece")).alias("pieces"), F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_windows"))
    said, loss = (F.array_join(F.col("pieces")[k], "") for k in ("said", "loss"))
    return whole.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
                        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars", "n_windows")
