r"""Chat formatting with a grammar round trip, in Spark SQL functions only.

A turn is rendered as::

    ### assistant: the text
    </turn>

``### `` and ``</turn>`` are control strings. The parser is deterministic: a turn starts at
an unescaped ``### ``, its text ends at the next unescaped control string, and one
backslash is taken off every escaped one. A text that would not come back identical, such
as one that holds ``</turn>`` or ``\</turn>``, gets one more backslash before each control
string. After that the whole conversation is parsed again; a difference stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(### |</turn>)"
ESCAPED = r"\\(\\*)" + CONTROL
TURN = r"(?s)\G### ([^ \n]*?): (.*?)\n?(?<!\\)(?:</turn>\n|(?=### |</turn>))"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash before each control string."""
    return F.regexp_replace(text, r"(\\*)" + CONTROL, r"\\$1$2")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, ESCAPED, "$1$2")


def rendered(role: Column, text: Column) -> Column:
    """One turn; the role is percent-encoded, so that it holds no control string, colon or white space."""
    return F.concat(F.lit("### "), F.url_encode(role), F.lit(": "), text, F.lit("\n</turn>\n"))


def parsed(formatted: Column) -> Column:
    """The turns (role, text) that the parser recovers from formatted text."""
    return F.arrays_zip(
        F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1)), F.url_decode).alias("role"),
        F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2)), unescaped).alias("text"))


def format_chats(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format each conversation (rows conv_id, turn, role, text) as one training text.

    Returns conv_id, turns (the ordered source turns), formatted, and segments: the
    formatted text cut into parts with a flag ``loss`` that is true for exactly the texts
    of ``loss_role``. Turns are ordered by turn, then role and text, nulls first. A null
    role or text counts as empty, repeated rows stay repeated, rows with a null conv_id
    form one conversation, and other columns are ignored. A conversation becomes one
    value, so its turns meet in one task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    source = F.struct(role.alias("role"), text.alias("text"))
    one = F.col("one")
    as_is = parsed(rendered(one["role"], one["text"])) == F.array(one)
    shown = (turns.select("conv_id", "turn", source.alias("one"))
             .withColumn("shown", F.when(as_is, one["text"]).otherwise(escaped(one["text"]))))
    chats = shown.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "one", "shown"))).alias("all"))

    def segments(turn: Column) -> Column:
        whole = rendered(turn["one"]["role"], F.lit("\0"))
        is_loss = turn["one"]["role"] == loss_role
        return F.array(F.struct(F.substring_index(whole, "\0", 1).alias("text"), F.lit(False).alias("loss")),
                       F.struct(turn["shown"].alias("text"), is_loss.alias("loss")),
                       F.struct(F.substring_index(whole, "\0", -1).alias("text"), F.lit(False).alias("loss")))

    chats = chats.select("conv_id", F.transform("all", lambda t: t["one"]).alias("turns"),
                         F.flatten(F.transform("all", segments)).alias("segments"))
    chats = chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    checked = F.when(parsed(F.col("formatted")) == F.col("turns"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("formatted text does not parse back: "), F.col("conv_id").cast("string"))))
    return chats.select("conv_id", "turns", checked.alias("formatted"), "segments")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what is read back from the formatted text.

    ``turns_sha256`` covers role and text of every parsed turn, ``loss_sha256`` and
    ``loss_chars`` the unescaped text under the loss mask.
    """
    chats = format_chats(turns)
    said = F.array_join(F.transform(parsed(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return (chats.select("conv_id", F.size(parsed(F.col("formatted"))).cast("long").alias("n_turns"),
                         said.alias("said"), learnt.alias("learnt"), "formatted")
            .select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"),
                    F.char_length("learnt").cast("long").alias("loss_chars"),
                    F.sha2("learnt", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
