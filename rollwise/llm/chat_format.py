"""Format conversations for training so that they can be read back exactly.

The template has two kinds of turns::

    [INST] what the user says [/INST]
    <s>role
    what any other role says</s>

A conversation is first rendered as it is and parsed again.  If the parser
recovers other turns than the source has, some text holds control strings of
the template; these are then escaped with a backslash (``[\\INST]``) and the
result is parsed once more.  Escaping adds one backslash and parsing takes one
away, so texts that look escaped come back as they were, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER, ASSISTANT = "user", "assistant"

_TURN = r"(?s)\[INST\] .*? \[/INST\]|<s>[^\n]*\n.*?</s>"
_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _header(role: Column) -> Column:
    """The role on one line."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role(header: Column) -> Column:
    return F.replace(F.replace(header, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _segments(turns: Column, content) -> Column:
    """Pieces of the formatted text in order; ``loss`` marks what to learn."""

    def pieces(turn: Column) -> Column:
        user, text = turn["role"] == USER, content(turn["text"])
        opening = F.when(user, F.lit("[INST] ")).otherwise(
            F.concat(F.lit("<s>"), content(_header(turn["role"])), F.lit("\n")))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(text.alias("text"), (turn["role"] == ASSISTANT).alias("loss")),
            F.struct(F.when(user, F.lit(" [/INST]")).otherwise(F.lit("</s>")).alias("text"),
                     F.lit(False).alias("loss")),
        )

    return F.flatten(F.transform(turns, pieces))


def _joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation.

    Null where the text holds anything but turns.
    """
    found = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0))

    def turn(x: Column) -> Column:
        user = x.startswith("[INST] ")
        line = F.instr(x, "\n")
        return F.struct(
            F.when(user, F.lit(USER)).otherwise(_role(unescape(F.substring(x, F.lit(4), line - 4)))).alias("role"),
            unescape(F.when(user, F.substring(x, F.lit(8), F.length(x) - 15))
                     .otherwise(F.substring(x, line + 1, F.length(x) - line - 4))).alias("text"),
        )

    return F.when(F.array_join(found, "") == formatted, F.transform(found, turn))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, formatted, segments (text, loss) and escaped.  The
    segments joined are the formatted text, and those with ``loss`` hold what
    the assistant says.  A conversation that does not read back as its source
    stops the job.

    Turns are ordered by turn, then by role and text, so repeated rows stay and
    ties have one order; a null turn comes first.  Null roles and texts are
    empty strings.  Rows without a conv_id are one conversation.  Other columns
    are not read.  An empty table gives an empty result.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"], t["text"]))
    plain = (
        conversations.groupBy("conv_id").agg(turns.alias("turns"))
        .withColumn("segments", _segments(F.col("turns"), lambda x: x))
        .withColumn("escaped", ~parse(_joined(F.col("segments"))).eqNullSafe(F.col("turns")))
    )
    rendered = plain.withColumn(
        "segments", F.when(F.col("escaped"), _segments(F.col("turns"), escape)).otherwise(F.col("segments"))
    ).withColumn("formatted", _joined(F.col("segments")))
    differs = F.raise_error(F.concat(F.lit("Conversation does not read back: "), F.col("conv_id").cast("string")))
    checked = F.when(parse(F.col("formatted")).eqNullSafe(F.col("turns")), F.col("formatted")).otherwise(differs)
    return rendered.select("conv_id", checked.alias("formatted"), "segments", "escaped")
