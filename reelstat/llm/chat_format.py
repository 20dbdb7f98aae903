"""Conversations rendered to one training string each, with the spans a loss applies to.

Template: every message is ``<|im_start|>role<|im_sep|>text<|im_end|>``. Adjacent turns of
one role are merged into a single message; ``<|im_next|>`` keeps the border between their
texts, so the turns can be read back. Control strings that occur inside a text or a role are
escaped by a backslash after their first character (``</s>`` becomes ``<\\/s>``), which
leaves all other text as it is and is undone by :func:`unescape`.

Only Spark expressions are used; each conversation is one row after one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"

# Strings that chat tokenizers read as control tokens, besides the template's own marks.
# Written as regular expressions without their first character, which is < or [.
_CONTROL_TAILS = r"\|[a-z_]+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>"
_RAW = rf"([<\[])(\\*(?:{_CONTROL_TAILS}))"
_ESCAPED = rf"([<\[])\\(\\*(?:{_CONTROL_TAILS}))"

LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any control string: one backslash is added to each."""
    return F.regexp_replace(text, _RAW, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _messages(turns: Column) -> Column:
    """Adjacent turns of one role aggregated to ``(role, texts)`` messages.

    The first turn of each run is found by comparing neighbours; a run is then one slice,
    so long conversations cost linear work.
    """
    firsts = F.filter(
        F.sequence(F.lit(1), F.size(turns)),
        lambda i: (i == 1) | (F.get(turns, i - 1)["role"] != F.get(turns, i - 2)["role"]),
    )
    return F.transform(
        firsts,
        lambda first, k: F.struct(
            F.get(turns, first - 1)["role"].alias("role"),
            F.slice(turns, first, F.coalesce(F.get(firsts, k + 1), F.size(turns) + 1) - first)["text"].alias("texts"),
        ),
    )


def _segments(messages: Column, loss_role: str) -> Column:
    """The formatted string in pieces, each with a flag: does the loss apply to it?"""

    def pieces(message: Column) -> Column:
        texts = F.transform(
            message["texts"],
            lambda text, i: F.array(
                F.struct(F.when(i == 0, F.concat(F.lit(START), escape(message["role"]), F.lit(SEP))).otherwise(F.lit(NEXT)).alias("text"), F.lit(False).alias("loss")),
                F.struct(escape(text).alias("text"), (message["role"] == loss_role).alias("loss")),
            ),
        )
        return F.concat(F.flatten(texts), F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))))

    return F.flatten(F.transform(messages, pieces))


def format_conversations(turns: DataFrame, loss_role: str = LOSS_ROLE) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and its ``segments`` (text, loss).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are sorted by
    turn (null last), ties by role and text. A null role or text counts as empty; repeated
    rows stay repeated turns; a null conv_id is a conversation of its own; an empty table gives
    an empty result. Joined, the segments are the formatted string; the loss applies to the
    escaped texts of ``loss_role`` and to nothing else.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unplaced"),
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    merged = gathered.select("conv_id", _messages(F.col("turns")).alias("messages"))
    pieces = merged.select("conv_id", _segments(F.col("messages"), loss_role).alias("segments"))
    return pieces.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` that a formatted string was made from."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda m: m != "")

    def turns(message: Column) -> Column:
        head = F.split(F.substring(message, len(START) + 1, 2**31 - 1), r"<\|im_sep\|>", 2)
        return F.transform(
            F.split(head[1], r"<\|im_next\|>"),
            lambda text: F.struct(unescape(head[0]).alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(F.transform(messages, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back and fingerprint what was read.

    Returns conv_id, n_turns, turns_sha256 (role and text, each followed by a line feed),
    loss_chars and loss_sha256 (all text the loss applies to, unescaped) and formatted_chars.
    """
    found = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss_text"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
