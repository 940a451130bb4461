"""Format conversations as training text, from a declarative template.

The template names the marks around a turn, the roles whose text is learnt, and which role may follow
which. A finite-state machine over these rules judges the order of turns. Texts that hold a mark are
escaped so that they can neither end a turn nor start one, and can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads ``start``, role, ``middle``, text, ``end``. ``follows`` maps a role to those that may come next; '' is the start."""

    start: str = "<|im_start|>"
    middle: str = "\n"
    end: str = "<|im_end|>\n"
    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)


# Strings of the form <|name|> steer the reader. One more backslash inside marks them as plain text.
CONTROL, ESCAPED = r"<(\\*)\|(\w+)\|>", r"<\\(\\*)\|(\w+)\|>"
LINE = "<|line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"<\\$1|$2|>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "<$1|$2|>")


def _role_out(role: Column) -> Column:
    """A role holds no line break, since one ends it."""
    return F.replace(escape(role), F.lit("\n"), F.lit(LINE))


def _role_in(role: Column) -> Column:
    return unescape(F.replace(role, F.lit(LINE), F.lit("\n")))


def legal(roles: Column, template: ChatTemplate) -> Column:
    """Whether the machine accepts the roles: every one may follow the one before, and the last may end."""
    moves = [f"{a}\n{b}" for a, many in template.follows.items() for b in many]
    end = F.aggregate(roles, F.lit(""), lambda state, role: F.when(
        F.concat(state, F.lit("\n"), role).isin(moves), role).otherwise(F.lit("\n")))
    return end.isin(list(template.last))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id") -> DataFrame:
    """One training sample per conversation: ``segments`` of (text, loss) in order, and whether its order is ``legal``.

    The concatenated segments are the formatted text; those with ``loss`` hold the texts of learnt roles and
    nothing else. ``turns`` has ``turn``, ``role`` and ``text``; rows are ordered by turn (nulls first), then role
    and text, and repeated rows all count. Null texts and roles count as empty. Conversations in a wrong order are
    formatted too, so that nothing is lost. A sample is one row, so it has to fit a task as a training example does.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    chats = turns.groupBy(F.col(id_col)).agg(
        F.sort_array(F.collect_list(F.struct(F.col("turn"), role.alias("role"), text.alias("text")))).alias("_turns"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.start), _role_out(turn["role"]), F.lit(template.middle))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn["text"]).alias("text"), turn["role"].isin(list(template.learnt)).alias("loss")),
                       F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")))

    return chats.select(id_col, F.flatten(F.transform("_turns", segments)).alias("segments"),
                        legal(F.col("_turns.role"), template).alias("legal"))


def read_back(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) in a formatted text."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.middle, 1)
        rest = F.length(part) - F.length(role) - len(template.middle) - len(template.end)
        return F.struct(_role_in(role).alias("role"),
                        unescape(F.substring(part, F.length(role) + len(template.middle) + 1, rest)).alias("text"))

    parts = F.split(formatted, rf"\Q{template.start}\E")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def read_chats(samples: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id") -> DataFrame:
    """Sizes and digests of formatted samples, all taken from their segments: the turns, and the text under the loss mask."""
    whole = samples.select(id_col, "legal", F.array_join("segments.text", "").alias("_all"),
                           F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])).alias("_learnt"))
    read = whole.select(id_col, "legal", F.length("_all").alias("_n"), read_back(F.col("_all"), template).alias("_turns"),
                        F.array_join("_learnt", "").alias("_loss"))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(id_col, F.size("_turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                       F.col("_n").cast("long").alias("formatted_chars"), "legal")
