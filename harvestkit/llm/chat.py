"""Format conversations as training text with a loss mask.

A template declares the markers around each turn, the roles that are trained
on and the allowed order of roles as moves of a finite-state machine. Texts
are escaped so that no marker can occur inside them, and everything can be
read back from the formatted text. Built on SQL functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


def _overlap(a: str, b: str) -> bool:
    """Whether a real end of ``a`` is a beginning of ``b``."""
    return any(a.endswith(b[:k]) for k in range(1, min(len(a), len(b)) + (a != b)))


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, trained roles and role order of formatted conversations."""

    open: str = "<|turn|>"     # before a role
    body: str = "<|text|>"     # between role and text
    close: str = "<|end|>"     # after the text
    trained: tuple[str, ...] = ("assistant",)
    start: str = "start"
    moves: tuple[tuple[str, str, str], ...] = (  # state, role, next state
        ("start", "system", "instructed"), ("start", "user", "asked"), ("instructed", "user", "asked"),
        ("asked", "assistant", "answered"), ("answered", "user", "asked"))

    def __post_init__(self):
        marks = self.marks
        if any(not m or ESCAPE in m for m in marks) or len(set(marks)) < len(marks):
            raise ValueError("markers must be different, not empty and free of backslashes")
        if any(_overlap(a, b) or (a != b and a in b) for a in marks for b in marks):
            raise ValueError("markers must not overlap or contain each other")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.open, self.body, self.close


def _quoted(text: str) -> str:
    return rf"\Q{text}\E"


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double backslashes, and put one after the first character of each marker."""
    marks = "|".join(map(_quoted, template.marks))
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), f"(?s)(?={marks})(.)", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")




def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: formatted text, its segments with loss flags, and the order check.

    ``turns`` has columns conv_id, turn, role, text; others are ignored. Turns
    are ordered by turn, then role and text where turns tie; repeated rows
    stay. A null role or text counts as empty, a null conv_id as a conversation
    of its own. Conversations out of order are formatted all the same, with
    ``valid`` false and ``bad_turn`` the position (from 0) of the first turn
    that the machine doesn't allow.
    """
    empty = F.lit("")
    row = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    moves = F.create_map(*[F.lit(x) for state, role, to in template.moves for x in (f"{state}\n{role}", to)])

    def step(seen: Column, t: Column) -> Column:
        to = F.try_element_at(moves, F.concat(seen["state"], F.lit("\n"), t["role"]))
        return F.struct(F.coalesce(to, F.lit("invalid")).alias("state"),
                        F.when(seen["bad"].isNull() & to.isNull(), seen["n"]).otherwise(seen["bad"]).alias("bad"),
                        (seen["n"] + 1).alias("n"))

    begin = F.struct(F.lit(template.start).alias("state"), F.lit(None).cast("int").alias("bad"), F.lit(0).alias("n"))

    def segments(t: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(template.open), escape(t["role"], template), F.lit(template.body)), F.lit(False)),
            part(escape(t["text"], template), t["role"].isin(*template.trained)),
            part(F.lit(template.close), F.lit(False)))

    walked = grouped.select("conv_id", F.aggregate("turns", begin, step).alias("order"),
                            F.flatten(F.transform("turns", segments)).alias("segments"))
    return walked.select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments",
        F.col("order.bad").isNull().alias("valid"), F.col("order.bad").alias("bad_turn"),
        F.col("order.state").alias("last_state"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Roles and texts of a formatted conversation, as an array of structs."""
    pieces = F.split(formatted, _quoted(template.close), -1)
    whole = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        halves = F.split(piece, _quoted(template.body), -1)
        return F.struct(unescape(F.substring(halves[0], len(template.open) + 1, 2**31 - 1)).alias("role"),
                        unescape(halves[1]).alias("text"))
    return F.transform(whole, turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, in order, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format ``turns`` and describe what can be read back from the result.

    Per conversation: number of turns, digest of all roles and texts (each
    followed by a newline), length and digest of the text under the loss mask,
    length of the formatted text, and whether the order of roles is allowed.
    """
    read = format_conversations(turns, template).select(
        "conv_id", "formatted", "valid", "bad_turn",
        read_turns(F.col("formatted"), template).alias("turns"), trained_text(F.col("segments")).alias("trained"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid", "bad_turn")
