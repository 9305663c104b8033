"""Chat formatting: conversations rendered by a declarative template with a loss mask.

A :class:`ChatTemplate` names, per role, the control strings around a turn and whether
the model learns from it, and the turn orders it accepts as a finite-state machine.
Turn texts are escaped, so control strings that occur inside a text never read as
markers, and :func:`read_turns` recovers every role and text from the output alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, loss flags and turn order of a chat format.

    ``markers``: role -> (opening, closing, learned).  Roles without an entry are
    written as ``[ROLE]name[:]text[/ROLE]`` and not learned.  Every control string
    starts with one of ``openers``.  ``moves``: state -> {role: next state}; a
    conversation is valid if its roles lead from ``start`` to a state in ``final``.
    """

    markers: dict[str, tuple[str, str, bool]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]", False),
        "user": ("[INST]", "[/INST]", False),
        "assistant": ("<s>", "</s>", True),
    })
    other: tuple[str, str, str] = ("[ROLE]", "[:]", "[/ROLE]")
    openers: tuple[str, ...] = ("[", "<")
    moves: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    final: tuple[str, ...] = ("answered",)


DEFAULT_TEMPLATE = ChatTemplate()


def escape(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Double each backslash, then put one behind every character that can open a control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for opener in template.openers:
        text = F.replace(text, F.lit(opener), F.lit(opener + "\\"))
    return text


def unescape(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Undo :func:`escape`."""
    for opener in template.openers:
        text = F.replace(text, F.lit(opener + "\\"), F.lit(opener))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def _by_role(role: Column, values: dict[str, Column], otherwise: Column) -> Column:
    chosen = otherwise
    for name, value in values.items():
        chosen = F.when(role == name, value).otherwise(chosen)
    return chosen


def format_chats(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id, valid, segments``.

    ``segments`` is an array of ``(text, loss)``; the formatted conversation is their
    texts in order, and the model learns from those with ``loss``.  Turns are ordered by
    ``turn`` (NULL first), then role, then text, so ties and repeated rows have a fixed
    place.  A NULL role or text counts as empty.  Conversations in an order that the
    template doesn't accept are formatted all the same, with ``valid`` false.
    """
    role = F.coalesce("role", F.lit(""))
    opening, middle, closing = template.other
    marks = template.markers.items()
    turn = F.struct(
        F.col("turn"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        before = _by_role(t.role, {r: F.lit(m[0]) for r, m in marks},
                          F.concat(F.lit(opening), escape(t.role, template), F.lit(middle)))
        after = _by_role(t.role, {r: F.lit(m[1]) for r, m in marks}, F.lit(closing))
        learned = t.role.isin([r for r, m in marks if m[2]])
        return F.array(F.struct(before.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(t.text, template).alias("text"), learned.alias("loss")),
                       F.struct(after.alias("text"), F.lit(False).alias("loss")))

    def move(state: Column, t: Column) -> Column:
        after = F.lit("refused")
        for source, targets in template.moves.items():
            after = F.when(state == source,
                           _by_role(t.role, {r: F.lit(s) for r, s in targets.items()}, F.lit("refused"))
                           ).otherwise(after)
        return after

    valid = F.aggregate("turns", F.lit("start"), move).isin(list(template.final))
    return chats.select("conv_id", valid.alias("valid"),
                        F.flatten(F.transform("turns", segments)).alias("segments"))


def read_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Array of ``(role, text)`` read back from a formatted conversation."""
    quote = lambda s: "\\Q" + s + "\\E"
    opening, middle, closing = template.other
    starts = "|".join([*(quote(m[0]) for m in template.markers.values()),
                       f"{quote(opening)}(?:[^\\[]|\\[\\\\)*+{quote(middle)}"])
    ends = "|".join([*(quote(m[1]) for m in template.markers.values()), quote(closing)])
    pattern = F.lit(f"(?s)({starts})(.*?)(?:{ends})")

    def role(start: Column) -> Column:
        name = F.substring(start, len(opening) + 1, 1 << 30)
        name = F.left(name, F.char_length(name) - len(middle))
        chosen = unescape(name, template)
        for r, m in template.markers.items():
            chosen = F.when(start == m[0], F.lit(r)).otherwise(chosen)
        return chosen

    return F.zip_with(F.regexp_extract_all(formatted, pattern, F.lit(1)),
                      F.regexp_extract_all(formatted, pattern, F.lit(2)),
                      lambda start, text: F.struct(role(start).alias("role"),
                                                   unescape(text, template).alias("text")))


def chat_digests(chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Counts and digests of :func:`format_chats` output, read back from the formatted text.

    ``turns_sha256`` covers role, newline, text, newline of each turn; ``loss_sha256``
    covers the unescaped text under the loss mask.  Lengths are in code points.
    """
    formatted = F.array_join(F.col("segments.text"), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.loss),
                                       lambda s: unescape(s.text, template)), "")
    read = chats.select("conv_id", "valid", formatted.alias("formatted"), learned.alias("learned"))
    read = read.withColumn("turns", read_turns(F.col("formatted"), template))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
