"""Chat records of many layouts as one training format.

Records are JSON objects that name their turns in different ways.  The set of
nested field paths that a record uses, hashed, is its fingerprint; it selects a
layout, which says declaratively where turns, roles and texts stand.  The result
is one row per turn, so a conversation of any length spreads over many rows.

Formatted turns carry markup that no text can imitate: a backslash goes before
every ``<``, ``>`` and backslash of a text, and comes off when it is read back.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Layout:
    """Where a record's turns stand.

    ``turns`` pairs a role with the paths of its text; texts of several paths
    are joined by an empty line.  A role that begins with a dot is itself a path.
    With ``each`` the pairs apply to every item of that list.
    """
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    each: str = ""
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def paths(self) -> set[str]:
        lead = f"{self.each}[]." if self.each else ""
        named = {role[1:] for role, _ in self.turns if role.startswith(".")}
        return {lead + p for p in named | {p for _, texts in self.turns for p in texts}}


LAYOUTS = (
    Layout(((".role", ("content",)),), each="messages"),
    Layout(((".from", ("value",)),), each="conversations",
           roles={"human": "user", "gpt": "assistant"}),
    Layout((("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout((("user", ("prompt",)), ("assistant", ("response",)))),
    Layout((("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout((("user", ("instruction",)), ("assistant", ("output",)))),
    Layout((("system", ("system",)), ("user", ("instruction",)), ("assistant", ("output",)))),
    Layout((("user", ("prompt",)),)),
    Layout((("assistant", ("completion",)),)),
)


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Nested field paths of a parsed record, lists marked by ``[]``.  A list has its
    own path as well, since a text may come as a list of parts."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        yield path
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    else:
        yield path


def spoken(value: object) -> str:
    """A field's text.  The parts of a list are joined by line ends, each one a text or
    an object with a ``text``; anything else is given as JSON.  Half of a surrogate
    pair, which UTF-8 can't hold, becomes a question mark."""
    if isinstance(value, list):
        return "\n".join(spoken(part.get("text", part) if isinstance(part, dict) else part) for part in value)
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turns of ``records`` (columns conv_id, turn and record, a JSON object).

    Returns ``conv_id, turn, part, role, text, layout``: ``part`` counts a record's
    turns from 0, ``turn`` orders the records of one conversation.  Fields that no
    layout knows are ignored.  A null or missing text is empty.  A record that isn't
    JSON or fits no layout gives one row with a null layout and the record as
    text, and so does a stray item among its turns, so that nothing is lost unseen.
    """
    known = set().union(*[layout.paths() for layout in layouts])
    by_fingerprint = {fingerprint(layout.paths()): layout for layout in layouts}

    def turns(record: str | None) -> Iterator[tuple[str | None, str, str | None]]:
        try:
            parsed = json.loads(record or "")
        except (ValueError, RecursionError):
            parsed = None
        name = fingerprint(known & set(field_paths(parsed)))
        layout = by_fingerprint.get(name)
        if layout is None or not isinstance(parsed, dict):
            yield None, record or "", None
            return
        for item in parsed[layout.each] if layout.each else [parsed]:
            if not isinstance(item, dict):
                yield None, spoken(item), None
                continue
            for role, texts in layout.turns:
                role = item.get(role[1:]) if role.startswith(".") else role
                role = None if role is None else spoken(role)
                found = [spoken(item[t]) for t in texts if item.get(t) is not None]
                yield layout.roles.get(role, role), "\n\n".join(t for t in found if t), name

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = [(row["conv_id"], row["turn"], part, *t) for part, t in enumerate(turns(row["record"]))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    names = ["conv_id", "turn", "part", "role", "text", "layout"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()]
    return records.select("conv_id", F.col("turn").cast("long").alias("turn"), "record").mapInArrow(
        convert, "conv_id long, turn long, part int, role string, text string, layout string")


def escaped(text: Column) -> Column:
    for mark in ("\\", "<", ">"):
        text = F.replace(text, F.lit(mark), F.lit("\\" + mark))
    return text


def unescape(text: str) -> str:
    """Take the backslash off whatever follows it."""
    parts = text.split("\\\\")
    return "\\".join(p.replace("\\", "") for p in parts)


def format_turns(turns: DataFrame) -> DataFrame:
    """Add the training text of each turn: ``formatted``, and ``loss_from`` and
    ``loss_to``, the characters of it that the loss covers (an assistant's text;
    null for other roles).  A conversation's training text is its turns' in order."""
    opening = F.concat(F.lit("<turn "), escaped(F.coalesce("role", F.lit(""))), F.lit(">\n"))
    body = escaped(F.coalesce("text", F.lit("")))
    assistant = F.col("role") == "assistant"
    return turns.withColumns({
        "formatted": F.concat(opening, body, F.lit("\n</turn>\n")),
        "loss_from": F.when(assistant, F.length(opening)),
        "loss_to": F.when(assistant, F.length(opening) + F.length(body))}).drop("role", "text")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    opening, body = formatted.removesuffix("\n</turn>\n").split(">\n", 1)
    while opening.endswith("\\"):  # an escaped mark within the role
        more, body = body.split(">\n", 1)
        opening += ">\n" + more
    return unescape(opening.removeprefix("<turn ")), unescape(body)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and sum up each conversation: ``conv_id,
    n_turns, turns_sha256`` (role and text, a line feed after each), ``loss_chars,
    loss_sha256`` (the text under the loss mask) and ``formatted_chars``.

    Tasks stream over sorted turns and hold one running digest, so a conversation
    may be of any length.  Turns that share a number go by their text.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            row = (current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)
            return pa.RecordBatch.from_pylist([dict(zip(names, row))])

        current = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    if current is not None:
                        yield done()
                    current, n_turns, loss_chars, chars = row["conv_id"], 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                role, text = read_turn(row["formatted"])
                turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
                chars += len(row["formatted"])
                if row["loss_from"] is not None:
                    learned = unescape(row["formatted"][row["loss_from"]:row["loss_to"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
        if current is not None:
            yield done()

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "formatted")
            .select("conv_id", "formatted", "loss_from", "loss_to")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long"))
