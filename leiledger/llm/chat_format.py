"""Render conversations as training texts that can always be read back.

A template puts marks around each turn.  Texts may hold the same marks, by chance
or on purpose, and would then open or close turns that nobody took.  So every
rendered conversation is parsed again; turns that do not come back as they were
get their marks escaped, and the result is parsed once more.  The loss mask lists
where the assistant's texts lie in the rendered text.

Turns are taken in order of ``turn``, equal ones by role and text.  Null texts and
roles read as empty ones; roles without marks of their own are named in the text.
A conversation is one training text, so it is built in one task, however long its
turns are.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]


class Template(NamedTuple):
    """Opening and closing mark of each role's turns; a role without an opening mark is what no other mark opens."""
    marks: dict[str, tuple[str, str]]
    learned: str = "assistant"
    named: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    end: str = "</s>"


INSTRUCT = Template({"system": ("<<SYS>>\n", "\n<</SYS>>\n\n"), "user": ("[INST] ", " [/INST] "),
                     "assistant": ("", "</s>")})


class ChatFormat:
    """Renders and parses conversations of one template."""

    def __init__(self, template: Template = INSTRUCT):
        self.template = template
        controls = sorted({m.strip() for pair in [*template.marks.values(), template.named, (template.end,)]
                           for m in pair} - {""}, key=len, reverse=True)
        self._control = re.compile("|".join(map(re.escape, controls)))
        # A backslash after the first character makes a mark plain text; one more escapes the escape.
        split = "|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in controls)
        self._escape = re.compile(split)
        self._unescape = re.compile(split.replace(r")\\*(", r")\\+("))

    def escape(self, text: str) -> str:
        return self._escape.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._unescape.sub(lambda m: m[0][1:], text) if "\\" in text else text

    def _render(self, turns: list[Turn], escaped: set[int]) -> tuple[str, list[tuple[int, int]]]:
        parts, learned, at = [], [], 0
        for i, (role, text) in enumerate(turns):
            opening, closing = self.template.marks.get(role, (None, self.template.end))
            if opening is None:
                name = self.escape(role) if i in escaped else role
                opening = f"{self.template.named[0]}{name}{self.template.named[1]}"
            text = self.escape(text) if i in escaped else text
            if role == self.template.learned:
                learned.append((at + len(opening), at + len(opening) + len(text)))
            parts += [opening, text, closing]
            at += len(opening) + len(text) + len(closing)
        return "".join(parts), learned

    def _until(self, text: str, start: int, mark: str) -> int:
        """Where ``mark`` closes what begins at ``start``; -1 if another control string comes first."""
        found = self._control.search(text, start)
        at = found.start() - len(mark) + len(mark.lstrip()) if found else -1
        return at if at >= start and text.startswith(mark, at) else -1

    def parse(self, text: str) -> list[Turn]:
        """The turns of a rendered text, as far as it follows the template."""
        turns, at = [], 0
        opened = sorted(((o, r) for r, (o, _) in self.template.marks.items()), key=lambda m: -len(m[0]))
        first, second = self.template.named
        while at < len(text):
            if text.startswith(first, at):
                stop = self._until(text, at + len(first), second)
                if stop < 0:
                    break
                role, at, closing = self.unescape(text[at + len(first):stop]), stop + len(second), self.template.end
            else:
                opening, role = next(((o, r) for o, r in opened if text.startswith(o, at)), (None, None))
                if role is None:
                    break
                at, closing = at + len(opening), self.template.marks[role][1]
            stop = self._until(text, at, closing)
            if stop < 0:
                break
            turns.append((role, self.unescape(text[at:stop])))
            at = stop + len(closing)
        return turns

    def format(self, turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """The rendered text and the spans of the learned role's texts in it."""
        text, learned = self._render(turns, set())
        if self.parse(text) != turns:
            conflicts = {i for i, turn in enumerate(turns) if self.parse(self._render([turn], set())[0]) != [turn]}
            text, learned = self._render(turns, conflicts)
            if self.parse(text) != turns:
                text, learned = self._render(turns, set(range(len(turns))))
                if self.parse(text) != turns:
                    raise ValueError("the marks of this template cannot be told from the texts between them")
        return text, learned


def format_conversations(rows: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """(conv_id, formatted, learned) from ``rows`` (conv_id, turn, role, text); ``learned`` holds start and stop characters."""
    def plain(name: str):
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    turns = rows.select("conv_id", "turn", plain("role"), plain("text")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = ChatFormat(template)
        for batch in batches:
            made = [chat.format([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([text for text, _ in made], pa.string()),
                 pa.array([[{"start": a, "stop": b} for a, b in learned] for _, learned in made], spans)],
                ["conv_id", "formatted", "learned"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(run, f"conv_id {kind}, formatted string, learned array<struct<start: long, stop: long>>")


def read_conversations(formatted: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """(conv_id, formatted, turns, learned_text) read back from the result of :func:`format_conversations`."""
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = ChatFormat(template)
        for batch in batches:
            texts, learned = batch.column("formatted").to_pylist(), batch.column("learned").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("formatted"),
                 pa.array([[{"role": r, "text": t} for r, t in chat.parse(text)] for text in texts], turn),
                 pa.array(["".join(chat.unescape(text[s["start"]:s["stop"]]) for s in spans)
                           for text, spans in zip(texts, learned)], pa.string())],
                ["conv_id", "formatted", "turns", "learned_text"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "learned").mapInArrow(
        run, f"conv_id {kind}, formatted string, turns array<struct<role: string, text: string>>, learned_text string")
