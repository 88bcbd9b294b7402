"""Format conversations with any template and find out where each turn went.

A template is a function from a list of turns to a text, and nothing else is known about
it. The first turn is rendered alone, then the first two, and so on. What a rendering adds to
the one before is the span of the new turn. A template that changes earlier text when a turn
is added is reported, since no mask would fit its output.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import ship_package

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

MARKS = {"system": ("<<SYS>> ", " <</SYS>>"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>")}
OTHER = ("[ROLE] ", " [TEXT] ", " [/TEXT]")
_CONTROL = re.compile(r"\\|<</?SYS>>|\[/?INST\]|</?s>|\[ROLE\]|\[/?TEXT\]")
_TURN = re.compile(
    r"<<SYS>> (?P<system>.*?) <</SYS>>|\[INST\] (?P<user>.*?) \[/INST\]|<s> (?P<assistant>.*?) </s>"
    r"|\[ROLE\] (?P<role>.*?) \[TEXT\] (?P<text>.*?) \[/TEXT\]",
    re.DOTALL,
)
RESULT = "conv_id long, formatted string, loss array<struct<start:int,end:int>>, rewrites boolean"


def escape(words: str) -> str:
    """Break every control string in a text with a backslash, and double the backslashes it has."""
    return _CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else m[0][0] + "\\" + m[0][1:], words)


def unescape(words: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", words)


def instruction_template(turns: Turns) -> str:
    """Each turn between the marks of its role; control strings in texts and role names are escaped."""
    out = []
    for role, words in turns:
        if role in MARKS:
            out.append(escape(words).join(MARKS[role]))
        else:
            out.append(OTHER[0] + escape(role) + OTHER[1] + escape(words) + OTHER[2])
    return "".join(out)


def read_back(formatted: str) -> Turns:
    """The turns of a text that ``instruction_template`` made."""
    turns = []
    for m in _TURN.finditer(formatted):
        if m["role"] is not None:
            turns.append((unescape(m["role"]), unescape(m["text"])))
        else:
            turns.append((m.lastgroup, unescape(m[m.lastgroup])))
    return turns


def spans(template: Template, turns: Turns) -> tuple[str, list[tuple[int, int]], bool]:
    """The rendering, the place of each turn's own text in it, and whether the template rewrites history."""
    before, places = "", []
    for k, (role, words) in enumerate(turns):
        now = template(turns[: k + 1])
        if not now.startswith(before):
            return template(turns), [], True
        # two short texts differ at the first place that belongs to the text
        one, two = (template([*turns[:k], (role, probe)]) for probe in "xy")
        begin = next((i for i in range(len(before), min(len(one), len(two))) if one[i] != two[i]), len(now))
        places.append((begin, max(begin, begin + 1 + len(now) - len(one))))
        before = now
    return before, places, False


def _format(batches, template: Template, learned: str):
    for batch in batches:
        out = {"formatted": [], "loss": [], "rewrites": []}
        for rows in batch.column("turns").to_pylist():
            turns = [(r["role"] or "", r["text"] or "") for r in rows]
            formatted, places, rewrites = spans(template, turns)
            out["formatted"].append(formatted)
            out["loss"].append([{"start": a, "end": b} for (role, _), (a, b) in zip(turns, places) if role == learned])
            out["rewrites"].append(rewrites)
        place = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.record_batch(
            {
                "conv_id": batch.column("conv_id"),
                "formatted": pa.array(out["formatted"], pa.string()),
                "loss": pa.array(out["loss"], place),
                "rewrites": pa.array(out["rewrites"], pa.bool_()),
            }
        )


def format_conversations(turns: DataFrame, template: Template = instruction_template, learned: str = "assistant") -> DataFrame:
    """Render each conversation and mark the text to learn from.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by
    number (null first), then role and text, so repeated numbers have one order; repeated rows are all kept. A null text
    or role is empty. Returns ``conv_id``, ``formatted``, ``loss`` (start and end of each text of the ``learned``
    role) and ``rewrites``; with a template that rewrites history ``loss`` is empty. An empty table gives an
    empty result. One conversation is one text, so its turns are brought together.
    """
    ship_package(turns.sparkSession)
    turn = F.struct(F.col("turn"), F.col("role"), F.col("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(lambda batches: _format(batches, template, learned), RESULT)


def _digest(batches):
    sha = lambda words: hashlib.sha256(words.encode()).hexdigest()
    for batch in batches:
        rows = []
        for formatted, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
            turns = read_back(formatted)
            learned = "".join(unescape(formatted[x["start"] : x["end"]]) for x in loss)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append((len(turns), sha(said), len(learned), sha(learned), len(formatted)))
        names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        columns = {n: pa.array([r[k] for r in rows], kind) for k, (n, kind) in enumerate(zip(names, kinds))}
        yield pa.record_batch({"conv_id": batch.column("conv_id")} | columns)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return counts and digests of what came back."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(turns).select("conv_id", "formatted", "loss").mapInArrow(_digest, schema)
