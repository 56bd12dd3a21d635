"""Bring chat records of any known layout to one form and format them for training.

A record is a JSON text.  The hash of its nested field paths picks a mapping
from ``LAYOUTS``, which says where its turns are; new layouts need only a new
entry.  Turns are then written in one template whose marks cannot occur inside
a text, since control strings there are escaped reversibly, with the range of
each assistant text as the loss mask.

Turns stay rows throughout, so a conversation of any length streams through.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Layout(NamedTuple):
    """Where the turns of a record are.

    ``turns`` pairs a role with the field of its text.  The role is a literal
    after ``=`` and else a field.  With ``items`` the pairs are looked up in
    each element of that list.
    """

    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...]
    items: str | None = None


LAYOUTS = (
    Layout(("role", "text", "turn"), (("role", "text"),)),
    Layout(("prompt", "response"), (("=user", "prompt"), ("=assistant", "response"))),
    Layout(("prompt", "response", "system"), (("=system", "system"), ("=user", "prompt"), ("=assistant", "response"))),
    Layout(("instruction", "output"), (("=user", "instruction"), ("=assistant", "output"))),
    Layout(("input", "instruction", "output"), (("=user", "instruction"), ("=user", "input"), ("=assistant", "output"))),
    Layout(("messages[].content", "messages[].role"), (("role", "content"),), "messages"),
    Layout(("conversations[].from", "conversations[].value"), (("from", "value"),), "conversations"),
)
ROLE_NAMES = {"human": "user", "gpt": "assistant"}
UNKNOWN = "unknown"
TRAINED = "assistant"

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this template and of others that a tokenizer may know.
_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|\|[A-Za-z_]+\|>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|\|[A-Za-z_]+\|>)")


def escape(text: str) -> str:
    """Put a backslash (one more, if there are some) into each control string."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def field_paths(value, path: str = "") -> set[str]:
    """Paths of a JSON value's leaf fields; the elements of a list share one path."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value)) or {f"{path}[]"}
    return {path}


def fingerprint(paths) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


_BY_FINGERPRINT = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def record_turns(record: str | None) -> list[dict[str, str]]:
    """Role and text of each turn of a JSON record.

    Null texts and roles are empty.  A record of no known layout is one turn
    of role ``unknown`` that holds the record itself.
    """
    try:
        value = json.loads(record or "")
        layout = _BY_FINGERPRINT.get(fingerprint(field_paths(value)))
    except (ValueError, RecursionError):
        layout = None
    if layout is None:
        return [{"role": UNKNOWN, "text": record or ""}]

    def words(found) -> str:
        return found if isinstance(found, str) else "" if found is None else json.dumps(found, ensure_ascii=False)

    out = []
    for item in value[layout.items] if layout.items else [value]:
        for role, text in layout.turns:
            name = role[1:] if role[0] == "=" else words(item.get(role))
            out.append({"role": ROLE_NAMES.get(name, name), "text": words(item.get(text))})
    return out


def turn_records(conversations: DataFrame) -> DataFrame:
    """Rows of single turns (``conv_id``, ``turn``, ``role``, ``text``) as JSON records."""
    fields = F.struct("turn", "role", "text")
    return conversations.select("conv_id", "turn", F.to_json(fields, {"ignoreNullFields": "false"}).alias("record"))


def canonical_turns(records: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``part``, ``role`` and ``text`` of every turn in JSON ``records``."""
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def turns(values: pa.Array) -> pa.Array:
        return pa.array([record_turns(v) for v in values.to_pylist()], kind)

    return (records.select("conv_id", "turn", F.posexplode(turns("record")).alias("part", "_turn"))
            .select("conv_id", "turn", "part", "_turn.role", "_turn.text"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Each turn as ``formatted`` text, with the code points ``loss_start`` to ``loss_end`` to train on.

    A conversation's text is its turns' texts by ``turn``, ``part``, role and
    text.  Only assistant texts are trained on; other turns have no range.
    """
    schema = "formatted string, loss_start bigint, loss_end bigint"

    @F.arrow_udf(f"struct<{schema.replace(' ', ':').replace(',:', ',')}>")
    def form(roles: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for role, text in zip(roles.to_pylist(), texts.to_pylist()):
            head, body = f"{TURN}{escape(role or '')}{TEXT}", escape(text or "")
            span = (len(head), len(head) + len(body)) if role == TRAINED else (None, None)
            out.append({"formatted": head + body + END, "loss_start": span[0], "loss_end": span[1]})
        return pa.array(out, pa.struct([("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())]))

    return turns.withColumn("_form", form("role", "text")).select("*", "_form.*").drop("_form")


def read_formatted(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = formatted[len(TURN):-len(END)].partition(TEXT)
    return unescape(role), unescape(text)


def formatted_conversations(records: DataFrame) -> DataFrame:
    """What the formatted text of each conversation holds, read back from it turn by turn."""
    ordered = (format_turns(canonical_turns(records)).repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "part", "role", "text")
               .select("conv_id", "formatted", "loss_start", "loss_end"))
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, totals, digests = None, None, None
        done: list[tuple] = []

        def close() -> None:
            if totals:
                done.append((conversation, totals[0], digests[0].hexdigest(), totals[1], digests[1].hexdigest(), totals[2]))

        def flush() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            rows = list(zip(*done)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(rows, kinds)], names)

        for batch in batches:
            for key, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if totals is None or key != conversation:
                    close()
                    conversation, totals, digests = key, [0, 0, 0], (hashlib.sha256(), hashlib.sha256())
                role, text = read_formatted(formatted)
                digests[0].update(f"{role}\n{text}\n".encode())
                trained = unescape(formatted[start:end]) if start is not None else ""
                digests[1].update(trained.encode())
                totals = [totals[0] + 1, totals[1] + len(trained), totals[2] + len(formatted)]
            yield flush()
            done.clear()
        close()
        yield flush()

    return ordered.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                   "loss_sha256 string, formatted_chars bigint")
