"""Conversations as training text, assembled column by column.

A conversation becomes a string of turns, ``<|im_start|>role``, a line feed,
the text, ``<|im_end|>`` and a line feed. Where a text or role has ``<`` and
``|`` with nothing or only backslashes between, one more backslash goes in, so
control strings in a text can't be taken for real ones and can be restored.

Spark sorts the turns. For each batch of them numpy computes the segments'
lengths, their offsets and the place of every byte; headers and contents are
then copied into one Arrow buffer, in which conversations are mere slices.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from review_analytics.llm.text import slices

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
#: A conversation with more text than this is returned in several parts.
PART_BYTES = 32 << 20

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def restored(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escaped_role(role: str | None) -> str:
    return escaped((role or "").replace("\\", "\\\\").replace("\n", "\\n"))


def restored_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], restored(role))


def _copy(out: np.ndarray, at: np.ndarray, source: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
    """Copy each segment of ``source`` to its place in ``out``."""
    before = np.cumsum(length) - length
    steps = np.arange(int(length.sum()))
    out[steps + np.repeat(at - before, length)] = source[steps + np.repeat(start - before, length)]


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and offsets."""
    column = pa.concat_arrays([column.cast(pa.large_string())])
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), bounds


def assemble(role: pa.Array, text: pa.Array, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The conversations that begin at the turns ``first``, and where assistants speak in each, in code points."""
    roles = role.dictionary_encode(null_encoding="encode")
    heads = [f"{OPEN}{escaped_role(r)}\n".encode() for r in roles.dictionary.to_pylist()]
    code = np.asarray(roles.indices)
    head_length = np.array([len(h) for h in heads], dtype=np.int64)
    head_start = np.cumsum(head_length) - head_length
    source, bounds = _bytes(pc.replace_substring_regex(pc.fill_null(text, ""), r"<(\\*)\|", r"<\1\\|"))
    length = np.diff(bounds)

    sizes = np.column_stack([head_length[code], length, np.full(len(code), len(CLOSE))])
    ends = np.cumsum(sizes.ravel()).reshape(-1, 3)
    starts = ends - sizes
    buffer = pa.allocate_buffer(int(ends[-1, -1]))
    out = np.frombuffer(buffer, dtype=np.uint8)
    _copy(out, starts[:, 0], np.frombuffer(b"".join(heads), np.uint8), head_start[code], sizes[:, 0])
    _copy(out, starts[:, 1], source, bounds[:-1], length)
    _copy(out, starts[:, 2], np.frombuffer(CLOSE.encode(), np.uint8), np.zeros(len(code), np.int64), sizes[:, 2])

    cuts = np.append(starts[first, 0], ends[-1, -1])
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(cuts.astype(np.int64)), buffer])
    chars = np.concatenate(([0], np.cumsum(out & 0xC0 != 0x80)))
    speaks = np.flatnonzero(np.array([r == "assistant" for r in roles.dictionary.to_pylist()], dtype=bool)[code])
    own = np.searchsorted(first, speaks, side="right") - 1
    origin = chars[cuts[own]]
    spans = pa.StructArray.from_arrays(
        [pa.array(chars[starts[speaks, 1]] - origin), pa.array(chars[ends[speaks, 1]] - origin)], ["start", "end"]
    )
    counts = np.concatenate(([0], np.cumsum(np.bincount(own, minlength=len(first))))).astype(np.int32)
    return formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(counts), spans)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, part, formatted, loss`` from ``conv_id, turn, role, text``.

    ``loss`` lists where the assistants' texts lie in ``formatted``, in code
    points. Turns are in the order of ``turn``, those without one first, equal
    ones by role and text; repeated rows all stay. Null texts and roles are
    empty; turns without a conversation's id form one conversation. One of
    over ``PART_BYTES`` comes in several parts, numbered from 0, which give
    the whole when joined. Other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        last: tuple[object, int] = (None, 0)

        def emit(rows: pa.RecordBatch, more: bool) -> pa.RecordBatch:
            """Format ``rows``; ``more`` tells that their last conversation goes on."""
            nonlocal last
            ids = np.asarray(rows["conv_id"].dictionary_encode(null_encoding="encode").indices)
            first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            formatted, loss = assemble(rows["role"], rows["text"], first)
            parts = np.zeros(len(first), dtype=np.int64)
            names = rows["conv_id"].take(pa.array(first))
            if last[1] and names[0].as_py() == last[0]:
                parts[0] = last[1]
            last = (names[-1].as_py(), int(parts[-1]) + 1) if more else (None, 0)
            return pa.RecordBatch.from_arrays([names, pa.array(parts), formatted, loss], ["conv_id", "part", "formatted", "loss"])

        for batch in slices(batches, "text"):
            held = batch if held is None else pa.concat_batches([held, batch])
            ids = np.asarray(held["conv_id"].dictionary_encode(null_encoding="encode").indices)
            begins = int(np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))[-1])
            if begins:
                yield emit(held.slice(0, begins), False)
                held = held.slice(begins)
            if held["text"].nbytes > PART_BYTES:
                yield emit(held, True)
                held = None
        if held is not None:
            yield emit(held, False)

    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"conv_id {kind}, part bigint, formatted string, loss array<struct<start:bigint,end:bigint>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(restored_role(role), restored(text)) for role, text in TURN.findall(formatted)]


def conversation_digest(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``, read back from the formatted text.

    The first digest covers each turn's role and text, a line feed after
    either; the second all text that the loss covers.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: list | None = None

        def finished() -> pa.RecordBatch:
            values = [c.hexdigest() if hasattr(c, "hexdigest") else c for c in current]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, digest)], schema=digest)

        for batch in batches:
            digest = pa.schema([
                ("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
            ])
            for row in batch.to_pylist():
                if row["part"] == 0:
                    if current:
                        yield finished()
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"]
                for role, said in read_turns(text):
                    current[1] += 1
                    current[2].update(f"{role}\n{said}\n".encode())
                for span in row["loss"]:
                    said = restored(text[span["start"] : span["end"]])
                    current[3] += len(said)
                    current[4].update(said.encode())
                current[5] += len(text)
        if current:
            yield finished()

    formatted = format_conversations(turns)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        scan, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
