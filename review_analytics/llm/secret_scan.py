"""Secrets in texts, also inside URL escapes, Unicode escapes, base64 and compressed data.

Each text is a first layer. Whatever is encoded in a layer gives further
layers, which go on a worklist and are scanned and unwrapped in turn until
nothing new appears. A layer knows where in the text its characters come from.
"""

from __future__ import annotations

import base64
import codecs
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_analytics.llm.text import slices

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex"]

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
#: Base64 may be wrapped: a run goes on over single line breaks, and its first line may be short.
BASE64 = re.compile(
    r"(?:[A-Za-z0-9+/_-]++\r?\n[ \t]*)?[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*[A-Za-z0-9+/_-]++)*+={0,2}"
)
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+=*")
BASE64_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Decompressed data is scanned in pieces of about this many bytes, which overlap by the second figure.
PIECE_BYTES, OVERLAP_BYTES = 1 << 22, 1 << 12
#: Compressed bytes that are read at once.
READ_BYTES = 1 << 16

Span = tuple[int, int, int]


@dataclass
class Layer:
    """Decoded text, cut where its origin changes.

    The part from ``at[i]`` comes from ``start[i]`` to ``end[i]`` of the first
    text: character by character if the lengths agree, else as a whole.
    """

    text: str
    at: list[int]
    start: list[int]
    end: list[int]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        low, high = self.start[first], self.end[last]
        if self._plain(first):
            low += start - self.at[first]
        if self._plain(last):
            high = self.start[last] + end - self.at[last]
        return low, high

    def _plain(self, i: int) -> bool:
        end = self.at[i + 1] if i + 1 < len(self.at) else len(self.text)
        return end - self.at[i] == self.end[i] - self.start[i]

    def digest(self) -> bytes:
        """Stands for the text and its origins: the same text from another place has its own spans."""
        whole = xxhash.xxh3_128(self.text.encode("utf-8", "surrogatepass"))
        for numbers in (self.at, self.start, self.end):
            whole.update(array("q", numbers).tobytes())
        return whole.digest()


def secrets_in(text: str) -> list[Span]:
    """Start, kind (by its place in ``KINDS``) and end of every secret that stands in plain sight."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _unescaped(layer: Layer, pattern: re.Pattern, decode: Callable[[str], str]) -> Iterator[Layer]:
    """The layer with all its escapes resolved, if it has any."""
    parts, at, start, end, length, done = [], [], [], [], 0, 0

    def add(part: str, low: int, high: int) -> None:
        nonlocal length
        if part:
            at.append(length)
            start.append(low)
            end.append(high)
            parts.append(part)
            length += len(part)

    def copy(low: int, high: int) -> None:
        """Text that isn't escaped keeps its origins, part by part."""
        while low < high:
            i = bisect_right(layer.at, low) - 1
            stop = min(high, layer.at[i + 1] if i + 1 < len(layer.at) else high)
            add(layer.text[low:stop], *layer.origin(low, stop))
            low = stop

    for m in pattern.finditer(layer.text):
        copy(done, m.start())
        add(decode(m[0]), *layer.origin(m.start(), m.end()))
        done = m.end()
    if done:
        copy(done, len(layer.text))
        yield Layer("".join(parts), at, start, end)


def _from_url(escapes: str) -> str:
    return bytes.fromhex(escapes.replace("%", "")).decode("utf-8", "replace")


def _from_unicode(escapes: str) -> str:
    return bytes.fromhex(escapes.replace("\\u", "")).decode("utf-16-be", "replace")


def _compressed(data: memoryview) -> bool:
    """Whether the data begin with the header of gzip or zlib."""
    return data[:3] == b"\x1f\x8b\x08" or (len(data) > 1 and data[0] == 0x78 and (data[0] << 8 | data[1]) % 31 == 0)


def _inflated(data: memoryview) -> Iterator[tuple[bytes, int]]:
    """What gzip or zlib data hold, part by part, with the number of bytes read so far; it ends where they are damaged."""
    stream = zlib.decompressobj(wbits=47)
    try:
        for start in range(0, len(data), READ_BYTES):
            rest = data[start : start + READ_BYTES]
            read = start + len(rest)
            while part := stream.decompress(rest, PIECE_BYTES):
                rest = stream.unconsumed_tail
                yield part, read - len(rest) - len(stream.unused_data)
            if stream.eof:
                break
    except zlib.error:
        pass


def _pieces(data: memoryview) -> Iterator[bytes]:
    """The inflated data in overlapping pieces.

    A piece begins at a line, or in a long line at a whole group of four
    characters of base64, so that encoded data can be read on from there.
    """
    held = bytearray()
    for part, _ in _inflated(data):
        held += part
        if len(held) >= PIECE_BYTES:
            yield bytes(held)
            start = len(held) - OVERLAP_BYTES
            line = held.rfind(b"\n", start - OVERLAP_BYTES, start) + 1
            del held[: line or start - (start - len(held[:start].rstrip(BASE64_BYTES))) % 4]
    if held:
        yield bytes(held)


def _texts(parts: list[tuple[bytes, int, int]]) -> Iterator[Layer]:
    """The bytes, each part with its origin, read as UTF-8 and, if they hold zeros, as UTF-16 of both byte orders."""
    for encoding in ["utf-8", "utf-16-le", "utf-16-be"] if any(b"\0" in data for data, _, _ in parts) else ["utf-8"]:
        decoder = codecs.getincrementaldecoder(encoding)("replace")
        texts = [decoder.decode(data, i == len(parts) - 1) for i, (data, _, _) in enumerate(parts)]
        kept = [(text, low, high) for text, (_, low, high) in zip(texts, parts) if text]
        if kept:
            at = [0, *accumulate(len(text) for text, _, _ in kept[:-1])]
            yield Layer("".join(text for text, _, _ in kept), at, [low for _, low, _ in kept], [high for _, _, high in kept])


def _from_base64(layer: Layer, run: re.Match) -> Iterator[Layer]:
    """Texts that a run of base64 characters stands for, compressed or not.

    A word of the text around it may stand on a line before or after the data,
    so the data may begin with any of the lines.
    """
    lines = [(m.start(), m.end(), m[0].rstrip("=")) for m in BASE64_LINE.finditer(layer.text, run.start(), run.end())]
    plain = "".join(line for _, _, line in lines).replace("-", "+").replace("_", "/")
    at = [0, *accumulate(len(line) for _, _, line in lines)]

    def decoded(first: int) -> bytes:
        size = len(plain) - at[first]
        size -= size % 4 == 1
        return base64.b64decode(plain[at[first] : at[first] + size] + "=" * (-size % 4))

    # Groups of four characters are decoded alike from every line that begins at the same place in a group.
    known: dict[int, tuple[int, memoryview]] = {}
    for first, start in enumerate(at[:-1]):
        if start % 4 not in known:
            data, cuts = decoded(first), [(a - start) * 3 // 4 for a in at[first:]]
            cuts[-1] = len(data)
            known[start % 4] = start, memoryview(data)
            yield from _texts([(data[a:b], *layer.origin(*line[:2])) for a, b, line in zip(cuts, cuts[1:], lines[first:])])
        begin, data = known[start % 4]
        data = data[(start - begin) // 4 * 3 :]
        if _compressed(data):
            used = max((read for _, read in _inflated(data)), default=0)
            last = bisect_right(at, start + (used * 4 + 2) // 3 - 1) - 1
            low, high = layer.origin(lines[first][0], lines[min(last, len(lines) - 1)][1])
            for piece in _pieces(data):
                yield from _texts([(piece, low, high)])


def _below(layer: Layer) -> Iterator[Layer]:
    """All that is encoded in a layer."""
    yield from _unescaped(layer, URL_ESCAPES, _from_url)
    yield from _unescaped(layer, UNICODE_ESCAPES, _from_unicode)
    for run in BASE64.finditer(layer.text):
        yield from _from_base64(layer, run)


def secrets_below(text: str) -> list[Span]:
    """Spans of ``text`` whose decoded contents hold a secret, at any depth.

    The worklist has one open layer for each depth; a layer's contents are
    decoded when their turn comes.
    """
    found: set[Span] = set()
    seen: set[bytes] = set()
    work = [_below(Layer(text, [0], [0], [len(text)]))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif (key := layer.digest()) not in seen:
            seen.add(key)
            for start, kind, end in secrets_in(layer.text):
                low, high = layer.origin(start, end)
                found.add((low, kind, high))
            work.append(_below(layer))
    return sorted(found)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_assign, n_access, n_hex, base_sha256, spans, n_decoded`` of every document.

    The counts and the digest are those of secrets in plain sight; ``spans``
    lists them with those found in decoded layers (``n_decoded`` more), as
    ``kind:start:end`` in code points of the text. A null text counts as
    empty. Other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text in batch["text"].to_pylist():
                plain = secrets_in(text or "")
                every = sorted({*plain, *secrets_below(text or "")})
                kinds = [kind for _, kind, _ in plain]
                rows.append((*map(kinds.count, range(3)), _listed(plain), _listed(every), len(every) - len(plain)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()])]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "n_assign", "n_access", "n_hex", "base", "spans", "n_decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base string, spans string, n_decoded bigint")
    return found.select(F.col("id").alias(id_col), "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_decoded")
