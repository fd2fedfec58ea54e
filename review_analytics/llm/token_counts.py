"""Token counts of texts by a byte-pair-encoding vocabulary compiled to a finite-state transducer.

Reading one more byte of a word changes the last token of the part read so
far, and with it the number of tokens. Which tokens can end there depends only
on the longest part read that begins some token, and on the last tokens along
it. Those make the transducer's states; each transition says by how much the
number of tokens changes. States are compiled when a text first needs them.

A token may follow another only if no merge across their border would have
come before the merges that made the two. The tokens of a word are the one
sequence in which every neighbour may follow the last.

White space always parts tokens. So a chunk of text stands for a map of
states: what it has before its first white space completes the word that it
finds open, the words between add a fixed count, and the rest opens a new word.
Such maps are composed pairwise, in any grouping, which keeps a very long text
from being taken apart at once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_analytics.llm.text import slices
from review_analytics.sources.files import resolve

#: Characters of a chunk of text.
CHUNK_CHARS = 1 << 18
#: Words, and transducer states, that a worker remembers before it starts afresh.
HELD_WORDS, HELD_STATES = 400_000, 300_000

WORD_END = "</w>"
NOT_SPACE = re.compile("[\x1c-\x1f]")  # white space to str.split, but not in Unicode
SPACES = regex.compile(r"\p{White_Space}+")


class State(NamedTuple):
    """The longest part read that begins a token, and the last token and count at each place along it."""

    part: tuple[str, ...]
    last: tuple[str, ...]
    count: tuple[int, ...]


START = State((), ("",), (0,))


class Node(dict):
    """The compiled transitions of a state: by symbol, the next node and the change in the number of tokens."""

    __slots__ = ("state",)

    def __init__(self, state: State):
        self.state = state


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}
    return [hidden.get(b, chr(b)) for b in range(256)]


class Transducer:
    """Counts tokens as the vocabulary in a ``tokenizers`` JSON file does (BPE with word ends, lower case)."""

    def __init__(self, config: str):
        settings = json.loads(config)
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.pieces = regex.compile(pattern)
        special = [t["content"] for t in settings["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        self.rank = {tuple(pair): i for i, pair in enumerate(settings["model"]["merges"])}
        self.made_of = {a + b: (a, b, i) for (a, b), i in self.rank.items()}
        self.symbols = byte_symbols()
        self.begins = self._beginnings()
        self.sound: dict[str, bool] = {}
        self.nodes: dict[State, Node] = {}
        self.start = Node(START)
        self.words: dict[str, int] = {}
        self.counted: dict[str, int] = {}

    def _beginnings(self) -> set[str]:
        """Every proper beginning of a token."""
        return {token[:i] for token in self.made_of for i in range(1, len(token.removesuffix(WORD_END)) + token.endswith(WORD_END))}

    def _apart(self, left: str, right: str, before: int) -> bool:
        """Whether no merge of rank below ``before`` joins the two at their border while they are built."""
        limit = before
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            a, b = self.made_of.get(left), self.made_of.get(right)
            if a and (not b or a[2] > b[2]):  # undo the later merge
                left, limit = a[1], a[2]
            elif b:
                right, limit = b[0], b[2] + 1  # of equal merges the left one comes first
            else:
                return True

    def _is_token(self, text: str) -> bool:
        """Whether the text is a token that its own letters merge into."""
        if len(text.removesuffix(WORD_END)) == 1:
            return True
        if text not in self.sound:
            made = self.made_of.get(text)
            self.sound[text] = bool(made) and self._is_token(made[0]) and self._is_token(made[1]) and self._apart(*made)
        return self.sound[text]

    def _move(self, node: Node, symbol: str) -> tuple[Node, int]:
        """Compile the transition of ``node`` by ``symbol``."""
        part, last, count = node.state
        for i in range(len(part) + 1):
            token = "".join(part[i:]) + symbol
            if self._is_token(token) and (not last[i] or self._apart(last[i], token, len(self.rank))):
                break
        change = count[i] + 1
        part, last, count = (*part, symbol), (*last, token), (*(c - change for c in count), 0)
        keep = next((k for k in range(len(part)) if "".join(part[k:]) in self.begins), len(part))
        state = State(part[keep:], last[keep:], count[keep:])
        after = self.nodes.get(state)
        if after is None:
            if len(self.nodes) >= HELD_STATES:
                self.nodes.clear()
                self.start = Node(START)
            after = self.nodes[state] = Node(state)
        node[symbol] = after, change
        return after, change

    def piece(self, piece: str) -> int:
        """Tokens of one piece between the borders that the vocabulary sets."""
        total = self.counted.get(piece)
        if total is not None:
            return total
        node, total = self.start, 0
        shown = [self.symbols[b] for b in piece.encode()]
        shown[-1] += WORD_END
        for symbol in shown:
            node, change = node.get(symbol) or self._move(node, symbol)
            total += change
        if len(self.counted) >= HELD_WORDS:
            self.counted.clear()
        self.counted[piece] = total
        return total

    def word(self, word: str) -> int:
        """Tokens of text without white space."""
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= HELD_WORDS:
                self.words.clear()
            plain = self.special.split(word)
            found = len(plain) - 1
            for part in plain:
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += sum(map(self.piece, self.pieces.findall(part)))
            self.words[word] = found
        return found

    def chunk(self, text: str) -> Chunk:
        words = SPACES.split(text) if NOT_SPACE.search(text) else f".{text}.".split()
        if not NOT_SPACE.search(text):
            words[0], words[-1] = words[0][1:], words[-1][:-1] if len(words) > 1 else words[0][1:-1]
        if len(words) == 1:
            return Chunk(words[0], None, "")
        return Chunk(words[0], sum(map(self.word, words[1:-1])), words[-1])

    def compose(self, a: Chunk, b: Chunk) -> Chunk:
        """The map of two neighbouring chunks together."""
        if a.count is None:
            return b._replace(head=a.head + b.head)
        if b.count is None:
            return a._replace(tail=a.tail + b.head)
        return Chunk(a.head, a.count + self.word(a.tail + b.head) + b.count, b.tail)

    def tokens(self, text: str) -> int:
        """Tokens of a whole text."""
        chunks = [self.chunk(text[i : i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)] or [Chunk("", None, "")]
        while len(chunks) > 1:
            pairs = [self.compose(a, b) for a, b in zip(chunks[::2], chunks[1::2])]
            chunks = pairs + chunks[2 * len(pairs) :]
        head, count, tail = chunks[0]
        return self.word(head) + self.word(tail) + (count or 0)


class Chunk(NamedTuple):
    """What a chunk does to an open word: ends it with ``head``, counts, and opens ``tail``; no count, no white space."""

    head: str
    count: int | None
    tail: str


_compiled: dict[int, Transducer] = {}


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048) -> DataFrame:
    """``<id_col>, n_bytes, n_tokens, over_limit`` of every document, by the vocabulary in the file at ``vocabulary``.

    No begin or end tokens are added; a special token written out in a text
    counts as one. A null text counts as empty. Other columns are not read.
    """
    filesystem, path = resolve(vocabulary)
    with filesystem.open_input_stream(path) as file:
        config = docs.sparkSession.sparkContext.broadcast(file.read().decode())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = config.id if hasattr(config, "id") else hash(config.value)
        if key not in _compiled:
            _compiled.clear()
            _compiled[key] = Transducer(config.value)
        transducer = _compiled[key]
        for batch in slices(batches, "text"):
            counts = [transducer.tokens(t or "") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    rows = docs.select(F.col(id_col).alias("id"), size.alias("n_bytes"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(scan, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
