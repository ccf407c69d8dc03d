"""Packing of tokenized documents into training sequences of several context lengths.

Every task packs its own documents, so no tokens are shuffled. A document first fills
whole windows of the longest length. What is left of it is routed to the tier of the
shortest context length that holds it. Each tier is then packed into windows of its own
length, from the longest down: a piece opens a window, and its gap is filled from the
shorter tiers, largest fit first, the last piece being cut when that saves padding.
Sequences are dealt to step groups so that the attention work of the groups is even.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tickwell.llm.words import text_slices
from tickwell.sources.raw import table_path

# Context lengths to pack for: powers of two, so that full windows need no padding.
TIERS = (256, 512, 1024, 2048)
LONGEST = TIERS[-1]
STEP_SEQUENCES = 16
END_OF_TEXT = 1
# How the vocabulary's byte-level encoding splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Remainders held in a task before they are packed.
WAITING_PIECES = 20_000

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context_length int, step_group long"
)

# Encoded words that a task keeps at hand; beyond it starts afresh.
KNOWN_WORDS = 1_000_000

Piece = tuple[int, int, int]  # length, document index, start in the document


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens and their ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def read_added_tokens(path: str) -> dict[str, int]:
    """The tokens that the tokenizer file beside a vocabulary file adds to it, such as ``<|endoftext|>``."""
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class WordEncoder(dict):
    """Token ids of texts, as bytes of 32-bit integers, keeping the ids of words met before.

    No token spans the start of a single space between words, so the words of a text,
    each with the space before it, can be encoded one by one. Texts that hold an added
    token are encoded whole, and each such token gets its own id.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]) -> None:
        super().__init__()
        self.added = tuple(added)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = self[word] = self.encode(" " + word)
        return ids

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text and the end token."""
        if any(token in text for token in self.added):
            found = array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        elif "  " in text or text.endswith(" "):  # a run of white space is split by what follows it
            found = self.encode(text)
        else:
            first, *words = text.split(" ")
            found = self.encode(first) + b"".join(map(self.__getitem__, words))
        return np.frombuffer(found + END_OF_TEXT.to_bytes(4, "little"), "<u4")


def fill_windows(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> Iterator[list[Piece]]:
    """Full windows of the tiers' context lengths, and last a window's worth of tokens in windows of powers of two.

    Each piece waits in the tier of the shortest context length that holds it, and none is longer
    than the last one. Gaps are filled with whole shorter pieces while one fits; then the shortest
    piece left is cut. All tokens end up in exactly one window.
    """
    waiting: list[list[Piece]] = [[] for _ in tiers]
    for piece in pieces:
        waiting[bisect_left(tiers, piece[0])].append(piece)
    for tier in waiting:
        tier.sort()

    def largest(room: int) -> Piece | None:
        for tier in reversed(waiting[: bisect_left(tiers, room) + 1]):
            at = bisect_right(tier, (room, 1 << 62, 0))
            if at:
                return tier.pop(at - 1)
        return None

    def cut(room: int) -> Piece | None:
        for tier in waiting:
            if tier:
                length, doc, start = tier.pop(0)
                rest = (length - room, doc, start + room)
                insort(waiting[bisect_left(tiers, rest[0])], rest)
                return room, doc, start
        return None

    for size, tier in zip(reversed(tiers), reversed(waiting)):
        while tier:
            window = [tier.pop()]
            room = size - window[0][0]
            while room and (piece := largest(room) or cut(room)):
                window.append(piece)
                room -= piece[0]
            yield from power_of_two_windows(window) if room else [window]


def power_of_two_windows(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a last, partly filled window into full windows of powers of two, longest first."""
    left = sum(piece[0] for piece in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        window = []
        while room:
            length, doc, start = pieces.pop()
            taken = min(length, room)
            window.append((taken, doc, start))
            if taken < length:
                pieces.append((length - taken, doc, start + taken))
            room -= taken
        yield window


def step_groups(costs: np.ndarray, size: int = STEP_SEQUENCES) -> np.ndarray:
    """Deal sequences to groups of ``size`` back and forth by falling cost, so that group costs are even."""
    groups = -(-len(costs) // size)
    turn = np.arange(len(costs))
    place, lap = turn % groups, turn // groups
    out = np.empty(len(costs), np.int64)
    out[np.argsort(-costs, kind="stable")] = np.where(lap % 2, groups - 1 - place, place)
    return out


class _Packer:
    """Packs the documents of one task."""

    def __init__(self, encoder: WordEncoder, partition: int) -> None:
        self.encoder = encoder
        self.next_sequence = self.next_group = partition << 33
        self.clear()

    def clear(self) -> None:
        self.ids: list[np.ndarray] = []
        self.doc_ids: list[int | None] = []
        self.whole: list[list[Piece]] = []
        self.rest: list[Piece] = []

    def add(self, doc_id: int | None, text: str | None) -> None:
        ids = self.encoder.ids(text or "")
        doc, cut = len(self.ids), len(ids) - len(ids) % LONGEST
        self.ids.append(ids)
        self.doc_ids.append(doc_id)
        self.whole += [[(LONGEST, doc, start)] for start in range(0, cut, LONGEST)]
        if cut < len(ids):
            self.rest.append((len(ids) - cut, doc, cut))

    def packed(self) -> pa.RecordBatch:
        """The pieces of all documents added since the last call."""
        windows = self.whole + list(fill_windows(self.rest))
        costs = np.array([sum(piece[0] ** 2 for piece in window) for window in windows], np.int64)
        groups = self.next_group + step_groups(costs) if windows else costs
        rows = []
        for i, window in enumerate(windows):
            at, total = 0, sum(piece[0] for piece in window)
            for length, doc, start in window:
                ids = self.ids[doc]
                crc = zlib.crc32(ids[start : start + length])
                rows.append((self.doc_ids[doc], start, length, crc, len(ids), self.next_sequence + i, at, total, groups[i]))
                at += length
        self.next_sequence += len(windows)
        self.next_group += len(windows)
        self.clear()
        kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)


def pack_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """One row per piece of a document's tokens: where it starts, its length and its place in a sequence.

    ``vocabulary`` is a byte-level rank file with its tokenizer file beside it, both read on the driver. A NULL text counts as
    empty and keeps its end token; repeated rows are packed each for itself. Sequence
    ids depend on the order of rows in the input's partitions, so the input should be
    a stored table, whose partitions read the same again when a task is repeated.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    added = read_added_tokens(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(WordEncoder(ranks.value, added), TaskContext.get().partitionId())
        held = 0
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                for doc_id, body in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    packer.add(doc_id, body)
                held += part.nbytes
                if len(packer.rest) >= WAITING_PIECES or held > 1 << 24:
                    yield packer.packed()
                    held = 0
        yield packer.packed()

    return docs.select(docs["doc_id"].cast("long"), docs[text]).mapInArrow(pack, SCHEMA)


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 2048 tokens."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
