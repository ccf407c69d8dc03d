"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a training text. A text
is parsed against it greedily: each phrase is the longest match from where the last
phrase ended. A text needs few phrases against its own language and many against others,
so the language with the fewest phrases wins. Letters are matched as UTF-8 bytes, which
keeps the automata small for scripts with thousands of letters too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwell.llm.words import text_bytes, text_slices
from tickwell.sources.raw import table_path

UNDETERMINED = "und"
# Bounds of the training sample of each language: documents, characters of each, and bytes of them all.
SAMPLE_DOCUMENTS = 600
SAMPLE_CHARACTERS = 1000
SAMPLE_BYTES = 60_000
# Texts are parsed in pieces of so many bytes, all at once; a cut adds at most one phrase.
PIECE = 256
GAP, UNSEEN, FIRST_SEEN = 0, 1, 2  # symbols: between words, a byte not in the language's sample, the rest


def _letter_table() -> np.ndarray:
    """For each code point of the basic plane its lower-case letter, or 0."""
    table = np.zeros(0x10000, np.uint16)
    for point in range(0x10000):
        character = chr(point)
        if character.isalpha():
            lower = character.lower()
            table[point] = ord(lower) if len(lower) == 1 and ord(lower) < 0x10000 else point
    return table


_LETTERS: list[np.ndarray] = []


def letters(raw: bytes) -> np.ndarray:
    """The lower-case letter at each character of UTF-8 bytes, 0 elsewhere."""
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    points = np.frombuffer(raw.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    known = _LETTERS[0][np.minimum(points, 0xFFFF)]
    beyond = points > 0xFFFF  # letters beyond the basic plane are rare ones
    if beyond.any():
        known = known.copy()
        known[beyond] = [0xFFFF if chr(point).isalpha() else 0 for point in points[beyond]]
    return known


def letter_bytes(found: np.ndarray) -> np.ndarray:
    """The letters of ``letters`` in UTF-8, one zero byte for each other character."""
    return np.frombuffer(found.tobytes().decode("utf-16-le").encode(), np.uint8)


def automaton(symbols: list[int], width: int) -> np.ndarray:
    """The suffix automaton of a symbol string as a flat table for greedy parsing.

    Entry ``state + symbol`` (states are multiples of ``width``) is the next state, or the
    complement of the state after starting a new phrase with that symbol. The last symbol
    pads pieces: it leaves the state as it is.
    """
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in follow[at]:
            follow[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = follow[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and follow[at].get(symbol) == target:
                    follow[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    restart = np.zeros(width, np.int32)
    for symbol, state in follow[0].items():
        restart[symbol] = state * width
    table = np.tile(~restart, (len(follow), 1))
    states = np.repeat(np.arange(len(follow)), [len(edges) for edges in follow])
    edges = np.array([edge for edges in follow for edge in edges.items()], np.int64).reshape(-1, 2)
    table[states, edges[:, 0]] = edges[:, 1] * width
    table[:, width - 1] = np.arange(len(follow)) * width
    return table.ravel()


class CrossParser:
    """One automaton per language, each over the bytes of its own sample."""

    def __init__(self, samples: dict[str, list[str]]) -> None:
        self.languages = sorted(samples)
        self.symbols, self.tables = [], []
        for lang in self.languages:
            text = letter_bytes(letters(" ".join(samples[lang]).encode()))
            text = text[(text > 0) | (np.roll(text, 1) > 0)][:SAMPLE_BYTES]
            seen = np.unique(text[text > 0])
            symbols = np.full(257, UNSEEN, np.int32)
            symbols[0] = GAP
            symbols[seen] = np.arange(len(seen)) + FIRST_SEEN
            symbols[256] = len(seen) + FIRST_SEEN  # pads pieces
            self.symbols.append(symbols)
            self.tables.append(automaton(symbols[text].tolist(), len(seen) + FIRST_SEEN + 1))

    def phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Letters per text, and phrases per text and language."""
        raw, bounds = text_bytes(texts)
        bounds = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[bounds]  # in characters
        found = letters(raw.tobytes())
        counts = np.concatenate([[0], np.cumsum(found > 0)])
        n_letters = counts[bounds[1:]] - counts[bounds[:-1]]
        written = letter_bytes(found)
        bounds = np.append(np.flatnonzero((written & 0xC0) != 0x80), len(written))[bounds]
        pieces = -(-np.diff(bounds) // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        order = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = bounds[:-1][owner] + order * PIECE + np.arange(PIECE)[:, None]
        steps = np.append(written.astype(np.int16), 256)[np.where(at < bounds[1:][owner], at, len(written))]
        total = np.zeros((len(texts), len(self.languages)), np.int64)
        for i, (own, table) in enumerate(zip(self.symbols, self.tables)):
            state = np.zeros(len(owner), np.int32)
            cuts = np.zeros(len(owner), np.int32)
            for place, symbols in enumerate(own[steps]):
                state += symbols
                state = table[state]
                broken = state >> 31
                if place:  # before the first byte there is no phrase to end
                    cuts -= broken
                state ^= broken
            total[:, i] = np.bincount(owner, cuts + 1, len(texts))
        return n_letters, total

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and by what share it needs fewer phrases than the next one."""
        n_letters, total = self.phrases(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        ranked = np.sort(total, axis=1)
        second = ranked[:, 1] if len(self.languages) > 1 else 2 * ranked[:, 0]
        lead = np.where(n_letters > 0, 1 - ranked[:, 0] / np.maximum(second, 1), 0.0)
        best = np.where(n_letters > 0, total.argmin(axis=1), -1)
        return [self.languages[i] if i >= 0 else UNDETERMINED for i in best], np.clip(lead, 0, 1)


def train(labelled: DataFrame) -> CrossParser:
    """Automata from (doc_id, text, lang) rows: for each language a bounded sample of documents of any length."""
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    usable = labelled.filter(F.col("lang").isNotNull() & (F.col("text") != ""))
    cut = usable.select("doc_id", "lang", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"))
    rows = cut.withColumn("rank", F.row_number().over(by_hash)).filter(F.col("rank") <= SAMPLE_DOCUMENTS).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda row: (row["lang"], row["rank"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    return CrossParser(samples)


def identify_languages(docs: DataFrame, parser: CrossParser) -> DataFrame:
    """(doc_id, lang_pred, score) of every document; ``und`` with score 0 where a text has no letter or is NULL."""
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                langs, score = shared.value.predict(batch.column(1).slice(start, stop - start))
                ids = batch.column(0).slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([ids, pa.array(langs, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(parse, "doc_id long, lang_pred string, score double")


def run_language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predicted = identify_languages(docs, train(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
