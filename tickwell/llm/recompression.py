"""Names for substrings of word sequences, by recompression.

Round by round, runs of one word and then pairs of neighbouring symbols are replaced by
new symbols. Which pairs merge depends only on the symbols themselves: a symbol that a
round's hash puts on the left side takes the next one if that is on the right side. New
names are hashes of what they replace, so every task of every job gives equal content
the same name. Equal substrings therefore get equal symbols, except near their ends,
where the surroundings have a say; ``since`` and ``until`` bound the words that do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickwell.llm.words import Words, mix

ROUNDS = 3
_FAR = np.int64(1) << 40


@dataclass
class Symbols:
    """Symbols in text order; word positions count through all texts."""

    name: np.ndarray  # hash of the content
    text: np.ndarray  # index of the text
    since: np.ndarray  # the symbol exists wherever words since..until occur
    until: np.ndarray


def _merged_runs(words: Words) -> Symbols:
    """One symbol per run of an equal word. A run depends on the words that end it."""
    text, at = words.owner(), np.arange(len(words.key))
    same_text = text[1:] == text[:-1]
    opens = np.concatenate([[True], ~((words.key[1:] == words.key[:-1]) & same_text)])[: len(at)]
    begin = np.flatnonzero(opens)
    end = np.append(begin[1:], len(at))[: len(begin)]
    name = mix(words.key[begin] + (end - begin).astype(np.uint64))
    # A run at the edge of its text has no word there to end it, which no other place can repeat.
    first, last = words.first[text[begin]], words.first[text[begin] + 1]
    return Symbols(name, text[begin], np.where(begin > first, begin - 1, -_FAR), np.where(end < last, end + 1, _FAR))


def _merged_pairs(s: Symbols, round_number: int) -> Symbols:
    right_side = mix(s.name + np.uint64(round_number)) >> np.uint64(63) > 0
    joined = np.zeros(len(s.name), bool)  # takes the next symbol
    joined[:-1] = ~right_side[:-1] & right_side[1:] & (s.text[1:] == s.text[:-1])
    taken = np.zeros(len(s.name), bool)
    taken[1:] = joined[:-1]
    following, before = np.append(s.name[1:], np.uint64(0)), s.text[1:] == s.text[:-1]
    # A symbol stays single because of the neighbour that did not fit; at the edge of a text there is none.
    next_until = np.append(np.where(before, s.until[1:], _FAR), _FAR)[: len(s.name)]
    previous_since = np.concatenate([[-_FAR], np.where(before, s.since[:-1], -_FAR)])[: len(s.name)]
    name = np.where(joined, mix(s.name * np.uint64(3) + following), s.name)
    since = np.where(joined | ~right_side, s.since, np.minimum(s.since, previous_since))
    until = np.where(~right_side, np.maximum(s.until, next_until), s.until)
    kept = ~taken
    return Symbols(name[kept], s.text[kept], since[kept], until[kept])


def recompress(words: Words, rounds: int = ROUNDS) -> Symbols:
    """The symbols of all texts after so many rounds of pair merging."""
    symbols = _merged_runs(words)
    for i in range(rounds):
        symbols = _merged_pairs(symbols, i)
    return symbols


def window_names(symbols: Symbols, n_words: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` words a name that recurs wherever the window does, and whether it has one.

    Of the symbols that depend on words of the window alone, the smallest name is taken,
    so that neighbouring windows mostly share theirs.
    """
    none = np.uint64(2**64 - 1)
    out = np.full(max(0, n_words - length + 1), none)
    usable = symbols.until - symbols.since <= length
    since, until, name = symbols.since[usable], symbols.until[usable], symbols.name[usable]
    for back in range(length):
        start = until - length + back
        fits = (start >= 0) & (start <= since) & (start < len(out))
        np.minimum.at(out, start[fits], name[fits])
    return out, out != none
