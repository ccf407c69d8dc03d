"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space between words; a word is a maximal run of other characters.
WORD_GAP = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The words of a text in order; NULL has none."""
    return F.coalesce(F.array_remove(F.split(text, WORD_GAP, -1), ""), F.array().cast("array<string>"))


def count_characters(text: Column, character_class: str) -> Column:
    """How many characters of a text a regular-expression class such as ``[#*]`` holds; 0 for NULL."""
    others = f"[^{character_class[1:]}" if character_class[1] != "^" else f"[{character_class[2:]}"
    return F.coalesce(F.length(F.regexp_replace(text, f"{others}+", "")), F.lit(0)).cast("long")


def text_lines(text: Column) -> Column:
    """The lines of a text that hold a word; NULL has none."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_CHARACTER))
    return F.coalesce(lines, F.array().cast("array<string>"))


def word_windows(words: Column, length: int) -> Column:
    """A 64-bit hash of every run of ``length`` consecutive words."""

    def windows(keys: Column) -> Column:
        return F.slice(
            F.transform(keys, lambda key, i: F.xxhash64(key, *[F.get(keys, i + n) for n in range(1, length)])),
            F.lit(1),
            F.greatest(F.size(keys) - (length - 1), F.lit(0)),
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), windows)


def repeated_window_words(windows: Column, length: int) -> Column:
    """How many words lie in a window that occurs at least twice, given word_windows as a column.

    Texts without a repeated window, the usual case, are settled by one distinct count;
    the others sort their windows to find the repeated ones, so the cost stays n log n
    for texts of any length.
    """
    placed = F.sort_array(F.transform(windows, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
    repeats = let(
        placed,
        lambda s: F.filter(
            s,
            lambda w, i: F.coalesce(w["key"] == F.get(s, i - 1)["key"], F.lit(False))
            | F.coalesce(w["key"] == F.get(s, i + 1)["key"], F.lit(False)),
        ),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeats, lambda w: w["at"])),
        F.struct(F.lit(-length).alias("last"), F.lit(0).alias("words")),
        lambda seen, at: F.struct(
            at.alias("last"), (seen["words"] + F.least(F.lit(length), at - seen["last"])).alias("words")
        ),
        lambda seen: seen["words"],
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered).cast("long")
