"""Texts rearranged for learning to fill in the middle.

Most texts are cut at two places drawn from their doc_id, and the middle is moved behind
the rest, with a marker before each part. Cuts fall between characters: a compressed set
of a text's character boundaries turns the drawn character numbers into byte offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.llm.boundaries import CharacterBoundaries
from tickwell.llm.words import text_slices
from tickwell.sources.raw import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
# Percentages: texts that are rearranged, and those of them that show the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20

ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def draw(number: int, seed: int = SEED) -> Column:
    """The ``number``-th random integer below 2 ** 32 of a row, fixed by its doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def arrangement(text: Column, seed: int = SEED) -> Column:
    """``plain`` for texts that stay, ``spm`` (suffix first) or ``psm`` (prefix first) for the others."""
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    stays = (text == "") | marked | (draw(3, seed) % 100 >= REARRANGED)
    return F.when(stays, "plain").when(draw(4, seed) % 100 < SUFFIX_FIRST, "spm").otherwise("psm")


def rearrange(text: bytes, form: str, first: int, second: int) -> tuple[int, int | None, int | None, bytes]:
    """Characters of the text, of its prefix and of its middle, and the rearranged text."""
    characters = CharacterBoundaries(text)
    n = len(characters)
    if form == "plain":
        return n, None, None, text
    low, high = sorted((first % (n + 1), second % (n + 1)))
    begin, end = characters.offset(low), characters.offset(high)
    prefix, middle, suffix = PREFIX.encode() + text[:begin], MIDDLE.encode() + text[begin:end], SUFFIX.encode() + text[end:]
    return n, low, high - low, (prefix + suffix if form == "psm" else suffix + prefix) + middle


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) per document; lengths are in characters.

    Empty texts and those that hold a marker stay plain, with NULL part lengths; a NULL text is
    an empty one. Rows that repeat a doc_id draw the same numbers; those without one share theirs.
    """

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split(" ")[0] for field in ARRANGED.split(", ")]
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                ids, texts, forms, *draws = batch.slice(start, stop - start).columns
                values = zip(texts.cast(pa.binary()).to_pylist(), forms.to_pylist(), *(column.to_pylist() for column in draws))
                n, prefix, middle, output = zip(*(rearrange(*row) for row in values))
                counts = [pa.array(column, pa.int64()) for column in (n, prefix, middle)]
                columns = [ids, counts[0], forms, *counts[1:], pa.array(output, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    planned = texts.select("doc_id", "text", arrangement(F.col("text"), seed), draw(1, seed), draw(2, seed))
    return planned.mapInArrow(arrange, ARRANGED)


def restored_text(output: Column, form: Column) -> Column:
    """The text from which fill_in_middle made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # the first one is empty
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def run_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text restored from it."""
    arranged = fill_in_middle(spark.read.parquet(table_path(tables_dir, "documents")))
    return arranged.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


FILL_IN_MIDDLE_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
           list_transform([1, 9, 17, 25], lambda first: ('0x' || substr(sha256('1:' || doc_id), first, 8))::BIGINT) AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
),
parts AS (
    SELECT *, '<P>' || substr(text, 1, low) AS prefix, '<M>' || substr(text, low + 1, high - low) AS middle,
           '<S>' || substr(text, high + 1) AS suffix
    FROM cut
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN low END AS prefix_chars, CASE WHEN form <> 'plain' THEN high - low END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN prefix || suffix || middle ELSE suffix || prefix || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""
