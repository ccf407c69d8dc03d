"""Document quality rules kept as a ledger of failure bits.

Every rule is judged once per document. The ledger keeps the measurements and one
failure bit per rule, so policies (sets of rules, under a version name) are applied,
changed and compared later by bitwise arithmetic without reading a text again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.llm.columns import count_characters, repeated_window_words, split_words, text_lines, word_windows
from tickwell.sources.raw import table_path

# Common English insults; learn_insults adds the words of other languages from labelled documents.
INSULTS = (
    "clown", "disgusting", "dumb", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "ugly", "worthless",
)
# A word is an insult if at least so many toxic documents hold it, and so many for each other document that does.
TOXIC_DOCUMENTS, TOXIC_PER_OTHER = 3, 4
# Words are learned from at most so many labelled documents, which bounds the list at any size of the corpus.
LABELLED_DOCUMENTS = 20_000

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_insults",
)


@dataclass(frozen=True)
class Rule:
    """A named test over the measurements; ``fails`` builds the condition that marks a failure."""

    name: str
    fails: Callable[[], Column]


RULES = (
    Rule("few_words", lambda: F.col("n_words") < 10),
    Rule("repeated_passages", lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    Rule("symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule("repeated_lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    Rule("shouting", lambda: 5 * F.col("n_capitals") > 2 * F.col("word_chars")),
    Rule("insults", lambda: F.col("n_insults") >= 2),
)

# A policy names the rules that reject a document. Add a version instead of changing one.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "v1": tuple(rule.name for rule in RULES),
}


def bare_words(text: Column) -> Column:
    """The lower-case runs of letters and digits of a text."""
    return F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", -1)


def learn_insults(docs: DataFrame, labels: DataFrame, text: str = "text") -> tuple[str, ...]:
    """INSULTS and the words typical of toxic documents, whatever their language.

    ``labels`` has (doc_id, toxic), toxic being 1 or 0; documents without a label are ignored.
    At most LABELLED_DOCUMENTS labels, drawn by hash, are used. They are sent to the texts as two bits a
    document, 64 documents a row, so that no text is shuffled.
    """
    labels = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(LABELLED_DOCUMENTS)
    block, bit = F.shiftright(F.col("doc_id").cast("long"), 6), F.expr("shiftleft(1L, cast(pmod(doc_id, 64) as int))")
    marked = lambda toxic: F.coalesce(F.bit_or(F.when(F.col("toxic") == toxic, bit)), F.lit(0).cast("long"))
    blocks = labels.groupBy(block.alias("_block")).agg(marked(1).alias("_toxic"), marked(0).alias("_other"))
    placed = docs.select(block.alias("_block"), bit.alias("_bit"), F.col(text).alias("_text")).join(F.broadcast(blocks), "_block")
    is_toxic, is_other = (F.col(name).bitwiseAND(F.col("_bit")) != 0 for name in ("_toxic", "_other"))
    labelled = placed.filter(is_toxic | is_other).select(is_toxic.alias("toxic"), "_text")
    held = labelled.select("toxic", F.explode(F.array_distinct(bare_words(F.col("_text")))).alias("word"))
    counts = held.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other"))
    typical = (F.col("toxic") >= TOXIC_DOCUMENTS) & (F.col("toxic") >= TOXIC_PER_OTHER * F.col("other")) & (F.col("word") != "")
    return tuple(sorted({*INSULTS, *(row["word"] for row in counts.filter(typical).select("word").collect())}))


def measure(docs: DataFrame, text: str = "text", insults: Sequence[str] = INSULTS) -> DataFrame:
    """``docs`` with the columns of MEASURES, all bigint and 0 for a NULL text.

    ``n_insults`` counts the distinct listed words found, in any case. Existing columns of those names are replaced.
    """
    body = F.col(text)
    insulting = F.array_distinct(F.filter(bare_words(body), lambda word: word.isin(*insults)))
    listed = docs.withColumns({"_words": split_words(body), "_lines": text_lines(body)})
    listed = listed.withColumn("_windows", word_windows(F.col("_words"), 5))
    return listed.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": count_characters(body, "[#*$%&|<>]"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_window_words(F.col("_windows"), 5),
            "n_lines": F.size("_lines").cast("long"),
            "n_capitals": count_characters(body, r"[\p{Lu}]"),
            "n_insults": F.coalesce(F.array_size(insulting), F.lit(0)).cast("long"),
        }
    ).drop("_words", "_lines", "_windows")


def ledger(measured: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``measured`` with ``failures``: bit i is set where rule i fails."""
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(rule.fails(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failures", bits)


def policy_mask(policy: str, policies: Mapping[str, Sequence[str]] = POLICIES, rules: Sequence[Rule] = RULES) -> int:
    """The failure bits that reject a document under a policy."""
    at = {rule.name: i for i, rule in enumerate(rules)}
    return sum(1 << at[name] for name in set(policies[policy]))


def passes(policy: str, policies: Mapping[str, Sequence[str]] = POLICIES, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, policies, rules)).cast("long")) == 0


def ablations(
    book: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Per policy and rule: documents the rule fails, and those that only this rule rejects.

    Works on the counts of distinct failure patterns, at most 2 ** len(rules) rows.
    """
    patterns = book.groupBy("failures").agg(F.count(F.lit(1)).alias("documents"))
    terms = F.array(
        *[
            F.struct(
                F.lit(policy).alias("policy"),
                F.lit(rule.name).alias("rule"),
                F.lit(1 << i).cast("long").alias("bit"),
                F.lit(policy_mask(policy, policies, rules)).cast("long").alias("mask"),
            )
            for policy, names in policies.items()
            for i, rule in enumerate(rules)
            if rule.name in names
        ]
    )
    rows = patterns.select("failures", "documents", F.inline(terms))
    hit = F.col("failures").bitwiseAND(F.col("mask"))
    failed = F.when(hit.bitwiseAND(F.col("bit")) != 0, F.col("documents")).otherwise(0)
    alone = F.when(hit == F.col("bit"), F.col("documents")).otherwise(0)
    return rows.groupBy("policy", "rule").agg(F.sum(failed).alias("failed"), F.sum(alone).alias("rejected_alone"))


def keep_passing(docs: DataFrame, policy: str = "v1", insults: Sequence[str] = INSULTS) -> DataFrame:
    """The documents that pass a policy, with their own columns; a NULL text has no words and fails ``few_words``."""
    names = docs.columns
    boxed = docs.select(F.struct(*[docs[name] for name in names]).alias("row"), docs["text"].alias("text"))
    return ledger(measure(boxed, insults=insults)).filter(passes(policy)).select("row.*")


def run_quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule ledger of every document, with the verdicts of the base policy and the current one."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    insults = learn_insults(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    book = ledger(measure(docs, insults=insults)).drop("text")
    return book.withColumns({"base_failed": ~passes("base"), "kept": passes("v1")})
