"""Quality rules kept as a ledger: measure once, judge by any policy later.

Every rule is evaluated once for each document. Its measurements and one bit for each failed rule
are stored. A policy is a named, versioned set of rules; applying one, or asking what a rule adds
to it, only compares bits and reads no text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50

#: Rules in the order of their bits, each as a condition on the measurements that a bad text meets.
RULES = {
    "too_few_words": f"n_words < {MIN_WORDS}",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 4 * n_lines",
    "shouting": "10 * n_exclamations > 3 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base-1", ("too_few_words", "repeated_words"))
STRICT = Policy("strict-1", tuple(RULES))


def _removed(text: Column, characters: str) -> Column:
    """How many of ``characters`` a text has."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeat_words(windows: Column) -> Column:
    """Words in windows of three that occur twice or more, from the hash of every window.

    Most texts repeat none, which their distinct windows show. For the others, sorting brings
    equal windows together; each then covers the words up to the next such window, three at most.
    """
    by_hash = F.sort_array(F.transform(
        windows, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))

    def repeated(found: Column) -> Column:
        return F.transform(found, lambda x, i: F.when(
            (x["hash"] == F.get(found, i - 1)["hash"]) | (x["hash"] == F.get(found, i + 1)["hash"]),
            x["at"]))

    # A one-element array binds a value once for the lambda that uses it twice.
    starts = F.transform(F.array(by_hash), lambda x: F.sort_array(F.array_compact(repeated(x))))[0]
    covered = F.transform(F.array(starts), lambda x: F.aggregate(
        F.transform(x, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(x, i + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, n: total + n))[0]
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def with_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each document as the struct ``doc``, with the struct ``ledger`` of its measurements.

    ``ledger`` has n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and
    n_exclamations (all long), and ``failures``, one bit for each failed rule. A word is a run of
    characters other than ASCII white space. A null or empty text measures 0 everywhere, which
    fails ``too_few_words`` alone. All rows and columns are kept, whatever their names.
    """
    body = F.coalesce(F.col("doc")[text], F.lit(""))
    trimmed = F.btrim("body", F.lit(SPACE))
    lines = F.filter(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))
    windows = F.when(F.size("words") < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(*(F.get(F.col("words"), i + k) for k in range(3)))))
    measured = (
        docs.select(F.struct("*").alias("doc")).withColumn("body", body)
        .withColumns({"words": words, "lines": lines}).withColumn("windows", windows)
        .select("doc", *(value.cast("long").alias(name) for name, value in {
            "n_words": F.size("words"),
            "word_chars": F.length(F.translate("body", SPACE, "")),
            "n_symbols": _removed(F.col("body"), SYMBOLS),
            "n_lines": F.size("lines"),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "n_repeat_words": _repeat_words(F.col("windows")),
            "n_exclamations": _removed(F.col("body"), "!"),
        }.items())))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, rule in enumerate(RULES.values())]
    failures = sum(bits[1:], bits[0]).alias("failures")
    ledger = F.struct(*measured.columns[1:], failures)
    # Filters on the ledger stay above the generator, which would else repeat all measuring.
    return measured.select("doc", F.explode(F.array(ledger)).alias("ledger"))


def passes(policy: Policy, failures: str | Column = "ledger.failures") -> Column:
    """Whether a document meets all rules of a policy."""
    column = F.col(failures) if isinstance(failures, str) else failures
    return column.bitwiseAND(F.lit(policy.mask)) == 0


def keep_good(docs: DataFrame, policy: Policy = STRICT, text: str = "text") -> DataFrame:
    """The documents that meet ``policy``, with their own columns."""
    return with_ledger(docs, text).where(passes(policy)).select("doc.*")


def ablation_report(ledger: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """For each rule of a policy: documents it fails, and those that no other rule would reject.

    Documents are first counted by their failure bits, so that few rows remain to compare.
    """
    failed = F.col("ledger.failures").bitwiseAND(F.lit(policy.mask))
    by_bits = ledger.groupBy(failed.alias("failed")).count()
    names = list(RULES)
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule))
                                         .cast("long").alias("bit")) for rule in policy.rules)))
    return (by_bits.withColumn("rule", rules)
            .groupBy(F.lit(policy.version).alias("version"), F.col("rule.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("rule.bit")) != 0,
                                         F.col("count"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("failed") == F.col("rule.bit"), F.col("count"))),
                            F.lit(0)).alias("n_only_this")))
