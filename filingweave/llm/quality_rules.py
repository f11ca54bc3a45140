"""Document quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores the measurements
and one ``failed`` bit per rule, so that policies (sets of rules, versioned by
name) are applied, compared and ablated afterwards with bitwise operations,
without reading the texts again.

Words are runs of characters other than space, tab and line breaks
(``[^\\x20\\x09-\\x0D]+``); lines end at ``\\n``. A null text has no words, as an
empty one. Rows are judged one by one: repeated rows get equal results, and an
empty table gives an empty ledger. Only the named columns are read, so other
columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words")

#: Rule name -> SQL condition under which a document fails it. The position is the rule's bit,
#: so rules are only ever appended. Products instead of quotients: no document divides by zero.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "no_words": "n_words = 0",
    "short_and_monotonous": "n_words < 50 AND 100 * n_distinct_words < 45 * n_words",
    "long_and_repeated": "n_words >= 50 AND 100 * n_repeat_words > 50 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named set of rules that a document must pass."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base-1", ("too_few_words", "repeated_phrases"))
#: For training text: short documents fail as well.
STRICT = Policy("strict-1", (*BASE.rules, "many_symbols", "word_length", "repeated_lines"))
#: For corpora in which short but ordinary documents are welcome.
SHORT_ALLOWED = Policy("short-allowed-1", (
    "no_words", "short_and_monotonous", "long_and_repeated", "many_symbols", "word_length", "repeated_lines"))


def _repeated_words(words: Column, windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more. ``windows``: a hash per position."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(found: Column) -> Column:
        twice = F.filter(found, lambda x, k: x["h"].eqNullSafe(F.get(found, k - 1)["h"])
                         | x["h"].eqNullSafe(F.get(found, k + 1)["h"]))
        return F.array_sort(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    # A one-element array names an intermediate result, so that it is computed once.
    once = F.transform(F.array(placed), starts)
    count = F.get(F.transform(once, covered), F.lit(0))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(F.lit(0).cast("long"))


def ledger(docs: DataFrame, keys: Iterable[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keys``, the measurements and ``failed``: a long with the bit of each rule that the document fails."""
    keys = list(keys)
    raw = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        *keys, F.array_remove(F.split(raw, BLANK, -1), "").alias("_words"),
        F.filter(F.split(raw, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    words = F.col("_words")
    hashed = split.select(
        *keys, "_words", "_lines", F.array_join(words, "").alias("_joined"),
        F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
                    lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW)))).alias("_windows"))
    measured = hashed.select(
        *keys,
        F.size("_words").cast("long").alias("n_words"),
        F.length("_joined").cast("long").alias("word_chars"),
        (F.length("_joined") - F.length(F.regexp_replace("_joined", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words"), F.col("_windows")).alias("n_repeat_words"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"))
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
            for k, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` contributes: ``rule, n_failed, n_only``.

    ``n_only`` documents fail this rule alone and would be kept without it. The
    ledger is first counted by its bits, so each rule looks at a few rows.
    """
    combos = rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << list(RULES).index(name)).cast("long").alias("bit"))
                      for name in policy.rules))
    each = combos.select("bits", "count", F.inline(rules))
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_only"))


def keep_passing(docs: DataFrame, policy: Policy, text: str = "text") -> DataFrame:
    """The documents that pass ``policy``, with all their columns."""
    whole = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    # A filter would be pushed below the measurements and repeat them; a generator stays above.
    kept = ledger(whole, ("row",)).select(F.explode(F.when(passes(policy), F.array("row"))).alias("row"))
    return kept.select("row.*")
