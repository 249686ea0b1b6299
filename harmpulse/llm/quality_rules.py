"""Rule-based quality filter kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one number whose bits say which rules failed. Policies, each with a version
name, are then only bit masks: applying another one, or asking what a rule
contributes, reads the ledger and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmpulse.llm.spans import settled

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5


#: The rules by name, in the order of their bits, as SQL conditions over the measurements: a document fails where one holds.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines AND n_dup_lines >= 3",
    "shouting": "n_upper > 0.4 * n_letters AND n_letters >= 20",
    "exclamations": "n_exclamations > 0.1 * n_words AND n_exclamations >= 4",
    "stuttering": "n_stutters > 0.3 * n_words",
    "no_letters": "n_letters < 0.5 * word_chars",
    "word_length": "NOT word_chars BETWEEN 2 * n_words AND 15 * n_words",
}

#: What the ledger holds beside the failure bits.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_letters", "n_upper", "n_exclamations", "n_stutters", "n_repeat_words"]


@dataclass(frozen=True)
class Policy:
    """A named choice of rules; a document is rejected if it fails any of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


#: What every policy includes: too short, or too much of the text is repeated.
BASE = Policy("base", ("few_words", "repeated_passages"))
STANDARD = Policy("standard-1", tuple(RULES))


def _repeated_words(hashes: Column, n_words: Column) -> Column:
    """Words inside windows that occur more than once, from the hashes of the windows in text order."""
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # After sorting, equal windows are neighbours, each with the place where it starts.
    repeated = F.filter(
        F.transform(
            F.arrays_zip(
                pairs.alias("own"),
                F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), F.slice(pairs, 1, F.greatest(F.size(pairs) - 1, F.lit(0)))).alias("earlier"),
                F.concat(F.slice(pairs, 2, F.greatest(F.size(pairs), F.lit(1))), F.array(F.lit(None).cast("struct<h:bigint,i:int>"))).alias("later"),
            ),
            lambda x: F.when((x["own"]["h"] == x["earlier"]["h"]) | (x["own"]["h"] == x["later"]["h"]), x["own"]["i"]),
        ),
        lambda i: i.isNotNull(),
    )
    covered = F.aggregate(
        F.sort_array(repeated),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda so_far, i: F.struct(
            (so_far["words"] + i + WINDOW_WORDS - F.greatest(so_far["end"], i)).alias("words"), (i + WINDOW_WORDS).alias("end")
        ),
        lambda so_far: so_far["words"],
    )
    return F.when(n_words <= WINDOW_WORDS, 0).when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)


def rule_ledger(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Measure every document once and note the rules that it fails in ``failure_bits``.

    Returns the columns named in ``keep`` (by default all but the text; those
    that share a name with a measurement are replaced by it) and the
    measurements. A null or empty text has no words: it fails "few_words".
    Windows of five words are compared by 64-bit hashes. Repeated rows are
    measured alike; an empty table gives an empty ledger.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    without = lambda characters: F.length(F.translate(text, characters, ""))  # code points that are left
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    kept = [c for c in docs.columns if c != text_col] if keep is None else keep
    measured = (
        docs.select(*kept, F.col(text_col).alias("_text"))
        .withColumn("_words", F.filter(F.split(text, SEPARATORS), lambda w: w != ""))
        .withColumn("_lines", lines)
        .withColumn("_letters", F.regexp_replace(text, r"[^\p{L}]+", ""))
        .withColumn("n_words", F.size("_words").cast("bigint"))
        .withColumn("word_chars", without(SPACES).cast("bigint"))
        .withColumn("n_symbols", (F.length(text) - without(SYMBOLS)).cast("bigint"))
        .withColumn("n_lines", F.size("_lines").cast("bigint"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"))
        .withColumn("n_letters", F.length("_letters").cast("bigint"))
        .withColumn("n_upper", F.length(F.regexp_replace("_letters", r"[^\p{Lu}]+", "")).cast("bigint"))
        .withColumn("n_exclamations", (F.length(text) - without("!")).cast("bigint"))
        .withColumn("n_stutters", F.size(F.filter("_words", lambda w, i: (i > 0) & (w == F.col("_words")[F.greatest(i - 1, F.lit(0))]))).cast("bigint"))
        .withColumn(
            "_windows",
            F.transform(
                F.slice("_words", 1, F.greatest(F.size("_words") - WINDOW_WORDS + 1, F.lit(0))),
                lambda w, i: F.xxhash64(w, *(F.col("_words")[i + k] for k in range(1, WINDOW_WORDS))),
            ),
        )
        .withColumn("n_repeat_words", _repeated_words(F.col("_windows"), F.col("n_words")).cast("bigint"))
    )
    bits = sum((F.when(F.expr(failed), 1 << bit).otherwise(0) for bit, failed in enumerate(RULES.values())), F.lit(0)).cast("bigint")
    ledger = settled(measured.drop("_text", "_words", "_lines", "_letters", "_windows"), MEASURES)
    return ledger.withColumn("failure_bits", bits)


def fails(policy: Policy) -> Column:
    """Whether a ledger row is rejected under the policy."""
    return F.col("failure_bits").bitwiseAND(F.lit(policy.mask)) != 0


def ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """What each rule of a policy contributes, from the ledger alone.

    Per rule: the documents that fail it (``failed``), those that no other rule
    of the policy rejects (``only_this``), and the policy's rejections without
    the rule (``rejected_without``). The ledger is first reduced to one row per
    combination of failed rules.
    """
    combinations = ledger.groupBy(F.col("failure_bits").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count(F.lit(1)).alias("docs"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("bigint").alias("bit")) for r in policy.rules)))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("docs"))), F.lit(0))
    return (
        combinations.select("bits", "docs", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            count(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("failed"),
            count(F.col("bits") == F.col("r.bit")).alias("only_this"),
            count(F.col("bits").bitwiseAND(F.bitwise_not("r.bit")) != 0).alias("rejected_without"),
        )
    )
