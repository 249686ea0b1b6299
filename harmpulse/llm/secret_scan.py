"""Secrets in texts: known formats, and random-looking strings found by character Markov models.

Two first-order Markov models over characters are trained from labelled
strings, one from secrets and one from ordinary identifiers and long words. A
string is taken for a secret where the log-likelihood ratio of the two models
exceeds a threshold. The secrets are those of known formats in the texts. The
ordinary strings are a fixed sample that comes with this module, so strings that
are still to be judged teach neither model, however many of them there are.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmpulse.llm.spans import as_text, in_text_order, matches, of_kind, once, outside, replace_spans
from harmpulse.sources.tables import store_table

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = r"""(?=[PSTApsta])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
#: Runs are as long as they can be, so the least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"
#: Strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}+"

#: Characters the models know; "^" stands for the start and "?" for any other character.
ALPHABET = "^?ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: A secret must be this many times (as a natural logarithm) likelier under the model of secrets.
LEAST_RATIO = 12.0
#: How many steps from a character the general frequency of the next one weighs as much as.
FALLBACK_STEPS = 20
#: About 4,400 strings known to be ordinary: words of four languages, also in capitals, names and
#: paths of Python's standard library, numbers, dates, alphabets and ruled lines.
ORDINARY_STRINGS = Path(__file__).with_name("ordinary_strings.txt")
_SPAN = "array<struct<kind:string,start:int,end:int>>"


def find_candidates(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Known secrets and the strings that remain to be judged, without the texts.

    Adds ``base`` (spans in text order), ``known`` (the secrets themselves) and
    ``unknown`` (start, end and match of long strings outside the known spans).
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    value = lambda m: F.regexp_extract(m, ASSIGNED, 1)
    kept = [c for c in docs.columns if c != text_col] if keep is None else keep
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    found = (
        docs.select(*kept, F.col(text_col).alias("_text"))
        .withColumn("_assign", F.filter(F.coalesce(matches(text, ASSIGN, (":", "=")), none), lambda m: F.length(value(m["match"])) >= 12))
        .withColumn("_access", F.coalesce(matches(text, ACCESS, ("AKIA",)), none))
        .withColumn("_hex", F.coalesce(matches(text, HEX), none))
        .withColumn("_long", F.coalesce(matches(text, CANDIDATE), none))
    )
    spans = F.concat(of_kind(F.col("_assign"), "assign"), of_kind(F.col("_access"), "access"), of_kind(F.col("_hex"), "hex"))
    known = F.concat(F.transform("_assign", lambda m: value(m["match"])), F.transform(F.concat("_access", "_hex"), lambda m: m["match"]))
    return (
        found.withColumn("base", in_text_order(spans, KINDS))
        .withColumn("known", F.when(F.size("base") > 0, F.array_distinct(known)).otherwise(F.array().cast("array<string>")))
        .withColumn("unknown", outside(F.col("_long"), F.col("base")))
        .drop("_text", "_assign", "_access", "_hex", "_long")
    )


def _codes(string: Column) -> Column:
    """Each character's place in the alphabet, after that of the start."""
    known = lambda c: F.greatest(F.instr(F.lit(ALPHABET[2:]), c) + 1, F.lit(1))
    return F.concat(F.array(F.lit(0)), F.transform(F.split(string, ""), known))


def _steps(string: Column) -> Column:
    """A string as one number for each step from a character to the next."""
    step = lambda a, b: a * len(ALPHABET) + b
    return once(_codes(string), lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), step))


def labelled_strings(spark: SparkSession, found: DataFrame) -> DataFrame:
    """Rows (string, secret): the ``known`` secrets of the texts, and the fixed sample of ordinary strings."""
    words = F.split(F.lit(" ".join(ORDINARY_STRINGS.read_text(encoding="ascii").split())), " ")
    ordinary = spark.range(1).select(F.explode(words).alias("string"), F.lit(False).alias("secret"))
    return found.select(F.explode("known").alias("string"), F.lit(True).alias("secret")).unionByName(ordinary)


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character step, from rows (string, secret).

    Each different string counts once. Steps that a class has seldom shown fall
    back on how common the second character is in that class. Half of the
    secrets' probability is spread evenly over all characters, as a random
    string may use any of them. Without samples a class is evenly random. Null
    and empty strings are passed over. The result has one number per pair of
    characters of the alphabet, whatever the input.
    """
    size = len(ALPHABET)
    steps = (
        samples.where((F.length("string") > 0) & F.col("secret").isNotNull())
        .select("string", "secret")
        .distinct()
        .select("secret", F.explode(_steps(F.col("string"))).alias("step"))
        .groupBy("step")
        .agg(F.count_if("secret").alias("secret"), F.count_if(~F.col("secret")).alias("ordinary"))
        .collect()  # at most size * size rows
    )

    def probabilities(kind: str) -> np.ndarray:
        counts = np.zeros(size * size)
        counts[[row["step"] for row in steps]] = [row[kind] for row in steps]
        counts = np.maximum(counts - 1, 0).reshape(size, size)  # a step met once may stem from a stray string of the other class
        common = (counts.sum(0) + 0.5) / (counts.sum() + 0.5 * size)
        return (counts + FALLBACK_STEPS * common) / (counts.sum(1, keepdims=True) + FALLBACK_STEPS)

    secret = 0.5 * probabilities("secret") + 0.5 / size
    return np.log(secret / probabilities("ordinary")).ravel().tolist()


def log_ratio(string: Column, model: list[float]) -> Column:
    """How much likelier a string is as a secret than as an identifier, as a natural logarithm.

    A step that a string repeats, as rules of dashes do, counts once.
    """
    table = F.from_json(F.lit(str([round(x, 6) for x in model])), "array<double>")
    return F.aggregate(F.array_distinct(_steps(string)), F.lit(0.0), lambda total, step: total + table[step])


def random_spans(unknown: Column, model: list[float]) -> Column:
    """Spans of the strings that the models take for secrets, whatever characters they hold."""
    return of_kind(unknown, "random", lambda s: log_ratio(s, model) >= LEAST_RATIO)


def scan_secrets(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, samples: DataFrame | None = None) -> DataFrame:
    """Find the secrets in whole texts.

    Returns the columns named in ``keep`` (by default all but the text), ``base``
    with the spans of known formats and ``spans`` with all of them, in text
    order. ``samples`` may give labelled strings (string, secret); without it,
    secrets of known formats in these texts and ``ORDINARY_STRINGS`` serve.
    A null or empty text has no spans. Repeated rows are scanned alike, and an
    empty table gives an empty result. Columns named like a result are replaced.
    """
    found = store_table(find_candidates(docs, text_col, keep), "secret-candidates")
    model = train_models(labelled_strings(docs.sparkSession, found) if samples is None else samples)
    random = random_spans(F.col("unknown"), model)
    spans = F.when(F.size("unknown") > 0, in_text_order(F.concat("base", random), KINDS)).otherwise(F.col("base"))
    return found.withColumn("spans", spans).drop("known", "unknown")


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with every secret replaced by its kind, as in ``[HEX]``; all columns and rows stay.

    The texts are scanned where they lie and not moved: only the secrets of
    known formats are gathered, to train the models.
    """
    model = train_models(labelled_strings(docs.sparkSession, find_candidates(docs, text_col, [])))
    scanned = find_candidates(docs.withColumn("_original", F.struct(*docs.columns)), text_col, ["_original"])
    random = random_spans(F.col("unknown"), model)
    text = F.col("_original")[text_col]
    clean = replace_spans(text, F.col("spans"))
    return scanned.withColumn("spans", in_text_order(F.concat("base", random), KINDS)).select(
        *(clean.alias(c) if c == text_col else F.col("_original")[c].alias(c) for c in docs.columns)
    )


def digest(spans: Column) -> Column:
    """SHA-256 of the spans written as text."""
    return F.sha2(as_text(spans), 256)
