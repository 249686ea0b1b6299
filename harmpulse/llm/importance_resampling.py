"""Quality classifier by importance resampling.

Words and pairs of words are hashed into buckets. One generative model of the
buckets is fitted to texts of the target quality, one to all texts. How much
likelier a document is under the target's model is its importance. With Gumbel
noise added to the logarithms, the k documents with the largest keys are a
sample drawn without replacement in proportion to the importances.

As a classifier, k is the number of documents whose keys reach the cut that
best tells labelled good documents from bad ones.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmpulse.llm.spans import once
from harmpulse.sources.tables import store_table

BUCKETS = 10_000
#: At most so many labelled documents are used, those with the smallest hashes of their ids.
LABELLED_DOCUMENTS = 20_000
#: Bins of one histogram when the k-th largest key is looked up.
_BINS = 1000


def hashed_ngrams(text: Column) -> Column:
    """Buckets of all words and pairs of neighbouring words, case included.

    Runs of letters and digits, and runs of other signs, are words. A word that
    repeats the one before it counts as a sign of its own, so that texts that
    stutter can be told apart whatever their words.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"), F.lit(0))
    bucket = lambda *parts: F.pmod(F.hash(*parts), F.lit(BUCKETS))

    def pairs(w: Column) -> Column:
        before = F.concat(F.array(F.lit("")), w)
        return F.flatten(
            F.zip_with(w, F.slice(before, F.lit(1), F.size(w)), lambda own, last: F.when(own == last, F.array(F.lit(0), F.lit(0))).otherwise(F.array(bucket(own), bucket(last, own))))
        )

    return once(words, pairs)


def bucket_ratios(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Per bucket, the logarithm of its share in the target texts over its share in all texts.

    ``target`` has the ids of a bounded number of documents. All documents are
    counted. Without target texts every ratio is 0.
    """
    good = F.broadcast(target.select(F.col(id_col).alias("_target")).distinct())
    rows = (
        docs.select(id_col, text_col)
        .join(good, F.col(id_col) == F.col("_target"), "left")
        .select(F.col("_target").isNotNull().alias("good"), F.explode(hashed_ngrams(F.col(text_col))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("all"), F.count_if("good").alias("good"))
        .collect()  # at most BUCKETS rows
    )
    counts = np.ones((2, BUCKETS))
    for row in rows:
        counts[:, row["bucket"]] += row["all"], row["good"]
    if counts[1].sum() == BUCKETS:
        return [0.0] * BUCKETS
    every, wanted = counts / counts.sum(1, keepdims=True)
    return np.log(wanted / every).tolist()


def with_keys(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text", seed: int = 7) -> DataFrame:
    """The documents with ``log_importance`` and the sampling ``key``, which is that plus Gumbel noise.

    The noise comes from the id and the seed, so a task that runs again gives
    the same keys, and repeated rows share theirs.
    """
    table = F.from_json(F.lit(str([round(r, 5) for r in ratios])), "array<double>")
    importance = F.aggregate(hashed_ngrams(F.col(text_col)), F.lit(0.0), lambda total, bucket: total + table[bucket])
    even = (F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return docs.withColumn("log_importance", importance).withColumn("key", F.col("log_importance") - F.log(-F.log(even)))


def key_of_rank(keyed: DataFrame, k: int) -> float:
    """The k-th largest key, found by ever finer histograms of at most 1,000 rows each.

    With fewer than k keys it is minus infinity, with k of 0 infinity. Ties at
    the rank share the key and so are all in or all out of the sample.
    """
    if k <= 0:
        return math.inf
    low, high, total = keyed.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if total < k:
        return -math.inf
    while True:
        width = (high - low) / _BINS
        if width == 0 or low + width == low:
            return low
        number = F.least(F.floor((F.col("key") - low) / width), F.lit(_BINS - 1))
        inside = keyed.where(F.col("key").between(low, high)).groupBy(number.alias("bin"))
        for row in sorted(inside.agg(F.count("key").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect(), reverse=True):
            if row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]


def best_cut(keys: np.ndarray, good: np.ndarray) -> float:
    """The cut under which the shares of good keys lost and of bad keys kept are smallest together.

    It lies halfway between two keys; without keys of both classes all are kept.
    """
    if good.all() or not good.any():
        return -math.inf
    order = np.argsort(keys)
    keys, good = keys[order], good[order]
    lost = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    dropped = np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    at = int(np.argmin(lost - dropped))
    return -math.inf if at == 0 else math.inf if at == len(keys) else float(keys[at - 1] + keys[at]) / 2


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", labelled: int = LABELLED_DOCUMENTS, k: int | None = None) -> DataFrame:
    """All documents with ``log_importance``, ``key`` and ``kept``.

    ``labels`` has the id and ``quality``, 1 for good and 0 for bad; at most
    ``labelled`` of its rows are used, all documents are counted and judged. A
    null or empty text has importance 1 (logarithm 0). Without labels of both
    kinds every document is kept. Documents with a null id are judged like
    others, repeated rows alike. Columns named like a result are replaced.

    With ``k``, the k documents of the largest keys are kept instead, and those
    that tie with the last of them.
    """
    sample = (
        labels.where(F.col(id_col).isNotNull() & F.col("quality").isin(0, 1))
        .select(id_col, (F.col("quality") == 1).alias("_good"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(labelled)
    )
    ratios = bucket_ratios(docs, sample.where("_good"), id_col, text_col)
    if k is not None:
        keys = store_table(with_keys(docs.select(id_col, text_col), ratios, id_col, text_col).select("key"), "sampling-keys")
        return with_keys(docs, ratios, id_col, text_col).withColumn("kept", F.col("key") >= F.lit(key_of_rank(keys, k)))
    known = with_keys(docs.select(id_col, text_col).join(F.broadcast(sample), id_col), ratios, id_col, text_col).select("key", "_good").toPandas()
    cut = best_cut(known["key"].to_numpy(float), known["_good"].to_numpy(bool))
    return with_keys(docs, ratios, id_col, text_col).withColumn("kept", F.col("key") >= F.lit(cut))
