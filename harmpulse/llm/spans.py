"""Where a pattern matches in a text, with DataFrame functions alone.

Spans are ``struct<kind, start, end>`` counted in code points, the end
exclusive. Text and gaps between the matches come from one pattern, so their
lengths add up to the places of the matches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values that are added up in one go; longer lists are taken in parts, so that the work stays near linear.
_PART = 128
#: Code points in one chunk of a text that pieces are taken from.
_CHUNK = 1024


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time, also where a lambda function reads it repeatedly."""
    return F.transform(F.array(value), use)[0]


def settled(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` with the named columns worked out once per row, whatever is filtered or selected afterwards.

    Spark moves filters below the columns they read by repeating these columns'
    expressions. It does not move them below a generator.
    """
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.explode(F.array(F.struct(*names))).alias("_settled")).select(*others, *(F.col("_settled")[n].alias(n) for n in names))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """An array's whole numbers combined up to and with each element, from 0; ``values`` must be cheap to read."""
    numbers = F.sequence(F.lit(0), F.floor((F.greatest(F.size(values), F.lit(1)) - 1) / _PART).cast("int"))
    part = lambda k: F.slice(values, k * _PART + 1, F.lit(_PART))

    def within_parts(totals: Column) -> Column:
        def one(k: Column) -> Column:
            return F.aggregate(
                part(k),
                F.struct(F.aggregate(F.slice(totals, F.lit(1), k), F.lit(0), combine).alias("last"), F.array().cast("array<int>").alias("all")),
                lambda s, x: F.struct(combine(s["last"], x).alias("last"), F.concat(s["all"], F.array(combine(s["last"], x))).alias("all")),
                lambda s: s["all"],
            )

        return F.flatten(F.transform(numbers, one))

    return once(F.transform(numbers, lambda k: F.aggregate(part(k), F.lit(0), combine)), within_parts)


def running_sums(lengths: Column) -> Column:
    """The sums of an array of numbers up to and with each element."""
    return running(lengths, lambda total, x: total + x)


def count_below(values: Column, bound: Column, key: Callable[[Column], Column] = lambda x: x) -> Column:
    """How many elements of an array sorted by ``key`` have a smaller one than ``bound``, by halving the range."""

    def halve(s: Column, _: Column) -> Column:
        middle = F.floor((s["low"] + s["high"]) / 2).cast("int")
        upper = F.struct((middle + 1).alias("low"), s["high"].alias("high"))
        return F.when(s["low"] >= s["high"], s).when(key(F.get(values, middle)) < bound, upper).otherwise(F.struct(s["low"].alias("low"), middle.alias("high")))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))
    return F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(values).alias("high")), halve, lambda s: s["low"])


def ends_so_far(spans: Column) -> Column:
    """The largest end up to and with each span."""
    return running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))


def outside(found: Column, spans: Column) -> Column:
    """The elements of ``found`` (with start and end) that overlap none of the spans, which are in text order."""

    def free(reach: Column) -> Column:
        before = lambda m: F.get(reach, count_below(spans, m["end"], lambda s: s["start"]) - 1)
        return F.filter(found, lambda m: F.coalesce(before(m) <= m["start"], F.lit(True)))

    return F.when(F.size(spans) == 0, found).otherwise(once(ends_so_far(spans), free))


def chunks_of(text: Column) -> Column:
    """A text in chunks of equal length, from which ``piece_of`` takes pieces without reading from the text's start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0))


def piece_of(chunks: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` up to ``end``."""
    first = F.floor(start / _CHUNK).cast("int")
    some = F.slice(chunks, first + 1, F.floor(end / _CHUNK).cast("int") - first + 1)
    return F.array_join(some, "").substr(start - first * _CHUNK + 1, end - start)


def matches(text: Column, pattern: str | Column, needs: tuple[str, ...] = ("",)) -> Column:
    """All leftmost, non-overlapping matches as ``array<struct<start, end, match>>``; null if there is none.

    The pattern must not match the empty string. Every match must hold one of
    the strings in ``needs``: texts without them are passed over quickly.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    # The n-th match ends after n gaps and n matches.
    steps = F.zip_with(gaps, found, lambda gap, match: gap + F.coalesce(F.length(match), F.lit(0)))
    spans = once(
        steps,
        lambda lengths: F.zip_with(
            found, running_sums(lengths), lambda match, end: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("match"))
        ),
    )
    possible = reduce(or_, (F.contains(text, F.lit(n)) for n in needs))
    return F.when(possible & F.rlike(text, pattern), F.filter(spans, lambda s: s["match"].isNotNull()))


def of_kind(found: Column, kind: str, keep=None) -> Column:
    """The matches that ``keep`` accepts (by default all), as spans of a kind."""
    kept = F.filter(found, lambda m: keep(m["match"])) if keep else found
    return F.coalesce(F.transform(kept, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))), F.array().cast("array<struct<kind:string,start:int,end:int>>"))


def in_text_order(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, and at one start in the order of ``kinds``."""
    rank = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(rank, s["kind"]).alias("rank"), s["end"], s["kind"]))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, with commas between them."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with every span, in text order, replaced by its kind in square brackets; overlapping ones by the first's."""

    def clean(chunks: Column, reach: Column) -> Column:
        done = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.get(reach, i - 1))
        mark = lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        pieces = F.transform(spans, lambda s, i: F.when(s["start"] >= done(i), F.concat(piece_of(chunks, done(i), s["start"]), mark(s))).otherwise(""))
        return F.concat(F.array_join(pieces, ""), piece_of(chunks, F.element_at(reach, -1), F.length(text)))

    return F.when(F.size(spans) > 0, once(chunks_of(text), lambda chunks: once(ends_so_far(spans), lambda reach: clean(chunks, reach)))).otherwise(text)
