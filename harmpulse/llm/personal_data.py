"""Personal data in texts: known formats, and words that give their owners away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their formats. Each of them is a protected entity. A word that keeps standing
near one entity, in its sentence or in one next to it, and hardly anywhere else
in the corpus, tells who is meant even where the entity itself has been removed. How much of the entity's
information such a word discloses is estimated from co-occurrence over the whole
corpus; words above a threshold are found in all texts as well. Everything runs
as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmpulse.llm.spans import chunks_of, count_below, in_text_order, matches, of_kind, once, outside, piece_of, replace_spans, running_sums
from harmpulse.sources.tables import store_table

KINDS = ["email", "ip", "card", "phone", "term"]
# A match starts where its run of characters starts or where the match before ends. That finds the same matches as
# trying every place would, without reading a long run again from each of its characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Sentences end before what follows a full stop, question or exclamation mark and white space, or a line break.
SENTENCE_START = r"(?<=\s)(?=\S)(?<=[.!?]\s{1,8}|[\r\n]\s{0,8})"
#: Longer sentences are cut into parts of this many characters, after white space where there is any.
LONGEST_SENTENCE = 1000
LONG_PART = rf"(?s).{{0,{LONGEST_SENTENCE - 1}}}\s|.{{1,{LONGEST_SENTENCE}}}"
#: A word must stand near an entity in this many different contexts, so that copies of one passage prove nothing.
LEAST_CONTEXTS = 3
#: Share of an entity's information that a word may disclose.
MOST_DISCLOSED = 0.85
_WORD = r"\p{L}{3,}+"


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]+", "")


def _is_ip(s: Column) -> Column:
    return F.forall(F.split(s, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= F.when(F.lpad(F.ltrim(part, F.lit("0")), 3, F.lit("0")) <= "255", 3).otherwise(2))


def _is_card(s: Column) -> Column:
    """12 to 19 digits whose Luhn sum ends in 0."""

    def luhn(digits: Column) -> Column:
        values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.element_at(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), d.cast("int") + 1) * (i % 2) + d.cast("int") * (1 - i % 2))
        return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0

    return once(_digits(s), lambda digits: F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False))


def sentences_near(text: Column, spans: Column) -> Column:
    """The sentences that hold an entity or stand next to one that does.

    Each comes with the entities that it holds (``own``), those of it and its
    neighbours (``entities``), its different words outside e-mail addresses (``terms``) and a hash of the
    passage up to two sentences away (``context``). A long sentence is kept once,
    however many entities it holds.
    """

    at = lambda p: p["at"]

    def number(parts: Column, chunks: Column) -> Column:
        """The place of every entity's sentence, with the entity; both are in text order."""
        entity = lambda s: F.lower(piece_of(chunks, s["start"], s["end"])).alias("entity")
        return once(
            running_sums(F.transform(parts, lambda p: F.length(p))),
            lambda ends: F.transform(spans, lambda s: F.struct(count_below(ends, s["start"] + 1).alias("at"), entity(s))),
        )

    def near(parts: Column, placed: Column) -> Column:
        def within(i: Column, reach: int) -> Column:
            first = count_below(placed, i - reach, at)
            some = F.slice(placed, first + 1, count_below(placed, i + reach + 1, at) - first)
            return F.array_distinct(F.transform(some, lambda p: p["entity"]))

        around = lambda i: F.slice(parts, F.greatest(i - 1, F.lit(1)), i + 3 - F.greatest(i - 1, F.lit(1)) + 1)
        wanted = F.array_distinct(F.flatten(F.transform(placed, lambda p: F.array(p["at"] - 1, p["at"], p["at"] + 1))))
        others = lambda sentence: F.array_distinct(_words(F.regexp_replace(sentence, EMAIL, " ")))  # no other kind holds letters
        return F.transform(
            F.filter(wanted, lambda i: (i >= 0) & (i < F.size(parts))),
            lambda i: F.struct(
                within(i, 0).alias("own"), within(i, 1).alias("entities"), others(parts[i]).alias("terms"), F.xxhash64(F.array_join(around(i), "")).alias("context")
            ),
        )

    return once(_sentences(text), lambda parts: once(once(chunks_of(text), lambda chunks: number(parts, chunks)), lambda placed: near(parts, placed)))


def _sentences(text: Column) -> Column:
    """A text's sentences, the long ones in parts, so that no entity meets more than a few hundred words."""
    parts = lambda s: F.when(F.length(s) <= LONGEST_SENTENCE, F.array(s)).otherwise(F.regexp_extract_all(s, F.lit(LONG_PART), F.lit(0)))
    return F.flatten(F.transform(F.split(text, SENTENCE_START), parts))


def find_entities(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns named in ``keep`` (all but the text), ``base`` spans, and ``near``: the sentences around entities."""
    text = F.coalesce(F.col("_text"), F.lit(""))
    kept = [c for c in docs.columns if c != text_col] if keep is None else keep
    formats = [("email", EMAIL, "@", None), ("ip", IP, ".", _is_ip), ("card", CARD, "", _is_card), ("phone", PHONE, "+", lambda s: F.length(_digits(s)).between(9, 15))]
    found = docs.select(*kept, F.col(text_col).alias("_text"))
    for kind, pattern, needs, valid in formats:
        found = found.withColumn(f"_{kind}", of_kind(matches(text, pattern, (needs,)), kind, valid))
    return (
        found.withColumn("base", in_text_order(F.concat("_email", "_ip", "_card", "_phone"), KINDS))
        .withColumn("near", F.when(F.size("base") > 0, sentences_near(text, F.col("base"))))
        .drop("_text", "_email", "_ip", "_card", "_phone")
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def disclosing_terms(docs: DataFrame, entities: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame | None:
    """Rows (id, terms): the words in each document that disclose an entity; None if no word does.

    A word's disclosure is the pointwise mutual information of word and entity
    over the information of the entity: 1 if the word stands only near it.
    Words are counted over all documents.
    """
    near = entities.select(F.explode("near").alias("n")).select("n.*")
    pairs = store_table(
        near.select("entities", "context", F.explode("terms").alias("term"))
        .select(F.explode("entities").alias("entity"), "context", "term")
        .groupBy("entity", "term")
        .agg(F.count(F.lit(1)).alias("together"), F.countDistinct("context").alias("contexts"))
        .where(F.col("contexts") >= LEAST_CONTEXTS),
        "entity-terms",
    )
    if pairs.isEmpty():
        return None
    wanted = store_table(pairs.select("term").distinct(), "candidate-terms")
    words = docs.select(F.explode(_words(F.col(text_col))).alias("term"))
    counts = words.join(wanted, "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("everywhere"))
    total = docs.agg(F.sum(F.length(text_col))).first()[0] / 6  # words, near enough for a logarithm
    mentions = near.select(F.explode("own").alias("entity")).groupBy("entity").agg(F.count(F.lit(1)).alias("mentions"))
    information = F.log2(F.lit(total) / F.col("mentions"))
    disclosed = 1 + F.log2(F.least(F.col("together") / F.col("everywhere"), F.lit(1.0))) / F.greatest(information, F.lit(1.0))
    terms = store_table(pairs.join(counts, "term").join(mentions, "entity").where(disclosed > MOST_DISCLOSED).select("term").distinct(), "disclosing-terms")
    if terms.isEmpty():
        return None
    # Only now, with few words left, are their documents looked up.
    own = docs.select(F.col(id_col).alias("_id"), F.explode(F.array_distinct(_words(F.col(text_col)))).alias("term"))
    return own.join(terms, "term", "left_semi").groupBy("_id").agg(F.sort_array(F.collect_set("term")).alias("_terms"))


def scan_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Find personal data in whole texts.

    Returns the columns named in ``keep`` (by default all but the text), ``base``
    with the spans of known formats, and ``spans`` with those of disclosing
    words too, in text order. Null and empty texts have no spans. Repeated rows
    are scanned alike, documents with a null id for known formats only. An empty
    table gives an empty result. Columns named like a result are replaced.
    """
    entities = store_table(find_entities(docs, text_col, [id_col]), "entities")
    terms = disclosing_terms(docs, entities, id_col, text_col)
    kept = [c for c in docs.columns if c != text_col] if keep is None else keep
    if terms is None:
        if kept == [id_col]:
            return entities.select(id_col, "base", F.col("base").alias("spans"))
        return find_entities(docs, text_col, kept).withColumn("spans", F.col("base")).drop("near")
    rows = docs.join(store_table(terms, "document-terms"), F.col(id_col) == F.col("_id"), "left").drop("_id")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    named = F.when(F.col("_terms").isNotNull(), matches(F.col(text_col), pattern))
    found = find_entities(rows.withColumn("_named", of_kind(named, "term")), text_col, [*kept, "_named"])
    return found.withColumn("spans", in_text_order(F.concat("base", outside(F.col("_named"), F.col("base"))), KINDS)).drop("near", "_named")


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with personal data generalised to its kind, as in ``[EMAIL]`` or ``[TERM]``."""
    rows = docs.withColumn("_original", F.struct(*docs.columns))
    found = scan_personal_data(rows, id_col, text_col, ["_original"])
    clean = replace_spans(F.col("_original")[text_col], F.col("spans"))
    return found.select(*(clean.alias(c) if c == text_col else F.col("_original")[c].alias(c) for c in docs.columns))
