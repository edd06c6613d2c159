"""Information-theoretic removal of personal data.

Email addresses, IP addresses, card numbers and phone numbers are protected
entities.  A word can give an entity away without being part of it.  How strongly
it does is its pointwise mutual information with the entity, as a share of the
entity's own information: 1 means that the word never occurs without the entity.
Joint and single occurrences are counted over whole documents.  Joint counts are
smoothed by one more document with average words, so that an entity that occurs
once discloses itself through rare words only.  A word that meets an entity in a
single text or its copies must also look like a name, or every rare word would go.

Entities are generalised to their kind.  Words above the disclosure threshold are
removed from the documents that hold the entity.  All of it is DataFrame work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.scratch import stored
from tunelake.llm.text_spans import (
    SPANS,
    count_kind,
    match_spans,
    of_kinds,
    once,
    ordered_spans,
    rewrite_spans,
    span_text,
    with_cuts,
)

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"

# Possessive quantifiers and the tests of the character before keep the search linear
# in the length of the text; they do not change what matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

DISCLOSURE = 0.8
TERM_BUCKETS = 1024
COVER = "\ua7ff"  # a rare letter that stands for the letters of an entity


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", F.substring(digits, 1, 19))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def entity_spans(text: Column) -> Column:
    """Spans of all valid entities of a text that is not null."""
    found = [match_spans(text, p, kind, lambda v, k=kind: _valid(k, v)) for kind, p in PATTERNS.items()]
    return ordered_spans(F.concat(*found), KINDS)


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(text, r"\P{L}+"), lambda word: F.length(word) >= 3))


def _terms(text: Column) -> Column:
    """The different words of a text in lower case, and whether each looks like a name: never with a small initial."""
    small = F.transform(F.filter(_words(text), lambda word: word.rlike(r"^\p{Ll}")), F.lower)
    every = _words(F.lower(text))
    named = lambda words, flag: F.transform(words, lambda w: F.struct(w.alias("term"), F.lit(flag).alias("named")))
    return F.concat(named(F.array_except(every, small), True), named(F.array_intersect(every, small), False))


def _discloses(joint: Column, total: int) -> Column:
    """Whether a term in `with_term` and an entity in `with_entity` of all documents, `joint` of them shared, are too close."""
    own = F.log(F.lit(float(total)) / F.col("with_entity"))
    likely = (joint + F.col("with_term") / total) / (F.col("with_entity") + 1)
    return (own > 0) & (F.log(likely * total / F.col("with_term")) >= DISCLOSURE * own)


def disclosing_terms(texts: DataFrame, found: DataFrame) -> DataFrame:
    """(_row, terms) for every row of `found` with words that disclose one of its entities beyond the threshold.

    `texts` are all documents, `found` those with entities, as (_row, text, _entities).
    `terms` holds (bucket, words) by the words' hashes, so that a word is found fast among many.
    """
    total = max(texts.count(), 1)
    values = with_cuts(F.col("text"), lambda cut: F.transform("_entities", lambda s: cut(s.start, s.end)))
    entities = found.select("_row", F.explode(F.array_distinct(values)).alias("entity"))
    # Entities in the same documents share all counts; the documents' combined hash stands for them.
    holders = entities.groupBy("entity").agg(
        F.count("*").alias("with_entity"), F.bit_xor(F.xxhash64("_row")).alias("holders")
    )
    held = stored(entities.join(holders, "entity").select("_row", "holders", "with_entity").distinct(), "entity-documents")

    term = F.explode(_words(F.lower("text"))).alias("term")
    everywhere = texts.select(term).groupBy(F.xxhash64("term").alias("word")).agg(F.count("*").alias("with_term"))
    own = found.select("_row", F.xxhash64("text").alias("whole"), F.inline(_terms(F.col("text"))))
    words = own.withColumn("word", F.xxhash64("term")).join(everywhere, "word").drop("word")
    # No more documents can be shared than the rarer of the two has.
    most = F.least("with_entity", "with_term")
    close = stored(words.join(held, "_row").where(_discloses(most, total)), "close-terms")
    pair = ["holders", "with_entity", "term", "with_term"]
    shared = close.where(most > 1)
    counted = (
        shared.groupBy(pair)
        .agg(F.count("*").alias("joint"), (F.min("whole") < F.max("whole")).alias("differing"))
        .where(_discloses(F.col("joint"), total))
    )
    # A meeting in one text, or in its copies, proves nothing about an ordinary word; a rare name goes all the same.
    once_met = close.where((most == 1) & F.col("named"))
    often_met = shared.join(counted, pair).where(F.col("differing") | F.col("named"))
    disclosing = once_met.select("_row", "term").union(often_met.select("_row", "term"))
    return (
        disclosing.groupBy("_row", _bucket(F.col("term")).alias("bucket"))
        .agg(F.collect_set("term").alias("words"))
        .groupBy("_row")
        .agg(F.array_sort(F.collect_list(F.struct("bucket", "words"))).alias("terms"))
    )


def _bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_BUCKETS)).cast("int")


def _by_bucket(terms: Column) -> Column:
    """The words of each bucket at the bucket's place."""
    none = F.array().cast("array<string>")
    before = F.concat(F.array(F.lit(-1)), F.transform(terms, lambda t: t.bucket))

    def fill(own: Column, last: Column) -> Column:
        return F.concat(F.array_repeat(none, own.bucket - last - 1), F.array(own.words))

    return F.flatten(F.zip_with(terms, F.slice(before, 1, F.size(terms)), fill))


def _term_spans(text: Column, entities: Column, terms: Column) -> Column:
    """Places of the disclosing words that are no part of an entity."""

    def cover(span: Column, done: Column, cut) -> Column:
        inside = cut(F.greatest(span.start, done), span.end)
        return F.concat(cut(done, span.start), F.regexp_replace(inside, r"\p{L}", COVER))

    def places(covered: Column) -> Column:
        def listed(words: Column) -> Column:
            known = lambda word: F.array_contains(F.get(words, _bucket(word)), word)
            return match_spans(covered, r"\p{L}++", TERM, lambda word: known(F.lower(word)))

        return once(_by_bucket(terms), listed)

    return once(rewrite_spans(text, entities, cover), places)


def _without_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; an overlapping span adds nothing but its length."""

    def tag(span: Column, done: Column, cut) -> Column:
        kind = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.when(span.start >= done, F.concat(cut(done, span.start), kind)).otherwise("")

    return rewrite_spans(text, spans, tag)


def sanitise(docs: DataFrame) -> DataFrame:
    """Remove personal data and the words that disclose it from the `text` of all rows.

    Entities become [EMAIL], [IP], [CARD] or [PHONE], disclosing words [TERM].
    Every input column stays.  `spans` is added, or replaced: the places of all of
    them in the original text, ordered by start.  A text without any stays as it
    is; a null text stays null and has no spans.  Missing and repeated ids do not matter.
    """
    whole = docs.drop("spans")
    text = F.coalesce("text", F.lit(""))
    any_entity = reduce(lambda a, b: a | b, (F.regexp_like(text, F.lit(p)) for p in PATTERNS.values()))
    has_entities = any_entity & (F.size(entity_spans(text)) > 0)
    found = stored(
        whole.where(has_entities)
        .withColumn("_entities", entity_spans(F.col("text")))
        .withColumn("_row", F.monotonically_increasing_id()),
        "documents-with-entities",
    )
    terms = stored(disclosing_terms(whole.select(text.alias("text")), found), "document-terms")
    term_spans = F.when(F.col("terms").isNull(), F.array().cast(SPANS)).otherwise(
        _term_spans(F.col("text"), F.col("_entities"), F.col("terms"))
    )
    columns = [*whole.columns, "spans"]
    cleaned = (
        found.join(terms, "_row", "left")
        .withColumn("spans", ordered_spans(F.concat("_entities", term_spans), [*KINDS, TERM]))
        .withColumn("text", _without_spans(F.col("text"), F.col("spans")))
        .select(columns)
    )
    return whole.where(~has_entities).withColumn("spans", F.array().cast(SPANS)).select(columns).union(cleaned)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document, by kind and place."""
    found = sanitise(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    entities = of_kinds(F.col("spans"), KINDS)
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_text(entities).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
