"""Personal data in texts: patterns, and terms that give a person away.

Addresses, card numbers and the like are found by patterns.  A term beside them can
reveal the same person in other texts, e.g. a rare name next to an e-mail address.
The corpus shows how strongly: if at least half of the texts with a term have one
protected value beside it, then the term leaves at most one bit of doubt about whom it
means.  A rare word may stand beside a value by chance once, but hardly in two different
contexts; so two are asked for, or one if the term is also part of the value, as a surname
in an e-mail address.  Such terms are found in every text and removed; found values are
generalised to their kind.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import split_by_keys, stored, with_keys

#: Pattern of each kind.  A match starts where a run of its first characters starts, so
#: no run is tried twice; possessive repeats keep long runs from overflowing the stack.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NO_WORD = r"[^\p{L}]+"

NEAR = 60  # characters on either side of a value in which terms count as near
LEAST_CONTEXTS = 2  # different contexts in which a term must stand near a value that it is no part of
LEAST_SHARE = 0.5  # of the texts with a term, those that have it near the value: one bit of doubt
LEAST_LETTERS = 3
NOTHING = "(?!)"  # a pattern that never matches


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
        "term": F.lit(True),
    }[kind]


def _cut(rows: DataFrame, text: str, pattern: Column) -> DataFrame:
    """Adds `values` (the matches) and `gaps` (the text between them, one more than matches)."""
    return rows.withColumn("values", F.regexp_extract_all(text, pattern, F.lit(0))).withColumn(
        "gaps", F.when(F.size("values") > 0, F.split(text, pattern, -1))
    )


def _spans(kind: str, context: bool) -> Column:
    """Array of the valid matches: kind, start and end in code points, and value and context for statistics."""
    empty = f"array<struct<kind:string,start:int,end:int{',value:string,context:string' if context else ''}>>"
    pieces = F.arrays_zip("values", F.col("gaps").alias("before"), F.slice("gaps", 2, F.greatest(F.size("values"), F.lit(1))).alias("after"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["before"])
        end = start + F.length(x["values"])
        more = [x["values"].alias("value"), F.concat_ws(" ", F.right(x["before"], F.lit(NEAR)), F.left(x["after"], F.lit(NEAR))).alias("context")]
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), *more * context)
        return F.struct(end.alias("at"), F.when(_valid(kind, x["values"]), F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(
        F.filter(pieces, lambda x: x["values"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(empty).alias("spans")), add, lambda done: done["spans"],
    )
    return F.when(F.size("values") > 0, found).otherwise(F.array().cast(empty))


def find_values(documents: DataFrame) -> DataFrame:
    """Adds one array column for each kind of pattern with its valid matches in `text`."""
    for kind, pattern in PATTERNS.items():
        documents = _cut(documents, "text", F.lit(pattern)).withColumn(kind, _spans(kind, context=True)).drop("values", "gaps")
    return documents


def without_common_terms(near: DataFrame, words: DataFrame) -> DataFrame:
    """The rows of `near` (term, near_texts) but for terms in far more texts, by `words` (text_key, term).

    Most terms near values are common words; this rules them out before any occurrence is
    moved.  64 marks by text count too few texts, never too many, and decide terms near values
    in up to 32 texts.  Beyond that an estimate decides, with an error of about a tenth; only
    one of twice the true number could rule out a term that reveals a value.
    """
    texts = with_keys(words, "term", near, "term").groupBy("term").agg(
        F.expr("bit_or(shiftleft(1L, cast(text_key & 63 as int)))").alias("marks"),
        F.approx_count_distinct("text_key", 0.1).alias("estimate"),
    )
    fewest = F.greatest(F.bit_count("marks"), F.col("estimate") / 2)
    return near.join(texts, "term").filter(F.col("near_texts") >= LEAST_SHARE * fewest).select(*near.columns)


def revealing_terms(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Terms that give a protected value away, by the texts they occur in: text_key, terms.

    `documents` has text_key and text, `found` has text_key and `spans` with their contexts.
    """
    near = stored(
        found.select("text_key", F.explode("spans").alias("span"))
        .select("text_key", "span.value", "span.context", F.explode(F.split(F.lower("span.context"), _NO_WORD)).alias("term"))
        .filter(F.length("term") >= LEAST_LETTERS)
        .groupBy("value", "term").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("text_key").alias("texts"))
        .filter((F.col("contexts") >= LEAST_CONTEXTS) | F.array_contains(F.split(F.lower("value"), _NO_WORD), F.col("term")))
        .groupBy("term").agg(F.max("texts").alias("near_texts"))
    )
    words = documents.select("text_key", F.explode(F.split(F.lower("text"), _NO_WORD)).alias("term"))
    rare = stored(without_common_terms(near, words))
    occurrences = stored(with_keys(words, "term", rare, "term").join(rare, "term").select("term", "text_key", "near_texts").distinct())
    revealing = (
        occurrences.groupBy("term", "near_texts").agg(F.count(F.lit(1)).alias("all_texts"))
        .filter(F.col("near_texts") >= LEAST_SHARE * F.col("all_texts")).select("term")
    )
    return stored(occurrences.join(revealing, "term").groupBy("text_key").agg(F.collect_set("term").alias("terms")))


def _term_pattern() -> Column:
    return F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))


def _overlaps(span: Column, spans: str) -> Column:
    return F.exists(spans, lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"]))


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("text_key", F.xxhash64("text"))


def personal_spans(documents: DataFrame) -> DataFrame:
    """Every piece of personal data in every text: doc_id, and `spans` of (kind, start, end).

    Positions are code points, the end exclusive; spans are in the order of KINDS, then by
    start.  Terms that overlap a found value are left out.  Null and empty texts have no
    spans; repeated rows get the same spans; an empty table gives an empty result.
    """
    texts = _keyed(documents.select("doc_id", "text"))
    values = stored(find_values(texts).select("doc_id", "text_key", F.concat(*PATTERNS).alias("spans")))
    terms = revealing_terms(texts.select("text_key", "text"), values.filter(F.size("spans") > 0))
    known = with_keys(texts.select("text_key", "text"), "text_key", terms, "text_key").join(terms, "text_key")
    more = _cut(known, "text", _term_pattern()).select("text_key", _spans("term", context=False).alias("more")).dropDuplicates(["text_key"])
    plain = F.transform("spans", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    apart = F.filter(
        F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,end:int>>")),
        lambda t: ~_overlaps(t, "spans"),
    )
    return values.join(stored(more), "text_key", "left").select("doc_id", F.concat(plain, apart).alias("spans"))


def sanitise(documents: DataFrame) -> DataFrame:
    """The same rows and columns with personal data taken out of `text`.

    Found values become their kind in brackets, e.g. [email]; revealing terms become
    [removed], except inside found values: an address without its name would no longer be
    found.  A null text stays null; texts without personal data stay as they are.
    """
    keyed = _keyed(documents.select("text"))
    values = stored(find_values(keyed).select("text_key", F.concat(*PATTERNS).alias("spans")).filter(F.size("spans") > 0))
    terms = revealing_terms(keyed, values)

    def replace(rows: DataFrame, kind: str, pattern: Column, by: str) -> DataFrame:
        kept = F.zip_with(
            "gaps", "values", lambda gap, value: F.concat(gap, F.when(value.isNull(), "").when(_valid(kind, value), by).otherwise(value))
        )
        cleaned = F.when(F.size("values") > 0, F.array_join(kept, "")).otherwise(F.col("text"))
        return _cut(rows, "text", pattern).select("own", cleaned.alias("text"))

    def remove_terms(rows: DataFrame) -> DataFrame:
        found = find_values(rows).withColumn("spans", F.concat(*PATTERNS))
        matches = _cut(found, "text", _term_pattern()).withColumn("places", _spans("term", context=False))
        kept = F.zip_with(
            "gaps", F.arrays_zip("values", "places"),
            lambda gap, x: F.concat(gap, F.when(x.isNull(), "").when(_overlaps(x["places"], "spans"), x["values"]).otherwise("[removed]")),
        )
        return matches.select("own", F.when(F.size("values") > 0, F.array_join(kept, "")).otherwise(F.col("text")).alias("text"))

    # Only texts that may hold a revealing term are joined; the others pass by.
    texts = documents.select(F.struct("*").alias("own"), "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    some, rest = split_by_keys(texts, "text_key", terms, "text_key")
    some = some.join(terms, "text_key", "left").withColumn("terms", F.coalesce("terms", F.array(F.lit(NOTHING))))
    whole = rest.select("own", "text").union(remove_terms(some))
    for kind, pattern in PATTERNS.items():
        whole = replace(whole, kind, F.lit(pattern), f"[{kind}]")
    return whole.select(*(F.col("text") if c == "text" else F.col(f"own.`{c}`") for c in documents.columns))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: counts of each kind of value, a digest of their spans, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_spans(documents).select(
        "doc_id", *map(count, PATTERNS),
        F.sha2(listed(F.filter("spans", lambda x: x["kind"] != "term")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return personal_data_report(spark.read.parquet(f"{folder}/documents.parquet"))
