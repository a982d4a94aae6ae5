"""Removal of personal data and of the terms that give it away, with DataFrame functions only.

Patterns find e-mail and network addresses, payment cards and phone numbers. These are the protected
entities. Terms of the same documents are then weighed by information content: how many bits a term
tells about one entity, from the number of documents that hold the term, those that hold the entity,
and those that hold both. A term discloses an entity when it comes with it at least half of the time
and tells most of the bits that the entity itself has. It is removed wherever it stands, in any
document and in upper or lower case.

Thin evidence weighs less: n different surroundings count n / (n + 1) of the bits. Copies of one text
share their surroundings, so they count as one piece of evidence. A term that is part of the entity
itself, such as a name in an address, counts as one more. Positions are
code points from 0, ends exclusive. A null text counts as empty. Nothing is found in an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import stored

KINDS = ["email", "ip", "card", "phone"]
#: Part of an entity's own information content that a disclosing term tells. It is above one half, so
#: that a single piece of evidence is never enough.
LEAST_PART = 0.55
LEAST_SHARE = 0.5
TERM_LETTERS = 4
#: Disclosing terms that every row is compared with where it stands; more are joined by a shuffle.
TERMS_IN_PLACE = 2_000
#: Stand for a single separator inside a card number and for a dot inside a domain name. With them
#: every pattern is a plain repeated character class, which never recurses however long the text.
GAP, DOT = "\ue000", "\ue001"
_LOCAL = rf"A-Za-z0-9._%+{DOT}\-"


def located(text: Column, pattern: str | Column) -> Column:
    """Matches of ``pattern`` as (start, stop, value), leftmost first, not overlapping."""
    parts = F.arrays_zip(F.split(text, F.lit(pattern), -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    parts = F.filter(parts, lambda p: p["value"].isNotNull())
    none = F.array().cast("array<struct<start:int,stop:int,value:string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        stop = start + F.length(part["value"])
        found = F.struct(start.alias("start"), stop.alias("stop"), part["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda done: done["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the digit sum is a multiple of ten, every second digit from the right counting double."""
    def add(total: Column, digit: Column, place: Column) -> Column:
        doubled = digit * 2
        return total + F.when(place % 2 == 0, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    terms = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.cast("int").alias("d"), i.alias("i")))
    return F.aggregate(F.filter(terms, lambda t: t["d"].isNotNull()), F.lit(0), lambda total, t: add(total, t["d"], t["i"])) % 10 == 0


def entities(text: Column) -> Column:
    """All protected entities of a text: (start, kind, stop, value), kind as an index of KINDS, in order."""
    text = F.coalesce(text, F.lit(""))
    plain = F.translate(text, GAP + DOT, "")
    none = F.array().cast("array<struct<start:int,stop:int,value:string>>")
    dotted = F.regexp_replace(plain, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", DOT)
    joined = F.regexp_replace(plain, r"(?<=[0-9])[ -](?=[0-9])", GAP)
    email = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++{DOT}[A-Za-z0-9{DOT}-]++"
    small = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    found = {
        "email": F.when(text.contains("@"), located(dotted, email)),
        "ip": F.when(text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), F.filter(
            located(text, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), lambda x: x["value"].rlike(rf"^{small}\.{small}\.{small}\.{small}$"))),
        "card": F.when(text.rlike("[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]"), F.filter(
            located(joined, f"[0-9][0-9{GAP}]{{11,}}+"), lambda x: F.length(_digits(x["value"])).between(12, 19) & _passes_luhn(_digits(x["value"])))),
        "phone": F.when(text.contains("+"), F.filter(
            located(text, r"\+[0-9][ ().0-9-]+[0-9]"), lambda x: F.length(_digits(x["value"])).between(9, 15))),
    }

    def of_kind(k: int) -> Column:
        return F.transform(F.coalesce(found[KINDS[k]], none), lambda x: F.struct(
            x["start"].alias("start"), F.lit(k).alias("kind"), x["stop"].alias("stop"), F.translate(x["value"], GAP + DOT, " .").alias("value")))

    return F.array_sort(F.concat(*map(of_kind, range(len(KINDS)))))


def with_entities(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``entities`` of each whole text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), entities(F.col("text")).alias("entities"))


def masked(text: Column, found: Column) -> Column:
    """The text with spaces in place of its entities, so that all else keeps its position."""
    def blank(done: Column, e: Column) -> Column:
        kept = F.substr(text, done["at"] + 1, F.greatest(e["start"] - done["at"], F.lit(0)))
        gap = F.repeat(F.lit(" "), e["stop"] - F.greatest(e["start"], done["at"]))
        return F.struct(F.greatest(done["at"], e["stop"]).alias("at"), F.concat(done["out"], kept, gap).alias("out"))

    return F.when(F.size(found) == 0, text).otherwise(F.aggregate(
        found, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), blank, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1))))


def with_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, the different ``found`` entities, and all ``words`` outside them in lower case."""
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), entities(F.col("text")).alias("e"))
    return found.select("doc_id", F.array_distinct("e.value").alias("found"), F.split(F.lower(masked(F.col("text"), F.col("e"))), r"[^\p{L}]+").alias("words"))


def _is_term(word: Column) -> Column:
    return F.length(word).between(TERM_LETTERS, 40)


def disclosing_terms(words: DataFrame) -> DataFrame:
    """(entity, term) pairs where the term gives the entity away, with the ``bits`` it tells."""
    holding = words.select(F.explode(F.array_distinct("words")).alias("term")).filter(_is_term(F.col("term"))).groupBy("term").agg(F.count("*").alias("n_term"))
    beside = words.filter("size(found) > 0")
    known = beside.select(F.explode("found").alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity"))
    near = (beside.select("doc_id", "found", "words", F.posexplode("words").alias("at", "term")).filter(_is_term(F.col("term")))
            .select("doc_id", "found", "term", F.xxhash64(F.get("words", F.col("at") - 1), F.get("words", F.col("at") + 1)).alias("around"))
            .groupBy("doc_id", "found", "term").agg(F.min("around").alias("around")))
    together = (near.select(F.explode("found").alias("entity"), "term", "around").groupBy("entity", "term", "around").agg(F.count("*").alias("n"))
                .groupBy("entity", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("n_around")))
    total = words.agg(F.count("*").alias("n_docs"))
    rated = together.join(holding, "term").join(known, "entity").crossJoin(F.broadcast(total))
    bits = F.log2(F.col("n_both") * F.col("n_docs") / (F.col("n_term") * F.col("n_entity")))
    evidence = F.col("n_around") + F.lower("entity").contains(F.col("term")).cast("int")
    enough = F.col("bits") * evidence / (evidence + 1) >= LEAST_PART * F.log2(F.col("n_docs") / F.col("n_entity"))
    return (rated.withColumn("bits", bits).filter((F.col("bits") > 0) & enough & (F.col("n_both") / F.col("n_term") >= LEAST_SHARE))
            .select("entity", "term", "bits"))


def with_disclosing_terms(docs: DataFrame, found: str, column: str) -> DataFrame:
    """``docs`` with the disclosing terms that each text holds outside its entities, in an array ``column``.

    The entities stand in the column ``found``. There are few disclosing terms as a rule, and then the
    texts stay where they are.
    """
    words = with_words(docs)
    terms = stored(disclosing_terms(words).select("term").distinct())
    none = F.array().cast("array<string>")
    if terms.count() <= TERMS_IN_PLACE:
        every = F.broadcast(terms.agg(F.collect_list("term").alias("_every")))  # one row
        own = F.array_distinct(F.split(F.lower(masked(F.coalesce("text", F.lit("")), F.col(found))), r"[^\p{L}]+"))
        return docs.crossJoin(every).withColumn(column, F.when(F.size("_every") > 0, F.array_intersect(own, "_every")).otherwise(none)).drop("_every")
    held = (words.select("doc_id", F.explode(F.array_distinct("words")).alias("term")).join(terms, "term")
            .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("term").alias("_held")))
    return docs.join(held, docs["doc_id"].eqNullSafe(held["_id"]), "left").withColumn(column, F.coalesce("_held", none)).drop("_id", "_held")


def all_spans(text: Column, found: Column, terms: Column) -> Column:
    """(start, kind, stop) of the entities and of every place of the terms, in order."""
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})"))
    places = F.when(F.size(terms) > 0, located(masked(text, found), pattern)).otherwise(F.array().cast("array<struct<start:int,stop:int,value:string>>"))
    return F.array_sort(F.concat(
        F.transform(found, lambda e: F.struct(e["start"].alias("start"), e["kind"].alias("kind"), e["stop"].alias("stop"))),
        F.transform(places, lambda p: F.struct(p["start"].alias("start"), F.lit(len(KINDS)).alias("kind"), p["stop"].alias("stop")))))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    kinds = F.array(*map(F.lit, [*KINDS, "term"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["stop"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts by kind, ``base`` (entities) and ``spans`` (with disclosing terms)."""
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), entities(F.col("text")).alias("entities"))
    found = with_disclosing_terms(found, "entities", "terms")
    base = F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["kind"].alias("kind"), e["stop"].alias("stop")))
    counts = [F.size(F.filter("entities.kind", F.lit(k).eqNullSafe)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, base.alias("base"), all_spans(F.col("text"), F.col("entities"), F.col("terms")).alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with entities replaced by their kind in brackets and disclosing terms removed.

    ``n_chars`` follows the new text where the column exists.
    """
    tags = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS], F.lit(""))

    def replace(done: Column, s: Column) -> Column:
        kept = F.substr("text", done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        tag = F.when(s["start"] >= done["at"], F.get(tags, s["kind"])).otherwise("")
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), F.concat(done["out"], kept, tag).alias("out"))

    new = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace,
                      lambda done: F.concat(done["out"], F.substr("text", done["at"] + 1)))
    marked = with_disclosing_terms(docs.withColumn("_entities", entities(F.col("text"))), "_entities", "_terms") \
        .withColumn("_spans", all_spans(F.col("text"), F.col("_entities"), F.col("_terms")))
    changed = {"text": F.when(F.size("_spans") > 0, new).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("_spans") > 0, F.length(new)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return marked.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])
