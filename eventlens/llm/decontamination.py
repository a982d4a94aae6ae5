"""Benchmark decontamination by templates, with DataFrame functions only.

A template is a text whose numbers, names and units are replaced by typed placeholders, in lower case
and without punctuation. Eight template words in a row make a window. A document is contaminated by a
benchmark item when it holds at least half of the item's windows and the slots agree: wherever the
item repeats a value, the document repeats one too, so a question asked again with other numbers is
caught, and a text that merely has the same shape is not. Where a document holds parts of an item
several times, slots are compared for each place apart, and one place that agrees is enough. A window
of placeholders alone, as in a table of numbers, says nothing by its shape: there the values must be
the same.

A null or empty text has no windows. An item shorter than a window is one window of its own length.
Repeated items and documents give repeated findings once. Rows without an id are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import stored

WINDOW_WORDS = 8
SHARED_WINDOWS = 0.5
CONSISTENT_SLOTS = 0.8
#: Words that edits may add to or take from an item without its windows counting as different places.
SHIFT = 8
#: Benchmark windows that are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 200_000
#: Measures and currencies that follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hours days weeks years percent "
         "dollars euros usd eur meters metres miles kilometers kilometres grams kilograms litres liters degrees").split()
#: Marks a placeholder; its kind (n, p or u) and the value follow.
MARK = "\u0001"


def template_words(text: Column) -> Column:
    """Words of the template in order; a placeholder keeps its value behind its kind."""
    text = F.coalesce(text, F.lit(""))
    named = F.regexp_replace(text, r"(?<=[\p{Ll},;]) (\p{Lu}\p{Ll}+)", f" {MARK}p$1")
    with_units = F.regexp_replace(named, rf"(?i)(?<=[0-9] ?)(?<![\p{{L}}])({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f" {MARK}u$1")
    numbered = F.regexp_replace(with_units, r"(?<![\p{L}\p{N}])([0-9]++(?:[.,][0-9]{1,9}){0,9})", f"{MARK}n$1")
    return F.split(F.lower(F.when(text.rlike("[0-9]"), numbered).otherwise(named)), rf"[^\p{{L}}\p{{N}}{MARK}]+")


def _kinds(words: Column) -> Column:
    """The words with placeholders cut to their kind."""
    return F.when(F.exists(words, lambda w: w.startswith(MARK)),
                  F.transform(words, lambda w: F.when(w.startswith(MARK), F.substring(w, 1, 2)).otherwise(w))).otherwise(words)


def _evidence(words: Column, kinds: Column, at: Column, size: Column) -> Column:
    """What a window is compared by: its kinds, or its values if it has no word."""
    window = F.slice(kinds, at + 1, size)
    wordless = F.get(kinds, at).startswith(MARK) & F.forall(window, lambda w: w.startswith(MARK))
    return F.when(wordless, F.slice(words, at + 1, size)).otherwise(window)


def _hashed(words: Column, sizes: list[Column]) -> Column:
    """Hashes of all windows of each size, in order; a text shorter than a size has none of it."""
    def windows(both: Column) -> Column:
        words, kinds = both["words"], both["kinds"]

        def of_size(size: Column) -> Column:
            begins = F.when(F.size(kinds) >= size, F.sequence(F.lit(0), F.greatest(F.size(kinds) - size, F.lit(0)))).otherwise(F.array().cast("array<int>"))
            return F.transform(begins, lambda i: F.xxhash64(_evidence(words, kinds, i, size)))
        return F.concat(*map(of_size, sizes))

    # The outer arrays bind the words and kinds to names, so that they are computed once and not per window.
    bound = F.transform(F.array(words), lambda w: F.struct(w.alias("words"), _kinds(w).alias("kinds")))
    return F.get(F.transform(bound, windows), F.lit(0))


def _words(text: str) -> Column:
    return F.array_remove(template_words(F.col(text)), "")


def template_windows(words: DataFrame, key: str) -> DataFrame:
    """(key, at, window, slots) from (key, words, size): every window's hash and its slot values in order."""
    rows = words.select(key, "words", "size", F.posexplode(_hashed(F.col("words"), [F.col("size")])).alias("at", "window"))
    return rows.select(key, "at", "window", F.filter(F.slice("words", F.col("at") + 1, F.col("size")), lambda w: w.startswith(MARK)).alias("slots"))


def candidates(docs: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """Ids of documents that share any window with the benchmark."""
    hashes = _hashed(_words("text"), [F.lit(s) for s in sizes])
    return docs.select("doc_id", F.explode(hashes).alias("window")).join(windows, "window", "left_semi").select("doc_id").distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Findings: ``doc_id``, ``item_id``, ``n_windows`` shared and their ``share`` of the item's windows."""
    asked = stored(benchmark.filter("item_id is not null").select("item_id", "text").distinct().select("item_id", _words("text").alias("words"))
                   .filter("size(words) > 0").withColumn("size", F.least(F.size("words"), F.lit(size))))
    sizes = sorted(r["size"] for r in asked.select("size").distinct().collect()) or [size]
    items = template_windows(asked, "item_id")
    n_items = items.groupBy("item_id").agg(F.countDistinct("window").alias("n_item"), F.countDistinct("at").alias("n_places"))
    right = items.select("item_id", F.col("at").alias("item_at"), "window", F.col("slots").alias("item_slots"))
    known = right.select("window").distinct()
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    docs = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    suspects = docs.join(stored(candidates(docs, known, sizes)), "doc_id", "left_semi")
    words = stored(suspects.select("doc_id", _words("text").alias("words")))
    sized = words.withColumn("size", F.explode(F.array(*map(F.lit, sizes))))
    hits = stored(template_windows(sized, "doc_id").join(right, "window").distinct())
    found = (hits.groupBy("doc_id", "item_id").agg(F.countDistinct("window").alias("n_windows")).join(n_items, "item_id")
             .withColumn("share", F.col("n_windows") / F.col("n_item")).filter(F.col("share") >= SHARED_WINDOWS))

    # A place takes the nearest hit of each item window. The place null takes the first hits of the
    # whole document, for items whose parts stand far from each other.
    offset = F.col("at") - F.col("item_at")
    places = F.concat(F.sequence(offset - SHIFT, offset + SHIFT), F.array(F.lit(None).cast("int")))
    placed = hits.join(found.select("doc_id", "item_id", "n_places"), ["doc_id", "item_id"]).withColumn("place", F.explode(places))
    nearest = F.struct(F.coalesce(F.abs(offset - F.col("place")), F.col("at")).alias("away"), "at", "item_slots", "slots")
    aligned = placed.groupBy("doc_id", "item_id", "place", "item_at", "n_places").agg(F.min(nearest).alias("s"))

    # Each value of the item should stand for one value of the document.
    pairs = aligned.select("doc_id", "item_id", "place", "item_at", "n_places", F.explode_outer(F.arrays_zip("s.item_slots", "s.slots")).alias("slot"))
    value = F.struct("slot.item_slots", "slot.slots")
    slots = pairs.groupBy("doc_id", "item_id", "place", "n_places").agg(
        F.size(F.collect_set("item_at")).alias("n_at"), F.size(F.collect_set("slot.item_slots")).alias("n_asked"),
        F.size(F.collect_set(F.when(F.col("slot").isNotNull(), value))).alias("n_pairs"))
    agree = slots.filter((F.col("place").isNull() | (F.col("n_at") >= SHARED_WINDOWS * F.col("n_places"))) & (F.col("n_asked") >= CONSISTENT_SLOTS * F.col("n_pairs")))
    return found.join(agree, ["doc_id", "item_id"], "left_semi").select("doc_id", "item_id", "n_windows", "share")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents, all columns kept."""
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"] == found["_found"], "left_anti")
