"""Document operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from eventlens.llm import byte_bpe, decontamination, disclosure, fingerprints, line_quality, near_duplicates, repeated_passages, toxicity
from eventlens.llm.text import held_out

LETTERS = "abcdefghij"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(LETTERS, k=rng.randint(2, 6))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_near_duplicates_link_edited_copies_only(spark, odd_documents):
    base, rows = prose(1, 300), []
    for k in range(30):  # a group of copies, each with one word changed
        words = list(base)
        words[k * 9] = "changed"
        rows.append(" ".join(words))
    rows += [" ".join(base), " ".join(base), " ".join(base[:150] + prose(2, 150))] + [" ".join(prose(k, 80)) for k in range(10, 30)]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(frame(spark, rows)).collect()}
    assert {got[k].class_id for k in range(32)} == {0}
    assert all(got[k].class_id == k and got[k].n_links == 0 for k in range(32, len(rows)))
    odd = near_duplicates.near_duplicate_classes(odd_documents).collect()
    assert len(odd) == 8 and {r.doc_id: r.class_id for r in odd} == {1: 1, 2: 1, 3: 3, 4: 3, None: None, 5: 5, 6: 6, 7: 7}
    kept = near_duplicates.keep_one_per_class(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == 6
    assert near_duplicates.near_duplicate_classes(odd_documents.limit(0)).count() == 0


def test_near_duplicate_classes_hold_every_link_of_a_large_group(spark, monkeypatch):
    # Copies with two to six words changed each: most are similar to some others, few to any given one.
    base, rng, rows = prose(1, 300), random.Random(2), []
    for k in range(300):
        words = list(base)
        for at in rng.sample(range(300), rng.randint(2, 6)):
            words[at] = f"changed{k}"
        rows.append(" ".join(words))
    docs = frame(spark, rows)
    idf, texts = near_duplicates.idf_table(docs), pa.array(rows)
    want = list(range(len(rows)))
    for a in range(len(rows)):
        near = near_duplicates.similarity(pa.array([rows[a]] * len(rows)), texts, idf) >= near_duplicates.THRESHOLD
        joined = {want[b] for b in np.flatnonzero(near)} | {want[a]}
        want = [min(joined) if c in joined else c for c in want]
    assert 1 < len(set(want)) < len(rows)
    for size in (near_duplicates.BUCKET_BLOCK_BYTES, 100_000):  # one block for each bucket, and several
        monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK_BYTES", size)
        got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
        assert [got[k] for k in range(len(rows))] == want


def test_bpe_equals_tiktoken_and_gives_back_every_text(spark, odd_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab  \n\t's'reé中1½\u0085😀!_", k=rng.randint(0, 60))) for _ in range(300)]
    with open(path, "rb") as lines:
        ranks = byte_bpe.read_ranks(lines)
    exact = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = frame(spark, texts).union(odd_documents.select(F.col("doc_id") + 1000, "text"))
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).join(docs, "doc_id").collect()
    assert len(rows) == 307
    for r in rows:
        assert r.ids == exact.encode_ordinary(r.text or "") and bytes(r.decoded).decode() == (r.text or "")


def test_repeated_windows_are_removed_exactly(spark, odd_documents):
    shared, size = prose(3, 60), 35
    texts = [" ".join(prose(4, 50) + shared + prose(5, 50)), " ".join(prose(6, 20) + shared[5:45]), "run " * 90, "ab ba " * 40,
             " ".join(shared[:34]), " ".join(prose(7, 200)), "run " * 34 + "end"]
    docs = frame(spark, texts).union(odd_documents.filter("doc_id is not null").select(F.col("doc_id") + 100, "text"))
    words = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.collect()}
    seen = Counter(tuple(w[i:i + size]) for w in words.values() if len(w) < 1000 for i in range(len(w) - size + 1))
    got = {r.doc_id: r for r in repeated_passages.kept_digests(docs, size).collect()}
    assert len(got) == len(words)
    for key, w in words.items():
        if len(w) < 1000:
            gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
            assert (got[key].n_words, got[key].n_removed) == (len(w), len(gone))
    assert got[105].n_removed == 60_000


def test_fingerprints_tell_edits_from_other_texts(spark, odd_documents):
    rng = random.Random(8)
    vocabulary = prose(9, 400)
    docs = frame(spark, [" ".join(rng.choices(vocabulary, k=200)) for _ in range(60)])
    rows = fingerprints.edit_report(docs).collect()
    assert len(rows) == 60 and sum(r.near_edited > r.near_next for r in rows) >= 57
    odd = {r.doc_id: r for r in fingerprints.edit_report(odd_documents).collect()}
    assert len(odd) == 7 and odd[3].fingerprint == odd[4].fingerprint and odd[1].n_chars == 0
    assert fingerprints.edit_report(odd_documents.limit(0)).count() == 0


def test_reworded_benchmark_questions_are_found(spark, odd_documents):
    items = spark.createDataFrame([(1, "If Anna buys 12 apples for 3 dollars each, how much does Anna pay for the 12 apples?"), (2, None)], "item_id long, text string")
    docs = frame(spark, ["So: If Bob buys 7 apples for 5 dollars each, how much does Bob pay for the 7 apples? Well.",
                         "If Bob buys 7 apples for 5 dollars each, how much does Carl pay for the 9 apples?", "If Anna buys apples, fine."])
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs.union(odd_documents.select(F.col("doc_id") + 10, "text")), items).collect()] == [(0, 1)]
    assert decontamination.decontaminate(odd_documents, items).count() == 8
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_short_items_are_found_at_any_place_of_a_long_text(spark):
    items = spark.createDataFrame([(1, "why do cats always land on their feet"), (2, "who painted the ceiling")], "item_id long, text string")
    texts = [" ".join(prose(1, 100 + k) + [".", question] + prose(2, 50)) for question in ("Why do cats always land on their feet?", "Who painted the ceiling?") for k in range(4)]
    found = decontamination.contaminated(frame(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, 1 + k // 4) for k in range(8)]


def test_a_question_is_found_beside_its_variants(spark):
    question = "A shop sells 12 pens for 30 coins and 45 books for 70 coins, so what do 12 pens and 45 books cost?"
    numbers = "Sort 4 8 15 16 23 42 7 99 31 64 12 5"
    items = spark.createDataFrame([(1, question), (2, numbers)], "item_id long, text string")
    variant = "A shop sells 11 pens for 20 coins and 13 books for 90 coins, so what do we pay?"
    docs = frame(spark, [f"{variant} {question}", f"{question} {variant}", f"Please: {numbers}"])
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()) == [(0, 1), (1, 1), (2, 2)]


def test_reworded_items_are_told_from_texts_of_the_same_shape(spark):
    # Made-up items of words and values that recur; each document holds one between other words.
    rng, items, rows, want = random.Random(12), [], [], set()
    for k in range(40):
        words = prose(700 + k, 14)
        slots = rng.sample(range(10, 99), 3)
        order = [0, 1, 2, *rng.choices(range(3), k=3)]
        places = sorted(rng.sample(range(1, 14), 6))

        def written(values: list[int], words: list[str] = words, places: list[int] = places) -> str:
            out = list(words)
            for at, value in zip(places, values, strict=True):
                out[at] = str(value)
            return " ".join(out)

        items.append((k, written([slots[i] for i in order])))
        others = rng.sample(range(100, 999), 6)
        for consistent in (True, False):
            if consistent:
                want.add((len(rows), k))
            rows.append(" ".join([*prose(k, 30), written([others[i] for i in order] if consistent else others), *prose(k + 50, 30)]))
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == want


def test_a_table_of_numbers_is_no_leak(spark):
    numbers, rng = "Sort 4 8 15 16 23 42 7 99 31 64 12 5", random.Random(3)
    items = spark.createDataFrame([(1, numbers), (2, "3 1 4 1 5 9 2 6 5 3")], "item_id long, text string")
    docs = frame(spark, [" ".join(str(rng.randint(0, 999)) for _ in range(2000)), "Sort " + " ".join(map(str, range(500, 530))), f"7 7 {numbers} 8", "pi 3 1 4 1 5 9 2 6 5 3"])
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()) == [(2, 1), (3, 2)]


def test_repeated_rows_and_ids_are_documents_of_their_own(spark):
    shared, other = " ".join(prose(1, 60)), " ".join(prose(2, 80))
    rows = [(1, shared), (1, shared), (1, other), (2, "end"), (None, other), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in repeated_passages.kept_digests(docs).collect())
    assert got == [(0, 0, 0), (0, 80, 80), (1, 60, 60), (1, 60, 60), (1, 80, 80), (2, 1, 0)]
    classes = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in classes) == [(0, 0), (0, 1), (1, 1), (1, 1), (1, 1), (2, 2)]
    kept = near_duplicates.keep_one_per_class(docs.filter("doc_id is not null"))
    assert sorted(tuple(r) for r in kept.collect()) == sorted([(1, shared), (1, other), (2, "end")])


def test_signs_within_words_are_counted_by_themselves():
    at = toxicity.FEATURES.index("mixed")
    assert toxicity.measure("a5b word", {}, frozenset())[at] == toxicity.measure("a5b word 1", {}, frozenset())[at] > 0
    assert toxicity.measure("a word, 5 or 1", {}, frozenset())[at] == 0


def test_personal_data_is_located_like_plain_patterns_do(spark, odd_documents):
    # Addresses and numbers here are invented; 4111 1111 1111 1111 is the usual test card.
    parts = ["a", "b@", "x.y", ".", "22", "4111 1111 1111 1111", " ", "-", "+1 ", "(555) 1234567", "10.0.0.1", "300.1.1.1", "_", "é😀", "a@b.c", "", "\n"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(500)]
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind: int, value: str) -> bool:
        digits = [int(c) for c in re.sub("[^0-9]", "", value)]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return [True, kind != 1 or all(int(p) < 256 for p in value.split(".")), 12 <= len(digits) <= 19 and luhn % 10 == 0, 9 <= len(digits) <= 15][kind]

    for r in disclosure.with_entities(frame(spark, texts)).collect():
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, texts[r.doc_id]) if valid(k, m[0]))
        assert [(e.start, e.kind, e.stop) for e in r.entities] == want
    assert disclosure.find_personal_data(odd_documents).count() == 8
    clean = disclosure.sanitise(odd_documents)
    assert clean.columns == odd_documents.columns and clean.exceptAll(odd_documents).count() == 0


def test_a_term_that_names_an_entity_is_disclosing(spark):
    # Made-up messages: the word "quartermaster" stands beside one address in changing surroundings.
    texts = [f"{' '.join(prose(k, 6))} quartermaster {' '.join(prose(k + 900, 1))} q.master@example.org {' '.join(prose(k + 500, 6))}" for k in range(4)]
    docs = frame(spark, texts + [" ".join(prose(k, 30)) for k in range(1000, 3000)])
    found = {r.doc_id: r.spans for r in disclosure.find_personal_data(docs).filter("size(spans) > 0").collect()}
    assert set(found) == {0, 1, 2, 3}
    assert all(texts[k][s.start:s.stop] == "quartermaster" for k, spans in found.items() for s in spans if s.kind == len(disclosure.KINDS))
    assert all("quartermaster" not in r.text and "[EMAIL]" in r.text for r in disclosure.sanitise(docs).filter("doc_id < 4").collect())


def test_a_disclosing_term_is_removed_everywhere(spark):
    # Made-up messages in a small corpus: the name comes twice with the address, far from it or before a comma.
    filler = [" ".join(prose(k, 30)) for k in range(40)]
    texts = [f"{filler[0]} Quartermaster, {filler[1]} q.master@example.org {filler[2]} quartermaster: yes",
             f"q.master@example.org {filler[3]} (Quartermaster) {filler[4]}", f"{filler[5]} quartermaster {filler[6]}", *filler[7:]]
    clean = {r.doc_id: r.text for r in disclosure.sanitise(frame(spark, texts)).collect()}
    assert not any("quartermaster" in text.lower() for text in clean.values())
    assert all(clean[k] == texts[k] for k in range(3, len(texts)))


def test_models_are_accurate_on_held_out_documents(spark, data_dir, odd_documents):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = line_quality.train(docs, labels, 1000)
    kept_apart = docs.join(labels.filter(held_out(F.col("doc_id"))), "doc_id")
    scored = line_quality.score_quality(kept_apart, model).join(labels, "doc_id")
    assert scored.agg(F.avg(((F.col("score") >= line_quality.THRESHOLD).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.97
    assert line_quality.score_quality(odd_documents, model).count() == 8
    assert line_quality.keep_good(odd_documents, model).columns == odd_documents.columns
    scored = toxicity.score_toxicity(kept_apart.select("doc_id", "text").union(docs.filter(~held_out(F.col("doc_id"))).select("doc_id", "text")), labels).join(
        labels.filter(held_out(F.col("doc_id"))), "doc_id").withColumn("p", F.col("score") >= toxicity.THRESHOLD)
    hits, toxic, false = (scored.filter(x).count() for x in ("p and toxic = 1", "toxic = 1", "p and toxic = 0"))
    assert hits > 0.7 * toxic and false < 10
    assert toxicity.score_toxicity(odd_documents, labels.limit(0)).count() == 8
