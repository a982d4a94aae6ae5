"""The corpus pipeline over small made-up tables: what each stage takes out or changes."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, class_id string"


def sentences(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(12)).capitalize() + "." for _ in range(n))


def junk(seed: int) -> str:
    rng = random.Random(seed)
    return "\n".join("".join(rng.choices("#$%&*|<>=0123456789 ", k=40)) for _ in range(8))


def write(spark, folder: str, docs: list[tuple], labels: list[tuple], items: list[tuple]) -> str:
    for name, rows, schema in (("documents", docs, DOCUMENT), ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_every_stage_acts_and_clean_documents_stay(spark, scratch_dir):
    texts = {k: sentences(k, 8) for k in range(60)} | {k: junk(k) for k in range(60, 120)}
    labels = [(k, int(k < 60), 0) for k in texts]
    question = "Which of the seven bridges over the northern river was the first one to carry a railway line?"
    texts |= {200: texts[0], 201: texts[1] + " end", 202: f"{sentences(202, 5)}\n{question}\n{sentences(203, 5)}",
              203: f"{sentences(204, 8)}\nWrite to a.b@example.org soon.", 204: None, 205: ""}
    rows = [(k, t, None, "made up", None, "x") for k, t in texts.items()]
    rows += [rows[2], (None, sentences(300, 8), "en", None, 1, None)]
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, write(spark, scratch_dir, rows, labels, [(1, question), (2, None)])).collect()}
    clean = set(range(60))
    assert clean <= set(got) and not set(got) & {*range(60, 120), 200, 201, 202}
    assert all(got[k].text_sha256 == hashlib.sha256(texts[k].encode()).hexdigest() and got[k].n_tokens == len(got[k].ids) > 0 for k in clean)
    assert got[203].text_sha256 == hashlib.sha256(texts[203].replace("a.b@example.org", "[EMAIL]").encode()).hexdigest()


def test_an_empty_table_passes_through(spark, scratch_dir):
    assert corpus_pipeline.run(spark, write(spark, scratch_dir, [], [], [])).count() == 0
