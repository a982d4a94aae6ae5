"""SentencePiece ids, token alignment and lexical search against the public library and brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventlens.llm import byte_bpe, lexical_search, sentence_pieces, token_alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


@pytest.fixture()
def mixed_documents(spark, odd_documents):
    """Made-up texts of signs that tokenizers treat apart, and odd rows."""
    rng = random.Random(7)
    parts = ["the", "in", "er", "a", "b", "  ", " ", " ", "\n", "▁", "é", "中", "😀", "\0", "12", "<s>", "<|endoftext|>", "'s", " " * 20, "²."]
    rows = [(k, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for k in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string").union(odd_documents.select(F.col("doc_id") + 1000, "text"))


def test_pieces_equal_the_library_and_decode_alike(spark, mixed_documents, paths):
    exact = SentencePieceProcessor(model_file=paths[1])
    rows = sentence_pieces.decode(sentence_pieces.encode(mixed_documents, paths[1]), paths[1]).collect()
    texts = {r.doc_id: r.text or "" for r in mixed_documents.collect()}
    assert len(rows) == 308
    for r in rows:
        assert r.ids == exact.encode(texts[r.doc_id]) and r.decoded == exact.decode(r.ids)
    rng = random.Random(3)
    lists = [[rng.choice([rng.randrange(259), rng.randrange(32_000)]) for _ in range(rng.randint(0, 6))] for _ in range(500)]
    made = spark.createDataFrame([(k, x) for k, x in enumerate(lists)], "doc_id long, ids array<int>")
    assert all(r.decoded == exact.decode(r.ids) for r in sentence_pieces.decode(made, paths[1]).collect())


@pytest.mark.parametrize("block_links", [token_alignment.BLOCK_LINKS, 500])
def test_alignment_equals_brute_force(mixed_documents, paths, monkeypatch, block_links):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block_links)
    with open(paths[0], "rb") as lines:
        ranks = byte_bpe.read_ranks(lines)
    first = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    token_of, second = {i: t for t, i in ranks.items()}, SentencePieceProcessor(model_file=paths[1])

    def ends(ids, surface):
        at, out = 0, []
        for i in ids:
            out.append((at, at := at + len(surface(i))))
        return out

    def piece(i):
        return bytes([i - second.piece_to_id("<0x00>")]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    want, count = {}, Counter()
    for r in mixed_documents.collect():
        a, b = first.encode_ordinary(f" {r.text}") if r.text else [], second.encode(r.text or "")
        if b"".join(map(piece, b)) != f" {r.text}".encode():
            a, b = [], []
        a_at, b_at = ends(a, token_of.get), ends(b, piece)
        # Sweep both sequences side by side; a group closes where both end.
        links, groups, i, j, low = [], [], 0, 0, (0, 0)
        while i < len(a):
            links.append((a[i], b[j]))
            stop_a, stop_b = a_at[i][1], b_at[j][1]
            i, j = i + (stop_a <= stop_b), j + (stop_b <= stop_a)
            if stop_a == stop_b:
                groups.append(",".join(map(str, a[low[0]:i])) + "|" + ",".join(map(str, b[low[1]:j])))
                low = (i, j)
        count.update(links)
        want[r.doc_id] = (len(a), len(b), groups, links)
    top = defaultdict(int)
    for (_, b), n in count.items():
        top[b] = max(top[b], n)
    rows = token_alignment.align_tokenizers(mixed_documents, *paths).collect()
    assert len(rows) == len(want)
    for r in rows:
        n_a, n_b, groups, links = want[r.doc_id]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (n_a, n_b, len(groups), len(links), digest)
        assert (r.n_best, r.count_sum) == (sum(count[x] == top[x[1]] for x in links), sum(count[x] for x in links))


def test_alignment_of_no_documents(mixed_documents, paths):
    assert token_alignment.align_tokenizers(mixed_documents.limit(0), *paths).count() == 0


@pytest.mark.parametrize("together", [lexical_search.RANKED_TOGETHER, 40])
def test_search_equals_brute_force(spark, odd_documents, monkeypatch, together):
    monkeypatch.setattr(lexical_search, "RANKED_TOGETHER", together)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 100 if together == 40 else 10_000)
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("", "É", "x1", "_y", "Z")]
    weights = [1 / (k + 1) for k in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(0, 60))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:5])), "doc_id long, text string").union(odd_documents.select(F.col("doc_id") + 1000, "text"))
    queries = [(k, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for k in range(20)] + [(50, None), (51, "absent"), (52, "One, one TWO"), (52, "One, one TWO"), (53, "")]
    items = spark.createDataFrame(queries, "item_id long, text string")

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(r.doc_id, Counter(terms(r.text))) for r in docs.collect()]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    want = set()
    for item, text in set(queries):
        scored = []
        for doc_id, c in held:
            m = 100 - 75 + 75 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score:
                scored.append((-score, doc_id if doc_id is not None else math.inf))
        want |= {(item, k + 1, None if d == math.inf else d, -s) for k, (s, d) in enumerate(sorted(scored)[:10])}
    assert {tuple(r) for r in lexical_search.search(docs, items).collect()} == want
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
