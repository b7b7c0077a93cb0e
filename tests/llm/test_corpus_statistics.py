"""Word-level BPE, source divergence and whitening against plain versions, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from txnguard.llm import source_divergence as divergence
from txnguard.llm.perfect_hash import PerfectHash, digests
from txnguard.llm.whitening import whiten
from txnguard.llm.word_bpe import WordBpe, decode_ids, encode_texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts: odd white space, special strings, case and accents, a very long word.
ODD_TEXTS = [None, "", " \n\t ", "a", "It's WE'LL, don't!", "x" * 5000, "ab " * 3000, "a<|endoftext|>b <|startoftext|>",
             "\x1c\x1fA\x85b c\x0bd", "ΟΔΟΣ İstanbul ǅ Å é", "1234 ２３ ² 🙂👍🏽 한국어 中文", "\x00 ﻿~", "withthatatan. withthatatan"]


def test_word_bpe_equals_the_library(spark):
    library, draw = Tokenizer.from_file(TOKENIZER), random.Random(3)
    parts = [*"aB sSt'.,Éß\n1", "ing", "tion", "İ", "Σ", "<|endoftext|>", "́"]
    texts = ODD_TEXTS + ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(400)]
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(0, "again", "clash", 1)]
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, token_ids string, known int"), TOKENIZER)
    found = sorted((r.doc_id, list(r.token_ids), r.text) for r in decode_ids(encoded, TOKENIZER).collect())
    wanted = []
    for doc, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        wanted.append((doc, ids, library.decode(ids, skip_special_tokens=False)))
    assert found == sorted(wanted)
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).collect() == []


def test_forgotten_pieces_keep_their_ids():
    with open(TOKENIZER, encoding="utf-8") as file:
        content = file.read()
    small, large, draw = WordBpe(content, remembered=5), WordBpe(content), random.Random(4)
    for _ in range(200):
        text = " ".join(draw.choices(["over", "Over.", "under,", "é", "they're", "x1", "over"], k=6))
        assert small.encode(text) == large.encode(text)


def test_unsupported_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            WordBpe(file.read())


@pytest.mark.parametrize("size", [1, 2, 3, 10, 5000])
def test_perfect_hash(size):
    keys = [f"key{i}".encode() for i in range(size)]
    hashed, others = PerfectHash.of(keys), [f"other{i}".encode() for i in range(100)]
    words = keys[::-1] + others
    slots = hashed.find(pa.array(words), digests(words))
    assert sorted(slots[:size]) == list(range(size)) and set(slots[size:]) == {-1}
    with pytest.raises(ValueError):
        PerfectHash.of([*keys, keys[0]])


def plain_divergence(rows, min_docs, top):
    """The same report with plain dictionaries."""
    texts = defaultdict(list)
    for text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        texts[lang or "", source or ""].append(["".join(c.lower() if c.isascii() else c for c in word) for word in found])
    result = []
    for lang in {key[0] for key in texts}:
        held = Counter(w for key in texts if key[0] == lang for doc in texts[key] for w in set(doc))
        kept = {w for w, n in held.items() if n >= min_docs}
        count = {key[1]: Counter(w for doc in texts[key] for w in doc if w in kept) for key in texts if key[0] == lang}
        whole = sum(count.values(), Counter())

        def share(counter, word):
            return 1 + 10**9 * (counter[word] + 2) // (sum(counter.values()) + 2 * len(kept))

        def ranked(source, part, values):
            best = sorted(values, key=lambda x: (-x[1], x[0].encode()))
            return [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(best, 1)]

        for one in count:
            pairs, marks = [], []
            for other in count.keys() - {one}:
                shares = [(share(count[one], w), share(count[other], w)) for w in kept]
                pairs.append((other, sum((p - q) ** 2 // (p + q) for p, q in shares)))
            for word in count[one]:
                p, q = share(count[one], word), share(whole, word)
                if p > q:
                    marks.append((word, (p - q) ** 2 // (p + q)))
            result += ranked(one, "pair", pairs) + ranked(one, "term", marks)[:top]
    return sorted(result)


@pytest.mark.parametrize("small", [False, True])
def test_source_divergence(spark, monkeypatch, small):
    """Also with many small hashes, several passes and counts that are passed on early."""
    if small:
        for name, value in {"SHARD_TERMS": 7, "HELD_TERMS": 20, "SLOT_BYTES": 100, "CELLS": 9}.items():
            monkeypatch.setattr(divergence, name, value)
    draw = random.Random(8)
    words = [f"{a}{b}" for a in "abcdeÄ中" for b in "xyzé"]
    rows = [(" ".join(draw.choices(words, weights=range(1, len(words) + 1), k=draw.randint(0, 30))), draw.choice(["en", "de"]),
             f"s{draw.randrange(6)}", "clash") for _ in range(150)]
    rows += rows[:5] + [("Ax, aX;AX9ax" * 400, "en", "s1", "clash"), (None, "en", "empty", "clash"), ("ax", None, None, "clash"),
                        ("ax by", "fr", "one", "clash"), ("", "fr", "two", "clash"), ("ax", "", None, "clash")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term string")
    found = divergence.source_divergence(docs, 10, 4, 300 if small else 64 << 20)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 10, 4)
    assert divergence.source_divergence(docs.limit(0)).collect() == []


def test_whitening(spark):
    random_numbers = np.random.default_rng(6)
    data = random_numbers.normal(size=(300, 8)) * np.array([9, 7, 5, 4, 3, 2, 1, 1]) @ random_numbers.normal(size=(8, 8))
    rows = [(i, row.tolist(), 1) for i, row in enumerate(data)] + [(1000 + i, data[0].tolist(), 1) for i in range(200)]
    odd = [(1, None, 1), (2, [1.0] * 7 + [None], 1), (3, [float("nan")] * 8, 1), (4, [float("inf")] * 8, 1), (5, [1.0], 1), (6, [], 1)]
    schema = "vec_id long, embedding array<double>, n int"
    found = whiten(spark.createDataFrame(rows + odd, schema), components=5).collect()
    x = {i: [int(np.floor(64 * c)) + 1_000_000 for c in row] for i, row, _ in rows}
    fitted = np.array(sorted(set(map(tuple, x.values()))), object)
    n, sums = len(fitted), fitted.sum(0)
    centred = (n * fitted - sums).astype(float) / n
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    variance, directions = variance[::-1], directions[:, ::-1]
    assert len(found) == 5 * len(rows)
    signs = {}
    for r in found:
        moved = n * np.array(x[r.vec_id], object) - sums
        want = float(moved.astype(float) / n @ directions[:, r.component - 1] / np.sqrt(variance[r.component - 1]))
        if abs(want) > 0.01:
            assert signs.setdefault(r.component, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(abs(want) - abs(r.whitened)) < 1e-8
        assert (r.n, r.deviation) == (n, int((moved**2).sum())) and r.identity_error < 1e-9
        assert abs(r.explained - variance[r.component - 1] / variance.sum()) < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    flat = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, [1e30, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, abs(r.whitened)) for r in flat) == [(1, 1, 1.0), (2, 1, 1.0)]
