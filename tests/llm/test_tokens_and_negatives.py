"""Packing, token alignment and hard negatives against brute force on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from playlytics.llm import hard_negatives, packing, token_alignment
from playlytics.llm.vocabulary import default_path, load_byte_bpe

BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the vocabularies")
ODD = [None, "", " ", "  two  spaces\n\n", "<|endoftext|> as text", "naïve 漢字 😀 é", "▁", "\x00\x85", "a" * 5000,
       "don't 12345 ...!!", "the same text", "the same text"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = ["the", "market", "naïveté", "zorgwumpen", "Haus", "größer", "42", "x=1;", "données", "\n", "running"]
    return ODD + [" ".join(rng.choices(words, k=int(rng.paretovariate(0.7)) % 4000)) for _ in range(150)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(None if i == 20 else i % 100, t, "kept") for i, t in enumerate(texts)]  # null and repeated ids
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(4).cache()


def test_ids_equal_those_of_the_slower_library(texts):
    slow, fast = Tokenizer.from_file(default_path(BPE)), load_byte_bpe(default_path(BPE))
    for special in (True, False):
        slow.encode_special_tokens = not special
        for text in [*(t or "" for t in texts), " " * 1_500_000]:
            assert fast.encode(text, special).tolist() == slow.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_and_wastes_little(spark, documents, texts):
    found = packing.pack_documents(documents, default_path(BPE), size=64)
    rows = found.collect()
    bpe = load_byte_bpe(default_path(BPE))
    expected = Counter(tuple([*bpe.encode(t or "", special=True).tolist(), 2]) for t in texts)
    whole, sequences = Counter(), {}
    ids = lambda r: np.frombuffer(r.ids, "<u4").tolist()
    for r in rows:
        assert r.length == len(ids(r)) <= 64 and (r.length == 64 or r.piece == 0)
        sequences.setdefault(r.sequence_id, []).append(r)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    documents_found, by_doc = Counter(), {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
    for doc_id, parts in by_doc.items():
        if sum(r.piece == 0 for r in parts) == 1:  # an id used once
            parts = sorted(parts, key=lambda r: r.piece)
            tokens = [i for r in parts for i in ids(r)]
            assert [r.start for r in parts] == np.cumsum([0, *[r.length for r in parts[:-1]]]).tolist()
            assert expected[tuple(tokens)] > 0
            documents_found[tuple(tokens)] += 1
    assert sum(documents_found.values()) > 30
    assert Counter(i for t, n in expected.items() for i in t * n) == Counter(i for r in rows for i in ids(r))
    least = -(-sum(r.length for r in rows) // 64)
    assert len(sequences) <= 1.03 * least + 1
    joined = packing.join_sequences(found).collect()
    assert len(joined) == len(sequences) and sum(len(r.ids) for r in joined) == 4 * sum(r.length for r in rows)
    assert packing.pack_documents(documents.limit(0), default_path(BPE)).count() == 0


def test_runs_equal_packing_one_by_one():
    rng = random.Random(2)
    for _ in range(200):
        size = rng.choice([5, 16, 33])
        lengths = sorted((rng.randint(1, size) for _ in range(rng.randint(0, 60))), reverse=True)
        rooms: list[int] = []
        for length in lengths:
            fits = [room for room in rooms if room >= length]
            rooms.remove(min(fits)) if fits else None
            rooms.append((min(fits) if fits else size) - length)
        filled: dict[int, list[tuple[int, int]]] = {}
        placed: Counter = Counter()
        for length, first, n, each, sequence, room in packing.best_fit(Counter(lengths), size):
            assert placed[length] == first
            placed[length] += n
            for i in range(n):
                filled.setdefault(sequence + i // each, []).append((size - room + i % each * length, length))
        assert placed == Counter(lengths)
        for places in filled.values():
            ends = [0, *[offset + length for offset, length in sorted(places)]]
            assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= size
        assert sorted(size - sum(n for _, n in p) for p in filled.values()) == sorted(rooms)


@pytest.mark.parametrize("common_pairs", [0, 40, 1 << 20])
def test_alignment_matches_brute_force(documents, texts, common_pairs):
    slow = Tokenizer.from_file(default_path(BPE))
    slow.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=default_path(PIECES))
    tokens_a, tokens_b = load_byte_bpe(default_path(BPE)).tokens, token_alignment.PieceModel(default_path(PIECES)).tokens
    facts = []
    for text in texts:
        owners = []
        a, b = slow.encode(" " + (text or ""), add_special_tokens=False).ids, model.encode(text or "")
        for ids, tokens in ((a, tokens_a), (b, tokens_b)):
            owners.append([i for i, t in enumerate(ids) for _ in tokens[t]])
        if not text or any(b"".join(t[i] for i in ids) != (" " + text).encode() for ids, t in ((a, tokens_a), (b, tokens_b))):
            facts.append((0, 0, 0, [], ""))
            continue
        links = sorted(set(zip(*owners)))
        cut = lambda o: {i for i in range(1, len(o)) if o[i] != o[i - 1]} | {len(o)}
        groups, at = [], 0
        for end in sorted(cut(owners[0]) & cut(owners[1])):
            groups.append("|".join(",".join(str(ids[i]) for i in dict.fromkeys(o[at:end])) for ids, o in zip((a, b), owners)))
            at = end
        facts.append((len(a), len(b), len(groups), [(a[i], b[j]) for i, j in links], sha256(";".join(groups).encode()).hexdigest()))
    held = Counter(pair for f in facts for pair in set(f[3]))
    best: dict[int, int] = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    expected = Counter((n_a, n_b, groups, len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), digest)
                       for n_a, n_b, groups, links, digest in facts)
    found = token_alignment.align_tokenizers(documents, default_path(BPE), default_path(PIECES), common_pairs).collect()
    assert Counter(tuple(r)[1:] for r in found) == expected
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in documents.collect())


def test_alignment_of_no_documents(documents):
    assert token_alignment.align_tokenizers(documents.limit(0), default_path(BPE), default_path(PIECES)).count() == 0


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = np.floor(256 * (centres[rng.integers(0, 6, 700)] + 0.4 * rng.normal(size=(700, 8)))).astype(int)
    vectors[50:60] = vectors[0]  # equal scores
    rows = [(i, int(rng.integers(0, 4)), v.tolist(), i % 10 == 0) for i, v in enumerate(vectors)]
    rows[30] = (rows[31][0], *rows[30][1:])  # a repeated id
    odd = [(None, 1, [1] * 8, True), (900, None, [1] * 8, True), (901, 1, None, True), (902, 1, [1, None], True),
           (910, 1, [5, 5], True), (911, 1, [5, 4], False), (912, 2, [4, 3], False), (920, 9, [0] * 8, True)]
    items = spark.createDataFrame(rows + odd, "item_id bigint, label int, vector array<bigint>, is_anchor boolean")
    expected = Counter()
    valid = [r for r in rows + odd if None not in r and None not in r[2]]
    for anchor in valid:
        if anchor[3]:
            scored = sorted((-int(np.dot(anchor[2], r[2])), r[0], r[1]) for r in valid if r is not anchor and len(r[2]) == len(anchor[2]))
            for s, positive, _ in [x for x in scored if x[2] == anchor[1]][:5]:
                hard = [x for x in scored if x[2] != anchor[1] and 50 * -s <= 100 * -x[0] <= 95 * -s][:3]
                expected.update((anchor[0], positive, rank, x[1], -s, -x[0]) for rank, x in enumerate(hard, 1))
    assert len(expected) > 300
    find = lambda: Counter(tuple(r) for r in hard_negatives.mine_hard_negatives(items).collect())
    assert find() == expected
    plant = hard_negatives.plant_trees
    monkeypatch.setattr(hard_negatives, "plant_trees", lambda anchors: plant(anchors, 15))  # several trees
    monkeypatch.setattr(hard_negatives, "_SCORES", 500)
    monkeypatch.setattr(hard_negatives, "PART_ITEMS", 100)
    assert find() == expected
    assert hard_negatives.mine_hard_negatives(items.limit(0)).count() == 0
