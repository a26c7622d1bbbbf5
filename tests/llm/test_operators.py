"""Text operators against brute force, round trips and held-out rows, on small made-up tables.

All secrets, addresses, insults and texts below are invented for these tests.
"""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playlytics.llm import (decontaminate, language_id, language_model, mixing, private_data, quality,
                            queries, secret_scan, simhash, toxicity, vector_duplicates)
from playlytics.llm.components import connected_components
from playlytics.llm.fm_index import FmIndex
from playlytics.session import work_root

DOCS = "doc_id bigint, text string, spans string, score int"  # with names that operators also use


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)], DOCS)


def _words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def test_secrets_and_ledger(spark):
    key = "0123456789abcdef" * 2
    docs = _docs(spark, [f'ä token = "{key}"', None, "", "password: short", f'ä token = "{key}"', "AKIA" + "Q" * 12])
    ledger = f"{work_root(spark, 'ledger')}/l"
    find = lambda df, rules=secret_scan.RULES: {
        r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in
        secret_scan.scan_versions(df.drop("spans"), "text", ledger, rules).collect()}
    expected = {0: [("assign", 2, 43), ("hex", 11, 43)], 1: [], 2: [], 3: [], 4: [("assign", 2, 43), ("hex", 11, 43)],
                5: [("access", 0, 16)]}
    assert find(docs) == expected
    blobs = spark.read.parquet(ledger).count()
    assert blobs == 4  # repeated and empty texts are one blob each
    assert find(docs) == expected and spark.read.parquet(ledger).count() == blobs  # nothing scanned again
    newer = secret_scan.SpanRule("hex", "[0-9a-f]{40,}", version=2)
    assert find(docs, (secret_scan.ASSIGNED, newer))[0] == [("assign", 2, 43)]
    assert find(docs.limit(0)) == {}


def test_a_text_with_very_many_secrets_takes_seconds(spark):
    n = 200_000
    docs = _docs(spark, [f"{'ab12' * 8} é\n" * n])
    started = time.monotonic()
    spans = secret_scan.scan_versions(docs.drop("spans"), "text", f"{work_root(spark, 'ledger')}/l").select(
        F.size("spans"), F.element_at("spans", 1), F.element_at("spans", -1)).first()
    assert spans[0] == n and (spans[1].start, spans[2].start) == (0, 35 * (n - 1))
    assert time.monotonic() - started < 60


def test_private_data_spans_and_masks(spark):
    docs = _docs(spark, ["mail é jo@example.com now", "1.2.3.4 and 999.1.1.1", "card 4111 1111 1111 1111", None, "",
                         "+1 (212) 555-0188", "4111 1111 1111 1112"])
    found = private_data.find_private(docs)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.strict] for r in found.collect()}
    assert got == {0: [("email", 7, 21)], 1: [("ip", 0, 7)], 2: [("card", 5, 24)], 3: [], 4: [], 5: [("phone", 0, 17)], 6: []}
    masked = docs.drop("spans").join(found, "doc_id").orderBy("doc_id")
    texts = [r[0] for r in masked.select(private_data.mask_spans(masked["text"], masked["spans"])).collect()]
    assert texts[:4] == ["mail é [EMAIL] now", "[IP] and 999.1.1.1", "card [CARD]", None]
    assert private_data.find_private(docs.limit(0)).count() == 0


def test_reliability_separates_labelers():
    likely = private_data.label_reliability({(1, 1, 1): 80, (1, 1, 0): 40, (-1, -1, 0): 60, (0, -1, 0): 30, (1, -1, 0): 5})
    assert likely[1, 1, 1] > 0.9 and likely[-1, -1, 0] < 0.1


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), rng.randint(0, 60)) for i in range(3000)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint"))
    got = mix.collect()
    assert len(got) == len(rows) and all(r.taken <= 2 * r.size for r in got)
    taken, targets = {}, {}
    for r in got:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert all(abs(taken[s] - targets[s]) <= 60 for s in targets)
    assert sorted(got, key=lambda r: r.doc_id) == sorted(mix.collect(), key=lambda r: r.doc_id)
    empty = spark.createDataFrame([], "doc_id bigint, source string, size bigint")
    assert mixing.mix_sources(empty).count() == 0


def test_trie_join_finds_all_close_fingerprints(spark):
    rng = random.Random(5)
    marks = set()
    for _ in range(12):
        mark = rng.getrandbits(64)
        for _ in range(8):
            marks.add(mark)
            for _ in range(rng.choice([1, 2, 3])):
                mark ^= 1 << rng.randrange(64)
    marks = sorted(m - (1 << 64) if m >> 63 else m for m in marks)
    expected = {(a, b) for i, a in enumerate(marks) for b in marks[i + 1:] if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2}
    found = simhash.close_fingerprints(spark.createDataFrame([(m,) for m in marks], "fingerprint bigint"), 2)
    assert {(min(r), max(r)) for r in map(tuple, found.collect())} == expected


def test_near_duplicates_of_odd_texts(spark):
    long = _words(random.Random(1), 900)
    docs = _docs(spark, [long, long.upper(), None, "", "two words", "other text altogether here"])
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_index_counts_and_locates():
    rng = np.random.default_rng(2)
    text = rng.integers(1, 5, 600)
    index = FmIndex(text)
    phrases = rng.integers(1, 5, (40, 4))
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        expected = [i for i in range(597) if (text[i:i + 4] == phrase).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == expected


def test_contamination_spans(spark):
    rng = random.Random(4)
    item, short = _words(rng, 20), "quite short item"
    docs = _docs(spark, [f"intro {item}, end", f"{_words(rng, 30)} Quite-SHORT item!", None, "", " ".join(item.split()[:12])])
    tests = spark.createDataFrame([("1", item), ("2", short), (None, None)], "item_id string, text string")
    got = {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in
           decontaminate.find_contamination(docs, tests).collect()}
    assert got == {0: (22, [(1, 21)], ["1"]), 1: (33, [(30, 33)], ["2"]), 2: (0, [], []), 3: (0, [], []), 4: (12, [], [])}
    assert decontaminate.find_contamination(docs, tests.limit(0)).count() == 5


def test_languages_on_held_out_rows(spark):
    rng = random.Random(6)
    rows = [(i, _words(rng, 30, "aeioukl" if i % 2 else "bcdfguo"), "xx" if i % 2 else "yy") for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, "xx"), (901, "12 !?", "yy"), (902, "text", None)],
                                 "doc_id bigint, text string, lang string")
    model = language_id.train(docs.where("doc_id < 200 or doc_id >= 900"))
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[200:]) >= 95
    assert got[900].lang_pred == got[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())
    assert language_id.identify(docs, language_id.train(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        toxic = int(i % 3 == 0)
        text = _words(rng, 40).split() + (rng.sample(["zorgwump", "quixnarf", "vlimtosk"], 2) if toxic else [])
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 400"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, _words(rng, 20) + " z.o.r.g.w.u.m.p quixxnarf")],
                                "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in toxicity.score_texts(docs.select("doc_id", "text").unionByName(odd), model).collect()}
    assert sum((got[i] >= 0.5) == t for i, _, t in rows[400:]) >= 190
    assert got[1000] < 0.5 and got[1001] < 0.5 and got[1002] >= 0.5  # letters split and added
    assert toxicity.train(docs.where("toxic = 0")).score("zorgwump") < 0.5


def test_hundreds_of_different_insults_are_learned(spark):
    rng = random.Random(15)
    usual, insults = _words(rng, 2000, "abcdeghilmnoprstu").split(), _words(rng, 400, "fjkqvwxyzaeou").split()
    insults = [f"{word}{other}" for word, other in zip(insults, reversed(insults))]
    rows = [(i, " ".join(rng.choices(usual, k=40) + (rng.sample(insults, 2) if i % 3 == 0 else [])), int(i % 3 == 0))
            for i in range(9000)]
    model = toxicity.train(spark.createDataFrame(rows[:7500], "doc_id bigint, text string, toxic int"))
    found = {toxic: [model.score(text) >= 0.5 for _, text, t in rows[7500:] if t == toxic] for toxic in (0, 1)}
    assert sum(found[1]) >= 0.9 * len(found[1]) and sum(found[0]) <= 0.05 * len(found[0])


def test_toxicity_scores_are_chances_however_many_clean_labels(spark, tmp_path):
    rng = random.Random(11)
    documents, labels = [], []
    for i in range(11000):
        toxic = int(i % 11 == 0)
        # One clean document in five quotes the insult too, so its presence leaves real doubt.
        insult = ["zorgwump"] if toxic or rng.random() < 0.2 else []
        documents.append((i, " ".join(_words(rng, 12).split() + insult)))
        labels.append((i, toxic))
    spark.createDataFrame(documents, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    scores = [r.score for r in queries.document_toxicity(spark, str(tmp_path)).collect()]
    assert sum(scores) / len(scores) == pytest.approx(1 / 11, rel=0.15)


def test_katz_scores_match_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdeF", [9, 5, 3, 2, 1, 1], k=12)) for _ in range(90)] + [None, "", "new a new", "a a"]
    texts = [t for t in texts for _ in range(2)]
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 100)  # several blocks, so counts must travel
    docs = _docs(spark, texts)
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs["doc_id"] < 100).collect()}

    split = [(t or "").lower().split() + ["</s>"] for t in texts]
    words = Counter(w for t in split[:100] for w in t)
    pairs = Counter(p for t in split[:100] for p in zip(["</s>", *t], t))
    whole = sum(words.values()) + len(words) + 1
    discount = language_model.good_turing(Counter(pairs.values()))

    def chance(before, word):
        alone = lambda w: (words[w] + 1) / whole
        if before not in words:
            return alone(word)
        after = {w: n * discount[n] if n in discount else n - language_model.LEAST_DISCOUNT
                 for (b, w), n in pairs.items() if b == before}
        rest = (1 - sum(after.values()) / words[before]) / (1 - sum(map(alone, after)))
        return after[word] / words[before] if word in after else rest * alone(word)

    for before in [*words, "new"]:  # None stands for all words never seen
        assert sum(chance(before, w) for w in [*words, None]) == pytest.approx(1)
    assert len(got) == len(texts)
    for i, text in enumerate(split):
        assert (got[i].n_tokens, got[i].n_known) == (len(text), sum(w in words for w in text))
        assert got[i].train_tokens == sum(words.values())
        assert got[i].base_score == pytest.approx(sum(math.log10((words[w] + 1) / whole) for w in text))
        assert got[i].score == pytest.approx(sum(math.log10(chance(*p)) for p in zip(["</s>", *text], text)))
    assert language_model.score_texts(docs.limit(0), docs["doc_id"] < 100).count() == 0
    untrained = language_model.score_texts(docs, docs["doc_id"] < 0).collect()
    assert len(untrained) == len(texts) and {r.score for r in untrained} == {0.0}


def test_language_model_scores_rows_without_an_id(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, "a c"), (None, "a b a"), (None, None)], "doc_id bigint, text string")
    got = language_model.score_texts(docs, F.col("doc_id") > 0).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 1), (0, 4), (1, 4), (2, 3)]
    same = [r.score for r in got if r.n_tokens == 4]
    assert same[0] == pytest.approx(same[1]) and {r.train_tokens for r in got} == {7}


def test_quality_on_held_out_rows(spark):
    rng = random.Random(9)
    rows = [(i, _words(rng, 40) if i % 4 else " ".join(w + "%%%" for w in _words(rng, 40).split()), "s", None, 100)
            for i in range(400)]
    docs = spark.createDataFrame(rows + [(999, None, None, None, None)],
                                 "doc_id bigint, text string, source string, lang string, n_chars bigint")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id bigint, quality int")
    got = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    assert sum((got[i] >= 0.5) == (i % 4 > 0) for i in range(200, 400)) >= 195 and 0 <= got[999] <= 1
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_quality_views_teach_each_other_over_all_documents(spark):
    """Good and bad texts differ in their words alone, and few are labelled; the source is a noisy hint."""
    rng = random.Random(14)
    good, bad = (_words(rng, 60, letters).split() for letters in ("abcdefgh", "hgfedcba"))
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=30)), f"s{i % 2 if rng.random() < 0.95 else 2}", None, 100)
            for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, "x", None, None, None), (None, None, None, None, None)],
                                 "doc_id bigint, text string, source string, lang string, n_chars bigint")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id bigint, quality int")
    got = [(r.doc_id, r.score) for r in quality.score_quality(docs, labels).collect()]
    assert len(got) == 3002 and all(0 <= score <= 1 for _, score in got)
    assert sum((score >= 0.5) == i % 2 for i, score in got if i is not None and i >= 100) >= 0.97 * 2900
    assert quality.score_quality(docs.limit(0), labels).collect() == []


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(10)
    base = rng.normal(size=(40, 16))
    rows = np.vstack([base, base[:15] + 0.05 * rng.normal(size=(15, 16)), base[:5], 3 * base[:2]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id bigint, embedding array<float>")
    got = {r.vec_id: r for r in vector_duplicates.near_vectors(vectors).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = np.array([got[i].n_links for i in range(len(rows))])
    assert len(got) == len(rows) + len(odd) and (links <= near.sum(1) - 1).all()
    assert links.sum() >= 0.9 * (near.sum() - len(rows))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(rows), len(got)))
    assert got[55].component_id == 0 and not got[55].kept


def test_pipeline_keeps_documents_with_null_and_repeated_ids(spark, tmp_path):
    rng = random.Random(12)
    text = lambda: _words(rng, 40)
    item, copied = text(), text()
    rows = [(i, text()) for i in range(100, 160)]
    rows += [(None, text()), (None, text()), (7, text()), (7, text())]
    private = [(None, text()), (8, text()), (8, text())]
    copies = [(9, copied), (9, copied), (None, copied), (None, item), (7, item)]
    documents = [*rows, *[(i, f"{t} jo@example.com") for i, t in private], *copies]
    documents = [(i, t, "xx", "web", len(t)) for i, t in documents]
    documents += [(i, _words(rng, 40, "rstuvwxyz"), "yy", "web", 1) for i in range(200, 260)]
    spark.createDataFrame(documents, "doc_id bigint, text string, lang string, source string, n_chars bigint"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).where("lang = 'xx'").collect()
    expected = [*rows, *[(i, f"{t} [EMAIL]") for i, t in private], (9, copied)]
    assert Counter((r.doc_id, r.text) for r in got) == Counter(expected)
    assert all(r.copies in (1, 2) and r.n_chars == len(r.text) for r in got)


def test_pipeline_of_no_documents_and_without_language_labels(spark, tmp_path):
    rng = random.Random(13)
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, spans string"
    rows = [(i, _words(rng, 30), None, "web", 1, 7, "own") for i in range(20)]
    spark.createDataFrame([("1", "quite another text")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (rows, []):
        docs = spark.createDataFrame(stage, schema)
        for _, step in corpus_pipeline.STAGES:
            docs = step(spark, docs, str(tmp_path))
        got = docs.collect()
        assert docs.columns == [*(c.split()[0] for c in schema.split(", ")), "copies"]
        assert {(r.doc_id, r.text, r["row"], r.spans) for r in got} == {(r[0], r[1], 7, "own") for r in stage}


def test_mix_meets_targets_with_null_and_repeated_ids(spark):
    rows = [(None if i % 3 else i % 10, "ab"[i % 2], 10, i // 4) for i in range(2000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, key bigint"),
                             draw_by="key").collect()
    for source in "ab":
        rows = [r for r in got if r.source == source]
        assert len(rows) == 1000 and abs(sum(r.taken for r in rows) - rows[0].target) <= 10
