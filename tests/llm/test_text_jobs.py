"""Text operators against brute force, exact round trips and odd rows. All texts here are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import re

import numpy as np
import pytest

from tagwatch.llm import bpe, jaccard_join, packing, quality_rules, sharding, toxicity

SCHEMA = "doc_id long, text string, size string, node int, id int"  # clashing extra columns
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 400, 120)]
    near = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(5, 100, 9)]
    return [None, "", " \n\t ", "one", "One", "a b c", "A B\nC", " ".join(base), *near, " ".join(base * 3),
            "same line\nsame line\n\nsame line", "x " * 9000, "é ü\x0b#$ |<>", "the cat sat the cat sat on the cat sat"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i, t, "s", 1, 2) for i, t in enumerate(texts)] + [(3, "one", "s", 1, 2)]
    return spark.createDataFrame(rows, SCHEMA)


def test_measures_equal_plain_counting(docs):
    got = {r["doc_id"]: r for r in quality_rules.measure(docs).collect()}
    for i, text in enumerate(made_up_texts()):
        w = WORDS.findall(text or "")
        windows = list(zip(w, w[1:], w[2:]))
        often, inside = collections.Counter(windows), set()
        for k, x in enumerate(windows):
            if often[x] > 1:
                inside |= {k, k + 1, k + 2}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"], r["n_symbols"]) == (
            len(w), sum(map(len, w)), len(inside), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text or "")))


def test_rules_keep_prose_and_reject_junk(spark):
    rng = np.random.default_rng(5)
    prose = [" ".join(rng.choice(["river", "stone", "walks", "green", "under", "tree", "light", "seven", "makes"], 80)) for _ in range(80)]
    junk = [t.replace(" ", "$$$ ") for t in prose[:20]]
    rows = spark.createDataFrame(list(enumerate(prose + junk)), "doc_id long, text string")
    rules = [r for r in quality_rules.default_rules() if r.name != "few_words"]
    out = {r["doc_id"]: r for r in quality_rules.judge(rows, rules=rules).collect()}
    assert all(out[i]["kept"] or out[i]["base_failed"] for i in range(80))
    assert not any(out[i]["kept"] for i in range(80, 100))
    assert quality_rules.judge(rows.limit(0)).count() == 0


def brute_groups(rows, n, percent):
    def shingle_set(text):
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()

    sets = [(i, shingle_set(t)) for i, t in rows]
    smallest = {k: i for k, (i, _) in enumerate(sets)}
    changed = True
    while changed:
        changed = False
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if x and smallest[b] < smallest[a] and 100 * len(x & y) >= percent * len(x | y):
                    smallest[a], changed = smallest[b], True
    return sorted((i, len(x), smallest[k]) for k, (i, x) in enumerate(sets))


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_join_finds_the_same_groups_as_all_pairs(docs, n, percent):
    got = sorted(tuple(r) for r in jaccard_join.groups(docs, n, percent).collect())
    assert got == brute_groups([(r["doc_id"], r["text"]) for r in docs.collect()], n, percent)


def test_join_links_every_text_of_repeated_and_null_ids(spark):
    rng = np.random.default_rng(6)
    a, b, c = ([f"{name}{i}" for i in rng.integers(0, 900, 80)] for name in "abc")
    rows = [(1, a), (1, b), (2, [*b, "more"]), (None, c), (3, [*c, "more"]), (None, a[:40]), (4, c), (4, a[40:])]
    docs = spark.createDataFrame([(i, " ".join(w), "x", 0) for i, w in rows], "doc_id long, text string, node string, key int")
    got = sorted(((r["doc_id"], r["component_id"]) for r in jaccard_join.groups(docs, 3, 90).collect()), key=str)
    assert got == sorted([(1, 1), (1, 1), (2, 1), (None, 3), (3, 3), (None, None), (4, 3), (4, 4)], key=str)
    assert jaccard_join.groups(docs.limit(0)).count() == 0


def test_linked_sets_always_share_a_signature():
    rng = np.random.default_rng(1)
    for percent in (80, 90):
        p = jaccard_join.Partition(percent)
        for size in [*range(1, 60), 200, 777]:
            a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            for extra in {0, len(a) * (100 - percent) // percent}:
                b = np.unique(np.concatenate([a, rng.integers(0, 2**63, extra, dtype=np.uint64)]))
                assert len(np.intersect1d(p.signatures(a), p.signatures(b)))
            cut = a[:-(-len(a) * percent // 100)]
            assert len(np.intersect1d(p.signatures(a), p.signatures(cut)))


def test_maximal_segments_match_a_search_over_all_runs():
    rng = np.random.default_rng(2)
    for _ in range(200):
        hits = [(int(i), float(s)) for i, s in zip(np.unique(rng.integers(0, 300, 8)), rng.uniform(1, 9, 8))]
        best = max(sum(s for _, s in hits[a:b + 1]) + toxicity.FADE * (hits[b][0] - hits[a][0] - (b - a))
                   for a in range(len(hits)) for b in range(a, len(hits)))
        assert max(s for _, _, s in toxicity.maximal_segments(hits)) == pytest.approx(best)


def brute_segments(scores):
    """The best run of a list (the first and shortest of equal ones), and those of the lists on either side of it."""
    best = max(((sum(scores[a:b + 1]), -(b - a), -a) for a in range(len(scores)) for b in range(a, len(scores))), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    a = -best[2]
    b = a - best[1]
    return [*brute_segments(scores[:a]), (a, b, best[0]), *((x + b + 1, y + b + 1, s) for x, y, s in brute_segments(scores[b + 1:]))]


def test_all_maximal_segments_are_found_in_linear_time():
    import time

    rng = np.random.default_rng(9)
    for _ in range(150):
        scores = [float(s) if rng.random() < 0.5 else toxicity.FADE for s in rng.uniform(0.05, 1.5, 25)]
        found = toxicity.maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0])
        assert [(a, b, pytest.approx(s)) for a, b, s in brute_segments(scores)] == found

    def seconds(n):
        start = time.process_time()
        toxicity.maximal_segments([(50 * i, 3.0) for i in range(n)])
        return time.process_time() - start

    assert seconds(200_000) < 20 * max(seconds(20_000), 0.01)


def test_toxicity_on_held_out_documents(spark, sf_mid):
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    out = toxicity.score_documents(spark, sf_mid).join(labels, "doc_id").where("held_out AND toxic = 0")
    assert out.where("predicted = 0").count() >= 0.95 * out.count()


def test_toxicity_finds_held_out_toxic_documents_in_every_language(spark, sf_large):
    docs = spark.read.parquet(os.path.join(sf_large, "documents.parquet")).select("doc_id", "lang")
    labels = spark.read.parquet(os.path.join(sf_large, "labels.parquet"))
    out = toxicity.score_documents(spark, sf_large).join(labels, "doc_id").join(docs, "doc_id").where("held_out").toPandas()
    found = out[out["toxic"] == 1].groupby("lang")["predicted"].mean()
    assert set(found.index) == {"de", "en", "es", "fr"}
    assert found.min() >= 0.8
    assert out[out["toxic"] == 0]["predicted"].mean() <= 0.01


def test_toxicity_without_labels_or_texts(docs, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs, none).where("score >= 0.5").count() == 0
    assert toxicity.score(docs.limit(0), none).count() == 0


def test_bpe_equals_the_tokenizer_on_whole_texts(docs, spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    whole = Tokenizer.from_file(path)
    odd = ["it's a DOG's", "x<|endoftext|>y  <|startoftext|>", "a b c \x1c\x85", "Σίσυφος 日本語 é", "a\u0000b",
           "J\u030c", "H\u0331", "T\u0308", "W\u030a", "Y\u030a", "A word. J\u0323\u030cA. And, more"]
    rows = spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string").union(docs.select("doc_id", "text"))
    texts = {r["doc_id"]: r["text"] or "" for r in rows.collect()}
    found = bpe.decode(bpe.encode(rows, path), path)
    digests = found.selectExpr("doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) AS decoded_sha256")
    assert digests.exceptAll(bpe.round_trip(rows, path)).count() == 0
    assert bpe.count_tokens(rows, path).exceptAll(found.select("doc_id", "n_tokens")).count() == 0
    assert bpe.round_trip(rows.limit(0), path).count() == 0
    for r in found.collect():
        ids = whole.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded"] == whole.decode(ids, skip_special_tokens=False)


def test_every_token_is_packed_once_without_overflow(docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    rows = packing.pack(docs, capacities=(64, 256, 1024)).toPandas()
    used = rows.groupby("sequence_id").agg(used=("length", "sum"), capacity=("capacity", "first"))
    assert (used["used"] <= used["capacity"]).all()
    texts = [len(whole.encode(t or "", add_special_tokens=False).ids) for t in made_up_texts()]
    for i, size in enumerate(texts):
        assert rows.loc[rows["doc_id"] == i, "length"].sum() == size * (2 if i == 3 else 1)  # document 3 is there twice
    long = rows[rows["doc_id"] == texts.index(max(texts))].sort_values("piece")
    assert (long["start"].to_numpy()[1:] == (long["start"] + long["length"]).to_numpy()[:-1]).all()
    assert packing.pack(docs.limit(0)).count() == 0


def test_words_are_encoded_alike_in_any_slicing(monkeypatch):
    import pyarrow as pa

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    texts = [(t or "").encode() for t in made_up_texts()] + [b"y<|endoftext|>z", b"plain"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.binary())], ["id", "text"])
    whole = [x for b in bpe.encoder(path, "id")(iter([batch, batch])) for x in b.column(1).to_pylist()]
    for name, value in (("LOOKUP_BYTES", 50), ("ID_BYTES", 7), ("TABLE_WORDS", 3), ("CHUNK_WORDS", 2)):
        monkeypatch.setattr(bpe, name, value)
    assert whole == [x for b in bpe.encoder(path, "id")(iter([batch, batch])) for x in b.column(1).to_pylist()]


def brute_best_fit(lengths, capacity):
    """Sizes of the sequences when every piece goes where it leaves least room, found by looking at all of them."""
    used = []
    for size in sorted(lengths, reverse=True):
        open_ones = [k for k, u in enumerate(used) if u + size <= capacity]
        if open_ones:
            used[max(open_ones, key=lambda k: used[k])] += size
        else:
            used.append(size)
    return sorted(used)


def test_packing_is_best_fit_and_several_lengths_cost_less():
    rng = np.random.default_rng(8)
    for case in range(150):
        lengths = rng.integers(0, 70 if case % 2 else 100, rng.integers(1, 60))
        bins, _ = packing.pack_lengths(lengths, (100,))
        assert sorted(np.bincount(bins, lengths).astype(int).tolist()) == brute_best_fit(lengths.tolist(), 100)

    def total(capacities):
        bins, capacity = packing.pack_lengths(lengths, capacities)
        assert (np.bincount(bins, lengths)[bins] <= capacity).all()
        return sum(packing.cost(int(c)) for c in capacity[np.unique(bins, return_index=True)[1]])

    lengths = np.minimum(rng.lognormal(6.5, 1.2, 3_000).astype(int), 16_384)
    assert total(packing.CAPACITIES) < total((16_384,))
    assert total(packing.CAPACITIES) < 1.1 * sum(lengths) * packing.cost(2_048) / 2_048 + sum(
        packing.cost(min(c for c in packing.CAPACITIES if c >= x)) for x in lengths if x > 2_048)


def test_shards_have_gapless_slots_and_grow_with_few_moves(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "'same' AS text", "1 AS shard", "2 AS slot").union(
        spark.sql("SELECT CAST(null AS LONG), CAST(null AS STRING), 1, 2 UNION ALL SELECT 5L, 'same', 1, 2"))
    out = sharding.assign(rows, [1.0, 1.0, 2.0], rows_per_run=700).toPandas()
    for _, slots in out.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert out["shard"].value_counts(normalize=True)[2] == pytest.approx(0.5, abs=0.02)
    moved = out[out["shard"] != out["grown_shard"]]
    assert set(moved["grown_shard"]) == {3}
    assert len(moved) / len(out) == pytest.approx(0.2, abs=0.02)
