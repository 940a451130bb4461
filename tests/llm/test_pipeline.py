"""What each stage of the corpus pipeline keeps and drops. All texts here are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id int, kept boolean, score double"
CALM = ["river", "stone", "walks", "green", "under", "tree", "light", "seven", "makes", "water", "hill", "cloud"]


def prose(rng, size=90):
    return " ".join(f"{rng.choice(CALM)}{rng.choice(list('abcdefgh'))}" for _ in range(size)) + "."


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), 1, False, 0.9) for i, t in rows], SCHEMA)


@pytest.fixture()
def folder(spark, tmp_path):
    """Labels: every tenth document of the first 400 is toxic."""
    spark.range(400).selectExpr("id AS doc_id", "1 AS quality", "CAST(id % 10 = 0 AS INT) AS toxic").write.parquet(
        str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def kept(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)


def test_quality_stage(spark, folder):
    rng = np.random.default_rng(1)
    good = [(i, prose(rng)) for i in range(60)]
    bad = [(100, None), (101, ""), (102, "too short"), (103, "same again " * 60), (None, "short too")]
    assert kept(corpus_pipeline.keep_good, spark, table(spark, good + bad), folder) == sorted(good, key=str)


def test_toxicity_stage(spark, folder):
    rng = np.random.default_rng(2)
    rude = " grumblefest snarlwort spitelump" * 4
    rows = [(i, prose(rng) + (rude if i % 10 == 0 else "")) for i in range(400)]
    clean = [r for r in rows if r[0] % 10]
    odd = [(None, prose(rng)), (None, None), (1, prose(rng))]
    got = kept(corpus_pipeline.drop_toxic, spark, table(spark, rows + odd + [(None, prose(rng) + rude), (1, "x" + rude)]), folder)
    assert got == sorted(clean + odd, key=str)


def test_near_duplicate_stage(spark, folder):
    rng = np.random.default_rng(3)
    first, other = prose(rng, 200), prose(rng, 200)
    rows = [(5, first), (7, first), (9, first + " one more"), (3, other), (4, "short"), (6, "short"), (8, None), (10, ""), (3, other)]
    assert kept(corpus_pipeline.keep_one_of_each, spark, table(spark, rows), folder) == sorted(
        [(5, first), (3, other), (4, "short"), (8, None), (10, "")], key=str)


def test_packing_stage_and_empty_tables(spark, folder):
    rows = table(spark, [(1, "a b c"), (2, None), (None, "d")])
    assert sorted(r["length"] for r in corpus_pipeline.pack(spark, rows, folder).collect()) == [0, 1, 3]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows.limit(0), folder).count() == 0
