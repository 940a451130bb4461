"""Loose text equality: the ASCII folding shortcut agrees with Spark's collator."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagwatch.functions.text import LooseKeys, loose_in, loose_startswith_any


def test_ascii_folding_matches_the_collator_on_all_character_pairs(spark):
    chars = [chr(c) for c in range(0x20, 0x7F)]
    one = spark.createDataFrame([(a,) for a in chars], "a string")
    pairs = one.crossJoin(one.withColumnRenamed("a", "b"))
    differ = pairs.where((F.collate("a", "UNICODE_CI_AI") == F.col("b")) != (F.lower("a") == F.lower("b")))
    assert differ.count() == 0


def test_tiered_predicates_equal_plain_collated_ones(spark):
    values = ["page_view", "Page_View", "pàge_view", "page_view ", "page_view\t", "PAGE_VIEW", "x", None,
              "purchase", "Púrchase", "pUrChAsE", "ｐurchase", "HTTP://a", " http://a", "https://b", "htp:/c",
              "Https://", "\u0001page_view", "pagé_view"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    names = ["page_view", "purchase"]
    prefixes = ["http://", "https://"]
    got = df.select("v", loose_in("v", names, "UNICODE_CI_AI").alias("a"),
                    F.collate("v", "UNICODE_CI_AI").isin(names).alias("b"),
                    loose_startswith_any("v", prefixes, "UNICODE_CI_AI").alias("c"),
                    (F.collate("v", "UNICODE_CI_AI").startswith("http://")
                     | F.collate("v", "UNICODE_CI_AI").startswith("https://")).alias("d")).collect()
    for r in got:
        assert r.a == r.b and r.c == r.d, r


def test_loose_keys_group_like_the_collator(spark):
    values = ["abc", "ABC", "Abc", "ábc", "ábc", "abc ", "xyz", "XYZ", "ÿ", "y", "Y", "é", "e", "É",
              "zzzé", "ZZZE"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v string")
    keyed = LooseKeys(df, "v", "UNICODE_CI_AI").add(df, "k")
    a = keyed.select(F.col("v").alias("va"), F.col("k").alias("ka"))
    b = keyed.select(F.col("v").alias("vb"), F.col("k").alias("kb"))
    differ = a.crossJoin(b).where((F.col("ka") == F.col("kb")) != (F.collate("va", "UNICODE_CI_AI") == F.col("vb")))
    assert differ.count() == 0
