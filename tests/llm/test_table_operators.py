"""Operators on URLs, vectors, shards and sources, over small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstar.llm import curriculum, shards, url_rules, vector_search
from reelstar.llm.queries import SITE_RULES, filter_urls, source_schedules


def test_url_rules(spark):
    cases = {
        "https://Blog.Example.ORG/es/1?x=://": ("blog.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.com/de": ("a.com", "/de", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://spam.example.net/x/offer-7": ("spam.example.net", "/x/offer-7", "net/*/offer-", "block"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    frame = spark.createDataFrame([(u, 1) for u in [*cases, None]], "url string, host int")
    rules = [*SITE_RULES, url_rules.Rule("block", "net/*/offer-")]
    rows = url_rules.judge_urls(frame, rules).collect()
    assert len(rows) == len(cases) + 1
    for r in rows:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]]
    assert url_rules.judge_urls(frame.limit(0), rules).count() == 0


def test_junk_is_blocked_where_no_site_rule_fits(spark, scratch):
    # Made-up URLs.
    cases = {
        "http://m.casino-win.example.com/en/1": (None, "block"), "https://free-bets.example.com/en/5#top": (None, "block"),
        "http://www.cheap-pills.example.com": (None, "block"), "http://blog.adult-x.example.net/en/2": (None, "block"),
        "http://a.example.net/x/casino/7": (None, "block"), "http://a.example.net/casinos/7": (None, "allow"),
        "http://alphabets.example.net/en/1": (None, "allow"), "http://casino-win.example.org/en/2": ("org/", "allow"),
        "http://free-bets.example.com/de/3": ("com/de/", "block"), None: (None, "allow"),
    }
    spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    rows = filter_urls(spark, scratch).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in rows} == dict(enumerate(cases.values()))


def test_rules_are_filed_under_their_rarest_token():
    rule = url_rules.Rule("block", "*.shop.example/sale/old*")
    assert rule.tokens() == {"shop", "example", "sale"}
    assert url_rules.index_rules([rule], {"shop": 9, "example": 50, "sale": 3}) == {"sale": [rule]}


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(300, 16)).astype(np.float32)
    vectors[40:80] = vectors[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    unusable = [(500, None), (520, [0.0] * 16), (540, [float("nan")] * 16), (560, [None] + [1.0] * 15), (None, [1.0] * 16)]
    frame = spark.createDataFrame([*rows, rows[0], *unusable], "vec_id long, embedding array<float>")
    found = vector_search.nearest(frame, lambda id: id % 20 == 0, k=5).collect()
    exact = vectors.astype(float)
    for q in range(0, 300, 20):
        scores = (exact * exact[q]).sum(1)
        order = [i for i in np.argsort(-scores, kind="stable") if i != q][:5]
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["vec_id"] for r in mine] == order and np.allclose([r["score"] for r in mine], scores[order])
    assert {r["query_id"] for r in found} == set(range(0, 300, 20))
    assert vector_search.nearest(frame.limit(0), lambda id: id % 20 == 0).count() == 0


def test_the_index_finds_most_neighbours_over_several_blocks(spark, monkeypatch):
    """Few rows of each block are ranked again, so the index itself has to be right."""
    monkeypatch.setattr(vector_search, "ROWS_PER_BLOCK", 700)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 60)
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(50, 24))[draw.integers(0, 50, 2500)] + draw.normal(scale=0.4, size=(2500, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = vector_search.nearest(frame, lambda id: id % 20 == 0, k=10, share=0.15, least=20).collect()
    hits = 0
    for q in range(0, 2500, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & {r["vec_id"] for r in rows if r["query_id"] == q})
    assert len(rows) == 1250 and hits >= 0.9 * len(rows)


def test_differencing_balances_and_reports_where_shards_went():
    loads = [[n, 0, 0] for n in (9, 8, 7, 6, 5, 4, 3, 3)]
    joined, went = shards.difference(loads)
    sums = [0, 0, 0]
    for load, to in zip(loads, went, strict=True):
        sums[to[0]] += load[0]
    assert sums == joined and max(joined) - min(joined) <= 1


@pytest.mark.parametrize("groups_per_block", [20_000, 7])
def test_groups_stay_whole_and_shards_even(spark, groups_per_block):
    groups = spark.range(400).select(F.sha2(F.col("id").cast("string"), 256).alias("group"), (F.col("id") % 97 + 8).alias("bytes"))
    rows = shards.balance_groups(groups, 6, groups_per_block, fanout=5).join(groups, "group").collect()
    sums = [sum(r["bytes"] for r in rows if r["shard"] == s) for s in range(6)]
    assert len(rows) == 400 and max(sums) - min(sums) <= 8


def test_slots_are_gapless(spark):
    rows = spark.range(500).select((F.col("id") % 90).cast("string").alias("group"), "id", F.lit(9).cast("long").alias("size"))
    placed = shards.shard_rows(rows.union(rows.limit(20)), 4).toPandas()
    assert placed.groupby("group").shard.nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard").slot)
    assert len(placed) == 520 and shards.shard_rows(rows.limit(0), 4).count() == 0


def test_targets_share_again_what_is_cut_off():
    sizes = {"a": 100, "b": 1000, "c": 1000, None: 0}
    shares = curriculum.targets(sizes, {"a": 5, "b": 2, "c": 1, None: 5}, 1500, 2)
    assert shares == {"a": 200, "b": pytest.approx(1300 * 2 / 3), "c": pytest.approx(1300 / 3), None: 0}


def test_sources_meet_their_targets_in_order(spark):
    rows = [(i, ["a", "b", "c", None][i % 4], i % 50, i) for i in range(800)] + [(3, "a", 7, 3)]
    frame = spark.createDataFrame(rows, "id long, source string, size long, draw long").withColumn("target", F.lit("clash"))
    mixed = curriculum.mix_sources(frame, source_schedules, rows_per_bucket=50)
    pandas = mixed.toPandas()
    assert len(pandas) == 801 and (pandas.taken <= 2 * pandas["size"]).all()
    for _, source in pandas.groupby("source", dropna=False):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 1
    ordered = [r["position"] for r in curriculum.in_order(mixed).collect()]
    assert ordered == sorted(ordered) and 0 <= ordered[0] and ordered[-1] < 1
    assert curriculum.mix_sources(frame.limit(0), source_schedules).count() == 0
