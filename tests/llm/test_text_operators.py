"""Operators that read whole texts, against plain Python over small rows.

All texts, ids and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from reelstar.llm import byte_bpe, cross_entropy, language, near_duplicates, quality, secrets

WORDS = "the river and old stone bridge carry many quiet people over cold water every single morning".split()


def prose(seed: int, n: int = 120) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice(WORDS) + str(draw.integers(50)) * int(draw.integers(2)) for _ in range(n))


ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "it's  two   spaces \n\n and\ttabs ", "١٢٣ Ⅷ ½ x²", "naïve café 漢字かな Привет", "🙂 emoji_and__underscores",
    "x" * 5000, "same same same " * 400, "\x1c odd \x1f control", "'s 'll don't WE'LL", prose(1), prose(1),
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i != 3 else None, t, "en" if i % 2 else None, None if i % 3 else "web", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, source string, n_words int")


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, (pattern, group, least) in enumerate(secrets.SHAPES.values()):
        for m in re.finditer(pattern, text, re.ASCII):
            if len(m[group]) >= least:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_secrets_by_shape_match_plain_expressions(spark):
    texts = [
        None, "", "password=hunter22", 'é🙂 API_KEY : "abcdefgh12" passwd=short token==xx==yyzz', "AKIA" + "Z" * 11, "xAKIA" + "Z" * 12 + " " + "ab" * 16,
        "secret=" + "0f" * 20 + " token = 'abcd'", "deadbeef " * 50, "password=abcdefgh " * 300,
    ]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id int, text string, found int")
    rows = secrets.find_secrets(frame, [0.0] * secrets.WIDTH**2).withColumn("clean", secrets.redact(F.col("text"), F.col("found"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["id"]]
        assert [tuple(s) for s in row["found"]] == plain_spans(text or "")
        if text and not row["found"]:
            assert row["clean"] == text
    clean = {r["id"]: r["clean"] for r in rows}
    assert clean[0] is None and clean[2] == "[secret]" and clean[8] == "[secret] " * 300


def test_random_strings_stand_out_from_identifiers(spark):
    parts = "International Configuration Manager Balancer Settings Application Context Factory version2 HTTP URL Zone Key".split()
    draw = np.random.default_rng(8)
    names = ["".join(draw.choice(parts, 3)) for _ in range(400)]
    text = "password=hunter2222 " + " ".join(names) + " " + prose(3)
    ratios = secrets.train(secrets.labelled_strings(spark.createDataFrame([(text,)], "text string")))
    sample = "key Zk3Jq9XwT7bVr2LmPd8Hs5 and configurationManagerSettings"
    found = secrets.find_secrets(spark.createDataFrame([(sample,)], "text string"), ratios).select(secrets.describe(F.col("found"))).first()[0]
    assert found == "random:4:26"


def test_random_strings_beside_known_secrets_are_found(spark):
    # Training texts without any secret of known shape; the keys are made up.
    texts = [(prose(i, 200) + " configurationManagerSettings internationalization",) for i in range(60)]
    ratios = secrets.train(secrets.labelled_strings(spark.createDataFrame(texts, "text string")))
    assert any(ratios)
    access, key = "AKIA" + "QZXJKVWPLMNBTRGH", "wJ7lrXUtnFE9Mk3dQbPx8RfiCYz2Kq5Vh6TgNs4A"
    sample = f"é {access}/{key} and {key} configurationManagerSettings"
    found = secrets.find_secrets(spark.createDataFrame([(sample,)], "text string"), ratios)
    row = found.select(secrets.describe(F.col("found")), secrets.redact(F.col("text"), F.col("found"))).first()
    assert row[0] == "access:2:22,random:22:63,random:68:108"
    assert row[1] == "é [secret][secret] and [secret] configurationManagerSettings"


def test_encoding_equals_the_tokenizer_and_decodes_back(odd):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    frame = odd.withColumn("ids", F.lit("clash"))
    for block_chars in (50, 10**7):
        rows = byte_bpe.decode(byte_bpe.encode(frame, ranks, block_chars=block_chars), ranks).collect()
        got = Counter((r["doc_id"], tuple(r["ids"]), bytes(r["decoded"])) for r in rows)
        texts = [(r["doc_id"], r["text"] or "") for r in odd.collect()]
        assert got == Counter((i, tuple(whole.encode_ordinary(t)), t.encode()) for i, t in texts)
    assert byte_bpe.encode(frame.limit(0), ranks).count() == 0


def test_quality_counts_match_plain_python():
    repeated = " ".join(WORDS[:9]) + " x " + " ".join(WORDS[:9])
    for text in [t for t in ODD_TEXTS if t] + [repeated, "a b\nc\na b\n\n\n#*&|"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert quality.measure(text.encode())[:5] == expected


def test_quality_thresholds_follow_the_source(spark):
    def table(i):
        return " | ".join(prose(i, 40).split())

    rows = [(i, prose(i, 60), "en", "prose") for i in range(300)] + [(i, table(i), "en", "tables") for i in range(300, 600)]
    rows += [(1000, table(1000), "en", "prose"), (1001, None, None, None), (1002, "short", "en", "prose")]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"]: r["kept"] for r in judged.collect()}
    assert len(kept) == 603
    # A table is usual in one source and stands out in the other.
    assert all(kept[i] for i in range(600)) and not any(kept[i] for i in (1000, 1001, 1002))


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(5)
    shingles = near_duplicates.mix(np.arange(300, dtype=np.uint64))
    one, other = draw.integers(1, 9, 300), draw.integers(1, 9, 300)
    truth = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    signs = near_duplicates.bag_minhash(np.tile(shingles, 2), np.concatenate([one, other]), np.repeat([0, 1], 300), 2, 4000)
    assert abs((signs[0] == signs[1]).mean() - truth) < 0.03


def test_near_duplicates_form_classes(spark, odd):
    base = prose(10, 200).split()
    copies = [(i, " ".join(base[: i * 9] + ["changed"] + base[i * 9 + 1 :])) for i in range(1, 12)]
    alone = [(i, prose(i, 150)) for i in range(100, 130)]
    rows = [*copies, (50, " ".join(base)), (51, "  ".join(base).upper()), *alone, (60, None), (61, ""), (62, "two words"), (63, "Two  words")]
    found = near_duplicates.find_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    classes = {r["doc_id"]: r["class_id"] for r in found.collect()}
    assert {classes[i] for i in [*range(1, 12), 50, 51]} == {1}
    assert all(classes[i] == i for i in [*range(100, 130), 60, 61, 62]) and classes[63] == 62
    assert near_duplicates.find_classes(odd).count() == odd.count()
    assert near_duplicates.find_classes(odd.limit(0)).count() == 0


@pytest.mark.parametrize("own", [6, 11, 17])
def test_classes_equal_those_of_all_pairs(spark, own):
    """Texts that share a template, each pair of them also ``own`` words in a row
    and each text some words more: the template alone is more or less than enough."""
    template = [f"t{i}" for i in range(100)]
    texts = {i: [*template, *(f"p{i // 2}w{j}" for j in range(own)), *(f"o{i}w{j}" for j in range(i % 5))] for i in range(240)}
    shingles = {i: {tuple(t[j : j + 5]) for j in range(len(t) - 4)} for i, t in texts.items()}
    class_of = {i: i for i in texts}
    for i, j in combinations(texts, 2):
        shared = len(shingles[i] & shingles[j])
        if class_of[i] != class_of[j] and shared >= 0.8 * (len(shingles[i]) + len(shingles[j]) - shared):
            low, high = sorted((class_of[i], class_of[j]))
            class_of = {k: low if c == high else c for k, c in class_of.items()}
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.find_classes(frame).collect()} == class_of


def test_similar_bags_meet_by_their_rarest_elements():
    """Every similar pair of different classes is found, over several batches."""
    draw = np.random.default_rng(4)
    base = draw.integers(0, 4000, (6, 60))
    bags = [np.unique(np.append(base[i % 6][draw.random(60) < 0.95], draw.integers(0, 4000, draw.integers(6)))).astype(np.int32) for i in range(90)]
    top = np.arange(90) // 3 * 3
    batch = pa.RecordBatch.from_pydict({"node": np.arange(90), "top": top, "bag": pa.array(list(bags), pa.list_(pa.int32()))})
    counts = np.bincount(np.concatenate(bags), minlength=near_duplicates.FREQUENCIES)
    rows = pa.Table.from_batches(near_duplicates._rarest(counts, 0.8)([batch])).sort_by([("element", "ascending"), ("top", "ascending")])
    found = {tuple(p.values()) for b in near_duplicates._sharing(0.8)(rows.to_batches(7)) for p in b.to_pylist()}
    sets = [set(b.tolist()) for b in bags]
    similar = {(i, j) for i, j in combinations(range(90), 2) if top[i] != top[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert similar and similar <= found


def test_long_chains_form_one_class(spark, scratch):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    tops = near_duplicates.components(chain.union(spark.sql("SELECT 900L, 901L")), scratch)
    classes = Counter(r["top"] for r in tops.collect())
    assert sorted(classes.values()) == [2, 201]


def test_languages_and_mixed_text(spark, odd):
    english, german = prose(1, 80), "der alte Fluss und die steinerne Brücke tragen jeden Morgen viele stille Menschen über das kalte Wasser"
    russian = "старая река и каменный мост несут тихих людей каждое утро"
    learned = [(t, lang) for t, lang in ((english, "en"), (german, "de"), (russian, "ru"), ("nothing", None), (None, "en"))]
    model = language.train(spark.createDataFrame(learned * 3, "text string, lang string"))
    asked = [(0, "many people over the bridge"), (1, "viele Menschen über die Brücke"), (2, "мост утро"), (3, "123 !"), (4, None), (5, f"{english} {german}")]
    rows = {r["id"]: r for r in language.identify(spark.createDataFrame(asked, "id int, text string"), model).collect()}
    assert [rows[i]["lang_pred"] for i in range(5)] == ["en", "de", "ru", "und", "und"]
    assert rows[4]["score"] == 0 and [s["lang"] for s in rows[5]["spans"]] == ["en", "de"]
    assert language.identify(odd, model).count() == odd.count()
    nothing = language.train(odd.limit(0))
    assert {r["lang_pred"] for r in language.identify(odd, nothing).collect()} == {"und"}


def test_cross_entropy_difference_prefers_the_target(spark, odd):
    good = [(i, prose(i)) for i in range(40)]
    bad = [(i, "buy now click here free offer " * 20) for i in range(100, 140)]
    corpus, target = (spark.createDataFrame(x, "id long, text string") for x in (good + bad, good[:20]))
    models = cross_entropy.train(corpus, target)
    scores = {r["id"]: r["score"] for r in cross_entropy.score(corpus, models).collect()}
    assert max(scores[i] for i in range(20, 40)) < min(scores[i] for i in range(100, 140))
    rows = cross_entropy.score(odd, models).collect()
    assert len(rows) == odd.count() and [r for r in rows if r["doc_id"] == 0][0]["score"] is None
    assert cross_entropy.score(odd, cross_entropy.train(odd.limit(0), odd.limit(0))).count() == odd.count()


@pytest.mark.parametrize("words_per_range", [500_000, 700])
def test_cross_entropy_counts_every_word_and_pair(spark, monkeypatch, words_per_range):
    monkeypatch.setattr(cross_entropy, "WORDS_PER_RANGE", words_per_range)
    common = " ".join(f"common{i}" for i in range(600))
    texts = [(i, f"{common} {'salt' if i % 2 else 'malt'} stone{i % 2}ridge") for i in range(20)]
    corpus = spark.createDataFrame(texts, "id long, text string").repartition(3)
    rows = {r["id"]: r for r in cross_entropy.score(corpus, cross_entropy.train(corpus, corpus.where("id % 2 = 1"))).collect()}
    assert rows == {r["id"]: r for r in cross_entropy.score_corpus(corpus, F.col("id") % 2 == 1).collect()}
    listed = cross_entropy.score_corpus(corpus, corpus.where("id % 2 = 1").select("id"))
    assert rows == {r["id"]: r for r in listed.collect()}
    # Rare words that end alike still tell the documents apart.
    assert max(rows[i]["score"] for i in range(1, 20, 2)) < min(rows[i]["score"] for i in range(0, 20, 2)) - 1e-6

    words = {i: t.split() for i, t in texts}
    for name, chosen in (("target_loss", range(1, 20, 2)), ("background_loss", range(20))):
        pairs = Counter(p for i in chosen for p in zip(words[i], words[i][1:]))
        first, second = Counter(), Counter()
        for (a, b), n in pairs.items():
            first[a] += n
            second[b] += n
        size = sum(pairs.values()) + len({w for x in words.values() for w in x[1:]}) + 1
        for i in (0, 1):
            chance = [(pairs[a, b] + 200 * (second[b] + 1) / size) / (first[a] + 200) for a, b in zip(words[i], words[i][1:])]
            assert rows[i][name] == pytest.approx(-np.log(chance).mean())
