"""Mixing, sharding, toxicity, line quality, URL rules and nearest neighbours on small rows."""

import itertools
import random
import time
import zlib

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.deobfuscation import letter_model, plain_word
from tillroll.llm.mixing import capped_targets, mix_sources, route_words
from tillroll.llm.nearest import nearest_neighbours
from tillroll.llm.sharding import difference, shard_documents
from tillroll.llm.toxicity import BUCKETS, _Reader, fit_toxicity, score_toxicity, word_parts
from tillroll.llm.url_reputation import judge_urls, with_url_parts
from tillroll.llm.words import EXACT_BYTES, segment_hashes

ODD_TEXTS = [None, "", " \n ", "x", "same", "same", "é " * 3000]


def made_up_text(rng, n, extra=()):
    """Syllables made up for the test, with `extra` words strewn in."""
    words = ["".join(rng.choices(["ta", "re", "no", "li", "mu", "sen"], k=rng.randint(1, 3))) for _ in range(n)]
    for word in extra:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_flow_moves_overlapping_words_before_repeating_any():
    flow = route_words({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}, copies=2)
    assert flow == {("a",): {"a": 10}, ("a", "b"): {"a": 0, "b": 10}}
    flow = route_words({("a", "b"): 10, ("b",): 10}, {"a": 10, "b": 20}, copies=2)
    assert sum(flow["a", "b",].values()) + flow["b",]["b"] == 30


def test_targets_share_the_total_under_their_limits():
    targets = capped_targets([10, 1000, 1000], [3, 1, 2], 1500, 2)
    assert targets[0] == 20 and abs(sum(targets) - 1500) < 1e-6 and abs(targets[2] - 2 * targets[1]) < 1e-6


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["b", "a", None, "a"]), rng.randint(0, 60), "x") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int, slot string")
    mixed = mix_sources(docs, F.col("words"), F.array("source")).cache()
    assert mixed.count() == 900 and mixed.where("taken > 2 * size or copies is null").count() == 0
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(row.taken - row.target) <= 30
    assert mix_sources(docs.limit(0), F.col("words"), F.array("source")).count() == 0


def test_mix_and_verdicts_keep_callers_columns(spark):
    """Extra columns named like those that the operators use inside."""
    names = ["slot", "fine", "pattern", "row", "words", "before", "amount", "early", "extra", "full", "closing_id",
             "slot_cut", "fine_cut", "domain", "suffix", "blocked", "fit", "key", "level0", "page", "a", "b", "bad"]
    rows = [(i, f"http://h{i % 3}.org/{i}", ["x", None][i % 2], i % 7, *[f"{n}{i}" for n in names]) for i in range(60)]
    table = spark.createDataFrame(rows, ["doc_id", "url", "source", "size_given", *names])
    mixed = mix_sources(table, F.col("size_given"), F.array("source"))
    assert mixed.columns == [*table.columns, "size", "source_size", "target", "copies", "taken"]
    judged = judge_urls(table, table.select("url", F.lit(0).alias("bad"), "domain"))
    assert judged.columns == [*table.columns, "host", "path", "rule", "verdict"]
    for result in (mixed, judged):
        assert sorted(tuple(r)[:len(rows[0])] for r in result.collect()) == rows


def test_flow_repeats_as_little_as_the_best_of_all_flows():
    """Every way to share out small patterns is tried; repetition costs grow with each copy."""
    rng = random.Random(5)
    def worth(patterns, flow):
        """Words given, then as few of them as can be that are copies."""
        totals = {p: sum(own.values()) for p, own in flow.items()}
        return sum(totals.values()), -sum(max(0, totals[p] - n) for p, n in patterns.items())

    def allowed(flow, quotas):
        return all(sum(own.get(s, 0) for own in flow.values()) <= quota for s, quota in quotas.items())

    for _ in range(30):
        patterns = {p: rng.randint(0, 3) for p in (("a",), ("a", "b"), ("b", "c"))}
        quotas = {s: rng.randint(0, 4) for s in "abc"}
        ways = [[dict(zip(p, own, strict=True)) for own in itertools.product(range(2 * n + 1), repeat=len(p))
                 if sum(own) <= 2 * n] for p, n in patterns.items()]
        flows = (dict(zip(patterns, way, strict=True)) for way in itertools.product(*ways))
        flow = route_words(patterns, quotas, copies=2)
        assert allowed(flow, quotas)
        assert worth(patterns, flow) == max(worth(patterns, f) for f in flows if allowed(f, quotas))


def test_differencing_balances_and_keeps_every_part():
    sizes = [8, 7, 6, 5, 4]
    loads, content = difference([([n, 0], None) for n in sizes], 2)
    assert sorted(loads) == [14, 16] and sorted(i for s in content for i, k in s if k == 0) == list(range(5))


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(2)
    texts = [made_up_text(rng, rng.randint(1, 80)) for _ in range(400)] + ODD_TEXTS + ["copy"] * 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_documents(docs, 8).collect()
    loads, slots, homes = [0] * 8, {}, {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        loads[r.shard] += r.size
        slots.setdefault(r.shard, []).append((r.slot, r.doc_id))
        assert homes.setdefault(data, r.shard) == r.shard
    assert len(rows) == len(texts) and max(loads) - min(loads) < 5000
    for own in slots.values():
        assert [s for s, _ in sorted(own)] == list(range(len(own))) and sorted(own) == sorted(own, key=lambda x: x[1])


def test_toxicity_reads_disguised_words(spark):
    """"grumblat" stands in for an insult; labels and texts are made up for the test."""
    rng = random.Random(3)
    rows = [(i, made_up_text(rng, 60, ["grumblat"] * 3 if i % 3 == 0 else ())) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(docs, docs.select("doc_id", F.expr("int(doc_id % 3 = 0)").alias("toxic")))
    for disguised in (b"gr.u.m.b.l.a.t", b"gruuuumblat!!", b"GRUMBL@T"):
        assert plain_word(disguised, model.letters) == b"grumblat"
    new = [made_up_text(rng, 50), made_up_text(rng, 50, ["gr.u.m.b.l.a.t"] * 3),
           made_up_text(rng, 50, ["g r u m b l a t"] * 3), *ODD_TEXTS]
    scored = score_toxicity(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model)
    scores = [r.toxicity for r in scored.orderBy("doc_id").collect()]
    assert scores[0] < 0.5 < min(scores[1:3]) and max(scores[3:]) < 0.5 and len(scores) == len(new)
    assert letter_model(docs.limit(0)).shape == (64, 64, 64)


def parts_by_hand(word):
    parts = [(word, 0)] + [(word[:k], k) for k in range(3, 9) if len(word) >= k]
    return parts + [(word[i:i + 5], 9) for i in range(len(word) - 4)]


def test_parts_of_words_equal_brute_force():
    """Also in reasonable time for a word of a megabyte, as encoded data may have."""
    words = [b"", b"ab", b"abc", b"hello", b"abcdefghij", b"hello", b"q" * 12]
    found = {(i, b) for own, buckets in word_parts(words) for i, b in zip(own.tolist(), buckets.tolist(), strict=True)}
    expected = set()
    for i, word in enumerate(words):
        for part, kind in parts_by_hand(word) if word else []:
            raw = np.frombuffer(part, np.uint8)
            h = int(segment_hashes(raw, np.array([0]), np.array([len(raw)]), EXACT_BYTES)[0])
            expected.add((i, (h + kind) % 2**64 % BUCKETS))
    assert found == expected
    start = time.perf_counter()
    assert sum(len(own) for own, _ in word_parts([bytes(range(256)) * 4096, *words])) > 2**20
    assert time.perf_counter() - start < 5


def test_spaced_out_words_belong_to_their_own_text():
    """Texts made up for the test."""
    texts = [b"plan b", b"u g l y word", None, b"a b", b"c", b"o d d"]
    assert _Reader(None).read(texts)[-1] == [(1, b"ugly"), (5, b"odd")]


def test_longest_rule_wins_and_bad_hosts_are_blocked(spark):
    urls = ["https://A.Example.net/en/1", "http://x.net/fr", "http://x.net", "https://example.com/de/a?b=/c",
            "http://q.org/fr/", "ftp://bad.info/1", "http://good.info/2#://z.net/", None, "no scheme"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    outcomes = spark.createDataFrame([(f"http://{h}.info/{i}", int(h == "bad")) for h in ("bad", "good")
                                      for i in range(60)], "url string, bad int")
    got = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes).orderBy("page_id").collect()]
    assert got == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("x.net", "/fr", "net/", "block"),
                   ("x.net", "", None, "allow"), ("example.com", "/de/a", "example.com/de/", "block"),
                   ("q.org", "/fr/", "org/fr/", "allow"), ("bad.info", "/1", None, "block"),
                   ("good.info", "/2", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]
    assert judge_urls(pages, outcomes.limit(0)).where("verdict is null").count() == 0


def test_domains_below_suffixes_of_two_labels(spark):
    urls = ["http://a.shop.co.uk/x", "http://co.uk", "http://a.b.example.com", "http://localhost", None]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    assert [(r.domain, r.suffix) for r in with_url_parts(pages).orderBy("page_id").collect()] == [
        ("shop.co.uk", "co.uk"), ("co.uk", "co.uk"), ("example.com", "com"), ("localhost", "localhost"), ("", "")]


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(6)
    data = rng.normal(size=(1500, 16))
    data[40:80] = data[40]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [
        (5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0, None] * 8), (5004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    assert sorted(found) == list(range(0, 1500, 50))
    for i, own in found.items():
        far = np.sqrt(((data - data[i]) ** 2).sum(axis=1))
        far[i] = np.inf
        best = np.lexsort((np.arange(1500), far))[:10]
        hits += len({v for v, _ in own} & set(best.tolist()))
        assert len(own) == 10 and all(abs(far[v] - s) < 1e-12 for v, s in own)
    assert hits >= 0.9 * 10 * len(found)
    assert [v for v, _ in found[50]] == list(range(40, 50))
    few = vectors.where("vec_id < 4")
    assert nearest_neighbours(few, few.where("vec_id = 0")).count() == 3
    assert nearest_neighbours(few.limit(0), few).count() == 0
