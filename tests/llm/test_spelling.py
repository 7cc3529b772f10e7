"""Spelling variants against a plain-Python version, on words made up for the tests."""

import itertools
import random
import re
from collections import Counter

from tillroll.llm.spelling import count_words, group_variants, long_words


def counts_by_hand(rows):
    counts = Counter()
    for _, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_hand(counts):
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(own, key=lambda v: (-counts[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 7))) for _ in range(300)}
    counts = {w: rng.choice([3, 4, 6, 8, 12, 16, 25, 50, 100, 200]) for w in words | {"aaaaa", "aaaaaa"}}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    rows = [tuple(r) for r in group_variants(table).collect()]
    assert len(rows) == len(counts) and set(rows) == variants_by_hand(counts)
    assert any(r[2] != r[1] for r in rows if r[1])  # chains of several forms occur
    assert group_variants(table.limit(0)).count() == 0


def test_words_of_whole_texts(spark):
    rng = random.Random(9)
    stems = ["Lantern", "lanterne", "ÉCOUTER", "écouter", "Ça", "straße×n", "kettle", "ketle", "ab-kettles"]
    rows = [(i, " ".join(rng.choices(stems, k=60)) + rng.choice([",", "😀x", ""])) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "12 345"), (903, "kettle " * 3000), (904, "z" * 30_000), (905, rows[0][1])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, word int")
    assert dict(count_words(long_words(docs)).collect()) == counts_by_hand(rows)
