"""Near-duplicate groups, repeated passages and components against brute force."""

import itertools
import random

import numpy as np

from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.passages import (BANDING, choose_runs, cut_paragraphs, drop_repeated_passages, read_words,
                                   repeated_pieces)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_hand(rows, percent):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_documents(seed=3):
    """Random words made up for the test: chains of edited copies and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows = []
    for _ in range(12):
        words = [word() for _ in range(rng.randint(6, 120))]
        for _ in range(rng.randint(1, 9)):
            rows.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = word()
    rows += [None, "", "  \n\t", "one", "ONE", "one two", "a b c d e", "a b c d e", "x " * 4000, "x " * 4001]
    rng.shuffle(rows)
    return list(enumerate(rows, start=100))


def test_groups_equal_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, key string, id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, 85).collect()}
    assert got == groups_by_hand(rows, 85)


def test_empty_table_gives_no_groups(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (11, 10)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 160)}}


def test_later_copies_of_a_passage_are_cut_out(spark):
    rng = random.Random(8)
    sentence = lambda: " ".join("".join(rng.choices("klmnop", k=5)) for _ in range(7)) + "."
    passage = " ".join(sentence() for _ in range(12))
    own = [" ".join(sentence() for _ in range(8)) for _ in range(7)]
    note = "Released under a made-up licence."
    rows = [(1, f"{own[0]} {passage} {own[1]}\n{note}"), (2, f"{own[2]}\n{passage}\n{own[6]}\n{note}"),
            (3, f"{own[3]} {own[4]}\n{note}"), (4, None), (5, ""), (6, own[5])]
    docs = spark.createDataFrame([(i, t, [9]) for i, t in rows], "doc_id long, text string, removed array<int>")
    got = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    assert [got[i].text for i in (1, 3, 4, 5, 6)] == [dict(rows)[i] for i in (1, 3, 4, 5, 6)]
    cut = got[2].text
    assert own[2] in cut and own[6] in cut and note in cut
    assert len(cut) < len(own[2]) + len(own[6]) + len(note) + len(passage) / 2
    data = rows[1][1].encode()
    for span in reversed(got[2].removed):
        data = data[:span.start] + data[span.end:]
    assert data.decode() == cut


def test_passages_inside_lines_go_whole(spark):
    """51 random words made up for the test, copied between other words of a line."""
    rng = random.Random(4)

    def text(n, sentence):
        words = ["".join(rng.choices("klmnop", k=6)) for _ in range(n)]
        return " ".join(w + "." * (i % sentence == sentence - 1) for i, w in enumerate(words))
    rows, expected, passages = [], {}, {}
    for i in range(80):
        sentence = 17 if i % 2 else 1000
        passage = passages[i] = text(51, sentence)
        for doc in (i, 100 + i):
            before, after = text(34, sentence), text(34, sentence)
            rows.append((doc, f"{before} {passage} {after}"))
            expected[doc] = rows[-1][1] if doc == i else f"{before}  {after}"
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = {r.doc_id: r.text for r in drop_repeated_passages(docs, percent=100).collect()}
    assert exact == expected
    # Near copies may take a few words around a passage along, but leave nothing of it.
    cut = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    for i, passage in passages.items():
        assert cut[i] == expected[i]
        assert not set(passage.split()) & set(cut[100 + i].split()) - set(expected[100 + i].split())


def pieces(texts):
    """Start bytes of the paragraphs and of the chosen runs in the last text."""
    words = read_words(texts)
    last = words.text == len(texts) - 1
    firsts = cut_paragraphs(words).bounds[:-1], choose_runs(words, 20)[0]
    return [words.start[first[last[first]]].tolist() for first in firsts]


def test_a_text_is_cut_alike_after_any_other():
    rng = random.Random(6)
    for _ in range(300):
        texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) + rng.choice(["", "", "."])
                          for _ in range(rng.randint(1, 60))).encode() for _ in range(2)]
        assert pieces(texts) == pieces([None, texts[1]]) == pieces(texts[1:])


def test_paragraphs_at_the_threshold_share_a_bucket():
    sets = np.random.default_rng(1).integers(0, 2**63, (5000, 50), dtype=np.uint64)
    # 40 of 50 values in common
    a, b = (BANDING.keys(BANDING.minima(list(part))) for part in (sets[:, :45], sets[:, 5:]))
    assert (a != b).all(axis=1).sum() <= 5


def test_near_copies_of_paragraphs_equal_brute_force(spark):
    """Lines of random words made up for the test, copied with a few words changed."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    lines = [[word() for _ in range(rng.randint(5, 70))] for _ in range(25)]
    texts = []
    for _ in range(60):
        own = []
        for line in rng.sample(lines, 4):
            line = list(line)
            for _ in range(rng.choice([0, 1, 1, 2])):
                line[rng.randrange(len(line))] = word()
            own.append(" ".join(line))
        texts.append("\n".join(own))
    paragraphs = []
    for doc, text in enumerate(texts):
        words = text.encode().split()
        bounds = cut_paragraphs(read_words([text.encode()])).bounds.tolist()
        paragraphs += [(doc, a, b" ".join(words[a:b]).decode()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    groups = groups_by_hand([(i, text) for i, (_, _, text) in enumerate(paragraphs)], 80)
    expected = {paragraphs[i][:2] for i, (_, first) in groups.items() if first != i}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_pieces(docs).where("not run").select("doc_id", "at").collect()
    assert {tuple(r) for r in found} == expected
