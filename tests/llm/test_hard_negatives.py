"""Hard negatives against brute force, and the error bounds of the codes."""

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.hard_negatives import Block, encode, hard_negatives, rotation, whole_numbers


def by_hand(rows, every):
    """rows: {vec_id: (label, numbers)}; padded with zeros to one length."""
    width = max(len(v) for _, v in rows.values())
    ids = sorted(rows)
    data = np.array([rows[i][1] + [0] * (width - len(rows[i][1])) for i in ids], np.int64)
    out = set()
    for anchor in (i for i in ids if i % every == 0):
        scores = (data @ data[ids.index(anchor)]).tolist()
        order = sorted((-s, i) for s, i in zip(scores, ids, strict=True) if i != anchor)
        for p, positive in [x for x in order if rows[x[1]][0] == rows[anchor][0]][:5]:
            fits = [x for x in order if rows[x[1]][0] != rows[anchor][0] and -50 * p <= -100 * x[0] <= -95 * p]
            out |= {(anchor, positive, rank, negative, -p, -n) for rank, (n, negative) in enumerate(fits[:3], 1)}
    return out


def test_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 70))
    data = [(i, int(rng.integers(0, 3)), (centres[i % 6] + 0.8 * rng.normal(size=70)).tolist()) for i in range(900)]
    data += [(i, 1, data[20][2]) for i in range(2000, 2060)]  # many equal vectors
    data += [(3000, 2, [1.5, -2.25]), (3020, 2, [0.0] * 70), (3040, 0, [])]
    odd = [(4000, None, [1.0]), (4020, 1, None), (4040, 1, [1.0, None]), (4060, 1, [float("nan")]),
           (4080, 1, [float("-inf")])]
    table = spark.createDataFrame([(*r, "x") for r in data + odd],
                                  "vec_id long, label int, embedding array<double>, anchor string")
    found = hard_negatives(whole_numbers(table), F.expr("vec_id % 20 = 0"))
    rows = {i: (label, np.floor(256 * np.array(v)).astype(int).tolist()) for i, label, v in data}
    expected = by_hand(rows, 20)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert hard_negatives(whole_numbers(table.limit(0)), F.expr("vec_id % 20 = 0")).count() == 0


def test_scores_lie_in_their_narrow_intervals():
    rng = np.random.default_rng(8)
    numbers = rng.integers(-100, 100, (3000, 128))
    numbers[:5], numbers[5] = 0, 7
    turn = rotation(128)
    codes, alignments = encode(numbers, turn)
    block = Block(np.arange(3000), np.zeros(3000), numbers, codes.transpose(1, 2, 0), alignments.T)
    for anchor in (0, 5, 6, 7):
        low, high = block.intervals(numbers[anchor] @ turn)
        scores = numbers @ numbers[anchor]
        assert (low <= scores).all() and (scores <= high).all()
    lengths = np.sqrt((numbers[6:] ** 2).sum(axis=1))
    assert ((high - low)[6:] / (lengths * lengths[1])).mean() < 0.3
