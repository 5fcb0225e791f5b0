import math

import numpy as np
from pyspark.sql import functions as F

from metriclake.llm.hard_negatives import Mining, Scan, mine_hard_negatives, rows_in_windows


def brute_force(rows, mining):
    """Positives and negatives of every anchor in plain Python."""
    usable = [
        (at, i, label, [math.floor(256 * x) for x in v])
        for at, (i, v, label) in enumerate(rows)
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for at, anchor, label, a in usable:
        if anchor % 50:
            continue
        others = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), i, l) for j, i, l, v in usable if j != at and len(v) == len(a))
        for ps, positive, _ in [x for x in others if x[2] == label][: mining.positives]:
            fits = [(ns, i) for ns, i, l in others if l != label and -50 * ps <= -100 * ns <= -95 * ps]
            out += [(anchor, positive, rank, i, -ps, -ns) for rank, (ns, i) in enumerate(fits[: mining.negatives], 1)]
    return sorted(out)


def check(spark, rows, mining=Mining()):
    df = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, label int, rank string")
    got = mine_hard_negatives(df.repartition(3), F.col("vec_id") % 50 == 0, mining)
    expected = brute_force([(r.vec_id, r.embedding, r.label) for r in df.collect()], mining)
    assert sorted(tuple(r) for r in got.collect()) == expected
    return expected


def test_random_tied_repeated_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.2, (4, 20))
    rows = [(i, (centres[i % 4] + rng.normal(0, 0.1, 20)).tolist(), int(rng.integers(0, 3))) for i in range(500)]
    rows += [(i, [0.5] * 20, i % 2) for i in range(1000, 1110)]  # ties
    rows += [rows[50], rows[50], rows[7]]
    rows += [(100, None, 1), (150, [], 1), (150, [None] * 20, 1), (200, [math.nan] * 20, 1), (250, [math.inf] * 20, 1)]
    rows += [(None, [9.0] * 20, 1), (300, [1.0] * 20, None), (350, [1.0, 2.0], 1), (351, [1.0, 2.5], 1), (352, [1.0, 1.0], 2), (400, [1.0], 1)]
    assert len(check(spark, rows)) > 100
    check(spark, rows, Mining(positives=1, negatives=7))


def test_large_components_stay_exact(spark):
    assert check(spark, [(i, [float(1 << 20), float(i) * 1000, -1.5], i // 10 % 2) for i in range(0, 300, 10)])


def test_empty_table_and_single_label(spark):
    df = spark.createDataFrame([(i, [1.0], 1) for i in range(3)], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(df, F.col("vec_id") == 0).count() == mine_hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_bounds_leave_out_rows_before_all_dimensions_are_read():
    rng = np.random.default_rng(1)
    block = np.floor(rng.normal(0, 20, (64, 1000)))
    anchor = np.floor(rng.normal(0, 20, 64) * np.linspace(3, 0, 64))
    true = anchor @ block
    read = []

    class Counting(Scan):
        def scores(self, rows, may_matter):
            return super().scores(rows, lambda low, high: read.append(len(low)) or may_matter(low, high))

    window = (int(np.sort(true)[-4]), int(true.max()))
    [(rows, scores)] = rows_in_windows(Counting(anchor, block), np.arange(1000), np.arange(1000), [window], 9)
    assert rows.tolist() == np.argsort(-true)[:4].tolist() and scores.tolist() == true[rows].tolist()
    assert read[0] == 1000 and read[-1] < 500
