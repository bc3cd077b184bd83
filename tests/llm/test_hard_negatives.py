"""Hard negatives against a brute-force version, on vectors made up for the test."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from clickreef.llm.hard_negatives import hard_negatives

VECTORS = "vec_id bigint, embedding array<float>, label int, score int"


def brute_force(rows):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor in (i for i in whole if i % 10 == 0):
        vector, label = whole[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (v, other) in whole.items() if i != anchor)
        for positive, near, _ in [r for r in ranked if r[2] == label][:5]:
            below = [r for r in ranked if r[2] != label and 30 * -positive <= 100 * -r[0] <= 90 * -positive]
            found |= {(anchor, near, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(below[:10], 1)}
    return found


def test_equals_brute_force_with_ties_and_unusable_rows(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.25, 0.5, -0.125, 1.0]) for _ in range(6)], rng.randrange(3)) for i in range(400)]
    rows += [(400, None, 1), (410, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (420, [math.nan] * 6, 1), (430, [math.inf] * 6, 0), (440, [1.0] * 6, None), (450, [0.0] * 6, 2)]
    df = spark.createDataFrame([(*row, 0) for row in rows], VECTORS).repartition(3)
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert set(got) == brute_force(rows) and len(got) == len(set(got)) > 500


def test_empty_table_and_a_class_of_its_own(spark):
    rows = [(0, [1.0], 1, 0), (1, [0.5], 2, 0)]
    for part in ([], rows):
        assert hard_negatives(spark.createDataFrame(part, VECTORS), F.col("vec_id") == 0).collect() == []
