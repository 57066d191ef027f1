import math
import random

import pytest
from pyspark.sql import functions as F

from panelkit.llm import hard_negatives

SCHEMA = "label int, embedding array<float>, vec_id bigint, score string, anchor_id int"


def by_hand(vectors, positives=5, negatives=5, percent=80):
    rows = {}
    for label, vector, vec_id in vectors:
        if None in (label, vector, vec_id) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        rows[vec_id] = min(row, rows.get(vec_id, row))
    out = set()
    for anchor, (label, a) in rows.items():
        if anchor % 3:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, (other, v) in rows.items() if i != anchor)
        for below, i, _ in [r for r in ranked if r[2] == label][:positives]:
            hard = [r for r in ranked if r[2] != label and percent * -below <= -100 * r[0] <= -100 * below]
            out |= {(anchor, i, k + 1, r[1], -below, -r[0]) for k, r in enumerate(hard[:negatives])}
    return out


def mined(spark, vectors, **options):
    rows = spark.createDataFrame([(*v, "extra", 1) for v in vectors], SCHEMA)
    return [tuple(r) for r in hard_negatives.mine(rows, F.col("vec_id") % 3 == 0, **options).collect()]


@pytest.mark.parametrize(("steps", "tile"), [(4, (4096, 1024)), (100, (40, 20)), (2, (7, 5))])
def test_equals_comparing_all_rows(spark, steps, tile):
    """With few steps a component takes few values, so that most scores are tied."""
    draw = random.Random(steps)
    vectors = [(draw.randrange(4), [draw.randint(-1, steps) / steps for _ in range(5)], i) for i in range(240)]
    vectors += [(None, [1.0] * 5, 900), (1, None, 901), (1, [1.0, None], 903), (1, [math.nan], 906), (2, [math.inf], 909)]
    vectors += [(1, [], 912), (2, [0.5, 0.5], 915), (3, [1.0] * 9, 918), (7, [1.0] * 5, 921), vectors[3], (0, [0.1], 3)]
    found = mined(spark, vectors, tile=tile)
    assert len(found) == len(set(found))
    assert set(found) == by_hand(vectors)


def test_scores_beyond_doubles_are_exact(spark):
    vectors = [(i % 2, [float(2**20 + i), 3.0e5 - i, 1 / 256], i) for i in range(12)]
    assert set(mined(spark, vectors, negatives=2)) == by_hand(vectors, negatives=2)


def test_empty_table_and_a_single_label(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, [1.0, 0.5], i) for i in range(9)]) == []
