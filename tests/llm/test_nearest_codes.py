import random

import pytest

from kirana.llm.nearest_codes import binary_codes, nearest_codes


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("segments", [4, 8])
def test_equals_full_comparison(spark, segments):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(6)]
    codes = []
    for i in range(300):
        code = draw.choice(centres)
        for bit in draw.sample(range(64), draw.randrange(9)):
            code ^= 1 << bit
        codes.append((i, code))
    codes += [(i, centres[0]) for i in range(300, 340)]
    rows = spark.createDataFrame([(i, signed(c)) for i, c in codes] + [(5, signed(codes[5][1])), (None, 1), (999, None)], "id long, code long")
    got = nearest_codes(rows, rows.where("id % 20 = 0"), 7, segments).collect()
    for query, code in codes[::20]:
        expected = sorted((bin(code ^ c).count("1"), i) for i, c in codes)[:7]
        assert sorted((r.rank, r.distance, r.id) for r in got if r.query_id == query) == [(n, *e) for n, e in enumerate(expected, 1)]


def test_fewer_codes_than_wanted(spark):
    rows = spark.createDataFrame([(0, 0), (1, -1)], "id long, code long")
    assert sorted(map(tuple, nearest_codes(rows, rows.where("id = 0")).collect())) == [(0, 1, 0, 0), (0, 2, 1, 64)]
    assert nearest_codes(rows.limit(0), rows).count() == 0
    assert nearest_codes(rows, rows.limit(0)).count() == 0


def test_codes_of_odd_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [-1.0, -2.0]), (4, None), (5, []), (6, [None, 1.0]), (None, [1.0])], "id long, vector array<double>")
    codes = {r.id: r.code for r in binary_codes(vectors).collect()}
    assert codes.keys() == {1, 2, 3, 6} and codes[1] == codes[2] == ~codes[3]
