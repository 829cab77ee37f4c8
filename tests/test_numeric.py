import random

from pyspark.sql import functions as F

from tickflow.functions.numeric import fixed_text, half_even_div, rnd, round_like_python


def test_python_rounding_and_fixed_text(spark):
    rng = random.Random(7)
    values = [1.005, 2.675, 0.125, 0.375, -1.005, -2.675, 1.015, 0.0, -0.001, 186.1, 99.995, -99.995,
              0.045, 1.0049999999, 123456.785, 1e-7, 12.345, 1e13, float("inf"), float("-inf")]
    values += [round(rng.uniform(-600, 600), rng.choice([2, 3, 4, 5])) for _ in range(1500)]
    values += [rng.randint(-10 ** 6, 10 ** 6) / 1000 for _ in range(1500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_like_python("x", 2).alias("r2"), round_like_python("x", 4).alias("r4"),
                    fixed_text("x", 2, signed=True).alias("s"), fixed_text("x", 2).alias("u")).collect()
    for r in got:
        if r.x in (float("inf"), float("-inf")):
            assert r.s == ("+inf" if r.x > 0 else "-inf")
            continue
        assert r.r2 == round(r.x, 2), r.x
        assert r.r4 == round(r.x, 4), r.x
        assert r.s == format(r.x, "+.2f"), r.x
        assert r.u == format(r.x, ".2f"), r.x


def test_nan_text(spark):
    r = spark.createDataFrame([(float("nan"),)], "x double").select(
        fixed_text("x", 2, signed=True).alias("s"), fixed_text("x", 2).alias("u")).first()
    assert (r.s, r.u) == ("+nan", "nan")


def test_half_even_division_is_exact(spark):
    pairs = [(n, d) for n in range(-40, 41) for d in range(1, 11)]
    df = spark.createDataFrame(pairs, "n long, d long")
    for r in df.select("n", "d", half_even_div("n", "d").alias("h")).collect():
        assert r.h == round(r.n / r.d), (r.n, r.d)


def test_numpy_style_rnd(spark):
    import numpy as np
    xs = [0.00005, 0.00015, 1.23455, -0.00004, 3.14159265]
    got = spark.createDataFrame([(x,) for x in xs], "x double").select(rnd("x", 4).alias("r")).collect()
    assert [r.r for r in got] == [float(np.round(x, 4)) + 0.0 for x in xs]


def test_large_values_round_like_python(spark):
    import random

    from tickflow.functions.numeric import fixed_text, round_like_python
    random.seed(5)
    values = [1000000000000.126, 1000000000000.125, -1000000000000.375, 9.5e12 + 0.625, 4503599627370495.5, 1e15 + 0.125,
              1e16, *(random.choice([-1, 1]) * random.uniform(1e12, 1e15) for _ in range(300))]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", round_like_python("x", 2).alias("r"), fixed_text("x", 2, signed=True).alias("t")).collect():
        assert r.r == round(r.x, 2) and r.t == format(r.x, "+.2f"), r.x
