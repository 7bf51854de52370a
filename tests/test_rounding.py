"""Python-style rounding and number formats as Spark expressions."""

from __future__ import annotations

import random


from creditlens.functions.rounding import format_fixed, format_grouped, round_double


def test_round_and_format_match_python(spark):
    rng = random.Random(5)
    values = [2.675, 0.505, 0.125, 0.375, 1.005, 0.5, 2.5, -2.5, -0.001, 0.0, 1234567.5, 0.88004,
              0.88, 1e-5, 123.456, 4.35, 1.45, float("nan"), float("inf")]
    values += [rng.randint(0, 100000) / 1000 for _ in range(2000)]
    values += [rng.random() for _ in range(2000)]
    values += [a / b for a in range(1, 60) for b in range(1, 40)]
    values += [sign * rng.randint(0, 2 ** 53) / 2 ** bits for bits in range(0, 50) for sign in (1, -1) for _ in range(40)]
    values += [float(f"{rng.randint(0, 10 ** digits)}.{rng.choice(['5', '05', '125', '005', '0005'])}") for digits in range(6, 18) for _ in range(80)]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    rows = df.select("x", round_double("x", 2).alias("r2"), round_double("x", 4).alias("r4"),
                     format_fixed("x", 2).alias("f2"), format_fixed("x", 1).alias("f1"),
                     format_grouped("x", 0).alias("g0")).collect()
    for r in rows:
        x = r.x
        if x != x:
            assert r.f2 == "nan" and r.g0 == "nan"
            continue
        if x in (float("inf"),):
            assert r.f2 == "inf"
            continue
        assert r.r2 == round(x, 2), x
        assert r.r4 == round(x, 4), x
        assert r.f2 == f"{x:.2f}", x
        assert r.f1 == f"{x:.1f}", x
        assert r.g0 == f"{x:,.0f}", x


def test_numbers_beyond_decimals_keep_their_text(spark):
    df = spark.createDataFrame([(1e20,), (-2.5e22,), (1e300,)], "x double")
    rows = df.select("x", round_double("x", 2).alias("r"), format_fixed("x", 2).alias("f"), format_grouped("x", 0).alias("g")).collect()
    assert [r.r for r in rows] == [r.x for r in rows]
    assert (rows[0].f, rows[0].g) == ("100000000000000000000.00", "100,000,000,000,000,000,000")
    assert all(float(r.f) == float(r.g.replace(",", "")) == r.x for r in rows)
