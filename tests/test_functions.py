import math

from pyspark.sql import functions as F

from housegap.functions import area_code, code_from_area, growth_factor, metro_label, month_text, pct_change, ratio

INF = float("inf")


def test_ratio_truth_table(spark):
    cases = [(1.0, 2.0, 0.5), (2.0, 0.0, INF), (-2.0, 0.0, -INF), (0.0, 0.0, None),
             (None, 1.0, None), (1.0, None, None), (INF, INF, None), (INF, 2.0, INF),
             (0.0, INF, 0.0), (float("nan"), 1.0, None), (1.0, float("nan"), None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a double, b double")
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    for (a, b, want), g in zip(cases, got):
        if want is None:
            assert g is None, (a, b, g)
        else:
            assert g == want, (a, b, g)


def test_growth_factors_follow_percent_change(spark):
    df = spark.createDataFrame([(110.0, 100.0), (0.0, 50.0), (10.0, 0.0), (0.0, 0.0)], "c double, p double")
    rows = df.select(growth_factor(pct_change("c", "p")).alias("g")).collect()
    assert math.isclose(rows[0].g, 1.1)
    assert rows[1].g == 0.0
    assert rows[2].g == INF
    assert rows[3].g is None


def test_codes_and_labels(spark):
    df = spark.createDataFrame([(42660, "Seattle, ", 3), (10185, "Café", 11)], "Code long, Area string, m int")
    r = df.select(area_code("Code").alias("a"), code_from_area(area_code("Code")).alias("b"),
                  metro_label("Area", "Code").alias("l"), month_text("m").alias("t")).collect()
    assert (r[0].a, r[0].b, r[0].l, r[0].t) == ("C4266", 42660, "Seattle, , 42660", "03")
    assert (r[1].a, r[1].b, r[1].l, r[1].t) == ("C1018", 10180, "Café, 10185", "11")
    assert df.select(F.lit(1)).count() == 2
