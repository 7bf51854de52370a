"""Dictionary codes of labels."""

from __future__ import annotations

from creditlens.operators.features import encode_categories


def test_codes_of_small_and_large_dictionaries(spark):
    labels = [f"label {k}" for k in range(3000)] + ["", " ", "it's", "back\\slash", "서울", "Label 1"]
    large = {label: k for k, label in enumerate(labels)}
    rows = [(label, label) for label in [*labels, "unseen", "label 1 ", None]]
    df = spark.createDataFrame(rows, "large string, small string")
    found = encode_categories(df, {"large": large, "small": {"label 7": 3}, "absent": {"x": 1}})
    assert found.columns == ["large", "small", "large_code", "small_code"]
    for r in found.collect():
        assert (r.large_code, r.small_code) == (large.get(r.large, -1), 3 if r.small == "label 7" else -1)


def test_codes_with_an_empty_dictionary(spark):
    assert encode_categories(spark.createDataFrame([("a",)], "x string"), {"x": {}}).first().x_code == -1
