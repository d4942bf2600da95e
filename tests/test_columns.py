"""Test column selection, encoding, profiling and imputation."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from buyodds.operators import columns, encoding
from buyodds.operators.imputation import Fills
from buyodds.operators.profile import compute_exact_profile, compute_mean_drift
from buyodds.plans import order_statistics
from buyodds.runtime import create_small_dataframe
from tests.support import to_sorted_tuples


def make_doubles_df(spark, **values):
    rows = zip(
        *(
            [None if item is None else float(item) for item in items]
            for items in values.values()
        ),
        strict=True,
    )
    return create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in values)
    )


@pytest.mark.parametrize(
    "misuse",
    [
        lambda df: columns.drop_columns(df, ["X"]),
        lambda df: columns.match_column_names(df.columns, "regex", ["x"]),
        lambda df: encoding.combine_families(df, [], [], mode="mean"),
        lambda df: encoding.one_hot_encode(df, [], [1]),
    ],
)
def test_invalid_arguments_fail_fast(spark, misuse):
    with pytest.raises(ValueError):
        misuse(make_doubles_df(spark, x=[1]))


def test_prefix_columns_and_align_schema(spark):
    train_df = columns.prefix_columns(
        create_small_dataframe(spark, [], "id int, a bigint, b double"),
        "f_",
        unchanged=["id"],
    )
    aligned_df = columns.align_schema(
        create_small_dataframe(spark, [(2, 9, 1)], "f_b int, extra int, id int"),
        train_df.schema,
    )
    assert aligned_df.dtypes == [("id", "int"), ("f_a", "bigint"), ("f_b", "double")]
    assert to_sorted_tuples(aligned_df) == [(1, None, 2.0)]


def test_supports_special_characters_in_column_names(spark):
    names = ["a.b", "it's `odd`", "back\\slash $"]
    df = make_doubles_df(spark, a=[1, None], b=[2, math.inf], c=[3, -1]).toDF(*names)
    assert to_sorted_tuples(encoding.fill_constant(df, 0)) == [(0, 0, -1), (1, 2, 3)]
    assert dict(
        compute_exact_profile(df, names).select("feature", "median_value").collect()
    ) == dict(zip(names, [1, 2, 3]))


@pytest.mark.parametrize(
    ("mode", "totals"), [("min", [-1, 5, 3]), ("max", [-1, 5, 5]), ("sum", [0, 5, 8])]
)
def test_combine_families_skips_missing_values_and_optionally_keeps_source_columns(
    spark, mode, totals
):
    df = make_doubles_df(spark, x_a=[-1, -1, 3], x_b=[-1, 5, 5])
    combined_df = encoding.combine_families(
        df, ["x_", "y_"], ["a", "b", "c"], mode, drop=False
    )
    assert to_sorted_tuples(combined_df) == [
        (*row, total) for row, total in zip(to_sorted_tuples(df), totals, strict=True)
    ]
    assert encoding.combine_families(df, ["x_"], ["a", "b"], mode).columns == ["x_ttl"]


def test_one_hot_encode_creates_two_indicators_for_two_categories(spark):
    df = create_small_dataframe(spark, [(None,), ("a",), ("b",), ("z",)], "x string")
    encoded_df = encoding.one_hot_encode(df, ["x"], ["a", "b"], drop=False)
    assert encoded_df.columns == ["x", "x_a", "x_b"]
    assert to_sorted_tuples(encoded_df) == [
        (None, 0, 0),
        ("a", 1, 0),
        ("b", 0, 1),
        ("z", 0, 0),
    ]


def test_recode_column_applies_dict_mapping(spark):
    df = create_small_dataframe(
        spark, [(1, "a"), (2, "z"), (3, None)], "id int, x string"
    )
    assert to_sorted_tuples(encoding.recode_column(df, "x", {"a": 0})) == [
        (1, 0),
        (2, 1),
        (3, 1),
    ]
    assert to_sorted_tuples(encoding.recode_column(df, "x", {})) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert encoding.recode_column(df, "absent", {"a": 0}) is df


def test_recode_column_matches_numbers_exactly(spark):
    df = create_small_dataframe(
        spark,
        enumerate([3.0, 3.5, -0.0, -1.0, float("nan"), float("inf"), None]),
        "id int, x double",
    )
    assert [
        code
        for _, code in to_sorted_tuples(
            encoding.recode_column(df, "x", {3: 0, 0: 4, -1: 3})
        )
    ] == [0, 1, 4, 3, 1, 1, 1]


def test_imputation_rules_at_thresholds_and_after_reload(spark, folder):
    df = make_doubles_df(
        spark,
        smooth=[1, 2, 3, 4, 5, 6, 7, 8, 100, -1],
        even=[1, 2, 3, 4, 5, 6, 7, 8, 9, 10],
        six=[1, 2, 3, 4, 5, 6, 6, 6, 6, None],
        seven=[1, 2, 3, 4, 5, 6, 7, 7, 7, math.nan],
        tie=[3, 3, 3, 3, 1, 1, 1, 1, 2, math.inf],
        edge=[1, 2, 3, 4, 5, 6, 7, 8, None, None],
        als_x=[1, 2, 3, 4, 5, 6, 7, 8, 100, -1],
        empty=[-1] * 9 + [None],
    )
    imputer = Fills.fit(df)
    assert [column[:3] for column in imputer.columns] == [
        ("smooth", "median", 5),
        ("even", "median", 5.5),
        ("six", "mode", 6),
        ("seven", "median", 5),
        ("tie", "mode", 1),
        ("edge", "sparse", -1),
        ("als_x", "prefix", -1),
        ("empty", "empty", -1),
    ]
    imputer.save(folder)
    assert Fills.load(folder) == imputer


@pytest.mark.parametrize(
    ("values", "coef"), [([1, 2, 3, 4, 5], 4 / 1.5), ([0, 0, 1, 1], None), ([7], None)]
)
def test_mean_drift_compares_first_and_second_halves(spark, values, coef):
    df = make_doubles_df(spark, place=range(len(values)), x=values)
    assert compute_mean_drift(df, ["x"], "place").first().coef == coef


def test_approx_profile_is_within_error_bounds(spark, any_data):
    orders = pq.read_table(f"{any_data}/order_features.parquet").to_pandas()
    profiles = order_statistics.approx_column_profile(spark, any_data).collect()
    assert len(profiles) == 37
    for profile in profiles:
        values = orders[profile.feature][
            lambda series: np.isfinite(series) & (series != -1)
        ]
        assert (profile.n_present, profile.continuous) == (
            len(values),
            values.nunique() > 6,
        )
        assert abs(profile.approx_distinct - values.nunique()) <= max(
            2, 0.05 * values.nunique()
        )
        if values.empty:
            assert profile.approx_median is None
        else:
            assert (
                max(
                    (values < profile.approx_median).mean(),
                    (values > profile.approx_median).mean(),
                )
                <= 0.501
            )
