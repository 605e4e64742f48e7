"""Test column expressions against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from riskframe.credit import STRICT_TIERS
from riskframe.functions.cleaning import duration_months, finite, replace_placeholder
from riskframe.functions.draws import random_int, random_fraction
from riskframe.functions.scoring import score_from_risk
from riskframe.operators.cleaning import with_ratios

RATIO_INPUTS_SCHEMA = (
    "outstanding_debt double, annual_income double, total_emi_per_month double, "
    "monthly_inhand_salary double, num_of_delayed_payment double, num_of_loan bigint, "
    "credit_utilization_ratio double, delay_from_due_date bigint, num_credit_inquiries double"
)


@pytest.fixture
def apply(table):
    def evaluate(column_fn, data_type, values):
        df = table(f"x {data_type}", [(value,) for value in values])
        return [result for (result,) in df.select(column_fn(F.col("x"))).collect()]

    return evaluate


def test_parses_durations_as_months(apply):
    expected = {
        "22 Years and 1 Months": 265,
        "0 Years and 11 Months": 11,
        "3Yearsand4Months": 40,
        "2\N{NO-BREAK SPACE}Years\tand  0\N{EM SPACE}Months": 24,
        "about 1 Years and 2 Months ago (was 5 Years and 5 Months)": 14,
        "x" * 100_000 + " 1 Years and 0 Months": 12,
        "1 Year and 2 Months": None,
        "5 years and 2 months": None,
        None: None,
    }
    assert apply(duration_months, "string", expected) == list(expected.values())


def test_replace_placeholder_requires_exact_match(apply):
    values = ["_", "__", "a_b", " _", None]
    assert apply(lambda x: replace_placeholder(x, "_"), "string", values) == [
        None,
        *values[1:],
    ]
    assert apply(lambda x: replace_placeholder(x, "_", "?"), "string", values) == [
        "?",
        *values[1:],
    ]


def test_finite_replaces_nan_and_infinities_with_null(apply):
    values = [math.inf, -math.inf, math.nan, 1.5]
    assert apply(lambda _: finite("x"), "double", values) == [None, None, None, 1.5]


def test_score_decreases_with_risk_and_is_null_when_out_of_range(apply):
    risks = [0.0, 0.5, 1.0, -0.1, 1.1, math.nan, None]
    assert apply(score_from_risk, "double", risks) == [
        850,
        575,
        300,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("inputs", "expected"),
    [
        (
            (1000, 50000, 200, 4000, 6, 3, 30, 3, 2),
            (0.02, 0.05, 0.25, 2, -60, 0.95, -1),
        ),
        (
            (1000, 0, 200, -0.0, 6, 0, 30, 3, -1),
            (None, None, None, None, -60, None, None),
        ),
        (
            (1e300, 1e-300, 1, math.inf, 0, 1, 1, -(2**63), 0),
            (None, 0, 0, 0, 2.0**63, None, 1),
        ),
    ],
    ids=["ordinary", "zero divisors", "overflow"],
)
def test_ratios(table, inputs, expected):
    columns = STRICT_TIERS["engineered"]
    assert (
        with_ratios(table(RATIO_INPUTS_SCHEMA, [inputs]), columns)
        .select(*columns)
        .first()
        == expected
    )


def test_random_values_are_uniform_and_independent_across_salts(spark):
    df = spark.range(50_000).select(
        random_fraction(42, "one", "id").alias("a"),
        random_int(5, 42, "other", "id").alias("b"),
    )
    min_a, mean_a, max_a, corr = df.agg(
        F.min("a"), F.avg("a"), F.max("a"), F.corr("a", "b")
    ).first()
    assert 0 <= min_a and max_a < 1
    assert mean_a == pytest.approx(0.5, abs=0.01) and abs(corr) < 0.02
    counts = dict(df.groupBy("b").count().collect())
    assert counts == pytest.approx(dict.fromkeys(range(5), 10_000), rel=0.05)
