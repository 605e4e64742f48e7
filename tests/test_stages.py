"""Tests for pipeline stages: column pass-through, required columns and EDA report sections."""

import pytest
from pyspark.sql import functions as F

from riskframe.plans import exploration
from riskframe.plans.preparation import processed_table, scorecard_table, study_table
from riskframe.queries.preparation import PROCESSED_COLLECTION_SQL
from riskframe.sources.tables import FEED, LABELS
from tests.made_up import write_tables

# Feature columns of the processed table, in manifest order.
MANIFEST = """
    total_month outstanding_debt num_of_delayed_payment payment_behaviour occupation
    payment_of_min_amount credit_utilization_ratio target annual_income total_emi_per_month
    monthly_inhand_salary delay_from_due_date credit_mix debt_to_income emi_to_income_ratio
    loan_to_income_ratio credit_efficiency disposable_income_factor payment_discipline_score
""".split()


def fail_to_publish(*_):
    raise OSError("stopped after writing the rows")


def test_unknown_columns_pass_through_unchanged(records):
    extra_column = F.when(F.col("id") % 2 == 0, float("inf"))
    processed_df = processed_table(records.withColumn("branch_score", extra_column))
    assert processed_df.filter(
        ~F.col("branch_score").eqNullSafe(extra_column)
    ).isEmpty()


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (processed_table, "occupation"),
        (scorecard_table, "num_of_loan"),
        (scorecard_table, "target"),
        (study_table, "customer_id"),
    ],
)
def test_missing_column_is_named_in_the_error(records, job, column):
    with pytest.raises(ValueError, match=f"lacks the needed columns: {column}"):
        job(records.drop(column))


def test_eda_report_builds_only_the_requested_sections(records):
    sections = exploration.build_eda_report(records, ["shape", "head"])
    assert list(sections) == ["shape", "head"] and sections["head"].count() == 20
    metrics = exploration.to_long_format(sections).select("item", "figure").collect()
    assert dict(metrics) == {"rows": records.count(), "columns": 21}
    with pytest.raises(ValueError, match="unknown sections"):
        exploration.build_eda_report(records, ["pie"])
