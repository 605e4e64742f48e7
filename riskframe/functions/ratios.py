"""Financial ratios for credit statements. Division by zero returns null; values are not clamped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def debt_to_income() -> Column:
    """Return the ratio of outstanding debt to annual income."""
    return F.try_divide("outstanding_debt", "annual_income")


def instalments_to_salary() -> Column:
    """Return the ratio of monthly instalments to monthly net salary."""
    return F.try_divide("total_emi_per_month", "monthly_inhand_salary")


def debt_to_salary() -> Column:
    """Return the ratio of outstanding debt to monthly net salary."""
    return F.try_divide("outstanding_debt", "monthly_inhand_salary")


def late_payments_per_loan() -> Column:
    """Return the number of late payments per open loan."""
    return F.try_divide("num_of_delayed_payment", "num_of_loan")


def credit_efficiency() -> Column:
    """Return credit utilization discounted by payment delay; negative if over a day past due."""
    return F.col("credit_utilization_ratio") * (1.0 - F.col("delay_from_due_date"))


def disposable_income() -> Column:
    """Return the fraction of net salary remaining after instalments."""
    salary = F.col("monthly_inhand_salary")
    return F.try_divide(salary - F.col("total_emi_per_month"), salary)


def payment_discipline() -> Column:
    """Return 1 for no late payments, decreasing as they grow relative to credit inquiries."""
    return 1.0 - F.try_divide(
        "num_of_delayed_payment", F.col("num_credit_inquiries") + 1.0
    )


# Keyed by output column name. The feature importance study uses longer aliases for two ratios.
RATIOS: dict[str, Callable[[], Column]] = {
    "debt_to_income": debt_to_income,
    "debt_to_income_ratio": debt_to_income,
    "emi_to_income_ratio": instalments_to_salary,
    "loan_to_income_ratio": debt_to_salary,
    "delayed_payment_freq": late_payments_per_loan,
    "delayed_payment_frequency": late_payments_per_loan,
    "credit_efficiency": credit_efficiency,
    "disposable_income_factor": disposable_income,
    "payment_discipline_score": payment_discipline,
}
