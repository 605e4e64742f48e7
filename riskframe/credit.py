"""Credit dataset definitions: schemas, placeholders, column roles and feature tiers.

Operators and estimators take column names as arguments. Only the jobs use these presets.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = "id"
CUSTOMER = "customer_id"
DELIVERY = "delivery_id"
TARGET = "target"
RISKY_GRADE = "Poor"
SEED = 42

_STATEMENT_FIELDS = [
    StructField("id", LongType()),
    StructField("customer_id", StringType()),
    StructField("month", StringType()),
    StructField("name", StringType()),
    StructField("ssn", StringType()),
    StructField("occupation", StringType()),
    StructField("annual_income", DoubleType()),
    StructField("monthly_inhand_salary", DoubleType()),
    StructField("num_of_loan", LongType()),
    StructField("type_of_loan", StringType()),
    StructField("delay_from_due_date", LongType()),
    StructField("num_of_delayed_payment", DoubleType()),
    StructField("num_credit_inquiries", DoubleType()),
    StructField("credit_mix", StringType()),
    StructField("outstanding_debt", DoubleType()),
    StructField("credit_utilization_ratio", DoubleType()),
    StructField("credit_history_age", StringType()),
    StructField("payment_of_min_amount", StringType()),
    StructField("total_emi_per_month", DoubleType()),
    StructField("payment_behaviour", StringType()),
]

# A borrower's monthly statement, labelled with its credit grade.
RECORD_SCHEMA = StructType([*_STATEMENT_FIELDS, StructField("target", StringType())])

# A feed event containing an unlabelled statement. Timestamps are timezone-naive UTC.
FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("reported_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *_STATEMENT_FIELDS,
    ]
)

# A credit grade label, which arrives separately from its statement.
LABEL_SCHEMA = StructType(
    [
        StructField("label_id", LongType()),
        StructField("id", LongType()),
        StructField("credit_grade", StringType()),
        StructField("labeled_at", TimestampNTZType()),
    ]
)

# One line of a raw CSV export.
CSV_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_text", StringType()),
    ]
)

# An external model's prediction for a statement.
PREDICTION_SCHEMA = StructType(
    [
        StructField("prediction_id", LongType()),
        StructField("id", LongType()),
        StructField("model_name", StringType()),
        StructField("fold", IntegerType()),
        StructField("prediction", StringType()),
        StructField("probability", DoubleType()),
    ]
)

STATEMENT_COLUMNS = tuple(field.name for field in _STATEMENT_FIELDS)

NUMERIC_COLUMNS = tuple(
    field.name
    for field in _STATEMENT_FIELDS
    if field.dataType != StringType() and field.name != ID
)

TEXT_COLUMNS = tuple(
    field.name
    for field in _STATEMENT_FIELDS
    if field.dataType == StringType() and field.name != CUSTOMER
)

CATEGORY_COLUMNS = (
    "occupation",
    "credit_mix",
    "payment_of_min_amount",
    "payment_behaviour",
)

# Identifiers, free text and dates, which are unsuitable for bar charts.
DASHBOARD_EXCLUDED_COLUMNS = (
    "id",
    "customer_id",
    "month",
    "name",
    "ssn",
    "type_of_loan",
    "credit_history_age",
)

# Sentinel values that the source system uses for missing data.
PLACEHOLDERS = {
    "occupation": "_______",
    "credit_mix": "_",
    "payment_behaviour": "!@9#%8",
}

# The category that replaces the payment behaviour placeholder for modelling.
UNKNOWN_BEHAVIOUR = "unknown"

# The value of each column that causes division by zero in a ratio.
ZERO_DIVISORS = {
    "annual_income": 0,
    "monthly_inhand_salary": 0,
    "num_of_loan": 0,
    "num_credit_inquiries": -1,
}

# Feature tiers for the study, scorecard and manifest respectively, in model input order.
STUDY_TIERS = {
    "critical": (
        "total_month",
        "outstanding_debt",
        "num_of_delayed_payment",
        "payment_behaviour",
        "credit_utilization_ratio",
    ),
    "important": (
        "annual_income",
        "total_emi_per_month",
        "monthly_inhand_salary",
        "delay_from_due_date",
        "credit_mix",
    ),
}

STRICT_TIERS = {
    **STUDY_TIERS,
    "engineered": (
        "debt_to_income",
        "emi_to_income_ratio",
        "loan_to_income_ratio",
        "delayed_payment_freq",
        "credit_efficiency",
        "disposable_income_factor",
        "payment_discipline_score",
    ),
}

LENIENT_TIERS = {
    **STRICT_TIERS,
    "critical": (
        "total_month",
        "outstanding_debt",
        "num_of_delayed_payment",
        "payment_behaviour",
        "occupation",
        "payment_of_min_amount",
        "credit_utilization_ratio",
        "target",
    ),
}

# The ten features that every model uses.
CORE_FEATURES = (*STUDY_TIERS["critical"], *STUDY_TIERS["important"])
CORE_NUMERIC_FEATURES = tuple(
    name for name in CORE_FEATURES if name not in CATEGORY_COLUMNS
)
CORE_CATEGORICAL_FEATURES = tuple(
    name for name in CORE_FEATURES if name in CATEGORY_COLUMNS
)
