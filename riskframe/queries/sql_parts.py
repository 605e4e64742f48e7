"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from riskframe import credit

DURATION_PATTERN = r"'([0-9]+)~Years~and~([0-9]+)~Months'".replace(
    "~", r"[\t-\r\x{85}\p{Z}]*"
)

RATIO_FORMULAS = {
    "debt_to_income": "outstanding_debt / nullif(annual_income, 0)",
    "emi_to_income_ratio": "total_emi_per_month / nullif(monthly_inhand_salary, 0)",
    "loan_to_income_ratio": "outstanding_debt / nullif(monthly_inhand_salary, 0)",
    "delayed_payment_freq": "num_of_delayed_payment / nullif(num_of_loan, 0)",
    "credit_efficiency": "credit_utilization_ratio * (1 - delay_from_due_date::DOUBLE)",
    "disposable_income_factor": (
        "(monthly_inhand_salary - total_emi_per_month) / nullif(monthly_inhand_salary, 0)"
    ),
    "payment_discipline_score": "1 - num_of_delayed_payment / nullif(num_credit_inquiries + 1, 0)",
}

DELIVERIES = "(SELECT DISTINCT ON (delivery_id) * FROM credit_feed)"
LABELLED = "(SELECT * FROM credit_records WHERE target IS NOT NULL)"


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Substitute each column name for ``{c}`` in ``template`` and join the results."""
    return separator.join(template.replace("{c}", name) for name in columns)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END"


def nullify_placeholder(column: str) -> str:
    placeholder = credit.PLACEHOLDERS.get(column)
    return column if placeholder is None else f"nullif({column}, '{placeholder}')"


def ratios(names: Iterable[str]) -> str:
    return ", ".join(
        f"{finite_or_null(RATIO_FORMULAS[name])} AS {name}" for name in names
    )


def number_cells(
    table: str, columns: Sequence[str] = credit.NUMERIC_COLUMNS, keep: str = ""
) -> str:
    """Unpivot numeric columns to ``column_name`` and a finite or null ``value``, plus ``keep``."""
    select = f"SELECT '{{c}}' AS column_name, {finite_or_null('{c}')} AS value, {keep} FROM {table}"
    return f"({render_per_column(select, columns, ' UNION ALL ')})"


def unpivot_numeric_padded(
    table: str, columns: Sequence[str] = credit.NUMERIC_COLUMNS
) -> str:
    """Unpivot like ``number_cells``, but emit one null per column if the table is empty."""
    names = f"(SELECT unnest({list(columns)}) AS column_name)"
    return f"(SELECT * FROM {names} LEFT JOIN {number_cells(table, columns)} USING (column_name))"


def unpivot_text(table: str, columns: Sequence[str], keep: str = "") -> str:
    """Unpivot string columns to ``column_name`` and ``category``, plus the ``keep`` columns."""
    select = f"SELECT '{{c}}' AS column_name, {{c}} AS category, {keep} FROM {table}"
    return f"({render_per_column(select, columns, ' UNION ALL ')})"


def commonest(table: str, column: str = "{c}") -> str:
    """Return a scalar subquery for the column's mode, breaking ties by the smallest value."""
    return (
        f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
        f"GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"
    )


def standardised(column: str = "{c}") -> str:
    """Compute the column's z-score over the whole table, or 0 where it is null or constant."""
    return (
        f"coalesce(CASE WHEN min({column}) OVER () < max({column}) OVER () "
        f"THEN ({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER () END, 0)"
    )


TOTAL_MONTH = finite_or_null(
    f"12 * try_cast(regexp_extract(credit_history_age, {DURATION_PATTERN}, 1) AS DOUBLE)"
    f" + try_cast(regexp_extract(credit_history_age, {DURATION_PATTERN}, 2) AS DOUBLE)"
)


def cleaned(table: str) -> str:
    """Replace non-finite numbers and placeholders with null, and add ``total_month``."""
    numeric_exprs = render_per_column(
        finite_or_null("{c}") + " AS {c}", credit.NUMERIC_COLUMNS
    )
    text_exprs = ", ".join(
        f"{nullify_placeholder(name)} AS {name}" for name in credit.PLACEHOLDERS
    )
    return f"(SELECT * REPLACE ({numeric_exprs}, {text_exprs}), {TOTAL_MONTH} AS total_month FROM {table})"


def customer_imputation_values(table: str, order_by: str = "id") -> str:
    """Get each customer's first occupation and modal credit mix and behaviour from cleaned data."""

    def mode_by_customer(column: str) -> str:
        return f"""(
            SELECT DISTINCT ON (customer_id) customer_id, {column} AS common_{column}
            FROM {table} WHERE {column} IS NOT NULL
            GROUP BY customer_id, {column} ORDER BY customer_id, count(*) DESC, {column})"""

    return f"""(
        SELECT * FROM (
            SELECT customer_id, count(*) AS n_deliveries,
                   first(occupation ORDER BY {order_by}) FILTER (occupation IS NOT NULL)
                       AS first_occupation
            FROM {table} WHERE customer_id IS NOT NULL GROUP BY customer_id)
        LEFT JOIN {mode_by_customer("credit_mix")} USING (customer_id)
        LEFT JOIN {mode_by_customer("payment_behaviour")} USING (customer_id))"""


def processed(
    input_table: str,
    training_table: str,
    lent_behaviour: str = "common_payment_behaviour",
) -> str:
    """Clean ``input_table``, impute with values fitted on ``training_table`` and add six ratios."""

    def impute_by_customer(table: str) -> str:
        return f"""
            SELECT r.* REPLACE (
                coalesce(occupation, first_occupation) AS occupation,
                coalesce(payment_behaviour, {lent_behaviour}) AS payment_behaviour)
            FROM {cleaned(table)} r LEFT JOIN lenders USING (customer_id)"""

    numeric_columns = [*credit.NUMERIC_COLUMNS, "total_month"]
    return f"""(
        WITH observed AS {cleaned(training_table)},
        lenders AS {customer_imputation_values("observed")},
        learned AS ({impute_by_customer(training_table)}),
        filled AS (
            SELECT * REPLACE (
                {render_per_column("coalesce({c}, (SELECT median({c}) FROM learned)) AS {c}", numeric_columns)},
                {render_per_column(f"coalesce({{c}}, {commonest('learned')}) AS {{c}}", credit.TEXT_COLUMNS)})
            FROM ({impute_by_customer(input_table)}))
        SELECT *, {ratios(name for name in RATIO_FORMULAS if name != "delayed_payment_freq")}
        FROM filled)"""


def histogram(table: str, key: str, extra_aggs: str = "") -> str:
    """Build a 30-bin histogram of non-null ``value`` per ``key``, with ``extra_aggs`` per bin."""
    return f"""(
        WITH binned AS (SELECT * FROM {table} WHERE value IS NOT NULL),
        bins AS (
            SELECT {key}, unnest(range(30))::INTEGER AS bin_no,
                   min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
                   max(value) + if(min(value) = max(value), 0.5, 0) AS hi
            FROM binned GROUP BY {key})
        SELECT b.{key}, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low,
               lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high, count(value) AS n_rows, {extra_aggs}
        FROM bins b LEFT JOIN binned v
          ON b.{key} = v.{key} AND bin_no = least(floor(30 * (value - lo) / (hi - lo)), 29)
        GROUP BY ALL)"""


def density(table: str, key: str) -> str:
    """Compute the kernel density estimate of non-null ``value`` per ``key`` by direct summation."""
    return f"""
        WITH known AS (SELECT * FROM {table} WHERE value IS NOT NULL),
        spans AS (
            SELECT {key}, unnest(range(200))::INTEGER AS point_no, min(value) AS lo,
                   max(value) AS hi, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
            FROM known GROUP BY {key} HAVING lo < hi),
        points AS (SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM spans),
        curve AS (
            SELECT {key}, point_no, x, bandwidth,
                   sum(exp(-0.5 * pow((x - value) / bandwidth, 2)))
                       * any_value(hi - lo) / 30 / (bandwidth * sqrt(2 * pi())) AS height
            FROM points JOIN known USING ({key}) GROUP BY {key}, point_no, x, bandwidth)
        SELECT * REPLACE (if(height < 1e-9, 0, height) AS height) FROM curve"""


def knn_imputed_values(
    table: str,
    key: str,
    donor_table: str,
    columns: Sequence[str] = credit.NUMERIC_COLUMNS,
    k: int = 5,
    average: str = "avg(value)",
) -> str:
    """Compute a ``filled_value`` per missing value by brute-force KNN over ``donor_table``."""
    squared_distance = render_per_column(
        "coalesce((g.{c} - d.{c}) * (g.{c} - d.{c}), 0)", columns, " + "
    )
    n_shared_features = render_per_column(
        "(g.{c} - d.{c} IS NOT NULL)::INTEGER", columns, " + "
    )
    return f"""(
        WITH gaps AS (
            SELECT * FROM {number_cells(table, columns, f"{key}, {', '.join(columns)}")}
            WHERE value IS NULL),
        offers AS (
            SELECT * FROM {number_cells(donor_table, columns, f"id, {', '.join(columns)}")}
            WHERE value IS NOT NULL),
        pairs AS NOT MATERIALIZED (
            SELECT g.{key}, column_name, d.id AS donor, d.value,
                   sqrt({len(columns)} / nullif({n_shared_features}, 0) * ({squared_distance})) AS distance
            FROM gaps g JOIN offers d USING (column_name)),
        nearest AS (
            SELECT {key}, column_name, unnest(
                min(struct_pack(distance, donor, value), {k}) FILTER (distance IS NOT NULL),
                recursive := true)
            FROM pairs GROUP BY {key}, column_name)
        SELECT {key}, column_name, coalesce(near, overall) AS filled_value
        FROM gaps
        LEFT JOIN (SELECT {key}, column_name, {average} AS near FROM nearest GROUP BY ALL)
            USING ({key}, column_name)
        LEFT JOIN (SELECT column_name, avg(value) AS overall FROM offers GROUP BY ALL)
            USING (column_name))"""
