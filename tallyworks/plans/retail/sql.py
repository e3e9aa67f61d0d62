"""DuckDB SQL reference queries, used to independently verify the Spark retail results."""

_TEXT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "category",
    "item",
    "payment_method",
    "location",
]
_NUMERIC_COLUMNS = ["price_per_unit", "quantity", "total_spent"]
_COLUMNS = [
    *_TEXT_COLUMNS[:4],
    *_NUMERIC_COLUMNS,
    *_TEXT_COLUMNS[4:],
    "transaction_date",
    "discount_applied",
]


def _round_money(expr: str) -> str:
    return f"coalesce(round(try_cast(({expr})::varchar AS decimal(38, 18)), 2)::double, {expr})"


def _impute_price(sales_table: str) -> str:
    price_expr = (
        f"coalesce(price_per_unit, {_round_money('total_spent / nullif(quantity, 0)')})"
    )
    return f"(SELECT s AS raw, * REPLACE ({price_expr} AS price_per_unit) FROM {sales_table} s)"


def build_cleaning_ctes(sales_table: str, history_table: str) -> str:
    """Build the ``WITH`` clause that cleans ``sales_table`` using a price list derived from ``history_table``."""
    return f"""
WITH priced AS {_impute_price(sales_table)}, listed AS (
    SELECT category, price_per_unit, min(item) AS listed_item
    FROM {_impute_price(history_table)} GROUP BY ALL HAVING count(DISTINCT item) = 1
), repaired AS (
    SELECT priced.* REPLACE (
        coalesce(item, listed_item) AS item,
        coalesce(total_spent, {_round_money("price_per_unit * quantity")}) AS total_spent,
        try_cast(trunc(coalesce(quantity, {_round_money("total_spent / nullif(price_per_unit, 0)")})) AS int) AS quantity)
    FROM priced LEFT JOIN listed USING (category, price_per_unit)
), judged AS (
    SELECT *, CASE WHEN category IS NULL THEN 'no_category'
                   WHEN price_per_unit IS NULL OR isnan(price_per_unit) THEN 'no_price'
                   WHEN quantity IS NULL THEN 'no_quantity'
                   WHEN total_spent IS NULL OR isnan(total_spent) THEN 'no_total' END AS reason
    FROM repaired
), clean AS (
    SELECT * EXCLUDE (raw, reason) FROM judged WHERE reason IS NULL
)"""


_CLEANING_CTES = build_cleaning_ctes("retail_sales", "retail_sales")
_SUM = "sum(total_spent::varchar::decimal(28, 9))"
_MEAN = f"(sign({_SUM}) * ((floor(abs({_SUM}) * 200)::hugeint + count(*)) // (2 * count(*))))::double / 100"
_WEEKDAY = "(dayofweek(transaction_date) + 1)::int"
_MONTH = "month(transaction_date)::int"

CLEAN_SALES = f"{_CLEANING_CTES} FROM clean"

REJECTED_SALES = (
    f"{_CLEANING_CTES} SELECT raw.*, reason FROM judged WHERE reason IS NOT NULL"
)

CALENDAR_FEATURES = f"{_CLEANING_CTES} SELECT *, {_WEEKDAY} AS day_of_week, {_MONTH} AS transaction_month FROM clean"

PRICE_LIST = f"""{_CLEANING_CTES}
SELECT *, count(*) OVER (PARTITION BY category, price_per_unit) AS items_at_price,
       items_at_price = 1 AND category IS NOT NULL AND price_per_unit IS NOT NULL AS usable
FROM (SELECT DISTINCT category, item, price_per_unit FROM priced WHERE item IS NOT NULL)
"""

REPAIR_REPORT = _CLEANING_CTES + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(raw.{name}) AS nulls_before,
           count({name}) FILTER (raw.{name} IS NULL) AS repaired, count(*) - count({name}) AS nulls_after,
           100.0::double * nulls_after / nullif(count(*), 0) AS null_percent_after
    FROM judged""" for name in ["item", *_NUMERIC_COLUMNS])

MISSING_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({f"length({name}) = 0" if name in _TEXT_COLUMNS else "false"}) AS empty_count,
           count(*) FILTER ({f"isnan({name})" if name in _NUMERIC_COLUMNS else "false"}) AS nan_count,
           100.0::double * null_count / nullif(row_count, 0) AS null_percent
    FROM retail_sales""" for name in _COLUMNS)

MISSING_PATTERNS = """
UNPIVOT (
    SELECT count(*) FILTER (p IS NULL AND q IS NOT NULL AND t IS NOT NULL) AS price_derivable,
           count(*) FILTER (p IS NULL AND (q IS NULL OR t IS NULL)) AS price_underivable,
           count(*) FILTER (item IS NULL AND category IS NOT NULL
                            AND coalesce(p, t / nullif(q, 0)) IS NOT NULL) AS item_searchable,
           count(*) FILTER (t IS NULL AND p IS NOT NULL AND q IS NOT NULL) AS total_derivable,
           count(*) FILTER (q IS NULL AND p IS NOT NULL AND t IS NOT NULL) AS quantity_derivable,
           count(*) FILTER (q IS NULL AND t IS NULL) AS quantity_and_total_missing
    FROM (SELECT category, item, price_per_unit AS p, quantity AS q, total_spent AS t FROM retail_sales)
) ON COLUMNS(*) INTO NAME pattern VALUE row_count
"""

SUSPICIOUS_PATTERNS = f"""{_CLEANING_CTES}
UNPIVOT (
    SELECT count(*) FILTER (abs(price_per_unit * raw.quantity - total_spent) > 0.005::double * (abs(raw.quantity) + 1))
               AS total_is_not_price_times_quantity,
           count(*) FILTER (raw.quantity <> quantity) AS quantity_was_cut,
           count(*) FILTER (quantity <= 0) AS quantity_not_positive,
           count(*) FILTER (price_per_unit <= 0) AS price_not_positive,
           count(*) FILTER (total_spent < 0) AS total_negative,
           count(*) - count(transaction_date) AS no_date, count(*) - count(customer_id) AS no_customer
    FROM judged WHERE reason IS NULL
) ON COLUMNS(*) INTO NAME pattern VALUE row_count
"""

CLEAN_SUMMARY_STATS = _CLEANING_CTES + " UNION ALL BY NAME ".join(
    [f"""
        SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS stddev,
               min(v) AS min_number, max(v) AS max_number
        FROM (SELECT {name}::double AS v FROM clean)""" for name in _NUMERIC_COLUMNS]
    + [f"""
        SELECT '{name}' AS column_name, count({name}) AS value_count,
               min({name}) AS min_text, max({name}) AS max_text
        FROM clean""" for name in _TEXT_COLUMNS]
)

EARLIEST_SALES = f"""
SELECT row_number() OVER (ORDER BY transaction_date, {", ".join(_COLUMNS)})::int AS line_no, *
FROM retail_sales ORDER BY line_no LIMIT 5
"""

TOP_CATEGORIES = f"""{_CLEANING_CTES}
SELECT category, sum(quantity)::bigint AS total_quantity FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
"""

TOP_CUSTOMERS = f"""{_CLEANING_CTES}
SELECT customer_id, {_SUM}::double AS clv FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10
"""

TOP_CUSTOMER_RANKS = f"""{_CLEANING_CTES}
SELECT row_number() OVER (ORDER BY {_SUM} DESC, customer_id NULLS FIRST)::int AS place,
       customer_id, {_SUM}::double AS clv, count(*) AS sale_count
FROM clean GROUP BY customer_id ORDER BY place LIMIT 10
"""

MEAN_SPEND_BY_PAYMENT = f"""{_CLEANING_CTES}
SELECT payment_method, {_MEAN} AS total_spent_avg FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""

MEAN_SPEND_BY_LOCATION = f"""{_CLEANING_CTES}
SELECT location, {_MEAN} AS total_spent_avg FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""

MEAN_SPEND_BY_WEEKDAY = f"""{_CLEANING_CTES}
SELECT {_WEEKDAY} AS day_of_week, {_MEAN} AS total_spent_avg FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MEAN_SPEND_BY_MONTH = f"""{_CLEANING_CTES}
SELECT {_MONTH} AS transaction_month, {_MEAN} AS total_spent_avg FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

CUSTOMER_PROFILES = f"""{_CLEANING_CTES}
SELECT customer_id, count(*) AS sale_count, sum(quantity)::bigint AS total_quantity, {_SUM}::double AS clv,
       count(DISTINCT category) AS category_count, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date, rank() OVER (ORDER BY round({_SUM}, 2) DESC) AS clv_rank
FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_RETENTION = f"""{_CLEANING_CTES}, customers AS (
    SELECT day_0, bool_or(transaction_date - day_0 BETWEEN 1 AND 7) AS returned
    FROM (SELECT *, min(transaction_date) OVER (PARTITION BY customer_id) AS day_0
          FROM clean WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)
    GROUP BY customer_id, day_0
)
SELECT day_0, count(*) AS total_users_day_0, count(*) FILTER (returned) AS returned_in_7_days,
       round_even(10000 * returned_in_7_days / total_users_day_0, 0) / 100 AS retention_7d_percent
FROM customers GROUP BY day_0 ORDER BY day_0
"""
