"""Clean sales line items and impute missing values.

Price, quantity and total can each be derived from the other two, and category and price usually
identify the item. Order matters: the price is imputed first so that it can be used to look up the
item. Only nulls are filled; existing values, including NaN, are never replaced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    try_divide,
    when,
)

from tallyworks.functions.numbers import (
    is_missing,
    percent,
    round_money,
    truncate_to_int,
)
from tallyworks.operators.columns import unpivot_metrics
from tallyworks.operators.joins import fits_broadcast, lookup_join
from tallyworks.operators.profiling import count_patterns
from tallyworks.sources.scratch import materialize

PRICE_POINT_KEYS = ["category", "price_per_unit"]
REPAIRED_COLUMNS = ["price_per_unit", "item", "total_spent", "quantity"]


def _amount_columns() -> tuple[Column, Column, Column]:
    return col("price_per_unit"), col("quantity"), col("total_spent")


def repair_price(sales: DataFrame) -> DataFrame:
    """Fill null prices with total / quantity, unless the quantity is zero."""
    price, quantity, total = _amount_columns()
    return sales.withColumn(
        "price_per_unit", coalesce(price, round_money(try_divide(total, quantity)))
    )


def repair_amounts(sales: DataFrame) -> DataFrame:
    """Derive a null price, total or quantity from the other two, then truncate the quantity to an int."""
    price, quantity, total = _amount_columns()
    return repair_price(sales).withColumns(
        {
            "total_spent": coalesce(total, round_money(price * quantity)),
            "quantity": truncate_to_int(
                coalesce(quantity, round_money(try_divide(total, price)))
            ),
        }
    )


def _get_sold_items(sales: DataFrame) -> DataFrame:
    return (
        repair_price(sales)
        .filter(isnotnull("item"))
        .select(*PRICE_POINT_KEYS, "item")
        .distinct()
    )


def build_price_list(sales: DataFrame) -> DataFrame:
    """List each distinct category, item and price sold, flagging entries that can be used to impute items."""
    sold_items = materialize(
        _get_sold_items(sales).select(struct(*PRICE_POINT_KEYS).alias("point"), "item")
    )
    item_counts = sold_items.groupBy("point").agg(count("*").alias("items_at_price"))
    has_price_point = (
        col("point.category").isNotNull() & col("point.price_per_unit").isNotNull()
    )
    return lookup_join(sold_items, item_counts, ["point"]).select(
        "point.category",
        "item",
        "point.price_per_unit",
        "items_at_price",
        (has_price_point & (col("items_at_price") == 1)).alias("usable"),
    )


def build_item_lookup(sales: DataFrame) -> DataFrame:
    """Build a lookup of ``listed_item`` for each category and price at which exactly one item was sold.

    Ambiguous price points are excluded to avoid join fan-out and arbitrary matches.
    """
    sold_items = _get_sold_items(sales)
    item_bounds = sold_items.groupBy(*PRICE_POINT_KEYS).agg(
        F.min("item").alias("listed_item"), F.max("item").alias("last")
    )
    return materialize(
        item_bounds.filter(col("listed_item") == col("last")).drop("last")
    )


def fill_items(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fill null items using a lookup from ``build_item_lookup``. Prices in ``sales`` must already be repaired.

    If the lookup is too large to broadcast, only sales with a null item are shuffled for the join.
    """
    if fits_broadcast(lookup):
        joined = lookup_join(sales, lookup, PRICE_POINT_KEYS)
    else:
        joined = lookup_join(sales.filter(isnull("item")), lookup, PRICE_POINT_KEYS)
        joined = joined.unionByName(
            sales.filter(isnotnull("item")), allowMissingColumns=True
        )
    return joined.withColumn("item", coalesce("item", "listed_item")).select(
        *sales.columns
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a sale with repaired amounts, or null if valid. A missing item is allowed."""
    price, quantity, total = _amount_columns()
    return (
        when(col("category").isNull(), "no_category")
        .when(is_missing(price), "no_price")
        .when(quantity.isNull(), "no_quantity")
        .when(is_missing(total), "no_total")
    )


def clean_amounts(sales: DataFrame) -> DataFrame:
    """Repair amounts and drop invalid sales, leaving items unchanged. Requires no join or shuffle."""
    return repair_amounts(sales).filter(rejection_reason().isNull())


def clean_sales(sales: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Return valid, fully repaired sales. Items are filled from ``lookup``, built from ``sales`` by default."""
    return fill_items(
        clean_amounts(sales), build_item_lookup(sales) if lookup is None else lookup
    )


def rejected_sales(sales: DataFrame) -> DataFrame:
    """Return the sales dropped by cleaning, with their original values and a rejection ``reason``."""
    validated = repair_amounts(sales.withColumn("raw", struct("*"))).select(
        "raw.*", rejection_reason().alias("reason")
    )
    return validated.filter(col("reason").isNotNull())


def row_counts(sales: DataFrame) -> DataFrame:
    """Count sales before and after invalid rows are dropped."""
    valid_count = count_if(rejection_reason().isNull())
    return repair_amounts(sales).select(
        count("*").alias("rows_before"), valid_count.alias("rows_after")
    )


def count_missing_patterns(sales: DataFrame) -> DataFrame:
    """Count raw sales by missing-value pattern, showing which nulls can be derived from other columns."""
    has_price, has_quantity, has_total = (
        amount.isNotNull() for amount in _amount_columns()
    )
    has_price_point = col("category").isNotNull() & (
        has_price | (has_total & (col("quantity") != 0))
    )
    patterns = {
        "price_derivable": ~has_price & has_quantity & has_total,
        "price_underivable": ~has_price & ~(has_quantity & has_total),
        "item_searchable": col("item").isNull() & has_price_point,
        "total_derivable": ~has_total & has_price & has_quantity,
        "quantity_derivable": ~has_quantity & has_price & has_total,
        "quantity_and_total_missing": ~has_quantity & ~has_total,
    }
    return count_patterns(sales, patterns)


def count_suspect_patterns(sales: DataFrame) -> DataFrame:
    """Count sales with data quality issues that pass cleaning and therefore reach every report."""
    price, quantity, total = _amount_columns()
    valid_sales = clean_amounts(sales.withColumn("given_quantity", quantity))
    raw_quantity = col("given_quantity")
    patterns = {
        "total_is_not_price_times_quantity": F.abs(price * raw_quantity - total)
        > 0.005 * (F.abs(raw_quantity) + 1),
        "quantity_was_cut": raw_quantity != quantity,
        "quantity_not_positive": quantity <= 0,
        "price_not_positive": price <= 0,
        "total_negative": total < 0,
        "no_date": isnull("transaction_date"),
        "no_customer": isnull("customer_id"),
    }
    return count_patterns(valid_sales, patterns)


def build_repair_report(sales: DataFrame) -> DataFrame:
    """Report the original, filled and remaining null counts for each repaired column."""
    repaired = repair_amounts(sales.withColumn("raw", struct(*REPAIRED_COLUMNS)))

    def build_null_metrics(name: str) -> dict[str, Column]:
        was_null = col("raw")[name].isNull()
        is_null = col(name).isNull()
        return {
            "nulls_before": count_if(was_null),
            "repaired": count_if(was_null & ~is_null),
            "nulls_after": count_if(is_null),
            "null_percent_after": percent(count_if(is_null), count("*")),
        }

    metrics = unpivot_metrics(
        "column_name", {name: build_null_metrics(name) for name in REPAIRED_COLUMNS}
    )
    return fill_items(repaired, build_item_lookup(sales)).select(metrics)
