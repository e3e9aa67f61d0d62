"""Streaming retail jobs that clean sales and maintain the top customers by lifetime value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.ordering import last_per_key, top_n_rows
from tallyworks.plans.retail.cleaning import (
    clean_amounts,
    clean_sales,
    build_item_lookup,
)
from tallyworks.plans.retail.job import stream_sales_exports
from tallyworks.plans.retail.reports import (
    TOP_CUSTOMERS,
    lifetime_value_order,
    compute_lifetime_values,
)
from tallyworks.session import small_file_tuning
from tallyworks.sources.scratch import materialize, materialize_with_metrics
from tallyworks.sources.store import TableStore, TableWrite, append, replace
from tallyworks.streaming.batches import commit_batches

TOP = "top_customers"
CONTENDERS = "contenders"
VALUES = "customer_values"


def start_cleaning(
    sales: DataFrame,
    historical_sales: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Clean incoming sales and append the valid rows to the ``clean_sales`` table.

    Missing items are imputed from a price lookup built only from ``historical_sales``. Adding incoming
    sales to the lookup would make the imputed items depend on file arrival order.
    """
    lookup = build_item_lookup(historical_sales)
    store.create("clean_sales", clean_amounts(sales).schema)
    return commit_batches(
        sales,
        store,
        "cleaning",
        lambda batch_df: [append("clean_sales", clean_sales(batch_df, lookup))],
        every=every,
    )


def clean_arriving_exports(
    exports_path: str,
    historical_sales: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> None:
    """Run ``start_cleaning`` on the CSV files in ``exports_path``. If ``every`` is given, keep polling for new files."""
    with small_file_tuning(store.spark):
        start_cleaning(
            stream_sales_exports(store.spark, exports_path),
            historical_sales,
            store,
            every,
        ).awaitTermination()


def start_top_customers(
    sales: DataFrame,
    store: TableStore,
    count: int = TOP_CUSTOMERS,
    reserve: int = 1000,
    every: str | None = None,
) -> StreamingQuery:
    """Refresh the ``top_customers`` table after every batch of raw sales.

    The stateful aggregation emits updated totals for the customers in each batch. These are merged with
    ``contenders``, which holds the top customers and up to ``reserve`` extra candidates. The full
    ``customer_values`` table is scanned only when too few candidates remain, such as after refunds.
    """

    def select_top_candidates(customer_values: DataFrame) -> DataFrame:
        return top_n_rows(
            customer_values, lifetime_value_order(), count + reserve, "place"
        )

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        updates = materialize(
            batch_df.withColumn("revision", lit(store.version()).cast("long"))
        )
        merged_df = _merge_top_candidates(store.read(CONTENDERS).drop("place"), updates)
        candidates, metrics = materialize_with_metrics(
            select_top_candidates(merged_df), customers=F.count("*")
        )
        if metrics["customers"] < count:
            candidates = materialize(
                select_top_candidates(_newest(store.read(VALUES), updates))
            )
        top_customers = candidates.filter(col("place") <= count).drop("revision")
        return [
            append(VALUES, updates),
            replace(CONTENDERS, candidates),
            replace(TOP, top_customers),
        ]

    columns = "customer_id string, clv double, sale_count bigint"
    store.create(TOP, f"place int, {columns}")
    store.create(CONTENDERS, f"place int, {columns}, revision bigint")
    store.create(VALUES, f"{columns}, revision bigint")
    totals = compute_lifetime_values(clean_amounts(sales))
    compaction_keys = {VALUES: "customer_id"}
    return commit_batches(
        totals,
        store,
        TOP,
        build_writes,
        every=every,
        output_mode="update",
        revised=compaction_keys,
    )


def _newest(existing_df: DataFrame, updates: DataFrame) -> DataFrame:
    return last_per_key(existing_df.unionByName(updates), ["customer_id"], ["revision"])


def _merge_top_candidates(candidates: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` and keep customers at or above the previous cutoff, who outrank anyone in neither input."""
    cutoff = candidates.orderBy(asc("clv"), desc("customer_id")).first()
    if cutoff is None:
        return candidates
    wins_tie = isnull("customer_id") | (col("customer_id") <= lit(cutoff.customer_id))
    return _newest(candidates, updates).filter(
        (col("clv") > cutoff.clv) | (col("clv") == cutoff.clv) & wins_tie
    )
