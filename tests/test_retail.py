"""Tests for sales cleaning and the retail batch job, streams and models."""

import math
import statistics
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from random import Random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyworks.operators.scoring import with_probability
from tallyworks.plans.retail import cleaning, job, models, queries, reports
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore
from tallyworks.streaming.retail import clean_arriving_exports, start_top_customers
from tests.awkward_tables import NAN, TEXTS
from tests.support import (
    FileStreamFeed,
    bag,
    with_read_counter,
    data_folder,
    uncommit_last_batch,
    make_df,
    get_executed_plan,
    measure_shuffle_write,
    write_tables,
)

CORE_COLUMNS = ["category", "item", "price_per_unit", "quantity", "total_spent"]
HEADER = ",".join(job.EXPORT_COLUMNS)


def make_sales_df(spark, rows):
    return make_df(
        spark,
        "retail_sales",
        [dict(zip(CORE_COLUMNS, row, strict=True)) for row in rows],
    )


def purchase(customer_id, total_spent, **overrides):
    return {
        "customer_id": customer_id,
        "category": "A",
        "quantity": 1.0,
        "total_spent": total_spent,
        **overrides,
    }


def test_cleaning_imputes_missing_values_and_reports_rejection_reasons(spark):
    repair_cases = {
        ("A", "pen", 2.5, 4.0, 10.0): ("A", "pen", 2.5, 4, 10.0),
        ("A", None, None, 2.0, 5.0): ("A", "pen", 2.5, 2, 5.0),
        ("A", "pen", 2.5, 3.0, None): ("A", "pen", 2.5, 3, 7.5),
        ("A", "pen", 2.5, None, 7.0): ("A", "pen", 2.5, 2, 7.0),
        ("A", None, 9.0, 1.0, 9.0): ("A", None, 9.0, 1, 9.0),
        ("B", "cup", 4.0, 1.0, 4.0): ("B", "cup", 4.0, 1, 4.0),
        ("B", None, 4.0, 1.0, 4.0): ("B", None, 4.0, 1, 4.0),
    }
    reject_cases = {
        ("B", "mug", 4.0, None, None): "no_quantity",
        ("A", "pen", None, 0.0, 5.0): "no_price",
        ("A", "pen", 2.5, 1.0, NAN): "no_total",
        (None, "pen", 2.5, 1.0, 2.5): "no_category",
    }
    raw_df = make_sales_df(spark, [*repair_cases, *reject_cases])
    assert bag(cleaning.clean_sales(raw_df).select(CORE_COLUMNS)) == bag(
        repair_cases.values()
    )
    assert bag(cleaning.rejected_sales(raw_df).select(*CORE_COLUMNS, "reason")) == bag(
        (*row, reason) for row, reason in reject_cases.items()
    )


def test_job_writes_reports_and_overwrites_tables_on_rerun(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "output")
    exports_dir.mkdir()
    (exports_dir / "1.csv").write_text(
        f"{HEADER}\nT1,ann,A,pen,2.5,4,,Cash,Online,2024-01-07,True\nT2,bob,A,,n/a,,5\n"
    )
    job.run_retail_job(spark, str(exports_dir), output_dir)
    (exports_dir / "2.csv").write_text(
        f"{HEADER}\nT3,bob,A,,,2,5,Card,Online,2024-10-05,maybe\n"
    )
    store = job.run_retail_job(spark, str(exports_dir), output_dir)
    assert bag(store.read("row_counts")) == [(3, 2)]
    assert bag(store.read("rejected_sales").select("transaction_id", "reason")) == [
        ("T2", "no_price")
    ]
    item_null_counts_df = (
        store.read("missing_values")
        .where("column_name = 'item'")
        .select("stage", "null_count")
    )
    assert bag(item_null_counts_df) == [("clean", 0), ("raw", 2)]
    assert bag(store.read("reports")) == [
        ("by_location", 1, "Online", 7.5),
        ("by_month", 1, "1", 10.0),
        ("by_month", 2, "10", 5.0),
        ("by_payment", 1, "Cash", 10.0),
        ("by_payment", 2, "Card", 5.0),
        ("by_weekday", 1, "1", 10.0),
        ("by_weekday", 2, "7", 5.0),
        ("top_categories", 1, "A", 6.0),
        ("top_customers", 1, "ann", 10.0),
        ("top_customers", 2, "bob", 5.0),
    ]


def test_job_scans_parsed_sales_three_times(spark, tmp_path, monkeypatch):
    counters = []
    original_materialize = job.materialize

    def materialize_with_counter(df):
        materialized_df, counter = with_read_counter(original_materialize(df))
        counters.append(counter)
        return materialized_df

    monkeypatch.setattr(job, "materialize", materialize_with_counter)
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "1.csv").write_text(f"{HEADER}\nT1,ann,A,pen,2.5,4\n")
    job.run_retail_job(spark, str(tmp_path / "exports"), str(tmp_path / "output"))
    assert [counter.value for counter in counters] == [3]


def test_streaming_cleaning_is_exactly_once_and_imputes_items_only_from_history(
    spark, store, tmp_path
):
    exports_dir = tmp_path / "exports"
    history_df = make_sales_df(spark, [("A", "pen", None, 2.0, 5.0)])
    exports_dir.mkdir()
    (exports_dir / "1.csv").write_text(f"{HEADER}\nT1,,A,,2.5,1\nT2,,A,cup,4,1\n")
    clean_arriving_exports(str(exports_dir), history_df, store)
    uncommit_last_batch(store.checkpoint("cleaning"))
    (exports_dir / "2.csv").write_text(f"{HEADER}\nT3,,A,,4,1\nT4,,A,pen\n")
    clean_arriving_exports(str(exports_dir), history_df, store)
    assert bag(store.read("clean_sales").select("transaction_id", "item")) == [
        ("T1", "pen"),
        ("T2", "cup"),
        ("T3", None),
    ]


def test_refund_removes_customer_from_streaming_top_n(spark, store, tmp_path):
    feed = FileStreamFeed(spark, tmp_path / "feed", "retail_sales")
    initial_df = feed.add(
        [purchase("ann", 9.0), purchase("bob", 5.0), purchase(None, 1.0)]
    )
    start_top_customers(initial_df, store, count=2).awaitTermination()
    assert bag(store.read("top_customers")) == [(1, "ann", 9.0, 1), (2, "bob", 5.0, 1)]
    uncommit_last_batch(store.checkpoint("top_customers"))
    start_top_customers(
        feed.add([purchase("ann", -8.5)]), store, count=2
    ).awaitTermination()
    assert bag(store.read("top_customers")) == [(1, "bob", 5.0, 1), (2, None, 1.0, 1)]


def test_top_customers_rescans_totals_only_when_refunds_exhaust_reserve(
    spark, store, tmp_path
):
    feed = FileStreamFeed(spark, tmp_path / "feed", "retail_sales")
    batches = [
        ({"a": 9, "b": 8, "c": 7, "d": 1}, "a", True),
        ({"a": -5, "d": 1}, "b", False),
        ({"b": -2}, "c", True),
    ]
    for amounts, expected_top_customer, expect_full_scan in batches:
        stream_df = feed.add(
            [
                purchase(customer_id, float(amount))
                for customer_id, amount in amounts.items()
            ]
        )
        with mock.patch.object(store, "read", wraps=store.read) as read_spy:
            start_top_customers(stream_df, store, count=1, reserve=1).awaitTermination()
        assert bag(store.read("top_customers").select("customer_id")) == [
            (expected_top_customer,)
        ]
        assert (
            mock.call("customer_values") in read_spy.call_args_list
        ) == expect_full_scan


def test_summary_statistics_match_reference_values(spark, tmp_path):
    rng = Random(6)
    totals = [
        rng.choice([None, NAN, math.inf, 1.0, *[rng.expovariate(0.01)] * 6])
        for _ in range(5000)
    ]
    rows = [{"total_spent": total, "item": rng.choice(TEXTS)} for total in totals] + [
        {"quantity": 2.0}
    ]
    actual = queries.retail_summary_stats(
        spark, write_tables(tmp_path, retail_sales=rows)
    ).collect()
    summary = {row.column_name: row for row in actual}
    values = sorted(v for v in totals if v is not None and math.isfinite(v))
    total_stats = summary["total_spent"]
    expected = [
        len(values),
        statistics.mean(values),
        statistics.stdev(values),
        values[0],
        values[-1],
        None,
        None,
    ]
    assert total_stats[1:8] == pytest.approx(expected)
    for quartile, fraction in zip(total_stats[8:], [0.25, 0.5, 0.75], strict=True):
        tolerance = len(values) / 1000 + 1
        assert quartile in values
        assert (
            bisect_left(values, quartile) - tolerance
            <= fraction * len(values)
            <= bisect_right(values, quartile) + tolerance
        )
    assert summary["item"][2:] == (None, None, None, None, "", "😀", None, None, None)
    assert summary["quantity"][1:] == (
        1,
        2.0,
        None,
        2.0,
        2.0,
        None,
        None,
        2.0,
        2.0,
        2.0,
    )
    assert (summary["price_per_unit"][1:], len(summary)) == ((0, *[None] * 9), 9)


def log_loss(labels, probabilities) -> float:
    return -np.mean(
        np.log(np.where(labels, probabilities, 1 - np.asarray(probabilities)))
    )


def test_discount_model_outperforms_base_rate_on_holdout(spark, store):
    scored_pdf = queries.impute_discount_flag(
        spark, data_folder("sf0.01"), store.root
    ).toPandas()
    assert scored_pdf.discount_probability.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna(
        subset=["discount_applied", "transaction_date"]
    ).astype({"discount_applied": bool})
    is_holdout = labeled_pdf.transaction_date >= queries.HOLDOUT_START_DATE
    holdout_pdf = labeled_pdf[is_holdout]
    base_rate = labeled_pdf[~is_holdout].discount_applied.mean()
    loss = log_loss(holdout_pdf.discount_applied, holdout_pdf.discount_probability)
    assert loss < log_loss(holdout_pdf.discount_applied, base_rate)
    assert store.read("discount_quality").first().log_loss == pytest.approx(loss)


def test_stored_discount_model_has_no_holdout_leakage(spark, store):
    def make_rows(location, day, label):
        return [
            purchase(
                "ann",
                5.0,
                location=location,
                transaction_date=day,
                discount_applied=label,
            )
        ] * 50

    train_date = date(2024, 12, 31)
    holdout_date = date(2025, 1, 1)
    train_rows = make_rows("a=b", train_date, True) + make_rows("", train_date, False)
    conflicting_rows = (
        make_rows("a=b", holdout_date, False) + make_rows("a=b", None, False)
    ) * 4
    unlabeled_rows = [
        row
        for location in ("a=b", "", "unseen", None)
        for row in make_rows(location, holdout_date, None)
    ]
    scored_df = models.impute_discounts(
        make_df(spark, "retail_sales", train_rows + conflicting_rows + unlabeled_rows),
        store,
        holdout_date,
    )
    predictions_df = scored_df.where("discount_applied IS NULL").select(
        "location", F.round("discount_probability", 1)
    )
    assert dict(predictions_df.collect()) == {
        "a=b": 1.0,
        "": 0.0,
        "unseen": 0.5,
        None: 0.5,
    }
    assert scored_df.where(
        "discount_filled != coalesce(discount_applied, discount_probability >= 0.5)"
    ).isEmpty()
    rescored_df = with_probability(
        scored_df,
        models.build_discount_features(),
        store.read("discount_model"),
        "again",
    )
    assert rescored_df.where("again != discount_probability").isEmpty()


def test_discount_model_has_one_weight_per_category_at_high_cardinality(spark, store):
    day = date(2024, 12, 31)
    rare_rows = [
        purchase(
            "ann", 5.0, category=str(n), transaction_date=day, discount_applied=False
        )
        for n in range(1100)
    ]
    common_rows = [
        purchase(
            "ann", 5.0, category="common", transaction_date=day, discount_applied=True
        )
    ] * 1000
    models.impute_discounts(
        make_df(spark, "retail_sales", rare_rows + common_rows), store, date(2025, 1, 1)
    )
    weights = dict(
        store.read("discount_model").where("term LIKE 'category=%'").collect()
    )
    assert len(weights) == 1101 and max(weights, key=weights.get) == "category=common"


def test_every_sale_gets_a_discount_probability(setting):
    probabilities = [
        row.discount_probability
        for row in queries.impute_discount_flag(*setting).collect()
    ]
    assert len(probabilities) == queries.retail_clean(*setting).count()
    assert all(0 <= probability <= 1 for probability in probabilities)


def test_segments_are_compact_clusters_ordered_by_clv(spark, tmp_path):
    rng = Random(7)
    rows = [
        purchase(
            rng.choice(
                ["hot", str(int(rng.expovariate(0.005))), str(rng.randrange(900))]
            ),
            round(rng.gauss(30, 40), 2),
            transaction_date=queries.TODAY - timedelta(days=rng.randrange(900)),
        )
        for _ in range(3000)
    ]
    output_dir = str(tmp_path / "segments")
    segments_pdf = queries.customer_segments(
        spark, write_tables(tmp_path, retail_sales=rows), output_dir
    ).toPandas()
    segments_pdf = segments_pdf.sort_values(["clv", "customer_id"])
    assert (segments_pdf.sale_count.sum(), len(segments_pdf)) == (
        len(rows),
        len({row["customer_id"] for row in rows}),
    )
    features = np.column_stack(
        [
            segments_pdf.recency_days,
            np.log(segments_pdf.sale_count),
            np.log1p(segments_pdf.clv.clip(lower=0)),
        ]
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)
    labels = segments_pdf.segment.to_numpy() - 1
    centroids = np.array(
        [scaled[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(scaled, 5)
    )
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert ((scaled - centroids[labels]) ** 2).sum() <= baseline_inertia
    assert segments_pdf.groupby("segment").clv.mean().is_monotonic_decreasing
    centroids_df = (
        TableStore(spark, output_dir).read("segment_means").orderBy("segment")
    )
    assert np.array(
        centroids_df.select("recency", "log_frequency", "log_value").collect()
    ) == pytest.approx(centroids)


@pytest.mark.parametrize("customers", [[], ["ann"], ["ann", "bob", ""]])
def test_identical_customers_are_assigned_to_first_segment(spark, store, customers):
    sales_df = make_df(
        spark,
        "retail_sales",
        [purchase(name, -1.0, transaction_date=queries.TODAY) for name in customers],
    )
    assert bag(models.segment_customers(sales_df, store, queries.TODAY)) == bag(
        (name, 0, 1, -1.0, 1) for name in customers
    )


def measure_profile_aggregation(spark, customer_id_expr: str) -> tuple[int, str]:
    """Return the shuffle record count and executed plan for aggregating 20,000 sales into customer profiles.

    ``customer_id_expr`` is a SQL expression that derives the customer ID from each sale's ``id``.
    """
    sales_df = spark.range(0, 20_000, 1, 4).selectExpr(
        f"string({customer_id_expr}) AS customer_id",
        "string(id % 7) AS category",
        "int(id % 3) AS quantity",
        "id / 100 AS total_spent",
        "date_from_unix_date(int(id)) AS transaction_date",
    )
    measurements = []

    def measure_and_materialize(df):
        measurements.append(
            (measure_shuffle_write(df, "Records"), get_executed_plan(df))
        )
        return materialize(df)

    with mock.patch.object(reports, "materialize", measure_and_materialize):
        assert (
            reports.build_customer_profiles(sales_df)
            .agg(F.sum("sale_count"))
            .first()[0]
            == 20_000
        )
    return measurements[0]


def test_infrequent_customer_sales_use_single_shuffle_and_sort_aggregate(spark):
    shuffle_records, plan = measure_profile_aggregation(spark, "id % 5000")
    assert shuffle_records == 20_000
    assert "SortAggregate" in plan and "HashAggregate" not in plan


def test_hot_key_sales_are_preaggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(reports, "_SALES_PER_TASK", 5_000, raising=False)
    shuffle_records, _ = measure_profile_aggregation(
        spark, "if(id % 5 = 0, -1, id % 5000)"
    )
    assert 16_000 < shuffle_records < 16_100


def test_frequent_customer_sales_are_all_preaggregated_before_shuffle(spark):
    shuffle_records, _ = measure_profile_aggregation(spark, "id % 700")
    assert shuffle_records == 4 * 700 + 700


@pytest.mark.parametrize("summed_first", ["true", "false", "customer_id = 'a'"])
def test_edge_case_profiles_are_unaffected_by_preaggregation(
    spark, monkeypatch, summed_first
):
    monkeypatch.setattr(
        reports, "divide_work", lambda *_: (2, expr(summed_first)), raising=False
    )
    first_date = date(2025, 1, 1)
    last_date = date(2025, 2, 1)
    rows = [
        *[("a", "A", 1, 0.1, last_date)] * 2,
        ("a", "a", -1, 0.1, None),
        ("a", "", 2, 0.705, first_date),
        ("a", None, None, None, None),
        ("", None, 1, 1.01, None),
        ("A", "A", None, None, first_date),
        (None, "A", 1, 9.0, first_date),
    ]
    schema = "customer_id string, category string, quantity int, total_spent double, transaction_date date"
    assert bag(reports.build_customer_profiles(make_df(spark, schema, rows))) == [
        ("", 1, 1, 1.01, 0, None, None, 1),
        ("A", 1, None, None, 1, first_date, first_date, None),
        ("a", 5, 3, 1.005, 3, first_date, last_date, 1),
    ]
    assert reports.build_customer_profiles(make_df(spark, schema, [])).isEmpty()
