"""Tests for shuffle volume, rows written and task memory usage in large jobs."""

import pytest
from pyspark.sql import functions as F

from tallymart import settings as step_settings
from tallymart import tables
from tallymart.learning.recommendations import recommend_products
from tallymart.operators import cleaning, customers, dimensions, documents, products
from tallymart.plans import gold, layers, marts, restatements
from tallymart.plans.corrections import RawLineStore
from tallymart.scaling import grouping, joins
from tallymart.scaling.staging import materialize
from tallymart.streaming.backfill import backfill
from tallymart.streaming.ingest import LineDeduplicator, TransactionsIngest
from tallymart.streaming.return_checks import ReturnChecks
from tests.builders import (
    conformed,
    create_dataframe,
    make_line,
    generate_raw_lines,
    create_raw_df,
    create_silver_df,
)
from tests.comparison import assert_same_rows
from tests.task_metrics import task_metrics

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

LINE_COUNT = 40_000


@pytest.fixture(scope="module")
def received(spark):
    return materialize(generate_raw_lines(spark, LINE_COUNT))


@pytest.fixture(scope="module")
def lines(received):
    return materialize(cleaning.clean_lines(received))


@pytest.fixture(scope="module")
def scattered(received):
    """Raw lines that monthly aggregation cannot reduce: 1,000 customers each buy a distinct product for 40 months."""
    month_expr = "add_months(DATE'2020-01-01', int(line_seq DIV 1000))"
    columns = {
        "invoice_no": F.expr("string(line_seq)"),
        "invoice_date": F.expr(f"cast({month_expr} AS timestamp_ntz)"),
        "customer_id": F.expr("string(line_seq % 1000)"),
        "stock_code": F.expr("concat('P', line_seq % 1000)"),
        "unit_price": F.expr("10D + line_seq DIV 1000"),
    }
    return materialize(received.withColumns(columns))


@pytest.fixture(scope="module")
def uneven(spark):
    """Conformed lines for two hot keys and a low-volume customer, with returns, huge sums and two-month invoices."""
    hot_key_lines = [
        make_line(
            day,
            invoice_no=invoice,
            customer_id=customer,
            quantity=quantity,
            unit_price=1.01,
        )
        for customer in ("X", None)
        for day, units in (("2023-01-10", 0.3), ("2023-03-10", 7e12))
        for invoice, quantity in (("1", units), ("1", 3e13), ("2", 1.0), ("C3", -2.0))
    ]
    return materialize(conformed(spark, [*hot_key_lines, make_line(customer_id="Y")]))


def test_product_tables_share_one_shuffle(spark, lines, warehouse):
    product_names = materialize(dimensions.get_product_names(lines))
    with task_metrics(spark) as metrics:
        gold.store_product_tables(lines, warehouse, product_names)
    assert metrics["shuffled"] < 1.2 * LINE_COUNT


@pytest.mark.parametrize(
    "operator",
    [
        documents.invoices_fact,
        dimensions.dim_product,
        lambda df: products.compute_product_monthly_kpis(
            df, dimensions.get_product_names(df)
        ),
        lambda df: products.product_kpis(df, dimensions.get_product_names(df)),
    ],
)
def test_skew_handling_does_not_change_results(spark, monkeypatch, operator):
    hot_key_lines = [
        make_line(
            day,
            stock_code=code,
            invoice_no=invoice,
            customer_id=customer,
            quantity=quantity,
            unit_price=1.01,
        )
        for code in ("P", None)
        for day in ("2023-01-10", "2023-02-10", None)
        for invoice, customer, quantity in (
            ("1", "X", 0.3),
            ("1", "Y", 3e13),
            ("2", None, 1.0),
            (None, "Z", -2.0),
        )
    ]
    df = materialize(
        create_silver_df(
            spark,
            [*hot_key_lines, *hot_key_lines, make_line(stock_code="Q", invoice_no="3")],
        )
    )
    expected = operator(df).collect()
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 10)
    assert sorted(operator(df).collect(), key=repr) == sorted(expected, key=repr)


def test_hot_keys_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)
    df = spark.range(0, 9000, 1, 18).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS key"
    )
    partitioned_df = grouping.aggregate_by_key(
        df, "key", lambda part: part, lambda part: part
    )
    partition_sizes = [
        row["count"]
        for row in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) <= 500


def test_month_partitioned_write_avoids_shuffle_and_sort(spark, received, warehouse):
    with task_metrics(spark) as metrics:
        layers.store_transactions(cleaning.enrich_lines(received), warehouse)
    assert (metrics["written"], metrics["shuffled"], metrics["memory"]) == (
        LINE_COUNT,
        0,
        0,
    )


def test_defaults_persist_until_last_context_exits_and_respect_session_config(
    spark, settings
):
    first_context, second_context = (
        step_settings.defaults(spark, {"test.free": "1", "test.taken": "1"})
        for _ in range(2)
    )
    with settings({"test.taken": "2"}):
        first_context.__enter__()
        with second_context:
            first_context.__exit__(None, None, None)
            assert (spark.conf.get("test.free"), spark.conf.get("test.taken")) == (
                "1",
                "2",
            )
        assert (spark.conf.get("test.free", None), spark.conf.get("test.taken")) == (
            None,
            "2",
        )


def test_product_dimension_shuffles_each_line_once(spark, lines):
    with task_metrics(spark) as metrics:
        dimensions.dim_product(lines).collect()
    assert metrics["shuffled"] < 1.2 * LINE_COUNT


def test_raw_line_store_load_avoids_shuffle_and_sort(spark, received, warehouse):
    with task_metrics(spark) as metrics:
        RawLineStore(warehouse).load(received)
    assert (metrics["written"], metrics["shuffled"], metrics["memory"]) == (
        LINE_COUNT,
        0,
        0,
    )


def test_corrections_shuffle_only_candidate_lines(spark, received, warehouse):
    store = RawLineStore(warehouse)
    store.load(received)
    corrections_df = received.filter("line_seq % 100 = 0").selectExpr(
        "*",
        "line_seq AS correction_id",
        "received_at AS corrected_at",
        "line_seq % 200 = 0 AS is_delete",
    )
    with task_metrics(spark) as metrics:
        store.apply(corrections_df)
    assert metrics["shuffled"] < 0.2 * LINE_COUNT
    assert_same_rows(
        store.read().groupBy("origin").count(), [("original", 39_600), ("updated", 200)]
    )


@pytest.mark.parametrize("words", [1, 64])
def test_split_by_keys_preserves_rows_and_matches_at_any_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    values = [None, *range(-500, 500)]
    df = create_dataframe(spark, "key bigint", [(value,) for value in values])
    keys_df = df.filter("key IS NULL OR key % 5 = 0").selectExpr("int(key) AS key")
    candidates, non_candidates = (
        [row.key for row in part.collect()]
        for part in joins.split_by_keys(df, keys_df, ["key"])
    )
    assert sorted(candidates + non_candidates, key=repr) == sorted(values, key=repr)
    assert {None, *range(-500, 500, 5)} <= set(candidates)


def test_invoice_totals_shuffle_each_line_once(spark, lines):
    with task_metrics(spark) as metrics:
        documents.invoices_fact(lines).collect()
    assert metrics["shuffled"] < 1.3 * LINE_COUNT


def test_streaming_month_partitioned_write_avoids_shuffle_and_sort(
    spark, received, warehouse, tmp_path
):
    received.write.parquet(str(tmp_path / "inbox"))
    with task_metrics(spark) as metrics:
        TransactionsIngest(tmp_path / "inbox", warehouse).run()
    assert (metrics["written"], metrics["shuffled"], metrics["memory"]) == (
        LINE_COUNT,
        0,
        0,
    )


def test_recommendation_scoring_avoids_extra_shuffle(spark):
    # Five customers buy all 60 products; 1,000 buy one each, making the other 59 recommendation candidates.
    full_baskets = spark.range(100 * 60).selectExpr(
        "id DIV 60 AS invoice", "id DIV 60 % 5 AS customer", "id % 60 AS product"
    )
    single_item_baskets = spark.range(100, 1100).selectExpr("id", "id", "id % 60")
    sales = full_baskets.union(single_item_baskets).selectExpr(
        "string(invoice) AS invoice_no",
        "string(customer) AS customer_id",
        "string(product) AS stock_code",
        "DATE'2023-01-10' AS invoice_date",
        "false AS is_return",
    )
    with task_metrics(spark) as metrics:
        recommendations = recommend_products(
            sales, cutoff=sales.first().invoice_date
        ).collect()
    assert len(recommendations) == 1000 * 10
    candidate_count = (1000 + 5 * 60) * 59
    assert metrics["shuffled"] < 3 * candidate_count


def test_return_checks_shuffle_unreturned_purchases_only_for_storage(
    spark, received, warehouse, tmp_path
):
    with task_metrics(spark) as metrics:
        checks = backfill(
            ReturnChecks(tmp_path / "inbox", warehouse), received, deliveries=2
        )
    assert checks.count() == LINE_COUNT // 50
    assert metrics["shuffled"] < 2.5 * LINE_COUNT


def test_deduplicates_without_state_store(spark, warehouse, tmp_path):
    first_batch = [
        make_line(),
        make_line(None),
        make_line(invoice_no=None),
        make_line("2023-02-01", quantity=0.0),
    ]
    later_batch = [
        *first_batch,
        make_line("2023-02-01", quantity=-0.0),
        make_line(country=None),
    ]
    job = LineDeduplicator(tmp_path / "inbox", warehouse)
    for batch in (first_batch, first_batch, later_batch):
        create_raw_df(spark, batch).write.mode("append").parquet(job.inbox)
        (query,) = job.start()
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    assert_same_rows(
        job.result(),
        create_raw_df(spark, [*first_batch, make_line(country=None)]).select(
            *tables.SOURCE_COLUMNS
        ),
    )


def test_restatement_builds_do_not_shuffle_monthly_product_or_customer_kpis(
    spark, scattered, warehouse, settings
):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism + 1)
    }
    with settings(shuffle_conf), task_metrics(spark) as metrics:
        restatements.store_monthly_kpis(scattered, warehouse)
    # One shuffle each for pre-aggregation, products and customers; two each for the company and country counts.
    assert metrics["shuffled"] < 7.9 * LINE_COUNT


@pytest.mark.parametrize("rows_per_task", [3, 1000])
def test_preaggregation_preserves_customer_monthly_kpis(
    uneven, monkeypatch, rows_per_task
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", rows_per_task)
    actual = customers.compute_monthly_kpis_from_preaggregated(
        documents.preaggregate_lines(uneven)
    )
    expected = customers.customer_monthly_kpis(
        customers.aggregate_customer_activity(uneven)
    )
    assert sorted(actual.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_build_shuffles_preaggregated_lines_once_for_customer_monthly_kpis(
    spark, scattered, warehouse
):
    with task_metrics(spark) as metrics:
        marts.build_from_lines(
            scattered, warehouse, ["customer_monthly_kpis"], gold_only=True
        )
    assert warehouse.read(tables.CUSTOMER_MONTHLY_KPIS).count() == LINE_COUNT
    assert metrics["shuffled"] < 2.5 * LINE_COUNT


def test_price_percentiles_shuffle_price_counts_once(spark, scattered):
    price_counts = dimensions.count_lines_by_description_and_price(
        cleaning.build_silver_lines(scattered)
    )
    with task_metrics(spark) as metrics:
        percentiles = dimensions.compute_product_price_percentiles(
            price_counts, "line_count"
        ).collect()
    assert [(row.median_price, row.p95_price) for row in percentiles] == [
        (29.5, 47.05)
    ] * 1000
    assert metrics["shuffled"] < 1.5 * LINE_COUNT


@pytest.mark.parametrize("rows_per_task", [3, 1000])
def test_weighted_price_percentiles_match_line_level_percentiles(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", rows_per_task)
    prices = {
        "P": [-1.0, 0.0, 2.5, 2.5, 2.51, 90.0, None],
        None: [1.0, 4.0, 4.0],
        "Q": [3.0],
        "R": [None],
    }
    rows = [
        make_line(
            stock_code=code, description=description, quantity=-1.0, unit_price=price
        )
        for code in prices
        for price in prices[code]
        for description in ("Plate", None)
    ]
    transactions = create_silver_df(spark, rows)
    actual = dimensions.compute_product_price_percentiles(
        dimensions.count_lines_by_description_and_price(transactions), "line_count"
    ).collect()
    assert sorted(actual, key=repr) == sorted(
        dimensions.compute_product_price_percentiles(transactions).collect(), key=repr
    )


@pytest.mark.parametrize("rows_per_task", [3, 1000])
def test_preaggregation_preserves_customer_snapshot(uneven, monkeypatch, rows_per_task):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", rows_per_task)
    actual = customers.customer_snapshot(
        documents.preaggregate_lines(uneven), condensed=True
    )
    assert sorted(actual.collect(), key=repr) == sorted(
        customers.customer_snapshot(uneven).collect(), key=repr
    )


def test_preaggregated_snapshot_does_not_shuffle_per_order_partial_sums(
    spark, scattered
):
    varied_quantity_df = scattered.withColumn(
        "quantity", F.expr("1D + pmod(hash(line_seq), 500)")
    )
    preaggregated_df = materialize(
        documents.preaggregate_lines(cleaning.clean_lines(varied_quantity_df))
    )
    with task_metrics(spark) as baseline_metrics:
        customers.customer_snapshot(preaggregated_df)
    with task_metrics(spark) as optimized_metrics:
        customers.customer_snapshot(preaggregated_df, condensed=True)
    assert (
        optimized_metrics["shuffled_bytes"] < 0.9 * baseline_metrics["shuffled_bytes"]
    )
