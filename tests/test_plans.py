"""Test the physical plan properties required to run at scale."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import pytest

from tallymart.operators import (
    company,
    customers,
    dimensions,
    documents,
    products,
    returns,
)
from tallymart.plans.corrections import RawLineStore
from tallymart.queries import analysis, gold
from tallymart.queries.lines import load_conformed_lines
from tests.builders import (
    CORRECTIONS_SCHEMA,
    make_correction,
    create_dataframe,
    make_line,
    create_raw_df,
)


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return load_conformed_lines(spark, small_dir)


def test_kpi_table_uses_single_scan_with_column_pruning(lines):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(company.company_monthly_kpis(lines))
    )
    scanned_columns = {field.split(":")[0] for field in schema.split(",")}
    assert scanned_columns == {
        "invoice_no",
        "stock_code",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "unit_cost",
    }


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "operator",
    [
        documents.invoices_fact,
        dimensions.dim_product,
        returns.returns_by_product,
        lambda lines: products.compute_product_monthly_kpis(
            lines, dimensions.get_product_names(lines)
        ),
        lambda lines: customers.customer_monthly_kpis(
            customers.aggregate_customer_activity(lines)
        ),
    ],
)
def test_large_tables_avoid_python_udfs_broadcasts_and_single_partitions(
    lines, operator
):
    plan = get_query_plan(operator(lines))
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)
    assert "partial_" in plan


@pytest.mark.usefixtures("as_on_a_cluster")
def test_rfm_scoring_does_not_shuffle_customers(spark, small_dir):
    main_plan = get_query_plan(gold.rfm_segments(spark, small_dir)).split(
        "===== Subqueries"
    )[0]
    assert "Exchange" not in main_plan


def test_leaderboards_apply_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(analysis.top_products_by_country(spark, small_dir)),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_reading_corrected_lines_prunes_partitions_without_shuffle_or_join(
    spark, warehouse
):
    store = RawLineStore(warehouse)
    store.load(create_raw_df(spark, [make_line(), make_line("2023-02-01")]))
    store.apply(
        create_dataframe(
            spark,
            CORRECTIONS_SCHEMA,
            [make_correction(1, 2, "2023-03-01", make_line("2023-02-02"))],
        )
    )
    assert not re.search("Exchange|Join", get_query_plan(store.read()))
    assert [Path(file).parts[-3:-1] for file in sorted(store.read().inputFiles())] == [
        ("version=0", "year_month=2023-01"),
        ("version=1", "year_month=2023-02"),
    ]
    assert (
        store.read(months=["2023-02"]).inputFiles()
        == sorted(store.read().inputFiles())[1:]
    )


@pytest.mark.parametrize("operator", [documents.invoices_fact, dimensions.dim_product])
def test_facts_and_dimensions_scan_lines_once_in_main_plan(lines, operator):
    assert get_query_plan(operator(lines)).count("invoice_lines.parquet") == 1
