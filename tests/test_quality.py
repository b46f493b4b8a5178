"""Test that each data quality check detects an injected fault."""

import math

import pytest
from pyspark.sql import functions as F

from tallymart import tables
from tallymart.errors import ContractViolation
from tallymart.operators import company, customers
from tallymart.quality import mart_audits
from tallymart.queries import quality
from tallymart.queries.definitions import load_query_sql
from tallymart.scaling.staging import materialize
from tests.builders import conformed, get_parquet_mtimes, create_dataframe, make_line
from tests.comparison import assert_same_rows, index_by_key, run_sql


@pytest.fixture(scope="module")
def kpis(spark):
    return materialize(
        company.company_monthly_kpis(
            conformed(spark, [make_line(), make_line("2023-02-01")])
        )
    )


def test_contract_checks_report_all_failures_and_allow_extra_columns(kpis):
    invalid_df = kpis.withColumns(
        {
            "orders": F.lit(-1),
            "customers": F.lit(None).cast("long"),
            "gmv": F.when(F.col("year_month") == "2023-01", math.nan).otherwise(1.0),
            "aov": F.lit(math.nan),
            "note": F.lit("extra"),
        }
    )
    results_df = mart_audits.run_gold_contract_checks(
        {"company_monthly_kpis": invalid_df}
    )
    assert_same_rows(
        results_df.filter("NOT passed").select(
            "column_name", "check_name", "rows_checked", "failures"
        ),
        [
            ("orders", "non_negative", 2, 2),
            ("customers", "not_null", 2, 2),
            ("gmv", "not_null", 2, 1),
        ],
    )


def test_missing_gold_column_or_type_mismatch_raises(kpis):
    for invalid_df in (kpis.drop("gmv"), kpis.withColumn("gmv", F.lit("lots"))):
        with pytest.raises(ContractViolation, match="gmv"):
            mart_audits.run_gold_contract_checks({"company_monthly_kpis": invalid_df})


def test_contract_violation_does_not_overwrite_table(kpis, warehouse):
    warehouse.write(tables.COMPANY_MONTHLY_KPIS, kpis)
    mtimes_before = get_parquet_mtimes(warehouse.root)
    with pytest.raises(ContractViolation, match="orders:non_negative"):
        warehouse.write(
            tables.COMPANY_MONTHLY_KPIS, kpis.withColumn("orders", -F.col("orders"))
        )
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_null_customer_id_is_logged_but_still_written(spark, warehouse, caplog):
    monthly_df = customers.customer_monthly_kpis(
        customers.aggregate_customer_activity(
            conformed(spark, [make_line(customer_id=None)])
        )
    )
    assert warehouse.write(tables.CUSTOMER_MONTHLY_KPIS, monthly_df).count() == 1
    assert "1 rows fail customer_id:not_null" in caplog.text


def test_gold_tables_fail_only_customer_id_not_null_check(spark, small_dir):
    results_by_check = index_by_key(
        quality.gold_contract_violations(spark, small_dir),
        "table_name",
        "column_name",
        "check_name",
    )
    monthly_kpis = run_sql(load_query_sql("customer_monthly_kpis"), small_dir).df()
    failed_checks = {
        key: (row.rows_checked, row.failures)
        for key, row in results_by_check.items()
        if not row.passed
    }
    null_count = monthly_kpis.customer_id.isna().sum()
    assert failed_checks == {
        ("customer_monthly_kpis", "customer_id", "not_null"): (
            len(monthly_kpis),
            null_count,
        )
    }
    assert len(results_by_check) == 51


def test_nonfinite_audit_counts_missing_and_infinite_values_separately(spark):
    ratios_df = create_dataframe(
        spark,
        "aov double",
        [(None,), (math.nan,), (math.inf,), (-math.inf,), (-math.inf,), (1.0,)],
    )
    results_df = mart_audits.audit_nonfinite_values(
        {"with_ratio": ratios_df, "without": spark.range(2)}, "gold"
    )
    assert_same_rows(results_df, [("with_ratio", "aov", "gold", 6, 2, 3)])


def test_reconciliation_tolerates_one_unit_difference_and_fails_on_missing_month(spark):
    schema = "year_month string, net_sales double"
    totals_df = create_dataframe(
        spark, schema, [("01", 1.3), ("02", 1.31), ("03", 5.0)]
    )
    detail_df = create_dataframe(
        spark, schema, [("01", 0.1), ("01", 0.2), ("02", 0.3), ("04", 5.0)]
    )
    reconciliation_df = mart_audits.reconcile_net_sales(totals_df, detail_df)
    assert_same_rows(
        reconciliation_df.select("year_month", "gap", "ok"),
        [
            ("01", 1.0, True),
            ("02", 1.01, False),
            ("03", None, False),
            ("04", None, False),
        ],
    )
    assert mart_audits.summarize_reconciliation(reconciliation_df).first() == (
        1.01,
        False,
    )
