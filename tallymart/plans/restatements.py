"""Identify the published monthly metrics that a rebuild would restate, so they can be reviewed before release."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import folders, tables
from tallymart.operators import (
    cleaning,
    company,
    countries,
    customers,
    dimensions,
    documents,
    products,
)
from tallymart.scaling.staging import materialize
from tallymart.sources.warehouse import Warehouse
from tallymart.tables import Table

# Tables to compare, mapped to the entity key expression that identifies a row within a month.
ENTITY_KEY_EXPRESSIONS = {
    tables.COMPANY_MONTHLY_KPIS: "string(NULL)",
    tables.COUNTRY_MONTHLY_KPIS: "country",
    tables.PRODUCT_MONTHLY_KPIS: "stock_code",
    tables.CUSTOMER_MONTHLY_KPIS: "customer_id",
}


@folders.scratch_scope()
def store_monthly_kpis(raw: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild only the four compared monthly KPI tables from raw lines."""
    lines = cleaning.clean_lines(raw)
    product_names = dimensions.get_product_names(cleaning.build_silver_lines(raw))
    preaggregated = materialize(documents.preaggregate_lines(lines))
    warehouse.write_all(
        {
            tables.COMPANY_MONTHLY_KPIS: lambda: company.company_monthly_kpis(
                preaggregated
            ),
            tables.COUNTRY_MONTHLY_KPIS: lambda: countries.compute_country_monthly_kpis(
                preaggregated
            ),
            # Materialize the names so Spark can broadcast them instead of shuffling the monthly product rows.
            tables.PRODUCT_MONTHLY_KPIS: lambda: products.compute_product_monthly_kpis(
                lines, materialize(product_names)
            ),
            tables.CUSTOMER_MONTHLY_KPIS: lambda: customers.compute_monthly_kpis_from_preaggregated(
                preaggregated
            ),
        }
    )


def compare_builds(
    spark: SparkSession, old_gold_folder: str, new_gold_folder: str
) -> DataFrame:
    """Return one row per monthly metric that differs between two gold folders, with its old and new values.

    A row missing from one build is treated as all nulls in that build. Neither folder is modified, and a missing
    or partially written table raises an error.
    """
    old, new = (
        Warehouse(spark, folder, gold=folder)
        for folder in (old_gold_folder, new_gold_folder)
    )
    return reduce(
        DataFrame.union,
        (
            _diff_table(table, old.read(table), new.read(table))
            for table in ENTITY_KEY_EXPRESSIONS
        ),
    )


def _diff_table(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    metric_columns = [
        name
        for name, column_type in table.columns.items()
        if column_type.sql in ("bigint", "double")
    ]

    def pack_metrics(df: DataFrame, alias: str) -> DataFrame:
        metrics = F.struct(
            *(F.col(name).cast("double").alias(name) for name in metric_columns)
        )
        return df.select(
            F.expr(
                f"struct(year_month, {ENTITY_KEY_EXPRESSIONS[table]} AS entity) AS key"
            ),
            metrics.alias(alias),
        )

    # Compare whole rows first so that only the few changed rows are unpivoted.
    changed_rows = (
        pack_metrics(old_df, "old")
        .join(pack_metrics(new_df, "new"), "key", "full")
        .filter("NOT old <=> new")
    )
    stack_args = ", ".join(
        f"'{name}', old.{name}, new.{name}" for name in metric_columns
    )
    return (
        changed_rows.selectExpr(
            "*",
            f"stack({len(metric_columns)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .selectExpr(
            f"'{table.name}' AS table_name",
            "key.*",
            "column_name",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            "old_value",
            "new_value",
        )
    )
