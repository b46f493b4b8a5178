"""Data quality checks across built marts, which are passed as DataFrames keyed by table name."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.errors import require_columns
from tallymart.functions.numbers import to_decimal, exact_sum, with_doubles
from tallymart.quality import contracts
from tallymart.scaling.ranking import get_top_n_per_group

RATIO_COLUMNS = ("aov", "gross_margin_pct", "return_rate_value", "return_rate_units")
# A table's control total is the sum of the first of these columns present in its schema.
CONTROL_COLUMNS = ("net_sales", "returns_value", "active_customers")


def table_overview(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row and column counts, ``period`` range and a control total for comparing copies."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        period = (F.col("period") if "period" in df.columns else F.lit(None)).try_cast(
            "date"
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).cast("long").alias("column_count"),
            F.min(period).alias("period_min"),
            F.max(period).alias("period_max"),
            control_total(df),
        )

    return _union_all(summarize_table(name, df) for name, df in marts.items())


def control_total(df: DataFrame) -> Column:
    """Return the aggregate expression for a table's control total, which is null if it has no control column."""
    total = next(
        (exact_sum(column) for column in CONTROL_COLUMNS if column in df.columns),
        F.lit(None),
    )
    return total.cast("double").alias("control_total")


def run_gold_contract_checks(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Run all checks on the tables that have a contract. A missing column or type mismatch raises an error."""

    def check_table(df: DataFrame, contract: contracts.Contract) -> DataFrame:
        require_columns(df, contract.columns, contract.name)
        return contracts.run_contract_checks(df, contract).withColumn(
            "table_name", F.lit(contract.name)
        )

    results = (
        check_table(marts[name], contract)
        for name, contract in contracts.GOLD_CONTRACTS.items()
        if name in marts
    )
    return _union_all(results).selectExpr(
        "table_name",
        "column_name",
        "check_name",
        "rows_checked",
        "failures",
        "failures = 0 AS passed",
    )


def audit_nonfinite_values(marts: Mapping[str, DataFrame], layer: str) -> DataFrame:
    """Count the missing (null or NaN) and infinite values in each table's ratio columns."""

    def audit_table(name: str, df: DataFrame) -> DataFrame:
        count_exprs = [
            _nonfinite_counts(column)
            for column in RATIO_COLUMNS
            if column in df.columns
        ]
        result_type = (
            "struct<column_name: string, missing_count: bigint, infinite_count: bigint>"
        )
        summary = (df if count_exprs else df.limit(0)).selectExpr(
            "count(*) AS row_count",
            f"cast(array({', '.join(count_exprs)}) AS array<{result_type}>) AS findings",
        )
        return summary.select(
            F.lit(name).alias("table_name"), "row_count", F.inline("findings")
        )

    return _union_all(audit_table(name, df) for name, df in marts.items()).select(
        "table_name",
        "column_name",
        F.lit(layer).alias("layer"),
        "row_count",
        "missing_count",
        "infinite_count",
    )


def reconcile_net_sales(
    company: DataFrame, countries: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Compare monthly company net sales with the sum across countries. A month missing from either side fails."""

    def sum_monthly_net_sales(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("year_month").agg(F.sum(to_decimal("net_sales")).alias(alias))

    return with_doubles(
        sum_monthly_net_sales(company, "company_net_sales")
        .join(
            sum_monthly_net_sales(countries, "country_net_sales"), "year_month", "full"
        )
        .withColumn("gap", F.expr("abs(company_net_sales - country_net_sales)"))
        .withColumn("ok", F.coalesce(F.col("gap") <= tolerance, F.lit(False)))
    )


def summarize_reconciliation(reconciliation: DataFrame) -> DataFrame:
    """Return a single row with the largest gap and whether all months pass."""
    return reconciliation.selectExpr(
        "max(gap) AS largest_gap", "count_if(NOT ok) = 0 AS all_months_ok"
    )


def get_top_returns(countries: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` country-months by returns value."""
    top_returns = get_top_n_per_group(
        countries, [], [F.desc("returns_value"), "country", "year_month"], count
    )
    return top_returns.select("rank_no", "country", "year_month", "returns_value")


def _nonfinite_counts(column: str) -> str:
    is_missing = f"{column} IS NULL OR isnan({column})"
    is_infinite = f"abs({column}) = double('inf')"
    return f"struct('{column}', count_if({is_missing}), count_if({is_infinite}))"


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
