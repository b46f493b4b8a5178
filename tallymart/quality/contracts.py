"""Data contracts that define a table's required columns and the constraints on their values.

Extra columns are always allowed. All checks on a table run in a single scan, and all failures are collected.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallymart import tables
from tallymart.errors import ContractViolation, require_columns
from tallymart.functions.numbers import finite_or_null
from tallymart.functions.parsing import parse_flag, parse_iso_date, parse_number
from tallymart.functions.text import all_matching_labels, trim_to_null
from tallymart.scaling.staging import materialize
from tallymart.tables import ColumnType, Table


@dataclass(frozen=True)
class Contract:
    """A table's required columns, their types and their constraints.

    With ``accepts_text``, as used for external extracts, any column may be a string column as long as
    every value can be parsed. Without it, a type mismatch raises an error.
    """

    name: str
    columns: Mapping[str, ColumnType]
    nullable: frozenset[str] = frozenset()
    non_negative: frozenset[str] = frozenset()
    # Violations in these columns are reported but do not fail the job.
    advisory: frozenset[str] = frozenset()
    accepts_text: bool = False
    blank_is_null: bool = False


@dataclass(frozen=True)
class _Check:
    column: str
    name: str
    fails: Column

    @property
    def label(self) -> str:
        return f"{self.column}:{self.name}"


def _build_monthly_kpi_contract(table: Table, **kwargs) -> Contract:
    nullable_columns = {
        "description_mode",
        "aov",
        "gross_margin_pct",
        "net_sales_mom",
        "net_sales_share",
        "return_rate_value",
        "return_rate_units",
    }
    non_negative_columns = {"orders", "customers", "buyers"}
    return Contract(
        table.name,
        table.columns,
        frozenset(nullable_columns),
        frozenset(non_negative_columns),
        **kwargs,
    )


TRANSACTIONS_CONTRACT = Contract(
    "transactions",
    {
        name: tables.TRANSACTIONS_BASE.columns[name]
        for name in (
            "invoice_no",
            "stock_code",
            "quantity",
            "invoice_date",
            "unit_price",
            "unit_cost",
            "sales",
            "cogs",
            "gross_profit",
            "is_return",
            "year_month",
        )
    },
    accepts_text=True,
)

# External extracts have not been cleaned, so blank strings are treated as null.
EXTRACT_CONTRACT = replace(TRANSACTIONS_CONTRACT, name="extract", blank_is_null=True)

GOLD_CONTRACTS = {
    contract.name: contract
    for contract in (
        _build_monthly_kpi_contract(tables.COMPANY_MONTHLY_KPIS),
        _build_monthly_kpi_contract(tables.COUNTRY_MONTHLY_KPIS),
        _build_monthly_kpi_contract(tables.PRODUCT_MONTHLY_KPIS),
        # Anonymous sales are kept under a null customer ID so that the totals reconcile.
        _build_monthly_kpi_contract(
            tables.CUSTOMER_MONTHLY_KPIS, advisory=frozenset({"customer_id"})
        ),
    )
}

_STRING_PARSERS: dict[str, Callable[[str], Column]] = {
    "string": F.col,
    "double": parse_number,
    "date": parse_iso_date,
    "boolean": parse_flag,
}
_COMPATIBLE_TYPES = {
    "string": (StringType, IntegralType),
    "double": (NumericType,),
    "bigint": (NumericType,),
    "date": (DateType, TimestampType, TimestampNTZType),
    "boolean": (BooleanType,),
}


def run_contract_checks(df: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per column and check, passed or failed, with ``rows_checked``, ``failures`` and an ``example``.

    A missing column counts as one failure of the ``present`` check. The example is the smallest unparseable value.
    """
    null_example = F.lit(None).cast("string")

    def build_result(
        column: str, check_name: str, failures: Column, example: Column = null_example
    ) -> Column:
        labels = F.lit(column).alias("column_name"), F.lit(check_name).alias(
            "check_name"
        )
        return F.struct(
            *labels, failures.cast("long").alias("failures"), example.alias("example")
        )

    results = [
        build_result(column, "present", F.lit(1))
        for column in contract.columns
        if column not in df.columns
    ]
    for check in _build_row_checks(df, contract):
        example = (
            F.min(F.when(check.fails, F.col(check.column).cast("string")))
            if check.name == "type"
            else null_example
        )
        results.append(
            build_result(check.column, check.name, F.count_if(check.fails), example)
        )
    summary = df.agg(
        F.count("*").alias("rows_checked"), F.array(*results).alias("findings")
    )
    return summary.select("rows_checked", F.inline("findings"))


def split(df: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows cast to the contract's types, and the invalid rows with their original values.

    The contract must have no nullable columns. An invalid row lists each failure as ``column:check`` in
    ``failed_checks``. The typed rows are materialized so that strings in valid rows are parsed only once.
    """
    cast_columns = {
        name: _cast_to_contract_type(df, name, contract)
        for name in contract.columns
        if name in df.columns
    }
    typed = df.withColumns({**cast_columns, "as_written": F.struct("*")})
    # Unparseable values become null, so every invalid row still fails a check after casting.
    is_invalid = reduce(
        or_, (check.fails for check in _build_row_checks(typed, contract)), F.lit(False)
    )
    staged = materialize(
        typed.withColumn("as_written", F.when(is_invalid, F.col("as_written")))
    )

    failed_checks = all_matching_labels(
        {check.label: check.fails for check in _build_row_checks(df, contract)}
    )
    invalid_rows = (
        staged.filter("as_written IS NOT NULL")
        .select("as_written.*")
        .withColumn("failed_checks", failed_checks)
    )
    return staged.filter("as_written IS NULL").drop("as_written"), invalid_rows


def enforce_contract(df: DataFrame, contract: Contract) -> dict[str, int]:
    """Raise if the DataFrame violates the contract; otherwise return the failure counts of advisory checks."""
    require_columns(df, contract.columns, contract.name)
    checks = _build_row_checks(df, contract)
    failure_counts = df.agg(*(F.count_if(check.fails) for check in checks)).first()
    fatal_failures, advisory_failures = {}, {}
    for check, failure_count in zip(checks, failure_counts, strict=True):
        if failure_count:
            (
                advisory_failures
                if check.column in contract.advisory
                else fatal_failures
            )[check.label] = failure_count
    if fatal_failures:
        raise ContractViolation(
            f"{contract.name}: failing rows per check: {fatal_failures}"
        )
    return advisory_failures


def _build_row_checks(df: DataFrame, contract: Contract) -> list[_Check]:
    checks = []
    for field in df.schema:
        name = field.name
        if name not in contract.columns:
            continue
        _require_compatible_type(field, contract)
        is_missing = _is_missing(field, contract)
        if name not in contract.nullable:
            checks.append(_Check(name, "not_null", is_missing))
        if contract.accepts_text:
            checks.append(
                _Check(
                    name,
                    "type",
                    F.isnull(_cast_to_contract_type(df, name, contract)) & ~is_missing,
                )
            )
        if name in contract.non_negative:
            checks.append(_Check(name, "non_negative", F.col(name) < 0))
    return checks


def _require_compatible_type(field: StructField, contract: Contract) -> None:
    expected_type = contract.columns[field.name].sql
    allowed_types = _COMPATIBLE_TYPES[expected_type] + (
        (StringType,) if contract.accepts_text else ()
    )
    if not isinstance(field.dataType, allowed_types):
        raise ContractViolation(
            f"{contract.name}: {field.name} is {field.dataType.simpleString()}, not {expected_type}"
        )


def _is_missing(field: StructField, contract: Contract) -> Column:
    if isinstance(field.dataType, DoubleType | FloatType):
        return F.expr(f"{field.name} IS NULL OR isnan({field.name})")
    if contract.blank_is_null and isinstance(field.dataType, StringType):
        return F.isnull(trim_to_null(field.name))
    return F.isnull(field.name)


def _cast_to_contract_type(df: DataFrame, column: str, contract: Contract) -> Column:
    expected_type = contract.columns[column].sql
    if isinstance(df.schema[column].dataType, StringType):
        return _STRING_PARSERS[expected_type](column)
    value = F.col(column).cast(expected_type)
    return finite_or_null(value) if expected_type == "double" else value
