"""The data dictionary: every stored table with its columns, types, rounding and layout.

Columns named ``*_pct`` hold fractions, not percentages.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.numbers import DECIMAL_TYPE, round_to


@dataclass(frozen=True)
class ColumnType:
    """A Spark SQL type with an optional number of decimal places to round to."""

    sql: str
    places: int | None = None

    def convert(self, column: str) -> Column:
        """Cast the named column to this type, or round it if ``places`` is set."""
        if self.places is None:
            return F.expr(f"cast({column} AS {self.sql}) AS {column}")
        return round_to(column, self.places).alias(column)


STRING = ColumnType("string")
DATE = ColumnType("date")
TIMESTAMP_NTZ = ColumnType("timestamp_ntz")
BOOLEAN = ColumnType("boolean")
BIGINT = ColumnType("bigint")
DOUBLE = ColumnType("double")
EXACT_DECIMAL = ColumnType(DECIMAL_TYPE)
MONEY = ColumnType("double", places=2)
RATE = ColumnType("double", places=4)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition with a fixed schema that does not depend on the data."""

    layer: str
    name: str
    columns: Mapping[str, ColumnType]
    sorted_by: tuple[str, ...] = ()
    largest_first: str | None = None
    partitioned_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype.sql}" for name, dtype in self.columns.items())

    def shape(self, df: DataFrame) -> DataFrame:
        """Select, cast and round this table's columns. Operators call this last, after deriving all ratios."""
        return df.select(*(dtype.convert(name) for name, dtype in self.columns.items()))

    def pad(self, df: DataFrame) -> DataFrame:
        """Add any table columns missing from ``df`` as typed nulls."""
        missing_columns = {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in df.columns
        }
        return df.withColumns(
            {
                name: F.lit(None).cast(dtype.sql)
                for name, dtype in missing_columns.items()
            }
        )

    def narrowed(self, column_names: Collection[str]) -> "Table":
        """Return a copy of this table definition restricted to the given columns."""
        return replace(
            self,
            columns={
                name: dtype
                for name, dtype in self.columns.items()
                if name in column_names
            },
        )

    def in_stored_order(self, df: DataFrame) -> DataFrame:
        """Sort ``df`` in the table's write order, if one is defined."""
        sort_columns = [F.desc(self.largest_first)] if self.largest_first else []
        sort_columns += [F.asc_nulls_last(name) for name in self.sorted_by]
        return df.orderBy(*sort_columns) if sort_columns else df


def _columns_of_type(dtype: ColumnType, *names: str) -> dict[str, ColumnType]:
    return dict.fromkeys(names, dtype)


# Raw input.

SOURCE_COLUMNS = {
    **_columns_of_type(STRING, "invoice_no", "stock_code", "description"),
    "quantity": DOUBLE,
    "invoice_date": TIMESTAMP_NTZ,
    "unit_price": DOUBLE,
    **_columns_of_type(STRING, "customer_id", "country"),
    **_columns_of_type(DOUBLE, "margin_pct", "unit_cost"),
}

INVOICE_LINES = Table(
    "raw",
    "invoice_lines",
    {"line_seq": BIGINT, **SOURCE_COLUMNS, "received_at": TIMESTAMP_NTZ},
)

# Bronze.

BRONZE_LINES = Table(
    "bronze",
    "lines",
    {
        "line_seq": BIGINT,
        **(SOURCE_COLUMNS | {"invoice_date": DATE}),
        **_columns_of_type(DOUBLE, "sales", "cogs", "gross_profit"),
        "is_return": BOOLEAN,
        "gross_margin_pct": DOUBLE,
    },
)

# Silver.

TRANSACTIONS_BASE = Table(
    "silver",
    "transactions_base",
    {**BRONZE_LINES.columns, "is_sale": BOOLEAN, "year_month": STRING},
    partitioned_by=("year_month",),
)

_DOCUMENT_COLUMNS = {
    "invoice_no": STRING,
    "invoice_date": DATE,
    **_columns_of_type(STRING, "customer_id", "country"),
    "items_count": BIGINT,
    **_columns_of_type(
        DOUBLE, "qty_total", "sales_total", "cogs_total", "gross_profit_total"
    ),
    "year_month": STRING,
}

INVOICES_FACT = Table("silver", "invoices_fact", _DOCUMENT_COLUMNS)

CREDIT_NOTES_FACT = Table("silver", "credit_notes_fact", _DOCUMENT_COLUMNS)

DIM_CUSTOMER = Table(
    "silver",
    "dim_customer",
    {
        "customer_id": STRING,
        **_columns_of_type(DATE, "first_purchase", "last_purchase"),
        "country_mode": STRING,
        **_columns_of_type(MONEY, "net_sales_total", "cogs_total", "gp_total"),
        "orders_total": BIGINT,
        "aov_lifetime": MONEY,
        "gross_margin_pct": RATE,
        **_columns_of_type(BIGINT, "tenure_days", "recency_days"),
    },
    sorted_by=("customer_id",),
)

DIM_PRODUCT = Table(
    "silver",
    "dim_product",
    {
        **_columns_of_type(STRING, "stock_code", "description_mode"),
        **_columns_of_type(DATE, "first_sold", "last_sold"),
        **_columns_of_type(DOUBLE, "median_price", "p95_price"),
        **_columns_of_type(BIGINT, "buyer_count_total", "orders_total"),
    },
    sorted_by=("stock_code",),
)

CUSTOMER_COUNTRY_HISTORY = Table(
    "silver",
    "customer_country_history",
    {
        "customer_id": STRING,
        "version_no": BIGINT,
        "country": STRING,
        **_columns_of_type(DATE, "valid_from", "valid_to"),
        "is_current": BOOLEAN,
        "line_count": BIGINT,
        "net_sales": DOUBLE,
    },
)

COUNTRY_MONTHLY = Table(
    "silver",
    "country_monthly",
    {
        **_columns_of_type(STRING, "country", "year_month"),
        **_columns_of_type(DOUBLE, "gmv", "returns_value", "net_sales", "gp_net"),
        **_columns_of_type(BIGINT, "orders", "customers"),
        **_columns_of_type(
            DOUBLE, "items_sold", "aov", "gross_margin_pct", "net_sales_share"
        ),
    },
)

CUSTOMER_MONTHLY = Table(
    "silver",
    "customer_monthly",
    {
        **_columns_of_type(STRING, "customer_id", "year_month"),
        **_columns_of_type(
            DOUBLE, "gmv", "returns_value", "net_sales", "cogs_net", "gp_net"
        ),
        "orders": BIGINT,
        "items_sold": DOUBLE,
        "last_purchase": DATE,
        "country_mode": STRING,
        **_columns_of_type(DOUBLE, "aov", "gross_margin_pct"),
    },
)

PRODUCT_MONTHLY = Table(
    "silver",
    "product_monthly",
    {
        **_columns_of_type(STRING, "stock_code", "year_month"),
        "units_sold": DOUBLE,
        "gmv": MONEY,
        "return_units_abs": DOUBLE,
        **_columns_of_type(MONEY, "returns_value", "net_sales", "cogs_net", "gp_net"),
        **_columns_of_type(BIGINT, "orders", "buyers"),
        "description_mode": STRING,
        **_columns_of_type(RATE, "return_rate_units", "gross_margin_pct"),
        "aov": MONEY,
    },
    sorted_by=("stock_code", "year_month"),
)

# Gold.

COMPANY_MONTHLY_KPIS = Table(
    "gold",
    "company_monthly_kpis",
    {
        "period": DATE,
        "year_month": STRING,
        **_columns_of_type(BIGINT, "orders", "customers"),
        **_columns_of_type(MONEY, "items_sold", "gmv", "returns_value"),
        "return_rate_value": RATE,
        **_columns_of_type(MONEY, "net_sales", "cogs_net", "gp_net"),
        **_columns_of_type(RATE, "gross_margin_pct", "net_sales_mom"),
        "aov": MONEY,
    },
)

REVENUE_MONTHLY = Table(
    "gold",
    "revenue_monthly",
    {
        "period": DATE,
        "year_month": STRING,
        **_columns_of_type(MONEY, "sales_gross", "returns_gross", "net_sales"),
        **_columns_of_type(
            MONEY, "cogs_sales", "cogs_returns", "net_cogs", "gross_profit"
        ),
        **_columns_of_type(RATE, "margin_pct", "return_rate_pct"),
        **_columns_of_type(BIGINT, "orders", "credit_notes"),
    },
)

EXECUTIVE_SUMMARY = Table(
    "gold",
    "executive_summary",
    {
        **_columns_of_type(STRING, "first_period", "last_period"),
        **_columns_of_type(BIGINT, "months", "orders", "customers"),
        **_columns_of_type(
            DOUBLE,
            "items_sold",
            "gmv",
            "returns_value",
            "net_sales",
            "cogs_net",
            "gp_net",
        ),
        "gross_margin_pct": RATE,
    },
)

COUNTRY_MONTHLY_KPIS = Table(
    "gold",
    "country_monthly_kpis",
    {
        "period": DATE,
        **_columns_of_type(STRING, "year_month", "country"),
        **_columns_of_type(BIGINT, "orders", "customers"),
        **_columns_of_type(
            MONEY,
            "items_sold",
            "gmv",
            "returns_value",
            "return_units_abs",
            "net_sales",
            "cogs_net",
            "gp_net",
        ),
        **_columns_of_type(
            RATE, "gross_margin_pct", "net_sales_share", "net_sales_mom"
        ),
        "aov": MONEY,
        **_columns_of_type(RATE, "return_rate_value", "return_rate_units"),
    },
)

COUNTRY_KPIS = Table(
    "gold",
    "country_kpis",
    {
        **_columns_of_type(STRING, "country", "first_period", "last_period"),
        **_columns_of_type(BIGINT, "orders", "buyers"),
        **_columns_of_type(
            MONEY,
            "items_sold",
            "return_units_abs",
            "gmv",
            "returns_value",
            "net_sales",
            "cogs_net",
            "gp_net",
        ),
        **_columns_of_type(RATE, "gross_margin_pct", "net_sales_share_total"),
    },
    largest_first="net_sales",
    sorted_by=("country",),
)

PRODUCT_MONTHLY_KPIS = Table(
    "gold",
    "product_monthly_kpis",
    {
        "period": DATE,
        **_columns_of_type(STRING, "year_month", "stock_code", "description_mode"),
        **_columns_of_type(
            MONEY,
            "units_sold",
            "gmv",
            "returns_value",
            "return_units_abs",
            "net_sales",
            "cogs_net",
            "gp_net",
        ),
        **_columns_of_type(BIGINT, "orders", "buyers"),
        "aov": MONEY,
        **_columns_of_type(
            RATE,
            "gross_margin_pct",
            "return_rate_units",
            "return_rate_value",
            "net_sales_mom",
        ),
    },
)

PRODUCT_KPIS = Table(
    "gold",
    "product_kpis",
    {
        **_columns_of_type(
            STRING, "stock_code", "description_mode", "first_period", "last_period"
        ),
        **_columns_of_type(BIGINT, "orders", "buyers"),
        **_columns_of_type(
            MONEY,
            "units_sold",
            "return_units_abs",
            "gmv",
            "returns_value",
            "net_sales",
            "cogs_net",
            "gp_net",
        ),
        **_columns_of_type(
            RATE, "gross_margin_pct", "return_rate_units", "return_rate_value"
        ),
    },
    largest_first="net_sales",
    sorted_by=("stock_code",),
)

PRODUCT_ABC = Table(
    "gold",
    "product_abc",
    {**_columns_of_type(STRING, "stock_code", "abc"), "cum_share_net_sales": DOUBLE},
)

CUSTOMER_MONTHLY_KPIS = Table(
    "gold",
    "customer_monthly_kpis",
    {
        "customer_id": STRING,
        "period": DATE,
        "year_month": STRING,
        "orders": BIGINT,
        **_columns_of_type(
            MONEY,
            "items_sold",
            "gmv",
            "returns_value",
            "net_sales",
            "cogs_net",
            "gp_net",
            "aov",
        ),
        **_columns_of_type(RATE, "gross_margin_pct", "net_sales_mom"),
    },
)

CUSTOMER_KPIS = Table(
    "gold",
    "customer_kpis",
    {
        "customer_id": STRING,
        **_columns_of_type(DATE, "first_purchase", "last_purchase"),
        "recency_days": BIGINT,
        **_columns_of_type(STRING, "recency_bucket", "churn_risk"),
        **_columns_of_type(
            DOUBLE, "gmv", "returns_value", "net_sales", "cogs_net", "gross_profit_net"
        ),
        "orders": BIGINT,
        **_columns_of_type(
            DOUBLE, "items_sold", "aov", "frequency", "monetary", "gross_margin_pct"
        ),
        **_columns_of_type(BIGINT, "r_score", "f_score", "m_score", "rfm_score"),
        **_columns_of_type(DOUBLE, "clv_monthly_avg", "clv_12m_est"),
    },
)

CUSTOMER_RETENTION_MONTHLY = Table(
    "gold",
    "customer_retention_monthly",
    {
        "period": DATE,
        **_columns_of_type(
            BIGINT,
            "active_customers",
            "new_customers",
            "retained",
            "reactivated",
            "churned",
        ),
    },
)

RETURNS_INVOICES = Table(
    "gold",
    "returns_invoices",
    {
        "invoice_no": STRING,
        "invoice_date": DATE,
        **_columns_of_type(STRING, "customer_id", "country"),
        "items_distinct": BIGINT,
        **_columns_of_type(DOUBLE, "return_units_abs", "returns_value", "returns_cogs"),
        "period": DATE,
    },
)

_SALES_COLUMNS = {"units_sold": DOUBLE, "gmv": MONEY}
_RETURN_COLUMNS = {
    "return_units_abs": DOUBLE,
    **_columns_of_type(MONEY, "returns_value", "returns_cogs"),
}
_RETURN_RATE_COLUMNS = _columns_of_type(RATE, "return_rate_units", "return_rate_value")

RETURNS_BY_PRODUCT = Table(
    "gold",
    "returns_by_product",
    {
        "stock_code": STRING,
        **_SALES_COLUMNS,
        **_RETURN_COLUMNS,
        **_columns_of_type(DATE, "first_return", "last_return"),
        "description": STRING,
        **_RETURN_RATE_COLUMNS,
    },
)

RETURNS_BY_COUNTRY = Table(
    "gold",
    "returns_by_country",
    {
        "country": STRING,
        **_SALES_COLUMNS,
        **_columns_of_type(BIGINT, "orders", "buyers"),
        **_RETURN_COLUMNS,
        "credit_notes": BIGINT,
        **_RETURN_RATE_COLUMNS,
    },
)

RETURNS_MONTHLY = Table(
    "gold",
    "returns_monthly",
    {
        "year_month": STRING,
        **_SALES_COLUMNS,
        "orders": BIGINT,
        **_RETURN_COLUMNS,
        "credit_notes": BIGINT,
        "period": DATE,
        **_RETURN_RATE_COLUMNS,
    },
)
