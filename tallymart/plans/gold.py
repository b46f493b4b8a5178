"""Steps that write the gold tables, grouped by subject area. ``lines`` are conformed transactions."""

import logging

from pyspark.sql import DataFrame

from tallymart import tables
from tallymart.operators import (
    company,
    countries,
    customers,
    products,
    retention,
    returns,
)
from tallymart.scaling.staging import materialize
from tallymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def store_company_monthly_kpis(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the monthly company KPIs."""
    return warehouse.write(
        tables.COMPANY_MONTHLY_KPIS, company.company_monthly_kpis(lines)
    )


def store_executive_summary(warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the executive summary, built from the stored monthly company KPIs."""
    summary = company.build_executive_summary(
        warehouse.read(tables.COMPANY_MONTHLY_KPIS)
    )
    return warehouse.write(tables.EXECUTIVE_SUMMARY, summary)


def store_revenue_monthly(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the gross-to-net revenue bridge."""
    return warehouse.write(tables.REVENUE_MONTHLY, company.revenue_monthly(lines))


def store_customer_monthly_kpis(
    lines: DataFrame, warehouse: Warehouse, condensed: bool = False
) -> DataFrame:
    """Overwrite and return the monthly customer KPIs. Pre-aggregated (``condensed``) lines need only one shuffle."""
    if condensed:
        return warehouse.write(
            tables.CUSTOMER_MONTHLY_KPIS,
            customers.compute_monthly_kpis_from_preaggregated(lines),
        )
    return store_customer_monthly_kpis_from(
        customers.aggregate_customer_activity(lines), warehouse
    )


def store_customer_monthly_kpis_from(
    activity: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the monthly customer KPIs using monthly measures, logging any columns that cannot be derived."""
    kpis = customers.customer_monthly_kpis(activity)
    if missing_columns := [
        name
        for name in tables.CUSTOMER_MONTHLY_KPIS.columns
        if name not in kpis.columns
    ]:
        log.warning(
            "customer_monthly_kpis: absent columns %s", ", ".join(missing_columns)
        )
    return warehouse.write(tables.CUSTOMER_MONTHLY_KPIS.narrowed(kpis.columns), kpis)


def store_country_tables(lines: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the monthly and lifetime country KPIs."""
    warehouse.write_all(
        {
            tables.COUNTRY_MONTHLY_KPIS: lambda: countries.compute_country_monthly_kpis(
                lines
            ),
            tables.COUNTRY_KPIS: lambda: countries.country_kpis(lines),
        }
    )


def store_product_tables(
    lines: DataFrame, warehouse: Warehouse, product_names: DataFrame
) -> None:
    """Overwrite the monthly and lifetime product KPIs, and the ABC classification derived from the lifetime KPIs."""
    history = materialize(products.build_product_history(lines, product_names))
    warehouse.write_all(
        {
            tables.PRODUCT_MONTHLY_KPIS: lambda: products.compute_monthly_kpis_from_history(
                history
            ),
            tables.PRODUCT_KPIS: lambda: products.compute_lifetime_kpis_from_history(
                history
            ),
        }
    )
    warehouse.write(
        tables.PRODUCT_ABC,
        products.classify_product_abc(warehouse.read(tables.PRODUCT_KPIS)),
    )


def store_customer_tables(
    lines: DataFrame, warehouse: Warehouse, condensed: bool = False
) -> None:
    """Overwrite the customer mart and the retention table. Pre-aggregated (``condensed``) lines save one shuffle."""
    snapshot = customers.customer_snapshot(lines, condensed)
    store_customer_tables_from(
        snapshot, customers.aggregate_customer_activity(lines), warehouse
    )


def store_customer_tables_from(
    snapshot: DataFrame, activity: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the customer mart and the retention table using customer-level tables instead of lines."""
    warehouse.write_all(
        {
            tables.CUSTOMER_KPIS: lambda: customers.customer_kpis(snapshot, activity),
            tables.CUSTOMER_RETENTION_MONTHLY: lambda: retention.compute_customer_retention_monthly(
                activity
            ),
        }
    )


def store_returns_tables(
    lines: DataFrame, warehouse: Warehouse, condensed: DataFrame | None = None
) -> None:
    """Overwrite the four returns tables.

    The country and monthly tables need no product detail, so they use the pre-aggregated ``condensed`` lines if given.
    """
    condensed = lines if condensed is None else condensed
    warehouse.write_all(
        {
            tables.RETURNS_INVOICES: lambda: returns.aggregate_returns_by_invoice(
                lines
            ),
            tables.RETURNS_BY_PRODUCT: lambda: returns.returns_by_product(lines),
            tables.RETURNS_BY_COUNTRY: lambda: returns.aggregate_returns_by_country(
                condensed
            ),
            tables.RETURNS_MONTHLY: lambda: returns.aggregate_returns_by_month(
                condensed
            ),
        }
    )
