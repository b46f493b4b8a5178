"""Top-N customers and products per country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.measures import build_measures
from tallymart.functions.numbers import share_of_total, with_doubles
from tallymart.scaling.ranking import get_top_n_per_group
from tallymart.scaling.staging import materialize

PRODUCT_MEASURES = ("units_sold", "net_sales", "gp_net")


def get_top_customers_by_country(
    lines: DataFrame, scored_customers: DataFrame, count: int = 10
) -> DataFrame:
    """Return each country's top identified customers by net sales, with their sales share, segment and churn risk."""
    customer_totals = materialize(
        lines.groupBy("country", "customer_id").agg(
            *build_measures("net_sales", "gp_net", "orders")
        )
    )
    country_totals = customer_totals.groupBy("country").agg(
        F.sum("net_sales").alias("country_sales")
    )
    top_customers = get_top_n_per_group(
        customer_totals.filter("customer_id IS NOT NULL"),
        ["country"],
        [F.desc("net_sales"), "customer_id"],
        count,
    )
    return with_doubles(
        top_customers.join(country_totals, "country")
        .join(
            scored_customers.select("customer_id", "segment", "churn_risk"),
            "customer_id",
        )
        .select(
            "country",
            "rank_no",
            "customer_id",
            "net_sales",
            "gp_net",
            "orders",
            share_of_total("net_sales", "country_sales").alias("country_share"),
            "segment",
            "churn_risk",
        )
    )


def get_top_products_by_country(
    lines: DataFrame, product_names: DataFrame, abc_classes: DataFrame, count: int = 10
) -> DataFrame:
    """Return each country's top products by units, by net sales and by profit, with name and ABC class."""
    product_measures = (
        lines.groupBy("country", "stock_code")
        .agg(*build_measures(*PRODUCT_MEASURES))
        .transform(with_doubles)
        .unpivot(["country", "stock_code"], PRODUCT_MEASURES, "measure", "amount")
    )
    return (
        get_top_n_per_group(
            product_measures,
            ["country", "measure"],
            [F.desc("amount"), "stock_code"],
            count,
        )
        .join(abc_classes.select("stock_code", "abc"), "stock_code")
        .join(
            product_names.select("stock_code", "description_mode"), "stock_code", "left"
        )
        .select(
            "country",
            "measure",
            "rank_no",
            "stock_code",
            "amount",
            "description_mode",
            "abc",
        )
    )
