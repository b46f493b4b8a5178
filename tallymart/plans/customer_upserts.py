"""Incrementally upsert loads into the customer dimension without reprocessing earlier loads.

State is kept in three small tables: exact totals per customer, line counts per customer and country
(for the most frequent country) and the orders already counted (since an invoice can span multiple loads).
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart import folders, tables
from tallymart.errors import MartError
from tallymart.functions.measures import SALE_CONDITION, build_measures
from tallymart.functions.numbers import DECIMAL_TYPE, sum_or_zero
from tallymart.operators import cleaning
from tallymart.operators.dimensions import (
    CUSTOMER_AMOUNTS,
    CUSTOMER_DATES,
    with_derived_customer_metrics,
)
from tallymart.scaling.joins import join_null_safe
from tallymart.scaling.ranking import compute_mode
from tallymart.scaling.staging import materialize, run_concurrently
from tallymart.sources.versioned import AppendLog, UpsertTable
from tallymart.sources.warehouse import Warehouse

DIMENSION = replace(
    tables.DIM_CUSTOMER,
    columns={
        **tables.DIM_CUSTOMER.columns,
        "first_load": tables.BIGINT,
        "last_load": tables.BIGINT,
    },
)

_TOTALS_SCHEMA = f"""
    customer_id string, first_purchase date, last_purchase date, country_mode string,
    net_sales_total {DECIMAL_TYPE}, cogs_total {DECIMAL_TYPE}, gp_total {DECIMAL_TYPE},
    orders_total bigint, first_load bigint, last_load bigint
"""


class CustomerDimension:
    """An incrementally maintained customer dimension. Loads of raw lines must be applied in ascending order."""

    def __init__(self, warehouse: Warehouse):
        spark = warehouse.spark
        location = partial(warehouse.location, "incremental")
        self._totals = UpsertTable(
            spark, location("dim_customer"), _TOTALS_SCHEMA, ["customer_id"]
        )
        self._orders = AppendLog(
            spark, location("customer_orders"), "customer_id string, invoice_no string"
        )
        self._countries = UpsertTable(
            spark,
            location("customer_countries"),
            "customer_id string, country string, line_count bigint",
            ["customer_id", "country"],
        )

    def applied_loads(self) -> list[int]:
        """Return the IDs of the loads already applied to the dimension."""
        return self._totals.versions()

    @folders.scratch_scope()
    def upsert(self, raw: DataFrame, load_id: int) -> bool:
        """Merge a load into the dimension. Return False without changing anything if it was already applied.

        The totals are written last and act as the commit, so a load that fails before then is safe to retry.
        """
        applied_ids = self.applied_loads()
        if load_id in applied_ids:
            return False
        self._require_next(load_id, applied_ids)

        transactions = cleaning.build_silver_lines(raw)
        measures = build_measures("line_count", **CUSTOMER_DATES, **CUSTOMER_AMOUNTS)
        country_totals, new_order_counts = run_concurrently(
            raw.sparkSession,
            [
                lambda: materialize(
                    transactions.groupBy("customer_id", "country").agg(*measures)
                ),
                lambda: self._add_orders(transactions, load_id),
            ],
        )
        country_modes = self._add_countries(country_totals, load_id)
        self._add_totals(
            country_totals.unionByName(new_order_counts, allowMissingColumns=True),
            country_modes,
            load_id,
        )
        return True

    def read(self) -> DataFrame:
        """Return the dimension. Recency is derived on read, so a load only rewrites the customers it contains."""
        return DIMENSION.shape(with_derived_customer_metrics(self._totals.read()))

    def _require_next(self, load_id: int, applied_ids: list[int]) -> None:
        if applied_ids and load_id < applied_ids[-1]:
            raise MartError(
                f"load {load_id} is older than load {applied_ids[-1]}, which is already applied"
            )
        incomplete_ids = set(self._orders.versions()) - {*applied_ids, load_id}
        if incomplete_ids:
            raise MartError(
                f"load {min(incomplete_ids)} stopped midway; run it again first"
            )

    def _add_orders(self, transactions: DataFrame, load_id: int) -> DataFrame:
        """Append the orders not seen in earlier loads and return their count per customer."""
        keys = ["customer_id", "invoice_no"]
        orders = materialize(
            transactions.filter(f"{SALE_CONDITION} AND invoice_no IS NOT NULL")
            .select(*keys)
            .distinct()
        )
        # Semi-join the history to this load's orders first to avoid shuffling it when the load is small.
        existing_orders = join_null_safe(
            self._orders.read(self._orders.versions(before=load_id)),
            orders,
            keys,
            "semi",
        )
        self._orders.write(
            join_null_safe(orders, existing_orders, keys, "anti"), load_id
        )
        return (
            self._orders.read([load_id])
            .groupBy("customer_id")
            .agg(F.count("*").alias("orders_total"))
        )

    def _add_countries(self, country_totals: DataFrame, load_id: int) -> DataFrame:
        """Upsert line counts per country and return the most frequent country for each customer in the load."""
        counts = self._with_stored(country_totals, self._countries, load_id).groupBy(
            "customer_id", "country"
        )
        counts = counts.agg(F.sum("line_count").alias("line_count"))
        self._countries.upsert(counts, load_id)
        return compute_mode(
            counts, ["customer_id"], "country", "country_mode", weight="line_count"
        )

    def _add_totals(
        self, increments: DataFrame, country_modes: DataFrame, load_id: int
    ) -> None:
        increments = increments.selectExpr(
            "*", f"{load_id}L AS first_load", f"{load_id}L AS last_load"
        )
        agg_exprs = [
            *(F.min(name).alias(name) for name in ("first_purchase", "first_load")),
            *(F.max(name).alias(name) for name in ("last_purchase", "last_load")),
            *(
                sum_or_zero(name).alias(name)
                for name in (*CUSTOMER_AMOUNTS, "orders_total")
            ),
        ]
        totals = (
            self._with_stored(increments, self._totals, load_id)
            .groupBy("customer_id")
            .agg(*agg_exprs)
        )
        self._totals.upsert(
            join_null_safe(totals, country_modes, ["customer_id"]), load_id
        )

    @staticmethod
    def _with_stored(
        increments: DataFrame, table: UpsertTable, load_id: int
    ) -> DataFrame:
        """Union the increments with the rows stored for the same customers before this load."""
        existing_rows = table.read_matching(increments, ["customer_id"], before=load_id)
        return existing_rows.unionByName(increments, allowMissingColumns=True)
