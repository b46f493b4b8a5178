"""Customer value and churn risk. All anonymous lines are grouped as one customer with a null id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart import tables
from tallymart.errors import require_columns
from tallymart.functions.dates import days_between, month_start
from tallymart.functions.measures import SALE_CONDITION, TRADING_AMOUNTS, build_measures
from tallymart.functions.numbers import (
    to_decimal,
    exact_sum,
    clip_at_zero,
    growth_rate,
    safe_divide,
    divide_or_zero,
    with_doubles,
)
from tallymart.functions.ratios import RATIO_DEFINITIONS as RATIOS
from tallymart.functions.ratios import build_ratios
from tallymart.functions.text import first_matching_label
from tallymart.operators.documents import AMOUNT_COLUMNS
from tallymart.operators.rfm import with_rfm_scores
from tallymart.scaling.grouping import Aggregator, aggregate_by_key
from tallymart.scaling.ranking import get_top_n_per_group
from tallymart.scaling.staging import materialize

# Maximum days since the last purchase for each churn risk band.
CHURN_BANDS = {"Low": 30, "Medium": 90, "High": 180, "Very High": float("inf")}


def aggregate_customer_activity(lines: DataFrame) -> DataFrame:
    """Aggregate exact measures per customer and active month. A month with only returns counts as active."""
    return lines.groupBy("customer_id", "year_month").agg(
        *build_measures("orders", **TRADING_AMOUNTS)
    )


def customer_monthly_kpis(activity: DataFrame) -> DataFrame:
    """Compute monthly KPIs per customer. Growth is null where undefined, and always for the anonymous customer.

    Measures missing from ``activity`` are omitted, along with the ratios that depend on them.
    """
    require_columns(activity, ["customer_id", "year_month"], "customer activity")
    input_columns = set(activity.columns)
    ratio_names = (
        ["gross_margin_pct"] if "aov" in input_columns else ["gross_margin_pct", "aov"]
    )
    derived_columns = {
        "period": month_start("year_month"),
        **build_ratios(
            *(name for name in ratio_names if {*RATIOS[name]} <= input_columns)
        ),
    }
    if "net_sales" in input_columns:
        month_over_month = growth_rate(
            "net_sales", Window.partitionBy("customer_id").orderBy("year_month")
        )
        derived_columns["net_sales_mom"] = F.when(
            F.isnotnull("customer_id"), month_over_month
        )
    return tables.CUSTOMER_MONTHLY_KPIS.narrowed(
        [*input_columns, *derived_columns]
    ).shape(activity.withColumns(derived_columns))


def compute_monthly_kpis_from_preaggregated(condensed: DataFrame) -> DataFrame:
    """Compute monthly customer KPIs from pre-aggregated lines, with one shuffle for orders, sums and growth."""
    return _aggregate_by_customer(
        condensed,
        lambda lines: customer_monthly_kpis(aggregate_customer_activity(lines)),
    )


def customer_snapshot(lines: DataFrame, condensed: bool = False) -> DataFrame:
    """Build each customer's lifetime purchase profile as of the latest sale across all customers.

    Set ``condensed`` for pre-aggregated lines, which need only one shuffle.
    """

    def aggregate_lifetime_totals(df: DataFrame) -> DataFrame:
        lifetime_measures = build_measures(
            "first_purchase", "last_purchase", "orders", **TRADING_AMOUNTS
        )
        return df.groupBy("customer_id").agg(*lifetime_measures)

    totals = (
        _aggregate_by_customer(lines, aggregate_lifetime_totals)
        if condensed
        else aggregate_lifetime_totals(lines)
    )
    profiles = with_recency(materialize(with_doubles(totals))).withColumns(
        build_ratios("aov", "gross_margin_pct")
    )
    return profiles.selectExpr(
        "customer_id",
        "first_purchase",
        "last_purchase",
        "orders",
        "items_sold",
        "gmv",
        "returns_value",
        "net_sales",
        "cogs_net",
        "gp_net AS gross_profit_net",
        "recency_days",
        "churn_risk AS recency_bucket",
        "double(orders) AS frequency",
        "net_sales AS monetary",
        "aov",
        "gross_margin_pct",
    )


def compute_customer_churn_risk(lines: DataFrame) -> DataFrame:
    """Compute each customer's last purchase, recency and churn risk without the cost of a full snapshot."""
    return with_recency(
        materialize(lines.groupBy("customer_id").agg(*build_measures("last_purchase")))
    )


def with_recency(customers: DataFrame) -> DataFrame:
    """Add ``recency_days``, from ``last_purchase`` to the table's latest purchase, and the resulting churn risk."""
    latest_sale_date = customers.agg(F.max("last_purchase")).scalar()
    customer_recency = customers.withColumn(
        "recency_days", days_between("last_purchase", latest_sale_date)
    )
    return customer_recency.withColumn("churn_risk", churn_risk("recency_days"))


def churn_risk(recency_column: str, bands: dict[str, float] = CHURN_BANDS) -> Column:
    """Return the first band whose threshold the recency does not exceed, or null for a customer with no purchases."""
    return first_matching_label(
        {band: F.col(recency_column) <= max_days for band, max_days in bands.items()}
    )


def compute_customer_clv(
    activity: DataFrame, lookback_months: int = 3, horizon_months: int = 12
) -> DataFrame:
    """Project each identified customer's mean net sales in their last active months over the horizon."""
    identified_activity = activity.filter("customer_id IS NOT NULL")
    recent_activity = get_top_n_per_group(
        identified_activity, ["customer_id"], [F.desc("year_month")], lookback_months
    )
    return (
        recent_activity.groupBy("customer_id")
        .agg(
            safe_divide(F.sum(to_decimal("net_sales")), F.count("net_sales")).alias(
                "clv_monthly_avg"
            )
        )
        .withColumn("clv_12m_est", clip_at_zero("clv_monthly_avg") * horizon_months)
    )


def score_customer_snapshot(snapshot: DataFrame) -> DataFrame:
    """Add RFM scores, segment and churn risk to the snapshot."""
    return with_rfm_scores(snapshot).withColumn(
        "churn_risk", churn_risk("recency_days")
    )


def customer_kpis(snapshot: DataFrame, activity: DataFrame) -> DataFrame:
    """Build the customer mart: profile, scores, churn risk and CLV. Columns missing from the snapshot are null."""
    customers = score_customer_snapshot(snapshot).join(
        compute_customer_clv(activity), "customer_id", "left"
    )
    return tables.CUSTOMER_KPIS.shape(tables.CUSTOMER_KPIS.pad(customers))


def compute_segment_value_at_risk(
    snapshot: DataFrame, activity: DataFrame
) -> DataFrame:
    """Aggregate identified customers, their sales and their estimated CLV by segment and churn risk band."""
    segment_totals = (
        score_customer_snapshot(snapshot)
        .join(compute_customer_clv(activity), "customer_id")
        .groupBy("segment", "churn_risk")
        .agg(
            F.count("*").alias("customers"),
            F.sum("orders").alias("orders"),
            *(
                exact_sum(name).alias(name)
                for name in ("net_sales", "gross_profit_net", "clv_12m_est")
            ),
            F.avg("recency_days").alias("avg_recency_days"),
        )
    )
    global_window = (
        Window.partitionBy()
    )  # Safe unpartitioned: at most six segments times five bands.
    share_columns = {"customer_share": "customers", "clv_share": "clv_12m_est"}
    return with_doubles(
        segment_totals.withColumns(
            {
                name: divide_or_zero(measure, F.sum(measure).over(global_window))
                for name, measure in share_columns.items()
            }
        )
    )


def compute_repurchase_intervals(lines: DataFrame) -> DataFrame:
    """Compute repurchase interval statistics per customer, flagging those whose recency exceeds their longest gap.

    Lines are first deduplicated to one row per customer and purchase date, which bounds per-customer skew.
    """
    purchase_dates = (
        lines.filter(SALE_CONDITION).select("customer_id", "invoice_date").distinct()
    )
    customer_window = Window.partitionBy("customer_id").orderBy("invoice_date")
    gap_days = days_between(F.lag("invoice_date").over(customer_window), "invoice_date")
    intervals = purchase_dates.withColumns(
        {"gap": gap_days, "visit": F.row_number().over(customer_window)}
    )
    interval_stats = intervals.groupBy("customer_id").agg(
        F.count("*").alias("purchase_days"),
        F.expr("max(if(visit = 2, gap, NULL))").alias("days_to_second"),
        F.avg("gap").alias("mean_gap_days"),
        F.median("gap").alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
        F.max("invoice_date").alias("last_purchase"),
    )
    return (
        with_recency(materialize(interval_stats))
        .filter("customer_id IS NOT NULL")
        .withColumn("is_overdue", F.expr("recency_days > max_gap_days"))
        .drop("last_purchase", "churn_risk")
    )


def _aggregate_by_customer(condensed: DataFrame, aggregator: Aggregator) -> DataFrame:
    """Aggregate by customer. With about one input row per order, map-side aggregation would only widen the rows."""
    return aggregate_by_key(
        condensed, "customer_id", aggregator, aggregator, AMOUNT_COLUMNS
    )
