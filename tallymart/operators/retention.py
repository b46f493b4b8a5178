"""Customer retention, churn and reactivation.

All operators read customer activity: one row per ``customer_id`` and ``year_month``, with ``net_sales``.
Anonymous activity is ignored. "The previous month" is the latest earlier one in which any identified
customer was active, so a month in which the business was closed does not count as churn.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart import tables
from tallymart.functions.dates import (
    explode_months,
    format_month,
    month_start,
    calendar_months_between,
    previous_distinct_date,
)
from tallymart.functions.numbers import (
    to_decimal,
    safe_divide,
    sum_or_zero,
    with_doubles,
)
from tallymart.scaling.joins import join_summary
from tallymart.scaling.staging import materialize


def compute_customer_retention_monthly(activity: DataFrame) -> DataFrame:
    """Count active, new, retained, reactivated and churned customers per month."""
    last_seen = F.lag("period").over(
        Window.partitionBy("customer_id").orderBy("period")
    )
    # Count customers per month pair, so the result size is bounded by the date range, not the customer count.
    month_pairs = (
        _filter_identified_customers(
            activity.select("customer_id", "year_month").distinct()
        )
        .withColumn("last_seen", last_seen)
        .groupBy("period", "last_seen")
        .agg(F.count("*").alias("customers"))
        .withColumn("previous_month", previous_distinct_date("period"))
    )
    monthly_counts = month_pairs.groupBy("period").agg(
        F.expr("sum(customers) AS active_customers"),
        F.expr("sum(if(last_seen IS NULL, customers, 0)) AS new_customers"),
        F.expr("sum(if(last_seen = previous_month, customers, 0)) AS retained"),
        F.expr("sum(if(last_seen < previous_month, customers, 0)) AS reactivated"),
    )
    previously_active = F.lag("active_customers", default=0).over(
        Window.orderBy("period")
    )
    return tables.CUSTOMER_RETENTION_MONTHLY.shape(
        monthly_counts.withColumn("churned", previously_active - F.col("retained"))
    )


def compute_customer_status_changes(activity: DataFrame) -> DataFrame:
    """Return each customer's status for every month in which they are active or have just churned."""
    return with_doubles(_compute_status_changes(activity))


def compute_net_sales_movement(activity: DataFrame) -> DataFrame:
    """Break down each month's change in net sales into new, reactivation, expansion, contraction and churn."""
    movements = {
        "opening": "previous_net_sales",
        "new_sales": "if(status = 'new', net_sales, 0)",
        "reactivated_sales": "if(status = 'reactivated', net_sales, 0)",
        "expansion": "if(status = 'retained', greatest(net_sales - previous_net_sales, 0), 0)",
        "contraction": "if(status = 'retained', greatest(previous_net_sales - net_sales, 0), 0)",
        "churned_sales": "if(status = 'churned', previous_net_sales, 0)",
        "closing": "net_sales",
    }
    sums = (
        sum_or_zero(F.expr(amount)).alias(name) for name, amount in movements.items()
    )
    return with_doubles(_compute_status_changes(activity).groupBy("period").agg(*sums))


def compute_cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute retention and net sales for each monthly cohort in every calendar month since acquisition."""
    cohort_activity = materialize(
        _filter_identified_customers(activity)
        .withColumn("joined", F.min("period").over(Window.partitionBy("customer_id")))
        .groupBy("joined", "period")
        .agg(
            F.count("*").alias("active_customers"),
            F.sum(to_decimal("net_sales")).alias("net_sales"),
        )
    )
    cohorts = join_summary(
        cohort_activity.filter("period = joined").selectExpr(
            "joined", "active_customers AS cohort_size"
        ),
        cohort_activity.agg(F.max("period").alias("last_month")),
    )
    calendar = cohorts.select(
        "joined", "cohort_size", explode_months("joined", "last_month").alias("period")
    )
    cumulative_sales = F.sum("net_sales").over(
        Window.partitionBy("joined").orderBy("period")
    )
    return calendar.join(cohort_activity, ["joined", "period"], "left").select(
        format_month("joined").alias("cohort"),
        calendar_months_between("joined", "period").cast("long").alias("age_months"),
        "cohort_size",
        F.zeroifnull("active_customers").alias("active_customers"),
        safe_divide(F.zeroifnull("active_customers"), "cohort_size").alias(
            "retention_rate"
        ),
        F.zeroifnull("net_sales").cast("double").alias("net_sales"),
        safe_divide(cumulative_sales, "cohort_size").alias(
            "cum_net_sales_per_customer"
        ),
    )


def build_activity_matrix(activity: DataFrame) -> DataFrame:
    """Pivot activity to one row per customer and one 0/1 column per month, named ``yyyy-MM``, in ascending order."""
    customer_months = materialize(activity.select("customer_id", "year_month").dropna())
    return (
        customer_months.groupBy("customer_id")
        .pivot("year_month")
        .agg(F.max(F.lit(1)))
        .fillna(0)
    )


def summarize_activity_matrix(matrix: DataFrame) -> DataFrame:
    """Summarize each :func:`build_activity_matrix` row as a bit string, with the count and range of active months."""
    months = [name for name in matrix.columns if name != "customer_id"]
    flags = F.array(*(F.col(f"`{month}`") for month in months)).cast("array<string>")
    labels = F.lit(months).cast("array<string>")
    return matrix.select(
        "customer_id", F.array_join(flags, "").alias("presence")
    ).withColumns(
        {
            "active_months": F.expr("bigint(length(replace(presence, '0')))"),
            "first_month": F.get(labels, F.instr("presence", "1") - 1),
            "last_month": F.get(labels, F.length(F.rtrim("presence", F.lit("0"))) - 1),
        }
    )


def _filter_identified_customers(activity: DataFrame) -> DataFrame:
    return activity.withColumn("period", month_start("year_month")).dropna(
        subset=["customer_id", "year_month"]
    )


def _compute_status_changes(activity: DataFrame) -> DataFrame:
    customer_months = materialize(
        _filter_identified_customers(activity).select(
            "customer_id", "period", to_decimal("net_sales").alias("net_sales")
        )
    )
    months = customer_months.select("period").distinct()
    calendar = months.withColumn(
        "next_period", F.lead("period").over(Window.orderBy("period"))
    )

    customer_window = Window.partitionBy("customer_id").orderBy("period")
    is_retained = F.lag("next_period").over(customer_window) == F.col("period")
    is_new = F.lag("period").over(customer_window).isNull()
    statuses = join_summary(customer_months, calendar, ["period"]).withColumns(
        {
            "status": F.when(is_new, "new")
            .when(is_retained, "retained")
            .otherwise("reactivated"),
            "earlier_sales": F.when(
                is_retained, F.lag("net_sales").over(customer_window)
            ).otherwise(0),
            "stays": F.lead("period").over(customer_window) == F.col("next_period"),
        }
    )
    active_and_churned_expr = """
        stack(2, period, status, net_sales, earlier_sales,
                 if(stays, NULL, next_period), 'churned', NULL, net_sales)
        AS (period, status, net_sales, previous_net_sales)
    """
    changes = statuses.selectExpr("customer_id", active_and_churned_expr).filter(
        "period IS NOT NULL"
    )
    return changes.withColumn("net_sales", F.zeroifnull("net_sales"))
