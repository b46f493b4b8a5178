"""Recency, frequency and monetary (RFM) scores from 1 to 5, and the marketing segments built on them.

Scoring has two steps. First, four exact or approximate cut points are computed per measure. A customer's
score is then one plus the number of cut points their value exceeds. Customers are never sorted or
ranked, equal values always get equal scores, and stored cut points can be reused to score new customers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import days_between, explode_months
from tallymart.functions.measures import SALE_CONDITION, build_measures
from tallymart.functions.numbers import safe_divide
from tallymart.functions.text import first_matching_label
from tallymart.scaling.joins import join_summary, join_null_safe
from tallymart.scaling.ranking import compute_order_statistics
from tallymart.scaling.staging import materialize

QUINTILE_PERCENTS = (20, 40, 60, 80)
SCORE_COLUMNS = {"recency": "r_score", "frequency": "f_score", "monetary": "m_score"}
# SQL expression scored for each measure; higher is better.
RFM_VALUE_EXPRESSIONS = {
    "recency": "-recency_days",
    "frequency": "zeroifnull(frequency)",
    "monetary": "zeroifnull(monetary)",
}

# The segments and their conditions; the first match wins.
SEGMENT_RULES = {
    "Champions": "r_score >= 4 AND f_score >= 4 AND m_score >= 4",
    "Loyal": "r_score >= 4 AND f_score >= 3",
    "Big Spenders": "r_score >= 3 AND m_score >= 4",
    "At Risk": "r_score <= 2 AND f_score <= 2",
    "Potential Loyalist": "r_score >= 4 AND f_score <= 2",
    "Regular": "true",
}


def with_rfm_scores(
    profiles: DataFrame, period_columns: Sequence[str] = ()
) -> DataFrame:
    """Add exact scores and the segment to rows with ``recency_days``, ``frequency`` and ``monetary``.

    If ``period_columns`` is given, each period is scored independently.
    """
    return apply_cut_points(
        profiles, compute_exact_cut_points(profiles, period_columns), period_columns
    )


def compute_exact_cut_points(
    profiles: DataFrame, period_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``measure`` and ``quintile``, with the maximum value in that quintile."""
    statistics = compute_order_statistics(
        _unpivot_rfm_values(profiles, period_columns),
        [*period_columns, "measure"],
        "value",
        QUINTILE_PERCENTS,
    )
    return _explode_cut_points(
        statistics,
        F.array(*(f"p{percent}.lower" for percent in QUINTILE_PERCENTS)),
        period_columns,
    )


def compute_approx_cut_points(profiles: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Approximate :func:`compute_exact_cut_points` using a sketch with rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in QUINTILE_PERCENTS], accuracy
    )
    statistics = (
        _unpivot_rfm_values(profiles, [])
        .groupBy("measure")
        .agg(quantiles.alias("cuts"))
    )
    return _explode_cut_points(statistics, F.col("cuts"), [])


def apply_cut_points(
    profiles: DataFrame, cut_points: DataFrame, period_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``r_score``, ``f_score``, ``m_score``, their three-digit ``rfm_score`` and the ``segment``."""
    cut_point_arrays = (
        F.expr(f"collect_list(if(measure = '{name}', cut_point, NULL)) AS {name}")
        for name in SCORE_COLUMNS
    )
    cut_points_by_period = cut_points.groupBy(*period_columns).agg(
        F.struct(*cut_point_arrays).alias("cuts")
    )
    segment = first_matching_label(
        {name: F.expr(condition) for name, condition in SEGMENT_RULES.items()}
    )
    return (
        join_summary(profiles, cut_points_by_period, period_columns)
        .withColumns(
            {
                column: _quintile_score(measure)
                for measure, column in SCORE_COLUMNS.items()
            }
        )
        .withColumns(
            {
                "rfm_score": F.expr("100 * r_score + 10 * f_score + m_score"),
                "segment": segment,
            }
        )
        .drop("cuts")
    )


def compute_rfm_segment_migration(lines: DataFrame) -> DataFrame:
    """Score customers as of each quarter end and count transitions between segments."""
    scored = with_rfm_scores(
        _build_quarter_end_profiles(lines), ["quarter_start"]
    ).filter("customer_id IS NOT NULL")
    previous_segment = F.lag("segment", default="New").over(
        Window.partitionBy("customer_id").orderBy("quarter_start")
    )
    from_segment_window = Window.partitionBy("quarter_start", "from_segment")
    return (
        scored.select(
            "quarter_start",
            previous_segment.alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .groupBy("quarter_start", "from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "share",
            safe_divide("customers", F.sum("customers").over(from_segment_window)),
        )
    )


def _build_quarter_end_profiles(lines: DataFrame) -> DataFrame:
    """Build quarter-end profiles from each customer's first active quarter onward, without a scan per quarter."""
    quarter = F.trunc("invoice_date", "quarter")
    quarterly_totals = lines.groupBy("customer_id", quarter.alias("active_in")).agg(
        *build_measures("net_sales", "last_purchase")
    )
    # An invoice that spans multiple quarters counts as an order only in the earliest one.
    new_orders = (
        lines.filter(SALE_CONDITION)
        .groupBy("customer_id", "invoice_no")
        .agg(F.min(quarter).alias("active_in"))
        .groupBy("customer_id", "active_in")
        .agg(F.count("*").alias("orders"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("active_in")
    profile_changes = materialize(
        join_null_safe(
            quarterly_totals, new_orders, ["customer_id", "active_in"]
        ).select(
            "customer_id",
            "active_in",
            F.add_months(F.lead("active_in").over(customer_window), -3).alias(
                "unchanged_until"
            ),
            F.max("last_purchase").over(customer_window).alias("last_purchase"),
            F.sum("orders").over(customer_window).cast("double").alias("frequency"),
            F.sum("net_sales").over(customer_window).cast("double").alias("monetary"),
        )
    )
    quarters = explode_months(
        "active_in", F.coalesce("unchanged_until", "last_quarter"), step=3
    )
    # Scores depend only on recency order, so any reference date shared within the quarter works.
    return (
        join_summary(
            profile_changes,
            profile_changes.agg(F.max("active_in").alias("last_quarter")),
        )
        .withColumn("quarter_start", quarters)
        .withColumn(
            "recency_days",
            days_between("last_purchase", F.add_months("quarter_start", 3)),
        )
    )


def _quintile_score(measure: str) -> Column:
    indices = range(len(QUINTILE_PERCENTS))
    score_terms = (
        f"if({RFM_VALUE_EXPRESSIONS[measure]} > get(cuts.{measure}, {index}), 1, 0)"
        for index in indices
    )
    return F.expr(" + ".join(["1L", *score_terms]))


def _unpivot_rfm_values(
    profiles: DataFrame, period_columns: Sequence[str]
) -> DataFrame:
    """Unpivot each profile to one row per measure, imputing the maximum recency for customers with no purchases."""
    max_recency = profiles.groupBy(*period_columns).agg(
        F.max("recency_days").alias("longest")
    )
    imputed = join_summary(profiles, max_recency, period_columns).withColumn(
        "recency_days", F.coalesce("recency_days", "longest")
    )
    values = [
        F.expr(f"cast({value} AS double) AS {measure}")
        for measure, value in RFM_VALUE_EXPRESSIONS.items()
    ]
    return imputed.select(*period_columns, *values).unpivot(
        list(period_columns), list(RFM_VALUE_EXPRESSIONS), "measure", "value"
    )


def _explode_cut_points(
    statistics: DataFrame, cut_points: Column, period_columns: Sequence[str]
) -> DataFrame:
    exploded = statistics.select(
        *period_columns,
        "measure",
        F.posexplode(cut_points).alias("quintile", "cut_point"),
    )
    return exploded.withColumn("quintile", F.col("quintile") + 1)
