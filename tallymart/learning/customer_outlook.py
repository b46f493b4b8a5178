"""Customer churn and spend prediction over a 90-day horizon.

Both models train on point-in-time snapshots from several dates before the cutoff. Each pairs a customer's
features as of that date with labels from the next 90 days. All labels are fully observed by the cutoff.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.dates import format_month
from tallymart.functions.measures import SALE_CONDITION, build_measures
from tallymart.functions.numbers import exact_sum, exact_sum_sql, with_doubles
from tallymart.learning.history import HORIZON_DAYS, get_holdout_cutoff
from tallymart.operators.customers import compute_customer_clv
from tallymart.scaling.staging import materialize

# Training snapshot offsets, in days before the cutoff. Together they cover every season.
SNAPSHOT_AGES = (90, 180, 270, 365)

# Point-in-time customer aggregates. ``age`` is the number of days from the invoice date to the snapshot date.
_HISTORY_AGGREGATES = {
    "recency_days": "bigint(min(if(bought AND age >= 0, age, NULL)))",
    "tenure_days": "max(if(bought, age, NULL))",
    "visits": "count_if(bought AND age >= 0)",
    "visits_quarter": "count_if(bought AND age BETWEEN 0 AND 89)",
    "visits_year": "count_if(bought AND age BETWEEN 0 AND 364)",
    "spend": exact_sum_sql("net_sales", "age >= 0"),
    "spend_quarter": exact_sum_sql("net_sales", "age BETWEEN 0 AND 89"),
    "spend_year": exact_sum_sql("net_sales", "age BETWEEN 0 AND 364"),
}
_IN_HORIZON = f"age BETWEEN -{HORIZON_DAYS} AND -1"
# Visits per day, smoothed by adding 30 days of tenure so that a first purchase does not inflate the rate.
_VISIT_RATE = "visits / (tenure_days + 30)"
_PREDICTED_SPEND = "expm1(greatest(prediction, 0)) AS predicted_spend"
FEATURES = {
    **{
        f"log_{name}": f"log1p(greatest(double({name}), 0))"
        for name in _HISTORY_AGGREGATES
    },
    "log_missed_visits": f"log1p(recency_days * {_VISIT_RATE})",
    "log_expected_visits": f"log1p({HORIZON_DAYS} * {_VISIT_RATE})",
}


def aggregate_customer_days(lines: DataFrame) -> DataFrame:
    """Aggregate lines per customer and day into the model inputs: ``net_sales`` and a ``bought`` flag."""
    days = lines.groupBy("customer_id", "invoice_date").agg(
        *build_measures("net_sales"), F.expr(f"any({SALE_CONDITION}) AS bought")
    )
    return materialize(with_doubles(days))


def build_snapshots(days: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Build history aggregates and labels for each snapshot date and identified customer with a purchase by then."""
    return (
        days.filter("customer_id IS NOT NULL")
        .withColumn("cutoff", F.explode(F.lit(list(snapshot_dates))))
        .withColumn("age", F.datediff("cutoff", "invoice_date"))
        .groupBy("customer_id", "cutoff")
        .agg(
            *(
                F.expr(f"{expr} AS {name}")
                for name, expr in _HISTORY_AGGREGATES.items()
            ),
            F.expr(f"NOT any(bought AND {_IN_HORIZON}) AS churned"),
            exact_sum("net_sales", _IN_HORIZON).alias("next_spend"),
        )
        .filter("visits > 0")
    )


def predict_churn(
    lines: DataFrame, cutoff: date | None = None
) -> tuple[DataFrame, PipelineModel]:
    """Return each customer's probability of not buying in the 90 days after the cutoff, and the fitted model."""
    days = aggregate_customer_days(lines)
    cutoff = cutoff or get_holdout_cutoff(days.filter("bought"))
    model = fit_churn_model(days, cutoff)
    scored = model.transform(build_snapshots(days, [cutoff])).withColumnRenamed(
        "prediction", "churn_probability"
    )
    return (
        scored.select(
            "customer_id", "cutoff", "recency_days", "churned", "churn_probability"
        ),
        model,
    )


def forecast_spend(
    lines: DataFrame, cutoff: date | None = None
) -> tuple[DataFrame, PipelineModel]:
    """Return each customer's actual, CLV baseline and predicted net sales after the cutoff, and the fitted model."""
    days = aggregate_customer_days(lines)
    cutoff = cutoff or get_holdout_cutoff(days.filter("bought"))
    model = fit_spend_model(days, cutoff)

    is_history = F.col("invoice_date") <= cutoff
    monthly = days.filter(is_history).groupBy(
        "customer_id", format_month("invoice_date").alias("year_month")
    )
    clv_baseline = compute_customer_clv(
        monthly.agg(exact_sum("net_sales").alias("net_sales"))
    )
    actual = (
        days.filter(~is_history)
        .groupBy("customer_id")
        .agg(exact_sum("net_sales").alias("actual_spend"))
    )
    forecast = (
        model.transform(build_snapshots(days, [cutoff]))
        .join(clv_baseline, "customer_id")
        .join(actual, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "cutoff",
            "greatest(double(actual_spend), 0) AS actual_spend",
            "clv_12m_est / 4 AS rule_spend",
            _PREDICTED_SPEND,
        )
    )
    return forecast, model


def outlook(
    lines: DataFrame,
    as_of: date,
    churn_model: PipelineModel,
    spend_model: PipelineModel,
) -> DataFrame:
    """Apply fitted models to customers with a purchase by ``as_of``, using only data up to that date."""
    snapshot = build_snapshots(
        aggregate_customer_days(lines.filter(F.col("invoice_date") <= as_of)), [as_of]
    )
    churn_scores = churn_model.transform(snapshot).selectExpr(
        *snapshot.columns, "prediction AS churn_probability"
    )
    return spend_model.transform(churn_scores).selectExpr(
        "customer_id", "recency_days", "churn_probability", _PREDICTED_SPEND
    )


def fit_churn_model(days: DataFrame, cutoff: date) -> PipelineModel:
    """Fit a model of the probability that a customer does not buy within the horizon."""
    return _fit(
        days,
        cutoff,
        label="double(churned)",
        family="binomial",
        untrained=f"exp(-{HORIZON_DAYS} * {_VISIT_RATE})",
    )


def fit_spend_model(days: DataFrame, cutoff: date) -> PipelineModel:
    """Fit a model of ``log1p(spend)``, so that a few large accounts do not dominate the fit."""
    label = "log1p(greatest(double(next_spend), 0))"
    return _fit(
        days, cutoff, label, family="gaussian", untrained=FEATURES["log_spend_quarter"]
    )


def _fit(
    days: DataFrame, cutoff: date, label: str, family: str, untrained: str
) -> PipelineModel:
    """Fit a ridge GLM on snapshots, falling back to the ``untrained`` expression if labels are absent or constant."""
    history = days.filter(F.col("invoice_date") <= cutoff)
    train_df = build_snapshots(
        history, [cutoff - timedelta(days=age) for age in SNAPSHOT_AGES]
    )
    train_df = materialize(
        train_df.select(*_HISTORY_AGGREGATES, F.expr(label).alias("label"))
    )
    if not train_df.agg(F.expr("min(label) < max(label)")).first()[0]:
        return PipelineModel([_make_column_transformer({"prediction": untrained})])
    regression = GeneralizedLinearRegression(family=family, regParam=0.01, tol=1e-4)
    return Pipeline(
        stages=[
            _make_column_transformer(FEATURES),
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            regression,
        ]
    ).fit(train_df)


def _make_column_transformer(columns: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
