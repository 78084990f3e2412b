"""Top-down forecasting of daily revenue per category.

Most categories have too few sales to estimate their own trend or weekly seasonality. Both are
fitted to the whole marketplace, and that forecast is allocated by recent category revenue share.
The full history is used, with exponentially decaying weights.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    date_add,
    datediff,
    expr,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from tillhouse.functions.aggregates import sum_money
from tillhouse.functions.times import day_of
from tillhouse.operators.joins import enrich
from tillhouse.plans.lake import Catalog
from tillhouse.plans.views import (
    PURCHASE_TIME,
    get_dated_orders,
    get_product_categories,
)
from tillhouse.runtime.workspace import materialize

FORECAST_FROM = date(2024, 8, 1)
HORIZON_DAYS = 28

TREND_HALF_LIFE_WEEKS = 10
SHARE_HALF_LIFE_DAYS = 90

# With fewer weeks of history, a slope would be mostly noise.
_MIN_WEEKS_FOR_SLOPE = 8


def forecast_daily(
    daily_revenue: DataFrame, start: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast ``horizon`` days of revenue per category from the history before ``start``.

    Expects ``category``, ``calendar_day`` and ``revenue``.
    Returns ``category``, ``calendar_day`` and ``forecast_revenue``.
    """
    history = daily_revenue.withColumn(
        "age", datediff(lit(start), "calendar_day")
    ).where("age > 0")
    daily_totals = (
        history.groupBy("age")
        .agg(expr("double(sum(revenue)) AS total"))
        .where("total > 0")
    )
    total_forecast = _extrapolate(dict(daily_totals.collect()), horizon)

    decayed_revenue = (
        f"double(greatest(revenue, 0)) * pow(0.5, age / {SHARE_HALF_LIFE_DAYS})"
    )
    total_weight = history.selectExpr(f"sum({decayed_revenue})").scalar()
    return (
        history.groupBy("category")
        .agg(expr(f"sum({decayed_revenue}) AS weight"))
        .withColumn("share", zeroifnull(try_divide("weight", total_weight)))
        .select(
            "category", "share", posexplode(lit(total_forecast)).alias("ahead", "total")
        )
        .select(
            "category",
            date_add(lit(start), "ahead").alias("calendar_day"),
            expr("share * total AS forecast_revenue"),
        )
    )


def forecast_category_revenue(
    spark: SparkSession, data_dir: str, start: date = FORECAST_FROM
) -> DataFrame:
    """Forecast four weeks of daily revenue per category, alongside the actual revenue."""
    catalog = Catalog(spark, data_dir)
    order_items = catalog.select("fact_order_items", "order_id", "product_id", "price")
    daily_revenue = materialize(
        enrich(order_items, get_product_categories(catalog), "product_id", how="inner")
        .transform(
            enrich,
            get_dated_orders(catalog, "order_id"),
            "order_id",
            how="inner",
            keys_like=order_items,
        )
        .groupBy("category", day_of(PURCHASE_TIME).alias("calendar_day"))
        .agg(sum_money("price").alias("revenue"))
    )
    join_keys = ["category", "calendar_day"]
    with_actuals = forecast_daily(daily_revenue, start).join(
        daily_revenue, join_keys, "left"
    )
    return with_actuals.selectExpr(
        *join_keys, "zeroifnull(revenue) AS actual_revenue", "forecast_revenue"
    )


def _extrapolate(revenue_by_age: dict[int, float], horizon: int) -> list[float]:
    """Extrapolate daily totals using a linear trend and weekly seasonality.

    ``revenue_by_age`` is keyed by the number of days before the forecast start.
    """
    if not revenue_by_age:
        return [0.0] * horizon
    n_days = max(revenue_by_age)
    n_weeks = -(-n_days // 7)
    daily_totals = np.zeros(7 * n_weeks)
    daily_totals[[-age for age in revenue_by_age]] = list(revenue_by_age.values())
    revenue_by_week = daily_totals.reshape(n_weeks, 7)
    # The oldest week may be partial: mask out the padding before the first day with revenue.
    is_observed = (np.arange(7 * n_weeks, 0, -1) <= n_days).reshape(n_weeks, 7)
    decay_weights = 0.5 ** (np.arange(n_weeks)[::-1] / TREND_HALF_LIFE_WEEKS)

    weekday_weights = decay_weights @ is_observed
    fallback_means = np.full(7, daily_totals.sum() / n_days)
    seasonality = np.divide(
        decay_weights @ revenue_by_week,
        weekday_weights,
        out=fallback_means,
        where=weekday_weights > 0,
    )
    if not seasonality.any():
        return [0.0] * horizon
    seasonality /= seasonality.mean()
    exposure = np.maximum(is_observed @ seasonality, np.finfo(float).eps)
    week_midpoints = 7 * np.arange(-n_weeks, 0) + 3
    levels = revenue_by_week.sum(axis=1) / exposure
    degree = int(n_weeks >= _MIN_WEEKS_FOR_SLOPE)
    trend_coeffs = np.polyfit(
        week_midpoints, levels, degree, w=np.sqrt(decay_weights * exposure)
    )
    days_ahead = np.arange(horizon)
    return (
        np.polyval(trend_coeffs, days_ahead).clip(min=0) * seasonality[days_ahead % 7]
    ).tolist()
