"""Payment reports: payment mix, reconciliation and allocation to sellers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from tillhouse.functions.aggregates import sum_money
from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.apportioning import apportion
from tillhouse.operators.joins import enrich
from tillhouse.plans.lake import Catalog
from tillhouse.plans.views import PURCHASE_TIME, get_dated_orders
from tillhouse.schemas import MONEY_TOTAL_TYPE


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and classify orders whose payments do not exactly match price plus freight."""
    orders = Catalog(spark, data_dir).select(
        "fact_orders", "order_id", "total_price", "total_freight", "total_payment_value"
    )
    return orders.selectExpr(
        "order_id",
        f"CAST(total_price + total_freight AS {MONEY_TOTAL_TYPE}) AS amount_due",
        "total_payment_value AS amount_paid",
        f"CAST(zeroifnull(amount_paid) - zeroifnull(amount_due) AS {MONEY_TOTAL_TYPE}) AS difference",
        """CASE WHEN amount_due IS NULL THEN 'no_items'
                WHEN amount_paid IS NULL THEN 'no_payment'
                WHEN difference > 0 THEN 'overpaid'
                ELSE 'underpaid' END AS finding""",
    ).where("amount_due IS DISTINCT FROM amount_paid")


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, amount, share and mean installments by purchase month and payment type."""
    catalog = Catalog(spark, data_dir)
    order_months = get_dated_orders(catalog, "order_id").select(
        "order_id", truncate_to_month(PURCHASE_TIME).alias("purchase_month")
    )
    month_total = F.sum("amount").over(Window.partitionBy("purchase_month"))
    return (
        enrich(catalog.read("clean_payments"), order_months, "order_id", how="inner")
        .groupBy("purchase_month", "payment_type")
        .agg(
            expr("count(*) AS payment_count"),
            expr("count(DISTINCT order_id) AS order_count"),
            sum_money("payment_value").alias("amount"),
            expr("avg(payment_installments) AS mean_installments"),
        )
        .withColumn("amount_share", try_divide("amount", month_total.cast("double")))
        .selectExpr("* EXCEPT (mean_installments)", "mean_installments")
    )


def allocate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each paid order's total payment across its sellers, exact to the cent.

    Shares are proportional to ``amount_due`` (a seller's prices plus freight), with negative
    amounts treated as 0. If all weights are 0, the payment is split equally. An order with no
    items produces one row with a null seller.
    """
    catalog = Catalog(spark, data_dir)
    paid_orders = catalog.select(
        "fact_orders", "order_id", "total_payment_value"
    ).dropna()
    seller_totals = (
        catalog.select(
            "fact_order_items", "order_id", "seller_id", "price", "freight_value"
        )
        .groupBy("order_id", "seller_id")
        .agg(expr("sum(zeroifnull(price) + zeroifnull(freight_value)) AS due"))
    )
    order_sellers = paid_orders.join(seller_totals, "order_id", "left").selectExpr(
        "order_id",
        "seller_id",
        f"CAST(zeroifnull(due) AS {MONEY_TOTAL_TYPE}) AS amount_due",
        "total_payment_value AS paid",
    )
    paid_cents = expr("abs(paid) * 100")
    weight = expr("greatest(amount_due, 0) * 100")
    return apportion(
        order_sellers, "order_id", paid_cents, weight, tiebreak="seller_id"
    ).selectExpr(
        "order_id",
        "seller_id",
        "amount_due",
        f"CAST(share * if(paid < 0, -0.01BD, 0.01BD) AS {MONEY_TOTAL_TYPE}) AS amount_paid",
    )
