"""Revenue from the corrected report, converted to the shop's home currency or allocated by product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    count_if,
    explode_outer,
    last,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from tillbook.functions.money import safe_divide, total
from tillbook.operators.netting import ReportMode
from tillbook.operators.report import (
    BOOKING_FIELDS,
    MONTH,
    NET,
    book_per_document,
    sum_shown_amounts,
)
from tillbook.operators.versions import current_orders

_CURRENCY = "payment_currency"


def revenue_in_home_currency(documents: DataFrame, home_currency: str) -> DataFrame:
    """Sum booked gross, tax and net per month and currency, and convert them at the monthly average rate.

    An order provides an exchange rate quote if its subtotal is positive in both its payment currency and the
    home currency. Months without quotes, which may still have refunds, are forward-filled with the latest rate.
    """
    entries = book_per_document(
        current_orders(documents, *BOOKING_FIELDS, "subtotal", "shop_subtotal"),
        ReportMode.CORRECTED,
    )
    shop_subtotal = col("shop_subtotal")
    has_both_subtotals = (
        (col("subtotal") > 0)
        & (shop_subtotal["amount"] > 0)
        & (shop_subtotal["currency"] == home_currency)
    )
    is_quote = _is_order() & col(_CURRENCY).isNotNull() & has_both_subtotals
    amount_cols = ["gross", "tax", "net"]
    average_rate = safe_divide(
        total(shop_subtotal["amount"], where=is_quote),
        total("subtotal", where=is_quote),
    )
    monthly = entries.groupBy(MONTH, _CURRENCY).agg(
        *sum_shown_amounts(*amount_cols), average_rate.alias("own_rate")
    )

    rate = when(col(_CURRENCY) == home_currency, 1.0).otherwise(col("own_rate"))
    quote = when(
        rate.isNotNull(),
        struct(col(MONTH).alias("rate_month"), rate.alias("exchange_rate")),
    )
    latest_quote = last(quote, ignorenulls=True).over(
        Window.partitionBy(_CURRENCY).orderBy(MONTH)
    )
    with_rates = monthly.withColumn("latest", latest_quote).select(
        MONTH, _CURRENCY, *amount_cols, "latest.*"
    )
    return with_rates.withColumns(
        {f"home_{name}": col(name) * col("exchange_rate") for name in amount_cols}
    )


def revenue_by_product(documents: DataFrame) -> DataFrame:
    """Allocate each entry's net to its order's products by quantity times price, per month and currency.

    Orders without priced products are allocated to a null `sku`, so the totals reconcile with the report.
    """
    entries = book_per_document(
        current_orders(documents, *BOOKING_FIELDS, "products"), ReportMode.CORRECTED
    )
    products_total = aggregate(
        "products", lit(0.0), lambda acc, product: acc + _line_amount(product)
    )
    line_items = entries.withColumns(
        {"worth": products_total, "products": _flag_first_sku_line(col("products"))}
    ).select(
        MONTH,
        _CURRENCY,
        NET,
        "row_kind",
        "worth",
        explode_outer("products").alias("product"),
    )
    product = col("product")
    allocated_net = col(NET) * coalesce(
        try_divide(_line_amount(product), col("worth")), lit(1.0)
    )
    return line_items.groupBy(MONTH, _CURRENCY, "product.sku").agg(
        count_if(_is_order() & coalesce(product["is_first"], lit(True))).alias(
            "orders"
        ),
        total(product["quantity"], where=_is_order()).alias("units"),
        F.sum(when(_is_order(), allocated_net).otherwise(0.0)).alias("sales_net"),
        F.sum(when(_is_order(), 0.0).otherwise(allocated_net)).alias("refund_net"),
    )


def _is_order() -> Column:
    return col("row_kind") == "order"


def _line_amount(product: Column) -> Column:
    return product["quantity"].cast("double") * product["price"]


def _flag_first_sku_line(products: Column) -> Column:
    """Flag the first line item of each SKU, so that orders can be counted without a distinct aggregation."""
    skus = transform(products, lambda product: array(product["sku"]))

    def flag_line(product: Column, index: Column) -> Column:
        return product.withField(
            "is_first", array_position(skus, array(product["sku"])) == index + 1
        )

    return transform(products, flag_line)
