"""Views of orders before refunds are applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    make_dt_interval,
    struct,
    transform,
)

from tillbook.functions.labels import channel_flags, parse_tags
from tillbook.functions.money import total
from tillbook.functions.periods import format_report_date, month_of
from tillbook.functions.preselection import may_be_near_month_end
from tillbook.operators.versions import current_orders
from tillbook.policy import CHANNEL_WORDS
from tillbook.sources.documents import apply_preselection, parse_orders


def preview_month(flat_orders: DataFrame, month: str, limit: int) -> DataFrame:
    """Return up to `limit` arbitrary rows of the flat export for `month`."""
    return flat_orders.filter(col("mes_yyyymm") == month).limit(limit)


def headers(documents: DataFrame) -> DataFrame:
    """Extract each stored document's header fields: date, destination, tax rate, channel and note."""
    market_cols = [
        "shipping_country_code",
        "shipping_state_code",
        "payment_currency",
        "tax_rate",
    ]
    text_cols = ["tags", "payment_gateway_names", "order_note"]
    return parse_orders(
        documents, "order_name", "order_at", "order_month", *market_cols, *text_cols
    ).select(
        "order_id",
        "order_name",
        "order_at",
        col("order_month").alias("order_month_yyyymm"),
        format_report_date(col("order_at")).alias("order_date"),
        *market_cols,
        *channel_flags(col("tags")),
        *text_cols,
    )


def extract_amounts(documents: DataFrame) -> DataFrame:
    """Extract the subtotal, shipping, tax, gross and net amounts from each stored document."""
    fields = [
        "order_month",
        "payment_currency",
        "subtotal",
        "shipping",
        "tax",
        "gross",
        "net",
    ]
    return parse_orders(documents, *fields).select("order_id", *fields)


def shipping_discounts(documents: DataFrame) -> DataFrame:
    """Aggregate current orders' shipping list prices, charges and discounts by month, currency and method.

    A line is conflicting if its discounted price differs from its list price minus its discount allocations.
    """
    orders = current_orders(
        documents, "order_month", "payment_currency", "shipping_lines"
    )
    lines = orders.filter("order_month is not null").select(
        "order_month", "payment_currency", inline("shipping_lines")
    )
    charge = col("charge")
    return lines.groupBy("order_month", "payment_currency", "title").agg(
        count("*").alias("shipping_lines"),
        count_if(charge == 0).alias("free_lines"),
        count_if(charge.isNull()).alias("unpriced_lines"),
        count_if(charge != col("price_less_allocations")).alias("conflicting_lines"),
        total("list_price").alias("list_price"),
        total(charge).alias("charged"),
        total(col("list_price") - charge).alias("discount"),
    )


def summarize_tags(documents: DataFrame) -> DataFrame:
    """Return the document count and channel flags for each tag.

    `inside_word` flags tags such as `forever`, where a channel keyword is an accidental substring match.
    """
    keyword_pattern = "|".join(CHANNEL_WORDS)
    tags = parse_orders(documents, "tags").select(
        explode(parse_tags(col("tags"))).alias("tag")
    )
    tag_counts = tags.groupBy("tag").agg(count("*").alias("documents"))
    inside_word = col("tag").rlike(
        f"[a-z](?:{keyword_pattern})|(?:{keyword_pattern})[a-z]"
    )
    return tag_counts.select(
        "*", *channel_flags(col("tag")), inside_word.alias("inside_word")
    )


def times_that_change_month_in_utc(documents: DataFrame) -> DataFrame:
    """Find orders and refunds that would be booked in another month if their timestamps were converted to UTC."""

    def build_event(
        kind: str, local_time: Column, utc_offset: Column, amount: Column
    ) -> Column:
        return struct(
            lit(kind).alias("kind"),
            local_time.alias("written_at"),
            month_of(local_time).alias("written_month"),
            month_of(local_time - make_dt_interval(mins=utc_offset)).alias("utc_month"),
            col("payment_currency"),
            amount.alias("amount"),
        )

    order_event = build_event("order", col("order_at"), col("utc_offset"), col("gross"))
    refund_events = transform(
        "refunds",
        lambda refund: build_event(
            "refund", refund["refund_at"], refund["utc_offset"], refund["paid"]
        ),
    )
    candidates = apply_preselection(documents, may_be_near_month_end())
    orders = parse_orders(
        candidates, "order_at", "utc_offset", "payment_currency", "gross", "refunds"
    )
    events = orders.select(
        "order_id", inline(concat(array(order_event), refund_events))
    )
    return events.filter(col("written_month") != col("utc_month"))
