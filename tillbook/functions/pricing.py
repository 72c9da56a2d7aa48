"""Order pricing expressions in the presentment (payment) currency."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, get, struct, transform, when

from tillbook.functions.json_values import number
from tillbook.functions.money import array_sum_or_zero, coalesce_to_zero
from tillbook.policy import SALES_TAX_COUNTRY


def raw_presentment_amount(money_set: Column) -> Column:
    """Return the unparsed presentment amount of a money set."""
    return money_set["presentment_money"]["amount"]


def amount(money_set: Column) -> Column:
    """Parse the presentment amount of a money set as a decimal."""
    return number(raw_presentment_amount(money_set))


def shop_side(money_set: Column) -> Column:
    """Return a money set's shop-currency value as a struct of decimal `amount` and `currency`."""
    shop_money = money_set["shop_money"]
    return struct(
        number(shop_money["amount"]).alias("amount"),
        shop_money["currency_code"].alias("currency"),
    )


def products(line_items: Column) -> Column:
    """Return `sku`, `quantity` and `price` for line items with a positive quantity and price. The array is never null."""

    def parse_line_item(item: Column) -> Column:
        quantity, price = (
            number(item[name]).alias(name) for name in ("quantity", "price")
        )
        return struct(item["sku"].alias("sku"), quantity, price)

    sold_items = F.filter(
        transform(line_items, parse_line_item),
        lambda item: (item["quantity"] > 0) & (item["price"] > 0),
    )
    return coalesce(sold_items, array())


def tax_lines(lines: Column) -> Column:
    """Parse tax lines into structs of `rate` and `tax`."""
    return transform(
        lines,
        lambda line: struct(
            number(line["rate"]).alias("rate"), amount(line["price_set"]).alias("tax")
        ),
    )


def first_rate(lines: Column) -> Column:
    """Return the order's reporting tax rate, taken from its first tax line and defaulting to 0."""
    return coalesce_to_zero(number(get(lines, 0)["rate"]))


def units(line_items: Column) -> Column:
    """Return the total quantity across line items."""
    return array_sum_or_zero(line_items, lambda item: number(item["quantity"]))


def _price_less_allocations(line: Column) -> Column:
    total_discount = array_sum_or_zero(
        line["discount_allocations"],
        lambda allocation: amount(allocation["amount_set"]),
    )
    return amount(line["price_set"]) - total_discount


def _net_shipping_charge(line: Column) -> Column:
    return coalesce(amount(line["discounted_price_set"]), _price_less_allocations(line))


def shipping_lines(lines: Column) -> Column:
    """Parse shipping lines into structs of `title`, `list_price`, `price_less_allocations` and `charge`."""
    return transform(
        lines,
        lambda line: struct(
            line["title"].alias("title"),
            amount(line["price_set"]).alias("list_price"),
            _price_less_allocations(line).alias("price_less_allocations"),
            _net_shipping_charge(line).alias("charge"),
        ),
    )


def shipping(lines: Column) -> Column:
    """Sum the discounted prices of shipping lines, falling back to a line's price minus its discount allocations."""
    return array_sum_or_zero(lines, _net_shipping_charge)


def gross(
    subtotal: Column, shipping_charge: Column, tax: Column, country: Column
) -> Column:
    """Return the total amount charged. Sales tax is added to prices, whereas VAT is already included."""
    return (
        subtotal
        + shipping_charge
        + coalesce_to_zero(when(country == SALES_TAX_COUNTRY, tax))
    )


def net(gross_amount: Column, tax: Column) -> Column:
    """Return gross minus tax, treating null tax as 0."""
    return gross_amount - coalesce_to_zero(tax)
