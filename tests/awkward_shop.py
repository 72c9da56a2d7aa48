"""Random synthetic tables in which nearly every row covers an edge case.

Values are drawn from short lists, so ties, duplicates and exact matches are common. A third of the stored
rows and events share one order ID to simulate skew. Malformed JSON payloads are intentional.
"""

import json
from datetime import date
from decimal import Decimal
from random import Random

from tests import shop
from tillbook.functions.labels import FLAGS

NUM_ORDERS = 240
HOT_ORDER_ID = 7

MONTHS = [
    "2024-12",
    "2025-01",
    "2025-05",
    "2025-07",
    "2025-08",
    *["2025-09"] * 4,
    "2025-10",
    "2025-11",
]
DAY_TIME_SUFFIXES = [
    "01T00:10:00",
    "09T02:30:00",
    "15T12:00:00.25",
    "30T23:45:00",
    "31T23:59:59.999999",
]
UTC_OFFSETS = ["", "Z", "+02:00", "-04:00", "+05:30", "-18:00"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2025-09-10",
    "2025-09-10 10:00:00",
    "2025-09-10T10:00:00+18:30",
    20250910,
]
AMOUNTS = [
    "0",
    "0.00",
    "4.90",
    "10",
    10,
    12.5,
    "25.00",
    "100.00",
    "-3.50",
    "0.0000005",
    "7.1234564",
]
INVALID_AMOUNTS = [None, None, "", "12,50", " 5", "1e2", True, "1000000000000", {}]
COUNTRIES = [*["ES"] * 5, "US", "US", "DE", "PT", "SE", "CH", "es", " ES", "", None]
CURRENCIES = [*["EUR"] * 6, "USD", "eur", "", None]
POSTCODES = [
    "28001",
    "35000",
    "35999",
    "09999",
    "1000-001",
    "SW1A 1AA",
    "none",
    51001,
    "9" * 18,
    "9" * 19,
    None,
]
RATES = [0.21, 0.21, "0.21", 0.07, 0, 0.210001, 0.08875, None, "n/a"]
TAGS = [
    None,
    "",
    "vip",
    "Rever, vip,VIP ",
    "forever,,",
    "OwnBrand",
    "mirakl-es",
    "choose",
    "GRÖSSE,\tchooser",
]
NOTES = [None, "", "one\r\n\r\ntwo\n", 'a "quoted", back\\slash', "señal 🎁"]
GATEWAYS = [
    None,
    [],
    ["card"],
    ["card", "gift"],
    ["card", "card"],
    ["móvil 🎁", "Card "],
]
IDS = [None, 1, "1", 2, 3, "a"]
POSTCODE_BOUNDS = [
    -5,
    -1,
    0,
    11,
    9999,
    10000,
    28001,
    35000,
    35999,
    36000,
    51001,
    999999999,
    10**18,
    2**63 - 1,
]


def generate_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    generator = EdgeCaseGenerator(seed)
    rates_by_key = {
        tuple(row.values())[1:4]: row for row in (generator.rate() for _ in range(14))
    }
    return {
        "json_orders": generator.with_repeats(generator.stored() for _ in range(700)),
        "order_updates": generator.with_repeats(
            generator.event(event_id) for event_id in range(400)
        ),
        "flat_orders": generator.with_repeats(
            generator.flat_order() for _ in range(300)
        ),
        "closed_reports": generator.with_repeats(
            generator.report_row() for _ in range(900)
        ),
        "vat_rates": list(rates_by_key.values()),
        "vat_rate_changes": generator.with_repeats(
            generator.rate_change(change_id) for change_id in range(150)
        ),
    }


class EdgeCaseGenerator(Random):
    def mostly(self, default, edge_cases):
        return default if self.random() < 0.88 else self.choice(edge_cases)

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def with_repeats(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def spoilt(self, record):
        """Return a copy of the record with keys shuffled, a few dropped and a few nested values corrupted."""
        keys = [
            key
            for key in self.sample(list(record), len(record))
            if self.random() < 0.96
        ]
        corrupt_keys = {
            key
            for key in keys
            if isinstance(record[key], list | dict) and self.random() < 0.06
        }
        return {
            key: (
                self.choice([None, {"id": 1}, "none"])
                if key in corrupt_keys
                else record[key]
            )
            for key in keys
        }

    def order_id(self):
        return HOT_ORDER_ID if self.random() < 1 / 3 else self.randint(1, NUM_ORDERS)

    def time(self):
        return self.mostly(
            f"{self.choice(MONTHS)}-{self.choice(DAY_TIME_SUFFIXES)}{self.choice(UTC_OFFSETS)}",
            INVALID_TIMESTAMPS,
        )

    def amount(self):
        return self.mostly(self.choice(AMOUNTS), INVALID_AMOUNTS)

    def decimal(self):
        return Decimal(self.choice(["0", "4.9", "10", "25", "100", "-3.5", "-110"]))

    def payment(self):
        kind = self.mostly("refund", ["void", None])
        status = self.mostly("success", ["failure", None])
        return self.spoilt(
            shop.payment(
                self.choice(IDS), self.amount(), self.choice(CURRENCIES), kind, status
            )
        )

    def refund(self):
        refunded_at = self.mostly(
            self.time(), ["2025-09-20T08:00:00Z", "2025-09-20T08:00:00.000+02:00"]
        )
        payments = self.some(self.payment, 3)
        return self.spoilt(
            shop.refund(
                self.choice(IDS),
                refunded_at,
                *payments,
                taxes=self.some(self.amount, 2),
            )
        )

    def shipping_line(self):
        discounted_price = self.choice([None, self.amount()])
        title = self.choice(["Standard", "standard", None])
        return self.spoilt(
            shop.shipping_line(
                self.amount(), discounted_price, self.some(self.amount, 2), title
            )
        )

    def text(self):
        order = shop.make_order(
            at=self.time(),
            subtotal=self.choice(["500.00", self.amount()]),
            tax=self.amount(),
            country=self.choice(COUNTRIES),
            state=self.choice(["NY", "CA", None]),
            postcode=self.choice(POSTCODES),
            rates=self.some(lambda: self.choice(RATES), 3),
            name=self.choice(["#1001", 1002, "", None]),
            presentment_currency=self.choice(CURRENCIES),
            currency=self.choice(CURRENCIES),
            tags=self.choice(TAGS),
            note=self.choice(NOTES),
            order={"note": self.choice(NOTES), "a.b": [[1.5, None], {}]},
            payment_gateway_names=self.choice(GATEWAYS),
            shipping_lines=self.some(self.shipping_line, 2),
            refunds=self.some(self.refund, 4),
            replaces_order_id=self.choice(
                [
                    None,
                    "007",
                    HOT_ORDER_ID,
                    *(self.randint(1, NUM_ORDERS + 9) for _ in range(3)),
                ]
            ),
        )
        text = json.dumps(
            self.spoilt(order),
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 1]),
        )
        escaped = text.replace('"2025-', '"\\u0032025\\u002d').replace(
            '"amount"', '"\\u0061mount"'
        )
        malformed = [
            None,
            "",
            " \n",
            "null",
            f"[{text}]",
            text[:-1],
            text[: len(text) // 2],
            f"{text} x",
            text * 2,
        ]
        return self.mostly(self.mostly(text, [escaped, f" {text}\r\n"]), malformed)

    def stored(self):
        return shop.stored(
            self.order_id(),
            self.text(),
            self.randint(0, 2),
            self.choice([None, 1, 1, 1, 2, 3]),
        )

    def event(self, event_id):
        change_type = self.mostly(
            "upsert", ["delete", "delete", "delete", "UPSERT", ""]
        )
        updated = self.randint(0, 4)
        received = updated + self.choice([0, 0.5, 1, 1.01, 30])
        return shop.event(
            event_id, self.order_id(), updated, self.text(), change_type, received
        )

    def flat_order(self):
        return {
            "order_id": self.order_id(),
            "mes_yyyymm": self.mostly("202509", ["2025-09", "202509 ", "202508", None]),
            "currency": self.choice(CURRENCIES),
            "subtotal_price": self.mostly(Decimal(500), [Decimal(10), None]),
            "total_tax": self.mostly(self.decimal(), [None]),
        }

    def report_row(self):
        month = f"{self.choice([2024, 2025, 2025])}{self.choice([1, 2, 3, 4, 7, 8, 9, 12]):02d}"
        gateways = json.dumps(self.choice(GATEWAYS), ensure_ascii=False)
        row = shop.report_row(
            self.order_id(),
            month,
            self.choice(COUNTRIES),
            self.decimal(),
            self.decimal(),
            day=self.randint(1, 28),
            order_name=self.choice(["#1", "", " ", None, "NULL", "\\N", '"', '""']),
            shipping_state_code=self.choice(["NY", "ny", None]),
            payment_currency=self.choice(CURRENCIES),
            tax_rate=Decimal(self.choice(["0", "0.21", "0.07"])),
            shipping_presentment_original=self.choice([None, Decimal(0), Decimal(5)]),
            gross_presentment_original=self.mostly(self.decimal(), [None]),
            tags=self.choice(TAGS),
            payment_gateway_names=self.mostly(
                gateways, [None, '["card"', '["card"] x', '"card"', '[1,"card",null]']
            ),
            order_note=self.choice(NOTES),
            same_month_refund_date=self.choice([None, "02/03/2025", "10/01/2025"]),
            same_month_refund_amount_presentment=self.choice([None, self.decimal()]),
            **{flag: self.mostly(0, [1]) for flag in FLAGS},
        )
        return row | self.mostly(
            {},
            [{"shown_net_presentment": self.decimal()}, {"order_date": "31/12/2023"}],
        )

    def rate(self):
        postcode_from, postcode_to = sorted(self.choices(POSTCODE_BOUNDS, k=2))
        return shop.rate(
            self.choice(["ES", "ES", "DE", "PT"]),
            postcode_from,
            postcode_to,
            self.choice(["0.21", "0.07", "0", "-1"]),
        )

    def rate_change(self, change_id):
        country = self.mostly(
            self.choice(["ES", "SE"]), ["es", "E", "ESP", "ñ🎁", None]
        )
        postcode_from, postcode_to = (
            self.mostly(self.choice(POSTCODE_BOUNDS[1:9]), [None]) for _ in range(2)
        )
        rate = self.mostly(
            self.choice(["0.21", "0.12345", "-0.00005"]),
            ["21", "9.99995", "9.99994", "-10", None],
        )
        return shop.rate(
            country,
            postcode_from,
            postcode_to,
            rate,
            self.choice([None, date(2025, 6, 1)]),
            change_id,
        )
