"""Small source tables in which every permitted edge case occurs frequently.

All names, contact details and malformed CSV lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.builders import make_change, jan

EDGE_CASE_DATES = [
    date(2000, 1, 1),
    date(2023, 12, 29),
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2024, 12, 30),
    *map(jan, (1, 18, 19, 20, 22, 23, 23, 24, 24, 24, 25, 26)),
    date(2025, 4, 1),
    date(2025, 6, 2),
    date(2025, 6, 3),
    date(2025, 6, 30),
    date(2025, 7, 1),
    date(2028, 3, 1),
]
MONDAYS = [date(2024, 3, 4) + timedelta(weeks=week) for week in range(14)]
PRODUCT_IDS = [
    "P1",
    "P2",
    "P3",
    "P5",
    "P10",
    "p1",
    "P1 ",
    "",
    "Pé",
    "P￮",
    "P\U0001f600",
]
TEXTS = [
    "Toys",
    "toys",
    " Toys ",
    "",
    "UNKNOWN",
    "Café",
    "Café",
    'a "b", c\\',
    "two\nlines",
    "cr\r\nlf\r",
]
STATUSES = [
    "fulfilled",
    "fulfilled",
    "FULFILLED ",
    " returned",
    "Cancelled",
    "pending",
    "",
    "lost",
]
DELAYS = [timedelta(hours=hours) for hours in (0, 0, 0, -1, 24, 72)] + [
    timedelta(hours=-1, microseconds=-1),
    timedelta(hours=24, microseconds=1),
]

ORDER_LINES = [
    "F1,2025-01-24,C1,S1,E1,Channel 1,10.5,0,-3.25,card,fulfilled\r",
    'F1,2025-01-25,"C,1","","E""1",channel 1,"1","",9999999999999999.99, card ,"""x"""',
    "F2,,,,,,,,,,",
    '"F3","2024-02-29",,,,Channel 2,007,-0,0.1,a\rb,end\r\r',
    "F3,2023-02-29,,,,,,,,,",
    "F4,2025-1-24,,,,,,,,,",
    "F4,0000-01-01,,,,,,,,,",
    "F4,2025-01-24 ,,,,,,,,,",
    "F5,,,,,,1.234,,,,",
    "F5,,,,,,,1.,,,",
    "F5,,,,,,,,+1,,",
    "F5,,,,,,12345678901234567,,,,",
    "F5,,,,,,١,,,,",
    "F5,,,,,,1e3,,,,",
    ",bad date,,,,,,,,,",
    '"",,,,,,,,,,',
    'F6,,a"b,,,,,,,,',
    'F6,,"a"b,,,,,,,,',
    'F6,,"open,,,,,,,,',
    'F6,, "a",,,,,,,,',
    "F6,,,,,,,,,",
    "F6,,,,,,,,,,,",
    "",
    "\r",
    " ",
]
PRODUCT_LINES = [
    'P1,"12"" pan, ""best""",Kitchen,,1.5,2,-3,SU1\r',
    "P2,,,,,,,",
    "N1,first,,,1,1,1,",
    'N1,"' + 'long "" ' * 5000 + '",,,1,1,999999999,',
    "N1,refused,,,1,1,1000000000,",
    "N2,refused,,,1,1,1.0,",
    "N2,refused,,,.5,1,1,",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        orders = [self.order(f"O{n}") for n in range(260)]
        for n, monday in enumerate(MONDAYS):
            orders.append(
                self.order(f"M{n}")
                | {"order_date": monday, "channel": 1, "final_amount": 100 + n % 4}
            )
        return {
            "retail_orders": self.redelivered(orders),
            "order_items": self.redelivered(self.items(orders)),
            "order_changes": self.log(
                120, lambda: self.order(f"O{self.randrange(220, 290)}"), "order_id"
            ),
            "products": [
                self.product(product_id)
                for product_id in ["unsold", *PRODUCT_IDS[:5], *PRODUCT_IDS[7:10]]
            ],
            "product_changes": self.log(
                90, lambda: self.product(self.choice(PRODUCT_IDS[1:-1])), "product_id"
            ),
            "channels": [self.channel(channel_id) for channel_id in (1, 2, 3, 5, -1)],
            "channel_snapshots": self.snapshots(),
            "export_lines": self.export_lines(),
            "retail_customers": [self.customer(n) for n in range(5, 60)],
            "stores": [self.store(n) for n in range(1, 6)],
            "employees": [self.employee(n) for n in range(1, 12)],
            "monthly_targets": [self.target(n) for n in range(250)],
            "rate_targets": [self.rate_target(n) for n in range(40, 260)],
            "visit_counts": self.redelivered([self.visit_count(n) for n in range(200)]),
            "order_ratings": self.redelivered([self.rating(n) for n in range(200)]),
        }

    def maybe(self, *values):
        return None if self.random() < 0.15 else self.choice(values)

    def some_id(self, prefix: str, count: int) -> str | None:
        return self.maybe(f"{prefix}{self.randrange(count)}")

    def money(self) -> Decimal | None:
        return self.maybe(
            0,
            1,
            10,
            10,
            Decimal("2.5"),
            Decimal("-0.05"),
            Decimal(self.randrange(-999, 99999)) / 100,
        )

    def moment(self, day: date | None) -> datetime:
        offsets = [
            timedelta(),
            timedelta(minutes=15),
            timedelta(days=1, microseconds=-1),
            timedelta(days=3),
        ]
        return datetime.combine(day or jan(24), datetime.min.time()) + self.choice(
            offsets
        )

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows)
        return rows

    def log(self, count: int, make_row, key: str) -> list[dict]:
        rows = []
        for change_id in range(count):
            op, row = self.choice("IUUD"), make_row()
            changed_at = self.moment(self.choice(EDGE_CASE_DATES[5:14]))
            rows.append(
                make_change(
                    change_id, changed_at, op, {key: row[key]} if op == "D" else row
                )
            )
        return self.redelivered(rows)

    def order(self, order_id: str) -> dict:
        order_date = self.maybe(*EDGE_CASE_DATES)
        return {
            "order_id": order_id,
            "order_date": order_date,
            "customer_id": self.choice(
                ["C5", "", self.some_id("C", 40), self.some_id("C", 40)]
            ),
            "store_id": self.some_id("S", 4),
            "employee_id": self.some_id("E", 10),
            "channel": self.maybe(1, 1, 2, 3, 4, 0, -1, 99),
            "total_amount": self.money(),
            "discount_amount": self.money(),
            "final_amount": self.money(),
            "payment_method": self.maybe(
                "card", " CARD", "", "  ", "unknown", "UNKNOWN"
            ),
            "status": self.maybe(*STATUSES),
            "recorded_at": self.moment(order_date),
        }

    def items(self, orders: list[dict]) -> list[dict]:
        headers = orders + [
            self.order(order_id)
            for order_id in (None, None, "o1", "O270", "O271", "O272")
        ]
        rows = []
        for header in headers:
            for _ in range(self.choice([0, 1, 3, 8, 14])):
                rows.append(
                    {
                        "item_id": f"L{len(rows)}",
                        "order_id": header["order_id"],
                        "product_id": self.maybe(
                            *PRODUCT_IDS, *PRODUCT_IDS[:4] * 2, "0"
                        ),
                        "quantity": self.maybe(1, 1, 2, 10, 0, -1),
                        "unit_price": self.money(),
                        "subtotal": self.money(),
                        "discount": self.money(),
                        "recorded_at": header["recorded_at"] + self.choice(DELAYS),
                    }
                )
        return rows

    def product(self, product_id: str) -> dict:
        catalog_fields = {
            "name": self.maybe(*TEXTS),
            "category": self.maybe(*TEXTS[:7]),
            "brand": self.maybe(*TEXTS[3:6]),
            "cost_price": self.money(),
            "selling_price": self.money(),
        }
        inventory_fields = {
            "stock": self.maybe(0, -2, 7, 2**31 - 1),
            "supplier": self.some_id("SU", 3),
        }
        return (
            {"product_id": product_id}
            | inventory_fields
            | (catalog_fields if self.random() < 0.7 else {})
        )

    def channel(self, channel_id: int) -> dict:
        return {
            "channel_id": channel_id,
            "channel_name": f"Channel {channel_id}" + self.choice(["", "", " "]),
            "type": self.maybe("web", "Web", "UNKNOWN"),
            "commission_rate": self.maybe("0", "0.1000", "0.0505"),
            "monthly_fixed_cost": self.maybe("0", "0.15", "-0.45", "1000"),
            "avg_acquisition_cost": self.maybe("0", "1.25"),
        }

    def snapshots(self) -> list[dict]:
        rows = []
        for channel_id in (1, 2, 3, 4, 5, -1):
            channel_row = self.channel(channel_id)
            for day in sorted({*EDGE_CASE_DATES[1:], jan(21), date(2024, 9, 30)}):
                channel_row = (
                    self.channel(channel_id) if self.random() < 0.3 else channel_row
                )
                if self.random() < 0.9:
                    rows.append({"snapshot_date": day, **channel_row})
        return rows

    def export_lines(self) -> list[dict]:
        lines_by_feed = {
            "orders": ORDER_LINES,
            "products": PRODUCT_LINES,
            "other": ["not read"],
        }
        rows = [
            {
                "feed": feed,
                "file_name": f"{feed} 1.csv",
                "line_no": line_no,
                "raw_line": text,
            }
            for feed, lines in lines_by_feed.items()
            for line_no, text in enumerate(["header", *lines], start=1)
        ]
        return [{"line_id": line_id, **row} for line_id, row in enumerate(rows)]

    def customer(self, n: int) -> dict:
        mailbox_id = self.randrange(30)
        number = self.randrange(1, 30)
        return {
            "customer_id": f"C{n}",
            "email": self.maybe(
                f"a{mailbox_id}@x.test",
                f" A{mailbox_id}@X.TEST ",
                f"{number}",
                "É@x.test",
                "é@x.test",
                " ",
            ),
            "phone": self.maybe(
                f"+00 ({number})", f"{number}", f"{number}-0", "000", "none"
            ),
            "segment": self.maybe("gold", "UNKNOWN"),
            "lifetime_value": self.money(),
            "total_orders": self.maybe(0, 3, 2**31 - 1),
        }

    def store(self, n: int) -> dict:
        area = self.maybe(0, -5, 40, 75)
        return {
            "store_id": f"S{n}",
            "region": self.maybe("North"),
            "area_sqm": area,
            "monthly_rent": self.money(),
        }

    def employee(self, n: int) -> dict:
        return {
            "employee_id": f"E{n}",
            "store_id": self.some_id("S", 3),
            "team_id": self.some_id("T", 3),
            "hire_date": self.maybe(
                date(1999, 5, 5), jan(31), date(2025, 2, 1), date(2030, 1, 1)
            ),
            "base_salary": self.money(),
            "commission_rate": self.maybe("0.1000", "0.0125"),
        }

    def target(self, n: int) -> dict:
        return {
            "target_id": f"T{n}",
            "month": self.maybe(
                "January", "January", " JANUARY ", "february", "June", "Jan", ""
            ),
            "year": self.maybe(2025, 2025, 2025, 2024, 2000, 0, 99999),
            "target_level": self.choice(
                ["channel", "store", "store", "team", "employee", "Store", "region"]
            ),
            "channel": self.maybe(0, 1, 99),
            "store_id": self.some_id("S", 5),
            "team_id": self.some_id("T", 3),
            "employee_id": self.some_id("E", 10),
            "target_revenue": self.money(),
            "target_orders": self.maybe(0, -1, 4),
            "target_conversion_rate": self.maybe("0", "0.25"),
            "target_avg_order": self.money(),
        }

    def rate_target(self, n: int) -> dict:
        columns = ("target_upsell_rate", "target_customer_satisfaction", "target_roi")
        return {"target_id": f"T{n}"} | {
            column: self.maybe("0", "0.25", "4") for column in columns
        }

    def visit_count(self, n: int) -> dict:
        return {
            "count_id": n,
            "visit_date": self.maybe(*EDGE_CASE_DATES),
            "channel": self.maybe(1, 2, 99),
            "store_id": self.some_id("S", 5),
            "employee_id": self.some_id("E", 10),
            "visits": self.maybe(0, 7, 2**31 - 1),
        }

    def rating(self, n: int) -> dict:
        score = self.maybe(-1, 0, 1, 3, 5, 6)
        return {
            "rating_id": n,
            "order_id": self.some_id("O", 290),
            "score": score,
            "rated_at": self.moment(None),
        }
