"""Small test source tables. All ids, locations, comments and malformed timestamps are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from typing import Any

Table = list[dict[str, Any]]

MALFORMED_TIMES = (
    "pending",
    " ",
    "2018-02-30 10:00:00",
    "2018-03-01 25:00:00",
    "0000-00-00 00:00:00",
    "2018-03-01",
    "2018-03-01 10:",
    "01/03/2018 10:00",
    " 2018-03-01 10:00:00",
    "2018-03-01T10:00:00",
)
EDGE_CASE_TEXTS = (
    'said "fine", left',
    "two\nlines",
    "carriage\r\nreturn",
    "  padded\t",
    "back\\slash\\",
    "NULL",
    "#1",
    "déjà 🐌",
    "",
)
STATES = {
    "AA": "North",
    "BB": "Northeast",
    "CC": "South",
    "DD": "South",
    "EE": "Southeast",
}
SKEWED_ORDER_ROWS = 1500


def order(
    order_id: str, days: float | None = 5, promised: int = 10, **changes: Any
) -> dict[str, Any]:
    """Build an order purchased at noon on 1 January 2018 and delivered `days` days later."""
    purchased_at = datetime(2018, 1, 1, 12)
    return {
        "order_id": order_id,
        "customer_id": "customer",
        "order_status": "delivered",
        "order_purchase_timestamp": str(purchased_at),
        "order_delivered_customer_date": (
            None if days is None else str(purchased_at + timedelta(days))
        ),
        "order_estimated_delivery_date": str(purchased_at + timedelta(promised)),
        **changes,
    }


def item(order_id: str, line_number: int = 1, **fields: Any) -> dict[str, Any]:
    return {"order_id": order_id, "order_item_id": line_number, **fields}


def review(
    order_id: str, review_id: str, created_at: str | None = None, **fields: Any
) -> dict[str, Any]:
    return {
        "order_id": order_id,
        "review_id": review_id,
        "review_creation_date": created_at,
        **fields,
    }


def update(update_id: int, day: int, fields: dict[str, Any]) -> dict[str, Any]:
    return {"update_id": update_id, "changed_at": datetime(2018, 10, day), **fields}


def generate_dirty_marketplace(seed: int = 7) -> dict[str, Table]:
    """Generate all source tables, with each data quality issue far more common than in real exports.

    The data is skewed: one order has over a third of the items, and another has as many reviews.
    """
    generator = _RecordGenerator(seed)
    orders = [generator.order(f"o{i:04d}") for i in range(900)]
    orders += [order("many-items", days=12), order("many-reviews", days=12)]
    order_ids = [f"o{i:04d}" for i in range(960)]
    items = [
        generator.item(order_id, line + 1)
        for order_id in order_ids
        for line in range(generator.choice([0, 1, 1, 1, 2, 3]))
    ]
    items += [
        generator.item("many-items", line + 1) for line in range(SKEWED_ORDER_ROWS)
    ]
    reviews = [
        generator.review(order_id, f"r{i}")
        for order_id in order_ids
        for i in range(generator.choice([0, 1, 1, 2, 3]))
    ]
    reviews += [
        generator.review("many-reviews", f"r{i}") for i in range(SKEWED_ORDER_ROWS)
    ]
    updates = [
        update(
            update_id,
            generator.randint(1, 4),
            generator.order(generator.choice(order_ids[800:])),
        )
        for update_id in range(400)
    ]
    return {
        "shop_orders": orders,
        "order_items": generator.with_repeats(items),
        "order_reviews": generator.with_repeats(reviews),
        "order_updates": generator.with_repeats(updates),
        "shop_customers": [generator.party("customer", i) for i in range(380)],
        "sellers": [generator.party("seller", i) for i in range(36)],
        "products": [generator.product(i) for i in range(56)],
        "geolocation": generator.with_repeats([generator.point() for _ in range(200)]),
        "category_translation": [
            {
                "product_category_name": local_name,
                "product_category_name_english": english_name,
            }
            for local_name, english_name in {
                "uma": "toys",
                "duas": "toys",
                "tres": None,
            }.items()
        ],
        "state_regions": [
            {"state_code": state, "region_name": region}
            for state, region in STATES.items()
        ],
    }


class _RecordGenerator(random.Random):
    def mostly(self, value: Any, *alternatives: Any, rate: float = 0.08) -> Any:
        return self.choice([None, *alternatives]) if self.random() < rate else value

    def time_text(self, timestamp: datetime) -> str | None:
        return self.mostly(
            self.mostly(str(timestamp), "", rate=0.03), *MALFORMED_TIMES, rate=0.03
        )

    def with_repeats(self, rows: Table) -> Table:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 12)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def order(self, order_id: str) -> dict[str, Any]:
        purchased_at = datetime(2016, 12, 1) + timedelta(
            minutes=30 * self.randrange(26_000)
        )
        approved_at = purchased_at + timedelta(hours=self.randint(0, 30))
        shipped_at = approved_at + timedelta(
            hours=self.choice([-3, 48, *self.sample(range(99), 3)])
        )
        delivered_at = shipped_at + timedelta(
            hours=round(self.lognormvariate(5, 0.8)) - 60
        )
        estimated_delivery = purchased_at.replace(hour=0, minute=0) + timedelta(
            self.randint(8, 20)
        )
        return {
            "order_id": order_id,
            "customer_id": self.mostly(f"customer{self.randrange(400)}", ""),
            "order_status": self.mostly(
                "delivered", "shipped", "approved", "canceled", "Delivered", rate=0.2
            ),
            "order_purchase_timestamp": self.time_text(purchased_at),
            "order_approved_at": self.time_text(approved_at),
            "order_delivered_carrier_date": self.time_text(shipped_at),
            "order_delivered_customer_date": self.mostly(self.time_text(delivered_at)),
            "order_estimated_delivery_date": self.time_text(estimated_delivery),
        }

    def item(self, order_id: str, line_number: int) -> dict[str, Any]:
        return item(
            order_id,
            line_number,
            product_id=self.mostly(f"product{self.randrange(60)}"),
            seller_id=self.mostly(f"seller{int(self.random() ** 3 * 40)}"),
            shipping_limit_date=self.time_text(datetime(2017, 10, 15, 0, 30)),
            freight_value=self.mostly(self.randrange(4000) / 100, math.nan),
        )

    def review(self, order_id: str, review_id: str) -> dict[str, Any]:
        created_at = datetime(2018, 2, self.randint(16, 18))
        return review(
            order_id,
            review_id,
            self.time_text(created_at),
            review_score=self.mostly(self.choice([1, 2, 3, 4, 4, 5, 5, 5, 5, 5, 5]), 0),
            review_comment_title=self.mostly(None, *EDGE_CASE_TEXTS, rate=0.15),
            review_comment_message=self.mostly(None, *EDGE_CASE_TEXTS, rate=0.4),
            review_answer_timestamp=self.time_text(created_at + timedelta(hours=30)),
        )

    def party(self, role: str, index: int) -> dict[str, Any]:
        return {
            f"{role}_id": f"{role}{index}",
            f"{role}_zip_code_prefix": self.mostly(self.randrange(66)),
            f"{role}_city": self.mostly(
                self.choice(["vila", "porto"]), "Vila", "vila "
            ),
            f"{role}_state": self.mostly(
                self.choice(["AA", "AA", *STATES]), "aa", "ZZ", rate=0.2
            ),
        }

    def product(self, index: int) -> dict[str, Any]:
        return {
            "product_id": f"product{index}",
            "product_category_name": self.mostly(
                self.choice(["uma", "duas", "tres", "quatro"])
            ),
            "product_weight_g": self.mostly(
                self.randrange(16) * 500.0, math.nan, rate=0.2
            ),
            **{
                f"product_{dimension}_cm": self.mostly(
                    self.uniform(1, 90), math.nan, rate=0.2
                )
                for dimension in ("length", "height", "width")
            },
        }

    def point(self) -> dict[str, Any]:
        prefix = self.randrange(60)
        return {
            "geolocation_zip_code_prefix": self.mostly(prefix),
            "geolocation_lat": self.mostly(
                self.gauss(-prefix / 2, 0.2), math.nan, 0.0, rate=0.2
            ),
            "geolocation_lng": self.mostly(
                self.gauss(prefix % 9 - 50, 0.2), math.nan, 45.1
            ),
        }
