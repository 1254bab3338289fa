"""A tiny hand-made shop (made up for the tests) whose report results are known exactly."""

import datetime as dt
from decimal import Decimal as D

from cartwheel.schema import SCHEMAS
from cartwheel.sources.tables import Store


def ts(text):
    return dt.datetime.fromisoformat(text)


CUSTOMERS = [
    ("c1", "Ada", "ada@example.com", ts("2023-01-05T09:00:00"), "UK", "True"),
    ("c2", "Bo", "bo@example.com", ts("2023-01-20T10:00:00"), "USA", "False"),
    ("c3", "Cy", "cy@example.com", ts("2023-02-01T11:00:00"), "USA", "False"),
]
PRODUCTS = [
    (1, "SKU-1", "Lamp", "home", D("10.00"), D("4.00"), ts("2023-01-01T00:00:00.000001")),
    (2, "SKU-2", "Novel", "books", D("20.00"), D("9.00"), ts("2023-01-01T00:00:00.000002")),
    (3, "SKU-3", "Kite", "toys", D("5.50"), D("2.00"), ts("2023-01-01T00:00:00.000003")),
]
ORDERS = [
    (1, "c1", ts("2024-08-01T12:00:00"), "paid", D("40.00"), "UK"),
    (2, "c1", ts("2024-03-01T12:00:00"), "shipped", D("40.01"), "UK"),
    (3, "c2", ts("2023-08-31T00:00:00"), "paid", D("25.00"), "USA"),
    (4, "c2", ts("2024-05-10T12:00:00"), "returned", D("20.00"), "USA"),
    (5, "c2", ts("2024-06-01T12:00:00"), "pending", D("7.00"), "USA"),
]
ITEMS = [
    (1, 1, 1, 2, D("10.00")), (2, 1, 2, 1, D("20.00")), (3, 2, 1, 1, D("10.00")), (4, 2, 1, 1, D("10.00")),
    (5, 2, 2, 1, D("20.00")), (6, 3, 1, 1, D("10.00")), (7, 3, 3, 2, D("5.50")), (8, 4, 2, 1, D("20.00")),
]
REVIEWS = [
    (1, 1, "c1", 5, 'Bright, "warm" light.', ts("2024-08-05T08:00:00")),
    (2, 1, "c2", 4, "Good.", ts("2024-08-06T08:00:00")),
    (3, 1, "c3", 4, "Nice.", ts("2024-08-07T08:00:00")),
    (4, 2, "c1", 5, "Great.", ts("2024-08-08T08:00:00")),
]
UPDATES = [
    (1, 1, "paid", ts("2024-08-01T12:00:00"), ts("2024-08-01T12:00:05")),
]


def small_store(spark, **override):
    data = {"customers": CUSTOMERS, "products": PRODUCTS, "shop_orders": ORDERS, "order_items": ITEMS,
            "reviews": REVIEWS, "order_updates": UPDATES}
    data.update(override)
    return Store.of(spark, **{t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in data.items()})
