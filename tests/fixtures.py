"""A small hand-made marketplace whose expected figures were worked out by hand.

All ids, names and amounts are made up for the tests. Dates are in 2018
unless stated otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from agora.sources.raw import Raw, raw_from_frames
from agora.sources.schemas import TABLES


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def orders_rows():
    return [
        ("o1", "c9", "delivered", ts("2018-01-10 10:00"), ts("2018-01-10 11:00"), ts("2018-01-12 09:00"),
         ts("2018-01-20 23:59"), ts("2018-01-20 00:00")),
        ("o2", "c10", "delivered", ts("2018-02-01 23:59"), None, ts("2018-02-02 00:01"), ts("2018-02-13 08:00"),
         ts("2018-02-10 00:00")),
        ("o3", "c3", "delivered", ts("2018-09-02 12:00"), ts("2018-09-02 13:00"), ts("2018-09-03 12:00"), None,
         ts("2018-09-20 00:00")),
        ("o4", "c4", "canceled", ts("2018-03-05 09:00"), ts("1970-01-01 00:00"), None, None,
         ts("2018-03-20 00:00")),
    ]


def base_frames() -> dict[str, list]:
    return {
        "customers_dataset": [
            ("c9", "u1", "20000", "rio de janeiro", "RJ"),
            ("c10", "u1", "40000", "salvador", "BA"),
            ("c3", "u2", "30000", "belo horizonte", "MG"),
            ("c4", "u3", "01037", "sao paulo", "SP"),
        ],
        "orders_dataset": orders_rows(),
        "order_items_dataset": [
            ("o1", 1, "p1", "s1", ts("2018-01-15 00:00"), 100.0, 10.0),
            ("o1", 2, "p1", "s1", ts("2018-01-15 00:00"), 100.0, 10.0),
            ("o1", 3, "p2", "s2", ts("2018-01-15 00:00"), 50.0, 5.0),
            ("o2", 1, "p1", "s1", ts("2018-02-05 00:00"), 80.0, 20.0),
            ("o3", 1, "p3", "s1", ts("2018-09-05 00:00"), 30.0, 0.0),
        ],
        "order_payments_dataset": [
            ("o1", 1, "credit_card", 3, 250.0),
            ("o1", 2, "voucher", 1, 25.0),
            ("o2", 1, "boleto", 1, 100.0),
            ("o4", 1, "not_defined", 0, 0.0),
        ],
        "order_reviews_dataset": [
            ("r1", "o1", 5, None, "   ", ts("2018-01-21 00:00"), ts("2018-01-22 10:00")),
            ("r2", "o2", 1, None, "entrega atrasou tres dias", ts("2018-02-14 00:00"), ts("2018-02-15 00:00")),
            ("r3", "o2", 4, None, None, ts("2018-02-16 00:00"), None),
            ("r4", "o4", None, None, None, ts("2018-03-21 00:00"), None),
        ],
        "products_dataset": [
            ("p1", "livros", 10, 100, 1, 500, 20, 5, 15),
            ("p2", "brinquedos", 12, 120, 2, 300, 10, 10, 10),
            ("p3", None, None, None, None, 200, 5, 5, 5),
            ("p4", "livros", 8, 80, 1, 400, 20, 4, 14),
        ],
        "sellers_dataset": [
            ("s1", "01001", "sao paulo", "SP"),
            ("s2", "20000", "rio de janeiro", "RJ"),
            ("s3", "30000", "belo horizonte", "MG"),
        ],
        "geolocation_dataset": [
            ("20000", -22.9, -43.2, "rio de janeiro", "RJ"),
            ("20000", -22.9, -43.2, "rio de janeiro", "RJ"),
            ("01001", -23.5, -46.6, "sao paulo", "SP"),
            ("01001", -23.6, -46.7, "são paulo", "SP"),
            ("30000", -19.9, -43.9, "belo horizonte", "MG"),
        ],
        "category_translation": [("livros", "books")],
    }


def raw_of(spark: SparkSession, rows: dict[str, list] | None = None) -> Raw:
    rows = rows if rows is not None else base_frames()
    return raw_from_frames(spark, {name: spark.createDataFrame(rows.get(name, []), TABLES[name]) for name in TABLES})
