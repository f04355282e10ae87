"""Customer history by hand, documents as JSON, and how well returning customers are foreseen."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
from conftest import data_dir

from petledger.plans import customers
from petledger.sources.store import serving_store


def test_history_of_made_up_states(spark):
    at = lambda d: dt.datetime(2021, 1, d)
    states = [(1, at(1), "a", None), (1, at(2), "a", None), (1, at(3), "b", None), (1, at(5), "a", None), (1, at(9), "a", 3), (2, at(4), None, None)]
    frame = spark.createDataFrame(states, "customer_id long, valid_from timestamp, name string, age int")
    rows = sorted(tuple(r) for r in customers.attribute_history(frame, ["name", "age"]).collect())
    assert rows == [
        (1, 1, "a", None, at(1), at(3)), (1, 2, "b", None, at(3), at(5)), (1, 3, "a", None, at(5), at(9)), (1, 4, "a", 3, at(9), None), (2, 1, None, None, at(4), None),
    ]


def test_documents_are_served_with_nulls_and_text(spark):
    rows = {r["customer_id"]: r for r in customers.customer_documents(spark, data_dir("odd")).collect()}
    served = [json.loads(r["value"]) for r in serving_store(spark).read("customer_documents").collect()]
    assert len(served) == len(rows)
    for d in served:
        r = rows[d["customer_id"]]
        assert list(d) == list(r.asDict()) and d["customer_first_name"] == r["customer_first_name"]
        assert len(d["months"]) == len(r["months"]) and [p["product_id"] for p in d["top_products"]] == [p["product_id"] for p in r["top_products"]]


def test_returning_customers_are_foreseen(spark):
    # Made-up customers, each with a buying pace of its own; a third stop at some time.
    random.seed(6)
    first, as_of, end = dt.date(2021, 1, 1), dt.date(2022, 6, 1), dt.date(2022, 8, 30)
    rows = []
    for c in range(2500):
        pace, stop = random.choice([10, 40, 150, 400]), random.randrange(200, 1000) if c % 3 == 0 else 10_000
        day = random.expovariate(1 / pace)
        while first + dt.timedelta(days=int(day)) <= end and day < stop:
            rows.append((c, first + dt.timedelta(days=int(day)), 1))
            day += max(1, random.expovariate(1 / pace))
    days = spark.createDataFrame(rows, "customer_id long, sale_date date, orders long")
    found = {r["customer_id"]: r["return_chance"] for r in customers.return_chances(days, as_of).collect()}
    came = {c for c, d, _ in rows if as_of < d}
    recent = {c for c, d, _ in rows if as_of - dt.timedelta(days=90) < d <= as_of}
    truth = np.array([c in came for c in found], dtype=float)
    error = np.mean((np.array(list(found.values())) - truth) ** 2)
    share = len(recent) / len(found)
    assert set(found) == {c for c, d, _ in rows if d <= as_of} and all(0 <= x <= 1 for x in found.values())
    assert error < 0.75 * np.mean((share - truth) ** 2)


def test_chance_without_a_past_to_learn_from(spark):
    days = spark.createDataFrame([(1, dt.date(2021, 5, 1), 2)], "customer_id long, sale_date date, orders long")
    (row,) = customers.return_chances(days, dt.date(2021, 5, 2)).collect()
    assert row["orders_count"] == 2 and row["return_chance"] == 0.5
    assert customers.return_chances(days.limit(0), dt.date(2021, 5, 2)).count() == 0
