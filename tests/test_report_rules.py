"""Report rules on small hand-built stars: gaps, nulls, ties, fan-out and zero variance."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from petledger.plans import reports

FACT = "sale_id long, date_id long, customer_id long, seller_id long, product_id long, store_id long, sale_quantity int, sale_total_price decimal(12,2), source_file string"
PRODUCT = (
    "product_id long, supplier_id long, product_name string, product_category string, product_price decimal(12,2), "
    "product_quantity int, pet_category string, product_weight decimal(12,2), product_color string, product_size string, "
    "product_brand string, product_material string, product_description string, product_rating decimal(3,1), "
    "product_reviews int, product_release_date date, product_expiry_date date"
)
DATES = "date_id long, sale_date date, sale_year int, sale_month int, sale_quarter int, sale_month_name string"


def fact(spark, rows):
    return spark.createDataFrame(
        [(i + 1, d, c, 1, p, s, q, None if v is None else Decimal(v), "f") for i, (d, c, p, s, q, v) in enumerate(rows)], FACT
    )


def product(pid, rating, reviews, category="Toys", price="10.00", supplier=1):
    return (pid, supplier, f"p{pid}", category, Decimal(price), 1, "cat", Decimal("1.00"), None, None, None, None, None,
            None if rating is None else Decimal(rating), reviews, None, None)


def test_time_report_compares_with_previous_month_present(spark):
    dates = spark.createDataFrame(
        [(1, dt.date(2021, 1, 5), 2021, 1, 1, "January"), (2, dt.date(2021, 3, 5), 2021, 3, 1, "March")], DATES
    )
    f = fact(spark, [(1, 1, 1, 1, 2, "10.00"), (1, 1, 1, 1, 1, None), (2, 1, 1, 1, 1, "25.00"), (None, 1, 1, 1, 1, "99.00")])
    rows = reports.report_time_sales(f, dates).orderBy("period").collect()
    assert [r.period for r in rows] == ["2021-01", "2021-03"]
    jan, mar = rows
    assert jan.orders_count == 2 and jan.total_revenue == 10.0 and jan.avg_order_value == 10.0
    assert jan.previous_period_revenue is None and jan.revenue_delta is None
    assert mar.previous_period_revenue == 10.0 and mar.revenue_delta == 15.0


def test_quality_report_ranks_and_correlation(spark):
    products = spark.createDataFrame(
        [product(1, "5.0", 3), product(2, "5.0", None), product(3, None, 7), product(4, "1.0", 1), product(None, "2.0", 9)], PRODUCT
    )
    f = fact(spark, [(1, 1, 1, 1, 2, "1.00"), (1, 1, 1, 1, 4, "1.00"), (1, 1, 2, 1, 2, "1.00"), (1, 1, 3, 1, 5, "1.00"),
                     (1, 1, 4, 1, 1, "1.00"), (1, 1, None, 1, 9, "1.00")])
    rows = reports.report_product_quality(f, products).collect()
    by = {}
    for r in rows:
        by.setdefault(r.metric, []).append(r)
    highest = sorted(by["highest_rating"], key=lambda r: r.rank)
    assert [r.product_id for r in highest] == [1, 2, 4, 3]
    lowest = sorted(by["lowest_rating"], key=lambda r: r.rank)
    assert [r.product_id for r in lowest] == [3, 4, 1, 2]
    reviews = {r.product_id: r.total_reviews for r in by["most_reviews"]}
    # Reviews fan out over sales: product 1 has two sales of 3 reviews each.
    assert reviews == {1: 6, 2: None, 3: 7, 4: 1}
    (corr,) = by["rating_sales_correlation"]
    xs, ys = [5.0, 5.0, 5.0, 1.0], [2.0, 4.0, 2.0, 1.0]
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    vx = sum((x - mx) ** 2 for x in xs)
    vy = sum((y - my) ** 2 for y in ys)
    assert abs(corr.rating_sales_correlation - cov / (vx * vy) ** 0.5) < 1e-12


def test_correlation_is_null_for_zero_variance(spark):
    products = spark.createDataFrame([product(1, "4.0", 1), product(2, "4.0", 1)], PRODUCT)
    f = fact(spark, [(1, 1, 1, 1, 2, "1.00"), (1, 1, 2, 1, 5, "1.00")])
    rows = reports.report_product_quality(f, products).filter("metric = 'rating_sales_correlation'").collect()
    assert len(rows) == 1 and rows[0].rating_sales_correlation is None


def test_supplier_price_is_weighted_by_sales(spark):
    products = spark.createDataFrame([product(1, "4.0", 1, price="10.00"), product(2, "4.0", 1, price="40.00")], PRODUCT)
    suppliers = spark.createDataFrame(
        [(1, "S", None, None, None, None, "City", "Land")],
        "supplier_id long, supplier_name string, supplier_contact string, supplier_email string, supplier_phone string, "
        "supplier_address string, supplier_city string, supplier_country string",
    )
    f = fact(spark, [(1, 1, 1, 1, 1, "10.00"), (1, 1, 1, 1, 1, "10.00"), (1, 1, 1, 1, 1, "10.00"), (1, 1, 2, 1, 1, "40.00")])
    rows = reports.report_supplier_sales(f, products, suppliers).filter("metric = 'supplier_avg_price'").collect()
    assert rows[0].avg_product_price == (3 * 10 + 40) / 4 and rows[0].orders_count == 4


def test_report_preview_takes_ranked_rows_of_one_metric(spark):
    products = spark.createDataFrame([product(i, "3.0", 1) for i in range(1, 15)], PRODUCT)
    f = fact(spark, [(1, 1, i, 1, i, "1.00") for i in range(1, 15)])
    report = reports.report_product_sales(f, products)
    top = reports.report_preview(report, "top_10_products", 3).collect()
    assert [r.rank for r in top] == [1, 2, 3] and [r.product_id for r in top] == [14, 13, 12]


def test_a_month_without_prices_has_revenue_zero(spark):
    dates = spark.createDataFrame([(1, dt.date(2021, 1, 5), 2021, 1, 1, "January")], DATES)
    (row,) = reports.report_time_sales(fact(spark, [(1, 1, 1, 1, None, None)]), dates).collect()
    assert (row.orders_count, row.total_quantity, row.total_revenue, row.avg_order_value) == (1, 0, 0.0, 0.0)


def test_correlation_of_the_largest_quantities(spark):
    products = spark.createDataFrame([product(1, "1.0", 1), product(2, "5.0", 1)], PRODUCT)
    most = 2147483647
    sales = fact(spark, [(1, 1, 1, 1, most, "1.00"), (1, 1, 1, 1, most, "1.00"), (1, 1, 2, 1, 1, "1.00"), (1, 1, 2, 1, most, "1.00")])
    (row,) = reports.rating_quantity_correlation(sales, products).collect()
    assert abs(row[0] + 3 ** -0.5) < 1e-6
    unknown = reports.report_product_quality(fact(spark, [(1, 1, 9, 1, 1, "1.00")]), products).collect()
    assert [r.metric for r in unknown] == ["rating_sales_correlation"]
