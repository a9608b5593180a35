"""Tests for the silver, gold and listing transformations against small, hand-computed examples."""

from tallyhouse.operators import gold, listings, profiles
from tallyhouse.operators.silver import quality_filter, rejected_rows
from tests.rows import day, sale, make_sales_df, make_silver_df, values


def test_all_layers_match_worked_example(spark):
    silver_df = make_silver_df(
        spark,
        [
            sale(1, on=1, product="Kettle", quantity=2, price="40.50"),
            sale(2, on=1, product="Trowel", quantity=10, price="3.00"),
            sale(3, on=2, product="Kettle", quantity=1, price="39.99", region="LATAM"),
            sale(4, on=5, product="Ladder", quantity=3, price="70.00"),
            sale(5, on=6, product="Ladder", quantity=-1, price="70.00"),
        ],
    )
    assert values(silver_df, "sale_id", "revenue") == [
        (1, "81.00"),
        (2, "30.00"),
        (3, "39.99"),
        (4, "210.00"),
    ]
    assert values(gold.daily_summary(silver_df)) == [
        (day(1), "111.00", "111.00"),
        (day(2), "39.99", "75.50"),
        (day(5), "210.00", "120.33"),
    ]
    assert values(gold.top_products(silver_df)) == [
        ("Kettle", "120.99", 3, 2),
        ("Ladder", "210.00", 3, 1),
        ("Trowel", "30.00", 10, 3),
    ]
    assert values(profiles.silver_profile(silver_df)) == [(4, "360.99", "38.37")]


def test_each_sale_is_valid_or_rejected_with_all_failed_rules(spark):
    amounts = [(0, "5"), (-1, "5"), (1, "0"), (-2, "-3"), (1, "0.01"), (None, "5")]
    sales_df = make_sales_df(
        spark,
        [
            sale(n, quantity=quantity, price=price)
            for n, (quantity, price) in enumerate(amounts)
        ],
    )
    assert values(quality_filter(sales_df), "sale_id") == [4]
    assert values(rejected_rows(sales_df), "sale_id", "reasons") == [
        (0, "quantity > 0"),
        (1, "quantity > 0"),
        (2, "unit_price > 0"),
        (3, "quantity > 0; unit_price > 0"),
        (5, "quantity > 0"),
    ]


def test_rolling_mean_uses_row_based_window(spark):
    silver_df = make_silver_df(
        spark, [sale(n, on=10 * n, quantity=n) for n in range(1, 9)]
    )
    means = values(gold.daily_summary(silver_df), "rolling_7d_rev")
    assert means == [
        "10.00",
        "15.00",
        "20.00",
        "25.00",
        "30.00",
        "35.00",
        "40.00",
        "50.00",
    ]


def test_latest_days_preserves_rolling_means_from_full_summary(spark):
    summary_df = gold.daily_summary(
        make_silver_df(spark, [sale(n, on=n, price=str(n)) for n in range(1, 41)])
    )
    latest = values(listings.latest_days(summary_df))
    assert (len(latest), latest[0], latest[-1]) == (
        30,
        (1, day(40), "40.00", "37.00"),
        (30, day(11), "11.00", "8.00"),
    )


def test_tied_products_share_rank_and_are_sorted_by_name(spark):
    silver_df = make_silver_df(
        spark,
        [sale(1, product="b"), sale(2, product="B"), sale(3, product="", price="5")],
    )
    leaderboard_df = listings.leaderboard(gold.top_products(silver_df))
    assert values(leaderboard_df, "position", "rank", "product") == [
        (1, 1, "B"),
        (2, 1, "b"),
        (3, 2, ""),
    ]
    assert values(leaderboard_df, "product_count") == [3, 3, 3]


def test_reversals_remove_dates_and_products_without_sales_from_gold(spark):
    retained_sale = sale(1, on=2, product="Kettle")
    reversed_sale = sale(2, on=1, product="Ladder", price="99")
    silver_df = make_silver_df(spark, [retained_sale, reversed_sale])
    reversals_df = gold.negate_sales(make_silver_df(spark, [reversed_sale]))
    assert values(
        gold.add_to_daily_summary(gold.daily_summary(silver_df), reversals_df)
    ) == [(day(2), "10.00", "10.00")]
    assert values(
        gold.add_to_top_products(gold.top_products(silver_df), reversals_df)
    ) == [("Kettle", "10.00", 1, 1)]
