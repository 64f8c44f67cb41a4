"""Trade versions, item facts and retention on small rows. All orders and visitors are made up."""

import random

from sluice.plans import clicks, trade_facts


def test_versions_open_where_a_row_differs_from_the_one_before(spark):
    pick = random.Random(3)
    rows = [(pick.choice(["hot", "hot", "hot", "x", "y"]), n, pick.choice([None, 1, 1, 2]),
             pick.choice(["s", None])) for n in range(400)] + [("nulls", 1000, None, None)]
    want, before, last = [], {}, {}
    for key, n, a, b in rows:
        if before.get(key, "none") != (a, b):
            version = 1
            if key in last:
                want[last[key]][3] = n
                version = want[last[key]][1] + 1
            last[key] = len(want)
            want.append([key, version, n, None, a, b])
        before[key] = (a, b)
    df = spark.createDataFrame(rows, "k string, t int, a int, b string").repartition(3)
    got = trade_facts.change_history(df, "k", ["t"], ["a", "b"], "t").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_items_take_the_last_modified_trade(spark):
    item = ("part string, de_duplication_key string, uni_order_item_id string, uni_order_id string, "
            "uni_shop_id string, product_id string, product_num bigint, payment double")
    trade = ("part string, de_duplication_key string, uni_order_id string, modified string, "
             "uni_id string, order_status string, payment double")
    items = spark.createDataFrame(
        [("p", f"i{k}", "i", o, "s", "x", 1, 2.0) for k, o in enumerate(["a", "a", "A", None])], item)
    trades = spark.createDataFrame(
        [("p", "t1", "a", None, "u", "old", 1.0), ("p", "t2", "a", "2024", "u", "new", 2.0),
         ("o", "t3", "a", "2024", "u", "other", 3.0), ("p", "t4", None, "2024", "u", "none", 4.0),
         ("p", "t5", "b", "2024", "u", "lone", 5.0)], trade)
    facts, unmatched = trade_facts.item_facts(items, trades)
    assert {r.de_duplication_key: (r.trade_key, r.order_status, r.trade_payment)
            for r in facts.collect()} == {"i0": ("t2", "new", 2.0), "i1": ("t2", "new", 2.0),
                                          "i2": (None, None, None), "i3": (None, None, None)}
    assert {r.de_duplication_key for r in unmatched.collect()} == {"t4", "t5"}


def test_retention_counts_visitors_once_a_day(spark, monkeypatch):
    seen = spark.createDataFrame(
        [("2024-03-01", "a", "clicks"), ("2024-03-01", "a", "logs"), ("2024-03-03", "a", "logs"),
         ("2024-03-01", "b", "logs"), ("2024-03-03", "c", "logs")], "day string, visitor_id string, src string")
    monkeypatch.setattr(clicks, "visitor_days", lambda *_: seen)
    got = clicks.run_visitor_retention(spark, "").collect()
    assert {tuple(r) for r in got} == {("2024-03-01", 0, 2, 1.0), ("2024-03-01", 2, 1, 0.5),
                                       ("2024-03-03", 0, 1, 1.0)}


def test_orders_miss_items_that_never_landed(spark):
    trades = spark.createDataFrame(
        [("p", "t1", "full", "1", 2), ("p", "t2", "short", "1", 1), ("p", "t3", "short", "2", 3),
         ("p", "t4", "bare", None, 1), ("p", "t5", "unsaid", "1", None), ("p", "t6", None, "1", 9),
         ("p", "t7", "nothing", "1", 0)],
        "part string, de_duplication_key string, uni_order_id string, modified string, "
        "orders_num long").selectExpr("*", "'s' AS uni_shop_id", "'c' AS created")
    items = spark.createDataFrame(
        [("full", "a"), ("full", "b"), ("short", "a"), ("short", "a"), ("short", "b"),
         ("short", None), (None, "a"), ("Bare", "a")], "uni_order_id string, uni_order_item_id string")
    got = trade_facts.incomplete_orders(trades, items)
    assert got.columns == ["uni_order_id", "uni_shop_id", "created", "expected", "found"]
    assert {tuple(r) for r in got.collect()} == {("short", "s", "c", 3, 2), ("bare", "s", "c", 1, 0)}


def test_buyers_score_by_the_share_of_buyers_below_them(spark):
    pick = random.Random(5)
    rows = [("p", f"k{n}", f"o{n % 90}", str(pick.randrange(4)), pick.choice(["", None, *"abcdefghijk"]),
             f"2024-03-{pick.randint(1, 9):02}", pick.choice([None, 0.1, 0.29, 19.99]),
             pick.choice([None, 0.1])) for n in range(150)]
    current = {}
    for row in sorted(rows, key=lambda r: (r[3], r[0], r[1])):
        current[row[2]] = row
    buyers = {}
    for row in current.values():
        if row[4]:
            last, orders, cents = buyers.get(row[4], ("", 0, 0))
            buyers[row[4]] = (max(last, row[5]), orders + 1,
                              cents + round(100 * (row[6] or 0)) - round(100 * (row[7] or 0)))
    want = {(b, last, n, cents / 100, *(
        1 + 5 * sum(other[k] < mine[k] for other in buyers.values()) // len(buyers) for k in range(3)))
        for b, mine in buyers.items() for last, n, cents in [mine]}
    trades = spark.createDataFrame(
        rows, "part string, de_duplication_key string, uni_order_id string, modified string, "
              "uni_id string, created string, payment double, refund_fee double")
    assert {tuple(r) for r in trade_facts.buyer_value_scores(trades).collect()} == want
    assert trade_facts.buyer_value_scores(trades.limit(0)).count() == 0
