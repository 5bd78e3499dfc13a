import random

from tests.conftest import duck
from tillroll.operators import graph
from tillroll.plans import concentration, copurchase, sketches


def test_spend_quantiles_rank_error(spark, mid_dir):
    spend = sorted(float(r[5]) for r in duck(mid_dir, concentration.CUSTOMER_METRICS_SQL)
                   if r[5] is not None)
    n = len(spend)
    rows = sketches.approx_spend_quantiles_query(spark, mid_dir).orderBy("quantile").collect()
    assert [r.quantile for r in rows] == [round(i / 10, 1) for i in range(1, 10)]
    for r in rows:
        below = sum(1 for s in spend if s <= r.spend) / n
        above = sum(1 for s in spend if s >= r.spend) / n
        assert below >= r.quantile - 0.01 and above >= 1 - r.quantile - 0.01
    assert [r.spend for r in rows] == sorted(r.spend for r in rows)


def test_top_products_bounds(spark, odd_dir):
    counts = dict(duck(odd_dir, "SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM "
                                "purchase_items) WHERE product_id IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    got = {r.product_id: r.approx_items
           for r in sketches.approx_top_products_query(spark, odd_dir).collect()}
    for p, c in counts.items():
        if c > 0.01 * n:
            assert p in got
        if c <= 0.005 * n:
            assert p not in got
    for p, v in got.items():
        assert abs(v - counts[p]) <= 0.001 * n


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = {}
    for order, product in pairs:
        find(product)
        by_order.setdefault(order, []).append(product)
    for products in by_order.values():
        for p in products[1:]:
            a, b = find(products[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


def test_components_match_brute_force(spark, odd_dir):
    pairs = duck(odd_dir, "SELECT DISTINCT order_id, product_id FROM purchase_items "
                          "WHERE product_id IS NOT NULL")
    want = _union_find(pairs)
    got = {r.product_id: (r.component_id, r.component_size)
           for r in copurchase.copurchase_components_query(spark, odd_dir).collect()}
    assert got == want


def test_components_on_a_chain(spark):
    # a chain a-b-c-d through three orders, plus a product bought alone
    items = spark.createDataFrame(
        [("o1", "d"), ("o1", "c"), ("o2", "c"), ("o2", "b"), ("o3", "b"), ("o3", "a"),
         ("o4", "z"), ("o5", None)], "order_id string, product_id string")
    got = {r.product_id: (r.component_id, r.component_size)
           for r in copurchase.copurchase_components(items).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "z": ("z", 1)}


def test_long_chain_with_random_ids_needs_few_rounds(spark, monkeypatch):
    ids = list(range(1000))
    random.Random(7).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    nodes = spark.range(1001).withColumnRenamed("id", "node")
    rounds = []
    one_round = graph._one_round
    monkeypatch.setattr(graph, "_one_round", lambda *a: rounds.append(1) or one_round(*a))
    sizes = {r.component: r["count"] for r in
             graph.connected_components(nodes, edges).groupBy("component").count().collect()}
    assert sizes == {0: 1000, 1000: 1}
    assert len(rounds) < 20
