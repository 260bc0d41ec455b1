"""Route clusters against a union-find on small built graphs."""

from datetime import date

from ridelake.operators import graph


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_long_chain_and_isolated_routes(spark):
    # Made-up silver rows: vehicle V<i> serves routes R<i> and R<i+1> on one day, forming a chain
    # whose smallest route is far from its other end; R99 runs alone; an empty route is ignored.
    d = date(2025, 3, 1)
    rows = []
    routes = [f"R{i:02d}" for i in range(20)]
    for i in range(19):
        rows += [(routes[i], f"V{i}", d, 1), (routes[i + 1], f"V{i}", d, 1)]
    rows += [("R99", "V99", d, 1), ("", "V0", d, 1), ("R50", None, d, 1), ("R51", "V51", None, 1)]
    silver = spark.createDataFrame(rows[::-1], "LINHA string, VEICULO string, DATA date, QTDE_PASSAGEIROS int")
    got = {r.LINHA: (r.component, r.component_size) for r in graph.vehicle_route_components(silver).collect()}
    expected = union_find([(routes[i], routes[i + 1]) for i in range(19)], routes + ["R99"])
    assert set(got) == set(routes) | {"R99"}
    for n, root in expected.items():
        size = sum(1 for v in expected.values() if v == root)
        assert got[n] == (root, size)
