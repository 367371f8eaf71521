"""Connected components against a plain search, and how often a round moves the links."""

import random

from cadastre.operators import components as stars
from cadastre.session import new_work_dir


def test_components_equal_a_plain_search(spark):
    rng = random.Random(3)
    links = [(rng.randint(1, 300), rng.randint(1, 300)) for _ in range(170)]
    links += [(i, i + 1) for i in range(1000, 1040)] + [(2000, 2000 + i) for i in range(60)] + [(1, 2), (2, 1), (1, 2)]
    root = {node: node for link in links for node in link if link[0] != link[1]}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = stars.components(spark.createDataFrame(links, "a bigint, b bigint"), new_work_dir(spark, "components") + "/rounds")
    assert sorted(map(tuple, found.collect())) == sorted(root.items())


def test_a_round_moves_the_links_once_per_star(spark):
    links = spark.range(100).selectExpr("id AS a", "id + 1 AS b")
    plan = stars._small_star(stars._large_star(links))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
