"""Connected components on long chains, hot keys and lone nodes."""

import random

from pyspark.sql import functions as F

from civiclean.operators.components import components_of_links, connected_components


def test_a_chain_of_500_links_is_one_component(spark):
    nodes = spark.range(501).withColumnRenamed("id", "node")
    shared = nodes.select("node", F.explode(F.array(F.col("node"), F.col("node") + 1)).alias("key"))
    got = connected_components(nodes, shared).select("component", "component_size").distinct().collect()
    assert [tuple(r) for r in got] == [(0, 501)]


def test_random_links_agree_with_a_plain_search(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(7, i) for i in range(300, 420)] + [(5, 5)]
    label = {n: n for pair in links if pair[0] != pair[1] for n in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label.get(a, a), label.get(b, b))
            for n in (a, b):
                if label.get(n, n) != low:
                    label[n], changed = low, True
    got = components_of_links(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == label


def test_a_key_held_by_a_third_of_the_nodes_and_lone_nodes(spark):
    nodes = spark.range(900).withColumnRenamed("id", "node")
    shared = nodes.where("node % 3 = 0").select("node", F.lit("hot").alias("key"))
    got = {r.node: (r.component, r.component_size) for r in connected_components(nodes, shared).collect()}
    assert got == {n: (0, 300) if n % 3 == 0 else (n, 1) for n in range(900)}
