"""Components of long chains: the size estimates of tables in the loop must stay small."""

import random

from fleetline.operators.graph import connected_components, contraction_steps


def test_long_chain_keeps_estimates_small(spark):
    numbers = list(range(5000))
    random.Random(1).shuffle(numbers)
    edges = spark.createDataFrame(list(zip(numbers, numbers[1:])), "src long, dst long")
    for step in contraction_steps(edges):
        assert step._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 64
    found = connected_components(edges).select("component").distinct().collect()
    assert [r.component for r in found] == [0]
