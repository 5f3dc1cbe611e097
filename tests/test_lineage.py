"""Everything upstream of an artifact: a long chain, a cycle, repeated events. All events
are made up for the tests."""

from __future__ import annotations

from featureline.plans.lineage import ancestors

SCHEMA = "artifact_id long, execution_id long, event_type string"


def found(spark, events: list[tuple], starts: list[int]) -> dict[tuple, int]:
    df = spark.createDataFrame(events, SCHEMA)
    rows = ancestors(df, spark.createDataFrame([(s,) for s in starts], "artifact_id long")).collect()
    assert len(rows) == len({(r["start"], r["ancestor"]) for r in rows})
    return {(r["start"], r["ancestor"]): r["hops"] for r in rows}


def step(execution: int, inputs: list[int], outputs: list[int]) -> list[tuple]:
    return [(a, execution, "INPUT") for a in inputs] + [(a, execution, "OUTPUT") for a in outputs]


def test_chain_of_fifty_steps(spark):
    events = [e for k in range(50) for e in step(k, [k + 1], [k])]
    assert found(spark, events * 2, [0]) == {(0, k): k for k in range(1, 51)}


def test_cycles_end_and_the_shortest_way_counts(spark):
    # 1 comes from 2 and 3, 2 from 3, 3 from 4 and back from 1; 5 comes from itself and 1.
    events = step(1, [2, 3], [1]) + step(2, [3], [2]) + step(3, [4, 1], [3]) + step(5, [5, 1], [5]) + step(6, [9], [])
    assert found(spark, events, [1, 5, 7, 1]) == {(1, 2): 1, (1, 3): 1, (1, 4): 2, (5, 1): 1, (5, 2): 2, (5, 3): 2, (5, 4): 3}
