"""The profile in force at a time equals that found by looking through all writes."""

import random
from datetime import datetime, timedelta

from ruleweave.plans.profile_jobs import profiles_as_of


def test_the_latest_write_is_carried_over_days(spark):
    rng = random.Random(4)
    start = datetime(2024, 2, 27, 21)
    moment = lambda: start + timedelta(hours=rng.randrange(240))
    writes = [(rng.choice("abc"), moment(), i % 40, rng.choice([f'{{"n": {i}}}', f'{{"n": {i}}}', "[1]", None])) for i in range(90)]
    writes += writes[:9] + [("a", None, 99, '{"n": -1}'), (None, start, 99, '{"n": -2}')]
    probes = [(rng.choice(["a", "b", "c", "stored", "unknown", None]), moment()) for _ in range(300)]
    store = {"a": '{"n": -3}', "stored": '{"n": -4}'}
    expected = set()
    for key, at in probes:
        before = [(t, i, n) for n, (k, t, i, _) in enumerate(writes) if k == key and key and t and t <= at]
        top = max(before)[:2] if before else None
        values = {writes[n][3] for t, i, n in before if (t, i) == top} or {store.get(key)}
        # Writes of one time and id, but different values, have no order: the test has none.
        assert len(values) == 1
        value = values.pop()
        if value and value.startswith("{"):
            expected.add((key, at, value))
    found = profiles_as_of(spark.createDataFrame(probes, "profile_key string, timestamp timestamp").repartition(3),
                           spark.createDataFrame(list(store.items()), "key string, value string"),
                           spark.createDataFrame(writes, "key string, updated_at timestamp, update_id long, value string"))
    rows = [(r.profile_key, r.timestamp, r.value) for r in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected) > 100
