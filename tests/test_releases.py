"""A release replaces the production model only by one that does better on the newest labels."""

import datetime as dt
import random

from churnforge.operators.features import FEATURE_COLUMNS
from churnforge.plans import releases
from churnforge.plans.model_jobs import MODEL_NAME
from churnforge.plans.store_jobs import open_store
from churnforge.store.models import ModelRegistry

from .test_nightly import D


def test_only_a_better_model_is_released(spark, scratch):
    """Made-up labels that follow age, in one week the other way round, which spoils the model trained on that week."""
    rng, start = random.Random(4), D(2025, 3, 2)

    def week(k, n, turned=False):
        ages = [rng.randrange(18, 90) for _ in range(n)]
        return [(1000 * k + i, start + dt.timedelta(7 * k + i % 7), int((age > 50) != turned), age) for i, age in enumerate(ages)]

    rows = week(0, 40) + week(1, 40) + week(2, 400, True) + week(3, 40)
    schema = ", ".join(["customer_id long, label_date date, churn_label int", *[f"{c} double" for c in FEATURE_COLUMNS]])
    examples = spark.createDataFrame([(*r[:3], float(r[3]), *[0.0] * 7) for r in rows], schema)
    for k in (1, 2, 4, 4):  # each release opens the store anew; the repeated one changes nothing
        releases.release(open_store(spark, "releases", scratch), examples, start + dt.timedelta(7 * k))
    store = open_store(spark, "releases", scratch)
    found = [tuple(r) for r in store.read(releases.RELEASES).orderBy("release_date").collect()]
    assert [(r[1], r[2], r[3], r[6], r[7]) for r in found] == [(None, 0, 40, False, None), (1, 40, 40, True, 1), (2, 480, 40, False, 1)]
    assert found[1][5] is None and found[1][4] > 0.9 and found[2][5] > 0.9 > 0.5 > found[2][4]
    assert ModelRegistry(store).production_version(MODEL_NAME) == 1 and store.read("training_runs").count() == 3
