"""Boosted trees on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from shoplane.operators.boosting import GBTClassifier


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=(600, 3)), rng.random(600) < 0.02])
    y = (x[:, 0] * x[:, 1] > 0) | (x[:, 3] > 0)
    return spark.createDataFrame([(v.tolist(), float(t), 1.0) for v, t in zip(x, y)], "features array<double>, label double, w double")


def _fit_and_jobs(df, group, **settings):
    context = df.sparkSession.sparkContext
    context.setJobGroup(group, group)
    model = GBTClassifier(**settings).fit(df)
    context.setLocalProperty("spark.jobGroup.id", None)
    return model, len(context.statusTracker().getJobIdsForGroup(group))


def test_a_tree_takes_one_job_where_one_partition_holds_the_rows(rows):
    """Sixteen trees share that job."""
    few, many = (_fit_and_jobs(rows.coalesce(1), f"{n} trees", maxIter=n, maxDepth=4)[1] for n in (4, 20))
    assert many - few == 1


def test_merged_partitions_grow_the_same_trees(rows):
    settings = {"maxIter": 18, "maxDepth": 3, "stepSize": 0.3}
    one, parts = (_fit_and_jobs(df, f"same trees {i}", **settings)[0] for i, df in enumerate((rows.coalesce(1), rows.repartition(3))))
    assert (one.feature == parts.feature).all() and (one.threshold == parts.threshold).all()
    assert one.value == pytest.approx(parts.value)
