"""History cleaning, audits and features against DuckDB statements, plus feature laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shoplane.plans import history, history_sql
from tests.oracle import assert_matches

ORACLES = [(name[:-4].lower(), getattr(history_sql, name)) for name in dir(history_sql) if name.endswith("_SQL") and hasattr(history, name[:-4].lower())]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_statement(spark, root, name, sql):
    assert_matches(getattr(history, name)(spark, root), root, sql)


def test_odd_history(spark):
    from tests.conftest import odd_root

    root = odd_root()
    for name in ["normalize_history", "clean_sessions", "category_hygiene_audit", "train_test_split"]:
        assert_matches(getattr(history, name)(spark, root), root, getattr(history_sql, name.upper() + "_SQL"))


def test_folds_are_balanced(spark, root):
    folds = history.stratified_folds(spark, root).join(history.customers(spark, root), "Customer_ID")
    sizes = folds.groupBy("Converted", "fold").count().groupBy("Converted").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r["spread"] <= 1 for r in sizes)


def test_standardize_laws(spark, root):
    z = history.standardize(spark, root)
    stats = z.agg(*[F.avg(c).alias(f"m_{c}") for c in z.columns[2:]],
                  *[F.var_pop(c).alias(f"v_{c}") for c in z.columns[2:]]).first()
    for c in z.columns[2:]:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert stats[f"v_{c}"] == pytest.approx(1.0) or stats[f"v_{c}"] == pytest.approx(0.0)


def test_survey_correlations(spark, root):
    rows = {(r["col_a"], r["col_b"]): r for r in history.survey_correlations(spark, root).collect()}
    codes = history.brand_ordinal_features(spark, root).toPandas()
    both = codes.merge(history.survey(spark, root).select("brand_id", "adoption_likelihood", "willingness_to_pay_usd").toPandas())
    values = both.drop(columns="brand_id").astype(float)
    expected = values.corr(min_periods=2)
    assert len(rows) == 64 and set(expected.columns) == {a for a, _ in rows}
    for (a, b), row in rows.items():
        assert row["n"] == (values[a].notna() & values[b].notna()).sum()
        assert row["corr"] == rows[b, a]["corr"] == pytest.approx(expected.loc[a, b], abs=1e-9)
        assert a != b or row["corr"] == 1.0
