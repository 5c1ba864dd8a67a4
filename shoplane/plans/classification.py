"""Conversion and adoption classification jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions import rnd
from shoplane.operators import classification as clf
from shoplane.operators import features, metrics, neighbors
from shoplane.plans.history import customers, survey
from shoplane.plans.regression import top_model_features
from shoplane.session import fresh_dir
from shoplane.sources.sinks import stored_once, write_table

TEST_FRACTION = 0.2
ADOPTION_TEST_FRACTION = 0.25


def _split_conversion_data(spark: SparkSession, root: str, leaky: bool = False) -> DataFrame:
    """Conversion features with the stratified 20% test flag."""
    data = stored_once(features.conversion_features(customers(spark, root), leaky=leaky), "features")
    return features.train_test_split(data, "Customer_ID", F.col("label"), TEST_FRACTION)


def conversion_data(spark: SparkSession, root: str, leaky: bool = False) -> DataFrame:
    """Conversion features with the stratified 20% test flag and the 5-fold assignment."""
    return features.stratified_folds(_split_conversion_data(spark, root, leaky), "Customer_ID", F.col("label"), 5)


def _holdout(kind: str, spark: SparkSession, root: str) -> DataFrame:
    data = conversion_data(spark, root)
    pos_weight = clf.positive_weight(data) if kind == "boosted_trees" else None
    train = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    return clf.fit_predict(kind, train, test, "Customer_ID", pos_weight)


def decision_tree_classify(spark: SparkSession, root: str) -> DataFrame:
    return _holdout("decision_tree", spark, root).select("Customer_ID", "probability", "prediction")


def random_forest_classify(spark: SparkSession, root: str) -> DataFrame:
    return _holdout("random_forest", spark, root).select("Customer_ID", "probability", "prediction")


def boosted_trees_classify(spark: SparkSession, root: str) -> DataFrame:
    return _holdout("boosted_trees", spark, root).select("Customer_ID", "probability", "prediction")


def _knn_split(spark: SparkSession, root: str):
    data = stored_once(clf.scaled_for_knn(_split_conversion_data(spark, root)), "scaled-features")
    return data.where(~F.col("is_test")), data.where(F.col("is_test"))


def knn_classify(spark: SparkSession, root: str) -> DataFrame:
    """Exact 15-nearest-neighbour conversion probability of each test customer."""
    train, test = _knn_split(spark, root)
    return clf.knn_predict(train, test, "Customer_ID").select("Customer_ID", "probability")


def knn_classify_approx(spark: SparkSession, root: str) -> DataFrame:
    """15-nearest-neighbour probability; neighbours may be up to a tenth farther than the exact ones."""
    train, test = _knn_split(spark, root)
    refs = train.select(F.col("Customer_ID").alias("rid"), F.col("features").alias("x"),
                        F.col("label").cast("int").alias("label"))
    queries = test.select(F.col("Customer_ID").alias("qid"), F.col("features").alias("x"))
    probs = neighbors.knn_probability(queries, refs, clf.KNN_K, slack=0.1)
    return test.select("Customer_ID").join(probs.withColumnRenamed("qid", "Customer_ID"), "Customer_ID", "left") \
        .select("Customer_ID", F.coalesce(F.col("probability"), F.lit(0.0)).alias("probability"))


def holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Held-out (label, probability) pairs of the balanced random forest."""
    return _holdout("random_forest", spark, root)


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.binary_metrics(holdout_predictions(spark, root), [0.40, 0.5])


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(holdout_predictions(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pooled out-of-fold confusion cells of the balanced random forest at 0.5."""
    preds = clf.fold_predictions(conversion_data(spark, root), "Customer_ID", ["random_forest"])
    return metrics.confusion_matrix(preds, 0.5)


def adoption_data(spark: SparkSession, root: str) -> DataFrame:
    data = stored_once(features.adoption_features(survey(spark, root)), "features")
    split = features.train_test_split(data, "brand_id", F.col("label"), ADOPTION_TEST_FRACTION)
    return features.stratified_folds(split, "brand_id", F.col("label"), 5)


def classification_suite(spark: SparkSession, root: str, task: str = "conversion") -> DataFrame:
    """Mean five-fold metrics of k-NN, tree, forest and boosting for conversion or adoption."""
    if task == "conversion":
        data, key = conversion_data(spark, root), "Customer_ID"
    else:
        data, key = adoption_data(spark, root), "brand_id"
    names = list(data.select("feature_names").first()["feature_names"])
    preds, weights = clf.fold_predictions(data, key, clf.MODELS, pos_weight=clf.positive_weight(data), names=names)
    report = fresh_dir(spark, f"{task}-suite")
    write_table(metrics.confusion_matrix(preds, 0.5, group=["model"]), f"{report}/confusion")
    imp = spark.createDataFrame(weights, "model string, feature string, weight double")
    write_table(top_model_features(imp, 10), f"{report}/importances")
    return clf.suite_metrics(preds)


def adoption_suite(spark: SparkSession, root: str) -> DataFrame:
    return classification_suite(spark, root, "adoption")


def leakage_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-tree five-fold accuracy and AUC without and with the leaky order value."""
    parts = []
    for variant, leaky in [("clean", False), ("leaky", True)]:
        data = conversion_data(spark, root, leaky=leaky)
        preds = clf.fold_predictions(data, "Customer_ID", ["boosted_trees"], pos_weight=clf.positive_weight(data))
        parts.append(clf.suite_metrics(preds).select(F.lit(variant).alias("variant"), "accuracy", "auc"))
    return parts[0].unionByName(parts[1])


def adoption_forest(spark: SparkSession, root: str) -> DataFrame:
    """Balanced 200-tree depth-6 forest for high adoption intent: test accuracy, AUC, predicted adopters."""
    data = adoption_data(spark, root)
    train = data.where(~F.col("is_test"))
    model = _adoption_model(train)
    names = list(data.select("feature_names").first()["feature_names"])
    imp = spark.createDataFrame(clf.importances(model, names, "adoption_forest"),
                                "model string, feature string, weight double")
    write_table(top_model_features(imp, 8), fresh_dir(spark, "adoption-forest-importances"))
    test_preds = clf.predict_proba(model, data.where(F.col("is_test")))
    accuracy = metrics.binary_metrics(test_preds, [0.5]).select("accuracy").scalar()
    auc = metrics.roc_auc(test_preds).select("auc").scalar()
    all_preds = clf.predict_proba(model, data).agg(
        F.count_if(F.col("prediction") == 1).alias("predicted_adopters"), F.count(F.lit(1)).alias("total")
    )
    return all_preds.select(
        rnd(accuracy, 3).alias("accuracy"),
        rnd(auc, 3).alias("auc"),
        F.col("predicted_adopters").cast("bigint"),
        F.col("total").cast("bigint"),
    )


def _adoption_model(train: DataFrame):
    from pyspark.ml.classification import RandomForestClassifier

    data = clf.balanced_weights(clf.with_vector(train).withColumn("label", F.col("label").cast("double")))
    rf = RandomForestClassifier(featuresCol="vec", labelCol="label", weightCol="w", seed=clf.SEED, numTrees=200,
                                maxDepth=6, maxBins=128, featureSubsetStrategy="sqrt")
    return rf.fit(data)


COMPANY_TEST_FRACTION = 0.25
RULE_DEPTH = 3


def company_size_tree(spark: SparkSession, root: str) -> DataFrame:
    """Balanced three-class depth-4 tree for company size, with readable rules to depth 3.

    Rows: one per tree node down to depth 3, in pre-order, with the path
    condition that reaches it and its majority class; test accuracy (3
    places) and the sorted class list repeat on every row.
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.functions import array_to_vector

    data = stored_once(features.company_size_features(survey(spark, root)), "features")
    names = list(data.select("feature_names").first()["feature_names"])
    classes = sorted(r["label"] for r in data.select("label").distinct().collect())
    index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    indexed = data.withColumn("y", index[F.col("label")])
    split = features.train_test_split(indexed, "brand_id", F.col("label"), COMPANY_TEST_FRACTION)
    train = clf.balanced_weights(split.where(~F.col("is_test")), "y")
    vec = F.transform("features", lambda x: F.coalesce(x, F.lit(0.0)))
    tree = DecisionTreeClassifier(featuresCol="vec", labelCol="y", weightCol="w", maxDepth=4, maxBins=128,
                                  seed=clf.SEED).fit(train.withColumn("vec", array_to_vector(vec)))
    test = tree.transform(split.where(F.col("is_test")).withColumn("vec", array_to_vector(vec)))
    accuracy = test.agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]
    path = fresh_dir(spark, "company-size-tree")
    tree.write().save(path)
    nodes = {r["id"]: r for r in spark.read.parquet(f"{path}/data").collect()}
    rows = []

    def walk(nid: int, depth: int, cond: str) -> None:
        nd = nodes[nid]
        label = classes[int(nd["prediction"])]
        rows.append((len(rows) + 1, depth, cond or "(all)", label))
        if depth >= RULE_DEPTH or nd["leftChild"] < 0:
            return
        feat = names[nd["split"]["featureIndex"]]
        thr = nd["split"]["leftCategoriesOrThreshold"][0]
        prefix = f"{cond} AND " if cond else ""
        walk(nd["leftChild"], depth + 1, f"{prefix}{feat} <= {thr:.4g}")
        walk(nd["rightChild"], depth + 1, f"{prefix}{feat} > {thr:.4g}")

    walk(0, 0, "")
    out = spark.createDataFrame(rows, "rule_order int, depth int, rule string, predicted_class string")
    return out.select(
        "*", F.lit(round(float(accuracy), 3) if accuracy is not None else None).cast("double").alias("accuracy"),
        F.array(*[F.lit(c) for c in classes]).alias("classes"),
    )
