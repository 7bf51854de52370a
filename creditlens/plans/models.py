"""Model building: fit a category dictionary and train a boosted-tree delinquency model.

Training uses Spark ML's ``GBTClassifier`` on the same float32 features the
scorer reads.  The fitted trees are exported into the node-table layout
(``model_trees``) so that the expression scorer can use them:

* Spark sends a row left when ``x <= t``; the node table sends it to ``yes``
  when ``x < t'`` in float32.  For float32 features these agree when ``t'``
  is the smallest float32 above ``t``.
* Spark's probability is ``1 / (1 + exp(-2 * sum(w_i * tree_i)))``, so each
  exported leaf holds ``2 * w_i * prediction`` and the margin is a plain sum.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlens.functions.metrics import roc_auc
from creditlens.operators import features as feat
from creditlens.operators import scoring
from creditlens.operators.risk import label_risk
from creditlens.operators.snapshots import SNAPSHOT_KEY
from creditlens.plans.risk import RiskModel, valid_current, with_probability
from creditlens.session import tune_for_scoring, work_dir
from creditlens.sources.encodings import encoding_doc_text, encoding_lookup, invert_encoding_docs
from creditlens.sources.sinks import write_and_read
from creditlens.sources.stored import StoredTables
from creditlens.sources.tables import SCHEMAS

FITTED_VERSION = "risk_gbt_fitted"


def fit_dictionary(valid: DataFrame, feature: str = "BAS_YH") -> DataFrame:
    """Codes 0..n-1 for the distinct non-null labels of ``feature`` (sorted labels, exact strings).

    Labels are made distinct with an aggregate first; only the distinct
    labels (a dictionary, small by nature) are numbered by the window.
    """
    labels = valid.select(F.col(feature).alias("label")).filter(F.col("label").isNotNull()).distinct()
    w = Window.orderBy("label")
    return labels.select(F.lit(feature).alias("feature"), "label",
                         (F.row_number().over(w) - 1).cast("int").alias("code"))


def dictionary_document(encodings: DataFrame, model_version: str) -> DataFrame:
    """The dictionary as a JSON document row (model_version, doc, created_at)."""
    return encoding_doc_text(encodings).select(
        F.lit(model_version).alias("model_version"), "doc",
        F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("created_at"))


def fit_encoding_dictionary(spark: SparkSession, root: str, model_version: str = FITTED_VERSION,
                            out_dir: str | None = None) -> DataFrame:
    """Fit the quarter-label dictionary, store it as a document and return it as read back."""
    out_dir = out_dir or work_dir(spark, "fit_encoding_dictionary")
    fitted = fit_dictionary(valid_current(spark, root))
    docs = write_and_read(dictionary_document(fitted, model_version), f"{out_dir}/encoding_docs")
    return invert_encoding_docs(docs).select("feature", "label", "code")


def _float32_above(t: float) -> float:
    f = np.float32(t)
    if float(f) <= t:
        f = np.nextafter(f, np.float32(np.inf))
    return float(f)


def export_trees(gbt_model, names: list[str], model_version: str) -> list[tuple]:
    """Node-table rows of a fitted Spark GBT classification model."""
    rows = []
    weights = list(gbt_model.treeWeights)
    for t, (tree, w) in enumerate(zip(gbt_model._java_obj.trees(), weights)):
        counter = [0]

        def visit(node) -> int:
            nid = counter[0]
            counter[0] += 1
            if node.getClass().getSimpleName() == "InternalNode":
                split = node.split()
                feature = names[split.featureIndex()]
                threshold = _float32_above(split.threshold())
                slot = len(rows)
                rows.append(None)
                yes = visit(node.leftChild())
                no = visit(node.rightChild())
                rows[slot] = (model_version, t, nid, feature, threshold, yes, no, None,
                              float(node.gain()))
            else:
                rows.append((model_version, t, nid, None, None, None, None,
                             2.0 * w * float(node.prediction()), None))
            return nid

        visit(tree.rootNode())
    return rows


def held_out() -> Column:
    """Customers that no model is trained on."""
    return F.col("customer_id") % 5 == 0


def fit_risk_model(valid: DataFrame, model_dir: str, model_version: str | None = None, max_iter: int = 40, max_depth: int = 3,
                   seed: int = 7) -> RiskModel:
    """Train a boosted-tree delinquency model on labelled snapshots and publish it as a new version below ``model_dir``.

    Its trees, its dictionary and the latest quarter trained on become visible
    together, so a run that stops leaves no half version, and other versions stay
    as they are.  Without ``model_version`` every training gets a new name.
    """
    spark = valid.sparkSession
    tune_for_scoring(spark)
    model_version = model_version or f"{FITTED_VERSION}_{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    tables = StoredTables(spark, f"{model_dir.rstrip('/')}/{model_version}")
    tables.put("encoding_docs", model_version, dictionary_document(fit_dictionary(valid), model_version))
    lookup = encoding_lookup(invert_encoding_docs(tables.read("encoding_docs", SCHEMAS["encoding_docs"])))
    names = feat.feature_names(lookup)
    train = valid.filter(F.col("is_delinquent").isNotNull() & ~held_out())
    cols = feat.feature_columns(train, lookup)
    data = train.select(F.col("is_delinquent").cast("double").alias("label"),
                        *[c.cast("double").alias(f"f{i}") for i, c in enumerate(cols.values())])
    assembler = VectorAssembler(inputCols=[f"f{i}" for i in range(len(names))], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, stepSize=0.1, seed=seed)
    trees = export_trees(gbt.fit(assembler.transform(data)), names, model_version)
    tables.put("model_trees", model_version, spark.createDataFrame(trees, SCHEMAS["model_trees"]))
    tables.put("model_fits", model_version, train.agg(F.lit(model_version).alias("model_version"), F.max("quarter_order").alias("fit_quarter_order")))
    model = RiskModel(model_version, scoring.load_tree_model(tables.read("model_trees", SCHEMAS["model_trees"]), model_version), lookup)
    tables.commit()
    return model


def train_risk_model(spark: SparkSession, root: str, model_version: str | None = None,
                     out_dir: str | None = None, max_iter: int = 40, max_depth: int = 3,
                     seed: int = 7) -> DataFrame:
    """Train and publish a delinquency model and report its quality on customers that it was not trained on.

    They are scored by the stored trees, not by the Spark model, so the reported
    AUC is the quality of what ``score_risk`` will use.  To score with the model,
    pass its version, and ``out_dir`` as ``model_dir``, to the scoring jobs.
    """
    valid = valid_current(spark, root)
    model = fit_risk_model(valid, out_dir or work_dir(spark, "train_risk_model"), model_version, max_iter, max_depth, seed)
    labelled = valid.filter(F.col("is_delinquent").isNotNull())
    test = labelled.filter(held_out())
    auc = roc_auc(with_probability(test, model), "probability", "is_delinquent")
    return auc.select(F.lit(model.version).alias("model_version"),
                      F.lit(labelled.filter(~held_out()).count()).cast("long").alias("n_train"),
                      F.lit(test.count()).cast("long").alias("n_test"), "auc")


def retrain_and_score(spark: SparkSession, root: str, out_dir: str | None = None, max_iter: int = 40, max_depth: int = 3) -> DataFrame:
    """Publish a newly trained model version and write its predictions for the whole portfolio.

    The version goes below ``out_dir/models``, which later scoring jobs take as ``model_dir``.
    """
    out_dir = out_dir or work_dir(spark, "retrain_and_score")
    valid = valid_current(spark, root)
    model = fit_risk_model(valid, f"{out_dir}/models", max_iter=max_iter, max_depth=max_depth)
    scored = label_risk(with_probability(valid, model), model.version)
    return write_and_read(scored.select(*SNAPSHOT_KEY, "delinquency_probability", "delinquency_label", "threshold", "model_version"),
                          f"{out_dir}/predictions/{model.version}")
