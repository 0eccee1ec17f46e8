"""Classifiers: five built-in learners behind one four-stage scheme.

1. labels are indexed by training frequency (ties by code point); rows whose
   label was not seen in training are dropped when evaluating;
2. vector slots with at most ``max_categories`` distinct training values are
   recoded as categories (``VectorIndexer``), unseen values getting one extra index;
3. the learner; trees over wide vectors are grown from their non-zero entries and do step 2 themselves
   (see ``quarry.operators.trees``);
4. predicted indexes are decoded back to label text.

``fit_table_classifier`` adds the steps in front for raw tables: fills fitted
on the training rows, and the one-hot encoder of ``quarry.operators.encode``.
The result is one ``PipelineModel`` that can be saved, loaded and applied to a
batch or a stream; it never needs the label column to score.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.roles import numeric_columns, symbolic_columns
from quarry.operators.encode import category_labels, fit_vector_encoder, split_quarantine
from quarry.operators.impute import MissingValueImputer
from quarry.operators.slots import vector_width
from quarry.operators.tables import train_test_split, with_position
from quarry.operators.trees import fit_trees
from quarry.session import spread, spread_once

log = logging.getLogger(__name__)

INDEXED_LABEL = "indexedLabel"
INDEXED_FEATURES = "indexedFeatures"
PREDICTED_LABEL = "predicted_label"
#: The built-in tree learners keep a number per slot of every row, which is no waste up to this many slots.
WIDE = 256
#: Number of trees by learner.
TREES = {"decision_tree": 1, "random_forest": 20}


def make_learner(name: str, **params) -> Estimator:
    """A learner with the default settings of each kind; the caller's values win.

    decision_tree: gini, depth 5, 32 bins; random_forest: 20 trees, depth 5;
    logistic_regression: 100 iterations, no penalty; naive_bayes: multinomial,
    smoothing 1; linear_svm: 10 iterations, penalty 0.1 (two classes only).
    """
    common = dict(featuresCol=INDEXED_FEATURES, labelCol=INDEXED_LABEL, predictionCol="prediction")
    defaults: dict[str, tuple[type, dict]] = {
        "decision_tree": (DecisionTreeClassifier, dict(impurity="gini", maxDepth=5, maxBins=32)),
        "random_forest": (RandomForestClassifier, dict(numTrees=20, maxDepth=5)),
        "logistic_regression": (LogisticRegression, dict(maxIter=100, regParam=0.0)),
        "naive_bayes": (NaiveBayes, dict(smoothing=1.0, modelType="multinomial")),
        "linear_svm": (LinearSVC, dict(maxIter=10, regParam=0.1)),
    }
    if name not in defaults:
        raise ValueError(f"unknown learner {name!r}; expected one of {sorted(defaults)}")
    cls, settings = defaults[name]
    return cls(**{**common, **settings, **params})


def index_labels(df: DataFrame, label_col: str = "label") -> DataFrame:
    """(label, index, count) per distinct non-null label, most frequent first."""
    labels = df.groupBy(F.col(label_col).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("count"))
    labels = labels.filter(F.col("label").isNotNull())
    order = Window.orderBy(F.col("count").desc(), F.col("label").asc())
    # One row per label: a single-task window over a tiny table.
    return labels.select("label", (F.row_number().over(order) - 1).cast("int").alias("index"), "count")


def fit_label_indexer(train: DataFrame, label_col: str = "label") -> StringIndexerModel:
    labels = category_labels(train, [label_col])[label_col]
    if not labels:
        raise ValueError("the training table has no labelled row")
    return StringIndexerModel.from_arrays_of_labels(
        [labels], inputCols=[label_col], outputCols=[INDEXED_LABEL], handleInvalid="skip"
    )


class FittedClassifier:
    """Label indexer (training and evaluation only) plus the scoring pipeline."""

    def __init__(self, label_indexer: StringIndexerModel, scorer: PipelineModel) -> None:
        self.label_indexer = label_indexer
        self.scorer = scorer

    @property
    def labels(self) -> list[str]:
        return list(self.label_indexer.labelsArray[0])


def fit_classifier(
    train: DataFrame, learner: Estimator | str, label_col: str = "label", features_col: str = "features",
    max_categories: int = 10,
) -> FittedClassifier:
    """Fit stages 1 to 4 on prepared rows (label, features vector)."""
    return fit_classifiers(train, [learner], label_col, features_col, max_categories)[0]


def fit_classifiers(
    train: DataFrame, learners: Sequence[Estimator | str], label_col: str = "label", features_col: str = "features",
    max_categories: int = 10,
) -> list[FittedClassifier]:
    """One classifier per learner, all from the same indexed training rows."""
    label_indexer = fit_label_indexer(train, label_col)
    labelled = label_indexer.transform(train)
    labels = label_indexer.labelsArray[0]
    decoder = IndexToString(inputCol="prediction", outputCol=PREDICTED_LABEL, labels=labels)
    wide = vector_width(train, features_col) > WIDE
    grown = {
        name: [fit_trees(labelled, INDEXED_LABEL, features_col, len(labels), TREES[name], max_categories=max_categories)]
        for name in learners if wide and isinstance(name, str) and name in TREES
    }
    others = [learner for learner in learners if not (isinstance(learner, str) and learner in grown)]
    built_in = iter(_fit_built_in(labelled, others, features_col, max_categories) if others else [])
    stages = [grown[learner] if isinstance(learner, str) and learner in grown else next(built_in) for learner in learners]
    return [FittedClassifier(label_indexer, PipelineModel([*steps, decoder])) for steps in stages]


def _fit_built_in(labelled: DataFrame, learners: Sequence[Estimator | str], features_col: str, max_categories: int) -> list[list[Transformer]]:
    """Slot recoding and model of each learner, from rows with an indexed label."""
    vector_indexer = VectorIndexer(
        inputCol=features_col, outputCol=INDEXED_FEATURES, maxCategories=max_categories, handleInvalid="keep"
    ).fit(labelled)
    data = vector_indexer.transform(labelled).select(INDEXED_LABEL, INDEXED_FEATURES)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return [[vector_indexer, (make_learner(learner) if isinstance(learner, str) else learner).fit(data)] for learner in learners]
    finally:
        data.unpersist()


def evaluate_scored(scored: DataFrame) -> DataFrame:
    """One row: n_test and accuracy, over rows scored with an indexed label."""
    correct = (F.col(INDEXED_LABEL) == F.col("prediction")).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n_test"), F.coalesce(F.avg(correct), F.lit(0.0)).alias("accuracy"))


def _labelled_parts(prepared: DataFrame, weights: Sequence[float], seed: int, negative: Column) -> DataFrame:
    """Prepared rows with their part, train or test, in ``__part``, and ``negative`` in ``__negative``."""
    return train_test_split(prepared.withColumn("__negative", negative), weights, seed=seed, names=("train", "test"), part_col="__part")


def risk_lift(
    prepared: DataFrame, positive: str, negative: str, key: Sequence[str], groups: int = 10, seed: int = 10,
    weights: Sequence[float] = (0.9, 0.1), learner: Estimator | str = "logistic_regression",
) -> DataFrame:
    """Rank held-out rows by predicted risk of ``positive`` and show how many such rows each group of the ranking holds.

    (decile, n, n_left, min_risk, max_risk, rate, lift), decile 1 being the riskiest. Rows are split as in
    ``holdout_experiment``; those with another label are left out. Equal risks rank by ``key``. Group sizes differ by one
    at most, larger ones first; an empty group has null risks, and a ratio without a base is null.
    """
    rows = prepared.filter(F.col("label").isin(positive, negative))
    split = _labelled_parts(rows, weights, seed, F.lit(False)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = fit_classifier(spread(split.filter("__part = 'train'")), learner)
        chance = vector_to_array("probability")
        risk = chance[fitted.labels.index(positive)] if positive in fitted.labels else F.lit(0.0)
        scored = fitted.scorer.transform(split.filter("__part = 'test'"))
        left = (F.col("label") == positive).cast("bigint").alias("left")
        ranked = with_position(scored.select(*key, left, risk.alias("risk")), [F.desc("risk"), *key], "rank").persist(StorageLevel.MEMORY_AND_DISK)
        total, leavers = ranked.agg(F.count("*"), F.coalesce(F.sum("left"), F.lit(0))).first()
        size, larger = divmod(total, groups)
        rank, border = F.col("rank"), larger * (size + 1)
        decile = F.when(rank < border, F.floor(rank / (size + 1))).otherwise(larger + F.floor((rank - border) / max(size, 1))) + 1
        found = ranked.groupBy(decile.cast("int").alias("decile")).agg(
            F.count("*").alias("n"), F.sum("left").alias("n_left"), F.min("risk").alias("min_risk"), F.max("risk").alias("max_risk")
        ).collect()
        ranked.unpersist()
    finally:
        split.unpersist()
    held = {r["decile"]: r for r in found}
    table = []
    for group in range(1, groups + 1):
        n, n_left, least, most = held[group][1:] if group in held else (0, 0, None, None)
        rate = n_left / n if n else None
        table.append((group, n, n_left, least, most, rate, rate * total / leavers if n and leavers else None))
    schema = "decile int, n bigint, n_left bigint, min_risk double, max_risk double, rate double, lift double"
    return prepared.sparkSession.createDataFrame(table, schema)


def holdout_experiment(
    prepared: DataFrame,
    learner: Estimator | str,
    seed: int = 10,
    weights: Sequence[float] = (0.9, 0.1),
    skip_negative: bool = False,
    label_col: str = "label",
    features_col: str = "features",
) -> DataFrame:
    """Split prepared rows at random, train, score the test part, report accuracy.

    One row: n_train, n_test (scored test rows), n_skipped (test rows with a label
    absent from training, and rows with a negative feature when ``skip_negative``),
    accuracy. The three counts add up to the input rows.
    """
    negative = F.exists(vector_to_array(F.col(features_col)), lambda x: x < 0) if skip_negative else F.lit(False)
    split = _labelled_parts(prepared, weights, seed, negative).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        usable = split.filter(~F.col("__negative"))
        train = usable.filter(F.col("__part") == "train").drop("__part", "__negative")
        test = usable.filter(F.col("__part") == "test").drop("__part", "__negative")
        with spread_once(train) as rows:
            fitted = fit_classifier(rows, learner, label_col, features_col)
        scored = fitted.scorer.transform(fitted.label_indexer.transform(test))
        totals = split.agg(
            F.count(F.lit(1)).alias("n_all"),
            F.count(F.when((F.col("__part") == "train") & ~F.col("__negative"), True)).alias("n_train"),
        ).first()
        result = evaluate_scored(scored).first()
    finally:
        split.unpersist()
    n_all, n_train = int(totals["n_all"]), int(totals["n_train"])
    n_test = int(result["n_test"])
    return prepared.sparkSession.createDataFrame(
        [(n_train, n_test, n_all - n_train - n_test, float(result["accuracy"]))],
        "n_train bigint, n_test bigint, n_skipped bigint, accuracy double",
    )


def compare_classifiers(
    prepared: DataFrame, learners: Sequence[str], positive: str, negative: str, seed: int = 10, weights: Sequence[float] = (0.9, 0.1),
) -> DataFrame:
    """Train every learner on the same rows and compare how well each finds ``positive`` among the same test rows.

    (learner, n_train, n_test, tp, fp, fn, tn, accuracy, precision, recall, f1); a ratio without a base is 0. Rows with
    another label or a negative feature, which naive Bayes can't take, are left out for all learners.
    """
    usable = F.col("label").isin(positive, negative) & F.forall(vector_to_array("features"), lambda x: x >= 0)
    split = _labelled_parts(prepared.filter(usable).select("label", "features"), weights, seed, F.lit(False)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = (split.filter(F.col("__part") == part).select("label", "features") for part in ("train", "test"))
        n_train = train.count()
        fitted = fit_classifiers(spread(train), learners)
        hits = [
            classifier.scorer.transform(test).groupBy("label", PREDICTED_LABEL).agg(F.count("*").alias("n")).withColumn("learner", F.lit(name))
            for name, classifier in zip(learners, fitted)
        ]
        cells = {(r["learner"], r["label"], r[PREDICTED_LABEL]): r["n"] for r in reduce(DataFrame.unionByName, hits).collect()}
    finally:
        split.unpersist()
    ratio = lambda part, whole: part / whole if whole else 0.0
    table = []
    for name in learners:
        tp, fp, fn, tn = (cells.get((name, *pair), 0) for pair in ((positive, positive), (negative, positive), (positive, negative), (negative, negative)))
        n_test = tp + fp + fn + tn
        table.append((name, n_train, n_test, tp, fp, fn, tn, ratio(tp + tn, n_test), ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(2 * tp, 2 * tp + fp + fn)))
    counts = ", ".join(f"{c} bigint" for c in ("n_train", "n_test", "tp", "fp", "fn", "tn"))
    return prepared.sparkSession.createDataFrame(table, f"learner string, {counts}, accuracy double, precision double, recall double, f1 double")


class TableClassifier:
    """A classifier for raw tables: fills, encoder, stages 2 to 4 in one pipeline."""

    def __init__(self, model: PipelineModel, labels: list[str], label_indexer: StringIndexerModel) -> None:
        self.model = model
        self.labels = labels
        self.label_indexer = label_indexer

    def score(self, df: DataFrame) -> DataFrame:
        """Append ``predicted_label`` to every row (no row is dropped)."""
        return self.model.transform(df)

    def save(self, path: str) -> None:
        """Store the whole pipeline, replacing an earlier model at ``path``."""
        self.model.write().overwrite().save(path)

    @staticmethod
    def load(path: str) -> PipelineModel:
        return PipelineModel.load(path)


def fit_table_classifier(
    raw: DataFrame,
    label: str,
    key: Sequence[str] = (),
    learner: Estimator | str = "decision_tree",
    drop_strings: bool = False,
    unseen: str = "zeros",
    max_categories: int = 10,
) -> TableClassifier:
    """Fit fills, encoder and learner on raw training rows (null labels left out)."""
    skip = set(key) | {label}
    numeric = numeric_columns(raw, exclude=skip)
    symbolic = [] if drop_strings else symbolic_columns(raw, exclude=skip)
    needed = [c for c in raw.columns if c in {label, *numeric, *symbolic}]
    with spread_once(raw.filter(F.col(label).isNotNull()).select(*needed)) as train:
        present = train.agg(*(F.count(c).alias(c) for c in numeric + symbolic)).first().asDict() if numeric or symbolic else {}
        if empty := [c for c, n in present.items() if not n]:
            log.warning("left out columns without any value: %s", ", ".join(empty))
        numeric, symbolic = ([c for c in columns if present[c]] for columns in (numeric, symbolic))
        if not numeric and not symbolic:
            raise ValueError("no feature column is left")
        filler = MissingValueImputer().fit(train.select(*numeric, *symbolic))
        filled = filler.transform(train)
        kept, _ = split_quarantine(filled, numeric + symbolic)
        encoder = fit_vector_encoder(kept, numeric, symbolic, symbolic_first=True, unseen=unseen)
        encoded = encoder.transform(kept).select(F.col(label).cast("string").alias("label"), "features")
        encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fitted = fit_classifier(encoded, learner, "label", "features", max_categories)
        finally:
            encoded.unpersist()
        model = PipelineModel([filler, *encoder.stages, *fitted.scorer.stages])
        return TableClassifier(model, fitted.labels, fitted.label_indexer)


def evaluate_table_classifier(
    classifier: TableClassifier, test: DataFrame, label: str
) -> tuple[DataFrame, int]:
    """Score labelled raw rows; rows with a null label or one absent from training are skipped.

    Returns the scored rows (label, predicted) and the number skipped.
    """
    labelled = test.withColumn("__label_text", F.col(label).cast("string"))
    seen = F.col("__label_text").isin(classifier.labels)
    scored = classifier.score(labelled.filter(seen)).select(
        F.col("__label_text").alias("label"), F.col(PREDICTED_LABEL).alias("predicted")
    )
    skipped = labelled.filter(~seen | F.col("__label_text").isNull()).count()
    log.warning("skipped %d test rows with a null label or one absent from training", skipped)
    return scored, skipped
