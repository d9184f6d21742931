"""Text classification of posts into age bands (or any label set).

A scorer adds a column of raw responses, JSON objects from class to score, to a
table of texts.  There are two kinds:

* ``model_scorer`` applies a ``pyspark.ml`` pipeline fitted on a labelled table
  (tokenizer, hashed term frequencies, IDF, multinomial logistic regression),
  a row-wise map on the executors.  The model can be saved and loaded, so
  predictions repeat exactly.
* ``task_scorer`` wraps any Python scorer, such as a client of a service or
  another library's model, in an iterator Pandas UDF: it is set up once per task
  and gets Arrow batches, never single rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.scores import NOT_DEFINED
from postlens.functions.text import clean_text
from postlens.operators.partitioning import spread

# The six age bands of the classifier's answers.
AGE_BANDS = ("13-17", "18-25", "26-35", "36-50", "51-65", "65-100")


def training_rows(labelled: DataFrame, text: str = "text", label: str = "age_band",
                  classes=AGE_BANDS) -> DataFrame:
    """Usable labelled rows: non-NULL text, trimmed label among ``classes``; repeats once."""
    lab = F.trim(F.col(label))
    return (labelled.where(F.col(text).isNotNull() & lab.isin(list(classes)))
            .select("*", lab.alias("_label")).dropDuplicates()
            .select(F.col(text).alias("text"), F.col("_label").alias("label"), *[
                c for c in labelled.columns if c not in (text, label)]))


def fit_text_classifier(train: DataFrame, text: str = "text", label: str = "label",
                        num_features: int = 1 << 15, reg_param: float = 0.02,
                        max_iter: int = 30) -> PipelineModel:
    """Fit tokenizer + hashed TF-IDF + logistic regression on cleaned text."""
    data = train.select(clean_text(F.col(text)).alias("clean"), F.col(label).alias("label"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="clean", outputCol="tokens", pattern=" ", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="features", labelCol="label_idx", maxIter=max_iter,
                           regParam=reg_param, family="multinomial"),
    ])
    return pipeline.fit(data)


def class_labels(model: PipelineModel) -> list[str]:
    """Class names of a fitted pipeline, in the index order of its predictions."""
    for stage in model.stages:
        if hasattr(stage, "labelsArray"):
            return list(stage.labelsArray[0])
    raise ValueError("model has no fitted label indexer")


def predict_classes(model: PipelineModel, df: DataFrame, text: str = "text",
                    out: str = "predicted", default: str = NOT_DEFINED) -> DataFrame:
    """Add the predicted class of each row's cleaned text; NULL text gives ``default``.

    Only rows with text go through the model; the others keep the default.
    """
    labels = class_labels(model)
    keep = df.columns
    # The model's own columns get fixed names; park the caller's columns under
    # private ones so none is overwritten.
    parked = {c: f"_keep_{i}" for i, c in enumerate(keep)}
    with_text = spread(df.where(F.col(text).isNotNull())).select(
        *[F.col(c).alias(parked[c]) for c in keep], clean_text(F.col(text)).alias("clean"))
    scored = model.transform(with_text.withColumn("label", F.lit(labels[0])))
    pred = F.element_at(F.array(*[F.lit(x) for x in labels]),
                        (F.col("prediction").cast("int") + 1))
    predicted = scored.select(*[F.col(parked[c]).alias(c) for c in keep], pred.alias(out))
    missing = df.where(F.col(text).isNull()).select(*keep, F.lit(default).alias(out))
    return predicted.unionByName(missing)


def save_model(model: PipelineModel, path: str, replace: bool = False) -> str:
    """Save a fitted pipeline so predictions can be repeated.

    ``replace`` overwrites an existing folder; leave it off for folders the
    caller did not create in this run.
    """
    writer = model.write()
    (writer.overwrite() if replace else writer).save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by ``save_model``."""
    return PipelineModel.load(path)


def holdout_accuracy(model: PipelineModel, test: DataFrame, text: str = "text",
                     label: str = "label") -> DataFrame:
    """One row: holdout_rows, accuracy (share predicted right)."""
    pred = predict_classes(model, test.select(text, label), text=text, out="_pred")
    return pred.agg(F.count(F.lit(1)).alias("holdout_rows"),
                    F.avg((F.col("_pred") == F.col(label)).cast("double")).alias("accuracy"))


Scorer = Callable[[DataFrame, str, str], DataFrame]
MakeScorer = Callable[[], Callable[[pd.Series], pd.Series]]


def model_scorer(model: PipelineModel, classes=AGE_BANDS) -> Scorer:
    """A scorer whose responses give each of ``classes`` the model's probability, 0 if it never saw that class."""
    labels = class_labels(model)

    def score(df: DataFrame, text: str, out: str) -> DataFrame:
        # The model's own columns get fixed names; the caller's are parked in one column.
        row = spread(df).select(F.struct("*").alias("_row"), F.coalesce(text, F.lit("")).alias("clean"), F.lit(labels[0]).alias("label"))
        probability = vector_to_array("probability")
        scores = F.struct(*[(probability[labels.index(c)] if c in labels else F.lit(0.0)).alias(c) for c in classes])
        response = F.when(F.col("_row")[text].isNotNull(), F.to_json(scores))
        return model.transform(row).select("_row.*", response.alias(out))

    return score


def task_scorer(make_scorer: MakeScorer) -> Scorer:
    """A scorer from ``make_scorer``, which runs once per task and returns a function from texts to JSON strings."""
    return lambda df, text, out: spread(df).withColumn(out, scorer_udf(make_scorer)(F.col(text)))


def scorer_udf(make_scorer: MakeScorer):
    """An iterator Pandas UDF (string -> string) around a per-task scorer."""

    @F.pandas_udf("string")
    def _score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = make_scorer()
        for batch in batches:
            yield scorer(batch)

    return _score


def register_scorer(spark, name: str, make_scorer: MakeScorer) -> str:
    """Register a scorer as the SQL function ``name(text) -> scores JSON`` for this session."""
    spark.udf.register(name, scorer_udf(make_scorer))
    return name
