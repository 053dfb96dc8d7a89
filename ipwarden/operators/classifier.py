"""Learning the sensors' threat label from request features (Spark ML).

Features are built with ML transformers inside one pipeline: protocol and
action one-hot, the log of the byte count, a flag per attack string in the
user agent and in the path, and hashed word tokens of both texts.  A
multinomial logistic regression is trained on rows that carry a label and
predicts the label of rows where it is missing (NULL or empty).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipwarden.functions.signatures import ATTACK_STRINGS
from ipwarden.schemas import EVENT_FIELDS

LABEL = "threat_label"
FLAG_COLUMNS = [f"ua_sig_{i}" for i in range(len(ATTACK_STRINGS))] + \
    [f"path_sig_{i}" for i in range(len(ATTACK_STRINGS))]


def _category(name: str):
    """The column as a category name; NULL and '' share the name '(none)'."""
    c = F.col(name)
    return F.when(c.isNull() | (c == ""), F.lit("(none)")).otherwise(c)


def features(events: DataFrame) -> DataFrame:
    """The event columns plus the raw feature columns the pipeline reads."""
    flags = []
    for i, s in enumerate(ATTACK_STRINGS):
        flags.append(F.coalesce(F.col("user_agent").contains(s), F.lit(False)).cast("double")
                     .alias(f"ua_sig_{i}"))
    for i, s in enumerate(ATTACK_STRINGS):
        flags.append(F.coalesce(F.col("request_path").contains(s), F.lit(False)).cast("double")
                     .alias(f"path_sig_{i}"))
    return events.select(
        *EVENT_FIELDS,
        _category("protocol").alias("f_protocol"),
        _category("action").alias("f_action"),
        F.log1p(F.greatest(F.coalesce(F.col("bytes_transferred"), F.lit(0)), F.lit(0))
                .cast("double")).alias("f_log_bytes"),
        F.concat_ws(" ", F.coalesce("user_agent", F.lit("")),
                    F.coalesce("request_path", F.lit(""))).alias("f_text"),
        *flags,
    )


def labelled(events: DataFrame) -> DataFrame:
    return events.where(F.col(LABEL).isNotNull() & (F.col(LABEL) != ""))


def unlabelled(events: DataFrame) -> DataFrame:
    return events.where(F.col(LABEL).isNull() | (F.col(LABEL) == ""))


def build_pipeline(num_features: int = 1 << 12, max_iter: int = 60,
                   reg_param: float = 0.001) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["f_protocol", "f_action"], outputCols=["protocol_idx", "action_idx"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["protocol_idx", "action_idx"],
                      outputCols=["protocol_vec", "action_vec"], handleInvalid="keep"),
        RegexTokenizer(inputCol="f_text", outputCol="tokens", pattern=r"[\w.]+", gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="text_vec", numFeatures=num_features),
        VectorAssembler(inputCols=["protocol_vec", "action_vec", "f_log_bytes", "text_vec",
                                   *FLAG_COLUMNS], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=max_iter, regParam=reg_param),
    ])


@dataclass
class LabelModel:
    labels: StringIndexerModel
    pipeline: PipelineModel

    def predict(self, events: DataFrame) -> DataFrame:
        """Events with ``predicted_label`` and the model's ``confidence`` in it."""
        scored = self.pipeline.transform(features(events))
        named = IndexToString(inputCol="prediction", outputCol="predicted_label",
                              labels=self.labels.labels).transform(scored)
        return named.select(
            *EVENT_FIELDS, "predicted_label",
            F.array_max(vector_to_array("probability")).alias("confidence"),
        )


def train(events: DataFrame, **params) -> LabelModel:
    """Fit the label index and the pipeline on the labelled rows of ``events``."""
    rows = features(labelled(events))
    labels = StringIndexer(inputCol=LABEL, outputCol="label").fit(rows)
    *preparing, learner = build_pipeline(**params).getStages()
    prepared = Pipeline(stages=preparing).fit(rows)
    # the learner refers to the vectors several times and would build them anew for each;
    # they stay on disk, since it holds its own copy in memory
    vectors = prepared.transform(labels.transform(rows)).select("features", "label").persist(
        StorageLevel.DISK_ONLY)
    try:
        model = learner.fit(vectors)
    finally:
        vectors.unpersist()
    return LabelModel(labels, PipelineModel([*prepared.stages, model]))


def fill_missing_labels(events: DataFrame, **params) -> DataFrame:
    """Train on labelled rows and predict the label of the unlabelled ones."""
    return train(events, **params).predict(unlabelled(events))
