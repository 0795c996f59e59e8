"""Classify device types from log text with a multinomial naive Bayes model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    ln,
    regexp_extract_all,
    struct,
    when,
)

from catchment.operators.joins import lookup_join
from catchment.storage.folders import Folder, materialize_if_large

# Match alphabetic words only. Host names, accounts and addresses contain digits and don't predict the device type.
_WORD_PATTERN = r"(?<![\p{L}\p{N}-])\p{L}{2,}+(?![\p{N}-])"

# Sentinel token added once per message to count messages. Its model weight is the class prior.
MESSAGE_SENTINEL = ""

_MODEL_SCHEMA = "word string, dev_type string, weight double"


def count_words_by_sender(records: DataFrame) -> DataFrame:
    """Count the `messages` containing each word, per sender (eqpt_ip)."""
    words = array_distinct(regexp_extract_all("message", lit(_WORD_PATTERN), 0))
    sender_words = records.select(
        col("origin").alias("eqpt_ip"),
        explode(array_append(words, MESSAGE_SENTINEL)).alias("word"),
    )
    return sender_words.groupBy("eqpt_ip", "word").agg(count("*").alias("messages"))


@dataclass(frozen=True)
class DeviceTypeModel:
    """Naive Bayes classifier, stored under `folder` as log-probabilities per word and device type."""

    folder: Folder

    def train(
        self,
        word_counts: DataFrame,
        labels: DataFrame,
        min_senders: int = 2,
        smoothing: float = 0.5,
    ) -> None:
        """Fit and save the model, unless one is already saved.

        Trains on the `count_words_by_sender` output for the senders in `labels` (eqpt_ip, dev_type).
        Each sender is weighted by the square root of its volume, so one mislabelled high-volume sender
        cannot dominate a class. Words used by fewer than `min_senders` senders are excluded.
        """
        self.folder.write_once(
            "weights",
            lambda path: _compute_weights(
                word_counts, labels, min_senders, smoothing
            ).write.parquet(path),
        )

    def predict(self, word_counts: DataFrame) -> DataFrame:
        """Return eqpt_ip and predicted_type for each sender in `word_counts`, or no rows if the model is empty."""
        weights = self.folder.spark.read.schema(_MODEL_SCHEMA).parquet(
            (self.folder / "weights").path
        )
        scores = (
            lookup_join(word_counts, weights, ["word"], "inner")
            .groupBy("eqpt_ip", "dev_type")
            .agg(
                expr(
                    f"round(sum(weight * if(word = '{MESSAGE_SENTINEL}', 1, messages)), 6) AS score"
                )
            )
        )
        return scores.groupBy("eqpt_ip").agg(
            expr("max(struct(score, dev_type)).dev_type AS predicted_type")
        )


def _compute_weights(
    word_counts: DataFrame, labels: DataFrame, min_senders: int, smoothing: float
) -> DataFrame:
    is_sentinel = col("word") == MESSAGE_SENTINEL
    labelled_senders = lookup_join(
        word_counts.filter(is_sentinel), labels, ["eqpt_ip"], "inner"
    ).selectExpr("eqpt_ip", "dev_type", "sqrt(messages) AS damping")
    weighted_counts = materialize_if_large(
        lookup_join(word_counts, labelled_senders, ["eqpt_ip"], "inner")
        .groupBy("word", "dev_type")
        .agg(expr("sum(messages / damping) AS mass"), expr("count(*) AS senders"))
    )
    class_totals = weighted_counts.groupBy("dev_type").agg(
        F.sum(when(~is_sentinel, col("mass") + smoothing)).alias("total_mass"),
        F.max("senders").alias("total_senders"),
    )
    word_stats = weighted_counts.groupBy("word").agg(
        expr("map_from_entries(collect_list(struct(dev_type, mass))) AS masses"),
        expr("sum(senders) AS senders"),
    )
    vocabulary = word_stats.filter(is_sentinel | (col("senders") >= min_senders))
    all_classes = class_totals.agg(collect_list(struct("*"))).scalar()
    word_class_pairs = vocabulary.withColumn("types", all_classes).selectExpr(
        "*", "inline(types)"
    )
    log_likelihood = expr(
        f"ln((ifnull(masses[dev_type], 0) + {smoothing}) / (ifnull(total_mass, 0) + 1))"
    )
    return word_class_pairs.select(
        "word",
        "dev_type",
        when(is_sentinel, ln("total_senders"))
        .otherwise(log_likelihood)
        .alias("weight"),
    )
