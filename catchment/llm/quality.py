"""Document quality filters with adaptive thresholds per language and source.

Two base rules reject documents that are too short or too repetitive. Fixed thresholds do not suit
the other signals: German has long words, and source code has many symbols. Instead, each signal's
distribution is sketched per language and source, and documents that are outliers within their group
are rejected. Thresholds are interquartile range (IQR) fences rather than percentiles, so a clean
source loses no documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    create_map,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from catchment.llm import sketches
from catchment.llm.tables import document_key, staged, join_document_results
from catchment.llm.texts import Texts, Words, map_texts
from catchment.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP_DOCS = 100
SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_METRIC_COLUMNS = (*COUNT_COLUMNS, "n_lines")
_QUARTILES = {"q1": 0.25, "q3": 0.75}


@dataclass(frozen=True)
class QualityRule:
    """An outlier rule for `signal`, a SQL expression over the document metrics.

    The signal may fall up to `reach` IQRs beyond its quartiles. The IQR is floored at `least_range`,
    because some signals are zero for most documents.
    """

    name: str
    signal: str
    least_range: float
    reach: float = 3.0
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", least_range=0.5, two_sided=True),
    QualityRule("symbols", "n_symbols / n_words", least_range=0.025),
    # Smooth these ratios for short texts, where one duplicate line out of three is weak evidence.
    QualityRule("duplicate_lines", "n_dup_lines / (n_lines + 5)", least_range=0.1),
    QualityRule("repeated_words", "n_repeat_words / (n_words + 100)", least_range=0.12),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Evaluate the quality rules for each document.

    Returns `doc_id`, `key`, the `COUNT_COLUMNS`, `base_failed`, `failed_rules` and a `kept` flag per row.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_dup_lines` counts
    non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words in repeated trigrams.

    Null text has no words and is rejected. A null language or source forms its own group. Rows with
    null or duplicate IDs still contribute to the thresholds and are evaluated. Other columns are
    ignored, and empty input produces empty output.
    """
    metrics_df = staged(compute_document_metrics(docs))
    thresholds_df = compute_adaptive_thresholds(
        build_signal_sketches(metrics_df, rules), rules, min_docs
    )
    group_thresholds_df = thresholds_df.groupBy(
        struct("lang", "source").alias("group")
    ).agg(
        map_from_entries(collect_list(struct("rule", struct("low", "high")))).alias(
            "limits"
        )
    )
    joined_df = lookup_join(
        metrics_df.withColumn("group", struct("key.lang", "key.source")),
        group_thresholds_df,
        ["group"],
    )
    failures = [
        when(
            ~expr(rule.signal).between(
                *(col("limits")[rule.name][bound] for bound in ("low", "high"))
            ),
            rule.name,
        )
        for rule in rules
    ]
    failed_rules = array_compact(
        array(*(when(~col("base_failed"), failure) for failure in failures))
    )
    evaluated_df = joined_df.select(
        "key.doc_id",
        "key",
        *COUNT_COLUMNS,
        "base_failed",
        failed_rules.alias("failed_rules"),
    )
    return evaluated_df.withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    )


def keep_good_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    rejected_df = (
        evaluate_quality(docs, rules, min_docs).filter("NOT kept").select("key")
    )
    return join_document_results(
        docs, document_key("lang", "source"), rejected_df, "left_anti"
    ).select("document.*")


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Compute each row's `key`, metrics and `base_failed` flag. This is the only step that reads the text."""
    counts = map_texts(
        _compute_text_metrics,
        ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS),
        "text",
    )
    metrics_df = docs.select(
        document_key("lang", "source").alias("key"), counts.alias("counts")
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return metrics_df.select("key", "counts.*").withColumn(
        "base_failed", expr(base_failed_sql)
    )


def build_signal_sketches(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `rule` from the documents that pass the base rules."""
    signals = array(
        *(
            struct(lit(rule.name).alias("rule"), expr(rule.signal).alias("value"))
            for rule in rules
        )
    )
    values_df = metrics_df.filter("NOT base_failed").select(
        "key.lang", "key.source", inline(signals)
    )
    return sketches.sketch(values_df, ["lang", "source", "rule"], "value")


def compute_adaptive_thresholds(
    sketches_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Compute `low` and `high` thresholds per `lang`, `source` and `rule`. Null means unbounded.

    A group with fewer than `min_docs` documents falls back to the merged sketches for its language,
    or for the whole corpus if the language also has too few documents.
    """
    sketches_df = staged(sketches_df)

    def estimate_quartiles(level: str, *keys: str) -> DataFrame:
        quartiles_df = sketches.estimate_quantiles(
            sketches.merge(sketches_df, keys), keys, _QUARTILES
        )
        return quartiles_df.select(
            struct(*keys).alias("kind"), struct("count", *_QUARTILES).alias(level)
        )

    levels_df = estimate_quartiles("own", "lang", "source", "rule").select(
        "kind.*", "own"
    )
    for level, keys in {"language": ("lang", "rule"), "corpus": ("rule",)}.items():
        levels_df = lookup_join(
            levels_df.withColumn("kind", struct(*keys)),
            estimate_quartiles(level, *keys),
            ["kind"],
        )
    quartiles = expr(
        f"if(own.count >= {min_docs}, own, if(language.count >= {min_docs}, language, corpus))"
    )
    margins = []
    two_sided_rules = [rule.name for rule in rules if rule.two_sided]
    for rule in rules:
        margins += [
            lit(rule.name),
            rule.reach
            * greatest(quartiles["q3"] - quartiles["q1"], lit(rule.least_range)),
        ]
    margin = create_map(*margins)[col("rule")]
    low = when(col("rule").isin(two_sided_rules), quartiles["q1"] - margin)
    return levels_df.select(
        "lang",
        "source",
        "rule",
        low.alias("low"),
        (quartiles["q3"] + margin).alias("high"),
    )


def _compute_text_metrics(texts: Texts) -> pa.Array:
    words = Words(texts)
    lines = Words(texts, separators=b"\n")
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_first_occurrence = np.zeros(len(has_word), bool)
    is_first_occurrence[
        np.unique(
            _factorize_pairs(lines.row_numbers(), lines.encode()[0]), return_index=True
        )[1]
    ] = True
    is_continuation_byte = texts.data & 0xC0 == 0x80
    counts = [
        words.lengths,
        texts.lengths - texts.count(~words.inside | is_continuation_byte),
        texts.count(texts.is_among(SYMBOLS)),
        lines.count(has_word & ~is_first_occurrence),
        words.count(_repeated_trigram_mask(words)),
        lines.count(has_word),
    ]
    return pa.StructArray.from_arrays(counts, names=_METRIC_COLUMNS)


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    codes = words.encode()[0]
    starts = np.flatnonzero(words.room() >= 3)
    prefix_ids = _factorize_pairs(words.row_numbers()[starts], codes[starts])
    trigram_ids = _factorize_pairs(
        prefix_ids, _factorize_pairs(codes[starts + 1], codes[starts + 2])
    )
    mask = np.zeros(len(codes), bool)
    mask[starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)] = True
    return mask


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct (`first`, `second`) pair as a dense integer ID."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
