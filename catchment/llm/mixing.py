"""Weighted source mixing, implemented with DataFrame functions only.

Each source is first repeated for as many full epochs as fit in its target size. The remainder is filled by
weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document draws an exponential
key scaled by its quality, and documents are selected in key order until their cumulative size reaches the target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    nanvl,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from catchment.llm.tables import (
    pick_representative_document,
    document_key,
    get_shuffle_partitions,
    staged,
    with_prefix_sum,
    join_document_results,
)
from catchment.llm.texts import WORD_PATTERN
from catchment.operators.joins import lookup_join

_MIN_QUALITY = 1e-6


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Return a `plan_mix` weight column that assigns `weights` round-robin to sources in code point order, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_idx % len(weights))


def weights_by_source(weights: Mapping[str, float]) -> Column:
    """Return a `plan_mix` weight column that looks up each source in `weights`. Unlisted sources are not sampled."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return try_element_at(weight_map, col("source"))


def prose_quality_score(text_col: str = "text") -> Column:
    """Return a score from 0 to 1 that penalizes the fraction of duplicate lines and, more heavily, of digits and markup."""
    lines = split(text_col, "\n")
    noise_ratio = try_divide(
        regexp_count(text_col, lit("[0-9#*$%&|<>]")), length(text_col)
    )
    return size(array_distinct(lines)) / size(lines) * F.pow(1 - noise_ratio, 4)


def plan_mix(
    docs: DataFrame,
    weight: Column,
    total_share: float,
    max_epochs: float,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `key`, `source`, `size`, `source_size`, source `target` and number of `copies`.

    Sizes are word counts. A budget of `total_share` times the corpus size is split across sources by
    `weight`, a column evaluated on the per-source table. Each source is capped at `max_epochs` times its
    size, and the excess is redistributed to the others by weight. Documents are never split, so a source
    misses its target by at most half a document. Sampling keys are hash-based, so a rerun selects the
    same documents. `quality` defaults to `prose_quality_score`.

    Null text has size 0, and a null source is treated as its own source. Null or non-positive quality is
    clamped to a small minimum. Duplicate rows count as separate documents. Other columns are ignored,
    and empty input returns no rows.
    """
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint")
    quality = greatest(
        nanvl(prose_quality_score() if quality is None else quality, lit(0.0)),
        lit(_MIN_QUALITY),
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 12) + 0.5) / 2**52
    stats_df = docs.select(
        document_key("source").alias("key"),
        word_count.alias("size"),
        quality.alias("quality"),
    )
    draws_df = staged(
        stats_df.select("key", "size", (-log(uniform) / col("quality")).alias("draw"))
    )

    # Bucket by log(draw) to limit skew: for any quality distribution, one log unit holds at most 37% of a source.
    bucket = floor(log("draw") * get_shuffle_partitions(docs))
    cumulative_df = with_prefix_sum(
        draws_df, "before", col("size"), col("key.source"), bucket, ["draw", "key"]
    )
    targets_df = compute_source_targets(
        draws_df.select("key.source", "size"), weight, total_share, max_epochs
    )
    targets_df = targets_df.select(
        struct("source").alias("group"), "source_size", "target"
    )
    joined_df = lookup_join(
        cumulative_df.withColumn("group", struct("key.source")), targets_df, ["group"]
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    is_sampled = col("before") + col("size") / 2 < col("target") - epochs * col(
        "source_size"
    )
    copies = epochs + is_sampled.cast("bigint")
    return joined_df.select(
        "key.doc_id",
        "key",
        "key.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def compute_source_targets(
    sizes_df: DataFrame, weight: Column, total_share: float, max_epochs: float
) -> DataFrame:
    """Return `source_size` and `target` for each `source`. The unpartitioned windows process only one row per source.

    Targets are allocated by water-filling: min(cap, level * weight). Assuming that the first k sources to
    saturate are capped never overestimates the level and is exact for some k, so the level is the maximum over k.
    """
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    cap = col("source_size") * float(max_epochs)
    sources_df = sources_df.withColumns(
        {"weight": greatest(weight, lit(0.0)), "cap": cap}
    )
    saturation_window = Window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = total_share * F.sum("source_size").over(
        full_window
    ) - zeroifnull(F.sum("cap").over(preceding_window))
    remaining_weight = F.sum("weight").over(full_window) - zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    levels_df = sources_df.withColumn(
        "level", when(col("weight") > 0, try_divide(remaining_budget, remaining_weight))
    )
    target = least("cap", zeroifnull(F.max("level").over(full_window)) * col("weight"))
    return levels_df.select("source", "source_size", target.alias("target"))


def apply_mix_plan(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate `docs` rows as planned by `plan_mix`. Rows with the same id, text and source share one representative."""
    copies_df = staged(
        plan_df.groupBy("key").agg(
            F.sum("copies").alias("copies"), expr("count(*) > 1 AS is_repeated")
        )
    )
    joined_df = join_document_results(
        docs, document_key("source"), copies_df.filter("copies > 0"), "inner"
    )
    selected_df = joined_df.filter("NOT is_repeated").drop("is_repeated")
    if not copies_df.filter("is_repeated").isEmpty():
        selected_df = selected_df.unionByName(
            joined_df.filter("is_repeated")
            .groupBy("key", "copies")
            .agg(pick_representative_document())
        )
    return selected_df.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )
