"""Forecast each job's hourly input volume from its history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, pmod, try_divide, unix_seconds

from catchment.functions.times import HOUR_SECONDS
from catchment.operators.joins import lookup_join
from catchment.storage.folders import materialize

# The record count at which a job's own daily seasonality and the global seasonality get equal weight.
_SEASONALITY_PRIOR_WEIGHT = 2000


def forecast_last_day(records: DataFrame) -> DataFrame:
    """Return hourly `actual` and `expected` counts on the last day in `records`, for each job with earlier data.

    A job's baseline for each hour of the day is a trimmed mean over the earlier days. Dropping the highest
    and lowest count keeps a spike or an outage from skewing it. The daily total is distributed over the
    hours by blending the job's seasonality with the global one, which stabilises low-volume jobs, then
    scaled by a weekday/weekend factor. The last day is held out from training.
    """
    epoch_hour = floor(unix_seconds("received_at") / HOUR_SECONDS)
    counts = materialize(
        records.groupBy(
            "job_name",
            floor(epoch_hour / 24).alias("day"),
            pmod(epoch_hour, lit(24)).alias("hour"),
        ).count()
    )
    first_day, test_day = counts.selectExpr(
        "ifnull(min(day), 0)", "ifnull(max(day), 0)"
    ).first()
    num_days = max(test_day - first_day, 1)
    num_same_type_days = sum(
        _is_weekend(day) == _is_weekend(test_day) for day in range(first_day, test_day)
    )

    training = counts.filter(f"day < {test_day}")
    job_hour_grid = (
        training.select("job_name")
        .distinct()
        .selectExpr("job_name", "explode(sequence(0L, 23L)) AS hour", "true AS wanted")
    )
    train_count = f"if(day < {test_day}, count, NULL)"
    trimmed_mean = f"(sum({train_count}) - max({train_count}) - if(count({train_count}) < {num_days}, 0, min({train_count}))) / {num_days - 2}"
    job_baselines = (
        job_hour_grid.unionByName(counts, allowMissingColumns=True)
        .groupBy("job_name", "hour")
        .agg(
            expr(
                f"ifnull({trimmed_mean if num_days > 3 else f'sum({train_count}) / {num_days}'}, 0) AS usual"
            ),
            expr(f"sum(if(day = {test_day}, count, 0)) AS actual"),
            expr("bool_or(wanted) AS wanted"),
        )
        .filter("wanted")
    )
    global_baseline = job_baselines.groupBy("hour").agg(expr("sum(usual) AS overall"))
    job_window = Window.partitionBy("job_name")
    hourly_shares = lookup_join(job_baselines, global_baseline, ["hour"]).withColumns(
        {
            "daily": F.sum("usual").over(job_window),
            "share": try_divide("overall", F.sum("overall").over(job_window)),
        }
    )
    job_weight = (
        f"daily * {num_days} / (daily * {num_days} + {_SEASONALITY_PRIOR_WEIGHT})"
    )
    forecast = expr(
        f"{job_weight} * usual + (1 - {job_weight}) * daily * ifnull(share, 0)"
    )
    if num_same_type_days > 1:
        is_same_day_type = f"(pmod(day + 3, 7) >= 5) = {_is_weekend(test_day)}"
        forecast *= training.selectExpr(
            f"sum(if({is_same_day_type}, count, 0)) / sum(count) * {num_days} / {num_same_type_days}"
        ).scalar()
    hour_start = expr(f"timestamp_seconds(({test_day} * 24L + hour) * {HOUR_SECONDS})")
    return hourly_shares.select(
        "job_name", hour_start.alias("hour_start"), "actual", forecast.alias("expected")
    )


def _is_weekend(epoch_day: int) -> bool:
    """Return whether `epoch_day` is a Saturday or Sunday. Day 0 (1970-01-01) was a Thursday."""
    return (epoch_day + 3) % 7 >= 5
