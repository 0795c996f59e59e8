"""Validate and inspect a DataFrame of job configurations (job_name, config_json)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, array_size, expr, isnull, lit, when

from catchment.functions.cipher import KEY_SIZES
from catchment.functions.columns import prevent_inlining
from catchment.functions.json_text import parse_json_object
from catchment.plans.config import LIMITS
from catchment.plans.registry import Registry

_REQUIRED_SECTIONS = ("name", "reader", "parser", "senders")
_SECTIONS = (*_REQUIRED_SECTIONS, "ip", "transforms", "isstopped", "isclean", *LIMITS)


def validate_configs(configs: DataFrame, registry: Registry | None = None) -> DataFrame:
    """Add a `verdict` column with the first validation error or 'ok', plus limits and stage counts for valid rows.

    The error codes are 'not_json', 'incomplete', 'bad_reader', 'bad_parser', 'bad_transform' and 'bad_sender'.
    Regexes are validated with the Java regex engine, since that is what runs them.
    """
    registry = registry or Registry()
    incomplete_conditions = [
        *(
            f"""ifnull(to_json(config.{name}), 'null') IN ('null', '""', '{{}}', '[]')"""
            for name in _REQUIRED_SECTIONS
        ),
        "to_json(config.ip) = '[]'",
        *(f"to_json(config.{name}) = '0'" for name in LIMITS),
    ]
    invalid_settings_sql = f"""exists(transforms, t -> CASE try_variant_get(t, '$.type', 'string')
        WHEN 'expmatch' THEN try_reflect(
            'java.util.regex.Pattern', 'compile', ifnull(try_variant_get(t, '$.expmatch', 'string'), '')) IS NULL
        WHEN 'datamask' THEN ifnull(array_size(try_variant_get(t, '$.keys', 'array<variant>')), 0) = 0
            OR ifnull(octet_length(try_variant_get(t, '$.signkey', 'string')), 0) NOT IN {KEY_SIZES}
        ELSE false END)"""
    parsed_df = _parse_configs(configs).selectExpr(
        "*",
        f"if(ifnull(to_json(config.transforms), 'null') = 'null', array(), {_stages_sql('transforms')}) AS transforms",
        f"{_stages_sql('senders')} AS senders",
    )
    verdict = (
        when(isnull("config"), "not_json")
        .when(expr(" OR ".join(incomplete_conditions)), "incomplete")
        .when(
            _has_unknown_stage_type("array(config.reader)", registry.readers.names),
            "bad_reader",
        )
        .when(
            _has_unknown_stage_type("array(config.parser)", registry.parsers.names),
            "bad_parser",
        )
        .when(
            _has_unknown_stage_type("transforms", registry.transforms.names)
            | expr(invalid_settings_sql),
            "bad_transform",
        )
        .when(_has_unknown_stage_type("senders", registry.senders.names), "bad_sender")
        .otherwise("ok")
    )
    detail_exprs = {
        **{
            name: f"ifnull(try_variant_get(config.{name}, '$', 'int'), {LIMITS[name]})"
            for name in ("maxprocs", "batch_len", "batch_interval")
        },
        "transform_count": "size(transforms)",
        "sender_count": "size(senders)",
    }
    return parsed_df.withColumn("verdict", verdict).selectExpr(
        *configs.columns,
        "verdict",
        *(
            f"if(verdict = 'ok', {sql}, NULL) AS {name}"
            for name, sql in detail_exprs.items()
        ),
    )


def filter_active_configs(
    configs: DataFrame, reader_types: Sequence[str] | None = None
) -> DataFrame:
    """Return the configurations that are not stopped, optionally filtered by `reader_types`."""
    active_df = _parse_configs(configs).filter(
        "NOT to_json(config.isstopped) <=> 'true'"
    )
    if reader_types is not None:
        active_df = active_df.filter(
            expr("try_variant_get(config.reader, '$.type', 'string')").isin(
                list(reader_types)
            )
        )
    return active_df.drop("config")


def get_jobs_to_reset(configs: DataFrame) -> DataFrame:
    """Return the `job_name` of each parseable configuration that requests a reset (`isclean`, true by default)."""
    return (
        _parse_configs(configs)
        .filter("config IS NOT NULL AND NOT to_json(config.isclean) <=> 'false'")
        .select("job_name")
    )


def get_sender_types(configs: DataFrame) -> DataFrame:
    """Return each `job_name` with its sender `types`, including duplicates, or null if they cannot be parsed."""
    return _parse_configs(configs).selectExpr(
        "job_name", f"{_stage_types_sql(_stages_sql('senders'))} AS types"
    )


def _parse_configs(configs: DataFrame) -> DataFrame:
    fields = ", ".join(f"{name}: variant" for name in _SECTIONS)
    return configs.withColumn(
        "config", prevent_inlining(parse_json_object("config_json", fields))
    )


def _stages_sql(section: str) -> str:
    return f"try_variant_get(config.{section}, '$', 'array<variant>')"


def _stage_types_sql(stages_expr: str) -> str:
    return (
        f"transform({stages_expr}, stage -> try_variant_get(stage, '$.type', 'string'))"
    )


def _has_unknown_stage_type(stages_expr: str, known_types: list[str]) -> Column:
    """Check for stage types not in `known_types`. Also true if the stage list is null or a stage has no type."""
    unknown_types = array_except(expr(_stage_types_sql(stages_expr)), lit(known_types))
    return ~array_size(unknown_types).eqNullSafe(0)
