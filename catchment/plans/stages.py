"""Factories that create the built-in parser and transforms from their settings."""

from functools import partial

from catchment.formats.avro import compile_schema
from catchment.operators.envelope import ENVELOPE_FIELDS, add_labels, wrap_records
from catchment.operators.masking import mask_fields
from catchment.operators.payloads import decode_avro
from catchment.operators.transforms import (
    DEVICE_DETAIL_COLUMNS,
    Stage,
    add_device_details,
    discard_matches,
    label,
    parse_labels,
    tag_matches,
)
from catchment.plans.config import Settings, StageContext
from catchment.session import create_local_df


def _build_raw_parser(settings: Settings, context: StageContext) -> Stage:
    labels = parse_labels(settings.list("labels"))
    add_envelope = partial(
        wrap_records,
        prefix=settings.get("internal_key_prefix", "prefix", default="").strip(),
        fields=[name for name in ENVELOPE_FIELDS if settings.get(name, default=True)],
        collector=context.config.collector,
        origin=context.config.reader.get(
            "ip", "server", "server_addr", "host", default=context.config.collector
        ),
    )
    return lambda records: add_labels(add_envelope(records), labels)


def _build_expmatch_transform(settings: Settings, context: StageContext) -> Stage:
    transform = discard_matches if settings.get("isdiscard") else tag_matches
    return partial(
        transform,
        regex=settings.get("expmatch", default=""),
        negate=bool(settings.get("isnegate")),
    )


def _build_label_transform(settings: Settings, context: StageContext) -> Stage:
    return partial(
        label,
        key=settings.get("key", default=""),
        value=str(settings.get("value", default="")),
    )


def _build_datamask_transform(settings: Settings, context: StageContext) -> Stage:
    return partial(
        mask_fields, fields=settings.list("keys"), key=settings.require("signkey")
    )


def _build_vendor_transform(settings: Settings, context: StageContext) -> Stage:
    """Build a device enrichment stage from inline `vendorInfo`, falling back to the landing area's `devices` table."""
    if not (entries := settings.list("vendorinfo")):
        return lambda records: add_device_details(
            records, context.landing.read("devices")
        )
    columns = ("eqpt_ip", *DEVICE_DETAIL_COLUMNS)
    rows = [(index, *map(entry.get, columns)) for index, entry in enumerate(entries)]
    schema = ", ".join(["entry_no bigint", *(f"{name} string" for name in columns)])
    return partial(
        add_device_details, devices=create_local_df(context.spark, rows, schema)
    )


def _build_avro_transform(settings: Settings, context: StageContext) -> Stage:
    schema = settings.require("schema")
    compile_schema(schema)
    return partial(decode_avro, schema_json=schema)


PARSERS = {"raw": _build_raw_parser}
TRANSFORMS = {
    "expmatch": _build_expmatch_transform,
    "label": _build_label_transform,
    "datamask": _build_datamask_transform,
    "vendor": _build_vendor_transform,
    "avro": _build_avro_transform,
}
