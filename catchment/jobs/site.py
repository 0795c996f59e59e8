"""Default settings for an example site, shared by several built-in jobs."""

import os
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from catchment.errors import SettingError
from catchment.operators.envelope import wrap_records
from catchment.sources.landing import Landing
from catchment.storage.ledger import get_latest_offsets

# Collector node and source database addresses, from the range reserved for documentation.
COLLECTOR_IP = "192.0.2.11"
DATABASE_IP = "192.0.2.50"

# Last date in the example site's data.
AS_OF = date(2024, 3, 5)

# Messages matching this pattern are tagged as alerts.
ALERT_REGEX = "denied|failed"

# Spark redacts a config value in its logs if the key contains "secret".
KEY_SETTING = "spark.catchment.secretKey"
KEY_VARIABLE = "CATCHMENT_SECRET_KEY"

# The enterprise number reserved for examples by RFC 5612.
EXAMPLE_ENTERPRISE = 32473

wrap_collected = partial(wrap_records, collector=COLLECTOR_IP)
wrap_database_rows = partial(wrap_records, collector=COLLECTOR_IP, origin=DATABASE_IP)


def read_saved_offsets(landing: Landing, job_name: str) -> DataFrame:
    """Read a job's latest committed offsets from the landing area's offset ledger."""
    return get_latest_offsets(landing.read("offset_ledger"), job_name)


def resolve_secret_key(
    spark: SparkSession, explicit_key: str | bytes | None
) -> str | bytes:
    """Resolve the AES key from `explicit_key`, the `KEY_SETTING` config or the `KEY_VARIABLE` env var, in order."""
    key = (
        spark.conf.get(KEY_SETTING, os.environ.get(KEY_VARIABLE))
        if explicit_key is None
        else explicit_key
    )
    if key is None:
        raise SettingError(
            f"the job needs an AES key: set {KEY_SETTING} or the variable {KEY_VARIABLE}"
        )
    return key
