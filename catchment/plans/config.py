"""Job configurations: a reader, a parser, ordered transforms and senders, each with its settings."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from catchment.errors import SettingError
from catchment.operators.envelope import MAX_RECORD_BYTES
from catchment.sources.dated import utc_today
from catchment.sources.inboxes import Inboxes
from catchment.sources.landing import Landing
from catchment.storage.folders import Folder

# Configurable limits and their defaults. All limits must be non-zero.
LIMITS = {
    "maxprocs": 8,
    "batch_len": 1000,
    "batch_size": 100 * 1024 * 1024,
    "batch_interval": 5,
    "max_colldata_size": MAX_RECORD_BYTES,
}


class Settings:
    """Settings for a single stage. Config keys are case-insensitive and may have a '<type>_' prefix."""

    def __init__(self, values: Mapping[str, Any]):
        self.type = values.get("type")
        prefix = f"{self.type}_".lower()
        self._values = {
            key.lower().removeprefix(prefix): value for key, value in values.items()
        }

    def __repr__(self) -> str:
        return f"Settings({self.type!r}, keys={sorted(self._values)})"

    def get(self, *names: str, default: Any = None) -> Any:
        """Return the first named setting that is neither None nor an empty string, falling back to `default`."""
        candidates = (self._values.get(name) for name in names)
        return next((value for value in candidates if value not in (None, "")), default)

    def require(self, *names: str) -> Any:
        value = self.get(*names)
        if value is None:
            raise SettingError(
                f"a stage of type {self.type!r} needs the setting {names[0]!r}"
            )
        return value

    def list(self, *names: str) -> list:
        """Return a setting as a list, parsing JSON array strings and comma-separated strings."""
        value = self.get(*names, default=[])
        if isinstance(value, str):
            return (
                json.loads(value)
                if value.lstrip().startswith("[")
                else [part.strip() for part in value.split(",")]
            )
        return list(value)


@dataclass(frozen=True)
class JobConfig:
    """A validated job configuration with defaults applied."""

    name: str
    reader: Settings
    parser: Settings
    transforms: tuple[Settings, ...]
    senders: tuple[Settings, ...]
    collector: str | None
    is_stopped: bool
    is_clean: bool
    limits: Mapping[str, int]

    @classmethod
    def from_json(cls, text: str) -> "JobConfig":
        raw_config = {
            key: value for key, value in json.loads(text).items() if value is not None
        }
        return cls(
            name=raw_config["name"],
            reader=Settings(raw_config["reader"]),
            parser=Settings(raw_config["parser"]),
            transforms=tuple(map(Settings, raw_config.get("transforms", []))),
            senders=tuple(map(Settings, raw_config["senders"])),
            collector=next(iter(raw_config.get("ip", [])), None),
            is_stopped=raw_config.get("isstopped") is True,
            is_clean=raw_config.get("isclean") is not False,
            limits={
                key: raw_config.get(key, default) for key, default in LIMITS.items()
            },
        )


@dataclass(frozen=True)
class SiteConfig:
    """Configuration shared by all of a runner's jobs.

    With `files_are_landed`, a reader's directory refers to a folder in the `landed_files` table. `inboxes`
    stores datagrams separately for each job, and `today` determines which dated tables are complete.
    """

    files_are_landed: bool = False
    inboxes: Inboxes | None = None
    today: Callable[[], date] = utc_today


@dataclass(frozen=True)
class StageContext:
    """Dependencies available to a stage factory. `folder` is private to the stage.

    `config` is None for transforms that are built outside a job.
    """

    spark: SparkSession
    folder: Folder
    data_dir: str | None = None
    config: JobConfig | None = None
    site: SiteConfig = SiteConfig()

    @property
    def landing(self) -> Landing:
        if self.data_dir is None:
            raise SettingError(
                "the stage reads from the landing area, but none was given"
            )
        return Landing(self.spark, self.data_dir)
