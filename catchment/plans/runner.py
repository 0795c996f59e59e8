"""Build and run jobs from their JSON configurations."""

import json
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field, replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession

from catchment.errors import SettingError
from catchment.plans.config import JobConfig, SiteConfig, StageContext
from catchment.plans.job import Job
from catchment.plans.registry import Registry
from catchment.plans.validation import validate_configs
from catchment.session import in_parallel, create_local_df
from catchment.sinks.base import Counts
from catchment.storage.folders import Folder
from catchment.storage.run_log import RunLog


@dataclass(frozen=True)
class Runner:
    """Builds and runs jobs, each in a subfolder of `folder` named after the job.

    `data_dir` is the landing area, and `saves` is an existing offset ledger for the jobs to resume from.
    """

    folder: Folder
    data_dir: str | None = None
    registry: Registry = field(default_factory=Registry)
    saves: DataFrame | None = None
    site: SiteConfig = SiteConfig()

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def run(
        self, config: str | Mapping, continuous: bool = False, resubmit: bool = False
    ) -> Counts:
        """Validate a configuration and run its job, either once or every `batch_interval` seconds until stopped.

        Rerunning a job resumes it. With `resubmit`, its ledger is cleared first unless the configuration
        sets `isclean` to false. A configuration that sets `isstopped` is validated but not run.
        """
        job_config = self.check(config)
        if job_config.is_stopped:
            return Counts()
        job = self.build(job_config)
        if resubmit and job_config.is_clean:
            job.ledger.clear(
                create_local_df(self.spark, [(job.name,)], "job_name string")
            )
        return job.run(job_config.limits["batch_interval"] if continuous else None)

    def check(self, config: str | Mapping) -> JobConfig:
        config_json = config if isinstance(config, str) else json.dumps(config)
        config_df = create_local_df(self.spark, [(config_json,)], "config_json string")
        verdict = validate_configs(config_df, self.registry).first().verdict
        if verdict != "ok":
            raise SettingError(f"the configuration cannot be run: {verdict}")
        return JobConfig.from_json(config_json)

    def build(self, config: JobConfig) -> Job:
        folder = self.job_folder(config.name)

        def build_context(stage_path: str) -> StageContext:
            return StageContext(
                self.spark, folder / stage_path, self.data_dir, config, self.site
            )

        source = self.registry.readers.build(config.reader, build_context("reader"))
        stages = [self.registry.parsers.build(config.parser, build_context("parser"))]
        for index, settings in enumerate(config.transforms):
            stages.append(
                self.registry.transforms.build(
                    settings, build_context(f"transforms/{index}")
                )
            )
        sinks = []
        for index, settings in enumerate(config.senders):
            sinks.append(
                self.registry.senders.build(
                    settings, build_context(f"senders/{index}-{settings.type}")
                )
            )
            sinks[-1].kind = settings.type
        return Job(config.name, folder, source, sinks, stages, self.saves)

    def run_all(
        self,
        configs: DataFrame,
        customise_job: Callable[[Job, JobConfig], None] = lambda *_: None,
    ) -> list[str]:
        """Run the jobs in `configs` in parallel, calling `customise_job` on each before it starts.

        Invalid or failed jobs record the failure in their run logs without affecting the others. Returns their names.
        """

        def build_job(row: Row) -> Job:
            try:
                if row.verdict != "ok":
                    raise SettingError(
                        f"the configuration cannot be run: {row.verdict}"
                    )
                config = replace(
                    JobConfig.from_json(row.config_json), name=row.job_name
                )
                customise_job(job := self.build(config), config)
                return job
            except Exception:
                with RunLog(
                    self.job_folder(row.job_name) / "runs", row.job_name
                ).closing("failure"):
                    raise

        def run_and_check_failed(row: Row) -> bool:
            with suppress(Exception):
                build_job(row).run()
                return False
            return True

        config_rows = (
            validate_configs(configs, self.registry)
            .select("job_name", "config_json", "verdict")
            .collect()
        )
        failure_flags = in_parallel(
            self.spark, [partial(run_and_check_failed, row) for row in config_rows]
        )
        return [
            row.job_name
            for row, has_failed in zip(config_rows, failure_flags)
            if has_failed
        ]

    def job_folder(self, name: str) -> Folder:
        return self.folder / f"job-{quote(name, safe='')}"

    def reports(self) -> DataFrame:
        """Return the run logs of all jobs under `folder`."""
        return RunLog.read_all(
            self.spark,
            [(self.folder / name).path for name in self.folder.names("job-*/runs")],
        )
