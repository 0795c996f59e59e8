"""Jobs driven by the configurations in `job_configs` and `pull_configs`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from catchment.jobs.site import AS_OF
from catchment.operators.envelope import filter_valid_records, wrap_records
from catchment.operators.framing import frame_datagrams
from catchment.operators.portions import split_loads
from catchment.operators.transforms import Stage, apply_stages
from catchment.plans.config import JobConfig, Settings, SiteConfig, StageContext
from catchment.plans.job import Job
from catchment.plans.journal import DATAGRAM_ENTRY_SCHEMA, PULLED_ENTRY_SCHEMA, Journal
from catchment.plans.registry import Registry
from catchment.plans.runner import Runner
from catchment.plans.validation import (
    filter_active_configs,
    get_jobs_to_reset,
    validate_configs,
)
from catchment.session import ensure_parallelism
from catchment.sources.inboxes import Inboxes
from catchment.sources.landing import Landing
from catchment.storage.folders import job_folder
from catchment.storage.ledger import OffsetLedger

# Four dot-separated numbers. A match only starts at a number's first digit, which keeps the search linear.
_IPV4_PATTERN = r"\d(?<!\d\d)\d*+(?:\.\d++){3}"

ADDRESS_MASKING_CHAIN = (
    {"type": "expmatch", "expmatch": r"198\.18\."},
    {"type": "hide_addresses", "replacement": "x.x.x.x"},
    {"type": "expmatch", "expmatch": r"src=x\.x\.x\.x dst=", "isdiscard": True},
)


def job_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every submitted configuration and apply its defaults before any data is read."""
    return validate_configs(Landing(spark, data_dir).read("job_configs")).drop(
        "config_json"
    )


def configured_jobs_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all active socket jobs concurrently, each applying its own transforms and writing to all of its sinks.

    Every job also writes to a shared journal. Returns the journal entries: each delivered message with
    its tag and labels. An invalid or failed job is reported in its run log and does not affect the others.
    """
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "configured_jobs_run", work_dir)
    inboxes = Inboxes(folder / "inboxes")
    journal = Journal(folder / "journal", DATAGRAM_ENTRY_SCHEMA)
    inboxes.fill(landing)
    runner = Runner(folder, data_dir, site=SiteConfig(inboxes=inboxes))
    socket_configs = filter_active_configs(landing.read("job_configs"), ["socket"])
    runner.run_all(socket_configs, lambda job, _: journal.follow_datagrams(job))
    return journal.entries()


def configured_pull_jobs_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: date = AS_OF
) -> DataFrame:
    """Run all active file, table and store jobs in `pull_configs` concurrently until no input is pending.

    Each job resumes from the landed offset ledger, commits to its own copy and also writes to a shared journal.
    Returns the journal entries: each record's origin, its delivered text or fields, and its tag and labels.
    """
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "configured_pull_jobs_run", work_dir)
    journal = Journal(folder / "journal", PULLED_ENTRY_SCHEMA)

    def attach_journal(job: Job, config: JobConfig) -> None:
        mask_steps = [step for step in config.transforms if step.type == "datamask"]
        journal.follow_pulled(
            job, [name for step in mask_steps for name in step.list("keys")]
        )

    site = SiteConfig(files_are_landed=True, today=lambda: as_of)
    runner = Runner(folder, data_dir, saves=landing.read("offset_ledger"), site=site)
    runner.run_all(filter_active_configs(landing.read("pull_configs")), attach_journal)
    return journal.entries()


def custom_stage_job(
    spark: SparkSession, data_dir: str, *, chain: Sequence[dict] = ADDRESS_MASKING_CHAIN
) -> DataFrame:
    """Run a configured chain of transforms that includes the user-defined stage `hide_addresses`."""
    registry = Registry()
    registry.transforms.register("hide_addresses", _build_address_masking_stage)
    context = StageContext(spark, job_folder(spark, "custom_stage_job"), data_dir)
    stages = [
        registry.transforms.build(Settings(settings), context) for settings in chain
    ]
    records = wrap_records(
        frame_datagrams(
            ensure_parallelism(Landing(spark, data_dir).read("socket_messages"))
        )
    )
    return filter_valid_records(apply_stages(records, stages)).select(
        "msg_id", "message", "expmatch"
    )


def _build_address_masking_stage(settings: Settings, context: StageContext) -> Stage:
    masked_message = regexp_replace(
        "message", _IPV4_PATTERN, settings.require("replacement")
    )
    return lambda records: records.withColumn("message", masked_message)


def ledger_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, commits: int = 3
) -> DataFrame:
    """Upsert all offset commits into a persisted ledger, then clear the offsets of jobs resubmitted as clean.

    Returns the latest commit for each remaining resource.
    """
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "ledger_upsert", work_dir)
    ledger = OffsetLedger(folder / "ledger", keep_history=True)
    for offsets, batch_id in split_loads(
        landing.loads("offset_ledger", folder), "commit_id", commits
    ):
        ledger.upsert(offsets, batch_id)
    ledger.clear(get_jobs_to_reset(landing.read("job_configs")))
    return ledger.current()
