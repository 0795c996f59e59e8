"""The offset ledger, which tracks each job's read position per file, table, key or topic partition."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, greatest, lit, max_by

from catchment.operators.joins import lookup_join
from catchment.storage.folders import Folder
from catchment.storage.state_table import StateTable

# The offset or key range that a pass reads from each resource (start exclusive, end inclusive).
# `memo` is source metadata returned with the committed offsets; `note` applies to the current pass only.
PLAN_COLUMNS = {
    "resource_name": "string",
    "from_offset": "bigint",
    "read_offset": "bigint",
    "from_key": "bigint",
    "last_key": "bigint",
    "memo": "string",
    "note": "string",
}
_PLAN_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PLAN_COLUMNS.items()
)
_COMMIT_SCHEMA = (
    f"job_name string, commit_id bigint, saved_at timestamp, {_PLAN_SCHEMA}"
)
_PASS_NAME_GLOB = "[0-9a-f]*"
_COMMIT_VALUE_COLUMNS = ("read_offset", "last_key", "saved_at", "memo")


def get_latest_offsets(saves: DataFrame, job_name: str) -> DataFrame:
    """Return a job's latest commit per resource: resource_name, read_offset, last_key, saved_at and any memo."""
    return (
        saves.filter(col("job_name") == job_name)
        .groupBy("resource_name")
        .agg(*_latest_value_aggregates(saves))
    )


def get_current_ledger(saves: DataFrame) -> DataFrame:
    """Return the latest commit and the number of distinct commits for each job and resource."""
    return saves.groupBy("job_name", "resource_name").agg(
        F.max("commit_id").alias("commit_id"),
        *_latest_value_aggregates(saves),
        count_distinct("commit_id").alias("saves"),
    )


def _latest_value_aggregates(saves: DataFrame) -> list[Column]:
    return [
        max_by(name, "commit_id").alias(name)
        for name in _COMMIT_VALUE_COLUMNS
        if name in saves.columns
    ]


def with_saved_offset(
    df: DataFrame, latest_offsets: DataFrame, resource_col: str
) -> DataFrame:
    """Add `saved_offset` by joining the output of `get_latest_offsets` on `resource_col`, defaulting to 0."""
    offsets = latest_offsets.select(
        col("resource_name").alias(resource_col),
        col("read_offset").alias("saved_offset"),
    )
    return lookup_join(df, offsets, [resource_col]).fillna({"saved_offset": 0})


def build_key_plan(resource_stats: DataFrame, latest_offsets: DataFrame) -> DataFrame:
    """Plan reads from the last committed key to the max key. `resource_stats` holds name, row count and max key."""
    start_keys = latest_offsets.selectExpr("resource_name", "last_key AS from_key")
    plan = lookup_join(
        resource_stats.toDF("resource_name", "read_offset", "top_key"),
        start_keys,
        ["resource_name"],
    )
    return plan.withColumn("last_key", greatest("top_key", "from_key"))


def build_count_plan(
    df: DataFrame, resource_col: str, latest_offsets: DataFrame
) -> DataFrame:
    """Plan reads from each resource's committed offset to its row count. Offsets never decrease."""
    counts = df.groupBy(col(resource_col).alias("resource_name")).count()
    return with_saved_offset(counts, latest_offsets, "resource_name").selectExpr(
        "resource_name",
        "saved_offset AS from_offset",
        "greatest(count, saved_offset) AS read_offset",
    )


@dataclass(frozen=True)
class PendingPass:
    """A pass whose read plan is persisted but whose offsets are not yet committed."""

    name: str
    folder: Folder

    @property
    def plan(self) -> DataFrame:
        return self.folder.spark.read.schema(_PLAN_SCHEMA).parquet(self.folder.path)


class OffsetLedger:
    """A persistent history of offset commits, optionally initialized from an existing history (`seed`).

    Each pass persists its read plan before writing to the sinks and commits it afterwards. An interrupted
    pass is retried with the same plan and name, so sinks can detect data they have already written, and
    any new source data is deferred to the next pass. Unless `keep_history` is set, superseded commits
    are dropped during periodic compaction.
    """

    def __init__(
        self, folder: Folder, seed: DataFrame | None = None, keep_history: bool = False
    ):
        self.folder = folder
        self._table = StateTable(
            folder,
            _COMMIT_SCHEMA,
            _keep_all_commits,
            seed,
            _keep_all_commits if keep_history else _keep_latest_commits,
        )

    def saves(self) -> DataFrame:
        return self._table.read()

    def latest(self, job_name: str) -> DataFrame:
        return get_latest_offsets(self.saves(), job_name)

    def current(self) -> DataFrame:
        return get_current_ledger(self.saves().drop("memo"))

    def upsert(self, saves: DataFrame, batch_id: str) -> None:
        """Add commits that already have a job_name and commit_id. They may be out of order or duplicated."""
        self._table.merge(saves, batch_id)

    def save(self, job_name: str, offsets: DataFrame, batch_id: str) -> None:
        """Commit (resource_name, read_offset) rows as the job's latest offsets."""
        self._table.merge(
            self._as_saves(job_name, offsets, datetime.now(UTC)), batch_id
        )

    def has_open_pass(self, job_name: str) -> bool:
        return bool(self._passes(job_name).names(_PASS_NAME_GLOB))

    def next_commit(self) -> Column:
        """Return the next commit ID. If the ledger holds only one job's passes, this is also the pass number."""
        return self.saves().selectExpr("ifnull(max(commit_id), 0) + 1").scalar()

    def is_up_to_date(
        self, job_name: str, build_plan: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Return whether the job has no pending pass and a new pass would not change any offset, key or memo."""
        if self.has_open_pass(job_name):
            return False
        latest_offsets = self.latest(job_name)
        position_cols = ["resource_name", "read_offset", "last_key", "memo"]
        planned_offsets = self._as_saves(
            job_name, build_plan(latest_offsets), datetime.now(UTC)
        )
        return (
            planned_offsets.select(position_cols)
            .subtract(latest_offsets.select(position_cols))
            .isEmpty()
        )

    def begin(
        self, job_name: str, build_plan: Callable[[DataFrame], DataFrame]
    ) -> PendingPass:
        """Return the job's pending pass, or plan a new one with `build_plan(latest_offsets)`."""
        pending_dir = self._passes(job_name)
        pass_name = next(iter(pending_dir.names(_PASS_NAME_GLOB)), uuid4().hex)
        started_at = datetime.now(UTC)

        def write_plan(path: str) -> None:
            self._as_saves(
                job_name, build_plan(self.latest(job_name)), started_at
            ).write.parquet(path)

        return PendingPass(pass_name, pending_dir.write_once(pass_name, write_plan))

    def commit(self, pending_pass: PendingPass) -> None:
        self._table.adopt(pending_pass.folder, pending_pass.name)

    def clear(self, jobs: DataFrame) -> None:
        """Delete the offsets of every job_name in `jobs`, leaving other jobs unchanged."""
        self._table.rewrite(
            lambda saves: lookup_join(
                saves, jobs.select("job_name"), ["job_name"], "left_anti"
            )
        )

    def _passes(self, job_name: str) -> Folder:
        return self.folder / f"_open/{quote(job_name, safe='')}"

    def _as_saves(
        self, job_name: str, offsets: DataFrame, saved_at: datetime
    ) -> DataFrame:
        input_cols = set(offsets.columns)
        return offsets.select(
            lit(job_name).alias("job_name"),
            self.next_commit().alias("commit_id"),
            lit(saved_at).alias("saved_at"),
            *(
                expr(
                    f"cast({name if name in input_cols else 'NULL'} AS {data_type}) AS {name}"
                )
                for name, data_type in PLAN_COLUMNS.items()
            ),
        )


def _keep_all_commits(saves: DataFrame) -> DataFrame:
    return saves


def _keep_latest_commits(saves: DataFrame) -> DataFrame:
    return get_current_ledger(saves).drop("saves")
