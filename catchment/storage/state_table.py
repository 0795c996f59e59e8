"""A keyed Parquet table that is updated incrementally in batches."""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, count, dropwhile, islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from catchment.errors import SettingError
from catchment.storage.folders import Folder

# Maximum number of increments to merge on read before they are compacted into a snapshot.
INCREMENTS_PER_SNAPSHOT = 16

# Commits are grouped into numbered bucket directories of this size, which bounds the listing cost of opening a table.
COMMITS_PER_SHELF = 100


class _Commit(NamedTuple):
    number: str
    kind: str
    portion: str

    @property
    def shelf(self) -> int:
        return int(self.number) // COMMITS_PER_SHELF

    @property
    def name(self) -> str:
        return f"{_bucket_name(self.shelf)}/{'-'.join(self)}"


class StateTable:
    """A merge-on-read table of counters, replicas or offsets, stored as a snapshot plus later increments.

    `combine` reduces rows to one per key. It must preserve the schema and return the same result regardless
    of how the rows were batched. The cost of a merge then depends on the batch, not on the table or its history.
    Each commit is a single atomic rename, so an interrupted commit leaves the previous state readable.
    `seed` is the initial state and is never modified. `tidy` can prune rows whenever they are compacted
    into a snapshot. Concurrent writers are not supported.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        seed: DataFrame | None = None,
        tidy: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.folder = folder
        self.schema = schema
        self.combine = combine
        self.seed = seed
        self.tidy = tidy

    def has(self, batch_id: str) -> bool:
        if any(commit.portion == batch_id for commit in self._recent):
            return True
        return self._full_shelves > 0 and self._receipt(batch_id).exists()

    def is_empty(self, before: str | None = None) -> bool:
        """Return whether the table has no seed and no commits, optionally counting only those prior to batch `before`."""
        return self.seed is None and next(self._newest_first(before), None) is None

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current state, or the state just before batch `before` was merged."""
        live_commits = _get_live_commits(self._newest_first(before))
        paths = [f"{self.folder.path}/{commit.name}" for commit in live_commits]
        df = self.folder.spark.read.schema(self.schema).parquet(*paths)
        if live_commits and live_commits[-1].kind == "snapshot":
            return df
        if self.seed is not None and not (
            live_commits and live_commits[0].kind == "snapshot"
        ):
            df = df.unionByName(self.seed, allowMissingColumns=True)
        return self.combine(df)

    def merge(self, df: DataFrame, batch_id: str) -> None:
        """Merge `df` into the table. This is a no-op if `batch_id` has already been merged."""
        if not self.has(batch_id):
            self._commit("increment", batch_id, self.combine(df).write.parquet)

    def adopt(self, staging_dir: Folder, batch_id: str) -> None:
        """Commit existing Parquet data as an increment by moving its folder into the table."""
        commit = self._prepare("increment", batch_id)
        staging_dir.move_to(self.folder / commit.name)
        self._record(commit)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the table contents with `transform(df)`, for example to expire rows."""
        self._commit("snapshot", "rewrite", transform(self.read()).write.parquet)

    def superseded(self) -> list[str]:
        """List obsolete commit folders. Retention may empty them, but their names must remain to mark merged batches."""
        older_commits = list(islice(self._newest_first(), 2, None))
        return [
            f"{self.folder.path}/{commit.name}"
            for commit in older_commits[len(_get_live_commits(iter(older_commits))) :]
        ]

    @cached_property
    def _recent(self) -> list[_Commit]:
        """The commits in the latest bucket, located by exponential search to avoid listing the other buckets."""

        def is_missing(bucket: int) -> bool:
            return not (self.folder / _bucket_name(bucket)).exists()

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        num_buckets = bisect_left(range(upper_bound), True, lo=1, key=is_missing)
        # An interrupted commit may have left the last bucket empty.
        commits = next(
            filter(None, map(self._commits_on, reversed(range(num_buckets)))), []
        )
        # Treating a table in the legacy layout as empty would make its job redeliver all data.
        if not commits and self.folder.names("[0-9]*-{increment,snapshot}-*"):
            raise SettingError(
                f"{self.folder.path} holds state in an older layout that cannot be resumed"
            )
        return commits

    @property
    def _full_shelves(self) -> int:
        return self._recent[0].shelf if self._recent else 0

    def _commits_on(self, bucket: int) -> list[_Commit]:
        return [
            _Commit(*name.split("-", 2))
            for name in (self.folder / _bucket_name(bucket)).names("[0-9]*")
        ]

    def _newest_first(self, before: str | None = None) -> Iterator[_Commit]:
        """Iterate over all commits, or those prior to batch `before`, newest first. Full buckets are listed lazily."""
        buckets = chain(
            [self._recent], map(self._commits_on, reversed(range(self._full_shelves)))
        )
        commits = chain.from_iterable(map(reversed, buckets))
        if before is None or not self.has(before):
            return commits
        return islice(
            dropwhile(lambda commit: commit.portion != before, commits), 1, None
        )

    def _receipt(self, batch_id: str) -> Folder:
        return self.folder / f"_merged/{batch_id}"

    def _prepare(self, kind: str, batch_id: str) -> _Commit:
        """Build the next commit. If it starts a new bucket, first write a marker for each batch in the full one."""
        commit_number = int(self._recent[-1].number) + 1 if self._recent else 0
        commit = _Commit(f"{commit_number:010d}", kind, batch_id)
        if commit.shelf > self._full_shelves:
            for previous in self._recent:
                self._receipt(previous.portion).create()
        return commit

    def _commit(
        self, kind: str, batch_id: str, write_fn: Callable[[str], None]
    ) -> None:
        commit = self._prepare(kind, batch_id)
        self.folder.write_once(commit.name, write_fn)
        self._record(commit)

    def _record(self, commit: _Commit) -> None:
        self._recent = [
            *(previous for previous in self._recent if previous.shelf == commit.shelf),
            commit,
        ]
        if len(_get_live_commits(self._newest_first())) > INCREMENTS_PER_SNAPSHOT:
            self.rewrite(self.tidy)


def _bucket_name(bucket: int) -> str:
    return f"shelf-{bucket:08d}"


def _get_live_commits(commits_newest_first: Iterator[_Commit]) -> list[_Commit]:
    """Return the latest snapshot and all later commits, oldest first."""
    live_commits = []
    for commit in commits_newest_first:
        live_commits.insert(0, commit)
        if commit.kind == "snapshot":
            break
    return live_commits
