"""Tail log files that may be appended to, truncated, replaced, rotated or deleted between batches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    regexp_replace,
    to_json,
    when,
    zeroifnull,
)

from catchment.functions.json_text import JSON_OPTIONS
from catchment.operators.envelope import MAX_RECORD_BYTES, reject_oversize
from catchment.operators.lines import lines_to_records, split_lines
from catchment.sources.base import PullSource
from catchment.sources.file_sets import ROTATION_NUMBER, FileSet, name_matches
from catchment.sources.files import LOG_NAME_PATTERN
from catchment.storage.folders import materialize

# Per-file state stored in the ledger alongside the file size.
_HEAD_AND_TAIL_SCHEMA = "modified_at timestamp, head binary, rest binary"
# Details recorded in the plan for a previously seen file that matches no current file.
_LOST_FILE_SCHEMA = "fate string, size bigint, modified_at timestamp, rest binary"


@dataclass(frozen=True)
class FollowedLogs(PullSource):
    """Tails logs whose names match `pattern`, and their rotated files (`.1`, `.2`, etc.), emitting each line once.

    Files are identified by content rather than name. A file matches any file of the same log from the
    previous batch that was no larger and had the same first kilobyte. Reading resumes at the end of the
    largest match, so a renamed file produces no duplicates, while a truncated or replaced file is read
    from the start regardless of its size.

    A partial line is held back until its newline arrives. If its file no longer has a match, the line is
    emitted as is, with `is_whole` set to false. If `encoding` is None, lines stay undecoded in `line_bytes`.
    """

    files: FileSet
    pattern: str = LOG_NAME_PATTERN
    encoding: str | None = "UTF-8"
    max_record_bytes: int = MAX_RECORD_BYTES

    def plan(self, ledger_df: DataFrame) -> DataFrame:
        states_df = self._then_and_now(ledger_df)
        current_df = states_df.filter("now IS NOT NULL").select(
            "log", "file_path", "now"
        )
        previous_df = states_df.filter("old IS NOT NULL").selectExpr(
            "log", "file_path AS old_path", "old"
        )
        # Ledger entries written by other source types have no head fingerprint, so fall back to matching by path.
        matches_df = current_df.join(previous_df, "log").filter(
            "now.size >= old.size AND ifnull(startswith(now.head, old.head), file_path = old_path)"
        )
        offsets_df = matches_df.groupBy("file_path").agg(
            F.max("old.size").alias("from_offset")
        )
        matched_paths_df = matches_df.selectExpr(
            "old_path AS file_path", "true AS is_continued"
        ).distinct()
        changed_df = (
            states_df.filter("NOT now <=> old")
            .join(offsets_df, "file_path", "left")
            .join(matched_paths_df, "file_path", "left")
        )
        loss_reason_sql = "CASE WHEN now IS NULL THEN 'vanished' WHEN now.size < old.size THEN 'truncated' ELSE 'replaced' END"
        lost_file = expr(
            f"struct({loss_reason_sql} AS fate, old.size, old.modified_at, old.rest)"
        )
        return changed_df.select(
            col("file_path").alias("resource_name"),
            zeroifnull("from_offset").alias("from_offset"),
            zeroifnull("now.size").alias("read_offset"),
            to_json(col("now").dropFields("size"), JSON_OPTIONS).alias("memo"),
            when(
                expr("old.size > 0 AND is_continued IS NULL"),
                to_json(lost_file, JSON_OPTIONS),
            ).alias("note"),
        )

    def read(self, plan_df: DataFrame) -> DataFrame:
        unread_df = plan_df.filter("from_offset < read_offset").withColumn(
            "head", _parse_json_column("memo", _HEAD_AND_TAIL_SCHEMA)["head"]
        )
        ranges_df = unread_df.selectExpr(
            "resource_name AS file_path",
            "from_offset",
            "read_offset AS to_offset",
            "head",
        )
        blocks_df = self.files.line_blocks(
            ranges_df, "", self.max_record_bytes, rewind=True
        )
        complete_lines_df = split_lines(blocks_df, keep_unterminated=False).withColumn(
            "is_whole", lit(True)
        )
        partial_lines_df = (
            self._losses(plan_df)
            .filter("length(rest) > 0")
            .selectExpr(
                "file_path",
                "size AS from_offset",
                "size AS to_offset",
                "modified_at",
                "size - length(rest) AS start_offset",
                "rest AS line_bytes",
                "false AS is_whole",
            )
        )
        lines_df = complete_lines_df.unionByName(partial_lines_df).withColumnRenamed(
            "modified_at", "received_at"
        )
        if self.encoding is None:
            return reject_oversize(lines_df, self.max_record_bytes, "line_bytes")
        return lines_to_records(lines_df, self.max_record_bytes, self.encoding)

    def warnings(self, plan_df: DataFrame) -> DataFrame:
        return self._losses(plan_df).selectExpr(
            "format_string('%s: %s after %d bytes', file_path, fate, size)"
        )

    def _then_and_now(self, ledger_df: DataFrame) -> DataFrame:
        """Return each path's `log`, current state (`now`) and ledger state (`old`). Only changed files are opened."""
        tracked_df = ledger_df.filter("memo IS NOT NULL OR read_offset > 0").withColumn(
            "ends", _parse_json_column("memo", _HEAD_AND_TAIL_SCHEMA)
        )
        previous_df = tracked_df.selectExpr(
            "resource_name AS file_path", "struct(read_offset AS size, ends.*) AS old"
        )
        listing_df = self.files.log_listing().filter(
            name_matches(self.pattern, _base_log_path())
        )
        joined_df = listing_df.join(previous_df, "file_path", "left")
        is_unchanged = expr(
            "old.size <=> file_size AND old.modified_at <=> modified_at"
        )
        changed_df = self.files.ends(
            joined_df.filter(~is_unchanged).select("file_path"), self.max_record_bytes
        )
        current_df = changed_df.selectExpr(
            "file_path", "struct(file_size AS size, modified_at, head, rest) AS now"
        )
        current_df = current_df.union(
            joined_df.filter(is_unchanged).select("file_path", "old")
        )
        return materialize(
            current_df.join(previous_df, "file_path", "full").withColumn(
                "log", _base_log_path()
            )
        )

    def _losses(self, plan_df: DataFrame) -> DataFrame:
        lost_files_df = plan_df.filter("note IS NOT NULL").withColumn(
            "lost", _parse_json_column("note", _LOST_FILE_SCHEMA)
        )
        return lost_files_df.selectExpr("resource_name AS file_path", "lost.*")


def _base_log_path() -> Column:
    return regexp_replace("file_path", ROTATION_NUMBER, "")


def _parse_json_column(column: str, schema: str) -> Column:
    return from_json(column, schema, JSON_OPTIONS)
