"""Expected journal of the configured file, table and store jobs.

Each reader yields (resource, id, content), where content is text or an iterable of (name, value) pairs.
"""

import base64
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from fnmatch import fnmatchcase

from tests.brute_force import files
from tests.brute_force.messages import json_object_or_none
from tests.support import is_non_blank, decode_or_none

AS_OF = date(2024, 3, 5)
STORES = ("mongodb", "elastic", "hbase", "redis")
KEY_TYPES = ("string", "list", "set", "hash", "zset")


def _get_runnable_configs(data):
    """Return configs by job, skipping stopped jobs and invalid configs (prefixed "draft" in the sample data)."""
    configs = {
        row.job_name: json_object_or_none(row.config_json)
        for row in data.rows("pull_configs")
    }
    return {
        job: config
        for job, config in configs.items()
        if not (job.startswith("draft") or config.get("isstopped"))
    }


def get_masking_keys(data):
    steps = (
        (job, step)
        for job, config in _get_runnable_configs(data).items()
        for step in config["transforms"]
    )
    return {job: step["signkey"] for job, step in steps if step["type"] == "datamask"}


def journal(data, decrypt):
    """Yield the expected journal entries, with masked fields in plaintext."""
    for job, config in _get_runnable_configs(data).items():
        kind = config["reader"]["type"]
        settings = {
            key.removeprefix(f"{kind}_"): value
            for key, value in config["reader"].items()
        }
        reader = (
            _files
            if "directory" in settings
            else _expected_store_records if kind in STORES else _expected_table_records
        )
        for resource, record_id, content in reader(
            data, job, settings | {"decrypt": decrypt}
        ):
            if entry := _apply_transforms(content, config["transforms"]):
                yield job, resource, str(record_id), *entry


def _apply_transforms(content, steps):
    text, pairs = (content, []) if isinstance(content, str) else (None, list(content))
    tag, labels, masked_keys = True, {}, []
    for step in steps:
        if step["type"] == "label":
            labels |= dict.fromkeys(
                step["key"].replace(".", " ").split(), step["value"]
            )
        elif step["type"] == "datamask":
            masked_keys += step["keys"]
        elif text is not None:
            matched = bool(re.search(step["expmatch"], text)) != step.get(
                "isnegate", False
            )
            if matched and step.get("isdiscard"):
                return None
            tag = tag if step.get("isdiscard") else matched
    field_lists = [
        sorted(
            f"{n}={v}"
            for n, v in pairs
            if v is not None and (n in masked_keys) == is_masked
        )
        for is_masked in (False, True)
    ]
    return text, *field_lists, tag, sorted(map("=".join, labels.items()))


def _files(data, job, settings):
    match settings["type"]:
        case "xml":
            yield from (
                (*row[:2], zip(*row[2:]))
                for row in files.xml_files_to_table(data, job, settings["node_root"])
            )
        case "xlsx":
            yield from (
                (path, f"{s}/{n}", zip(*cells))
                for path, s, n, *cells in files.workbook_files_to_table(data)
            )
        case "compress":
            yield from (
                (*row[:2], row[3] or zip(*row[4:]))
                for row in files.archive_members_collect(data)
            )
        case _:
            checkpoints = data.saves(job)
            pattern = settings.get("regularrules", r"\.(log|txt)$")
            for file in data.rows("landed_files"):
                if file.file_path.startswith(settings["directory"] + "/") and re.search(
                    pattern, file.file_path
                ):
                    yield from (
                        (file.file_path, *record)
                        for record in _expected_file_records(
                            file, checkpoints.get(file.file_path), settings
                        )
                    )


def _expected_file_records(file, checkpoint, settings):
    kind = settings["type"]
    content = file.file_bytes
    offset = checkpoint.read_offset if checkpoint else 0
    if offset >= len(content) or (
        kind in ("ftp", "sftp", "hdfs")
        and checkpoint
        and file.modified_at <= checkpoint.saved_at
    ):
        return []
    if kind == "binary":
        starts = range(offset, len(content), 4096)
        return [
            (
                pos // 4096,
                [
                    (
                        "chunk_base64",
                        base64.b64encode(content[pos : pos + 4096]).decode(),
                    )
                ],
            )
            for pos in starts
        ]
    if kind == "gmsm2":
        lines = enumerate(
            (settings["decrypt"](content.translate(None, b"\r\n")) or b"").split(b"\n"),
            1,
        )
    else:
        lines = [
            (start, line)
            for start, line, _ in files.split_lines_from(content, offset)
            if len(line) <= files.LIMIT
        ]
    return [
        (record_id, line.decode())
        for record_id, line in lines
        if is_non_blank(decode_or_none(line))
    ]


def _table_names(settings):
    if not settings.get("collection_type"):
        return settings["tables"]
    date_format = (
        settings["datetimeformat"]
        .replace("YYYY", "%Y")
        .replace("MM", "%m")
        .replace("DD", "%d")
    )
    start_date = datetime.strptime(settings["startdate"], date_format).date()
    periods = sorted(
        {
            f"{start_date + timedelta(days):{date_format}}"
            for days in range((AS_OF - start_date).days + 1)
        }
    )
    return [
        prefix + period
        for prefix in settings["tables"]
        for period in periods[:-1][:: settings["dategap"]]
    ]


def _expected_table_records(data, job, settings):
    tables = defaultdict(list)
    checkpoints = data.saves(job)
    for row in sorted(data.rows("source_rows"), key=lambda row: row.row_id):
        tables[row.tbl_name].append(row)
    for name in _table_names(settings):
        pending = tables[name]
        if checkpoint := checkpoints.get(name):
            pending = (
                [r for r in pending if r.row_id > checkpoint.last_key]
                if "offset_key" in settings
                else pending[checkpoint.read_offset :]
            )
        yield from (
            (
                name,
                row.row_id,
                [cell for cell in vars(row).items() if cell[0] != "row_id"],
            )
            for row in pending
        )


def _expected_store_records(data, job, settings):
    offsets = data.offsets(job)
    all_entries = sorted(data.rows("store_entries"), key=lambda entry: entry.entry_key)
    for name in settings.get("tables", ["cache"]):
        entries = [entry for entry in all_entries if entry.container == name]
        match settings["type"]:
            case "mongodb":
                documents = [
                    (e, json_object_or_none(e.text_value))
                    for e in entries[offsets[name] :]
                ]
                records = [
                    (e, [f for f in d.items() if isinstance(f[1], str)])
                    for e, d in documents
                    if d is not None
                ]
            case "hbase":
                pending = [
                    (e, _members(e)) for e in entries if e.entry_key not in offsets
                ]
                records = [
                    (e, [(field or "", item or "") for field, item in members])
                    for e, members in pending
                ]
            case "redis":
                keys = [
                    e for e in entries if fnmatchcase(e.entry_key, settings["pattern"])
                ]
                records = [
                    (e, _items(e))
                    for e in keys
                    if e.entry_type in KEY_TYPES and not offsets[e.entry_key]
                ]
            case _:
                hits = (
                    _hits(entries, settings)[offsets[name] :]
                    if "timestamp_key" in settings
                    else entries
                )
                records = [
                    (e, e.text_value)
                    for e in hits
                    if is_non_blank(e.text_value) and len(entries) > offsets[name]
                ]
        yield from ((name, entry.entry_key, content) for entry, content in records)


def _hits(entries, settings):
    def get_timestamp(entry):
        text = str(
            (json_object_or_none(entry.text_value) or {}).get(settings["timestamp_key"])
        )
        try:
            return text if f"{datetime.fromisoformat(text):%F %T}" == text else ""
        except ValueError:
            return ""

    hits = [
        entry
        for entry in entries
        if settings["query_starttime"]
        <= get_timestamp(entry)
        <= settings["query_endtime"]
    ]
    return sorted(hits, key=get_timestamp)


def _members(entry):
    return [
        (member and member["field_name"], member and member["item"])
        for member in entry.members or []
    ]


def _items(entry):
    if entry.entry_type == "hash":
        return [(field or "", item) for field, item in _members(entry)]
    items = (
        [entry.text_value]
        if entry.entry_type == "string"
        else [item for _, item in _members(entry)]
    )
    return [
        (entry.entry_key, item)
        for item in (set(items) if entry.entry_type == "set" else items)
    ]
