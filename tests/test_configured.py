"""Tests for jobs built from JSON configs, the stage type registry, and the CLI."""

import json
from collections import Counter
from pathlib import Path

import pytest

from catchment.analytics.runs import summarize_run_status, reconcile_deliveries
from catchment.cli import main
from catchment.errors import SettingError
from catchment.jobs.configured import (
    configured_jobs_run,
    configured_pull_jobs_run,
    custom_stage_job,
    job_config_validation,
)
from catchment.jobs.topics import LOGIN_SCHEMA
from catchment.plans.config import Settings
from catchment.plans.connections import resolve_database, resolve_file_root
from catchment.plans.readers import READERS
from catchment.plans.registry import Registry
from catchment.plans.runner import Runner
from catchment.plans.senders import SENDERS
from catchment.plans.validation import get_sender_types, validate_configs
from catchment.sinks.folders import FolderSink
from catchment.sources.file_sets import FolderTree
from catchment.sources.files import LogLines
from tests.support import (
    EXAMPLE_KEY,
    assert_same_rows,
    at,
    collect_sorted_column,
    make_landed_df,
    rows_of,
    make_landed_file_rows,
    make_tar_gz,
)

_SYS_NAME = {
    "field_name": "name",
    "field_oid": "1.3.6.1.2.1.1.5.0",
    "field_is_tag": True,
}
_IF_MAC = {
    "field_name": "mac",
    "field_oid": "1.3.6.1.2.1.2.2.1.6",
    "field_conversion": "hwaddr",
}

# Settings each reader needs to return records from the sample tables.
READER_SETTINGS = {
    "xls": {"xls_regularrules": r"\.xlsx$"},
    "binary": {"regularrules": r"\.bin$"},
    "gmsm2": {"key": EXAMPLE_KEY, "regularrules": r"\.enc$"},
    "webservice": {"webservice_xml_body_node": "Result"},
    "mysql": {"Mysql_tables": ["access_audit"], "mysql_schema": ["attempts l"]},
    "oracle": {"oracle_tables": "vpn_sessions,gone", "oracle_offset_key": "row_id"},
    "dm": {
        "DM_tables": ["login_"],
        "DM_collection_type": 1,
        "DM_startDate": "20240225",
        "DM_datetimeFormat": "YYYYMMDD",
        "DM_dateGap": 4,
    },
    "elastic": {
        "elastic_tables": ["alerts"],
        "elastic_timestamp_key": "ts",
        "elastic_query_starttime": "2024-03-01 00:00:00",
    },
    "kafka": {"kafka_topic": ["legacy_gbk"], "encoding": "GBK"},
    "snmp": {
        "snmp_fields": json.dumps([_SYS_NAME]),
        "snmp_tables": [
            {
                "table_name": "if",
                "table_inherit_tags": ["name"],
                "table_fields": [_IF_MAC],
            }
        ],
    },
}


def config(reader="socket", **overrides):
    reader_config = reader if isinstance(reader, dict) else {"type": reader}
    return {
        "name": "edge_syslog",
        "reader": reader_config,
        "parser": {"type": "raw"},
        "senders": [{"type": "kafka"}],
        **overrides,
    }


def run(runner, job_config):
    job = runner.build(runner.check(job_config))
    return job, job.run()


def test_config_validation_reports_first_error(spark):
    cases = [
        ("not_json", None),
        ("not_json", "[]"),
        ("not_json", json.dumps(config()) + "}"),
        ("incomplete", {}),
        ("incomplete", config("tape", name="")),
        ("incomplete", config(ip=[])),
        ("incomplete", config(max_colldata_size=0)),
        ("bad_reader", config("Kafka", parser={"type": "csv"})),
        ("bad_reader", config({"encoding": "GBK"})),
        ("bad_parser", config(parser="raw")),
        ("bad_transform", config(transforms=[{"type": "label"}, None], senders=[{}])),
        ("bad_transform", config(transforms=[{"type": "expmatch", "expmatch": "[a-"}])),
        (
            "bad_transform",
            config(
                transforms=[{"type": "datamask", "signkey": "é" * 15, "keys": ["a"]}]
            ),
        ),
        (
            "bad_transform",
            config(transforms=[{"type": "datamask", "signkey": "é" * 8}]),
        ),
        ("bad_sender", config(senders=[{"type": "file"}, {"type": "printer"}])),
        (
            "ok",
            config(
                transforms=[{"type": "datamask", "signkey": "é" * 8, "keys": ["a"]}],
                batch_len=20,
            ),
        ),
    ]
    rows = [
        {
            "job_name": f"{n:02}",
            "config_json": json.dumps(c) if isinstance(c, dict) else c,
        }
        for n, (_, c) in enumerate(cases)
    ]
    results = sorted(
        rows_of(
            validate_configs(make_landed_df(spark, "job_configs", rows)).drop(
                "config_json"
            )
        )
    )
    assert [row[1] for row in results] == [verdict for verdict, _ in cases]
    assert {row[2:] for row in results[:-1]} == {(None,) * 5} and results[-1][2:] == (
        8,
        20,
        5,
        1,
        1,
    )


def test_validates_sample_configs(spark, samples):
    verdict_counts = Counter(
        collect_sorted_column(job_config_validation(spark, samples.path), "verdict")
    )
    assert verdict_counts == {
        "ok": 30,
        "not_json": 3,
        "incomplete": 8,
        "bad_reader": 4,
        "bad_parser": 1,
        "bad_transform": 4,
        "bad_sender": 1,
    }


@pytest.mark.parametrize("reader", READERS)
def test_every_reader_delivers_enveloped_records(reader, few_samples, folder):
    job, counts = run(
        Runner(folder, few_samples.path),
        config({"type": reader, **READER_SETTINGS.get(reader, {})}, ip=["192.0.2.9"]),
    )
    delivered_df = job.sinks[0].read(
        "message string, collect_ip string, expmatch boolean"
    )
    assert (
        delivered_df.filter("message IS NOT NULL AND expmatch").count()
        == counts.delivered
        > 0
    )


@pytest.mark.parametrize("reader", ["socket", "xml"])
def test_every_sender_receives_all_records(reader, spark, few_samples, folder):
    job_config = config(
        reader,
        senders=[{"type": name} for name in [*SENDERS, "kafka"]]
        + [{"type": "hive", "hive_json": True}],
    )
    job, _ = run(Runner(folder, few_samples.path), job_config)
    assert all(
        list(sender_dir.rglob("part-*"))
        for sender_dir in Path(job.folder.path, "senders").iterdir()
    )
    configs_df = make_landed_df(
        spark,
        "job_configs",
        [{"job_name": job.name, "config_json": json.dumps(job_config)}],
    )
    sent_df = reconcile_deliveries(
        job.log.read(), get_sender_types(configs_df)
    ).selectExpr("records_sent / senders AS each")
    assert len(
        set(collect_sorted_column(sent_df, "each"))
    ) == 1 and sent_df.count() == len(SENDERS)


def test_transforms_run_in_configured_order(few_samples, folder):
    transforms = [
        {"type": "avro", "schema": LOGIN_SCHEMA},
        {
            "type": "expmatch",
            "expmatch": '"success":true',
            "isnegate": True,
            "isdiscard": True,
        },
        {
            "type": "vendor",
            "vendorInfo": [
                {"eqpt_ip": "192.0.2.9", "vendor": "old"},
                {"eqpt_ip": "192.0.2.9", "vendor": "new"},
            ],
        },
        {"type": "datamask", "signkey": EXAMPLE_KEY, "keys": ["eqpt_ip"]},
    ]
    parser = {"type": "raw", "labels": ["env prod"], "collect_time": False}
    job_config = config(
        {"type": "kafka", "kafka_topic": "logins_avro"},
        transforms=transforms,
        parser=parser,
        ip=["192.0.2.9"],
    )
    job, counts = run(Runner(folder, few_samples.path), job_config)
    records = (
        job.sinks[0]
        .read(
            "vendor string, env string, collect_time bigint, eqpt_ip string, message string"
        )
        .collect()
    )
    assert 0 < len(records) < counts.parsed
    assert {
        (*row[:3], len(row.eqpt_ip), json.loads(row.message)["success"])
        for row in records
    } == {("new", "prod", None, 44, True)}


@pytest.mark.parametrize("is_clean, again", [(True, 1), (False, 0)])
def test_resubmit_resets_offsets_unless_isclean_is_false(
    folder, tmp_path, is_clean, again
):
    (tmp_path / "app.log").write_text("line\n")
    job_config = config(
        {"type": "file", "file_path": str(tmp_path / "app.log")}, isclean=is_clean
    )
    runner = Runner(folder)
    assert [
        runner.run(job_config, resubmit=flag).delivered for flag in (False, False, True)
    ] == [1, 0, again]


def test_failed_configs_are_reported_without_affecting_other_jobs(spark, area, folder):
    configs = {
        "sound": config(),
        "unknown": config(senders=[{"type": "fax"}]),
        "unusable": config(transforms=[{"type": "avro"}]),
        "failing": config(transforms=[{"type": "vendor"}]),
    }
    area.add(
        "job_configs",
        [
            {"job_name": name, "config_json": json.dumps(value)}
            for name, value in configs.items()
        ],
    )
    area.add(
        "socket_messages",
        [
            {"msg_id": n, "job_name": name, "received_at": at(n), "body": "x"}
            for n, name in enumerate(configs)
        ],
    )
    assert collect_sorted_column(
        configured_jobs_run(spark, area.path, folder.path), "job_name"
    ) == ["sound"]
    assert_same_rows(
        summarize_run_status(Runner(folder).reports()).select("job_name", "status"),
        [("sound", 4), ("unknown", 5), ("unusable", 5), ("failing", 5)],
    )


def test_accepts_any_label_name_and_other_transforms_do_not_modify_journal(
    spark, area, folder
):
    label_names = ["Env", "env", "error", "message", "vendor"]
    transforms = [
        {"type": "label", "key": ".".join(label_names), "value": "v"},
        {
            "type": "vendor",
            "vendorInfo": [{"eqpt_ip": "192.0.2.1", "vendor": "listed"}],
        },
        {"type": "expmatch", "expmatch": "^text$", "isnegate": True},
        {
            "type": "datamask",
            "signkey": EXAMPLE_KEY,
            "keys": ["message", "msg_id", "expmatch"],
        },
    ]
    area.add(
        "job_configs",
        [{"job_name": "j", "config_json": json.dumps(config(transforms=transforms))}],
    )
    area.add(
        "socket_messages",
        [{"msg_id": 1, "job_name": "j", "received_at": at(0), "body": "text"}],
    )
    journal_df = configured_jobs_run(spark, area.path, folder.path)
    assert_same_rows(
        journal_df, [(1, 1, "j", "text", False, [f"{name}=v" for name in label_names])]
    )
    (output_file,) = Path(folder.path).glob("job-j/senders/**/part-*")
    assert (
        json.loads(output_file.read_text()).items()
        >= dict.fromkeys(label_names, "v").items()
    )


def test_masked_fields_are_not_written_in_plaintext(spark, area, folder):
    # The phone number is synthetic test data.
    phone = "5550100123"
    members = [("phone", "5550100123", None), ("city", "Oz", None)]
    xml = f"<r><asset><phone>{phone}</phone><city>Oz</city></asset></r>".encode()
    documents = [
        f'{{"phone":"{phone}","city":"Oz"}}',
        f'{{"ph\\u006fne":{phone},"city":"Oz"}}',
    ]
    entries = [
        {"container": "docs", "entry_type": "document", "text_value": text}
        for text in documents
    ]
    for container, entry_type in {"profiles": "row", "cache": "hash"}.items():
        entries.append(
            {"container": container, "entry_type": entry_type, "members": members}
        )
    area.add(
        "store_entries",
        [{"entry_key": f"k{n}", **entry} for n, entry in enumerate(entries)],
    )
    area.add(
        "source_rows", [{"tbl_name": "t", "row_id": 1, "phone": phone, "remark": "Oz"}]
    ).add("offset_ledger", [])
    area.add(
        "landed_files",
        make_landed_file_rows(
            {"/a.xml": xml, "/a.soap": xml, "/a.tar.gz": make_tar_gz([("a.xml", xml)])}
        ),
    )
    readers = {
        **dict.fromkeys(["mongodb", "elastic", "hbase", "redis", "mysql", "xml"], {}),
        "compress": {"xml_root_node": "asset"},
        "webservice": {"xml_body_node": "asset"},
    }
    mask_transforms = [{"type": "datamask", "signkey": EXAMPLE_KEY, "keys": ["phone"]}]
    configs = {
        name: config({"type": name, **options}, transforms=mask_transforms)
        for name, options in readers.items()
    }
    area.add(
        "pull_configs",
        [
            {"job_name": name, "config_json": json.dumps(value)}
            for name, value in configs.items()
        ],
    )
    assert phone not in str(
        rows_of(
            configured_pull_jobs_run(spark, area.path, folder.path).select(
                "fields", "masked"
            )
        )
    )
    for name in readers:
        output = "".join(
            path.read_text()
            for path in Path(folder.path).glob(f"job-{name}/senders/**/part-*")
        )
        assert "phone" in output and "Oz" in output and phone not in output, name


def test_key_prefix_only_renames_output_fields(folder, tmp_path):
    (tmp_path / "app.log").write_text("noise\nkeep; this\n")
    job_config = config(
        {"type": "file", "path": str(tmp_path / "app.log")},
        parser={"type": "raw", "internal_key_prefix": "raw_"},
        transforms=[{"type": "expmatch", "expmatch": "noise", "isdiscard": True}],
        senders=[
            {"type": "kafka"},
            {"type": "hive"},
            {"type": "hive", "column_separator": ";"},
            {
                "type": "doris",
                "column_separator": ";",
                "mapping": {"raw_message": "line"},
            },
        ],
    )
    kafka_sink, typed_hive_sink, delimited_hive_sink, doris_sink = run(
        Runner(folder), job_config
    )[0].sinks
    assert (
        rows_of(kafka_sink.read("raw_message string"))
        == rows_of(doris_sink.read())
        == [("keep; this",)]
    )
    assert rows_of(
        typed_hive_sink.read().filter("collect_time IS NOT NULL").select("message")
    ) == [("keep; this",)]
    assert collect_sorted_column(delimited_hive_sink.read(), "message") == [
        r'"keep\u003b this"'
    ]


@pytest.mark.parametrize("limit", [{}, {"max_collection_num": 1000}])
def test_bounded_job_delivers_all_files(folder, tmp_path, limit):
    (log_dir := tmp_path / "logs").mkdir()
    for index in range(2500):
        (log_dir / f"{index}.log").write_text("line\n")
    assert (
        Runner(folder)
        .run(config({"type": "folder", "directory": str(log_dir), **limit}))
        .delivered
        == 2500
    )


def test_single_file_tail_finishes_reading_after_rotation(folder, tmp_path):
    log_path = tmp_path / "app.log"
    job_config = config({"type": "file", "path": str(log_path), "follow": True})
    log_path.write_text("one\ntw")
    run(Runner(folder), job_config)
    log_path.rename(tmp_path / "app.log.1").write_text("one\ntwo\n")
    job, _ = run(Runner(folder), job_config)
    assert collect_sorted_column(job.sinks[0].read("message string"), "message") == [
        "one",
        "two",
    ]


def test_landing_only_reader_rejects_server_address(few_samples, folder):
    with pytest.raises(SettingError, match="landing area"):
        Runner(folder, few_samples.path).run(
            config({"type": "redis", "redis_addr": "cache.example:6379"})
        )


def test_registry_supports_custom_types_for_every_stage(folder, tmp_path):
    (tmp_path / "app.log").write_text("line\n")
    registry = Registry()
    registry.readers.register(
        "mine",
        lambda settings, context: LogLines(
            FolderTree(context.spark, settings.require("at"))
        ),
    )
    registry.parsers.register("bare", lambda *_: lambda df: df.select("message"))
    registry.transforms.register(
        "shout", lambda *_: lambda df: df.selectExpr("upper(message) AS message")
    )
    registry.senders.register("keep", lambda _, context: FolderSink(context.folder))
    stages = {
        "parser": {"type": "bare"},
        "transforms": [{"type": "shout"}],
        "senders": [{"type": "keep"}],
    }
    job, _ = run(
        Runner(folder, registry=registry),
        config({"type": "mine", "mine_at": str(tmp_path / "app.log")}, **stages),
    )
    assert rows_of(job.sinks[0].read("message string")) == [("LINE",)]


def test_rejects_duplicate_and_unknown_stage_types(spark, few_samples):
    with pytest.raises(SettingError, match="already"):
        Registry().transforms.register("label", print)
    with pytest.raises(SettingError, match="unknown"):
        custom_stage_job(spark, few_samples.path, chain=[{"type": "rename"}])


def test_resolves_connection_settings():
    # These are dummy credentials.
    mysql = resolve_database(
        Settings(
            {
                "type": "mysql",
                "Mysql_datasource": "ann:p@ss@tcp(db.example:3307)/sales?charset=utf8",
            }
        ),
        4,
    )
    assert (mysql.url.partition("?")[0], mysql.user, mysql.password) == (
        "jdbc:mysql://db.example:3307/sales",
        "ann",
        "p@ss",
    )
    oracle = resolve_database(
        Settings({"type": "oracle", "oracle_datasource": "ann/pw@db.example/orcl"}), 4
    )
    assert (oracle.url, oracle.password) == (
        "jdbc:oracle:thin:@//db.example:1521/orcl",
        "pw",
    )
    assert (
        resolve_database(Settings({"type": "mysql", "mysql_ip": "192.0.2.50"}), 4)
        is None
    )
    sftp_config = {
        "type": "xml",
        "xml_collectiontype": 2,
        "xml_server_addr": "files.example",
        "xml_server_port": 22,
        "xml_server_user": "ann",
        "xml_directory": "/in",
    }
    assert (
        resolve_file_root(Settings(sftp_config)).address == "sftp://files.example:22/in"
    )


def test_command_line(spark, few_samples, tmp_path, capsys):
    (tmp_path / "app.log").write_text("one\n\ntwo\n")
    senders = [{"type": "file", "file_send_path": f"{tmp_path}/out/%Y"}]
    config_path = tmp_path / "job.json"
    config_path.write_text(
        json.dumps(
            config(
                {"type": "file", "file_path": str(tmp_path / "app.log")},
                senders=senders,
            )
        )
    )
    assert main(["check", str(config_path)]) == main(["jobs"]) == 0
    assert main(["run", str(config_path), "--work-dir", str(tmp_path / "work")]) == 0
    assert (
        main(
            [
                "job",
                "device_coverage",
                "--data-dir",
                few_samples.path,
                "--output",
                str(tmp_path / "coverage"),
            ]
        )
        == 0
    )
    assert main(["job", "absent", "--data-dir", few_samples.path]) == 2
    assert "read 3, delivered 2" in capsys.readouterr().out
    assert list(tmp_path.glob("out/2*/delivery=*/part-*")) and list(
        tmp_path.glob("coverage/part-*")
    )
