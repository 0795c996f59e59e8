"""Resolve connections from stage settings. Each resolver returns None if its connection is not configured."""

import re

from catchment.errors import SettingError
from catchment.plans.config import Settings
from catchment.sources.connections import (
    DIALECTS,
    KafkaCluster,
    Database,
    FileRoot,
    KerberosCredentials,
)

# Matches DSNs such as 'user:password@tcp(host:port)/database' and 'scheme://user:password@host:port/database'.
_DATA_SOURCE_PATTERN = re.compile(
    r"(?:\w+://)?(?:(?P<user>[^:/@]+)(?:[:/](?P<password>.*))?@)?"
    r"(?:tcp\()?(?P<host>[\w.-]+)(?::(?P<port>\d+))?\)?(?:/(?P<database>[^?]*))?(?:\?.*)?"
)

# URI schemes, indexed by the `collectiontype` setting.
_FILE_SCHEMES = (None, "ftp", "sftp")


def resolve_database(settings: Settings, max_connections: int) -> Database | None:
    """Build a `Database` from a JDBC `url`, a `datasource` DSN, or host, port, database, user and password."""
    address = settings.get("url", "datasource", "addr", "host") or (
        settings.get("ip") if settings.get("user") else None
    )
    if address is None:
        return None
    options = {
        "user": settings.get("user"),
        "password": settings.get("password"),
        "connections": max_connections,
    }
    if address.startswith("jdbc:"):
        return Database(DIALECTS[settings.type], address, **options)
    if not (dsn_match := _DATA_SOURCE_PATTERN.fullmatch(address)):
        raise SettingError(
            f"the {settings.type} address is neither a JDBC URL nor 'user:password@host:port/database'"
        )
    options |= {key: dsn_match[key] for key in ("user", "password") if dsn_match[key]}
    db_name = settings.get(
        "database", "db_name", "dbname", default=dsn_match["database"] or ""
    )
    port = dsn_match["port"] or settings.get("sql_port", "port")
    return Database.preset(
        settings.type, dsn_match["host"], db_name, port and int(port), **options
    )


def resolve_kerberos(settings: Settings) -> KerberosCredentials | None:
    if not settings.get("kerberos_enable"):
        return None
    return KerberosCredentials(
        *(
            settings.require(f"kerberos_{name}")
            for name in ("username", "realm", "keytabpath", "servicename")
        )
    )


def resolve_brokers(settings: Settings) -> KafkaCluster | None:
    servers = settings.list("brokers", "host", "zookeeper")
    return (
        KafkaCluster(
            servers, resolve_kerberos(settings), settings.get("client_id", "clientid")
        )
        if servers
        else None
    )


def resolve_file_root(settings: Settings) -> FileRoot | None:
    """Build a `FileRoot` from `directory` or `path`, given as a full URI or a path on the configured server."""
    path = settings.get("directory", "path")
    if path is None:
        return None
    is_remote = settings.type in ("ftp", "sftp", "hdfs")
    scheme = (
        settings.type
        if is_remote
        else _FILE_SCHEMES[settings.get("collectiontype", default=0)]
    )
    if scheme and (servers := settings.list("server", "server_addr", "addr")):
        port = settings.get("port", "server_port")
        path = f"{scheme}://{servers[0]}{f':{port}' if port else ''}/{path.lstrip('/')}"
    user = settings.get("user", "server_user")
    password = settings.get("password", "server_password")
    return FileRoot(path, user, password, resolve_kerberos(settings))
