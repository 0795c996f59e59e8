"""Connection settings for databases, brokers and remote file systems, exposed as Spark options."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlsplit

from catchment.errors import SettingError

ELASTICSEARCH_CONNECTOR = "org.elasticsearch.spark.sql"


class Dialect(NamedTuple):
    url: str
    port: int
    jdbc_class: str
    quotes: str
    list_tables: str


_MYSQL_TABLES = (
    "SELECT table_name FROM information_schema.tables WHERE table_schema = DATABASE()"
)

DIALECTS = {
    "mysql": Dialect(
        "jdbc:mysql://{host}:{port}/{database}?useCursorFetch=true&rewriteBatchedStatements=true",
        3306,
        "com.mysql.cj.jdbc.Driver",
        "``",
        _MYSQL_TABLES,
    ),
    "doris": Dialect(
        "jdbc:mysql://{host}:{port}/{database}?rewriteBatchedStatements=true",
        9030,
        "com.mysql.cj.jdbc.Driver",
        "``",
        _MYSQL_TABLES,
    ),
    "oracle": Dialect(
        "jdbc:oracle:thin:@//{host}:{port}/{database}",
        1521,
        "oracle.jdbc.OracleDriver",
        '""',
        "SELECT table_name FROM user_tables",
    ),
    "mssql": Dialect(
        "jdbc:sqlserver://{host}:{port};databaseName={database}",
        1433,
        "com.microsoft.sqlserver.jdbc.SQLServerDriver",
        "[]",
        "SELECT name FROM sys.tables",
    ),
    "postgre": Dialect(
        "jdbc:postgresql://{host}:{port}/{database}",
        5432,
        "org.postgresql.Driver",
        '""',
        "SELECT table_name FROM information_schema.tables WHERE table_schema = current_schema()",
    ),
    "dm": Dialect(
        "jdbc:dm://{host}:{port}?schema={database}",
        5236,
        "dm.jdbc.driver.DmDriver",
        '""',
        "SELECT table_name FROM user_tables",
    ),
}


@dataclass(frozen=True)
class Database:
    """Connection settings for a relational database. The JDBC driver must be on the cluster's classpath."""

    dialect: Dialect
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def preset(
        cls, kind: str, host: str, database: str, port: int | None = None, **kwargs
    ) -> "Database":
        """Build connection settings for one of the database kinds in `DIALECTS`."""
        if kind not in DIALECTS:
            raise SettingError(
                f"unknown database kind {kind!r}; choose from {sorted(DIALECTS)}"
            )
        dialect = DIALECTS[kind]
        return cls(
            dialect,
            dialect.url.format(host=host, port=port or dialect.port, database=database),
            **kwargs,
        )

    def quote(self, identifier: str) -> str:
        open_quote, close_quote = self.dialect.quotes
        return (
            open_quote + identifier.replace(close_quote, close_quote * 2) + close_quote
        )

    def options(self) -> dict[str, str]:
        options = {
            "url": self.url,
            "driver": self.dialect.jdbc_class,
            "user": self.user,
            "password": self.password,
        }
        return {key: value for key, value in options.items() if value is not None}


@dataclass(frozen=True)
class DocumentStore:
    """Connection settings for a 'mongodb' or 'elastic' server. Its Spark connector must be on the classpath."""

    kind: str
    address: str = field(repr=False)
    database: str | None = None

    @property
    def key(self) -> str:
        """The document ID column exposed by the connector."""
        return "_id" if self.kind == "mongodb" else "_metadata._id"

    def options(self, container: str) -> dict[str, str]:
        if self.kind == "mongodb":
            database_option = {"database": self.database} if self.database else {}
            return {
                "format": "mongodb",
                "connection.uri": self.address,
                **database_option,
                "collection": container,
            }
        return {
            "format": ELASTICSEARCH_CONNECTOR,
            "es.nodes": self.address,
            "es.resource": container,
            "es.read.metadata": "true",
        }


@dataclass(frozen=True)
class KerberosCredentials:
    """Kerberos login settings. The keytab must exist at the same path on every node."""

    user: str
    realm: str
    keytab: str
    service: str


@dataclass(frozen=True)
class KafkaCluster:
    """Connection settings for a Kafka cluster. Spark's Kafka connector must be on the classpath."""

    servers: Sequence[str]
    kerberos: KerberosCredentials | None = None
    client_id: str | None = None

    def options(self) -> dict[str, str]:
        if not self.servers:
            raise SettingError("a topic needs at least one broker")
        options = {"kafka.bootstrap.servers": ",".join(self.servers)}
        if self.client_id:
            options["kafka.client.id"] = self.client_id
        if credentials := self.kerberos:
            options |= {
                "kafka.security.protocol": "SASL_PLAINTEXT",
                "kafka.sasl.mechanism": "GSSAPI",
                "kafka.sasl.kerberos.service.name": credentials.service,
                "kafka.sasl.jaas.config": (
                    "com.sun.security.auth.module.Krb5LoginModule required useKeyTab=true storeKey=true "
                    f'keyTab="{credentials.keytab}" principal="{credentials.user}@{credentials.realm}";'
                ),
            }
        return options


@dataclass(frozen=True)
class FileRoot:
    """A directory path, or a URI such as `hdfs://`, `ftp://` or `sftp://`, with its credentials.

    The Kerberos keytab for HDFS is application-wide: pass it to `spark-submit --keytab`.
    """

    address: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    kerberos: KerberosCredentials | None = None

    def __post_init__(self):
        uri = urlsplit(self.address)
        if uri.password:
            raise SettingError("give the password as a setting, not inside the address")
        if uri.scheme in ("ftp", "sftp") and not (uri.hostname and self.user):
            raise SettingError(f"an {uri.scheme} root needs a host and a user")

    def hadoop_settings(self) -> dict[str, str]:
        """Return the HDFS client settings required on top of the cluster configuration."""
        if not (credentials := self.kerberos):
            return {}
        return {
            "hadoop.security.authentication": "kerberos",
            "dfs.namenode.kerberos.principal": f"{credentials.service}/_HOST@{credentials.realm}",
        }
