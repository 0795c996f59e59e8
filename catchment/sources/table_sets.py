"""Sets of source tables, backed by a relational database, the landing zone or a single combined table."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from numbers import Number

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from catchment.errors import SettingError
from catchment.functions.columns import prevent_inlining, quoted
from catchment.session import in_parallel, create_local_df
from catchment.sources.connections import Database
from catchment.sources.landing import Landing
from catchment.storage.folders import Folder

TABLE_PLACEHOLDER = "$TABLE$"
FULL_TABLE_QUERY = f"SELECT * FROM {TABLE_PLACEHOLDER}"

# (exclusive lower bound or None if unbounded, inclusive upper bound)
KeyRange = tuple[int | None, int]


class TableSet(ABC):
    """A set of named tables. Tables with the same schema are read as one DataFrame with a `tbl_name` column."""

    @abstractmethod
    def names(self) -> list[str]:
        """Return the names of all tables."""

    def __iter__(self) -> Iterator[str]:
        """Iterate over the current table names, so a source given this set as its names discovers new tables."""
        return iter(self.names())

    @abstractmethod
    def rows(self, names: Sequence[str], key: str | None = None) -> list[DataFrame]:
        """Read the named tables in full, skipping missing ones. `key` is a shared column, ideally numeric or temporal."""

    def keys(self, names: Sequence[str], key: str) -> DataFrame:
        """Return `tbl_name` and `key` for every row of the named tables."""
        key_dfs = [
            df.selectExpr("tbl_name", f"bigint({quoted(key)}) AS key")
            for df in self.rows(names, key)
        ]
        return reduce(DataFrame.union, key_dfs)

    def extents(self, names: Sequence[str], key: str) -> DataFrame:
        """Return `tbl_name`, `row_count` and the maximum key (`top_key`) for each non-empty named table."""
        grouped_keys = self.keys(names, key).groupBy("tbl_name")
        return grouped_keys.agg(
            count("*").alias("row_count"), F.max("key").alias("top_key")
        )

    @abstractmethod
    def key_ranges(self, ranges: Mapping[str, KeyRange], key: str) -> list[DataFrame]:
        """Read each table's rows within its key range. The bounds are literals to allow predicate pushdown."""


@dataclass(frozen=True)
class StackedTables(TableSet):
    """Tables with the same schema, stored as a single table with a `tbl_name` column."""

    stacked: DataFrame

    def names(self) -> list[str]:
        return [
            row.tbl_name for row in self.stacked.select("tbl_name").distinct().collect()
        ]

    def rows(self, names: Sequence[str], key: str | None = None) -> list[DataFrame]:
        return [self.stacked.filter(col("tbl_name").isin(list(names)))]

    def key_ranges(self, ranges: Mapping[str, KeyRange], key: str) -> list[DataFrame]:
        conditions = [
            (col("tbl_name") == name) & expr(_key_range_sql(quoted(key), bounds))
            for name, bounds in ranges.items()
        ]
        return [self.stacked.filter(_any_of(conditions))]


@dataclass(frozen=True)
class LandedTables(TableSet):
    """Landing zone tables, each read through the user's query `template`."""

    landing: Landing
    template: str = FULL_TABLE_QUERY

    def __post_init__(self):
        _validate_template(self.template)

    def names(self) -> list[str]:
        files = Folder(self.landing.spark, self.landing.data_dir).names("*.parquet")
        return [name.removesuffix(".parquet") for name in files]

    def rows(self, names: Sequence[str], key: str | None = None) -> list[DataFrame]:
        return _union_by_schema(self.landing.spark, self._queried(names), key)

    def key_ranges(self, ranges: Mapping[str, KeyRange], key: str) -> list[DataFrame]:
        tables = {
            name: df.filter(_key_range_sql(quoted(key), ranges[name]))
            for name, df in self._queried(ranges).items()
        }
        return _union_by_schema(self.landing.spark, tables, key)

    def _queried(self, names: Iterable[str]) -> dict[str, DataFrame]:
        query = (
            self.template.replace("{", "{{")
            .replace("}", "}}")
            .replace(TABLE_PLACEHOLDER, "{source}")
        )
        existing_names = sorted(set(names) & set(self.names()))
        # Read in parallel: schema inference runs a small Spark job per table, and there can be many tables.
        tables = in_parallel(
            self.landing.spark,
            [partial(self.landing.read, name) for name in existing_names],
        )
        return {
            name: self.landing.spark.sql(query, source=df)
            for name, df in zip(existing_names, tables)
        }


@dataclass(frozen=True)
class DatabaseTables(TableSet):
    """Relational database tables, each read over JDBC through the user's query `template`.

    Given a key, each table is partitioned by key range and read in parallel, using up to `database.connections`.
    """

    spark: SparkSession
    database: Database
    template: str = FULL_TABLE_QUERY
    fetch_rows: int = 10_000

    def __post_init__(self):
        _validate_template(self.template)

    def names(self) -> list[str]:
        return [
            name for (name,) in self._load(self.database.dialect.list_tables).collect()
        ]

    def rows(self, names: Sequence[str], key: str | None = None) -> list[DataFrame]:
        return self._read(dict.fromkeys(names), key)

    def key_ranges(self, ranges: Mapping[str, KeyRange], key: str) -> list[DataFrame]:
        return self._read(ranges, key)

    def extents(self, names: Sequence[str], key: str) -> DataFrame:
        """Compute row counts and maximum keys in the database, so planning a pass transfers no table rows."""
        aggregate_sql = (
            f"SELECT COUNT(*) AS row_count, MAX({self.database.quote(key)}) AS top_key"
        )
        stats_dfs = [
            self._load(f"{aggregate_sql} FROM ({self._query(name)}) t").select(
                prevent_inlining(lit(name)), "*"
            )
            for name in sorted(set(names) & set(self.names()))
        ]
        empty_df = create_local_df(
            self.spark, [], "tbl_name string, row_count bigint, top_key bigint"
        )
        return reduce(DataFrame.union, stats_dfs, empty_df).filter("row_count > 0")

    def _query(self, name: str) -> str:
        is_quoted = (
            f"{self.database.dialect.quotes[0]}{TABLE_PLACEHOLDER}" in self.template
        )
        return self.template.replace(
            TABLE_PLACEHOLDER, name if is_quoted else self.database.quote(name)
        )

    def _read(
        self, ranges: Mapping[str, KeyRange | None], key: str | None
    ) -> list[DataFrame]:
        existing_names = set(self.names())
        tables = {
            name: self._table(name, key, bounds)
            for name, bounds in ranges.items()
            if name in existing_names
        }
        return _union_by_schema(self.spark, tables, key)

    def _table(self, name: str, key: str | None, bounds: KeyRange | None) -> DataFrame:
        query = self._query(name)
        if key is None:
            return self._load(query)
        column = self.database.quote(key)
        if bounds:
            query = f"SELECT * FROM ({query}) t WHERE {_key_range_sql(column, bounds)}"
        min_key, max_key = self._load(
            f"SELECT MIN({column}) AS low_key, MAX({column}) AS high_key FROM ({query}) t"
        ).first()
        if not isinstance(min_key, (Number, date)):
            return self._load(query)
        to_bound = str if isinstance(min_key, date) else int
        return self._load(
            query,
            partitionColumn=key,
            lowerBound=to_bound(min_key),
            upperBound=to_bound(max_key),
            numPartitions=self.database.connections,
        )

    def _load(self, query: str, **options) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            **self.database.options(), **options
        )
        return reader.options(dbtable=f"({query}) q", fetchsize=self.fetch_rows).load()


def _validate_template(template: str) -> None:
    if TABLE_PLACEHOLDER not in template:
        raise SettingError(f"the query template must contain {TABLE_PLACEHOLDER}")


def _key_range_sql(column: str, bounds: KeyRange) -> str:
    lower, upper = bounds
    return f"{column} <= {upper}" + (
        "" if lower is None else f" AND {column} > {lower}"
    )


def _union_by_schema(
    spark: SparkSession, tables: Mapping[str, DataFrame], key: str | None
) -> list[DataFrame]:
    """Union `tables` into one DataFrame per schema, or a single empty DataFrame if there are no tables."""
    dfs_by_schema = defaultdict(list)
    for name, df in tables.items():
        dfs_by_schema[tuple(df.dtypes)].append(
            df.withColumn("tbl_name", prevent_inlining(lit(name)))
        )
    unioned_dfs = [reduce(DataFrame.union, group) for group in dfs_by_schema.values()]
    return unioned_dfs or [
        create_local_df(spark, [], f"tbl_name string, {quoted(key or 'row_id')} bigint")
    ]


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, which stays shallow even for thousands of tables."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
