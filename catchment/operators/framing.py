"""Convert received datagrams and fetched responses to raw records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from catchment.functions.text import extract_host, is_blank, trim_whitespace


def frame_datagrams(datagrams: DataFrame, split_lines: bool = False) -> DataFrame:
    """Convert datagrams with `peer` and `body` columns to raw records.

    By default, each body becomes one unmodified message with `line_no` 1. With `split_lines`, the body
    is split on line feeds, the lines are numbered from 1 and trimmed, and blank lines are dropped.
    """
    records = datagrams.withColumn("origin", extract_host("peer")).drop("peer")
    if not split_lines:
        return records.withColumn("line_no", lit(1)).withColumnRenamed(
            "body", "message"
        )
    exploded = records.selectExpr(
        "*", r"posexplode(split(body, '\n')) AS (line_no, message)"
    ).drop("body")
    lines = exploded.filter(~is_blank("message"))
    return lines.withColumns(
        {"line_no": expr("line_no + 1"), "message": trim_whitespace("message")}
    )


def responses_to_records(responses: DataFrame) -> DataFrame:
    """Convert responses with `url` and `html` columns to raw records, using the URL's host as `origin`."""
    return responses.withColumn(
        "origin", expr("try_parse_url(url, 'HOST')")
    ).withColumnRenamed("html", "message")
