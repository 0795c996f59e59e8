"""Mine recurring patterns from log lines.

Follows the frequent-word method of Vaarandi, "A Data Clustering Algorithm for Mining Patterns from Event
Logs" (2003): tokens that are frequent at their position become literals, and all others become wildcards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
)

from catchment.operators.joins import lookup_join
from catchment.storage.folders import materialize

WILDCARD = "<*>"

_SYSLOG_HEADER = r"\A(?:<\d*>)?(?:[A-Z][a-z]{2} [ \d]\d \d\d:\d\d:\d\d \S+ )?"
_SEPARATORS = r"\s=|&"
# Runs of separators are tokens too, so patterns preserve the original delimiters.
_TOKEN_PATTERN = rf"[^{_SEPARATORS}]++|[{_SEPARATORS}]++"
_TOKEN_WITH_DIGIT_PATTERN = (
    rf"(?<![^{_SEPARATORS}])[^\d{_SEPARATORS}]*+\d[^{_SEPARATORS}]*+"
)


def mine_log_patterns(
    lines: DataFrame, min_share: float = 0.03, min_lines: int = 3
) -> DataFrame:
    """Return one row per pattern in the `message` column. Each line is assigned to exactly one pattern.

    Each row has the `pattern`, a matching `regex` for use in a tag or discard rule, the number of
    `lines` and their `share`, first_seen, last_seen and an `example` with numbers replaced by 0.
    A token is a literal if it appears at the same position in at least `min_lines` and `min_share`
    of the lines with the same first token.
    """
    # Most lines differ only in their numbers. Masking those and pre-aggregating leaves far fewer rows to tokenise.
    body = substring(
        "message",
        length(regexp_extract("message", _SYSLOG_HEADER, 0)) + 1,
        lit(2**31 - 1),
    )
    masked_lines = lines.groupBy(
        regexp_replace(body, r"[0-9]+", "0").alias("example")
    ).agg(
        expr("count(*) AS lines"),
        expr("min(received_at) AS first_seen"),
        expr("max(received_at) AS last_seen"),
    )
    masked_tokens = regexp_extract_all(
        regexp_replace("example", _TOKEN_WITH_DIGIT_PATTERN, WILDCARD),
        lit(_TOKEN_PATTERN),
        0,
    )
    tokenised = materialize(
        masked_lines.withColumn("words", masked_tokens).selectExpr(
            "*", "ifnull(get(words, 0), '') AS head"
        )
    )
    first_token_counts = tokenised.groupBy("head").agg(expr("sum(lines) AS head_lines"))
    token_counts = (
        tokenised.selectExpr("head", "lines", "posexplode(words)")
        .groupBy("head", "pos", "col")
        .agg(expr("sum(lines) AS uses"))
    )
    frequent_tokens = (
        lookup_join(
            token_counts.filter(f"uses >= {min_lines}"), first_token_counts, ["head"]
        )
        .filter(f"uses >= head_lines * {min_share}D")
        .groupBy("head")
        .agg(
            expr("collect_list(concat(pos, ' ', col)) AS fixed"),
            expr("max(pos) AS last_fixed"),
        )
    )
    is_frequent = (
        "if(pos <= last_fixed, array_contains(fixed, concat(pos, ' ', word)), false)"
    )
    pattern_tokens = (
        f"transform(words, (word, pos) -> if({is_frequent}, word, '{WILDCARD}'))"
    )
    collapsed_pattern = rf"regexp_replace(array_join({pattern_tokens}, ''), r'<\*>(?:\s*+<\*>)++', '{WILDCARD}')"
    patterns = (
        lookup_join(tokenised, frequent_tokens, ["head"])
        .groupBy(expr(collapsed_pattern).alias("pattern"))
        .agg(
            expr("sum(lines) AS lines"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
            expr("min(example) AS example"),
        )
    )
    escaped = r"regexp_replace(pattern, r'[\\.\[\]{}()*+?^$|]', r'\\$0')"
    regex = rf"replace({escaped}, r'<\*>', '.*')"
    return patterns.select(
        "pattern",
        expr(regex).alias("regex"),
        "lines",
        (col("lines") / tokenised.agg(F.sum("lines")).scalar()).alias("share"),
        "first_seen",
        "last_seen",
        "example",
    )
