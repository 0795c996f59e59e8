"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa

from catchment.llm.texts import Texts
from catchment.session import create_local_df

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "document",
    "spans",
    "kept",
    "size",
    "fingerprint",
    "count",
    "length",
    "copies",
    "start",
    "group",
)


def generate_text(seed, num_words=80, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding `n_chars` and `CONFLICTING_COLUMN_NAMES`."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    docs_df = create_local_df(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return docs_df.selectExpr(
        "*",
        "bigint(length(text)) AS n_chars",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
    )


def make_texts(*texts):
    return Texts.of(pa.array([text.encode() for text in texts], pa.binary()))


SHARED_TEXT = generate_text("shared", 70)

# Covers nulls in every column, empty and very long texts, unusual whitespace, ties, and duplicate rows and ids.
EDGE_CASE_ROWS = [
    (-5, generate_text(1), None, None),
    (0, None),
    (1, ""),
    (2, " \t\n\v\f\r"),
    (3, f"{generate_text(2)}\n{SHARED_TEXT}  é中\U0001f600 no break\x1f\x00"),
    (
        4,
        f"\t{SHARED_TEXT.replace(' ', chr(10), 5)} {generate_text(3)} {SHARED_TEXT}\n",
        "de",
        "books",
    ),
    (5, generate_text(4)),
    (5, generate_text(4)),
    (5, generate_text(5) + " " + SHARED_TEXT),
    (6, generate_text(4), "en", None),
    (None, SHARED_TEXT),
    (7, "ab " * 3000),
    (8, "x" * 5000 + " " + "ab " * 70),
    (9, "x" * 70),
    (2**40, generate_text(6, 60_000) + " " + generate_text(1), "en", "books"),
]
