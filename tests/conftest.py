"""Fixtures for the shared Spark session, sample tables and temporary directories.

TEST_DATA_DIR points to the directory containing the sample datasets.
"""

import base64
import os
from functools import cache
from pathlib import Path

import pytest

from catchment.jobs.site import KEY_SETTING
from catchment.operators.ordered import SPAN_ROWS_CONF_KEY
from catchment.session import SMALL_BYTES_SETTING, build_session
from catchment.storage.folders import Folder
from tests.support import EXAMPLE_KEY, SampleData, SampleJobRunner


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "catchment-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:ReservedCodeCacheSize=512m -Dderby.system.home={tmp_dir}",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            KEY_SETTING: EXAMPLE_KEY,
            # Results must not depend on the session time zone, so run the tests in an unusual one.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    return SampleData(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def few_samples():
    return SampleData(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def many_samples():
    return SampleData(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def sample_runs(spark, samples, tmp_path_factory):
    return SampleJobRunner(spark, samples, tmp_path_factory.mktemp("runs"))


@pytest.fixture
def area(tmp_path):
    """Return an empty landing area for a test to populate."""
    return SampleData(tmp_path / "landing")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "work")


@pytest.fixture
def as_if_large(spark):
    """Treat every table as too large to broadcast, and split ordered groups into spans of only a few rows."""
    settings = {SMALL_BYTES_SETTING: "-1", SPAN_ROWS_CONF_KEY: "7"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def decrypt(spark):
    """Provide a function that decrypts AES-CBC directly with the JDK and returns None for invalid ciphertext."""
    crypto = spark._jvm.javax.crypto

    @cache
    def get_cipher(key):
        cipher = crypto.Cipher.getInstance("AES/CBC/NoPadding")
        cipher.init(
            2,
            crypto.spec.SecretKeySpec(key.encode(), "AES"),
            crypto.spec.IvParameterSpec(bytes(16)),
        )
        return cipher

    def decrypt_text(text, key=EXAMPLE_KEY):
        try:
            ciphertext = base64.b64decode(text, validate=True)
        except ValueError:
            return None
        if len(ciphertext) < 32 or len(ciphertext) % 16:
            return None
        padded = bytes(get_cipher(key).doFinal(ciphertext))[16:]
        pad_size = padded[-1]
        return (
            padded[:-pad_size]
            if 1 <= pad_size <= 16 and padded.endswith(bytes([pad_size] * pad_size))
            else None
        )

    return decrypt_text
