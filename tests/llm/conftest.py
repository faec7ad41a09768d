"""Shared tokenizer and Spark config fixtures for the corpus tests."""

import os

import pytest

from outskirts.llm.queries import MODEL_FILE, standard_tokenizer


@pytest.fixture(scope="session")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@pytest.fixture(scope="session")
def tokenizer(spark):
    return standard_tokenizer(spark)


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, since these tests run many jobs on tiny tables where extra tasks only add overhead."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
