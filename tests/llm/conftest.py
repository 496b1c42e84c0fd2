"""Shared table fixtures for the corpus operator tests."""

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_dir(request, samples):
    return str(samples / request.config.getoption("--tables", "sf0.01"))


@pytest.fixture(scope="session")
def corpus_duck(corpus_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "embeddings"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        yield connection
