"""Fixtures for data directories with edge-case and empty corpus tables."""

import os
from pathlib import Path

import pytest

from tapeline.llm.queries import PIECE_MODEL_FILE
from tests.llm.corpora import write_edge_case_corpus


@pytest.fixture(autouse=True)
def few_partitions(request: pytest.FixtureRequest) -> None:
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")("spark.sql.shuffle.partitions", 3)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    write_edge_case_corpus(corpus_dir)
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    write_edge_case_corpus(corpus_dir, slice(0))
    return str(corpus_dir)


@pytest.fixture(scope="session")
def model_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
