"""Shared tokenizer and document dataset fixtures for the corpus tests."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fleetgauge.llm.bpe_vocabulary import DEFAULT_TOKENIZER_FILE, load_vocabulary
from tests.llm.documents import document_table, edge_case_rows


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def shared_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=["shared", "odd", "empty"])
def corpus_dir(request, shared_dir, tmp_path_factory):
    """Return a directory containing the shared, edge-case or empty documents table."""
    if request.param == "shared":
        return shared_dir
    directory = tmp_path_factory.mktemp(f"{request.param}-documents")
    pq.write_table(
        document_table(edge_case_rows() if request.param == "odd" else []),
        directory / "documents.parquet",
    )
    return str(directory)
