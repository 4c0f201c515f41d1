"""Shared fixtures for the corpus tests."""

import pytest

from curbside.llm import frames, shards, tasks
from tests.llm.corpora import write_with_edge_case_texts


@pytest.fixture(scope="package")
def data_dir(data_root, tmp_path_factory):
    """Return a data directory with the sample and edge-case documents, split across two files."""
    return write_with_edge_case_texts(
        data_root / "sf0.01", tmp_path_factory.mktemp("corpus")
    )


@pytest.fixture
def as_if_huge(monkeypatch):
    """Force the large-corpus code paths: many shards and blocks, and no broadcasts."""
    monkeypatch.setattr(shards, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 4_000)
    monkeypatch.setattr(tasks, "BATCH_BYTES", 300_000)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test twice: once with the default settings and once with `as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
