import os

import pytest

from marquee.llm.queries import BYTE_PAIR_FILE, WORD_PIECE_FILE


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    """Path to a sample corpus with 1,000 documents, their labels and some embeddings."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def byte_pair_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_PAIR_FILE)


@pytest.fixture(scope="session")
def word_piece_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_PIECE_FILE)


@pytest.fixture
def shrink(monkeypatch):
    """Override a module's size limits so that small inputs exercise the large-input code paths."""

    def set_limits(module: str, **limits: int) -> None:
        for name, value in limits.items():
            monkeypatch.setattr(f"marquee.{module}.{name}", value)

    return set_limits
