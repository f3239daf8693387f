from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus(test_data: Path) -> Path:
    """Return the path to a corpus of about 1,000 documents."""
    return test_data / "sf0.01"
