import pytest

from tests.support import read_rows


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Realistic texts, including low-quality documents, duplicates, PII and benchmark passages."""
    return [row["text"] for row in read_rows(sample_dir, "documents")]
