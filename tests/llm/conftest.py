import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text) pairs, with the table's other columns."""

    def build(rows):
        full = [(i, text, "en", f"src{(i or 0) % 3}", None if text is None else len(text)) for i, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return build
