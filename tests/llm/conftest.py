import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts; ids count from 0, or come as (id, text) pairs."""
    def build(rows, sources=("a", "b"), **extra):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        table = [(i, t, "en", sources[n % len(sources)], len(t or "")) for n, (i, t) in enumerate(rows)]
        return spark.createDataFrame(table, DOCUMENT)

    return build
