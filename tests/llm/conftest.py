import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shared int, spans string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents numbered from 1, with columns whose names the operators use themselves."""

    def build(*texts):
        return spark.createDataFrame([(i, t, "en", f"s{i % 4}", len(t or ""), 1, "x") for i, t in enumerate(texts, 1)], DOCS)

    return build
