import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Rows of made-up documents, with columns whose names the operators use themselves."""
    def make(*rows):
        padded = [(*r, *(None,) * (4 - len(r)), "extra", 7) for r in rows]
        return spark.createDataFrame(
            padded, "doc_id long, text string, lang string, source string, row_key string, tokens long")

    return make
