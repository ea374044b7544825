import pytest

SCHEMA = "doc_id long, text string, lang string, source string, _text string, size int, component int, row int"


@pytest.fixture()
def documents(spark):
    """Build documents from (doc_id, text[, source]); the other columns have names that operators use inside."""
    def build(*rows):
        return spark.createDataFrame(
            [(r[0], r[1], None, r[2] if len(r) > 2 else None, "x", 1, None, 2) for r in rows], SCHEMA).repartition(3)
    return build
