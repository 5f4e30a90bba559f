import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Columns besides the documents' own, with names that operators might use inside.
CLASHING = ["key", "hash", "size", "slot", "bucket", "id", "tokens", "fingerprint", "share"]
SCHEMA = StructType(
    [StructField("doc_id", LongType()), StructField("text", StringType())]
    + [StructField(c, StringType()) for c in ("lang", "source", *CLASHING)]
)


@pytest.fixture()
def documents(spark):
    """Make documents from (doc_id, text) or (doc_id, text, source) rows."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", *CLASHING) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture()
def odd_rows():
    """Made-up texts: NULL, empty, blank, very long, repeated, and not only Latin."""
    return [
        (1, None, None),
        (2, "", "a"),
        (3, " \t\n", "a"),
        (4, "one", "a"),
        (5, "the quick brown fox jumps over the lazy dog " * 3000, "a"),
        (6, "Γειά σου Κόσμε — it’s fine…", "b"),
        (7, "the quick brown fox", "b"),
        (8, "the quick brown fox", None),
        (9, "the quick brown fox", "a"),
        (10, "naïve café №5 x\x1cy z", "b"),
    ]
