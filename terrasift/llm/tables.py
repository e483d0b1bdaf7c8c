"""Schema definitions for the corpus tables."""

from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType

from terrasift.sources.schemas import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": LongType(),
        "text": StringType(),
        "lang": StringType(),
        "source": StringType(),
        "n_chars": LongType(),
    },
)
LABELS = TableSpec("labels", {"doc_id": LongType(), "quality": IntegerType()})
BENCHMARK = TableSpec("benchmark", {"item_id": LongType(), "text": StringType()})
PAGES = TableSpec(
    "pages", {"page_id": LongType(), "url": StringType(), "html": StringType()}
)
EMBEDDINGS = TableSpec(
    "embeddings", {"vec_id": LongType(), "embedding": ArrayType(DoubleType())}
)
