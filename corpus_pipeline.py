"""Build packed training sequences from raw documents: filter toxic text, deduplicate, redact PII, and pack.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All stages except the last
preserve the input columns. Throughout, null text is treated as empty, extra columns are passed through, and empty input
produces empty output. A row is never dropped just because its id is null or shared with a different text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from shopmood.llm.exact_dedup import drop_exact_duplicates
from shopmood.llm.jaccard import drop_near_copies
from shopmood.llm.personal_data import fit_span_classifier, redact
from shopmood.llm.queries import training_labels, training_pieces
from shopmood.llm.tables import read_table
from shopmood.llm.toxicity import drop_toxic, fit_toxicity
from shopmood.sources.storage import make_temp_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training labels in ``sf_dir`` and drop rows that score 0.5 or higher."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, linked by Jaccard similarity >= 0.8 on 5-word shingles."""
    return drop_near_copies(docs, words=5, threshold=0.8)


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, keeping every row. ``n_chars`` is recomputed where the text changed."""
    originals = docs.select(struct("*").alias("row"), "text")
    redacted = redact(originals, fit_span_classifier(docs))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_changed = col("text") != col("row.text")
        row = row.withField(
            "n_chars", when(text_changed, length("text")).otherwise(col("row.n_chars"))
        )
    return redacted.select(row.alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token ids and their positions in packed 2,048-token sequences."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes ``<stage>.parquet``, which the next one reads.

    ``output_dir`` must not already contain those tables. It defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or make_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}.parquet")
        docs = read_table(spark, base_dir, name)
    return docs
