"""Queries that run each operator with its production settings over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    to_json,
    transform,
)

from shopmood.llm.audit import (
    QUALITY_FILTERS,
    audit_orders,
    count_masks,
    flag_documents,
)
from shopmood.llm.embeddings import find_near_vectors
from shopmood.llm.exact_dedup import find_exact_duplicates
from shopmood.llm.fill_in_middle import LINE_PATTERN, apply_fim_transform, restore_text
from shopmood.llm.jaccard import find_near_copies
from shopmood.llm.licenses import scan_licenses
from shopmood.llm.packing import pack_documents
from shopmood.llm.personal_data import find_personal_data, fit_span_classifier
from shopmood.llm.personal_data.candidates import STRICT_KINDS
from shopmood.llm.pieces import sample_pieces
from shopmood.llm.tables import read_table
from shopmood.llm.token_files import read_token_files, write_token_files
from shopmood.llm.tokenizing import get_tokenizer_path
from shopmood.llm.top_k import quantize, top_k_search
from shopmood.llm.toxicity import fit_toxicity, score_toxicity
from shopmood.llm.url_filter import ALLOW, BLOCK, classify_urls
from shopmood.sources.storage import make_temp_path, create_small_df

# Host, path and verdict.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def top_k_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by quantized inner product for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest matching rule in `URL_RULES` and its verdict. Unmatched pages are allowed."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of those flagged as certain."""
    docs = read_table(spark, data_dir, "documents")
    detections = find_personal_data(docs, fit_span_classifier(docs))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's location, length and checksum."""
    output_path = output_dir or make_temp_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_path, tokenizer_path, end_id=0
    )
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_near_copies(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each segment's position and checksum."""
    segments = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their strictest terms, and its notices with their text diffs as JSON."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "terms",
        size("notices").cast("long").alias("n_notices"),
        to_json("notices").alias("notices"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("clauses").cast("long").alias("n_clauses"),
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and report whether it decodes to the original text."""
    model_path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    sampled = sample_pieces(read_table(spark, data_dir, "documents"), model_path)
    return sampled.select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_pieces"),
        "lossless",
        "piece_ids",
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a line-level fill-in-the-middle example per document, with digests of the output and the restored text."""
    examples = apply_fim_transform(
        read_table(spark, data_dir, "documents"),
        unit=LINE_PATTERN,
        percent=100,
        spm_percent=50,
        seed=7,
    )
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restore_text(), 256),
    }
    return examples.withColumns(digests).drop("output")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per language what each of the five quality filters removes at its step in each of the 120 orderings."""
    flags = flag_documents(read_table(spark, data_dir, "documents"), QUALITY_FILTERS)
    audit = audit_orders(
        count_masks(flags, read_table(spark, data_dir, "labels")), list(QUALITY_FILTERS)
    )
    return audit.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster, linking same-label vectors with cosine similarity >= 0.98."""
    return find_near_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.98)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the training split, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the tokenizer, EOS token id and sequence length used for training."""
    return pack_documents(
        docs,
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        capacity=2048,
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
