"""Queries that run the corpus operators on a data directory's tables with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    length,
    lit,
    map_from_arrays,
    octet_length,
    sha2,
    size,
    transform,
)

from annals.llm import warc
from annals.llm.decontamination import flag_contaminated
from annals.llm.frames import stored
from annals.llm.language import identify_languages, fit_language_models
from annals.llm.mixing import mix_sources
from annals.llm.near_duplicates import group_near_duplicates
from annals.llm.quality_model import score_quality, train_quality_model
from annals.llm.quality_rules import apply_quality_rules, fit_language_profiles
from annals.llm.repeated_passages import remove_repeated_passages
from annals.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from annals.llm.url_filter import apply_url_rules
from annals.operators.skew import lookup_join
from annals.sources.files import Location
from annals.sources.tables import table_path
from annals.workspace import new_folder

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
SOURCE_WEIGHTS = (5, 2, 1)
GOOD_QUALITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the full Parquet table ``table_name``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed for sharing 50-byte spans with an earlier one."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=50
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions = identify_languages(
        docs, fit_language_models(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "margin")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a fifth of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = train_quality_model(
        docs, train_labels.select("doc_id", col("quality").alias("label"))
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    rule_map = map_from_arrays(lit(list(URL_RULES)), lit(list(URL_RULES.values())))
    rules = spark.range(1, numPartitions=1).select(
        explode(rule_map).alias("rule", "verdict")
    )
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the known-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    flagged = flag_contaminated(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "best_item", "containment"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using profiles fitted on the same corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return apply_quality_rules(docs, fit_language_profiles(docs)).drop("text", "lang")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document adds to a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its minimum ``doc_id``."""
    clustered = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "class_id", "class_size")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared directory, and list the records read back."""
    archive_dir = new_folder(spark, "web_archive")
    index = warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    Location(spark, archive_dir).remove_on_exit()
    records = stored(
        warc.read_records(index, archive_dir)
        .withColumn("bytes", length("payload").cast("bigint"))
        .drop("payload", "url"),
        "records",
    )
    responses = (
        records.filter("record_type = 'response'")
        .selectExpr(
            "record_id AS refers_to",
            "page_id AS response_id",
            "bytes AS response_bytes",
        )
        .distinct()
    )
    return lookup_join(records, responses, ["refers_to"]).selectExpr(
        "page_id",
        "coalesce(bytes, response_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "response_id AS refers_to",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
