"""A five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of input tables. Stages
preserve the input columns regardless of their names; only the last adds or replaces ``copy``.
All stages process texts without truncation and accept empty input. Outside the deduplication
stage, duplicate rows and rows with a null ID get no special handling.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from annals.llm.decontamination import flag_contaminated
from annals.llm.frames import materialize_with_cleanup
from annals.llm.language import identify_languages, fit_language_models
from annals.llm.mixing import mix_sources, explode_copies
from annals.llm.near_duplicates import drop_near_duplicates
from annals.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from annals.llm.secret_scan import redact_secrets, scan_secrets

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

# Below this score, even the best-matching language model compresses the text by less than 20%.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose text matches one of the languages labelled in the corpus.

    Drops null texts, texts without letters, gibberish and unknown scripts. A null or incorrect
    ``lang`` does not penalize a document. If there are no labels, any text with a letter is kept.
    """
    language_models = fit_language_models(docs)
    if not language_models:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_pack_rows(docs), language_models)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group by lowest ID (nulls last)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    flagged_df = flag_contaminated(
        _pack_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for redacted texts.

    No rows are dropped. Rows without secrets are unchanged, including their null values.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(size("secrets") > 0, F.length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return (
        redact_secrets(scan_secrets(_pack_rows(docs)))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by ``SOURCE_WEIGHTS``, returning one row per ``copy``, up to three per document.

    Roughly preserves the total word count. Null is its own source; texts with no words are dropped.
    """
    mixed_df = mix_sources(_pack_rows(docs, "doc_id", "source"), SOURCE_WEIGHTS)
    row = col("row").withField("copy", col("copy"))
    return explode_copies(mixed_df).select(row.alias("row")).select("row.*")


STAGES: list[Stage] = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet.

    Once a stage is written, its scratch tables and the previous stage's output are deleted, so the
    shared folder holds at most two copies of the corpus.
    """

    def run_stages(stages: list[Stage]) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream, (name, stage_fn) = stages
        return materialize_with_cleanup(
            lambda: stage_fn(spark, run_stages(upstream), sf_dir), name
        )

    return run_stages(STAGES)


def _pack_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select operator inputs plus a ``row`` struct that protects all columns from overwrites."""
    return docs.select(struct("*").alias("row"), "text", *extra_columns)
