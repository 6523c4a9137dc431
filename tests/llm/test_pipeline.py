"""Test the pipeline on a corpus with one injected case per stage, plus edge-case rows."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_helper_columns_unchanged,
    make_documents,
    replace_random_words,
    generate_text,
    with_helper_columns,
)
from tests.support import make_df

BENCHMARK_ITEM = generate_text("item", 30)
# Fake credential, used only for testing.
SECRET = "password=hunter22"
CLEAN_TEXTS = {
    n: generate_text(n, 120, "north" if n % 2 else "south") for n in range(40)
}
TEXTS = CLEAN_TEXTS | {
    50: None,
    51: "",
    52: "12 34",
    53: "中文的文本 zzqx jjwq",
    60: CLEAN_TEXTS[1],
    61: replace_random_words(CLEAN_TEXTS[2], 1, 1),
    70: f"{generate_text(70, 60_000)} {BENCHMARK_ITEM}",
    80: f"{generate_text(80, 50)} {SECRET}",
    None: generate_text("no id", 60),
}


@pytest.fixture(scope="module")
def corpus(spark):
    langs = {n: "north" if n % 2 else "south" for n in range(30)}
    rows = [
        (
            n,
            text,
            langs.get(n),
            ("web", "books", None)[(n or 0) % 3],
            text and len(text) or None,
        )
        for n, text in TEXTS.items()
    ]
    docs = make_documents(
        spark, rows + rows[:2], "lang STRING, source STRING, n_chars BIGINT"
    )
    docs = with_helper_columns(docs)
    return docs.withColumns(
        dict.fromkeys(("score", "contaminated", "secrets", "size"), docs.key)
    )


def write_data_folder(data_dir, docs):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_df(
        docs.sparkSession, [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, corpus, tmp_path):
    data_dir = write_data_folder(tmp_path, corpus)
    docs = corpus
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == corpus.dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        outputs.append(docs.collect())
        assert_helper_columns_unchanged(outputs[-1])

    language_filtered, deduplicated, decontaminated, masked, mixed = outputs
    assert {row.doc_id for row in language_filtered} == TEXTS.keys() - {50, 51, 52, 53}
    assert sorted(row.doc_id or 0 for row in deduplicated) == [0, *CLEAN_TEXTS, 70, 80]
    assert set(decontaminated) == {row for row in deduplicated if row.doc_id != 70}
    (changed_row,) = set(masked) - set(decontaminated)
    assert len(masked) == len(decontaminated)
    assert changed_row.text == TEXTS[80].replace(SECRET, "[SECRET]")
    assert changed_row.n_chars == len(changed_row.text)

    assert {row[:-1] for row in mixed} <= set(masked)
    total_words = sum(len(row.text.split()) for row in masked)
    for source, weight in (("books", 5), ("web", 2), (None, 1)):
        sampled_words = sum(
            len(row.text.split()) for row in mixed if row.source == source
        )
        assert sampled_words == pytest.approx(total_words * weight / 8, abs=61)


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    docs = make_documents(
        spark, [(1, "words", None), (2, "123", None), (3, None, None)], "lang STRING"
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, "").collect() == [
        (1, "words", None)
    ]


def test_runs_on_empty_corpus_and_retains_only_final_output(spark, corpus, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    mixed_df = corpus_pipeline.run(spark, write_data_folder(tmp_path, corpus.limit(0)))
    assert (mixed_df.columns, mixed_df.count()) == ([*corpus.columns, "copy"], 0)
    (output_path,) = set(checkpoint_dir.iterdir()) - existing_paths
    assert output_path.name.startswith("source_mix")
    assert (tmp_path / "documents.parquet").exists()
