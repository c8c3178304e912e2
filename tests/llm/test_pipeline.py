"""Tests for the five pipeline stages on a small corpus with injected cases. All texts and insults are synthetic."""

import pytest

import corpus_pipeline
from quayline.execution import materialize, create_small_dataframe
from quayline.llm.mixing import build_balanced_recipe, build_mix_schedule
from tests.llm.corpora import mutate_words, random_words, table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
CLEAN = range(200)
TOXIC = range(200, 260)
COPIES = range(260, 280)
LEAKS = range(280, 290)
BLANK_DOC_IDS = (300, 301)


def write_tables(spark, folder, documents, labels, benchmark) -> str:
    table(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_small_dataframe(
        spark, benchmark, "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture
def planted_dir(spark, chance, tmp_path) -> str:
    item, corpus = random_words(chance, 25), {
        doc_id: random_words(chance, 150) for doc_id in CLEAN
    }
    corpus |= {
        doc_id: [*random_words(chance, 70), "nitwit", *random_words(chance, 70)]
        for doc_id in TOXIC
    }
    corpus |= {
        doc_id: mutate_words(chance, corpus[doc_id % 7], doc_id % 3)
        for doc_id in COPIES
    }
    corpus |= {doc_id: random_words(chance, 99) + item for doc_id in LEAKS}
    rows = [
        (doc_id, " ".join(words), "en", "web" if doc_id % 4 else "books")
        for doc_id, words in corpus.items()
    ]
    rows += [
        (300, None, None, None),
        (301, "", None, None),
        rows[50],
        (None, "no id", "en", "web"),
    ]
    return write_tables(
        spark,
        tmp_path,
        rows,
        [(n, int(n in TOXIC)) for n in corpus],
        [(1, " ".join(item))],
    )


def test_stages_drop_expected_documents_and_records_follow_mix_order(
    spark, planted_dir
):
    results = [spark.read.parquet(f"{planted_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], planted_dir)))
    documents, non_toxic, deduplicated, decontaminated, mixed, records = results

    def collect_ids(df) -> list[int]:
        return sorted(row.doc_id for row in df.filter("doc_id IS NOT NULL").collect())

    assert collect_ids(non_toxic) == sorted(
        [50, *CLEAN, *COPIES, *LEAKS, *BLANK_DOC_IDS]
    )
    assert collect_ids(deduplicated) == [*CLEAN, *LEAKS, *BLANK_DOC_IDS]
    assert collect_ids(decontaminated) == [*CLEAN, *BLANK_DOC_IDS]
    assert mixed.dtypes == documents.dtypes
    assert mixed.exceptAll(decontaminated).isEmpty()
    source_counts = dict(mixed.groupBy("source").count().collect())
    assert source_counts["books"] == 50
    assert 100 < source_counts["web"] < 120
    schedule = (
        build_mix_schedule(decontaminated, build_balanced_recipe(decontaminated))
        .filter("selected")
        .orderBy("position")
    )
    assert (
        records.orderBy("start").select("doc_id").collect()
        == schedule.select("doc_id").collect()
    )


def test_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
