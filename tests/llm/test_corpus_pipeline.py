import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from areastat.llm.queries import TOKENIZER_FILE
from areastat.llm.tables import read_table
from areastat.llm.tokens import serialise_ids, resolve_tokenizer_file
from areastat.operators.reshape import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    insert_insults,
    make_menu_text,
    make_prose,
    with_conflicting_columns,
)

ORIGINAL = make_prose(200, seed=1001)
OPENING = make_prose(100, seed=1002)
# Maps doc_id to (text, stage expected to drop the document or None if it is kept).
PLANTED_DOCUMENTS = {
    1000: (ORIGINAL, None),
    1001: (None, "quality_rules"),
    1002: ("", "quality_rules"),
    1003: (make_menu_text(60, seed=1003), "quality_rules"),
    1004: (insert_insults(make_prose(80, seed=1004), seed=1), "toxicity"),
    1005: (ORIGINAL, "ngram_jaccard_join"),
    1006: (f"{ORIGINAL} The end.", "ngram_jaccard_join"),
    1007: (make_prose(60, seed=1001), "substring_dedup"),
    1008: (f"{OPENING}\n{make_prose(60, seed=1001)}", None),
    1009: (make_prose(30_000, seed=1009), None),
}


def write_corpus(spark, corpus_dir, rows, labels):
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long")),
        "kept",
        "score",
        "n_words",
        "ids",
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_dataframe(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    text_factories = (
        lambda seed: make_prose(80, seed),
        lambda seed: make_menu_text(40, seed),
        lambda seed: insert_insults(make_prose(80, seed), seed),
    )
    rows = [(n, text_factories[n % 3](n), "en", "web") for n in range(300)]
    rows += [
        (doc_id, text, None, None) for doc_id, (text, _) in PLANTED_DOCUMENTS.items()
    ]
    rows += [
        (1000, ORIGINAL, None, None),
        (None, make_prose(70, seed=1010), None, None),
    ]
    labels = [(n, int(n % 3 != 1), int(n % 3 == 2)) for n in range(300)]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    corpus_pipeline.main(["--input", corpus_dir, "--output", corpus_dir])
    return corpus_dir


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    expected_ids = set(PLANTED_DOCUMENTS)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = read_table(spark, folder, name)
        expected_ids -= {
            doc_id
            for doc_id, (_, drop_stage) in PLANTED_DOCUMENTS.items()
            if drop_stage == name
        }
        assert {
            row.doc_id for row in stage_df.where("doc_id >= 1000").collect()
        } == expected_ids
        assert stage_df.dtypes == read_table(spark, folder, "documents").dtypes
        assert_conflicting_columns_preserved(stage_df)


def test_packed_sequences_match_cleaned_text(spark, folder):
    expected_texts = {n: make_prose(80, n) for n in range(0, 300, 3)}
    expected_texts |= {
        1000: ORIGINAL,
        1008: f"{OPENING}\n",
        1009: PLANTED_DOCUMENTS[1009][0],
        None: make_prose(70, seed=1010),
    }
    deduplicated = read_table(spark, folder, "substring_dedup").collect()
    assert {row.doc_id: (row.text, row.n_chars) for row in deduplicated} == {
        n: (text, len(text)) for n, text in expected_texts.items()
    }
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(TOKENIZER_FILE)))
    token_ids_by_doc = dict.fromkeys(expected_texts, b"")
    for row in read_table(spark, folder, "best_fit_packing").orderBy("piece").collect():
        token_ids_by_doc[row.doc_id] += row.ids
    assert token_ids_by_doc == {
        doc_id: serialise_ids([*tokenizer.encode(text).ids, 0])
        for doc_id, text in expected_texts.items()
    }
    byte_lengths = [
        len(row.ids) for row in read_table(spark, folder, "sequences").collect()
    ]
    assert (
        sum(byte_lengths) == sum(map(len, token_ids_by_doc.values()))
        and max(byte_lengths) == 4 * 2048
    )


def test_yields_report_counts_after_each_stage(spark, folder):
    rows = read_table(spark, folder, "yields").orderBy("step").collect()
    assert [row.documents for row in rows if row.lang == "en"] == [
        300,
        200,
        100,
        100,
        100,
    ]
    assert [row.documents for row in rows if row.lang is None] == [12, 9, 8, 5, 4]
    assert [row.characters for row in rows if row.lang == "en"][-1] == sum(
        len(make_prose(80, n)) for n in range(0, 300, 3)
    )


def test_resume_restarts_from_first_incomplete_stage(
    spark, folder, tmp_path, monkeypatch
):
    output = shutil.copytree(folder, tmp_path / "interrupted")
    executed_stages = []
    shutil.copytree(
        output / "toxicity.parquet",
        output / "broken.parquet",
        ignore=shutil.ignore_patterns("*_SUCCESS*"),
    )

    def make_spy_stage(name):
        return name, lambda spark, docs, sf_dir: executed_stages.append(
            name
        ) or docs.where("doc_id < 9")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        list(map(make_spy_stage, ["toxicity", "broken", "substring_dedup", "new"])),
    )
    result = corpus_pipeline.run(spark, folder, str(output), resume=True)
    assert executed_stages == ["broken", "substring_dedup", "new"] and sorted(
        row.doc_id for row in result.collect()
    ) == [0, 3, 6]
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(spark, folder, str(output))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
