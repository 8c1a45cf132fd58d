"""Build packed training sequences from raw documents: two filters, two deduplication stages, then packing.

Each stage takes the session, the previous stage's output and the input directory. All stages except the last preserve
the input columns. The filters are trained on the directory's ``labels`` table, excluding the 20% holdout set.

Null, empty and very short texts are dropped in the first stage, and rows are deduplicated by id in the third. Null
ids, languages and sources pass through, long texts are not truncated, extra columns are preserved regardless
of their names, and empty input produces empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm import packing
from areastat.llm.frames import nest_rows, unnest_rows
from areastat.llm.jaccard import drop_near_duplicates
from areastat.llm.quality import assess_quality, fit_line_model
from areastat.llm.queries import TOKENIZER_FILE
from areastat.llm.substrings import remove_repeated_passages
from areastat.llm.tables import read_table, read_training_labels
from areastat.llm.tokens import resolve_tokenizer_file
from areastat.llm.toxicity import fit_toxicity_model, score_toxicity
from areastat.operators.reshape import union_all
from areastat.session import build_session
from areastat.sources import files
from areastat.workspace import make_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate.

    Null and empty texts are dropped. Rows are scored independently on their full text, so duplicates score the same.
    """
    model = fit_line_model(docs, read_training_labels(spark, sf_dir))
    return unnest_rows(
        assess_quality(nest_rows(docs, text=F.col("text")), model).where("kept")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    A null language uses the default threshold, and null text is scored as an empty string. Rows are scored
    independently on their full text, so duplicates score the same.
    """
    model = fit_toxicity_model(docs, read_training_labels(spark, sf_dir))
    return unnest_rows(
        score_toxicity(
            nest_rows(docs, text=F.col("text"), lang=F.col("lang")), model
        ).where("NOT flagged")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Among rows with the same id, the one with the longest text is kept. Rows with no words or a null id are never
    matched and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars`` and drop documents with all words removed.

    Null, empty and short texts and rows with a null id are unchanged. Rows with the same id do not match each other.
    """
    deduplicated = remove_repeated_passages(
        nest_rows(docs, without=["text"], doc_id=F.col("doc_id"), text=F.col("text"))
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    remaining_docs = deduplicated.where(
        "n_removed = 0 OR n_removed < n_words"
    ).withColumn("n_chars", n_chars)
    return unnest_rows(remaining_docs, "text", "n_chars").to(docs.schema.toNullable())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids and training sequence position.

    Null or empty text yields one piece with only the EOS token. Duplicate rows and rows with a null id are all packed.
    """
    pieces = packing.split_into_pieces(
        packing.tokenize(docs, resolve_tokenizer_file(TOKENIZER_FILE))
    )
    return packing.pack_pieces(pieces).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage is written to a new Parquet table under ``output`` (a shared scratch path by default) and read back.
    With ``resume``, a run on the same input restarts from the first stage with no ``_SUCCESS`` marker.
    """
    output = output or make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    skip_stage = resume
    for name, stage in STAGES:
        skip_stage = skip_stage and files.exists(
            spark, f"{output}/{name}.parquet/_SUCCESS"
        )
        if not skip_stage:
            _write(stage(spark, docs, sf_dir), f"{output}/{name}.parquet", resume)
        docs = read_table(spark, output, name)
    return docs


def yields(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Count ``documents`` and ``characters`` per ``lang`` in the input (``step`` 0) and after each stage but the last.

    Useful for spotting filters that disproportionately affect one language. The text column is not read.
    """
    tables = [(sf_dir, "documents"), *((output, name) for name, _ in STAGES[:-1])]
    stage_rows = union_all(
        [
            read_table(spark, directory, name).selectExpr(
                f"{step} AS step", f"'{name}' AS stage", "lang", "n_chars"
            )
            for step, (directory, name) in enumerate(tables)
        ]
    )
    return stage_rows.groupBy("step", "stage", "lang").agg(
        F.expr("count(*) AS documents"),
        F.expr("coalesce(sum(n_chars), 0) AS characters"),
    )


def _write(table: DataFrame, path: str, resume: bool) -> None:
    """Write a Parquet table. Existing output is moved aside (never deleted) on resume and is an error otherwise."""
    if resume and files.exists(table.sparkSession, path):
        files.replace_parquet(table, path)
    else:
        table.write.parquet(path)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline, then write ``sequences`` (one training sequence per row) and ``yields`` to the same output."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an interrupted run finished",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    pieces = run(spark, args.input, args.output, args.resume)
    _write(
        packing.assemble_sequences(pieces),
        f"{args.output}/sequences.parquet",
        args.resume,
    )
    _write(
        yields(spark, args.input, args.output),
        f"{args.output}/yields.parquet",
        args.resume,
    )


if __name__ == "__main__":
    main()
