"""Queries that run the operators on a data directory's ``documents`` table, using ``labels`` to train the filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm import byte_bpe, packing
from areastat.llm.jaccard import JaccardJoin
from areastat.llm.quality import assess_quality, fit_line_model
from areastat.llm.sharding import shuffle_into_shards
from areastat.llm.substrings import remove_repeated_passages
from areastat.llm.tables import read_table, read_training_labels
from areastat.llm.tokens import resolve_tokenizer_file
from areastat.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity_model, score_toxicity
from areastat.llm.training import held_out

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 8


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    model = byte_bpe.build_sentencepiece_model(
        byte_bpe.read_ranks(resolve_tokenizer_file(RANKS_FILE, tokenizer_dir))
    )
    decoded = byte_bpe.decode(
        byte_bpe.encode(read_table(spark, data_dir, "documents"), model), model
    )
    return decoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    encoded = packing.tokenize(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_file(TOKENIZER_FILE, tokenizer_dir),
    )
    return packing.pack_pieces(
        packing.split_into_pieces(encoded)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight shards balanced by row count and return their positions, sizes and checksums."""
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, fraction of words in content lines, and filter decision."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assess_quality(
        documents, fit_line_model(documents, read_training_labels(spark, data_dir))
    ).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. ``predicted`` uses a 0.5 threshold and ``flagged`` a per-language threshold."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents, fit_toxicity_model(documents, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "flagged",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words duplicated from earlier documents and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )
