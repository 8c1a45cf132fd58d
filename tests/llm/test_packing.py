import math
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from areastat.llm import packing, queries
from areastat.llm.tables import read_table
from areastat.llm.tokens import serialise_ids, resolve_tokenizer_file
from areastat.operators.reshape import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    make_prose,
    with_conflicting_columns,
)


def pieces(spark, lengths, doc_ids=None):
    rows = [
        (doc_id, 0, length)
        for doc_id, length in zip(doc_ids or range(len(lengths)), lengths, strict=True)
    ]
    return create_small_dataframe(spark, rows, "doc_id long, piece int, length long")


def sequences(rows, capacity):
    """Return the piece lengths per sequence, asserting that the pieces are contiguous and fit within capacity."""
    lengths_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(lengths_by_sequence[row.sequence_id])
        lengths_by_sequence[row.sequence_id].append(row.length or 0)
    assert all(sum(lengths) <= capacity for lengths in lengths_by_sequence.values())
    return sorted(lengths_by_sequence.values())


def best_fit_decreasing(lengths, capacity):
    bins = []
    for length in sorted(lengths, reverse=True):
        if candidate_bins := [
            bin_lengths for bin_lengths in bins if sum(bin_lengths) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return sorted(bins)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_full_text(spark, name):
    rng = random.Random(2)
    symbols = [*"  \n\t'sltA.,!1é漢🙂\u00a0\u2003\xad", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(50_000, seed=1),
        *("".join(rng.choices(symbols, k=60)) for _ in range(300)),
    ]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    expected = [
        serialise_ids([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for text in texts
    ]
    assert [
        row.ids
        for row in collect_sorted(
            packing.tokenize(documents(spark, texts), resolve_tokenizer_file(name))
        )
    ] == expected


def test_splits_only_oversized_documents_and_preserves_token_ids(spark):
    rows = [
        (0, serialise_ids(range(4))),
        (1, serialise_ids(range(10, 19))),
        (2, serialise_ids([7, 7, 7])),
        (3, b""),
        (4, None),
    ]
    pieces_df = packing.split_into_pieces(
        create_small_dataframe(spark, rows, "doc_id long, ids binary"), capacity=4
    )
    assert sorted(pieces_df.drop("ids").collect()) == [
        (0, 0, 0, 4),
        (1, 0, 0, 1),
        (1, 1, 1, 4),
        (1, 2, 5, 4),
        (2, 0, 0, 3),
    ]
    assert sorted(
        row[1:]
        for row in packing.assemble_sequences(
            packing.pack_pieces(pieces_df, capacity=4)
        ).collect()
    ) == [
        (serialise_ids(range(4)), [0], [4]),
        (serialise_ids([7, 7, 7, 10]), [2, 1], [3, 1]),
        (serialise_ids(range(11, 15)), [1], [4]),
        (serialise_ids(range(15, 19)), [1], [4]),
    ]


def test_single_partition_matches_best_fit_decreasing(spark):
    lengths = random.Random(3).choices(range(1, 101), k=400)
    assert sequences(
        packing.pack_pieces(pieces(spark, lengths), 100).collect(), 100
    ) == best_fit_decreasing(lengths, 100)


def test_merges_underfull_bins_regardless_of_input_partitioning(spark):
    """Without merging, each of the eight partitions would leave a nearly empty bin."""
    lengths = [*random.Random(4).choices((1, 2, 3), k=40), *[100] * 8]
    baseline_rows, repartitioned_rows = (
        sorted(packing.pack_pieces(df, 100, partition_pieces=6, fan_in=2).collect())
        for df in (pieces(spark, lengths), pieces(spark, lengths).repartition(5))
    )
    assert (
        baseline_rows == repartitioned_rows
        and len(baseline_rows) == 48
        and len(sequences(baseline_rows, 100)) == 9
    )


def test_unmergeable_bins_stay_intact_and_distributed_across_tasks(spark, monkeypatch):
    task_counts = []
    original_best_fit = packing._best_fit
    monkeypatch.setattr(
        packing,
        "_best_fit",
        lambda *args: task_counts.append(args[1]) or original_best_fit(*args),
    )
    rows = packing.pack_pieces(
        pieces(spark, [60] * 160), 100, partition_pieces=10, fan_in=2
    ).collect()
    assert sequences(rows, 100) == [[60]] * 160 and min(task_counts) == 8


def test_packs_short_pieces_together_despite_many_underfull_bins(spark, monkeypatch):
    level_dfs = []
    original_best_fit = packing._best_fit
    monkeypatch.setattr(
        packing,
        "_best_fit",
        lambda *args: level_dfs.append(args[0]) or original_best_fit(*args),
    )
    lengths = [*[90] * 155, *[20] * 5]
    rows = packing.pack_pieces(
        pieces(spark, lengths), 100, partition_pieces=10, fan_in=2
    ).collect()
    assert sequences(rows, 100) == best_fit_decreasing(lengths, 100)
    assert (
        max(
            row["count"]
            for level_df in level_dfs[1:]
            for row in level_df.groupBy("partition").count().collect()
        )
        <= 4
    )


def test_hot_doc_id_does_not_cause_partition_skew(spark, monkeypatch):
    level_dfs = []
    original_best_fit = packing._best_fit
    monkeypatch.setattr(
        packing,
        "_best_fit",
        lambda *args: level_dfs.append(args[0]) or original_best_fit(*args),
    )
    doc_ids = [i if i % 3 else None for i in range(1200)]
    rows = packing.pack_pieces(
        pieces(spark, [50] * 1200, doc_ids), 100, partition_pieces=100, fan_in=12
    ).collect()
    assert sequences(rows, 100) == [[50, 50]] * 600
    assert (
        max(row["count"] for row in level_dfs[0].groupBy("partition").count().collect())
        < 150
    )


def test_packs_edge_case_rows_and_rejects_oversized_pieces(spark):
    input_df = with_conflicting_columns(
        pieces(spark, [6, 6, 4, 4, None], [1, 1, None, None, 2]),
        "offset",
        "Sequence_Id",
        "bin",
    )
    result_df = packing.pack_pieces(input_df, 10)
    assert_conflicting_columns_preserved(result_df)
    assert sequences(result_df.collect(), 10) == [[0], [6, 4], [6, 4]]
    assert packing.pack_pieces(pieces(spark, [])).collect() == []
    with pytest.raises(PythonException, match="does not fit"):
        packing.pack_pieces(pieces(spark, [11]), 10)


def test_packed_pieces_query_packs_all_tokens_near_optimally(spark, sample_dir):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(queries.TOKENIZER_FILE)))
    doc_rows = read_table(spark, sample_dir, "documents").collect()
    token_ids = {
        row.doc_id: [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0]
        for row in doc_rows
    }
    rows = queries.packed_pieces(spark, sample_dir).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(serialise_ids(token_ids[row.doc_id][row.start :][: row.length]))
        for row in rows
    )
    assert sum(row.length for row in rows) == total_tokens
    assert len(sequences(rows, 2048)) <= math.ceil(total_tokens / 2048) + 1
