from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from areastat import workspace
from areastat.concurrency import map_concurrently
from areastat.operators.reshape import create_small_dataframe
from areastat.sources.delimited import (
    LATIN_1,
    UTF_8,
    read_csv,
    write_csv,
    write_download_files,
)
from areastat.sources.tables import SINGLE_LINE_CSV_SETTING, read_source
from areastat.sources.typed import MissingColumnsError, conform_to_schema
from areastat.sources.versioned import VersionedTable
from areastat.supply.edition_counts import (
    count_edition_files,
    count_new_editions,
    read_edition_counts,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import source


@pytest.mark.parametrize("encoding", [UTF_8, LATIN_1])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, encoding):
    # Synthetic strings: every combination of three characters that CSV dialects treat specially.
    texts = ["".join(chars) for chars in product("\"\\,\n\r\t #'ñ0", repeat=3)]
    rows = [(text, str(index), text) for index, text in enumerate(texts)] + [
        (None, "none", None),
        ("", "empty", ""),
    ]
    df = create_small_dataframe(spark, rows, "first string, number string, last string")
    write_csv(df, str(tmp_path), encoding, byte_order_mark=encoding == UTF_8)
    assert_same_rows(read_csv(spark, str(tmp_path), encoding).toArrow(), df.toArrow())


@pytest.mark.parametrize("line_breaks_in_values", [True, False])
def test_spreadsheet_csv_export_is_read_as_strings(
    spark, tmp_path, line_breaks_in_values
):
    path = tmp_path / "areas.csv"
    path.write_bytes('"Clave, área",0 a 2 años\r\n003A,007\r\n'.encode("utf-8-sig"))
    row = read_csv(
        spark, str(path), line_breaks_in_values=line_breaks_in_values
    ).first()
    assert row.asDict() == {"clave_area": "003A", "c_0_a_2_anos": "007"}


def test_duplicate_normalized_headers_raise(spark, tmp_path):
    (tmp_path / "clash.csv").write_text("Año,ano \n1,2\n", encoding="utf-8")
    with pytest.raises(ValueError, match="repeated"):
        read_csv(spark, str(tmp_path / "clash.csv"))


@pytest.mark.parametrize(
    ("name", "encoding"),
    [("establishments", LATIN_1), ("care_requests", UTF_8), ("work_hours", UTF_8)],
)
def test_read_source_supports_csv(spark, tmp_path, name, encoding):
    df = source(spark, name, dict(nom_estab='Niño, "el"', ageb=" 003a"))
    write_csv(
        df.toDF(*(column.upper() for column in df.columns)),
        f"{tmp_path}/{name}.csv",
        encoding,
    )
    assert read_source(spark, str(tmp_path), name).collect() == df.collect()


def test_read_source_errors_name_missing_tables_and_columns(spark, tmp_path):
    source(spark, "census").drop("pobtot").write.parquet(f"{tmp_path}/census.parquet")
    with pytest.raises(MissingColumnsError, match="pobtot"):
        read_source(spark, str(tmp_path), "census")
    with pytest.raises(FileNotFoundError, match="time_use"):
        read_source(spark, str(tmp_path), "time_use")


def test_conform_to_schema_returns_declared_columns_in_order(spark):
    raw_df = create_small_dataframe(
        spark,
        [("x", " 09 ", "1026.0", 16.25, 2**40)],
        "extra string, k string, n string, r double, big bigint",
    )
    typed_df = conform_to_schema(raw_df, "r decimal(5,1), n int, k string, big int")
    assert typed_df.dtypes == [
        ("r", "decimal(5,1)"),
        ("n", "int"),
        ("k", "string"),
        ("big", "int"),
    ]
    assert typed_df.first() == (Decimal("16.3"), 1026, "09", None)


@pytest.mark.parametrize(
    ("key", "expected"),
    [(("id",), [(0, None), (1, 3)]), ((), [(0, 0), (1, 1), (0, 2), (1, 3), (0, None)])],
)
def test_upserts_and_appends_are_consistent_across_snapshots(
    spark, tmp_path, key, expected
):
    table = VersionedTable(
        spark, str(tmp_path), "id int, n int", key, versions_per_snapshot=2
    )
    assert table.read().collect() == []
    for row in [(0, 0), (1, 1), (0, 2), (1, 3), (0, None)]:
        assert table.commit(create_small_dataframe(spark, [row], table.schema))
    assert not table.commit(
        create_small_dataframe(spark, [(9, 9)], table.schema), version=4
    )
    assert sorted(table.read().collect(), key=str) == sorted(expected, key=str)
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 1


def test_failed_or_incomplete_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", ("id",))
    table.commit(spark.range(2))
    with pytest.raises(PySparkException):
        table.commit(
            spark.range(100).withColumn(
                "id", F.expr("IF(id = 99, raise_error('disk full'), id)")
            )
        )
    writer_without_marker = spark.range(50).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{tmp_path}/000000000001-change-unfinished")
    assert table.read().count() == 2
    assert table.commit(spark.range(3), version=1) and table.read().count() == 3


def test_edition_counting_is_idempotent_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    rows = [
        dict(id="1", edicion=edition, codigo_act="624411 ")
        for edition in ("2020-03", "2020-03", "2022-03")
    ]
    rows.append(dict(edicion="2021-04", codigo_act="461110"))
    directory_df = source(spark, "establishments", *rows).withColumnRenamed(
        "codigo_act", "CODIGO_ACT_SCIAN"
    )
    path = str(tmp_path)
    original_commit = VersionedTable.commit

    def commit_and_interrupt(table, changes):
        original_commit(table, changes)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedTable, "commit", commit_and_interrupt)
        count_new_editions(directory_df, path, editions_per_commit=1)
    assert count_new_editions(directory_df, path) == ["2021-04", "2022-03"]
    assert count_new_editions(directory_df, path) == []
    assert sorted(read_edition_counts(spark, path).collect()) == [
        ("2020-03", "09", "624411", 1),
        ("2022-03", "09", "624411", 1),
    ]


def test_count_edition_files_handles_schema_drift_and_skips_processed_editions(
    spark, tmp_path
):
    (tmp_path / "old.csv").write_text(
        "ID,Cve_Ent,Código act\n1,09,624411\n", encoding="latin-1"
    )
    (tmp_path / "new.csv").write_text(
        "codigo_act_2023,id,cve_ent\n624411,2,09\n", encoding="latin-1"
    )
    old_csv, new_csv, path = (
        str(tmp_path / name) for name in ("old.csv", "new.csv", "counts")
    )
    assert count_edition_files(spark, {"2016-01": [old_csv]}, path) == ["2016-01"]
    assert count_edition_files(
        spark, {"2016-01": ["archived.csv"], "2024-05": [old_csv, new_csv]}, path
    ) == ["2024-05"]
    assert dict(
        read_edition_counts(spark, path).select("edition", "facilities").collect()
    ) == {"2016-01": 1, "2024-05": 2}


def test_checkpoints_use_configured_shared_folder(spark):
    assert spark.conf.get(
        workspace.SHARED_FOLDER_SETTING
    ) in workspace.make_scratch_path(spark, "trial")


def test_create_local_temp_folder_raises_on_cluster():
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.create_local_temp_folder("yarn")


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "reports")
    actual = map_concurrently(
        spark, lambda i: (i, sc.getLocalProperty("spark.scheduler.pool")), range(20)
    )
    sc.setLocalProperty("spark.scheduler.pool", None)
    assert actual == [(i, "reports") for i in range(20)]


def test_single_line_csv_setting_splits_input_into_multiple_partitions(spark, tmp_path):
    write_csv(
        source(spark, "household_members", *[{}] * 500).coalesce(1),
        f"{tmp_path}/household_members.csv",
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    multiline_df = read_source(session, str(tmp_path), "household_members")
    session.conf.set(SINGLE_LINE_CSV_SETTING, "census,household_members")
    single_line_df = read_source(session, str(tmp_path), "household_members")
    assert (
        multiline_df.rdd.getNumPartitions() == 1 < single_line_df.rdd.getNumPartitions()
    )
    assert set(multiline_df.collect()) == set(single_line_df.collect())


@pytest.mark.parametrize("encoding", [UTF_8, LATIN_1])
def test_large_partition_is_split_into_multiple_csv_files_without_data_loss(
    spark, tmp_path, encoding
):
    df = spark.range(450_000, numPartitions=1).selectExpr(
        "string(id) AS id", "'ñ\\n' || id AS note"
    )
    write_csv(df, f"{tmp_path}/table", encoding, byte_order_mark=encoding == UTF_8)
    loaded_df = read_csv(spark, f"{tmp_path}/table", encoding)
    rows_per_file = sorted(
        row["count"] for row in loaded_df.groupBy(F.input_file_name()).count().collect()
    )
    assert rows_per_file == [50_000, 200_000, 200_000]
    assert df.subtract(loaded_df).isEmpty()


def test_large_download_is_written_as_single_file(spark, tmp_path):
    write_download_files(
        spark.range(250_000), f"{tmp_path}/downloads", "id div 250000", ["id"]
    )
    assert len(list(tmp_path.glob("downloads/file=0/*.csv"))) == 1
