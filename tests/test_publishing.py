import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType
from areastat.operators.reshape import create_small_dataframe
from areastat.plans.study import Study
from areastat.publishing import catalog, downloads, layers, raw
from areastat.reports.headlines import with_figure_metadata
from areastat.sources.delimited import LATIN_1, read_csv
from areastat.sources.files import VERSIONS_DIR, replace_parquet
from areastat.sources.typed import MissingColumnsError
from tests.support.tables import collect_by_key, source

GROUPS = catalog.WOMEN_CARE_BY_GROUP


def make_table_from_spec(spark, spec, *rows):
    """Build a DataFrame with the spec's schema, filling omitted columns with null."""
    column_names = StructType.fromDDL(spec.columns).names
    return create_small_dataframe(
        spark, [[row.get(name) for name in column_names] for row in rows], spec.columns
    )


def test_raw_load_preserves_values_and_adds_lineage_columns(spark, tmp_path):
    (tmp_path / "delivery.csv").write_bytes(
        'CLAVE,Razón\n007," a ""b""\nc\\ "\n007,\n'.encode("latin-1")
    )
    source_tables = {"shops": read_csv(spark, f"{tmp_path}/delivery.csv", LATIN_1)}
    raw.load_raw(spark, source_tables, f"{tmp_path}/raw")
    raw_tables = raw.load_raw(spark, source_tables, f"{tmp_path}/raw")
    first, second = raw_tables["shops"].collect()
    assert (first.clave, first.razon, second.razon) == ("007", ' a "b"\nc\\ ', None)
    assert (
        first["_source_file"].endswith("delivery.csv")
        and first["_loaded_at"] is not None
    )
    assert raw.compute_load_stats(raw_tables).collect() == [
        ("shops", "clave", 2, 2, 6),
        ("shops", "razon", 2, 1, 10),
    ]


def test_replace_parquet_keeps_old_table_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    path = f"{tmp_path}/numbers"
    replace_parquet(spark.range(3), path)
    with pytest.raises(PySparkException, match="disk full"):
        replace_parquet(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('disk full')) AS id"),
            path,
        )
    assert spark.read.parquet(path).count() == 3
    assert replace_parquet(spark.read.parquet(path).where("id > 0"), path).count() == 2
    (archived_dir,) = (
        folder
        for folder in (tmp_path / VERSIONS_DIR).iterdir()
        if "incoming" not in folder.name
    )
    assert spark.read.parquet(str(archived_dir)).count() == 3


def test_figure_with_unknown_source_raises(spark):
    figures_df = create_small_dataframe(
        spark,
        [("09", "rumour", 1.0, None)],
        "scope string, figure string, value double, value_text string",
    )
    with pytest.raises(PySparkException, match="rumour"):
        with_figure_metadata(figures_df).collect()


def test_tract_layer_casts_invalid_values_to_null(spark, tmp_path):
    blank_row = dict.fromkeys(
        StructType.fromDDL(catalog.TRACT_SUPPORT_ACCESS.columns).names, " "
    )
    values = blank_row | dict(
        tract_key=" 090010001003A",
        women_15_59="1026.0",
        support_1km="*",
        care_load="16.25",
    )
    values |= dict(
        pct_female_headed="13401.0", high_load="True", unsupported="perhaps", lat="19.5"
    )
    raw_df = create_small_dataframe(
        spark, [list(values.values())], ", ".join(f"{name} string" for name in values)
    )
    layers.load_tract_layer(raw_df, str(tmp_path))
    (row,) = layers.load_tract_layer(raw_df, str(tmp_path)).collect()
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == dict(
        tract_key="090010001003A",
        women_15_59=1026,
        care_load=Decimal("16.3"),
        high_load=True,
        lat=19.5,
        location_approximate=True,
        geo_level="tract",
        source="census+establishments",
    )
    with pytest.raises(MissingColumnsError, match="care_load"):
        layers.load_tract_layer(raw_df.drop("care_load"), str(tmp_path))


def test_every_facility_is_published_or_rejected_with_reason(spark, tmp_path):
    valid_row = dict(codigo_act="624411", latitud="19.4", longitud="-99.1")
    tables = {
        "establishments": [
            valid_row,
            valid_row | dict(ageb="9999"),
            valid_row | dict(ageb=""),
            valid_row | dict(latitud="91"),
        ],
        "census": [dict(ageb="0010")],
    }
    study = Study(spark, lambda name: source(spark, name, *tables[name]))
    published = layers.publish_facilities(study.care_facilities, str(tmp_path))
    rejects_df = spark.read.parquet(f"{tmp_path}/facility_map_layer_rejects")
    assert sorted(published.points.select("id", "tract_key").collect()) == [
        ("1", "0900100010010"),
        ("2", None),
    ]
    assert sorted(rejects_df.select("id", "reason").collect()) == [
        ("3", "missing_tract_key"),
        ("4", "missing_lat,missing_lon"),
    ]
    assert published.hidden_tract_keys == 1


def test_extracts_are_partitioned_by_municipality_and_filter(spark, tmp_path):
    tracts = [
        dict(tract_key=f"09001000100{n}0", municipality_key="09001", unsupported=flag)
        for n, flag in enumerate((True, None))
    ]
    municipalities_df = create_small_dataframe(
        spark, [("09001",), ("09002",)], "municipality_key string"
    )
    index_df = layers.publish_tract_extracts(
        make_table_from_spec(spark, catalog.TRACT_SUPPORT_ACCESS, *tracts),
        municipalities_df,
        str(tmp_path),
    )
    counts = {
        key: row.tracts
        for key, row in collect_by_key(
            index_df, "municipality_key", "layer_filter"
        ).items()
    }
    assert counts == {
        ("09001", "all"): 2,
        ("09001", "unsupported"): 1,
        ("09002", "all"): 0,
        ("09002", "unsupported"): 0,
    }
    (file,) = tmp_path.glob(
        "tract_extracts/municipality_key=09001/layer_filter=unsupported/*.json"
    )
    document = json.loads(file.read_text())
    assert document["tract_key"] == "0900100010000" and not {
        "source",
        "geo_level",
    } & set(document)


def test_downloads_write_one_sorted_file_per_state_and_overwrite_previous_export(
    spark, tmp_path
):
    def export(*rows):
        schema = "tract_key string, state_key string, name string, women_15_59 bigint, care_load double"
        downloads.export_tract_loads(
            create_small_dataframe(spark, rows, schema).repartition(3), str(tmp_path)
        )

    export(("0", "01", "Gone", 1, 1.0))
    export(
        ("1", "09", "Benito", 5, 1.0),
        ("2", "09", "Álamo, el", None, None),
        ("3", "09", "Álamo, el", 7, 16.25),
    )
    (file,) = (tmp_path / catalog.TRACT_DOWNLOAD.name).rglob("*.csv")
    assert file.read_text(encoding="utf-8").splitlines() == [
        "\ufefftract_key,state_key,name,women_15_59,care_load,geo_level,source",
        '3,09,"Álamo, el",7,16.3,tract,census',
        '2,09,"Álamo, el",,,tract,census',
        "1,09,Benito,5,1.0,tract,census",
    ]


def test_download_without_source_raises(spark, tmp_path):
    spec = catalog.TableSpec(
        "anonymous", "state_key string", ("state_key",), level="state", source=None
    )
    with pytest.raises(MissingColumnsError, match="source"):
        downloads.export_by_state(
            make_table_from_spec(spark, spec, dict(state_key="09")),
            spec,
            str(tmp_path),
            ["state_key"],
        )
    assert not any(tmp_path.iterdir())
