"""Helpers for building small source tables in tests. All names, addresses and survey responses are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from areastat.sources.tables import (
    STATISTICAL_SOURCES,
    TYPED_SOURCES,
    get_source_schema,
)

TABLE_NAMES = (*STATISTICAL_SOURCES, *TYPED_SOURCES)
NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Default values for columns that a test does not set.
_DEFAULTS = {
    "establishments": dict(
        edicion="2026-04", cve_ent="09", cve_mun="001", cve_loc="0001", ageb="0010"
    ),
    "census": dict(
        entidad="09",
        nom_ent="Estado",
        mun="001",
        nom_mun="Villa",
        loc="0001",
        nom_loc="Total AGEB urbana",
        mza="000",
    ),
    "time_use": dict(
        llavehog="h",
        cve_ent="09",
        est_dis="1",
        upm_dis="1",
        sexo="2",
        edad="30",
        fac_per="1",
    ),
    "household_members": dict(llavehog="h", cve_ent="09"),
    "carer_survey": dict(sexo="2", fac_cui="1"),
    "scenarios": dict(
        plan_id=1,
        escenario="realistic",
        hogares_zona=9415,
        adopcion=0.02,
        horas_semana_familia=8.0,
        subsidio_hora=40.0,
        meses_estado_estable=18,
    ),
    "scenario_overrides": dict(escenario_id=1),
    "app_users": dict(
        email="someone@example.org", nombre="Someone", perfil="puede_cuidar"
    ),
    "care_services": dict(
        cuidadora_id=1, tipo_cuidado="comidas", tarifa_min=100, tarifa_max=130
    ),
    "care_requests": dict(
        solicitante_id=2,
        tipo_cuidado="comidas",
        presupuesto_min=90,
        presupuesto_max=130,
        estado="abierta",
    ),
    "match_decisions": dict(
        solicitud_id=1, servicio_id=1, decision="me_interesa", estado="aceptada"
    ),
    "work_hours": dict(
        vinculacion_id=1, fecha=date(2026, 1, 5), horas=2, confirmada_contratante=False
    ),
    "follow_ups": dict(vinculacion_id=1, usuario_id=2, tipo="todo_bien"),
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a source table from partial rows. The first column defaults to the 1-based row number."""
    columns = (column.split() for column in get_source_schema(table_name).split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    key_type = str if schema.types[0] == pa.string() else int
    records = [
        {
            schema.names[0]: key_type(row_number),
            "creado_en": NEW_YEAR,
            **_DEFAULTS[table_name],
            **row,
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def source(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Build a source table as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), get_source_schema(table_name)
    )


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables as Parquet and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_NAMES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect a small DataFrame into a dict of rows by key, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key
