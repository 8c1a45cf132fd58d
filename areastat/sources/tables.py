"""Schemas and readers for the thirteen input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from areastat.functions.expressions import quoted
from areastat.sources import files
from areastat.sources.delimited import LATIN_1, UTF_8, read_csv
from areastat.sources.typed import conform_to_schema, require_columns

# Session config: a comma-separated list of tables with no multiline CSV values, whose files are therefore splittable.
SINGLE_LINE_CSV_SETTING = "spark.areastat.singleLineCsv"


@dataclass(frozen=True)
class TextSource:
    """A statistical source. All columns are strings, to preserve leading zeros in keys and sentinel values."""

    columns: tuple[str, ...]
    encoding: str = UTF_8

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.columns)


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# Source column names used by the statistical office.
CENSUS_IDENTIFIERS = _split_names("entidad nom_ent mun nom_mun loc nom_loc ageb mza")
CENSUS_MEASURES = _split_names(
    """pobtot pobfem p_0a2 p_3a5 p_6a11 p_12a14 p_60ymas pob65_mas p_12ymas_f p_15ymas_f p_60ymas_f p_15a17_f
    p_18a24_f p_15a49_f pcon_disc pcdisc_mot2 p3a5_noa psinder pea_f pe_inac_f pocupada_f tothog hogjef_f pobhog
    phogjef_f graproes_f prom_ocup"""
)
HOURS_COLUMNS = _split_names(
    """activ_prod_sin_cp activ_merc trab_no_rem_hog trab_no_rem_cuid_hog cuid_int_0a5_sin_cp cuid_int_6a14_sin_cp
    cuid_int_60mas_sin_cp cuid_esp_int_hog_sin_cp"""
)
REASON_COLUMNS = tuple(f"p6_45_{number:02}" for number in range(1, 11))

STATISTICAL_SOURCES = {
    "establishments": TextSource(
        _split_names(
            """id edicion nom_estab codigo_act nombre_act per_ocu cve_ent cve_mun municipio cve_loc ageb latitud
            longitud fecha_alta"""
        ),
        LATIN_1,
    ),
    "census": TextSource(CENSUS_IDENTIFIERS + CENSUS_MEASURES),
    "time_use": TextSource(
        _split_names(
            "llaveper llavehog cve_ent est_dis upm_dis tloc sexo edad cond_aee niv gra fac_per"
        )
        + HOURS_COLUMNS
    ),
    "household_members": TextSource(
        _split_names("llaveper llavehog cve_ent paren sexo edad p3_6_6 fac_hog")
    ),
    "carer_survey": TextSource(
        _split_names("llavecui sexo edad fac_cui p5_6 p6_42")
        + REASON_COLUMNS
        + _split_names("p6_46 p6_47 p6_48")
    ),
}

TYPED_SOURCES = {
    "scenarios": """id bigint, plan_id bigint, escenario string, probabilidad double, hogares_zona int,
        adopcion double, horas_semana_familia double, subsidio_hora double, meses_estado_estable int,
        copago_hora double, pago_cuidadora_hora double, tasa_descuento_anual double""",
    "scenario_overrides": """id bigint, escenario_id bigint, adopcion double, horas_semana_familia double,
        subsidio_hora double, pago_cuidadora_hora double, tasa_descuento_anual double, meses_estado_estable int,
        con_revision boolean""",
    "app_users": "id bigint, email string, nombre string, perfil string, ageb string, creado_en timestamp",
    "care_services": """id bigint, cuidadora_id bigint, tipo_cuidado string, tarifa_min int, tarifa_max int,
        disponibilidad string, creado_en timestamp""",
    "care_requests": """id bigint, solicitante_id bigint, tipo_cuidado string, horario string, ageb string,
        presupuesto_min int, presupuesto_max int, estado string, creado_en timestamp""",
    "match_decisions": """id bigint, solicitud_id bigint, servicio_id bigint, decision string, creado_en timestamp,
        estado string, respondida_en timestamp""",
    "work_hours": """id bigint, vinculacion_id bigint, fecha date, horas int, confirmada_contratante boolean,
        creado_en timestamp""",
    "follow_ups": """id bigint, vinculacion_id bigint, usuario_id bigint, tipo string, puntuacion int, nota string,
        creado_en timestamp""",
}


def get_source_schema(name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return (
        STATISTICAL_SOURCES[name].schema
        if name in STATISTICAL_SOURCES
        else TYPED_SOURCES[name]
    )


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder, falling back to ``<name>.csv``. Either may be a file or a folder."""
    text_source = STATISTICAL_SOURCES.get(name)
    if files.exists(spark, f"{folder}/{name}.parquet"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
    elif files.exists(spark, f"{folder}/{name}.csv"):
        is_multiline = name not in spark.conf.get(SINGLE_LINE_CSV_SETTING, "").split(
            ","
        )
        df = read_csv(
            spark,
            f"{folder}/{name}.csv",
            text_source.encoding if text_source else UTF_8,
            is_multiline,
        )
    else:
        raise FileNotFoundError(f"{folder} has neither {name}.parquet nor {name}.csv.")
    if text_source is None:
        return conform_to_schema(df, TYPED_SOURCES[name], trim_text=False)
    require_columns(df, text_source.columns)
    return cast_to_string(df)


def read_source_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream an input table's Parquet files from a folder, at most ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(get_source_schema(name))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def cast_to_string(df: DataFrame) -> DataFrame:
    """Cast all columns to string."""
    if all(dtype == "string" for _, dtype in df.dtypes):
        return df
    return df.selectExpr(
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in df.columns)
    )
