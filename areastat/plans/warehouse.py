"""Load the raw, curated and indicator layers in one run, and verify the load with a reconciliation report."""

from pyspark.sql import DataFrame, SparkSession

from areastat.concurrency import map_concurrently, run_concurrently
from areastat.operators.reshape import create_small_dataframe
from areastat.plans.expectations import expected_row_counts
from areastat.plans.study import Study
from areastat.publishing import catalog, raw
from areastat.publishing.store import as_curated, as_indicator
from areastat.supply.history import get_latest_total
from areastat.workspace import get_shared_folder

RAW_TABLES = ("establishments", "census", "time_use", "carer_survey")
CURATED_TABLES = (catalog.CARE_FACILITIES, catalog.CENSUS_AREAS)
INDICATOR_TABLES = (
    catalog.TRACT_SUPPORT_ACCESS,
    catalog.MUNICIPALITY_SUMMARY,
    catalog.FACILITY_MAP_LAYER,
    catalog.SUPPLY_HISTORY,
    catalog.TIME_USE_ACTIVITY_TABLE,
    catalog.TIME_USE_GENDER_GAP,
    catalog.DOUBLE_WORKDAY,
    catalog.WOMEN_CARE_BY_GROUP,
    catalog.CARER_SURVEY_THEMES,
)

Control = tuple[str, str, int, int]


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the fifteen tables under ``raw``, ``curated`` and ``indicator``, and return the reconciliation report.

    Settings and inputs are validated before anything is written. Downstream layers are built from
    the stored raw layer, never from the input folder.
    """
    missing = [
        name
        for name, value in {"input_dir": input_dir, "output_dir": output_dir}.items()
        if not value
    ]
    if missing:
        raise ValueError(f"Missing settings: {', '.join(missing)}.")
    get_shared_folder(spark)
    inputs = Study.open(spark, input_dir).sources(*RAW_TABLES)

    stored_tables = raw.load_raw(spark, inputs, f"{output_dir}/raw")
    study = Study(spark, lambda name: raw.drop_provenance(stored_tables[name]))

    def load_table(spec: catalog.TableSpec) -> tuple[str, str, int]:
        layer, validate = (
            ("curated", as_curated)
            if spec in CURATED_TABLES
            else ("indicator", as_indicator)
        )
        stored_tables[spec.name] = validate(
            getattr(study, spec.name), spec
        ).write_parquet(f"{output_dir}/{layer}")
        return layer, spec.name, stored_tables[spec.name].count()

    raw_controls, expected_counts, loaded_counts = run_concurrently(
        spark,
        lambda: [
            ("raw", name, inputs[name].count(), stored_tables[name].count())
            for name in RAW_TABLES
        ],
        lambda: expected_row_counts(spark, stored_tables),
        lambda: map_concurrently(
            spark, load_table, (*CURATED_TABLES, *INDICATOR_TABLES)
        ),
    )
    table_controls = [
        (layer, name, expected_counts[name], actual)
        for layer, name, actual in loaded_counts
    ]
    controls = [
        *raw_controls,
        *table_controls,
        *compute_cross_checks(spark, stored_tables),
    ]
    report = create_small_dataframe(
        spark,
        controls,
        "layer string, control string, expected bigint, obtained bigint",
    )
    return report.selectExpr("*", "expected = obtained AS ok")


def compute_cross_checks(
    spark: SparkSession, stored_tables: dict[str, DataFrame]
) -> list[Control]:
    """Compute the unsupported tract count and the latest supply, each from two tables that derive it differently."""
    tract_count, summary_total, support_count, history_total = run_concurrently(
        spark,
        stored_tables["tract_support_access"].where("unsupported").count,
        lambda: stored_tables["municipality_summary"]
        .selectExpr("coalesce(sum(unsupported_tracts), 0)")
        .first()[0],
        stored_tables["care_facilities"].where("is_support").count,
        lambda: get_latest_total(stored_tables["supply_history"]),
    )
    return [
        ("check", "unsupported_tracts", tract_count, summary_total),
        ("check", "latest_supply", support_count, history_total),
    ]
