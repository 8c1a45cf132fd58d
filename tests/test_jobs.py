"""End-to-end tests for jobs and the CLI: output files, reruns, failures and exit codes."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from areastat import cli
from areastat.appraisal.cash_flow import build_assumptions
from areastat.appraisal.what_if import find_break_even_subsidy
from areastat.concurrency import map_concurrently
from areastat.plans import decision, diagnosis, exploration, release, warehouse
from areastat.plans.registry import get_all_queries
from areastat.plans.statements import load_statements
from areastat.plans.study import Study
from areastat.sources.files import replace_parquet
from areastat.surveys import time_use
from tests.support.compare import run_statement
from tests.support.small_state import write_small_state
from tests.support.tables import collect_by_key, source, write_tables


def read_files(folder: Path) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(file, dtype=str, keep_default_na=False)
        for file in folder.glob("*.csv")
    )


@pytest.fixture(scope="module")
def outputs(spark, dirty_dir, tiny_dir, tmp_path_factory):
    """Run each job via the CLI on the dirty, then the tiny dataset, and return its output directory and exit codes."""

    def run_twice(job):
        output_dir = output_dirs[job]
        return output_dir, [
            cli.main(["run", job, "--input", path, "--output", str(output_dir)])
            for path in (dirty_dir, tiny_dir)
        ]

    jobs = (
        "source_exploration_job",
        "care_diagnosis_job",
        "warehouse_load_job",
        "decision_analysis_job",
    )
    output_dirs = {job: tmp_path_factory.mktemp(job) for job in jobs}
    for output_dir in output_dirs.values():
        (output_dir / "indicator" / "not_ours").mkdir(parents=True)
        (output_dir / "indicator" / "not_ours" / "notes.txt").write_text("kept")
    return dict(zip(jobs, map_concurrently(spark, run_twice, jobs), strict=True))


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        ("source_exploration_job", exploration.TABLES),
        ("care_diagnosis_job", diagnosis.TABLES),
    ],
)
def test_rerun_overwrites_output_and_preserves_keys(outputs, tiny_dir, job, tables):
    output_dir, exit_codes = outputs[job]
    assert exit_codes == [0, 0]
    for spec in tables:
        expected = run_statement(load_statements()[spec.name], tiny_dir).to_pandas()
        actual = read_files(output_dir / spec.name)
        assert list(actual.columns[: len(expected.columns)]) == list(expected.columns)
        assert sorted(actual[list(spec.key)].values.tolist()) == sorted(
            expected[list(spec.key)].values.tolist()
        )


def test_exploration_reports_missing_locations(outputs):
    output_dir, _ = outputs["source_exploration_job"]
    facilities, areas, deserts = (
        read_files(output_dir / spec.name) for spec in exploration.TABLES[:3]
    )
    assert read_files(output_dir / "location_gaps").set_index("gap").rows.astype(
        int
    ).to_dict() == {
        "facilities_without_coordinates": (facilities.lat == "").sum(),
        "tracts_without_a_centre": (areas.geo_level == "tract").sum() - len(deserts),
    }


def test_published_rows_have_geo_level_and_source(outputs):
    table_dirs = [
        outputs["care_diagnosis_job"][0] / name
        for name in ("headline_figures", *(s.name for s in diagnosis.TABLES))
    ]
    table_dirs += [
        outputs["decision_analysis_job"][0] / "csv" / spec.name
        for spec in decision.TABLES
    ]
    for df in map(read_files, table_dirs):
        assert len(df) and (df.source != "").all()
        assert set(df.geo_level) <= {"national", "state", "municipality", "tract"}
        assert set(df.geo_level[df.source == "carer_survey"]) <= {"national"}


def test_jobs_preserve_unrelated_tables(outputs):
    assert all(
        (path / "indicator" / "not_ours" / "notes.txt").read_text() == "kept"
        for path, _ in outputs.values()
    )


def test_warehouse_load_exits_with_1_when_reconciliation_fails(spark, outputs):
    """The dirty census is missing a municipality, so its unsupported tracts are dropped from the summary."""
    output_dir, exit_codes = outputs["warehouse_load_job"]
    assert exit_codes == [1, 0]
    census = spark.read.parquet(str(output_dir / "raw" / "census"))
    assert census.dtypes[-2:] == [
        ("_source_file", "string"),
        ("_loaded_at", "timestamp"),
    ]
    assert census.first()["_source_file"].endswith("census.parquet")


def test_transformation_that_drops_rows_fails_reconciliation(
    spark, tmp_path, monkeypatch
):
    gender_gap = time_use.gender_gap
    monkeypatch.setattr(
        time_use, "gender_gap", lambda respondents: gender_gap(respondents).limit(5)
    )
    input_dir = write_small_state(tmp_path / "in")
    assert (
        cli.main(
            [
                "run",
                "warehouse_load_job",
                "--input",
                input_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    failed_checks = spark.read.parquet(f"{tmp_path}/results/warehouse_load_job").where(
        "NOT ok"
    )
    assert failed_checks.collect() == [
        ("indicator", "time_use_gender_gap", 6, 5, False)
    ]


def test_release_validation_checks_each_table_without_modifying_files(
    spark, tmp_path, caplog
):
    input_dir = write_small_state(tmp_path / "in")
    release_dir = tmp_path / "release"
    assert (
        cli.main(
            ["publish-release", "--input", input_dir, "--release", str(release_dir)]
        )
        == 0
    )
    appraisal_path = f"{release_dir}/zone_programme_appraisal"
    layer_path = f"{release_dir}/facility_map_layer"
    drifted_value = F.expr("value + IF(municipality_key = '09001', 2, 0)")
    replace_parquet(
        spark.read.parquet(appraisal_path).withColumn("value", drifted_value),
        appraisal_path,
    )
    replace_parquet(spark.read.parquet(layer_path).limit(0), layer_path)
    for file in (release_dir / "carer_survey_themes").glob("*.parquet"):
        file.write_text("Deliberately corrupted for the test.")
    mtimes_before = {file: file.stat().st_mtime_ns for file in release_dir.rglob("*")}
    report = collect_by_key(
        release.ReleaseValidator(Study.open(spark, input_dir)).report(str(release_dir)),
        "scope",
        "control",
    )
    npv = report["09002", "realistic_npv"].expected
    assert {key: row[2:] for key, row in report.items()} == {
        ("09", "facilities"): (3, 0, False),
        ("09", "support_facilities"): (2, 0, False),
        ("09", "unsupported_tracts"): (2, 2, True),
        ("09", "unsupported_women"): (200, 200, True),
        ("09", "municipalities"): (3, 3, True),
        ("09", "latest_supply"): (3, 3, True),
        ("09", "unpaid_gap"): (None, None, False),
        ("09", "workday_women"): (None, None, False),
        ("09", "pct_women"): (50, 50, True),
        ("national", "pct_prefers_home"): (100, None, False),
        ("09001", "realistic_npv"): (npv, npv + 2, False),
        ("09002", "realistic_npv"): (npv, npv, True),
    }
    assert caplog.text.count("but should be") == 6
    assert mtimes_before == {
        file: file.stat().st_mtime_ns for file in release_dir.rglob("*")
    }


def test_warehouse_load_validates_config_and_inputs_before_writing(spark, tmp_path):
    source(spark, "census").write.parquet(f"{tmp_path}/in/census.parquet")
    with pytest.raises(ValueError, match="output_dir"):
        warehouse.run(spark, f"{tmp_path}/in", "")
    with pytest.raises(FileNotFoundError):
        warehouse.run(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_decision_summary_matches_output_tables(spark, outputs, tiny_dir):
    output_dir, exit_codes = outputs["decision_analysis_job"]
    tables = {
        spec.name: pd.read_parquet(output_dir / "indicator" / spec.name)
        for spec in decision.TABLES
    }
    assert exit_codes == [0, 0]
    assert all(
        len(df) == len(read_files(output_dir / "csv" / name))
        for name, df in tables.items()
    )
    change, zones = (
        run_statement(load_statements()[name], tiny_dir).to_pandas()
        for name in ("supply_change", "zone_households_in_need")
    )
    appraisal = (
        tables["zone_programme_appraisal"]
        .set_index(["municipality_key", "scenario", "indicator"])
        .value
    )
    summary = pd.read_parquet(output_dir / "results" / "decision_analysis_job")
    assert (
        set(summary.state_key) == set(tables["tract_care_hours"].state_key)
        and summary.zone_key.notna().any()
    )
    for state, *actual in summary.itertuples(index=False):
        tracts = tables["tract_care_hours"].query("state_key == @state").dropna()
        expected = (
            change[(change.area_key == state) & (change.series == "total")]
            .iloc[0]
            .tolist()[-3:]
        )
        expected += [
            tracts.total_hours.sum() / tracts.women_15_59.sum(),
            tracts.total_hours[tracts.unsupported].sum(),
        ]
        state_zones = zones[zones.municipality_key.str.startswith(state)].sort_values(
            "municipality_key"
        )
        if state_zones.empty:
            expected += [None, *[np.nan] * 4]
        else:
            key, households = state_zones.loc[
                state_zones.women.idxmax(), ["municipality_key", "households_in_need"]
            ]
            subsidy = (
                find_break_even_subsidy(
                    build_assumptions(
                        source(spark, "scenarios", dict(hogares_zona=households))
                    )
                )
                .first()
                .subsidy
            )
            expected += [
                key,
                households,
                appraisal[key, "realistic", "npv"],
                appraisal[key, "expected", "npv_with_review"],
                subsidy,
            ]
        assert actual == pytest.approx(expected, nan_ok=True)


def test_profiles_are_written_as_one_document_per_municipality(
    spark, tiny_dir, tmp_path
):
    profiles = get_all_queries()["municipality_profiles"](
        spark, tiny_dir, str(tmp_path)
    )
    documents = [
        json.loads(line)
        for file in tmp_path.rglob("*.json")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert len(documents) == profiles.count() > 0
    assert all(
        len(document["places"]) == 11 and len(document["funnel"]) == 4
        for document in documents
    )


def test_cli_lists_all_queries_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        query.__doc__ and f"  {name}: " in stdout
        for name, query in get_all_queries().items()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "no_such_query", "--input", "in"],
        ["run", "warehouse_load_job", "--input", "in"],
        ["run", "census_areas", "--input", "in", "--limit", "3"],
        ["stream", "request_matches", "--landing", "in", "--table", "out"],
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2


def test_cli_logs_missing_table_name(spark, tmp_path, caplog):
    assert cli.main(["run", "census_areas", "--input", str(tmp_path)]) == 1
    assert "census.parquet" in caplog.text


def test_cli_writes_stream_output_and_edition_counts(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path / "in", establishments=[dict(codigo_act="624411")]
    )
    source(spark, "work_hours", {}).write.parquet(f"{tmp_path}/landing")
    assert (
        cli.main(
            [
                "stream",
                "link_hours",
                "--landing",
                f"{tmp_path}/landing",
                "--table",
                f"{tmp_path}/hours",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            ["count-editions", "--input", input_dir, "--table", f"{tmp_path}/counts"]
        )
        == 0
    )
    assert "Editions added: 2026-04" in capsys.readouterr().out
    assert any((tmp_path / "hours").glob("*/_SUCCESS"))


def test_cli_ingests_edition_files_and_manual_figures(spark, tmp_path, capsys):
    (tmp_path / "old.csv").write_text("id,cve_ent,codigo_act\n1,09,624411\n")
    assert (
        cli.main(
            [
                "count-editions",
                "--files",
                f"2016-01={tmp_path}/old.csv",
                "--table",
                f"{tmp_path}/counts",
            ]
        )
        == 0
    )
    assert "Editions added: 2016-01" in capsys.readouterr().out
    (tmp_path / "list.csv").write_text(
        "key,value\nCensus · women,16.25\n", encoding="utf-8"
    )
    (tmp_path / "legend.json").write_text(
        '{"origins": {"Census": ["state", "census"]}, "units": {"women": "people"}}'
    )
    args = [
        "--list",
        f"{tmp_path}/list.csv",
        "--legend",
        f"{tmp_path}/legend.json",
        "--table",
        f"{tmp_path}/figures",
    ]
    assert cli.main(["import-figures", *args]) == 0
    (figure,) = spark.read.parquet(f"{tmp_path}/figures").collect()
    assert (figure.label, float(figure.value_num), figure.unit, figure.source) == (
        "women",
        16.3,
        "people",
        "census",
    )
