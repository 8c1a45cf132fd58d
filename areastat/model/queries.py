"""Model queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from areastat.model import covariates, hours, small_area
from areastat.plans.study import Study


def care_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return working-age women joined to their households, with the model's eleven covariates."""
    return Study.open(spark, data_dir).women


def care_model_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for care hours and the covariates."""
    return covariates.describe_features(Study.open(spark, data_dir).women)


def care_hours_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the weighted linear model of women's weekly care hours, ranked by effect."""
    return Study.open(spark, data_dir).care_hours_regression


def care_hours_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every woman's hours with a linear model and a random forest trained on 80% of the households."""
    return hours.predict_holdout(Study.open(spark, data_dir).women)


def care_hours_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' error metrics on the test set and under five-fold cross-validation by household."""
    return hours.cross_validate(Study.open(spark, data_dir).women)


def state_survey_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's survey covariates, averaged over the same base populations as the census."""
    study = Study.open(spark, data_dir)
    return covariates.state_averages(study.women, study.respondents, study.households)


def leave_state_out_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model on its intended task: predicting a held-out state's mean hours from its averages."""
    return Study.open(spark, data_dir).linear_by_state


def leave_state_out_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out state's mean hours with a random forest, from its averages and from its individuals."""
    return Study.open(spark, data_dir).forest_by_state


def model_validation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores and ranks of all forecasting and care hours models on each task."""
    return Study.open(spark, data_dir).model_validation_table


def tract_model_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return census covariates per analysed tract, imputing suppressed values with the municipality median."""
    return Study.open(spark, data_dir).tract_covariates


def state_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibration factor that scales each state's prediction to its reported mean hours."""
    return Study.open(spark, data_dir).state_calibration


def tract_care_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated weekly unpaid care hours per analysed tract, calibrated to the reported hours."""
    return Study.open(spark, data_dir).tract_care_hours


def care_hours_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value estimated unpaid care hours by state and municipality, as full-time jobs and at the minimum wage."""
    return small_area.compute_valuation(Study.open(spark, data_dir).tract_care_hours)


def care_hours_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of the tract estimates in each state and their correlation with the census care load."""
    study = Study.open(spark, data_dir)
    return small_area.compute_diagnostics(
        study.tract_care_hours, study.tract_support_access
    )
