"""Reconcile published tables against control figures, which are independently known reference values."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from areastat.concurrency import map_concurrently
from areastat.operators.reshape import create_small_dataframe
from areastat.publishing import catalog
from areastat.publishing.fallback import UnusableTableError
from areastat.publishing.lookups import IndicatorReader

log = logging.getLogger(__name__)


class ControlFigure(NamedTuple):
    """An aggregate expression over a published table, such as ``count_if(unsupported)``, and its expected value."""

    label: str
    table: str
    expression: str
    expected: float
    tolerance: float = 0


def check_control_figures(
    reader: IndicatorReader, figures: Sequence[ControlFigure]
) -> DataFrame:
    """Return one row per figure comparing expected and actual values. An unusable table fails only its own figures."""

    def check_figure(figure: ControlFigure) -> tuple:
        try:
            df = reader.read(catalog.BY_NAME[figure.table])
        except UnusableTableError as exc:
            log.warning("%s", exc)
            return figure.label, figure.expected, None, False
        (actual,) = df.selectExpr(f"double({figure.expression})").first()
        within_tolerance = (
            actual is not None and abs(actual - figure.expected) <= figure.tolerance
        )
        return figure.label, figure.expected, actual, within_tolerance

    results = map_concurrently(reader.spark, check_figure, figures)
    return create_small_dataframe(
        reader.spark,
        results,
        "control string, expected double, obtained double, ok boolean",
    )
