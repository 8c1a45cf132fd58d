"""Internal rate of return (IRR) of cash flow arrays, solved by vectorised bisection over each batch of rows."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from areastat.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Search interval for the per-period rate, and the stopping criteria.
RATE_RANGE = (-0.99, 1.0)
TOLERANCE = 1e-7
MAX_ITERATIONS = 200


def internal_rate_of_return(flows: str) -> Column:
    """Return the per-period rate at which net present value (NPV) is zero. All arrays must have the same length.

    The result is null if the NPV has the same sign at both ends of ``RATE_RANGE``. With multiple roots,
    bisection keeps the lower half whenever it contains a sign change.
    """
    return F.pandas_udf(_bisect, "double")(flows)


def _bisect(flows: pd.Series) -> pd.Series:
    if flows.empty:
        return pd.Series([], dtype=float)
    flows_by_period = np.stack(flows.to_list(), axis=1)

    def compute_npv(rate: np.ndarray) -> np.ndarray:
        return np.polynomial.polynomial.polyval(
            1 / (1 + rate), flows_by_period, tensor=False
        )

    low, high = (np.full(len(flows), bound) for bound in RATE_RANGE)
    sign_at_low = np.sign(compute_npv(low))
    has_root = sign_at_low * np.sign(compute_npv(high)) <= 0
    for _ in range(MAX_ITERATIONS):
        mid = (low + high) / 2
        npv = compute_npv(mid)
        active = has_root & (np.abs(npv) >= TOLERANCE) & (low < mid) & (mid < high)
        if not active.any():
            break
        root_below_mid = sign_at_low * npv < 0
        low = np.where(active & ~root_below_mid, mid, low)
        high = np.where(active & root_below_mid, mid, high)
    return pd.Series(np.where(has_root, (low + high) / 2, np.nan))
