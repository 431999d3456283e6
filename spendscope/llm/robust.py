"""Minimum covariance determinant estimates for any number of groups, each of any size.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999). A *concentration step* (C-step) selects the ``support`` fraction
of points nearest under the current estimate and computes their mean and covariance, which lowers the determinant.
C-steps are first run from many random starts on a small sample of each group. The best estimate is then refined on the
full group, where each step is one partial aggregation: moments are summed per distance bin, and the nearest bins are
combined.

As in the regularized estimator of Boudt et al. (2020), a ridge term (the squared minimum standard deviation) is added
to each variance, because many statistics are exactly 0 for most texts and would make the covariance singular.
"""

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from spendscope.plans.joins import join_lookup
from spendscope.plans.ordered import top_k_per_group
from spendscope.plans.storage import materialize
from spendscope.schemas import DOUBLE, FLAG, TEXT, make_schema

INITIAL_SAMPLE_SIZE = 1000

_NUM_RANDOM_STARTS = 20
_MAX_STEPS = 30
# An estimate has converged when a step lowers the log-determinant by less than this.
_TOLERANCE = 0.001

# ``whitening`` is the inverse Cholesky factor of the covariance, in row-major order.
ESTIMATE_SCHEMA = make_schema(
    group=TEXT,
    center=ArrayType(DOUBLE),
    whitening=ArrayType(DOUBLE),
    log_det=DOUBLE,
    settled=FLAG,
)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate a chi-square quantile by Wilson-Hilferty: the cube root of a chi-square variable is nearly normal."""
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, using the ``ESTIMATE_SCHEMA`` columns in the same row."""
    whitened_exprs = [
        " + ".join(
            f"whitening[{row * dimensions + k}] * (point[{k}] - center[{k}])"
            for k in range(row + 1)
        )
        for row in range(dimensions)
    ]
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def fit_robust_estimates(
    points: DataFrame, min_stddevs: list[float], support: float
) -> DataFrame:
    """Fit an estimate for each ``group`` of a materialized DataFrame, returning ``ESTIMATE_SCHEMA`` rows.

    ``point`` must have one value per entry of ``min_stddevs``. ``ticket`` is a random sort key for sampling each group.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and less than 1")
    ridge = np.diag(np.square(min_stddevs))

    def init_estimate(sample: pa.Table) -> pa.Table:
        estimate = fast_mcd(_to_matrix(sample.sort_by("draw")["point"]), ridge, support)
        is_whole_group = len(sample) == sample["rows"][0].as_py()
        # A sample's determinant is not comparable to the group's, so always count the first full step as an improvement.
        return _estimate_row(
            sample,
            estimate if is_whole_group else estimate | {"log_det": np.inf},
            is_whole_group,
        )

    def update_estimate(classes: pa.Table) -> pa.Table:
        estimate = _binned_concentration_step(
            classes.sort_by("distance_class"), ridge, support
        )
        return _estimate_row(
            classes,
            estimate,
            bool(classes["log_det"][0].as_py() - estimate["log_det"] < _TOLERANCE),
        )

    estimates = materialize(
        _sample_groups(points)
        .groupBy("group")
        .applyInArrow(init_estimate, ESTIMATE_SCHEMA)
    )
    for _ in range(_MAX_STEPS):
        unconverged_df = estimates.where(~F.col("settled"))
        if unconverged_df.isEmpty():
            break
        moments = _moments_by_distance(
            join_lookup(points, unconverged_df, ["group"]), len(min_stddevs), support
        )
        updated_df = moments.groupBy("group").applyInArrow(
            update_estimate, ESTIMATE_SCHEMA
        )
        estimates = materialize(estimates.where("settled").union(updated_df))
    return estimates


def fast_mcd(points: np.ndarray, ridge: np.ndarray, support: float) -> dict:
    """Run FAST-MCD on points that fit in memory and return the best estimate across the random starts."""
    n_points, dimensions = points.shape
    support_size = int(np.ceil(support * n_points))
    rng = np.random.default_rng(0)

    def fit_subset(subset: np.ndarray) -> dict:
        center = subset.mean(axis=0)
        return _build_estimate(
            center,
            (subset - center).T @ (subset - center) / len(subset),
            ridge,
            support,
        )

    def run_c_steps(estimate: dict, max_steps: int) -> dict:
        for _ in range(max_steps):
            distances = np.square(
                (points - estimate["center"]) @ estimate["whitening"].T
            ).sum(axis=1)
            previous = estimate
            estimate = fit_subset(
                points[np.sort(np.argsort(distances, kind="stable")[:support_size])]
            )
            if estimate["log_det"] == previous["log_det"]:
                break
        return estimate

    initial_estimates = [
        fit_subset(rng.choice(points, dimensions + 1))
        for _ in range(_NUM_RANDOM_STARTS)
    ]
    best = min(
        (run_c_steps(initial, 3) for initial in initial_estimates),
        key=lambda estimate: estimate["log_det"],
    )
    return run_c_steps(best, _MAX_STEPS)


def _sample_groups(points: DataFrame) -> DataFrame:
    """Sample 1 to ``INITIAL_SAMPLE_SIZE`` points per group, pre-filtering in the scan. ``rows`` is the group size."""
    group_sizes = points.groupBy("group").agg(
        F.count("*").alias("rows"), F.min("ticket").alias("lowest")
    )
    is_sampled = (F.pmod("ticket", "rows") < INITIAL_SAMPLE_SIZE) | (
        F.col("ticket") == F.col("lowest")
    )
    sampled_df = join_lookup(points, group_sizes, ["group"]).where(is_sampled)
    return top_k_per_group(
        sampled_df, ["group"], ["ticket", "point"], INITIAL_SAMPLE_SIZE, "draw"
    )


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)


def _build_estimate(
    center: np.ndarray, scatter: np.ndarray, ridge: np.ndarray, support: float
) -> dict:
    """Apply the consistency correction for normal data to the support's scatter, then regularize and factorize it."""
    dof = len(center) + 2
    central_mass = _wilson_hilferty_normal(dof).cdf(
        (chi_square_quantile(support, len(center)) / dof) ** (1 / 3)
    )
    factor = np.linalg.cholesky(scatter * support / central_mass + ridge)
    return {
        "center": center,
        "whitening": np.linalg.inv(factor),
        "log_det": 2 * np.log(np.diag(factor)).sum(),
    }


def _estimate_row(rows: pa.Table, estimate: dict, converged: bool) -> pa.Table:
    row = estimate | {
        "group": rows["group"][0].as_py(),
        "whitening": estimate["whitening"].ravel(),
        "settled": converged,
    }
    return pa.Table.from_pylist([row], to_arrow_schema(ESTIMATE_SCHEMA))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _moments_by_distance(
    points: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Aggregate counts, sums and cross-products in about 100 distance bins, finest at the expected support cutoff."""
    log_ratio = F.log(
        (squared_mahalanobis_distance(dimensions) + 1e-6)
        / chi_square_quantile(support, dimensions)
    )
    terms = [f"point[{k}]" for k in range(dimensions)]
    terms += [
        f"point[{row}] * point[{k}]" for row, k in zip(*np.tril_indices(dimensions))
    ]
    return points.groupBy(
        "group", F.floor(16 * F.asinh(log_ratio)).alias("distance_class")
    ).agg(
        F.count("*").alias("n"),
        F.expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias("sums"),
        F.max("log_det").alias("log_det"),
    )


def _binned_concentration_step(
    classes: pa.Table, ridge: np.ndarray, support: float
) -> dict:
    """Run one C-step over distance bins in ascending order. The bin at the support cutoff gets a fractional weight."""
    counts = classes["n"].to_numpy()
    dimensions = len(ridge)
    support_size = support * counts.sum()
    means = (
        np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)
        @ _to_matrix(classes["sums"])
        / support_size
    )
    center = means[:dimensions]
    products = np.zeros_like(ridge)
    products[np.tril_indices(dimensions)] = means[dimensions:]
    return _build_estimate(
        center,
        products + np.tril(products, -1).T - np.outer(center, center),
        ridge,
        support,
    )
