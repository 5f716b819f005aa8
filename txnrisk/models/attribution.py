"""Exact SHAP values for tree models, in log-odds (path-dependent TreeSHAP; Lundberg, Erion and Lee, 2018).

The value of a feature subset is the expected margin when splits on those features follow the row and all
other splits take the cover-weighted average of their children. For a single leaf, this is a product with
one factor per feature on its path. A feature in the subset contributes 1 if the row satisfies the path's
splits on it and 0 if not; any other feature contributes its cover fraction along the path. The Shapley
values of such a product are integrals of polynomials (Owen, 1972), which Gaussian quadrature evaluates
exactly. They depend on the row only through which features fail the path's splits.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    count,
    floor,
    get,
    lit,
    posexplode,
    posexplode_outer,
)

from txnrisk.functions.arrow import to_list_array, to_matrix
from txnrisk.functions.risk import argsort_by_magnitude
from txnrisk.models.trees import Forest, TreeModel

SHAP_BIN_WIDTH = 0.05

_Quadrature = tuple[np.ndarray, np.ndarray]


def _compute_path_shap_values(
    cover_fractions: np.ndarray, mismatch_masks: np.ndarray, quadrature: _Quadrature
) -> np.ndarray:
    """Compute SHAP values for a leaf with value 1, indexed by path feature and by bitmask of features that fail the path."""
    points, weights = quadrature
    deltas = (
        1
        - ((mismatch_masks >> np.arange(len(cover_fractions))[:, None]) & 1)
        - cover_fractions[:, None]
    )
    factors = cover_fractions[:, None, None] + deltas[:, :, None] * points
    return deltas * ((factors.prod(axis=0) / factors) * weights).sum(axis=2)


def _compute_shap_values(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    columns = np.ascontiguousarray(vectors.T)
    shap_values = np.zeros(columns.shape)
    points, weights = np.polynomial.legendre.leggauss(forest.depth // 2 + 1)
    quadrature = (points + 1) / 2, weights / 2

    def accumulate_leaf(
        leaf: int, cover_fractions: dict[int, float], mismatch_masks: np.ndarray
    ) -> None:
        if 2 ** len(cover_fractions) <= len(mismatch_masks):
            unique_masks = np.arange(2 ** len(cover_fractions))
            mask_indices = mismatch_masks
        else:
            unique_masks, mask_indices = np.unique(mismatch_masks, return_inverse=True)
        contributions = forest.value[leaf] * _compute_path_shap_values(
            np.fromiter(cover_fractions.values(), float), unique_masks, quadrature
        )
        for feature, contribution_by_mask in zip(
            cover_fractions, contributions, strict=True
        ):
            shap_values[feature] += contribution_by_mask.take(mask_indices)

    def traverse(
        node: int, cover_fractions: dict[int, float], mismatch_masks: np.ndarray
    ) -> None:
        left, right = forest.children[node]
        if left == node:
            accumulate_leaf(node, cover_fractions, mismatch_masks)
            return
        feature = forest.feature[node]
        goes_right = columns[feature] >= forest.threshold[node]
        for child, is_mismatch in ((left, goes_right), (right, ~goes_right)):
            child_fractions = cover_fractions | {
                feature: cover_fractions.get(feature, 1.0)
                * forest.cover[child]
                / forest.cover[node]
            }
            traverse(
                child,
                child_fractions,
                mismatch_masks
                | is_mismatch * (1 << list(child_fractions).index(feature)),
            )

    for root in forest.roots:
        traverse(root, {}, np.zeros(len(vectors), np.intp))
    return shap_values.T


def shap_values_column(model: TreeModel, features: Column | str) -> Column:
    """Return an array column of SHAP values. ``features`` is an array of floats in the model's feature order."""
    forest = model.forest()

    @arrow_udf("array<double>")
    def shapley_values(vectors: pa.Array) -> pa.Array:
        values = _compute_shap_values(forest, to_matrix(vectors))
        return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))

    return shapley_values(features)


def _feature_name_column(model: TreeModel) -> Column:
    return get(lit(list(model.card.feature_names)), "position").alias("feature")


def explode_shap_values(
    df: DataFrame, model: TreeModel, *key_columns: str
) -> DataFrame:
    """Return one row per input row and feature, with the key columns, ``feature`` and ``shap_value``."""
    exploded_df = df.select(
        *key_columns,
        posexplode(shap_values_column(model, "features")).alias(
            "position", "shap_value"
        )
    )
    return exploded_df.select(*key_columns, _feature_name_column(model), "shap_value")


def compute_global_importance(df: DataFrame, model: TreeModel) -> DataFrame:
    """Rank features by mean absolute SHAP value, breaking ties by the model's feature order."""
    feature_names = model.card.feature_names
    mean_abs_shap = array(
        *(avg(F.abs(col("values")[position])) for position in range(len(feature_names)))
    )
    means_df = df.select(shap_values_column(model, "features").alias("values")).agg(
        mean_abs_shap.alias("means")
    )
    ranked_df = means_df.select(
        "means",
        posexplode(argsort_by_magnitude(col("means"))).alias("place", "position"),
    )
    return ranked_df.select(
        _feature_name_column(model),
        get("means", "position").alias("mean_abs_shap"),
        (col("place") + 1).alias("importance_rank"),
    )


def bin_shap_values(
    df: DataFrame, model: TreeModel, width: float = SHAP_BIN_WIDTH
) -> DataFrame:
    """Return the row count and the min, mean and max feature value for each feature and SHAP value bin.

    These aggregates give the position, density and colour of a beeswarm plot, and scale to any number of rows.
    """
    shap_df = df.select(
        "features", shap_values_column(model, "features").alias("values")
    )
    exploded_df = shap_df.select(
        posexplode_outer(arrays_zip("features", "values")).alias("position", "cell")
    )
    feature_value = col("cell.features").cast("double")
    bins_df = exploded_df.groupBy(
        "position", floor(col("cell.values") / width).alias("band")
    ).agg(
        count("*").alias("row_count"),
        F.min(feature_value).alias("min_value"),
        avg(feature_value).alias("mean_value"),
        F.max(feature_value).alias("max_value"),
    )
    return bins_df.select(
        _feature_name_column(model),
        (col("band") * width).alias("shap_from"),
        ((col("band") + 1) * width).alias("shap_to"),
        "row_count",
        "min_value",
        "mean_value",
        "max_value",
    )
