"""Scorecards: logistic regression on binned features, the standard form of a bank's risk models.

Each bin of each feature contributes a number of points, so an investigator can see why a score
is high. Scoring is a plain column expression that works on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.functions import named_exprs
from ledgerloom.operators.lineage import materialize_measured

INTERCEPT_NAME = "(base)"

# L2 penalty, relative to a single training example. It shrinks the points of rare bins toward zero.
REGULARIZATION_STRENGTH = 3.0


@dataclass(frozen=True)
class Trait:
    """A binned feature: a SQL `expression` that maps each row to one of `levels` zero-based bins."""

    expression: str
    levels: int

    @classmethod
    def banded(cls, value_expr: str, bin_edges: Sequence[float]) -> "Trait":
        """Bin `value_expr`: 0 if it is null, otherwise 1 plus the number of bin edges at or below it."""
        when_clauses = " ".join(
            f"WHEN {value_expr} < {edge} THEN {bin_index}"
            for bin_index, edge in enumerate(bin_edges, start=1)
        )
        return cls(
            f"CASE WHEN {value_expr} IS NULL THEN 0 {when_clauses} ELSE {len(bin_edges) + 1} END",
            len(bin_edges) + 2,
        )


def bin_features(
    df: DataFrame, features: dict[str, Trait], *passthrough_cols: str
) -> DataFrame:
    """Select `passthrough_cols` plus one bin index column per feature."""
    return df.select(
        *passthrough_cols,
        *named_exprs(
            **{name: feature.expression for name, feature in features.items()}
        ),
    )


@dataclass(frozen=True)
class Scorecard:
    """A model whose log-odds are the intercept `base` plus the `points` for the row's bin of each feature."""

    base: float
    points: dict[str, list[float]]

    @classmethod
    def fit(
        cls, binned_df: DataFrame, features: dict[str, Trait], label_col: str
    ) -> "Scorecard":
        """Fit on binned rows with a boolean `label_col`. Return a constant model unless both classes are present.

        Rows are first aggregated to a count per combination of bins. The number of combinations is
        bounded by the features rather than the data size, and sorting them makes the fit deterministic.
        """
        counts_df, stats = materialize_measured(
            binned_df.groupBy(*features, label_col)
            .count()
            .repartition(1)
            .sortWithinPartitions(*features, label_col),
            examples="sum(count)",
            both_labels=f"min({label_col}) < max({label_col})",
        )
        if not stats["both_labels"]:
            return cls(0.0, {})
        one_hot_exprs = [
            f"double({name} = {bin_index})"
            for name, feature in features.items()
            for bin_index in range(feature.levels)
        ]
        training_df = counts_df.select(
            array_to_vector(expr(f"array({', '.join(one_hot_exprs)})")).alias(
                "features"
            ),
            *named_exprs(label=f"double({label_col})", weight="double(count)"),
        )
        model = LogisticRegression(
            weightCol="weight",
            regParam=REGULARIZATION_STRENGTH / stats["examples"],
            standardization=False,
            tol=1e-4,
        ).fit(training_df)
        coefficients = iter(model.coefficients.toArray().tolist())
        return cls(
            model.intercept,
            {
                name: [next(coefficients) for _ in range(feature.levels)]
                for name, feature in features.items()
            },
        )

    def probability(self) -> str:
        """Return a SQL expression for the predicted probability (0 to 1) of a binned row."""
        point_exprs = [
            f"array({', '.join(f'{p!r}D' for p in points)})[{name}]"
            for name, points in self.points.items()
        ]
        return (
            f"1 / (1 + exp(-({' + '.join([f'{self.base!r}D', *sorted(point_exprs)])})))"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the scorecard to a (`trait`, `level`, `points`) DataFrame for storage."""
        rows = [
            {"trait": feature_name, "level": bin_index, "points": points}
            for feature_name, bin_points in {
                INTERCEPT_NAME: [self.base],
                **self.points,
            }.items()
            for bin_index, points in enumerate(bin_points)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "Scorecard":
        """Load a scorecard from its saved DataFrame, which has one row per bin."""
        points_by_feature: dict[str, list[float]] = {}
        for feature_name, _, points in sorted(
            model_df.select("trait", "level", "points").collect()
        ):
            points_by_feature.setdefault(feature_name, []).append(points)
        return cls(points_by_feature.pop(INTERCEPT_NAME)[0], points_by_feature)


def compute_roc_auc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the `positives`, `negatives` and `roc_auc` for scores between 0 and 1.

    `roc_auc` is null unless both classes are present.
    Scores are first aggregated into buckets of 0.0001, so the window processes at most 10,001 rows.
    """
    return (
        df.groupBy(*named_exprs(step=f"round({score_col}, 4)"))
        .agg(
            *named_exprs(
                hits=f"count_if({label_col})", misses=f"count_if(NOT {label_col})"
            )
        )
        .selectExpr("*", "sum(misses) OVER (ORDER BY step) - misses / 2 AS outranked")
        .agg(
            *named_exprs(
                positives="coalesce(sum(hits), 0)",
                negatives="coalesce(sum(misses), 0)",
                roc_auc="try_divide(sum(hits * outranked), double(sum(hits)) * sum(misses))",
            )
        )
    )
