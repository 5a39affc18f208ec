"""The three classifier families and their hyperparameter grids."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from platewatch.schema import LABEL

Hyperparameters = Mapping[str, float | int | str]
ParamGrid = Mapping[str, Sequence[float | int | str]]

# The maximum tree depth that Spark supports.
MAX_TREE_DEPTH = 30
# Deeper trees are too large to send to executors at every level, so cache node IDs instead.
_SHALLOW_TREE_DEPTH = 10


@dataclass(frozen=True)
class ModelFamily:
    """A classifier type and its tuning configuration.

    `estimator` takes the hyperparameters, the training row count and the seed. `grid` is the
    default search grid, and `untuned` holds the hyperparameters used when tuning is skipped.
    """

    name: str
    estimator: Callable[[Hyperparameters, int, int], Estimator]
    needs_scaling: bool
    folds: int
    grid: ParamGrid
    untuned: Hyperparameters

    def candidates(self, grid: ParamGrid | None = None) -> list[Hyperparameters]:
        """Return every hyperparameter combination in the grid, with defaults from `untuned`."""
        grid = self.grid if grid is None else grid
        if unknown := sorted(set(grid) - set(self.untuned)):
            raise ValueError(
                f"{self.name} has no settings {unknown}, only {list(self.untuned)}"
            )
        return [
            {**self.untuned, **dict(zip(grid, values))}
            for values in product(*grid.values())
        ]


def _build_logistic_regression(
    settings: Hyperparameters, rows: int, seed: int
) -> Estimator:
    # Spark averages the loss, so scaling the summed loss by `c` means regParam = 1 / (c * rows).
    return LogisticRegression(
        labelCol=LABEL,
        regParam=1 / (settings["c"] * rows),
        elasticNetParam={"l1": 1.0, "l2": 0.0}[settings["penalty"]],
        standardization=False,
        maxIter=1000,
        tol=settings["tolerance"],
    )


def _build_random_forest(settings: Hyperparameters, rows: int, seed: int) -> Estimator:
    return RandomForestClassifier(
        labelCol=LABEL,
        weightCol="class_weight",
        numTrees=settings["trees"],
        maxDepth=settings["depth"],
        minInstancesPerNode=settings["min_leaf"],
        featureSubsetStrategy="sqrt",
        cacheNodeIds=settings["depth"] > _SHALLOW_TREE_DEPTH,
        seed=seed,
    )


def _build_gbt(settings: Hyperparameters, rows: int, seed: int) -> Estimator:
    return GBTClassifier(
        labelCol=LABEL,
        weightCol="class_weight",
        lossType="logistic",
        maxIter=settings["rounds"],
        maxDepth=settings["depth"],
        stepSize=settings["rate"],
        subsamplingRate=settings["row_share"],
        featureSubsetStrategy=str(float(settings["feature_share"])),
        seed=seed,
    )


LOGISTIC = ModelFamily(
    "logistic_regression",
    _build_logistic_regression,
    needs_scaling=True,
    folds=5,
    grid={"c": (0.01, 0.1, 1.0, 10.0), "penalty": ("l1", "l2")},
    untuned={"c": 1.0, "penalty": "l2", "tolerance": 1e-4},
)
FOREST = ModelFamily(
    "random_forest",
    _build_random_forest,
    needs_scaling=False,
    folds=3,
    grid={"trees": (100, 200), "depth": (10, 20, MAX_TREE_DEPTH), "min_leaf": (1, 2)},
    untuned={"trees": 20, "depth": 8, "min_leaf": 2},
)
BOOSTED = ModelFamily(
    "boosted_trees",
    _build_gbt,
    needs_scaling=False,
    folds=3,
    grid={
        "rounds": (100, 200),
        "depth": (3, 5, 7),
        "rate": (0.01, 0.1),
        "row_share": (0.8, 1.0),
        "feature_share": (0.8, 1.0),
    },
    untuned={
        "rounds": 10,
        "depth": 4,
        "rate": 0.3,
        "row_share": 1.0,
        "feature_share": 1.0,
    },
)
FAMILIES = {family.name: family for family in (LOGISTIC, FOREST, BOOSTED)}
# Opt-in grids for quick runs, with two small candidates per tree-based family.
QUICK_GRIDS = {FOREST.name: {"depth": (5, 8)}, BOOSTED.name: {"depth": (3, 4)}}


def get_family(name: str) -> ModelFamily:
    if name not in FAMILIES:
        raise ValueError(f"Unknown model {name!r}; choose one of {', '.join(FAMILIES)}")
    return FAMILIES[name]
