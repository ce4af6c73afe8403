"""Random forest hyperparameters and their search grid."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

DEPTH_LIMIT = 30


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. A ``positive_weight`` of None gives both classes the same total weight.

    ``min_leaf`` and ``min_split`` both count rows of a tree's bootstrap sample, so a row drawn twice counts twice.
    ``max_features`` is the fraction of features sampled per node; None uses the square root of the feature count.
    A feature is a predictor or, with ``one_hot``, a numeric predictor or a single category, which reduces
    overfitting on high-cardinality categorical columns.
    """

    positive_weight: int | None = None
    n_trees: int = 400
    max_depth: int = 20
    min_leaf: int = 10
    min_split: int = 2
    criterion: str = "gini"
    max_features: float | None = None
    one_hot: bool = False

    def __post_init__(self) -> None:
        if self.criterion not in SEARCH_GRID["criterion"]:
            raise ValueError(
                f"criterion must be one of {', '.join(SEARCH_GRID['criterion'])}"
            )

    def with_assignments(self, assignments: Sequence[str]) -> "ForestSettings":
        """Return a copy with overrides parsed from strings such as ``max_depth=12``."""
        parsers = {"criterion": str, "max_features": float}
        overrides = dict(assignment.split("=") for assignment in assignments)
        return replace(
            self,
            **{
                name: parsers.get(name, int)(value) for name, value in overrides.items()
            },
        )

    def n_tried(self, n_features: int) -> int:
        """Return the number of candidate features to sample at each node."""
        n_candidates = (
            n_features**0.5
            if self.max_features is None
            else n_features * self.max_features
        )
        return min(max(int(n_candidates), 1), n_features)

    def canonical(self) -> "ForestSettings":
        """Normalise the settings so that configurations that train the same forest compare equal."""
        return replace(
            self,
            max_depth=min(self.max_depth, DEPTH_LIMIT),
            min_split=max(self.min_split, 2 * self.min_leaf),
            criterion="gini" if self.criterion == "gini" else "entropy",
        )

    def logged(self) -> dict[str, object]:
        """Return the hyperparameters as run parameters for experiment tracking."""
        params = {
            logged_name: getattr(self, name) or "balanced"
            for name, logged_name in LOGGED_NAMES.items()
        }
        return params | {"hp_max_features": self.max_features or "sqrt"}


# The candidate values for each hyperparameter, and its name in the experiment log.
SEARCH_GRID = {
    "positive_weight": (1, 3, 5, 8, 12),
    "n_trees": (100, 200, 400, 600, 800),
    "max_depth": (6, 12, 18, 24, 32),
    "min_leaf": (1, 5, 10, 25, 50),
    "min_split": (2, 10, 25, 50, 100),
    "criterion": ("gini", "entropy", "log_loss"),
}
LOGGED_NAMES = {
    "positive_weight": "hp_peso_positivo",
    "n_trees": "hp_n_estimators",
    "max_depth": "hp_max_depth",
    "min_leaf": "hp_min_samples_leaf",
    "min_split": "hp_min_samples_split",
    "criterion": "hp_criterion",
}
INITIAL_SETTINGS = ForestSettings(
    positive_weight=5, n_trees=400, max_depth=18, min_leaf=10, min_split=10
)


def coordinate_sweeps(baseline: ForestSettings) -> dict[str, list[ForestSettings]]:
    """For each hyperparameter, return configurations that vary only that one, to isolate its effect."""
    return {
        name: [replace(baseline, **{name: value}) for value in values]
        for name, values in SEARCH_GRID.items()
    }


def neighbourhood(param_name: str, value: object) -> tuple:
    """Return a value with its adjacent grid values, or only the value if it is not in the grid."""
    values = SEARCH_GRID[param_name]
    if value not in values:
        return (value,)
    index = values.index(value)
    return values[max(index - 1, 0) : index + 2]


def refinement_grid(centre: ForestSettings) -> list[ForestSettings]:
    """Return every combination of the grid values around ``centre``, to capture hyperparameter interactions."""
    axes = [neighbourhood(name, getattr(centre, name)) for name in SEARCH_GRID]
    return [
        ForestSettings(**dict(zip(SEARCH_GRID, values))) for values in product(*axes)
    ]
