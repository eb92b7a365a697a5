"""Model hyperparameters and search grids for the training jobs."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import product
from operator import attrgetter

SEED = 42


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted tree parameters. ``row_share`` subsamples rows per tree; ``column_share``, features per node."""

    trees: int
    depth: int
    rate: float
    row_share: float = 1.0
    column_share: float = 1.0


@dataclass(frozen=True)
class ForestParams:
    """Random forest parameters. A depth of None uses the maximum depth that MLlib supports."""

    trees: int
    depth: int | None


@dataclass(frozen=True)
class LeastSquaresParams:
    fit_intercept: bool = True


ModelParams = Boosting | ForestParams | LeastSquaresParams


@dataclass(frozen=True)
class Search:
    """Parameter grid and fold count for cross-validation. Ties are broken by grid order."""

    settings: Sequence[ModelParams]
    folds: int


def build_param_grid(
    family: type[ModelParams], **choices: Sequence
) -> tuple[ModelParams, ...]:
    """Return every combination of the given hyperparameter values for a model family."""
    return tuple(
        family(**dict(zip(choices, values, strict=True)))
        for values in product(*choices.values())
    )


def sort_for_tie_breaking(param_grid: Sequence[Boosting]) -> list[Boosting]:
    """Deduplicate a grid and sort it by ``column_share``, ``rate``, ``depth``, ``trees`` and ``row_share``."""
    return sorted(
        set(param_grid),
        key=attrgetter("column_share", "rate", "depth", "trees", "row_share"),
    )


def as_json(params: ModelParams) -> str:
    return json.dumps(asdict(params))


# Full-size configurations.
SCORE_MODEL_PARAMS = Boosting(trees=400, depth=4, rate=0.05)
CLASSIFIER_PARAMS = Boosting(trees=300, depth=6, rate=0.05)
LEARNING_CURVE_PARAMS = Boosting(trees=100, depth=3, rate=0.1)
LINEAR_PARAM_GRID = build_param_grid(LeastSquaresParams, fit_intercept=(True, False))
FORECAST_SEARCH = Search(
    build_param_grid(
        Boosting,
        trees=(400, 600),
        depth=(4, 6, 8),
        rate=(0.05, 0.1),
        row_share=(0.8, 1.0),
        column_share=(0.8, 1.0),
    ),
    folds=5,
)
BOOSTING_SEARCH = Search(
    build_param_grid(Boosting, trees=(200, 400), depth=(4, 6), rate=(0.05, 0.1)),
    folds=3,
)
FOREST_SEARCH = Search(
    build_param_grid(ForestParams, trees=(200, 300), depth=(10, 20)), folds=3
)
LEADERBOARD_FOLDS = 5
LEADERBOARD = {
    "linear": LINEAR_PARAM_GRID,
    "forest": build_param_grid(
        ForestParams, trees=(100, 200, 300), depth=(None, 10, 20)
    ),
    "shallow_boosting": build_param_grid(
        Boosting, trees=(100, 200, 300), depth=(3,), rate=(0.05, 0.1, 0.2)
    ),
    "deep_boosting": build_param_grid(
        Boosting, trees=(200, 400, 600), depth=(4, 6, 8), rate=(0.05, 0.1, 0.2)
    ),
}

# Reduced configurations that run in seconds rather than hours. Jobs use them only when explicitly requested.
QUICK_FOLDS = 3
QUICK_SCORE_MODEL_PARAMS = Boosting(trees=10, depth=4, rate=0.05)
QUICK_CLASSIFIER_PARAMS = Boosting(trees=10, depth=6, rate=0.05)
QUICK_BOOSTING_SEARCH = Search(
    build_param_grid(Boosting, trees=(12,), depth=(4,), rate=(0.05, 0.1)), QUICK_FOLDS
)
QUICK_FOREST_SEARCH = Search(
    build_param_grid(ForestParams, trees=(10,), depth=(4, 6)), QUICK_FOLDS
)
QUICK_LEADERBOARD = {
    "linear": LINEAR_PARAM_GRID,
    "forest": QUICK_FOREST_SEARCH.settings,
    "shallow_boosting": build_param_grid(
        Boosting, trees=(12,), depth=(3,), rate=(0.1, 0.2)
    ),
    "deep_boosting": QUICK_BOOSTING_SEARCH.settings,
}
# Full tree counts and both learning rates, but one depth, no subsampling and two folds. Runs in minutes, not hours.
NARROW_FORECAST_SEARCH = Search(
    build_param_grid(Boosting, trees=(400, 600), depth=(4,), rate=(0.05, 0.1)), folds=2
)
