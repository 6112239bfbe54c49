"""Tree ensemble regression with reproducible training and models that store their feature names.

Training uses all training rows and the exact settings given, regardless of dataset size. Forests
too large for Spark ML to collect on one machine are trained and stored as subtrees; see ``forests``.
See ``boosting`` for models with more rounds or rows than Spark ML can train in minutes.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise
from typing import Any, ClassVar, NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators import boosting
from dockpulse.operators.binning import compute_bin_edges
from dockpulse.operators.boosting import BoostingParams, StaggeredTrees
from dockpulse.operators.columns import require_columns
from dockpulse.operators.forests import (
    BranchedForest,
    ForestParams,
    grow_forest,
    feature_subset_size,
)
from dockpulse.operators.lineage import checkpoint, checkpoint_with_metrics
from dockpulse.operators.sampling import SEED, uniform
from dockpulse.session import get_shuffle_partitions, map_concurrently
from dockpulse.sources.storage import generate_unique_name
from dockpulse.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Fraction of training rows held out for early stopping when no validation set is provided.
EARLY_STOPPING_FRACTION = 0.1

# A large fit keeps about half a kilobyte per training row in executor memory.
_CACHED_ROWS_PER_TASK = 500_000

# Up to this many rows, job scheduling overhead dominates, leaving capacity for a concurrent fit.
_SMALL_DATASET_ROWS = 1_000_000

# Spark ML transfers kilobytes per node and task, which is too slow for forests with more leaves.
_FEW_LEAVES = 250_000

# Spark ML runs a job per tree level, which is too slow for a model with more rounds or rows.
_FEW_ROUNDS = 100
_SMALL_BOOSTING_DATASET_ROWS = 25_000

# The error must decrease in this fraction of recent rounds to count as a trend rather than noise.
_STEADY_SHARE = 0.85

# Safety margin on the estimated number of rounds, since a run that is too short must be restarted.
_RUN_MARGIN = 1.25


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no rows."""


@dataclass(frozen=True)
class GBTConfig:
    """Settings for gradient-boosted trees, truncated to the best round on held-out rows.

    Training stops early after ``patience`` rounds whose combined relative reduction in squared
    error is less than ``min_gain``.
    """

    family: ClassVar[str] = "boosted"
    max_trees: int = 1000
    max_depth: int = 6
    min_leaf: int = 20
    rate: float = 0.05
    row_share: float = 1.0
    feature_share: float = 1.0
    patience: int = 20
    min_gain: float = 0.001


@dataclass(frozen=True)
class RandomForestConfig:
    """Settings for a random forest; ``split_features`` is the per-split feature subset strategy."""

    family: ClassVar[str] = "forest"
    max_trees: int = 100
    max_depth: int = 20
    min_leaf: int = 10
    split_features: str = "sqrt"


Ensemble = (
    GBTRegressionModel | RandomForestRegressionModel | BranchedForest | StaggeredTrees
)

_MODEL_FAMILIES = {
    GBTConfig.family: (GBTConfig, GBTRegressionModel),
    RandomForestConfig.family: (RandomForestConfig, RandomForestRegressionModel),
}


@dataclass(frozen=True)
class TreeModel:
    """A fitted model with its settings and feature names."""

    settings: GBTConfig | RandomForestConfig
    features: tuple[str, ...]
    ensemble: Ensemble

    def predict(self, rows: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a prediction column. Features are resolved by name and must exist; nulls become 0."""
        require_columns(rows, self.features)
        return self.predict_from(rows, build_feature_array(self.features), output_col)

    def predict_from(
        self, rows: DataFrame, feature_array: Column, output_col: str = "predicted"
    ) -> DataFrame:
        """Add a prediction column from an array of doubles in the order of ``features``."""
        if self._is_branched or self._is_staggered:
            return self.ensemble.predict(rows, feature_array, output_col)
        scored = self.ensemble.transform(
            rows.withColumn("_inputs", array_to_vector(feature_array))
        )
        return scored.withColumn(output_col, F.col("_prediction")).drop(
            "_inputs", "_prediction"
        )

    def importances(self) -> dict[str, float]:
        """Return feature importances (fraction of total error reduction) in descending order."""
        if self._is_branched or self._is_staggered:
            scores = zip(self.features, self.ensemble.importances)
        else:
            scores = zip(
                self.features, self.ensemble.featureImportances.toArray().tolist()
            )
        return dict(sorted(scores, key=lambda item: (-item[1], item[0])))

    def size(self) -> dict[str, int]:
        """Return the number of trees and nodes in the fitted ensemble."""
        if self._is_branched:
            return {"trees": len(self.ensemble.trunks), "nodes": self.ensemble.nodes}
        if self._is_staggered:
            return {"trees": len(self.ensemble.trees), "nodes": self.ensemble.nodes}
        return {
            "trees": self.ensemble.getNumTrees,
            "nodes": self.ensemble.totalNumNodes,
        }

    def save(self, workspace: Workspace, name: str, **metadata: Any) -> str:
        """Save the model as the latest version of ``name`` and return the version ID.

        ``metadata`` is added to the model card; use it for anything else this version needs at
        inference time.
        """
        version = generate_unique_name(name)
        folder = workspace.folder / "models" / version
        if self._is_staggered:
            self.ensemble.save(workspace.spark, (folder / "ensemble").path)
        else:
            self.ensemble.save((folder / "ensemble").path)
        card = {
            "version": version,
            "family": self.settings.family,
            "settings": asdict(self.settings),
            "branched": self._is_branched,
            "staggered": self._is_staggered,
            **self.size(),
            "features": self.features,
            "importances": self.importances(),
            **metadata,
        }
        folder.create_json("card.json", card)
        workspace.report(f"{name}_model", card)
        return version

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "TreeModel":
        """Load the latest model saved under ``name``."""
        return cls.load_version(
            workspace, workspace.latest_report(f"{name}_model")["version"]
        )

    @classmethod
    def load_version(cls, workspace: Workspace, version: str) -> "TreeModel":
        """Load a model by the version ID returned from ``save``."""
        card = load_model_card(workspace, version)
        config_cls, model_cls = _MODEL_FAMILIES[card["family"]]
        spark = workspace.spark
        path = (workspace.folder / "models" / version / "ensemble").path
        if card.get("branched"):
            ensemble = BranchedForest.load(spark, path)
        elif card.get("staggered"):
            ensemble = StaggeredTrees.load(spark, path)
        else:
            ensemble = model_cls.load(path)
        return cls(config_cls(**card["settings"]), tuple(card["features"]), ensemble)

    @property
    def _is_branched(self) -> bool:
        return isinstance(self.ensemble, BranchedForest)

    @property
    def _is_staggered(self) -> bool:
        return isinstance(self.ensemble, StaggeredTrees)


class LearningCurve(NamedTuple):
    """The model from the best round, with per-round RMSE up to the round where boosting stopped."""

    model: TreeModel
    train_rmse: list[float]
    validation_rmse: list[float]


class _EarlyStoppingResult(NamedTuple):
    """An ensemble, its holdout errors up to the stopping round, and an optional refit on all rows."""

    ensemble: GBTRegressionModel
    errors: list[float]
    refitted: GBTRegressionModel | None


def build_feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles, replacing null and NaN with 0."""
    values = (f"coalesce(nanvl(double(`{name}`), 0D), 0D)" for name in features)
    return F.expr(f"array({', '.join(values)})")


def load_model_card(workspace: Workspace, version: str) -> dict[str, Any]:
    """Load the metadata saved with a model version."""
    return (workspace.folder / "models" / version).read_json("card.json")


def load_model_config(
    workspace: Workspace, name: str
) -> GBTConfig | RandomForestConfig:
    """Load the settings of the latest model saved under ``name``."""
    card = workspace.latest_report(f"{name}_model")
    return _MODEL_FAMILIES[card["family"]][0](**card["settings"])


def get_fit_parallelism(spark: SparkSession, rows: int) -> int:
    """Return the number of models to fit concurrently.

    Small fits are dominated by scheduling overhead, while large fits are limited by memory.
    """
    return max(1, _CACHED_ROWS_PER_TASK * get_shuffle_partitions(spark) // max(rows, 1))


class TrainingDataset:
    """Training rows with a unique ``key``, partitioned and checkpointed once for reuse across fits.

    Boosting uses ``validation`` for early stopping. If none is given, it selects the number of
    rounds on a seeded 10% holdout of ``train`` and then refits on the full training set.
    """

    def __init__(
        self,
        train: DataFrame,
        features: Sequence[str],
        target: str,
        key: Sequence[str],
        validation: DataFrame | None = None,
        weight: str | None = None,
        seed: int = SEED,
    ) -> None:
        require_columns(train, [*features, target, *key])

        def prepare_examples(
            rows: DataFrame, is_train: bool, is_holdout: Column
        ) -> DataFrame:
            return rows.select(
                F.struct(*key).alias("_key"),
                array_to_vector(build_feature_array(features)).alias("_inputs"),
                F.col(target).cast("double").alias("_label"),
                F.expr(f"coalesce({weight or 'NULL'}, 1D)").alias("_weight"),
                F.lit(is_train).alias("_trains"),
                is_holdout.alias("_held_out"),
            )

        if validation is None:
            rows = prepare_examples(
                train,
                True,
                uniform([*key, F.lit("stopping")], seed) < EARLY_STOPPING_FRACTION,
            )
        else:
            rows = prepare_examples(train, True, F.lit(False))
            rows = rows.union(prepare_examples(validation, False, F.lit(True)))
        rows, counts = checkpoint_with_metrics(
            rows,
            all=F.count("*"),
            train=F.count_if("_trains"),
            held_out=F.count_if("_held_out"),
        )
        if not counts["train"]:
            raise EmptyTrainingSetError(f"no rows to learn {target} from")
        # Spark samples per partition, so reproducible fits need fixed partitioning and row order.
        partitioned = rows.repartition(
            _get_num_training_partitions(counts["train"]), "_key"
        )
        self._rows = checkpoint(partitioned.sortWithinPartitions("_key").drop("_key"))
        self._can_hold_out = 0 < counts["held_out"] < counts["all"]
        self._holds_out_training_rows = validation is None
        self._refits = self._can_hold_out and self._holds_out_training_rows
        self._is_small = counts["train"] <= _SMALL_DATASET_ROWS
        self._features = tuple(features)
        self._seed = seed
        self._size = counts["train"]

    def fit(
        self, settings: GBTConfig | RandomForestConfig, at_once: int = 1
    ) -> TreeModel:
        """Fit a model on all training rows. ``at_once`` is the number of fits sharing the cores."""
        train = self._rows.filter("_trains")
        if isinstance(settings, RandomForestConfig):
            return self._forest(settings, train)
        if curve := self._boost_staggered(settings, at_once):
            return curve.model
        ensemble, errors, refitted = self._boost_with_patience(settings)
        best_iteration, _ = best_round(errors, settings)
        if self._refits:
            ensemble = refitted or self._boost(settings, best_iteration, train)
        return self._model(
            settings, _truncate_ensemble(train.sparkSession, ensemble, best_iteration)
        )

    def fit_all(
        self, candidates: Sequence[GBTConfig | RandomForestConfig], at_once: int = 1
    ) -> list[TreeModel]:
        """Fit a model for each candidate as ``fit`` would, with up to ``at_once`` concurrent fits.

        Large forests that differ only in tree count and depth are pruned from one shared forest.
        """
        spark = self._rows.sparkSession
        base_configs = {
            settings: self._covering(settings, candidates) for settings in candidates
        }
        unique_configs = list(dict.fromkeys(base_configs.values()))
        fit_one = partial(self.fit, at_once=min(at_once, len(unique_configs)))
        base_models = dict(
            zip(
                unique_configs,
                map_concurrently(spark, fit_one, unique_configs, at_once),
            )
        )

        def prune_model(settings: GBTConfig | RandomForestConfig) -> TreeModel:
            model = base_models[base_configs[settings]]
            ensemble = model.ensemble
            tree_limits = (settings.max_trees, settings.max_depth)
            if tree_limits != (model.settings.max_trees, model.settings.max_depth):
                ensemble = ensemble.cut_back(*tree_limits)
            return TreeModel(settings, self._features, ensemble)

        return map_concurrently(spark, prune_model, candidates, at_once)

    def learning_curve(self, settings: GBTConfig) -> LearningCurve:
        """Train as ``fit`` does and return the model with per-round RMSE. Needs validation rows."""
        if self._holds_out_training_rows or not self._can_hold_out:
            raise ValueError("a learning curve needs validation rows")
        if curve := self._boost_staggered(settings):
            return curve
        train = self._rows.filter("_trains")
        ensemble, errors, _ = self._boost_with_patience(settings)
        best_iteration, _ = best_round(errors, settings)
        train_errors = list(ensemble.evaluateEachIteration(train, "squared"))[
            : len(errors)
        ]
        return LearningCurve(
            self._model(
                settings,
                _truncate_ensemble(train.sparkSession, ensemble, best_iteration),
            ),
            [math.sqrt(error) for error in train_errors],
            [math.sqrt(error) for error in errors],
        )

    def _model(
        self,
        settings: GBTConfig | RandomForestConfig,
        ensemble: GBTRegressionModel | RandomForestRegressionModel,
    ) -> TreeModel:
        ensemble.setFeaturesCol("_inputs").setPredictionCol("_prediction")
        return TreeModel(settings, self._features, ensemble)

    def _forest(self, settings: RandomForestConfig, train: DataFrame) -> TreeModel:
        if not (params := self._growth(settings)):
            return self._model(
                settings, _build_estimator(settings, self._seed).fit(train)
            )
        rows = train.select(
            vector_to_array("_inputs").alias("_inputs"), "_label", "_weight"
        )
        return TreeModel(
            settings, self._features, grow_forest(rows, self._size, params)
        )

    def _growth(self, settings: GBTConfig | RandomForestConfig) -> ForestParams | None:
        """Return the ``BranchedForest`` training parameters, or None if the model will not use one."""
        num_trees = settings.max_trees
        depth = settings.max_depth
        min_leaf = settings.min_leaf
        if not isinstance(settings, RandomForestConfig) or min_leaf < 1:
            return None
        if num_trees * min(self._size // min_leaf, 2**depth) <= _FEW_LEAVES:
            return None
        max_features = feature_subset_size(
            settings.split_features, len(self._features), num_trees
        )
        return ForestParams(num_trees, depth, min_leaf, max_features, self._seed)

    def _covering(
        self,
        settings: GBTConfig | RandomForestConfig,
        candidates: Sequence[GBTConfig | RandomForestConfig],
    ) -> GBTConfig | RandomForestConfig:
        """Return the smallest config that can be pruned to this and all compatible candidates."""
        if not (params := self._growth(settings)):
            return settings
        compatible_limits = [
            (other.trees, other.max_depth)
            for other in filter(None, map(self._growth, candidates))
            if (other.min_leaf, other.choices) == (params.min_leaf, params.choices)
        ]
        return RandomForestConfig(
            *map(max, zip(*compatible_limits)), params.min_leaf, str(params.choices)
        )

    def _boost_staggered(
        self, settings: GBTConfig, at_once: int = 1
    ) -> LearningCurve | None:
        """Fit a ``StaggeredTrees`` model, or return None to fall back to Spark ML.

        Small models use Spark ML, whose seeded results and storage format other tools can reproduce.
        On small datasets, a short staggered run is needed to determine whether the model is small.
        """
        spark_ml_max_rounds = (
            _FEW_ROUNDS if self._size <= _SMALL_BOOSTING_DATASET_ROWS else 0
        )
        rates = settings.rate, settings.row_share, settings.feature_share
        if not (
            settings.max_trees > spark_ml_max_rounds
            and 0 < settings.max_depth <= boosting.MAX_DEPTH
            and settings.min_leaf > 0
            and all(0 < rate <= 1 for rate in rates)
        ):
            return None
        is_holdout = F.col("_held_out") & F.lit(self._can_hold_out)
        rows = self._rows.withColumns(
            {"_inputs": vector_to_array("_inputs"), "_held_out": is_holdout}
        )
        tree_limits = settings.max_trees, settings.max_depth, settings.min_leaf
        max_features = math.ceil(settings.feature_share * len(self._features))
        ensemble, train_errors, errors = boosting.fit_boosted_trees(
            rows,
            compute_bin_edges(
                rows.filter("_trains"), self._size, boosting.BINS, self._seed
            ),
            BoostingParams(
                *tree_limits,
                settings.rate,
                settings.row_share,
                max_features,
                self._seed,
            ),
            partial(stopping_round, settings=settings),
            self._refits,
            at_once,
        )
        best_iteration, _ = best_round(errors, settings)
        log.info(
            "boosted %d staggered rounds; the best is %d", len(errors), best_iteration
        )
        if best_iteration <= spark_ml_max_rounds:
            return None
        return LearningCurve(
            TreeModel(
                settings,
                self._features,
                ensemble._replace(trees=ensemble.trees[:best_iteration]),
            ),
            [math.sqrt(error) for error in train_errors],
            [math.sqrt(error) for error in errors],
        )

    def _boost(
        self, settings: GBTConfig, rounds: int, rows: DataFrame
    ) -> GBTRegressionModel:
        return _build_estimator(replace(settings, max_trees=rounds), self._seed).fit(
            rows
        )

    def _boost_with_patience(self, settings: GBTConfig) -> _EarlyStoppingResult:
        """Train with early stopping and return the ensemble with its per-round squared errors.

        Spark ML supports neither patience nor warm starts, so this retrains with more rounds each
        time. A longer run starts with the same trees as a shorter one, so run lengths never affect
        the model. This also lets the refit on all rows run concurrently with the likely final run.
        """
        if self._can_hold_out:
            train = self._rows.filter("NOT _held_out")
            holdout = self._rows.filter("_held_out")
        else:
            train = holdout = self._rows.filter("_trains")
        rounds = min(3 * settings.patience, settings.max_trees)
        is_likely_final = False
        while True:
            fit_gbt = partial(self._boost, settings, rounds)
            if is_likely_final and self._refits and self._is_small:
                training_sets = train, self._rows.filter("_trains")
                ensemble, refitted = map_concurrently(
                    train.sparkSession, fit_gbt, training_sets
                )
            else:
                ensemble, refitted = fit_gbt(train), None
            errors = list(ensemble.evaluateEachIteration(holdout, "squared"))
            stop_iteration = stopping_round(errors, settings)
            log.info(
                "boosted %d rounds; the best is %d",
                rounds,
                best_round(errors, settings)[0],
            )
            if stop_iteration or rounds == settings.max_trees:
                return _EarlyStoppingResult(ensemble, errors[:stop_iteration], refitted)
            rounds, is_likely_final = next_run(errors, settings)


def fit(
    settings: GBTConfig | RandomForestConfig,
    train: DataFrame,
    features: Sequence[str],
    target: str,
    key: Sequence[str],
    validation: DataFrame | None = None,
    seed: int = SEED,
) -> TreeModel:
    """Fit a single model; see ``TrainingDataset``."""
    return TrainingDataset(train, features, target, key, validation, seed=seed).fit(
        settings
    )


def stopping_round(errors: Sequence[float], settings: GBTConfig) -> int | None:
    """Return the 1-based round at which early stopping triggers, or None if it never does."""
    last_improvement = 0
    for index, error in enumerate(errors):
        if error < errors[last_improvement] * (1 - settings.min_gain):
            last_improvement = index
        elif index - last_improvement >= settings.patience:
            return index + 1
    return None


def best_round(errors: Sequence[float], settings: GBTConfig) -> tuple[int, bool]:
    """Return the lowest-error round (1-based) up to early stopping, and whether it triggered."""
    stop_iteration = stopping_round(errors, settings)
    return errors.index(min(errors[:stop_iteration])) + 1, stop_iteration is not None


def next_run(errors: Sequence[float], settings: GBTConfig) -> tuple[int, bool]:
    """Return the round count to try after a run that was too short, and whether it should suffice.

    While the error decreases steadily, the gain decays roughly with the square of the round number,
    which predicts when it will drop below ``min_gain``. A noisy error curve may trigger early
    stopping at any time.
    """
    rounds = len(errors)
    max_rounds = settings.max_trees
    recent_errors = errors[-settings.patience - 1 :]
    num_improvements = sum(
        current < previous for previous, current in pairwise(recent_errors)
    )
    if not num_improvements or num_improvements < _STEADY_SHARE * settings.patience:
        # Near the limit, repeated doubling could cost more than a single full-length run.
        return (2 * rounds if 4 * rounds < max_rounds else max_rounds), False
    if settings.min_gain <= 0:
        return max_rounds, True
    gain = 1 - min(recent_errors) / max(recent_errors)
    next_rounds = math.ceil(
        rounds * max(2, _RUN_MARGIN * math.sqrt(gain / settings.min_gain))
    )
    return (next_rounds if _RUN_MARGIN * next_rounds < max_rounds else max_rounds), True


def _truncate_ensemble(
    spark: SparkSession, ensemble: GBTRegressionModel, count: int
) -> GBTRegressionModel:
    """Keep the first ``count`` trees. Only the JVM class exposes the required constructor."""
    java_model = ensemble._java_obj
    java_cls = spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel
    trees = java_model.trees()[:count]
    weights = java_model.treeWeights()[:count]
    return GBTRegressionModel(
        java_cls(java_model.uid(), trees, weights, java_model.numFeatures())
    )


def _get_num_training_partitions(rows: int) -> int:
    """Return a partition count based only on the row count, so fits are the same on any cluster.

    Every task sends a histogram for each active node, so partitions beyond the first few are
    added only when there are enough rows to keep them large.
    """
    return max(min(2 + rows // 50_000, 8), rows // 250_000)


def _build_estimator(
    settings: GBTConfig | RandomForestConfig, seed: int
) -> GBTRegressor | RandomForestRegressor:
    common_params = {
        "featuresCol": "_inputs",
        "labelCol": "_label",
        "weightCol": "_weight",
        "maxDepth": settings.max_depth,
        "minInstancesPerNode": settings.min_leaf,
        "seed": seed,
    }
    if isinstance(settings, RandomForestConfig):
        # Caching node IDs halves the training time of deep forests.
        return RandomForestRegressor(
            numTrees=settings.max_trees,
            featureSubsetStrategy=settings.split_features,
            cacheNodeIds=True,
            **common_params,
        )
    return GBTRegressor(
        maxIter=settings.max_trees,
        stepSize=settings.rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        maxBins=boosting.BINS,
        **common_params,
    )
