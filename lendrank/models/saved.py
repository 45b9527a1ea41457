"""Load saved tree models and expose them as column expressions.

A model is stored as two tables, `model_trees` and `model_features`, regardless of which library trained it.
Only the model is collected to the driver; customers are scored in Arrow batches on the executors.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.errors import ModelError, SizeLimitError
from lendrank.models.forest import NONE, TreeShapExplainer, Forest
from lendrank.models.inputs import ENCODED_FEATURES, FEATURES
from lendrank.operators.encoding import CODE_SUFFIX, encode_category
from lendrank.schemas import MODEL_FEATURES, MODEL_TREES, Table
from lendrank.sources import files
from lendrank.sources.small import collect_bounded
from lendrank.sources.tables import Folder

# Limits that keep the serialized model sent to each executor below about 256 MB.
MAX_NODES = 2_000_000
MAX_TREE_NODES = 2**15
# Per-task memory limits for SHAP lookup tables: cells per tree group, number of cached groups, and cells per tree.
GROUP_TABLE_CELLS = 2_000_000
MAX_CACHED_GROUPS = 32
MAX_TREE_TABLE_CELLS = 32_000_000
MAX_EXPLAINED_DEPTH = 16
_MAX_FEATURES = 1_000


@dataclass(frozen=True)
class ModelFeature:
    """A model input with its display label and, for categorical features, its categories in encoding order."""

    name: str
    label: str
    categories: list[str | None]


class SavedModel:
    """An income or intent model, loaded from the subfolder named after it if present, otherwise from the folder."""

    def __init__(self, folder: Folder, name: str):
        model_folder = folder.child(name)
        self.folder = (
            model_folder if files.exists(folder.spark, model_folder.root) else folder
        )
        self.name = name
        self.inputs = FEATURES[name]
        self.source_columns = [
            feature.removesuffix(CODE_SUFFIX) for feature in self.inputs
        ]

    @cached_property
    def features(self) -> list[ModelFeature]:
        """The model's input features, ordered by `feature_no`."""
        feature_table = collect_bounded(
            self._rows_of(MODEL_FEATURES), _MAX_FEATURES, "model features"
        )
        rows = feature_table.sort_by(
            [("feature_no", "ascending"), ("feature", "ascending")]
        ).to_pylist()
        if mismatch := {row["feature"] for row in rows} ^ set(self.inputs):
            raise ModelError(
                f"The {self.name} model has unknown or missing features: {', '.join(sorted(mismatch))}."
            )
        return [
            ModelFeature(
                name=row["feature"],
                label=(
                    row["feature"]
                    if row["display_label"] is None
                    else row["display_label"]
                ),
                categories=row["categories"] or [],
            )
            for row in rows
        ]

    @cached_property
    def categories(self) -> dict[str, list[str | None]]:
        """The categories seen in training, keyed by categorical column."""
        encoded_features = (
            feature for feature in self.features if feature.name in ENCODED_FEATURES
        )
        return {
            feature.name.removesuffix(CODE_SUFFIX): feature.categories
            for feature in encoded_features
        }

    @property
    def base_value(self) -> float:
        """The SHAP base value: the model's expected output when no features are known."""
        return self._forest.expected_value()

    def output(self) -> Column:
        """Return the raw ensemble output: rupees per month for income, log-odds for intent."""
        forest = self._forest
        num_features = len(self.inputs)

        @F.arrow_udf("double")
        def sum_of_trees(values: pa.Array) -> pa.Array:
            return pa.array(
                forest.predict(
                    values.flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(-1, num_features)
                )
            )

        return sum_of_trees(self._input_values())

    def contributions(self) -> Column:
        """Return an array column of SHAP values, ordered like `inputs` and in the same units as `output`."""
        explainer = TreeShapExplainer(self._tree_groups, MAX_CACHED_GROUPS)
        num_features = len(self.inputs)

        @F.arrow_udf("array<double>")
        def shapley_values(values: pa.Array) -> pa.Array:
            shap_matrix = explainer.contributions(
                values.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, num_features)
            )
            return pa.FixedSizeListArray.from_arrays(
                shap_matrix.ravel(), num_features
            ).cast(pa.list_(pa.float64()))

        return shapley_values(self._input_values())

    def _input_values(self) -> Column:
        values = (
            (
                encode_category(F.col(column), self.categories[column])
                if name in ENCODED_FEATURES
                else F.col(column)
            )
            for name, column in zip(self.inputs, self.source_columns)
        )
        return F.array(*(value.cast("double") for value in values))

    def _rows_of(self, table: Table) -> DataFrame:
        return self.folder.read(table).filter(F.col("model_name") == self.name)

    @cached_property
    def _forest(self) -> Forest:
        exploded_df = self._rows_of(MODEL_TREES).select(
            "tree_id", F.posexplode("nodes").alias("place", "node")
        )
        nodes = collect_bounded(
            exploded_df.select("tree_id", "place", "node.*"), MAX_NODES, "tree nodes"
        )
        if nodes.num_rows == 0:
            raise ModelError(f"There is no {self.name} model in {self.folder.root}.")
        if unknown := set(nodes["feature"].drop_null().unique().to_pylist()) - set(
            self.inputs
        ):
            raise ModelError(
                f"The {self.name} model names unknown features: {', '.join(sorted(unknown))}."
            )
        if pc.max(nodes["place"]).as_py() >= MAX_TREE_NODES:
            raise SizeLimitError(
                f"A tree of the {self.name} model has more than {MAX_TREE_NODES:,} nodes."
            )
        return _build_forest(
            nodes.sort_by([("tree_id", "ascending"), ("place", "ascending")]),
            self.inputs,
        )

    @cached_property
    def _tree_groups(self) -> list[Forest]:
        groups = list(self._forest.groups(GROUP_TABLE_CELLS))
        for group in groups:
            depth = group.paths().shape[1] - 1
            if (
                depth > MAX_EXPLAINED_DEPTH
                or group.table_cells() > MAX_TREE_TABLE_CELLS
            ):
                raise SizeLimitError(
                    f"The {self.name} model has a tree of depth {depth}, too large to explain."
                )
        return groups


def with_income_estimate(features_df: DataFrame, model: SavedModel) -> DataFrame:
    """Add `estimated_monthly_income`. The input must contain the affordability features."""
    return features_df.withColumn("estimated_monthly_income", model.output())


def with_intent_probability(features_df: DataFrame, model: SavedModel) -> DataFrame:
    """Add `intent_probability`. The input must contain the behaviour and profile features."""
    return features_df.withColumn(
        "intent_probability", 1 / (1 + F.exp(-model.output()))
    )


def _build_forest(nodes: pa.Table, feature_names: tuple[str, ...]) -> Forest:
    """Build a `Forest` from nodes sorted by `tree_id` and `place`, converting child indices from per-tree to global."""

    def get_filled_column(name: str, fill_value: float | bool) -> np.ndarray:
        return nodes[name].fill_null(fill_value).to_numpy()

    feature = (
        pc.index_in(nodes["feature"], pa.array(feature_names))
        .fill_null(NONE)
        .to_numpy()
    )
    root = np.arange(nodes.num_rows) - nodes["place"].to_numpy()
    left = root + get_filled_column("left_node", 0)
    right = root + get_filled_column("right_node", 0)
    splits = np.flatnonzero(feature != NONE)
    parent = np.full(nodes.num_rows, NONE)
    parent[left[splits]] = parent[right[splits]] = splits
    return Forest(
        feature=feature,
        threshold=get_filled_column("threshold", 0.0),
        null_left=get_filled_column("null_left", False),
        left=left,
        right=right,
        parent=parent,
        cover=nodes["cover"].to_numpy(),
        leaf_value=get_filled_column("leaf_value", 0.0),
    )
