import random
from itertools import combinations
from math import comb, inf, isnan, nan

import pytest

from lendrank import schemas
from lendrank.errors import ModelError, SizeLimitError
from lendrank.models import explain
from lendrank.models.inputs import FEATURES, INCOME
from lendrank.models.saved import SavedModel
from lendrank.sources.tables import Folder
from tests.support import collect_by_key, table_of

USED_FEATURES = FEATURES[INCOME][:5]


def random_tree(rng, depth, nodes=None, early_leaves=0.25):
    """Generate a random, possibly unbalanced tree in which a feature may repeat along a path."""
    nodes = [] if nodes is None else nodes
    node = {}
    nodes.append(node)
    if depth == 0 or (len(nodes) > 1 and rng.random() < early_leaves):
        node |= {"cover": rng.randint(1, 50), "leaf_value": rng.uniform(-10, 10)}
        return nodes
    for side in rng.sample(["left_node", "right_node"], 2):
        node[side] = len(nodes)
        random_tree(rng, depth - 1, nodes, early_leaves)
    node |= {
        "feature": rng.choice(USED_FEATURES),
        "threshold": float(rng.randint(0, 3)),
        "null_left": rng.random() < 0.5,
    }
    node["cover"] = (
        nodes[node["left_node"]]["cover"] + nodes[node["right_node"]]["cover"]
    )
    return nodes


def expected_value(nodes, row, coalition, node_index=0):
    node = nodes[node_index]
    if "feature" not in node:
        return node["leaf_value"]
    left = node["left_node"]
    right = node["right_node"]
    if node["feature"] not in coalition:
        weighted_values = (
            nodes[child]["cover"] * expected_value(nodes, row, coalition, child)
            for child in (left, right)
        )
        return sum(weighted_values) / node["cover"]
    value = row[node["feature"]]
    goes_left = (
        node["null_left"]
        if value is None or isnan(value)
        else value <= node["threshold"]
    )
    return expected_value(nodes, row, coalition, left if goes_left else right)


def brute_force_shapley_values(trees, row):
    coalitions = [
        frozenset(subset)
        for size in range(len(USED_FEATURES) + 1)
        for subset in combinations(USED_FEATURES, size)
    ]
    payoffs = {
        coalition: sum(expected_value(nodes, row, coalition) for nodes in trees)
        for coalition in coalitions
    }
    shapley_values = {
        feature: sum(
            (payoffs[coalition | {feature}] - payoffs[coalition])
            / len(USED_FEATURES)
            / comb(len(USED_FEATURES) - 1, len(coalition))
            for coalition in coalitions
            if feature not in coalition
        )
        for feature in USED_FEATURES
    }
    return shapley_values, payoffs[frozenset()], payoffs[frozenset(USED_FEATURES)]


def make_saved_model(spark, folder, trees, features=FEATURES[INCOME]):
    folder = Folder(spark, str(folder))
    tree_rows = (
        {"tree_id": i, "model_name": INCOME, "nodes": nodes}
        for i, nodes in enumerate(trees)
    )
    feature_rows = (
        {"feature": name, "model_name": INCOME, "feature_no": i}
        for i, name in enumerate(features)
    )
    folder.write(schemas.MODEL_TREES, table_of(spark, schemas.MODEL_TREES, tree_rows))
    folder.write(
        schemas.MODEL_FEATURES, table_of(spark, schemas.MODEL_FEATURES, feature_rows)
    )
    return SavedModel(folder, INCOME)


def make_stump(feature, left_value, right_value):
    split = {
        "feature": feature,
        "threshold": 0.0,
        "null_left": True,
        "left_node": 1,
        "right_node": 2,
        "cover": 2,
    }
    return [
        split,
        {"cover": 1, "leaf_value": left_value},
        {"cover": 1, "leaf_value": right_value},
    ]


@pytest.mark.parametrize(
    "depths", [[0], [0, 1, 2, 3, 4, 5, 5, 8]], ids=["one leaf", "mixed depths"]
)
def test_outputs_and_contributions_match_brute_force_shapley_values(
    spark, tmp_path, depths
):
    rng = random.Random(7)
    trees = [random_tree(rng, depth) for depth in depths]
    feature_values = [0.0, 1.0, 1.5, 2.0, 3.0, 4.0, None, nan, inf, -inf]
    rows = [
        {"customer_id": str(i)}
        | {name: rng.choice(feature_values) for name in USED_FEATURES}
        for i in range(40)
    ]
    model = make_saved_model(spark, tmp_path, trees)

    features = table_of(spark, schemas.AFFORDABILITY, rows).withColumn(
        "output", model.output()
    )
    explanations = collect_by_key(
        explain.compute_feature_contributions(features, model, keep=["output"]),
        "customer_id",
        "feature",
    )
    for row in rows:
        contributions, base_value, output = brute_force_shapley_values(trees, row)
        for feature in FEATURES[INCOME]:
            actual = explanations[row["customer_id"], feature]
            assert (
                actual["contribution"],
                actual["base_value"],
                actual["output"],
            ) == pytest.approx(
                (contributions.get(feature, 0.0), base_value, output), abs=1e-9
            )


@pytest.mark.slow
def test_contributions_are_additive_for_300_full_trees_of_depth_7(spark, tmp_path):
    rng = random.Random(7)
    model = make_saved_model(
        spark, tmp_path, [random_tree(rng, 7, early_leaves=0) for _ in range(300)]
    )
    features = table_of(
        spark,
        schemas.AFFORDABILITY,
        ({name: rng.uniform(0, 4) for name in USED_FEATURES} for _ in range(20)),
    )
    for output, contributions in (
        features.coalesce(1).select(model.output(), model.contributions()).collect()
    ):
        assert model.base_value + sum(contributions) == pytest.approx(output, abs=1e-8)


def test_driver_rank_and_direction_use_unrounded_values_and_ties_follow_feature_order(
    spark, tmp_path
):
    trees = [
        make_stump(USED_FEATURES[0], 2.0, -2.0),
        make_stump(USED_FEATURES[1], -2.0, 2.0),
        make_stump(USED_FEATURES[2], -1e-6, 1e-6),
    ]
    model = make_saved_model(spark, tmp_path, trees, features=FEATURES[INCOME][::-1])
    customer = table_of(spark, schemas.AFFORDABILITY, [{"customer_id": "c"}])
    assert [
        tuple(driver)
        for driver in explain.get_top_drivers(customer, model)
        .first()
        .affordability_drivers
    ] == [
        (USED_FEATURES[1], USED_FEATURES[1], -2.0, "negative"),
        (USED_FEATURES[0], USED_FEATURES[0], 2.0, "positive"),
        (USED_FEATURES[2], USED_FEATURES[2], 0.0, "negative"),
        ("count_business_income", "count_business_income", 0.0, "positive"),
    ]


def test_merge_explanations_fills_missing_drivers_with_empty_list(spark):
    driver = {"feature": "f", "label": "F", "shap": 1.0, "direction": "positive"}
    income_df, intent_df = (
        table_of(
            spark, schemas.EXPLANATIONS, [{"customer_id": name, name: [driver]}]
        ).select("customer_id", name)
        for name in explain.DRIVER_COLUMNS.values()
    )
    merged = explain.merge_explanations(income_df, intent_df).collect()
    driver_counts = {
        customer_id: (len(income_drivers), len(intent_drivers))
        for customer_id, income_drivers, intent_drivers in merged
    }
    assert driver_counts == {"affordability_drivers": (1, 0), "intent_drivers": (0, 1)}


def test_unknown_feature_raises_model_error(spark, tmp_path):
    with pytest.raises(ModelError, match="unknown features: shoe_size"):
        make_saved_model(spark, tmp_path, [make_stump("shoe_size", 0.0, 1.0)]).output()


def test_missing_model_raises_model_error(spark, tmp_path):
    with pytest.raises(ModelError, match="no income model"):
        make_saved_model(spark, tmp_path, []).output()


def test_oversized_model_predicts_but_contributions_raise_size_limit_error(
    spark, tmp_path
):
    depth, nodes = 20, []
    for level in range(depth):
        split, leaf, _ = make_stump(USED_FEATURES[0], 7.0, 0.0)
        nodes += (
            split
            | {
                "left_node": 2 * level + 1,
                "right_node": 2 * level + 2,
                "cover": depth - level + 1,
            },
            leaf,
        )
    model = make_saved_model(
        spark, tmp_path, [[*nodes, {"cover": 1, "leaf_value": 9.0}]]
    )
    customers = table_of(
        spark, schemas.AFFORDABILITY, [{USED_FEATURES[0]: 0.0}, {USED_FEATURES[0]: 1.0}]
    )
    assert [row[0] for row in customers.select(model.output()).collect()] == [7.0, 9.0]
    with pytest.raises(SizeLimitError, match="too large to explain"):
        model.contributions()
