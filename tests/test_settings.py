from datetime import datetime

import pytest

from lendrank.errors import SettingsError
from lendrank.settings import DEFAULTS, FitRule, NarrationRule, settings_from_json


def test_empty_json_returns_defaults():
    assert settings_from_json("{}") == DEFAULTS


def test_nested_objects_are_deep_merged():
    settings = settings_from_json(
        '{"income_model": {"trees": 7}, "observation": {"end": "2025-03-31"}}'
    )
    assert (
        settings.income_model.trees,
        settings.income_model.depth,
        settings.income_model.row_sample,
    ) == (7, 4, 0.8)
    assert (settings.observation.end, settings.observation.recent_days) == (
        datetime(2025, 3, 31),
        30,
    )
    assert settings.intent_model == DEFAULTS.intent_model


def test_lists_are_replaced_not_merged():
    settings = settings_from_json(
        """{"narration": {"rules": [{"category": "fuel", "words": ["PETROL"]}]},
            "product_fit": [{"product": "auto", "condition": "true", "multiplier": 2}]}"""
    )
    assert settings.narration.rules == (NarrationRule("fuel", words=("PETROL",)),)
    assert settings.product_fit == (FitRule("auto", "true", 2.0),)


def test_overrides_are_merged_into_base_settings():
    rule = '{"category": "refund", "words": ["RETURN"], "direction": "credit"}'
    merged = settings_from_json(
        f'{{"narration": {{"rules": [{rule}]}}}}', settings_from_json('{"seed": 7}')
    )
    assert (merged.seed, merged.narration.rules[0].direction) == (7, "credit")


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('{"sead": 1}', "no field sead"),
        ('{"seed": "1"}', "settings.seed must be of type int"),
        (
            '{"narration": {"rules": [{"category": "a", "words": "EMI"}]}}',
            "words must be of type list",
        ),
        ('{"product_fit": [{"product": "auto"}]}', "missing 2 required"),
        ('{"observation": {"end": "June"}}', "isoformat"),
        ("{", "Expecting"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(text, complaint):
    with pytest.raises(SettingsError, match=complaint):
        settings_from_json(text)


def test_default_models_use_production_hyperparameters():
    for model, depth in ((DEFAULTS.income_model, 4), (DEFAULTS.intent_model, 5)):
        assert (
            model.trees,
            model.depth,
            model.learning_rate,
            model.feature_sample,
        ) == (300, depth, 0.05, 0.8)
