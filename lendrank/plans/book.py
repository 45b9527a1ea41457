"""The lead scoring pipeline from raw tables to ranked leads, exposed as DataFrames without publishing any output."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendrank import schemas
from lendrank.models import explain
from lendrank.models.inputs import INCOME, INTENT
from lendrank.models.saved import (
    SavedModel,
    with_income_estimate,
    with_intent_probability,
)
from lendrank.operators import ranking
from lendrank.operators.affordability import (
    with_affordability,
    with_affordability_history,
)
from lendrank.operators.behavior import with_behavior, with_behavior_history
from lendrank.operators.income import with_declared_income
from lendrank.operators.narration import classify_narrations
from lendrank.plans.workspace import Source, resolve_scenario
from lendrank.sources.scratch import materialize
from lendrank.sources.tables import Folder


class LeadBook:
    """Lazy access to each intermediate result of lead scoring with the saved models. Inputs are read on demand.

    Customer-level results retain their input columns, so downstream steps do not need to join them back.
    Pass `classified_ledger` to reuse a ledger that has already been classified.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        classified_ledger: DataFrame | None = None,
    ):
        scenario = resolve_scenario(source)
        self.settings = scenario.settings
        self.inputs = Folder(spark, scenario.input_dir, sources=self.settings.sources)
        self.models = Folder(spark, scenario.models_dir or scenario.input_dir)
        self.as_of = self.settings.observation.end.date()
        if classified_ledger is not None:
            self.classified_ledger = classified_ledger

    @cached_property
    def customers(self) -> DataFrame:
        return self.inputs.read(schemas.CUSTOMERS)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.inputs.read(schemas.LEDGER)

    @cached_property
    def events(self) -> DataFrame:
        return self.inputs.read(schemas.EVENTS)

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.inputs.read(schemas.OUTCOMES)

    @cached_property
    def requests(self) -> DataFrame:
        return self.inputs.read(schemas.LEAD_REQUESTS)

    @cached_property
    def prototypes(self) -> DataFrame:
        return self.inputs.read(schemas.TAG_PROTOTYPES)

    @cached_property
    def income_model(self) -> SavedModel:
        return SavedModel(self.models, INCOME)

    @cached_property
    def intent_model(self) -> SavedModel:
        return SavedModel(self.models, INTENT)

    @cached_property
    def classified_ledger(self) -> DataFrame:
        """The ledger with the rule-based `predicted_category` alongside the ground-truth label."""
        return classify_narrations(self.ledger, self.settings.narration)

    @cached_property
    def affordability(self) -> DataFrame:
        """Customers with their affordability features."""
        return with_affordability(self.customers, self.classified_ledger)

    @cached_property
    def behavior(self) -> DataFrame:
        """Customers with their behavior features."""
        return with_behavior(self.customers, self.events, self.settings.observation)

    @property
    def model_inputs(self) -> list[tuple[DataFrame, SavedModel]]:
        """The (features, model) pairs for the income and intent models, in that order."""
        return [
            (self.affordability, self.income_model),
            (self.behavior, self.intent_model),
        ]

    @cached_property
    def income_estimates(self) -> DataFrame:
        return with_income_estimate(
            with_declared_income(self.affordability), self.income_model
        )

    @cached_property
    def intent_scores(self) -> DataFrame:
        return with_intent_probability(self.behavior, self.intent_model)

    @cached_property
    def features(self) -> DataFrame:
        """Customers with the features for both models."""
        return with_behavior(self.affordability, self.events, self.settings.observation)

    @cached_property
    def scored_leads(self) -> DataFrame:
        """Each customer's priority score and its factors. Computed on first access, as are the properties below."""
        return self._score(self.features)

    @cached_property
    def leads_with_outcomes(self) -> DataFrame:
        """Scored leads joined with their loan outcomes."""
        return ranking.with_outcomes(self.scored_leads, self.outcomes)

    @cached_property
    def ranked_leads(self) -> DataFrame:
        """The ranked lead list as it would be published."""
        return ranking.ranked_leads(self.scored_leads, self.outcomes)

    @cached_property
    def explained_leads(self) -> tuple[DataFrame, DataFrame]:
        """Ranked leads and their explanations, computed from a single scan of the ledger and the event log."""
        features = materialize(self.features)
        drivers = (
            explain.get_top_drivers(features, model)
            for model in (self.income_model, self.intent_model)
        )
        return ranking.ranked_leads(
            self._score(features), self.outcomes
        ), explain.merge_explanations(*drivers)

    def snapshots(self, as_of_dates: Sequence[date]) -> DataFrame:
        """Return one row per customer and `as_of_date`."""
        return self.customers.withColumn(
            "as_of_date", F.explode(F.lit(list(as_of_dates)))
        )

    def past_candidates(self, as_of_dates: Sequence[date]) -> DataFrame:
        """Return point-in-time features and predictions for each date, using the current customer master and models."""
        features = with_affordability_history(
            self.snapshots(as_of_dates), self.classified_ledger, as_of_dates
        )
        return self._with_predictions(
            with_behavior_history(
                features, self.events, as_of_dates, self.settings.observation
            )
        )

    def _score(self, features: DataFrame) -> DataFrame:
        return ranking.score_leads(
            self._with_predictions(features), self.settings.product_fit
        )

    def _with_predictions(self, features: DataFrame) -> DataFrame:
        return with_intent_probability(
            with_income_estimate(features, self.income_model), self.intent_model
        )
