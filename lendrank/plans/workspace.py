"""Job configuration: input and output locations and settings."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from lendrank.settings import DEFAULTS, Settings
from lendrank.sources.scratch import new_scratch_path
from lendrank.sources.tables import Folder


@dataclass(frozen=True)
class Scenario:
    """An input directory with the settings and saved models used to analyze it."""

    input_dir: str
    settings: Settings = DEFAULTS
    models_dir: str | None = None


Source = str | Scenario
"""A query's input: a scenario, or an input directory path, which implies that directory's models and default settings."""


def resolve_scenario(source: Source) -> Scenario:
    """Convert a source to a `Scenario`, using the defaults if it is a directory path."""
    return source if isinstance(source, Scenario) else Scenario(str(source))


@dataclass(frozen=True)
class Workspace:
    """The locations and settings of a job.

    Saved models are loaded from `input_dir` unless `models_dir` is set. The tables that feeds are merged into are
    stored under `<output_dir>/store` unless `store_dir` is set.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    settings: Settings = DEFAULTS
    models_dir: str | None = None
    store_dir: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, source: Source) -> "Workspace":
        """Create a workspace that writes to a new directory under the session's checkpoint directory."""
        scenario = resolve_scenario(source)
        return cls(
            spark,
            scenario.input_dir,
            new_scratch_path(spark, "output"),
            scenario.settings,
            scenario.models_dir,
        )

    @property
    def scenario(self) -> Scenario:
        """The workspace's input directory, settings and models directory as a `Scenario`."""
        return Scenario(self.input_dir, self.settings, self.models_dir)

    @property
    def inputs(self) -> Folder:
        return Folder(self.spark, self.input_dir, sources=self.settings.sources)

    @property
    def outputs(self) -> Folder:
        return Folder(self.spark, self.output_dir, self.settings.table_format)

    @property
    def store(self) -> Folder:
        """The directory of the tables that feeds are merged into."""
        return Folder(self.spark, self.store_dir or f"{self.output_dir}/store")

    @property
    def saved_models(self) -> Folder:
        """The directory of the models used for scoring and explanations."""
        return Folder(self.spark, self.models_dir or self.input_dir)

    @property
    def trained_models(self) -> Folder:
        """The output directory for newly trained models."""
        return self.outputs.child("models")
