import pytest
from pyspark.sql import functions as F

from lendrank.queries.scores import feature_contributions, sampled_feature_importance
from tests.support import collect_by_key

pytestmark = pytest.mark.slow


def test_ten_percent_sample_is_within_six_standard_errors(spark, medium_dir):
    sample_stats = collect_by_key(
        sampled_feature_importance(spark, medium_dir), "feature"
    )
    abs_contribution = F.abs("contribution")
    population_stats = (
        feature_contributions(spark, medium_dir)
        .groupBy("feature")
        .agg(F.avg(abs_contribution), F.stddev_pop(abs_contribution))
    )
    for feature, mean, stddev in population_stats.collect():
        assert sample_stats[feature]["sample_size"] == 500
        assert sample_stats[feature]["mean_abs_contribution"] == pytest.approx(
            mean, abs=6 * stddev / 500**0.5 + 1e-6
        )
