"""Models exposed as named queries on a dataset folder.

Each model is trained on one split of the dataset and evaluated on the rest. The model queries log the
evaluation metrics, and the quality queries return them.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.functions.times import moment
from playstats.learning import lapses, tag_suggestions, tastes
from playstats.learning.recommendations import (
    count_hits,
    most_popular_unheard,
    index_plays,
    recommend,
)
from playstats.scratch import transient
from playstats.session import run_concurrently
from playstats.sources.dataset import read_table, read_tables

log = logging.getLogger(__name__)

RECOMMENDATION_CUTOFF = date(2019, 4, 1)
LAPSE_CUTOFF = date(2019, 4, 17)
# Tags of recordings whose key ends in one of these suffixes are held out from training.
HELD_OUT_SUFFIXES = ["0", "1", "2"]


@transient
def recommend_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unheard tracks per user, based on listens before April 2019."""
    return _log_model_quality("recommendations", *_recommendations(spark, folder))


@transient
def recommendation_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the recommended tracks played from April 2019 onward, compared with a popularity baseline."""
    return _recommendations(spark, folder)[1]


@transient
def predict_lapsed_users(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each user's probability of having no listens in the two weeks starting 2019-04-17."""
    return _log_model_quality("lapse model", *_lapses(spark, folder))


@transient
def lapse_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate how well the predicted probabilities rank lapsed users above retained users (ROC AUC)."""
    return _lapses(spark, folder)[1]


def suggest_track_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest three tags for each track that is untagged or whose tags are held out."""
    return _log_model_quality("tag suggestions", *_tag_suggestions(spark, folder))


@transient
def tag_suggestion_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hit rate: the fraction of held-out tracks with at least one correctly suggested tag."""
    return _tag_suggestions(spark, folder)[1]


def cluster_user_tastes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into up to eight audience segments based on the tags of the tracks they play."""
    return tastes.segment_users(*read_tables(spark, folder, "listens", "track_tags"))


def _recommendations(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    listens = read_table(spark, folder, "listens")
    is_training = F.col("listened_at") < moment(RECOMMENDATION_CUTOFF)
    training_set = listens.filter(is_training)
    indexed_plays = index_plays(training_set)
    tasks = [
        partial(method, training_set, numbered=indexed_plays)
        for method in (recommend, most_popular_unheard)
    ]
    recommendations, baseline = run_concurrently(spark, tasks)
    return recommendations, count_hits(
        recommendations, baseline, listens.filter(~is_training)
    )


def _lapses(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    listens = read_table(spark, folder, "listens")
    predictions = lapses.predict_lapses(listens, LAPSE_CUTOFF)
    return predictions, lapses.lapse_quality(predictions, listens, LAPSE_CUTOFF)


def _tag_suggestions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tracks, track_tags, listens = read_tables(
        spark, folder, "tracks", "track_tags", "listens"
    )
    is_held_out = F.right("recording_msid", F.lit(1)).isin(HELD_OUT_SUFFIXES)
    suggestions = tag_suggestions.suggest_tags(
        tracks, track_tags.filter(~is_held_out), listens
    )
    return suggestions, tag_suggestions.suggestion_quality(
        suggestions, track_tags.filter(is_held_out)
    )


def _log_model_quality(
    model_name: str, result: DataFrame, metrics: DataFrame
) -> DataFrame:
    log.info("%s on held-out data: %s", model_name, metrics.first().asDict())
    return result
