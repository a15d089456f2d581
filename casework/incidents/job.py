"""Incident clustering job: clean the extract, fit and save the models, and write labelled rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casework.incidents.extract import clean_extract
from casework.incidents.locations import WeightedLocations
from casework.incidents.narratives import (
    NUM_TOPICS,
    VOCABULARY_SIZE,
    TopicModel,
    TopicScore,
    fit_topics,
)
from casework.incidents.regions import (
    CLUSTERING_METHODS,
    NUM_REGIONS,
    RegionFit,
    RegionModel,
    fit_regions,
)
from casework.session import concurrently
from casework.sources.storage import materialize, scratch_scope
from casework.sources.tables import create_small_df


@dataclass(frozen=True)
class IncidentSettings:
    """Hyperparameters for the region and topic models."""

    regions: int = NUM_REGIONS
    topics: int = NUM_TOPICS
    vocabulary_size: int = VOCABULARY_SIZE


DEFAULT_SETTINGS = IncidentSettings()


@dataclass(frozen=True)
class IncidentModels:
    """The three fitted region models and the topic model, with their scores."""

    spark: SparkSession
    settings: IncidentSettings
    region_fits: Sequence[RegionFit]
    topic_model: TopicModel
    topic_score: TopicScore

    def comparison(self) -> DataFrame:
        """Return one score row per model. Higher silhouette and lower log perplexity are better."""
        num_regions = self.settings.regions
        num_topics = self.settings.topics
        rows = [
            (
                fit.regions.method.title,
                "silhouette",
                num_regions,
                fit.point_count,
                fit.silhouette,
            )
            for fit in self.region_fits
        ]
        score = self.topic_score
        rows.append(
            ("LDA", "log_perplexity", num_topics, score.documents, score.log_perplexity)
        )
        schema = "model string, metric string, k int, row_count long, score double"
        return create_small_df(self.spark, rows, schema)

    def save(self, models_dir: str) -> None:
        """Save all five models under `models_dir`, overwriting existing ones."""
        save_fns = [partial(fit.regions.save, self.spark) for fit in self.region_fits]
        concurrently(
            self.spark,
            lambda save: save(models_dir),
            [*save_fns, self.topic_model.save],
        )


def fit_incident_models(
    incidents: DataFrame,
    stop_words: DataFrame,
    settings: IncidentSettings = DEFAULT_SETTINGS,
) -> IncidentModels:
    """Fit all models concurrently on cleaned incidents, logging scores and region sizes."""
    spark = incidents.sparkSession

    def fit_region_models() -> list[RegionFit]:
        fit = partial(fit_regions, WeightedLocations.of(incidents), k=settings.regions)
        return concurrently(spark, fit, CLUSTERING_METHODS)

    def fit_topic_model() -> tuple[TopicModel, TopicScore]:
        narratives = incidents.select("crime_id", "narrative")
        model, vectors = fit_topics(
            narratives, stop_words, settings.topics, settings.vocabulary_size
        )
        return model, model.score(vectors)

    region_fits, topic_fit = concurrently(
        spark, lambda fit: fit(), (fit_region_models, fit_topic_model)
    )
    return IncidentModels(spark, settings, region_fits, *topic_fit)


def label_incidents(incidents: DataFrame, models: Sequence[RegionModel]) -> DataFrame:
    """Add one predicted region column per model."""
    for model in models:
        incidents = model.label(incidents, model.method.label)
    return incidents


def run_incident_clustering(
    extract: DataFrame,
    stop_words: DataFrame,
    models_dir: str,
    output_path: str,
    settings: IncidentSettings = DEFAULT_SETTINGS,
) -> IncidentModels:
    """Fit models and label cleaned, deduplicated incidents, overwriting both output locations."""
    with scratch_scope(extract.sparkSession):
        incidents = materialize(clean_extract(extract))
        models = fit_incident_models(incidents, stop_words, settings)
        models.save(models_dir)
        labelled = label_incidents(
            incidents.distinct(), [fit.regions for fit in models.region_fits]
        )
        labelled.write.mode("overwrite").parquet(output_path)
    return models
