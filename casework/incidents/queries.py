"""Incident queries that run with default settings against a folder containing the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.incidents import hotspots, job, locations, narratives, regions
from casework.incidents.extract import clean_extract, read_extract
from casework.operators.resolve import deduplicate_and_select
from casework.sources.records import POLICE_RECORDS
from casework.sources.storage import checkpoint, materialize, create_scratch_folder
from casework.sources.tables import read_table, resolve_table_path

# Categorical columns in the extract that serve as cluster labels without fitting a model.
LABEL_COLUMNS = ("country", "city", "crime_type")


def _load_extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, resolve_table_path(spark, folder, "police_extract"))


def _load_locations(spark: SparkSession, folder: str) -> locations.WeightedLocations:
    return locations.WeightedLocations.of(
        locations.get_geolocated_incidents(_load_extract(spark, folder))
    )


def _load_narratives(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicate_and_select(_load_extract(spark, folder), "crime_id", "narrative")


def _load_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_words")


def incident_extract_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the extract, drop sensitive columns, normalise nulls and add the weekday."""
    return clean_extract(_load_extract(spark, folder))


def geo_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the coordinates of geolocated incidents to unit variance."""
    return locations.scale_incident_coordinates(_load_extract(spark, folder))


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute silhouette scores for incident locations labelled by country, city or crime type."""
    return locations.compute_label_silhouettes(
        _load_extract(spark, folder), LABEL_COLUMNS
    )


def geo_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct location with its k-means cluster and centroid."""
    points = _load_locations(spark, folder)
    return regions.fit_regions(points, regions.KMEANS).regions.label_with_centres(
        points.spots
    )


def geo_bisecting_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct location with its bisecting k-means cluster and centroid."""
    points = _load_locations(spark, folder)
    return regions.fit_regions(
        points, regions.BISECTING_KMEANS
    ).regions.label_with_centres(points.spots)


def geo_gaussian_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct location with its most probable component in the best of four GMMs."""
    points = _load_locations(spark, folder)
    fit = regions.fit_regions(points, regions.GAUSSIAN_MIXTURE)
    return fit.regions.label_with_probability(points.spots).withColumns(
        {
            "seed": F.lit(fit.seed).cast("int"),
            "silhouette": F.lit(fit.silhouette).cast("double"),
        }
    )


def geo_model_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k-means on the extract, save and reload the model, and label the stored crime records."""
    points = _load_locations(spark, folder)
    [model] = regions.fit_candidates(points, regions.KMEANS)
    if model.is_fitted:
        models_dir = create_scratch_folder(spark, "region-model")
        model.save(spark, models_dir)
        model = regions.RegionModel.load(spark, models_dir, regions.KMEANS)
    crimes = POLICE_RECORDS.read(spark, folder).select(
        "crime_id", *locations.COORDINATES
    )
    return model.label_with_centres(crimes)


def geo_density_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each distinct location as a hotspot core point, border point or noise."""
    return hotspots.find_hotspots(_load_extract(spark, folder))


def geo_hotspot_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, centre and extent of each hotspot."""
    return hotspots.summarise_hotspots(geo_density_hotspots(spark, folder))


def narrative_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 3,000 most frequent terms in the narratives."""
    documents = narratives.tokenize_narratives(_load_narratives(spark, folder))
    return narratives.build_vocabulary(documents, _load_stop_words(spark, folder))


def narrative_term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each narrative as a sparse vector of term counts."""
    documents = checkpoint(
        narratives.tokenize_narratives(_load_narratives(spark, folder))
    )
    vectorizer = narratives.Vectorizer.fit(documents, _load_stop_words(spark, folder))
    return vectorizer.transform(documents).select(
        "crime_id", "term_indices", "term_counts"
    )


def narrative_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five terms for each of eight topics. Likelihood and perplexity are logged."""
    model, vectors = narratives.fit_topics(
        _load_narratives(spark, folder), _load_stop_words(spark, folder)
    )
    model.score(vectors)
    return model.top_terms(spark)


def narrative_topic_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's topic distribution and dominant topic."""
    model, vectors = narratives.fit_topics(
        _load_narratives(spark, folder), _load_stop_words(spark, folder)
    )
    return model.assign(vectors).select(
        "crime_id", "term_total", "topic_weights", "topic"
    )


def narrative_topics_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of each city's incidents by dominant topic."""
    incidents = incident_extract_clean(spark, folder)
    documents = incidents.select("crime_id", "country", "city", "narrative")
    model, vectors = narratives.fit_topics(documents, _load_stop_words(spark, folder))
    return narratives.compute_topic_shares(model.assign(vectors), "country", "city")


def incident_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scores of the three region models and the topic model."""
    columns = ("crime_id", "narrative", *locations.COORDINATES)
    incidents = materialize(
        deduplicate_and_select(_load_extract(spark, folder), *columns)
    )
    return job.fit_incident_models(
        incidents, _load_stop_words(spark, folder)
    ).comparison()


def incident_clustering_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incident clustering job and read back its labelled output table."""
    output_dir = create_scratch_folder(spark, "incidents")
    extract = _load_extract(spark, folder)
    stop_words = _load_stop_words(spark, folder)
    job.run_incident_clustering(
        extract, stop_words, f"{output_dir}/models", f"{output_dir}/labelled"
    )
    return read_table(spark, output_dir, "labelled")
