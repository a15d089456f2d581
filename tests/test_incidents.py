"""Tests for incident analyses: exact results against SQL, fitted models against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casework.incidents import duckdb_sql, hotspots, job, narratives, queries, regions
from casework.incidents.extract import clean_extract, read_extract
from casework.incidents.locations import WeightedLocations
from casework.sources.csv_files import write_csv
from casework.sources.tables import read_table, create_small_df
from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import make_incident, write_tables

COORDINATE_COLUMNS = ["latitude", "longitude"]
CENTRE_COLUMNS = ["centre_latitude", "centre_longitude"]
LABELS = [method.label for method in regions.CLUSTERING_METHODS]
SPOTS_SQL = f"""
    SELECT latitude, longitude, count(*) AS point_count FROM ({duckdb_sql.SCALED_INCIDENTS})
    GROUP BY ALL
"""


def to_matrix(table, columns):
    return np.column_stack([table[name] for name in columns])


def deviations(data_dir):
    return to_matrix(
        run_sql(duckdb_sql.SCALED_INCIDENTS, data_dir), COORDINATE_COLUMNS
    ).std(axis=0, ddof=1)


def assert_nearest_centre(table, scale):
    points = to_matrix(table, COORDINATE_COLUMNS) / scale
    assigned_centres = to_matrix(table, CENTRE_COLUMNS) / scale
    min_sq_distances = brute_force.squared_distances(
        points, np.unique(assigned_centres, axis=0)
    ).min(axis=1)
    assert ((points - assigned_centres) ** 2).sum(axis=1) == pytest.approx(
        min_sq_distances
    )


@parametrize_queries(
    {
        queries.incident_extract_clean: duckdb_sql.CLEAN_EXTRACT,
        queries.geo_scaled_features: duckdb_sql.SCALED_INCIDENTS,
        queries.cluster_silhouette: duckdb_sql.LABELLING_SILHOUETTES,
        queries.narrative_vocabulary: duckdb_sql.VOCABULARY,
        queries.narrative_term_vectors: duckdb_sql.TERM_VECTORS,
    }
)
@pytest.mark.parametrize("source", ["odd_tables", "empty_tables"])
def test_query_matches_sql(spark, request, source, query, sql):
    data_dir = request.getfixturevalue(source)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_cleaned_csv_extract_matches_sql(spark, odd_tables, tmp_path):
    write_csv(
        read_table(spark, odd_tables, "police_extract"), str(tmp_path / "extract.csv")
    )
    cleaned_df = clean_extract(read_extract(spark, str(tmp_path / "extract.csv")))
    assert_matches_sql(cleaned_df, duckdb_sql.CLEAN_EXTRACT, odd_tables)


@pytest.mark.parametrize(
    ("query", "share"),
    [(queries.geo_kmeans, 0.15), (queries.geo_bisecting_kmeans, 0.2)],
)
def test_regions_have_low_within_cluster_variance(spark, tables, query, share):
    locations = query(spark, tables).toArrow()
    scale = deviations(tables)
    assert_same_rows(
        locations.select([*COORDINATE_COLUMNS, "point_count"]),
        run_sql(SPOTS_SQL, tables),
    )
    clusters = set(locations["cluster"].to_pylist())
    assert clusters <= set(range(16))
    assert len(
        np.unique(to_matrix(locations, ["cluster", *CENTRE_COLUMNS]), axis=0)
    ) == len(clusters)

    points, centres = (
        (to_matrix(locations, columns) / scale).repeat(locations["point_count"], axis=0)
        for columns in (COORDINATE_COLUMNS, CENTRE_COLUMNS)
    )
    assert ((points - centres) ** 2).sum() <= share * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    if query is queries.geo_kmeans:
        assert_nearest_centre(locations, scale)


def test_best_mixture_silhouette_matches_brute_force(spark, tables):
    locations = queries.geo_gaussian_mixture(spark, tables).toArrow()
    points = (to_matrix(locations, COORDINATE_COLUMNS) / deviations(tables)).repeat(
        locations["point_count"], axis=0
    )
    expected = brute_force.silhouette(
        points, np.repeat(locations["cluster"], locations["point_count"])
    )
    assert expected > 0
    assert locations["silhouette"].unique().to_pylist() == [
        pytest.approx(expected, abs=1e-6)
    ]
    assert locations["seed"].unique().to_pylist()[0] in regions.MIXTURE_SEEDS
    assert all(
        1 / 16 <= probability <= 1
        for probability in locations["probability"].to_pylist()
    )


@pytest.mark.parametrize(
    "places",
    [[], [(1.0, 2.0)] * 5, [(1.0, 2.0), (1.0, 3.0), (1.0, 3.0), (1.0, 9.0)]],
    ids=["no place", "one place", "one latitude"],
)
def test_all_methods_handle_fewer_locations_than_clusters(spark, places):
    df = create_small_df(
        spark, [*places, (None, 1.0)], "latitude double, longitude double"
    )
    locations = WeightedLocations.of(df)
    for method in regions.CLUSTERING_METHODS:
        fit = regions.fit_regions(locations, method)
        labels = collect_sorted_rows(fit.regions.label(df).distinct(), "cluster")
        assert fit.point_count == len(places)
        assert [label is None for (label,) in labels] == [True] + [False] * len(
            set(places)
        )


def test_rescoring_assigns_crimes_to_nearest_saved_centre(spark, odd_tables):
    crimes_df = queries.geo_model_rescore(spark, odd_tables)
    expected_sql = """
        SELECT crime_id, latitude, longitude,
               (isfinite(latitude) AND isfinite(longitude)) IS TRUE AS is_labelled
        FROM police_records
    """
    is_labelled = F.isnotnull("cluster").alias("is_labelled")
    assert_matches_sql(
        crimes_df.select("crime_id", *COORDINATE_COLUMNS, is_labelled),
        expected_sql,
        odd_tables,
    )
    assert_nearest_centre(crimes_df.dropna().toArrow(), deviations(odd_tables))


def test_hotspots_match_brute_force(spark, tables):
    sql = f"""
        SELECT (round(longitude * 1e6) + 180e6)::BIGINT AS x,
               (round(latitude * 1e6) + 90e6)::BIGINT AS y, count(*) AS points
        FROM ({duckdb_sql.SCALED_INCIDENTS})
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL
    """
    rows = to_matrix(run_sql(sql, tables), ["x", "y", "points"]).tolist()
    locations = [(y * 10**9 + x, x, y, point_count) for x, y, point_count in rows]
    actual_df = queries.geo_density_hotspots(spark, tables).selectExpr(
        "(lat_micro + 90000000) * 1000000000 + lon_micro + 180000000",
        "role",
        "hotspot_id",
    )
    assert collect_sorted_rows(actual_df) == brute_force.compute_density_clusters(
        locations, hotspots.RADIUS, 5
    )


def test_hotspot_summary_includes_border_points_and_excludes_noise(spark, tmp_path):
    longitudes = [-0.0005] * 3 + [0.0, 0.0005, 0.001001]
    rows = [
        make_incident(i, latitude=-1.0, longitude=lon)
        for i, lon in enumerate(longitudes)
    ]
    data_dir = write_tables(
        tmp_path, police_extract=[*rows, make_incident(9, latitude=91.0)]
    )
    [(hotspot_id, *summary)] = collect_sorted_rows(
        queries.geo_hotspot_summary(spark, data_dir)
    )
    assert hotspot_id == 89_000_000 * 10**9 + 180_000_000
    assert summary == pytest.approx([5, 1, -1.0, -0.0002, -1.0, -1.0, -0.0005, 0.0005])


def test_topics_have_varied_top_terms_from_vocabulary(spark, tables, caplog):
    caplog.set_level("INFO", "casework")
    top_terms = collect_sorted_rows(queries.narrative_topics(spark, tables))
    assert [row[:2] for row in top_terms] == [
        (topic, rank + 1) for topic, rank in np.ndindex(8, 5)
    ]
    distinct_terms = {term for _, _, term, _ in top_terms}
    assert len(distinct_terms) >= 10
    assert distinct_terms <= set(
        run_sql(duckdb_sql.VOCABULARY, tables)["term"].to_pylist()
    )
    weights = np.reshape([weight for *_, weight in top_terms], (8, 5))
    assert (
        (weights > 0).all()
        and (np.diff(weights) <= 0).all()
        and (weights.sum(1) <= 1).all()
    )
    assert "log_perplexity=" in caplog.text


def test_fit_topics_does_not_subsample_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(narratives, "ITERATIONS", 1)
    incidents_df = spark.range(21_000).selectExpr(
        "string(id) AS crime_id", "'bank loan' AS narrative"
    )
    topic_model, _ = narratives.fit_topics(
        incidents_df, narratives.load_english_stop_words(spark), topics=2
    )
    assert topic_model.model.getSubsamplingRate() == 1


def test_score_matches_spark_log_likelihood_without_calling_it_on_documents(
    spark, monkeypatch
):
    rng = random.Random(5)
    words = "bicycle lock chain wheel bank loan card forged".split()
    # Synthetic narratives, some of them empty.
    rows = [
        (str(i), " ".join(rng.choices(words[i % 5 :], k=i % 40))) for i in range(120)
    ]
    incidents_df = spark.createDataFrame(rows, "crime_id string, narrative string")
    topic_model, vectors_df = narratives.fit_topics(
        incidents_df, narratives.load_english_stop_words(spark), 3
    )
    original_log_likelihood = type(topic_model.model).logLikelihood
    document_counts = []
    # Spark seeds inference by row index, so score each document separately as the first row.
    ids = ["0", "1", "17", "38", "39", "64"]
    document_bounds = [
        original_log_likelihood(
            topic_model.model,
            vectors_df.where(vectors_df.crime_id == crime_id).coalesce(1),
        )
        for crime_id in ids
    ]
    expected = sum(document_bounds) - (len(ids) - 1) * original_log_likelihood(
        topic_model.model, vectors_df.limit(0)
    )
    vectors_df = vectors_df.where(vectors_df.crime_id.isin(ids))

    def spy_log_likelihood(model, documents_df):
        document_counts.append(documents_df.count())
        return original_log_likelihood(model, documents_df)

    monkeypatch.setattr(type(topic_model.model), "logLikelihood", spy_log_likelihood)
    assert topic_model.score(vectors_df).log_likelihood == pytest.approx(
        expected, rel=1e-9
    )
    assert not any(document_counts)


def test_every_document_is_assigned_a_topic_distribution(spark, tables):
    documents = queries.narrative_topic_assignment(spark, tables).toArrow()
    totals_sql = f"""
        SELECT crime_id, coalesce(list_sum(term_counts), 0)::INT AS term_total
        FROM ({duckdb_sql.TERM_VECTORS})
    """
    assert_same_rows(
        documents.select(["crime_id", "term_total"]), run_sql(totals_sql, tables)
    )
    weights = np.array(documents["topic_weights"].to_pylist())
    topics = np.array(documents["topic"])
    has_terms = np.array(documents["term_total"]) > 0
    assert weights.sum(axis=1) == pytest.approx(has_terms.astype(float), abs=1e-6)
    assert (weights.argmax(axis=1) == topics).all()
    assert len(set(topics[has_terms])) >= 3


def test_cities_with_disjoint_vocabularies_have_different_topics(spark, tmp_path):
    rng = random.Random(3)
    words_by_city = {
        "Ashby": "bicycle lock chain wheel".split(),
        "Brill": "bank loan card forged".split(),
    }
    rows = [
        make_incident(
            i, city=city, narrative=" ".join(rng.choices(words_by_city[city], k=30))
        )
        for i, city in enumerate([*words_by_city] * 40)
    ]
    rows.append(make_incident(99, narrative=None))
    data_dir = write_tables(tmp_path, police_extract=rows, stop_words=[])
    shares = queries.narrative_topics_by_city(spark, data_dir).collect()
    assert set(Counter(row.topic for row in shares).values()) == {1}
    for city in words_by_city:
        assert sum(row.incidents for row in shares if row.city == city) == 40
        assert sum(
            row.share_pct for row in shares if row.city == city
        ) == pytest.approx(100)


def test_model_comparison_scores_all_four_models_on_all_rows(spark, odd_tables):
    scores_df = queries.incident_model_comparison(spark, odd_tables)
    point_count = run_sql(duckdb_sql.SCALED_INCIDENTS, odd_tables).num_rows
    document_count = run_sql(duckdb_sql.CLEAN_EXTRACT, odd_tables).num_rows
    assert collect_sorted_rows(
        scores_df.where("score > 0 AND (score <= 1 OR model = 'LDA')").drop("score")
    ) == [
        ("BisectingKMeans", "silhouette", 16, point_count),
        ("GMM", "silhouette", 16, point_count),
        ("KMeans", "silhouette", 16, point_count),
        ("LDA", "log_perplexity", 8, document_count),
    ]


def test_reloaded_models_reproduce_written_labels(spark, odd_tables, tmp_path):
    extract_df = read_extract(spark, f"{odd_tables}/police_extract.parquet")
    stop_words = narratives.load_english_stop_words(spark)
    models_dir = str(tmp_path / "models")
    settings = job.IncidentSettings(regions=4, topics=3, vocabulary_size=50)
    result = job.run_incident_clustering(
        extract_df, stop_words, models_dir, f"{tmp_path}/rows", settings
    )

    written_df = read_table(spark, str(tmp_path), "rows")
    distinct_incidents_sql = f"SELECT DISTINCT * FROM ({duckdb_sql.CLEAN_EXTRACT})"
    assert_matches_sql(written_df.drop(*LABELS), distinct_incidents_sql, odd_tables)
    region_models = [
        regions.RegionModel.load(spark, models_dir, method)
        for method in regions.CLUSTERING_METHODS
    ]
    assert_same_rows(
        job.label_incidents(written_df.drop(*LABELS), region_models), written_df
    )
    topic_model = narratives.TopicModel.load(models_dir)
    assert_same_rows(topic_model.top_terms(spark), result.topic_model.top_terms(spark))
    assert len(topic_model.vectorizer.model.vocabulary) == 50
