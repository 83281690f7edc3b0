"""Jobs compared with their reference SQL over the shipped tables.

Each job is run by Spark and its reference statement by DuckDB over the same
parquet files; the two results must be equal as multisets of rows.
"""

import os

import pytest

from townscope import jobs
from townscope.reference_sql import reference_sql

from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

JOBS = {
    "null_profile": jobs.null_profile,
    "facility_reject_counts": jobs.facility_reject_counts,
    "normalize_missing": jobs.normalize_missing,
    "split_lot_address": jobs.split_lot_address,
    "address_key": jobs.address_key,
    "compose_address": jobs.compose_address,
    "resolve_location": jobs.resolve_location_job,
    "geocode_addresses": jobs.geocode_addresses,
    "road_to_lot": jobs.road_to_lot,
    "address_region": jobs.address_region,
    "reverse_geocode": jobs.reverse_geocode,
    "build_noise_mart": jobs.build_noise_mart,
    "build_district_marts": jobs.build_district_marts,
    "build_dong_marts": jobs.build_dong_marts,
    "ingest_district_stats": jobs.ingest_district_stats,
    "ingest_dong_stats": jobs.ingest_dong_stats,
    "mz_population": jobs.mz_population,
    "load_location_dimension": jobs.load_location_dimension,
    "build_dong_coords": jobs.build_dong_coords,
    "tag_association": jobs.tag_association,
    "daily_request_counts": jobs.daily_request_counts,
    "dong_centre": jobs.dong_centre,
    "land_api_pages": jobs.land_api_pages,
    "flatten_api_rows": jobs.flatten_api_rows,
    "api_page_completeness": jobs.api_page_completeness,
    "dong_from_detail": jobs.dong_from_detail,
    "repair_district": jobs.repair_district,
    "ingest_lot_address_facilities": jobs.ingest_lot_address_facilities,
    "ingest_geocoded_facilities": jobs.ingest_geocoded_facilities,
    "ingest_licensed_businesses": jobs.ingest_licensed_businesses,
    "ingest_academies": jobs.ingest_academies,
    "ingest_coordinate_facilities": jobs.ingest_coordinate_facilities,
    "ingest_road_address_facilities": jobs.ingest_road_address_facilities,
    "ingest_region_lookup_facilities": jobs.ingest_region_lookup_facilities,
    "ingest_coliving": jobs.ingest_coliving,
    "split_unresolved_rows": jobs.split_unresolved_rows,
    "build_facility_marts": jobs.build_facility_marts,
    "build_count_matrix": jobs.build_count_matrix,
    "to_admin_dong": jobs.to_admin_dong,
    "build_model_input": jobs.build_model_input,
    "composite_features": jobs.composite_features,
    "build_serving_counts": jobs.build_serving_counts,
    "category_ranking": jobs.category_ranking,
    "per_capita": jobs.per_capita,
    "column_quantiles": jobs.column_quantiles,
    "backtest_recommendations": jobs.backtest_recommendations,
    "recommendation_feedback": jobs.recommendation_feedback,
    "view_based_recommendations": jobs.view_based_recommendations,
}

SQL = reference_sql()
SCALES = ["odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(n for n in JOBS if n in SQL))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    df = JOBS[name](spark, root)
    cols = df.columns
    actual = rows_of_spark(df, cols)
    expected = rows_of_duck(duck(root), SQL[name], cols)
    assert_same_rows(actual, expected)
