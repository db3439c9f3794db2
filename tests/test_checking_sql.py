"""Every query that SQL can state is compared with its checking SQL, over the
smallest landed tables and over the copy with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from contrail.plans import feedback_jobs as fb
from contrail.plans import feedback_jobs_sql as fbs
from contrail.plans import flight_reports as fr
from contrail.plans import flight_reports_sql as frs
from contrail.plans import model_jobs as mj
from contrail.plans import model_jobs_sql as mjs
from contrail.plans import text_jobs as tj
from contrail.plans import text_jobs_sql as tjs
from contrail.plans import weather_jobs as wj
from contrail.plans import weather_jobs_sql as wjs
from contrail.sources import catalog_sql, tables
from helpers import assert_same, duck

CASES = {
    "build_flights": (fr.build_flights, frs.BUILD_FLIGHTS_SQL),
    "carrier_delay_ranking": (fr.carrier_delay_ranking, frs.CARRIER_DELAY_RANKING_SQL),
    "top_delay_carriers": (fr.top_delay_carriers, frs.TOP_DELAY_CARRIERS_SQL),
    "carrier_cancellation_ranking": (fr.carrier_cancellation_ranking,
                                     frs.CARRIER_CANCELLATION_RANKING_SQL),
    "carrier_diversion_ranking": (fr.carrier_diversion_ranking, frs.CARRIER_DIVERSION_RANKING_SQL),
    "carrier_delays_by_year": (fr.carrier_delays_by_year, frs.CARRIER_DELAYS_BY_YEAR_SQL),
    "carrier_disruption_scorecard": (fr.carrier_disruption_scorecard,
                                     frs.CARRIER_DISRUPTION_SCORECARD_SQL),
    "active_carriers": (fr.active_carriers, frs.ACTIVE_CARRIERS_SQL),
    "delayed_flights": (fr.delayed_flights, frs.DELAYED_FLIGHTS_SQL),
    "weather_cancelled_flights": (fr.weather_cancelled_flights, frs.WEATHER_CANCELLED_FLIGHTS_SQL),
    "cancellation_summary": (fr.cancellation_summary, frs.CANCELLATION_SUMMARY_SQL),
    "cancelled_delay_audit": (fr.cancelled_delay_audit, frs.CANCELLED_DELAY_AUDIT_SQL),
    "flight_null_profile": (fr.flight_null_profile, frs.FLIGHT_NULL_PROFILE_SQL),
    "distinct_flight_values": (fr.distinct_flight_values, frs.DISTINCT_FLIGHT_VALUES_SQL),
    "origin_value_counts": (fr.origin_value_counts, frs.ORIGIN_VALUE_COUNTS_SQL),
    "pending_flight_years": (fr.pending_flight_years, frs.PENDING_FLIGHT_YEARS_SQL),
    "missing_origins": (fr.missing_origins, frs.MISSING_ORIGINS_SQL),
    "build_coordinates": (wj.build_coordinates, wjs.BUILD_COORDINATES_SQL),
    "airports_with_elevation": (wj.airports_with_elevation, wjs.AIRPORTS_WITH_ELEVATION_SQL),
    "weather_request_grid": (wj.weather_request_grid, wjs.WEATHER_REQUEST_GRID_SQL),
    "pending_weather_months": (wj.pending_weather_months, wjs.PENDING_WEATHER_MONTHS_SQL),
    "weather_hourly_load": (wj.weather_hourly_load, wjs.WEATHER_HOURLY_LOAD_SQL),
    "build_flight_weather": (wj.build_flight_weather, wjs.BUILD_FLIGHT_WEATHER_SQL),
    "weather_match_rate": (wj.weather_match_rate, wjs.WEATHER_MATCH_RATE_SQL),
    "coded_posts": (tj.coded_posts, tjs.CODED_POSTS_SQL),
    "coded_comments": (tj.coded_comments, tjs.CODED_COMMENTS_SQL),
    "forum_documents": (tj.forum_documents, tjs.FORUM_DOCUMENTS_SQL),
    "review_documents": (tj.review_documents, tjs.REVIEW_DOCUMENTS_SQL),
    "recent_posts": (tj.recent_posts, tjs.RECENT_POSTS_SQL),
    "oldest_posts": (tj.oldest_posts, tjs.OLDEST_POSTS_SQL),
    "keyword_search": (tj.keyword_search, tjs.KEYWORD_SEARCH_SQL),
    "forum_text_corpus": (tj.forum_text_corpus, tjs.FORUM_TEXT_CORPUS_SQL),
    "normalize_tokens": (tj.normalize_tokens, tjs.NORMALIZE_TOKENS_SQL),
    "disruption_training_set": (mj.disruption_training_set, mjs.DISRUPTION_TRAINING_SET_SQL),
    "carrier_indicators": (mj.carrier_indicators, mjs.CARRIER_INDICATORS_SQL),
    "class_weights": (mj.class_weights, mjs.CLASS_WEIGHTS_SQL),
    "catalog_tables": (tables.catalog_tables, catalog_sql.CATALOG_TABLES_SQL),
    "route_disruption_ranking": (fr.route_disruption_ranking, frs.ROUTE_DISRUPTION_RANKING_SQL),
    "weather_disruption_by_condition": (wj.weather_disruption_by_condition,
                                        wjs.WEATHER_DISRUPTION_BY_CONDITION_SQL),
    "carrier_route_trend": (fr.carrier_route_trend, frs.CARRIER_ROUTE_TREND_SQL),
    "review_rating_by_carrier": (tj.review_rating_by_carrier, tjs.REVIEW_RATING_BY_CARRIER_SQL),
    "carrier_rating_vs_delays": (fr.carrier_rating_vs_delays, frs.CARRIER_RATING_VS_DELAYS_SQL),
    "carrier_delay_minutes_by_cause": (fr.carrier_delay_minutes_by_cause,
                                       frs.CARRIER_DELAY_MINUTES_BY_CAUSE_SQL),
    "comment_threads": (fb.comment_threads, fbs.COMMENT_THREADS_SQL),
    "daily_disruption_vs_feedback": (fb.daily_disruption_vs_feedback, fbs.DAILY_DISRUPTION_VS_FEEDBACK_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_checking_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    query, sql = CASES[name]
    assert_same(query(spark, root), duck(root), sql)
