"""Every job with a SQL statement of its result: Spark's rows must equal DuckDB's.

Each pair runs over the smallest tables and over the odd copy, which carries
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from oracle import compare

from reelcast.plans import channels, profiling, reranking, retrieval, scoring, semantic, streams, training

JOBS_WITH_SQL = [
    (profiling.interaction_stats, profiling.INTERACTION_STATS_SQL),
    (profiling.activity_summary, profiling.ACTIVITY_SUMMARY_SQL),
    (profiling.activity_histogram, profiling.ACTIVITY_HISTOGRAM_SQL),
    (profiling.activity_density, profiling.ACTIVITY_DENSITY_SQL),
    (profiling.popularity_curve, profiling.POPULARITY_CURVE_SQL),
    (profiling.head_share, profiling.HEAD_SHARE_SQL),
    (profiling.popular_items, profiling.POPULAR_ITEMS_SQL),
    (profiling.leave_last_split_summary, profiling.SPLIT_SUMMARY_SQL),
    (channels.read_candidate_lists, channels.READ_CANDIDATE_LISTS_SQL),
    (channels.export_candidate_lists, channels.EXPORT_CANDIDATE_LISTS_SQL),
    (channels.recall_at_k, channels.RECALL_AT_K_SQL),
    (channels.coverage, channels.COVERAGE_SQL),
    (channels.exposure_gini, channels.EXPOSURE_GINI_SQL),
    (channels.compare_channels, channels.COMPARE_CHANNELS_SQL),
    (channels.user_alignment, channels.USER_ALIGNMENT_SQL),
    (channels.item_overlap, channels.ITEM_OVERLAP_SQL),
    (channels.exclusive_items, channels.EXCLUSIVE_ITEMS_SQL),
    (channels.exposure_curve, channels.EXPOSURE_CURVE_SQL),
    (channels.merge_candidates, channels.MERGE_CANDIDATES_SQL),
    (channels.exclude_seen, channels.EXCLUDE_SEEN_SQL),
    (reranking.category_profile, reranking.CATEGORY_PROFILE_SQL),
    (reranking.score_summary, reranking.SCORE_SUMMARY_SQL),
    (reranking.parse_rankings, reranking.PARSE_RANKINGS_SQL),
    (reranking.validate_rankings, reranking.VALIDATE_RANKINGS_SQL),
    (reranking.apply_rankings, reranking.APPLY_RANKINGS_SQL),
    (reranking.interleave_categories, reranking.INTERLEAVE_CATEGORIES_SQL),
    (reranking.category_diversity, reranking.CATEGORY_DIVERSITY_SQL),
    (reranking.intra_list_distance, reranking.INTRA_LIST_DISTANCE_SQL),
    (training.smooth_metrics, training.SMOOTH_METRICS_SQL),
    (training.metric_stability, training.METRIC_STABILITY_SQL),
    (training.convergence_report, training.CONVERGENCE_REPORT_SQL),
    (retrieval.normalize_vectors, retrieval.NORMALIZE_VECTORS_SQL),
    (retrieval.similar_movies_exact, retrieval.SIMILAR_MOVIES_EXACT_SQL),
    (scoring.ranked_list_auc, scoring.RANKED_LIST_AUC_SQL),
    (scoring.ranked_list_log_loss, scoring.RANKED_LIST_LOG_LOSS_SQL),
    (scoring.fm_pairwise_term, scoring.FM_PAIRWISE_TERM_SQL),
    (scoring.dice_transform, scoring.DICE_TRANSFORM_SQL),
    (semantic.item_text, semantic.ITEM_TEXT_SQL),
    (semantic.user_text, semantic.USER_TEXT_SQL),
    (streams.ratings_stream_ingest, streams.RATINGS_STREAM_INGEST_SQL),
    (streams.request_stream_validation, streams.REQUEST_STREAM_VALIDATION_SQL),
    (channels.ndcg_at_k, channels.NDCG_AT_K_SQL),
    (channels.fusion_gain, channels.FUSION_GAIN_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS_WITH_SQL, ids=[j.__name__ for j, _ in JOBS_WITH_SQL])
def test_job_matches_sql(spark, folder, job, sql):
    ok, message = compare(job(spark, folder), sql, folder)
    assert ok, message
