"""Declared schemas of the raw tables and the column spec of the start reader.

Reading with a declared schema keeps types stable across files and lets the
Parquet scan prune columns; nothing is inferred on the hot path.
"""

from __future__ import annotations

# Raw table schemas, as Spark DDL.
TABLE_SCHEMAS = {
    "starts": (
        "id BIGINT, user_uid BIGINT, create_time TIMESTAMP_NTZ, is_active BOOLEAN, "
        "plan_length INT, is_team BOOLEAN, is_scholarship BOOLEAN, trial_length_days INT, "
        "trial_length_offer STRING, is_direct_to_paid BOOLEAN, had_trial BOOLEAN, "
        "was_upgraded BOOLEAN, original_trial_end TIMESTAMP_NTZ, is_cancelled BOOLEAN, "
        "cancellation_time TIMESTAMP_NTZ, first_payment_time TIMESTAMP_NTZ, is_refunded BOOLEAN, "
        "payment_provider STRING, payment_ux STRING, sub_utm_channel STRING, "
        "sub_utm_source STRING, referral_source STRING"),
    "subs_meta": (
        "user_uid BIGINT, signup_country_name STRING, signup_geo_region STRING, "
        "signup_platform STRING"),
    "video_views": (
        "uid BIGINT, class_id BIGINT, lesson_id BIGINT, is_trailer BOOLEAN, "
        "video_duration DOUBLE, view_date TIMESTAMP_NTZ, sum DOUBLE"),
    "classes": (
        "class_id BIGINT, subcategory STRING, category STRING, is_top_teacher BOOLEAN, "
        "has_non_english_content BOOLEAN, description STRING, create_time TIMESTAMP_NTZ, "
        "n_lessons INT, review_avg DOUBLE, quality_grade DOUBLE, level_id INT, "
        "trailer_duration DOUBLE"),
    "comments": "id BIGINT, user_id BIGINT, create_time TIMESTAMP_NTZ, score BIGINT, comment STRING",
    "discussions": "id BIGINT, user_id BIGINT, create_time TIMESTAMP_NTZ, score BIGINT",
    "projects": "id BIGINT, uid BIGINT, create_time TIMESTAMP_NTZ, num_up BIGINT",
    "reviews": "review_id BIGINT, uid BIGINT, create_time TIMESTAMP_NTZ, rating DOUBLE",
    "follows": "follower_uid BIGINT, target_uid BIGINT, follow_time TIMESTAMP_NTZ",
    "visits": "visit_date TIMESTAMP_NTZ, platform STRING, has_signup INT",
    "word_valence": "token STRING, valence DOUBLE",
}

# Column spec of the start reader: declared columns with their types, the
# integer columns whose nulls drop a row, and equality / membership filters
# that are ANDed (a scalar means equality, a list means membership).
STARTS_SPEC = {
    "columns": {
        "id": "bigint",
        "user_uid": "bigint",
        "create_time": "timestamp_ntz",
        "is_active": "boolean",
        "plan_length": "int",
        "is_team": "boolean",
        "is_scholarship": "boolean",
        "trial_length_days": "int",
        "is_direct_to_paid": "boolean",
        "had_trial": "boolean",
        "was_upgraded": "boolean",
        "is_refunded": "boolean",
        "first_payment_time": "timestamp_ntz",
        "sub_utm_channel": "string",
    },
    "required": ["id", "user_uid", "plan_length", "trial_length_days"],
    "filters": {
        "plan_length": 12,
        "is_team": False,
        "is_scholarship": False,
        "is_direct_to_paid": False,
        "was_upgraded": False,
        "had_trial": True,
        "trial_length_days": [7, 31],
    },
}

# Column spec of the view reader: every shard as one table.
VIEWS_SPEC = {
    "columns": {
        "uid": "bigint",
        "class_id": "bigint",
        "video_duration": "double",
        "view_date": "timestamp_ntz",
        "sum": "double",
    },
    "required": ["uid", "class_id"],
    "filters": {},
}

# Column spec of the class catalogue reader.
CLASSES_SPEC = {
    "columns": {
        "class_id": "bigint",
        "subcategory": "string",
        "category": "string",
        "is_top_teacher": "boolean",
        "has_non_english_content": "boolean",
        "n_lessons": "int",
        "review_avg": "double",
        "quality_grade": "double",
        "level_id": "int",
        "trailer_duration": "double",
    },
    "required": ["class_id"],
    "filters": {},
}
