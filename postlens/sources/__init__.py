"""Readers: Parquet tables, JSON Lines archives, raw lines, term files, dictionaries."""

from postlens.sources.tables import (
    read_table, read_posts, read_feed, read_age_scores, read_age_labels,
    read_term_lines, read_taxonomy, read_track_phrases, table_path,
)
from postlens.sources.jsonl import (
    POSTS_JSON_SCHEMA, read_posts_json, read_lines, read_term_file, query_posts,
    POSTS_VIEW,
)
