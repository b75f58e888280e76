"""Record schemas of the data the jobs read and write, as DDL strings.

Spark accepts these wherever a schema is expected (``spark.read.schema``, ``createDataFrame``,
``from_json``).  Times are UTC.  Topic archives carry the envelope columns of Spark's Kafka
source; message values are JSON text whose field names keep their wire spelling (``createdAt``,
``repoName``).
"""

from __future__ import annotations

# A topic message: the columns of Spark's Kafka source.
ENVELOPE = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

# One line of a posts dump, and the typed post parsed from it.
POST_LINE = "line_no bigint, line string"
POST = (
    "line_no bigint, id bigint, post_type_id int, parent_id bigint, creation_date timestamp, score int, "
    "owner_user_id bigint, title string, body string, tags array<string>"
)

# One poll of an activity feed, and the twelve-field activity event.
FEED_PAGE = "feed string, page_seq bigint, request_id string, response string"
ACTIVITY_EVENT = (
    "id bigint, created_at string, event_type string, login string, user_id bigint, avatar string, "
    "repo_id bigint, repo_name string, commit_messages array<string>, comment_body string, pr_body string, "
    "language string"
)
FLAT_PAGE_EVENT = "feed string, page_seq bigint, " + ACTIVITY_EVENT

# Repository lookup rows and language snapshots (date = window end, epoch milliseconds).
REPOSITORY = "repository_url string, repository_language string"
LANGUAGE_SNAPSHOT = "date bigint, language string, count bigint"

# A stored health event (key: partition, offset) and an alert (key: source, ts).
STORED_EVENT = "id bigint, ts timestamp, partition int, offset bigint, source string, client string, health int"
ALERT = "ts timestamp, source string, event_count bigint"
WINDOW_COUNT = "window_end timestamp, source string, n bigint"

# What the feed job found on each page, and the runs of pages it has handled with the highest event id on them.
HANDLED_PAGE = (
    "feed string, page_seq bigint, valid boolean, event_count int, error_count int, page_max bigint, "
    "mark_before bigint, first_new_id bigint, gap bigint, missed bigint"
)
PAGE_RUN = "feed string, bucket bigint, first bigint, last bigint, page_max bigint"

# Runs of topic offsets that a job has read.
OFFSET_RUN = "topic string, partition int, bucket bigint, first bigint, last bigint"
