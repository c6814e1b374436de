"""DuckDB SQL equivalents of the queries in `plans.streams`, run in batch over the full tables."""

from wallglean.plans.changes_sql import IMAGE_MANIFEST
from wallglean.plans.shared_sql import (
    EVENTS_CTE,
    INSERTED_MANIFEST_CTE,
    PAGE_POSTS_CTE,
    PAGES_CTE,
    ROW_CHANGES_CTE,
    downloads,
    files_of,
    post_columns_sql,
)

CDC_MANIFEST_STREAM = IMAGE_MANIFEST

CDC_BROKER_CONSUME = """
SELECT topic, log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(DISTINCT log_offset) AS n_records, last_offset - first_offset + 1 - n_records AS n_lost
FROM change_records WHERE starts_with(topic, 'dbserver1.public.') GROUP BY topic, log_partition
"""

IMAGE_FETCH_STREAM = f"""
WITH {downloads()}, {files_of("manifest_rows")}
SELECT path, target, id, n_bytes, md5 FROM files
"""

STREAM_CDC_TO_IMAGES = f"""
WITH {INSERTED_MANIFEST_CTE}, {downloads()}, {files_of("manifest")}
SELECT target, id, link, path, md5 FROM files
"""

STREAM_POSTS_REPLICA = f"""
WITH {ROW_CHANGES_CTE},
changed AS (SELECT row_id, op, lsn, {post_columns_sql("CASE WHEN op <> 'd' THEN after END")} FROM last_changes)
SELECT row_id AS id_increment, op = 'd' AS deleted, op AS last_op, lsn AS last_lsn, target, domain, id, text,
       likes_count, views_count
FROM changed
UNION ALL
SELECT id_increment, false, NULL, NULL, target, domain, id, text, likes_count, views_count
FROM posts WHERE id_increment NOT IN (SELECT row_id FROM changed)
"""

STREAM_WALL_INGEST = f"""
WITH {PAGE_POSTS_CTE},
sightings AS (SELECT *, (post ->> 'owner_id')::BIGINT AS owner_id, (post ->> 'id')::BIGINT AS id FROM page_posts)
SELECT domain, owner_id, id, target, (post ->> 'date')::BIGINT AS date, coalesce(post ->> 'text', '') AS text,
       coalesce((post ->> '$.likes.count')::DOUBLE, 0) AS likes_count,
       coalesce((post ->> '$.views.count')::DOUBLE, 0) AS views_count,
       coalesce((post ->> '$.reposts.count')::DOUBLE, 0) AS reposts_count,
       min(fetched_at) OVER same_post AS first_seen, fetched_at AS last_seen, count(*) OVER same_post AS n_sightings
FROM sightings WHERE id IS NOT NULL WINDOW same_post AS (PARTITION BY domain, owner_id, id)
QUALIFY row_number() OVER (same_post ORDER BY fetched_at DESC, request_id DESC, item_index DESC, is_original) = 1
"""

STREAM_CRAWL_SESSIONS = f"""
WITH {PAGES_CTE},
spaced AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY domain ORDER BY fetched_at) AS pause
    FROM pages),
visits AS (SELECT *, count(*) FILTER (pause > 300e6) OVER (PARTITION BY domain ORDER BY fetched_at) AS visit
           FROM spaced)
SELECT domain, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_requests,
       coalesce(sum(len(items)), 0)::BIGINT AS n_items, count(*) FILTER (items IS NULL) AS n_failed,
       max(page_offset) AS max_offset
FROM visits GROUP BY domain, visit
"""

STREAM_CURSOR_STATE = """
SELECT domain, arg_max(new_offset, update_id) FILTER (new_offset IS NOT NULL) AS saved_offset,
       arg_max(new_timestamp, update_id) FILTER (new_timestamp IS NOT NULL) AS last_post_timestamp,
       count(DISTINCT update_id) AS n_updates, max(update_id) AS last_update_id, max(issued_at) AS last_issued_at
FROM cursor_updates GROUP BY domain
"""

STREAM_TOPIC_THROUGHPUT = f"""
WITH {EVENTS_CTE},
windowed AS (
    SELECT *, (epoch_us(produced_at) // 900000000 - unnest([0, 1, 2, 3])) * 900 AS start
    FROM (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM records))
SELECT topic, to_timestamp(start) AS window_start, to_timestamp(start + 3600) AS window_end, count(*) AS n_records,
       count(*) FILTER (is_tombstone) AS n_tombstones, count(*) FILTER (is_event AND op = 'c') AS n_creates,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes
FROM windowed GROUP BY topic, start
"""

STREAM_FETCH_LATENCY = """
SELECT *, (epoch_us(fetched_at) - epoch_us(written_at)) // 1000 AS latency_ms, fetched_at IS NOT NULL AS in_time
FROM (
    SELECT m.*, min(requested_at) AS fetched_at
    FROM (SELECT DISTINCT id_increment, id, link, written_at FROM manifest_rows WHERE link IS NOT NULL) m
    LEFT JOIN (FROM image_responses WHERE status = 200 AND octet_length(body) > 0) r
        ON r.link = m.link AND requested_at BETWEEN written_at AND written_at + INTERVAL 1 HOUR
    GROUP BY ALL)
"""
