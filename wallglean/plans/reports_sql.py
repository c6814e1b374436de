"""DuckDB SQL equivalents of the queries in `plans.reports`."""

from wallglean.plans.shared_sql import (
    LATEST_POSTS_CTE,
    PAGES_CTE,
    is_valid_jpeg_sql,
    is_stored,
    manifest_subquery,
)

COLLECTION_FUNNEL = f"""
WITH domains AS (SELECT domain FROM wall_groups UNION SELECT domain FROM wall_posts UNION SELECT domain FROM posts
                 UNION SELECT domain FROM manifest_rows),
on_walls AS (SELECT domain, count(*) AS n, count(*) FILTER ({is_stored("w")}) AS n_stored
             FROM wall_posts w GROUP BY domain),
queued AS (
    SELECT domain, count(*) AS n, count(content) AS n_files, sum(octet_length(content)) AS n_bytes
    FROM (SELECT DISTINCT domain, target, id FROM manifest_rows)
    LEFT JOIN (FROM image_files WHERE {is_valid_jpeg_sql("content")}) ON path = target || '_2/img_' || id || '.jpg'
    GROUP BY domain)
SELECT domain, domain IN (SELECT domain FROM wall_groups WHERE allow) AS active, coalesce(w.n, 0) AS n_wall,
       coalesce(n_stored, 0) AS n_wall_stored, (SELECT count(*) FROM posts p WHERE p.domain = d.domain) AS n_post_rows,
       coalesce(q.n, 0) AS n_queued, coalesce(n_files, 0) AS n_images, coalesce(n_bytes, 0)::BIGINT AS image_bytes,
       n_stored / w.n AS coverage
FROM domains d LEFT JOIN on_walls w USING (domain) LEFT JOIN queued q USING (domain)
"""

CRAWL_OFFSET_GAPS = f"""
WITH {PAGES_CTE},
reads AS (SELECT domain, page_offset + item_index AS pos, count(*) AS n FROM items GROUP BY ALL),
offsets AS (
    SELECT domain, pos, coalesce(n, 0) AS n_reads, pos - row_number() OVER (PARTITION BY domain, n ORDER BY pos) AS run
    FROM (SELECT domain, unnest(generate_series(min(pos), max(pos))) AS pos FROM reads GROUP BY domain)
    LEFT JOIN reads USING (domain, pos))
SELECT domain, min(pos) AS first_offset, max(pos) AS last_offset, n_reads,
       CASE WHEN n_reads = 0 THEN 'skipped' ELSE 'repeated' END AS kind
FROM offsets WHERE n_reads <> 1 GROUP BY domain, n_reads, run
"""

POSTS_GONE_FROM_WALL = """
WITH gone AS (
    SELECT * FROM posts SEMI JOIN wall_posts USING (domain, owner_id) ANTI JOIN wall_posts w USING (domain, id)
    WHERE id IS NOT NULL)
SELECT g.domain, g.owner_id, g.id, count(DISTINCT g.id_increment) AS n_rows, max(g.id_increment) AS id_increment,
       arg_max_null(g.target, g.id_increment) AS target, arg_max_null(g.date, g.id_increment) AS date,
       count(DISTINCT m.id) AS n_images
FROM gone g LEFT JOIN manifest_rows m ON m.id_increment = g.id_increment GROUP BY g.domain, g.owner_id, g.id
"""

FETCH_HOST_HEALTH = """
SELECT regexp_extract(link, '://([^/?]*)', 1) AS host, timezone('UTC', requested_at)::DATE AS day,
       count(*) AS n_attempts, count(DISTINCT link) AS n_links, count(*) FILTER (ok) AS n_ok,
       count(*) FILTER (ok AND attempt > 1) AS n_ok_on_retry, count(*) FILTER (status IS NULL) AS n_unreachable,
       count(*) FILTER (status BETWEEN 400 AND 499) AS n_client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS n_server_errors,
       coalesce(sum(octet_length(body)) FILTER (ok), 0)::BIGINT AS ok_bytes,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(count(elapsed_ms) * 95 + 99) // 100] AS p95_ms
FROM (SELECT *, status = 200 AND octet_length(body) > 0 AS ok FROM image_responses) GROUP BY host, day
"""

POST_COUNTER_GROWTH = f"""
WITH {PAGES_CTE},
sightings AS (
    SELECT domain, (post ->> 'id')::BIGINT AS id, request_id, fetched_at, (post ->> '$.likes.count')::BIGINT AS likes,
           (post ->> '$.views.count')::BIGINT AS views
    FROM items WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY request_id, id ORDER BY item_index) = 1)
SELECT domain, id, request_id, (epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER post) / 1e6 AS elapsed_seconds,
       likes - lag(likes) OVER post AS likes_gain, views - lag(views) OVER post AS views_gain,
       views_gain * 3600 / nullif(elapsed_seconds, 0) AS views_per_hour
FROM sightings WINDOW post AS (PARTITION BY domain, id ORDER BY fetched_at, request_id)
QUALIFY row_number() OVER post > 1
"""

LABEL_ENGAGEMENT_ROLLUP = f"""
WITH {LATEST_POSTS_CTE}
SELECT (3 - grouping(target) - grouping(domain) - grouping(month))::INT AS level, target, domain, month,
       count(*) AS n_posts, count(*) FILTER (repost_post_id_from <> '') AS n_reposts,
       count(*) FILTER (marked_as_ads = '1') AS n_ads,
       coalesce(sum(likes_count) FILTER (isfinite(likes_count)), 0) AS likes,
       coalesce(sum(views_count) FILTER (isfinite(views_count)), 0) AS views,
       coalesce(sum(reposts_count) FILTER (isfinite(reposts_count)), 0) AS shares, likes / nullif(views, 0) AS like_rate
FROM (SELECT *, CASE WHEN date BETWEEN -62135596800 AND 253402300799
                     THEN strftime(make_timestamp(date * 1000000), '%Y-%m') END AS month FROM latest_posts)
GROUP BY ROLLUP (target, domain, month)
"""

TOP_POSTS_PER_GROUP = f"""
WITH {LATEST_POSTS_CTE},
pictures AS (SELECT id_increment, count(*)::INT AS n_photos, arg_min_null(link, att_index) AS link
             FROM {manifest_subquery("latest_posts")} GROUP BY id_increment)
SELECT domain, row_number() OVER (PARTITION BY domain ORDER BY likes DESC, id_increment DESC)::INT AS place,
       id_increment, id, target, likes, n_photos, link
FROM (SELECT *, CASE WHEN isfinite(likes_count) THEN likes_count ELSE 0 END AS likes FROM latest_posts)
JOIN pictures USING (id_increment) QUALIFY place <= 10
"""

IMAGE_LABEL_CONFLICTS = """
SELECT id, target, count(DISTINCT id_increment) AS n_posts, count(DISTINCT domain) AS n_domains,
       count(*) OVER (PARTITION BY id) AS n_labels, min(timestamp) AS first_posted,
       n_posts / sum(n_posts) OVER (PARTITION BY id) AS share
FROM manifest_rows WHERE target IS NOT NULL GROUP BY id, target QUALIFY n_labels > 1
"""

REPOST_SOURCES = """
SELECT source_owner_id, count(*) AS n_reposts, count(DISTINCT original.id) AS n_originals,
       count(DISTINCT domain) AS n_domains, min(date) AS first_date, max(date) AS last_date,
       list(date - original.date ORDER BY date - original.date NULLS LAST)[(count(original.date) + 1) // 2]
           AS median_delay,
       EXISTS (SELECT 1 FROM wall_posts WHERE owner_id = source_owner_id) AS has_wall,
       rank() OVER (ORDER BY n_reposts DESC) AS place
FROM (SELECT domain, date, copy_history[1] AS original, copy_history[1].owner_id AS source_owner_id FROM wall_posts)
WHERE source_owner_id IS NOT NULL GROUP BY source_owner_id
"""

REPOST_CHAIN_ROOTS = """
WITH RECURSIVE pointers AS (
    SELECT domain, owner_id, id, copy_history[1].owner_id AS to_owner, copy_history[1].id AS to_id,
           to_owner IS NOT NULL AND to_id IS NOT NULL AS is_repost
    FROM wall_posts),
held AS (SELECT * FROM pointers QUALIFY row_number() OVER (PARTITION BY owner_id, id ORDER BY domain) = 1),
steps AS (
    SELECT domain, id, to_owner, to_id, [[to_owner, to_id]] AS visited FROM pointers WHERE is_repost
    UNION ALL
    SELECT s.domain, s.id, h.to_owner, h.to_id, list_append(visited, [h.to_owner, h.to_id])
    FROM steps s JOIN held h ON h.owner_id = s.to_owner AND h.id = s.to_id
    WHERE h.is_repost AND NOT list_contains(visited, [h.to_owner, h.to_id])),
roots AS (
    SELECT s.domain, s.id, s.to_owner AS root_owner_id, s.to_id AS root_id, h.domain AS root_domain,
           len(visited) AS depth
    FROM steps s LEFT JOIN held h ON h.owner_id = s.to_owner AND h.id = s.to_id WHERE h.is_repost IS NOT TRUE)
SELECT domain, id, root_owner_id, root_id, root_domain, depth
FROM pointers LEFT JOIN roots USING (domain, id) WHERE is_repost
"""

REPOST_COMMUNITIES = """
WITH RECURSIVE links AS (
    SELECT owner_id AS a, copy_history[1].owner_id AS b FROM wall_posts
    UNION SELECT copy_history[1].owner_id, owner_id FROM wall_posts),
reach AS (
    SELECT a AS owner_id, a AS origin FROM links WHERE a IS NOT NULL
    UNION
    SELECT b, origin FROM reach JOIN links ON a = owner_id WHERE b > origin)
SELECT owner_id, min(origin) AS community_id, count(*) OVER (PARTITION BY community_id) AS community_size
FROM reach GROUP BY owner_id
"""

# Exact baselines for `approx_distinct_photos`, `approx_frequent_photos` and `approx_engagement_quantiles`.
DISTINCT_PHOTOS = """
WITH queued AS (SELECT target, id, timezone('UTC', written_at)::DATE AS day,
                       day = min(day) OVER (PARTITION BY target, id) AS is_first_day FROM manifest_rows)
SELECT target, day, count(*) AS n_rows, count(DISTINCT id) AS photos_today,
       sum(count(DISTINCT id) FILTER (is_first_day)) OVER (PARTITION BY target ORDER BY day)::BIGINT AS photos_so_far
FROM queued GROUP BY target, day
"""

PHOTO_FREQUENCIES = "SELECT id, count(*) AS n_rows FROM manifest_rows GROUP BY id"

COUNTER_VALUES = f"""
WITH {LATEST_POSTS_CTE}
SELECT target, metric, list(value) AS counts
FROM (SELECT target, unnest(['likes', 'views', 'reposts']) AS metric,
             unnest([likes_count, views_count, reposts_count]) AS value FROM latest_posts)
WHERE isfinite(value) GROUP BY target, metric
"""
