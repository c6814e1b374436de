"""DuckDB SQL reference queries for `plans.posts`."""

from wallglean.plans.shared_sql import (
    ACTIVE_GROUPS_CTE,
    PAGE_POSTS_CTE,
    WALLS_CTE,
    is_stored,
    build_photo_ctes,
    photo_list_subquery,
)
from wallglean.plans.walls_sql import CURSOR_MERGE

WALL_ARCHIVE_INGEST = f"""
WITH {PAGE_POSTS_CTE}, {build_photo_ctes("page_posts", "request_id, item_index, is_original, target")},
lists AS (
    SELECT request_id, item_index, is_original, string_agg(link, ' ' ORDER BY att_index) AS links,
           list({{'id': photo_id, 'date': photo_date, 'link': link, 'path': target || '_2/img_' || photo_id || '.jpg'}}
                ORDER BY att_index) AS photos
    FROM kept GROUP BY request_id, item_index, is_original)
SELECT row_number() OVER (ORDER BY request_id, item_index, is_original DESC) AS id_increment, target, domain,
       (post ->> 'id')::BIGINT AS id, (post ->> 'from_id')::BIGINT AS from_id,
       (post ->> 'owner_id')::BIGINT AS owner_id, (post ->> 'date')::BIGINT AS date,
       coalesce(post ->> 'marked_as_ads', '') AS marked_as_ads, coalesce(post ->> 'is_favorite', '') AS is_favorite,
       coalesce(post ->> 'post_type', '') AS post_type, coalesce(post ->> 'text', '') AS text,
       CASE WHEN json_type(post, '$.attachments') = 'ARRAY' THEN coalesce(to_json(photos)::VARCHAR, '[]') ELSE '' END
           AS attachments,
       coalesce(post ->> 'post_source', '') AS post_source,
       CASE WHEN is_original THEN ''
            ELSE coalesce((post ->> '$.copy_history[0].id') || (post ->> '$.copy_history[0].from_id'), '') END
           AS repost_post_id_from,
       coalesce((post ->> '$.likes.count')::DOUBLE, 0) AS likes_count,
       coalesce((post ->> '$.views.count')::DOUBLE, 0) AS views_count,
       coalesce((post ->> '$.reposts.count')::DOUBLE, 0) AS reposts_count, coalesce(links, '') AS links
FROM page_posts LEFT JOIN lists USING (request_id, item_index, is_original)
"""

POSTS_DATABASE_LOAD = """
SELECT * REPLACE (CASE WHEN isfinite(likes_count) THEN likes_count END AS likes_count,
                  CASE WHEN isfinite(views_count) THEN views_count END AS views_count,
                  CASE WHEN isfinite(reposts_count) THEN reposts_count END AS reposts_count)
FROM posts
"""

POSTS_APPEND_NUMBERED = f"""
WITH {WALLS_CTE}
SELECT (SELECT coalesce(max(id_increment), 0) FROM posts) + row_number() OVER (ORDER BY domain, pos) AS id_increment,
       domain, owner_id, id, date
FROM walls w WHERE NOT {is_stored("w")}
"""

POSTS_UPSERT = """
WITH old AS (SELECT id_increment, domain, owner_id, id, struct_pack(text, likes_count, views_count, reposts_count) AS v
             FROM posts),
new AS (SELECT domain, owner_id, id,
               {'text': coalesce(text, ''), 'likes_count': coalesce(likes.count, 0)::DOUBLE,
                'views_count': coalesce(views.count, 0)::DOUBLE,
                'reposts_count': coalesce(reposts.count, 0)::DOUBLE} AS v
        FROM wall_posts)
SELECT id_increment AS old_id_increment, coalesce(old.domain, new.domain) AS domain,
       coalesce(old.owner_id, new.owner_id) AS owner_id, coalesce(old.id, new.id) AS id,
       CASE WHEN id_increment IS NULL THEN 'inserted' WHEN new.id IS NULL THEN 'kept'
            WHEN old.v IS DISTINCT FROM new.v THEN 'updated' ELSE 'unchanged' END AS action,
       unnest(coalesce(new.v, old.v))
FROM old FULL JOIN new ON old.domain = new.domain AND old.id = new.id AND old.owner_id IS NOT DISTINCT FROM new.owner_id
"""

POSTS_COMPACT = """
SELECT *, count(*) OVER post AS n_copies, min(id_increment) OVER post AS first_id_increment
FROM posts
WINDOW post AS (PARTITION BY domain, owner_id, id, CASE WHEN id IS NULL THEN id_increment END)
QUALIFY id_increment = max(id_increment) OVER post
"""

POSTS_RELABEL = f"""
WITH {ACTIVE_GROUPS_CTE}
SELECT id_increment, domain, posts.target AS old_target, active.target AS new_target
FROM posts JOIN active USING (domain) WHERE active.target IS NOT NULL AND active.target IS DISTINCT FROM posts.target
"""

ATTACHMENTS_DECODE = f"""
WITH lists AS (FROM {photo_list_subquery("posts")})
SELECT id_increment, att_index::INT AS att_index, 'ok' AS state, (photo ->> 'id')::BIGINT AS id,
       (photo ->> 'date')::BIGINT AS date, photo ->> 'link' AS link, photo ->> 'path' AS path
FROM (SELECT id_increment, unnest(photos) AS photo, generate_subscripts(photos, 1) - 1 AS att_index FROM lists)
UNION ALL
SELECT id_increment, -1,
       CASE WHEN coalesce(attachments, '') = '' THEN 'absent' WHEN photos IS NULL THEN 'unreadable' ELSE 'empty' END,
       NULL, NULL, NULL, NULL
FROM lists WHERE coalesce(len(photos), 0) = 0
"""

ATTACHMENTS_MIGRATE = f"""
WITH lists AS (
    SELECT *, [from_json(p, '{{"id": "BIGINT", "date": "BIGINT", "link": "VARCHAR"}}')
               FOR p IN photos IF (p ->> 'id')::BIGINT <> 0] AS kept
    FROM {photo_list_subquery("posts")}),
repaired AS (
    SELECT *, [{{'id': p.id, 'date': nullif(p.date, p.id), 'link': p.link,
                 'path': target || '_2/img_' || p.id || '.jpg'}}
               FOR p IN kept] AS fixed
    FROM lists)
SELECT id_increment,
       CASE WHEN photos IS NOT NULL THEN 'rewritten'
            WHEN attachments <> '' THEN 'unreadable' ELSE 'absent' END AS state,
       CASE WHEN photos IS NULL THEN attachments ELSE to_json(fixed)::VARCHAR END AS attachments,
       coalesce(len(kept), 0)::INT AS n_photos, coalesce(len(photos) - len(kept), 0)::INT AS n_dropped,
       coalesce(len([p FOR p IN kept IF p.date = p.id]), 0)::INT AS n_dates_cleared,
       coalesce(array_to_string([p.path FOR p IN fixed], ' '), '') AS paths
FROM repaired
"""

DATABASE_WRITE_BACK = f"""
SELECT merged.*, coalesce(n_posts, 0) AS n_posts, last_id_increment
FROM ({CURSOR_MERGE}) merged
LEFT JOIN (SELECT domain, count(*) AS n_posts, max(id_increment) AS last_id_increment FROM posts GROUP BY domain)
    USING (domain)
"""
