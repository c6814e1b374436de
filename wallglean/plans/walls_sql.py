"""DuckDB SQL equivalents of the queries in `plans.walls`."""

from wallglean.plans.shared_sql import (
    ACTIVE_GROUPS_CTE,
    PAGES_CTE,
    SAFE_TARGET_PREDICATE,
    WALLS_CTE,
    downloads,
    is_stored,
    build_photo_ctes,
)

ACTIVE_GROUPS = f"""
WITH {ACTIVE_GROUPS_CTE}
SELECT domain, target, start AS saved_offset, cursor_time AS last_post_timestamp FROM active
"""

STORE_BOOTSTRAP = """
SELECT domain, name, description, 0::BIGINT AS saved_offset, type, coalesce(allow, true) AS allow,
       NULL::BIGINT AS last_post_timestamp
FROM wall_groups
"""

CURSOR_MERGE = """
SELECT * REPLACE (
    coalesce((SELECT new_offset FROM cursor_updates u WHERE u.domain = g.domain AND new_offset IS NOT NULL
              ORDER BY update_id DESC LIMIT 1), saved_offset) AS saved_offset,
    coalesce((SELECT new_timestamp FROM cursor_updates u WHERE u.domain = g.domain AND new_timestamp IS NOT NULL
              ORDER BY update_id DESC LIMIT 1), last_post_timestamp) AS last_post_timestamp)
FROM wall_groups g
"""

RESPONSE_STATUS = f"""
WITH {PAGES_CTE}
SELECT request_id, domain,
       CASE WHEN body IS NULL THEN 'no_response' WHEN len(items) > 0 THEN 'items' WHEN len(items) = 0 THEN 'exhausted'
            WHEN contains(doc ->> '$.error.error_msg', 'access_token has expired') THEN 'token_expired'
            WHEN json_type(doc, '$.error') = 'OBJECT' THEN 'error' ELSE 'malformed' END AS status,
       coalesce(len(items), 0)::INT AS n_items, page_offset + n_items AS next_offset,
       CASE WHEN status IN ('token_expired', 'error') THEN doc ->> '$.error.error_msg' END AS error_msg
FROM pages
"""

WALL_SCAN = f"""
WITH {PAGES_CTE}
SELECT request_id, page_offset + item_index AS pos, domain, (post ->> 'id')::BIGINT AS id,
       (post ->> 'owner_id')::BIGINT AS owner_id, (post ->> 'date')::BIGINT AS date, post ->> 'text' AS text,
       coalesce(json_array_length(post, '$.attachments'), 0)::INT AS n_attachments,
       coalesce(json_array_length(post, '$.copy_history'), 0) > 0 AS is_repost
FROM items
"""

POST_NORMALISE = """
SELECT domain, id, from_id, owner_id, date, coalesce(marked_as_ads::VARCHAR, '') AS marked_as_ads,
       coalesce(is_favorite::VARCHAR, '') AS is_favorite, coalesce(post_type, '') AS post_type,
       coalesce(text, '') AS text, coalesce(post_source, '') AS post_source,
       coalesce(likes.count, 0)::DOUBLE AS likes_count, coalesce(views.count, 0)::DOUBLE AS views_count,
       coalesce(reposts.count, 0)::DOUBLE AS reposts_count,
       CASE WHEN date BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(date) END AS posted_at
FROM wall_posts
"""

REPOST_EXPAND = f"""
WITH {WALLS_CTE}
SELECT domain, id AS wall_id, false AS is_original, id, owner_id, date, coalesce(text, '') AS text,
       coalesce(original.id::VARCHAR || original.from_id::VARCHAR, '') AS repost_post_id_from
FROM walls
UNION ALL
SELECT domain, id, true, original.id, original.owner_id, original.date, coalesce(original.text, ''), ''
FROM walls WHERE original IS NOT NULL
"""

_WALL_PHOTOS = f"""
as_json AS (SELECT domain, id AS post_id, json_object('attachments', attachments) AS post FROM wall_posts),
{build_photo_ctes("as_json", "domain, post_id")}"""

BEST_IMAGE_SIZE = f"""
WITH {_WALL_PHOTOS}
SELECT domain, post_id, att_index, a.photo_id, edge, link
FROM photo_attachments a LEFT JOIN nearest USING (domain, post_id, att_index)
"""

BEST_IMAGE_SIZE_SEQUENTIAL = f"""
WITH {_WALL_PHOTOS},
picks AS (
    SELECT domain, post_id, att_index,
           list_reduce(list({{'edge': edge, 'link': link}} ORDER BY size_no),
                       lambda pick, size: CASE WHEN abs(size.edge::BIGINT - 604) < coalesce(pick.edge, 604)
                                               THEN size ELSE pick END,
                       {{'edge': NULL::INT, 'link': NULL::VARCHAR}}) AS pick
    FROM sizes GROUP BY domain, post_id, att_index)
SELECT domain, post_id, att_index, photo_id, pick.edge AS edge, pick.link AS link
FROM photo_attachments LEFT JOIN picks USING (domain, post_id, att_index)
"""

SIZE_POLICY_DIFFERENCES = f"""
SELECT domain, post_id, att_index, old.photo_id, old.edge AS old_edge, old.link AS old_link, new.edge AS new_edge,
       new.link AS new_link
FROM ({BEST_IMAGE_SIZE_SEQUENTIAL}) old JOIN ({BEST_IMAGE_SIZE}) new USING (domain, post_id, att_index)
WHERE old.link IS DISTINCT FROM new.link
"""

POST_PHOTO_LISTS = f"""
WITH {ACTIVE_GROUPS_CTE}, {_WALL_PHOTOS},
lists AS (
    SELECT domain, post_id AS id,
           list({{'id': photo_id, 'date': photo_date, 'link': link, 'path': target || '_2/img_' || photo_id || '.jpg'}}
                ORDER BY att_index) AS photos
    FROM kept JOIN active USING (domain) GROUP BY domain, post_id)
SELECT domain, id,
       CASE WHEN w.attachments IS NULL THEN 'absent' WHEN photos IS NULL THEN 'empty' ELSE 'photos' END AS state,
       coalesce(len(photos), 0)::INT AS n_photos,
       coalesce(array_to_string([p.id FOR p IN photos], ' '), '') AS photo_ids,
       coalesce(array_to_string([p.date FOR p IN photos], ' '), '') AS dates,
       coalesce(array_to_string([p.link FOR p IN photos], ' '), '') AS links,
       coalesce(array_to_string([p.path FOR p IN photos], ' '), '') AS paths,
       CASE state WHEN 'absent' THEN '' WHEN 'empty' THEN '[]' ELSE to_json(photos)::VARCHAR END AS attachments
FROM wall_posts w JOIN active USING (domain) LEFT JOIN lists USING (domain, id)
"""

LABEL_POSTS = """
SELECT domain, id, owner_id, date, type AS target FROM wall_posts JOIN wall_groups USING (domain) WHERE allow
"""

NEWER_THAN_CURSOR = f"""
WITH {ACTIVE_GROUPS_CTE}
SELECT domain, id, date, cursor_time FROM wall_posts JOIN active USING (domain)
WHERE cursor_time IS NULL OR cursor_time = 0 OR date > cursor_time
"""

_HEADS = f"""{ACTIVE_GROUPS_CTE}, {WALLS_CTE},
heads AS (
    SELECT domain, start, cursor_time, b.date > a.date AS looks_pinned, greatest(a.date, b.date) AS head_date
    FROM active JOIN walls a USING (domain) JOIN walls b USING (domain) WHERE started AND a.pos = 0 AND b.pos = 1)"""

WALL_HEAD = f"""
WITH {_HEADS}
SELECT domain, looks_pinned, CASE WHEN head_date > cursor_time THEN looks_pinned::INT ELSE -1 END AS start_offset,
       CASE WHEN head_date > cursor_time THEN head_date ELSE -1 END AS head_date
FROM heads
"""

NEW_POST_PREFIX = f"""
WITH {_HEADS},
walked AS (
    SELECT *, min(date) OVER (PARTITION BY domain ORDER BY pos) > cursor_time AS is_new,
           min(date) OVER (PARTITION BY domain) <= cursor_time AS reached_known
    FROM walls JOIN heads USING (domain) WHERE pos >= looks_pinned::INT)
SELECT domain, pos, id, date, reached_known, start + count(*) OVER (PARTITION BY domain) AS shifted_offset
FROM walked WHERE is_new
"""

BACKFILL_PAGE = f"""
WITH {ACTIVE_GROUPS_CTE}, {WALLS_CTE}
SELECT domain, pos, id, date, start + count(*) OVER (PARTITION BY domain) AS next_offset
FROM walls JOIN active USING (domain) WHERE pos BETWEEN start AND start + 4
"""

INITIAL_CURSOR = f"""
WITH {ACTIVE_GROUPS_CTE}, {WALLS_CTE}
SELECT domain, greatest(max(date), max(original.date)) AS last_post_timestamp, start + count(*) AS saved_offset
FROM walls JOIN active USING (domain) WHERE NOT started AND pos BETWEEN start AND start + 4 GROUP BY domain, start
"""

WALL_MISSING_RUNS = f"""
WITH {WALLS_CTE},
missing AS (
    SELECT *, pos - row_number() OVER (PARTITION BY domain ORDER BY pos) AS run
    FROM (SELECT *, max(pos) OVER (PARTITION BY domain) AS end_pos FROM walls) w WHERE NOT {is_stored("w")})
SELECT domain, min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS n_posts, min(date) AS oldest_date,
       max(date) AS newest_date,
       CASE WHEN first_pos = 0 AND last_pos = end_pos THEN 'whole' WHEN first_pos = 0 THEN 'head'
            WHEN last_pos = end_pos THEN 'tail' ELSE 'hole' END AS kind,
       (n_posts + 99) // 100 AS n_requests
FROM missing GROUP BY domain, run, end_pos
"""

_SYNC = f"""{ACTIVE_GROUPS_CTE}, {WALLS_CTE},
caught_up AS (
    SELECT walls.* FROM walls JOIN active USING (domain) WHERE started
    QUALIFY NOT bool_or(pos > 0 AND date < cursor_time) OVER (PARTITION BY domain ORDER BY pos)),
shifted AS (
    SELECT *, (SELECT count(*) FROM caught_up c WHERE c.domain = a.domain AND NOT {is_stored("c")}) AS new_posts
    FROM active a),
backfill AS (
    SELECT walls.* FROM walls JOIN shifted USING (domain)
    WHERE pos BETWEEN start + new_posts AND start + new_posts + 4)"""

WALL_SYNC_ROUND = f"""
WITH {_SYNC},
taken AS (FROM caught_up UNION ALL FROM backfill),
offers AS (
    SELECT domain, owner_id, id, pos, false AS is_original, date, text, likes.count AS likes FROM taken
    UNION ALL
    SELECT domain, original.owner_id, original.id, pos, true, original.date, original.text, original.likes.count
    FROM taken WHERE original.id IS NOT NULL)
SELECT domain, owner_id, id, target, pos, is_original, date, coalesce(text, '') AS text,
       coalesce(likes, 0)::DOUBLE AS likes_count
FROM offers o JOIN active USING (domain) WHERE NOT {is_stored("o")}
QUALIFY row_number() OVER (PARTITION BY domain, owner_id, id ORDER BY pos, is_original DESC) = 1
"""

WALL_SYNC_CURSORS = f"""
WITH {_SYNC}
SELECT domain, new_posts, coalesce(n, 0) AS backfilled, start + new_posts + backfilled AS saved_offset,
       CASE WHEN started THEN greatest(cursor_time, head_date) ELSE coalesce(newest, cursor_time) END
           AS last_post_timestamp
FROM shifted
LEFT JOIN (SELECT domain, max(date) AS head_date FROM walls WHERE pos <= 1 GROUP BY domain) USING (domain)
LEFT JOIN (SELECT domain, count(*) AS n, greatest(max(date), max(original.date)) AS newest
           FROM backfill GROUP BY domain) USING (domain)
"""

WALL_SYNC_SINGLE_MODE = f"""
WITH added AS ({WALL_SYNC_ROUND}), {WALLS_CTE}, {downloads()},
new_posts AS (
    SELECT domain, target, pos, is_original,
           json_object('attachments', CASE WHEN is_original THEN original.attachments ELSE attachments END) AS post
    FROM added JOIN walls USING (domain, pos) WHERE {SAFE_TARGET_PREDICATE}),
{build_photo_ctes("new_posts", "domain, target, pos, is_original")}
SELECT DISTINCT domain, photo_id, link, target,
       CASE WHEN body IS NOT NULL THEN target || '/img_' || photo_id || '.jpg' END AS path,
       bool_and(body IS NOT NULL) OVER (PARTITION BY domain) AS committed
FROM kept LEFT JOIN downloads USING (link)
"""


def _build_sync_round_ctes(round_no: int, post_predicate: str) -> str:
    """Build the CTEs for one sync round from the previous round's state: `cursors_<round_no>` and updated tables."""
    input_ctes = f"""WITH wall_groups AS (FROM groups_{round_no - 1}), posts AS (FROM posts_{round_no - 1}),
        wall_posts AS (FROM main.wall_posts WHERE {post_predicate})"""
    return f"""
cursors_{round_no} AS MATERIALIZED (
    {input_ctes} SELECT domain, {round_no}::BIGINT AS round_no, * EXCLUDE (domain) FROM ({WALL_SYNC_CURSORS})),
added_{round_no} AS MATERIALIZED ({input_ctes} SELECT {round_no} AS round_no, * FROM ({WALL_SYNC_ROUND})),
posts_{round_no} AS MATERIALIZED (FROM posts_{round_no - 1} UNION ALL SELECT domain, owner_id, id FROM added_{round_no}),
groups_{round_no} AS (SELECT *, true AS allow, '' AS type FROM cursors_{round_no})"""


WALL_FOLLOW_ROUNDS = f"""
WITH groups_0 AS (FROM main.wall_groups), posts_0 AS (SELECT domain, owner_id, id FROM main.posts),
{_build_sync_round_ctes(1, "date < 1703203200")}, {_build_sync_round_ctes(2, "date < 1703635200")}, {_build_sync_round_ctes(3, "true")}
SELECT domain, round_no, new_posts, backfilled, count(id) AS rows_added, saved_offset, last_post_timestamp
FROM (FROM cursors_1 UNION ALL FROM cursors_2 UNION ALL FROM cursors_3)
LEFT JOIN (FROM added_1 UNION ALL FROM added_2 UNION ALL FROM added_3) USING (domain, round_no)
GROUP BY ALL
"""

WALL_CURSOR_REWIND = f"""
WITH {_SYNC}
SELECT domain, count(*) AS n_skipped, start AS old_offset, min(pos) - new_posts AS saved_offset
FROM walls w JOIN shifted USING (domain) ANTI JOIN caught_up USING (domain, id)
WHERE pos < start + new_posts AND NOT {is_stored("w")} GROUP BY domain, start, new_posts
"""

WALL_BACKFILL_ROUNDS = f"""
WITH {ACTIVE_GROUPS_CTE}, {WALLS_CTE},
paged AS (SELECT *, pos // 100 + 1 AS round_no FROM walls SEMI JOIN active USING (domain)),
identities AS (
    SELECT domain, min(round_no) AS round_no
    FROM (SELECT domain, owner_id, id, round_no FROM paged
          UNION ALL SELECT domain, original.owner_id, original.id, round_no FROM paged WHERE original.id IS NOT NULL)
    GROUP BY domain, owner_id, id)
SELECT domain, round_no, posts_read, coalesce(rows_added, 0) AS rows_added,
       sum(posts_read) OVER (PARTITION BY domain ORDER BY round_no)::BIGINT AS saved_offset
FROM (SELECT domain, round_no, count(*) AS posts_read FROM paged GROUP BY ALL)
LEFT JOIN (SELECT domain, round_no, count(*) AS rows_added FROM identities GROUP BY ALL) USING (domain, round_no)
"""
