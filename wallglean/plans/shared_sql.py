"""CTEs and SQL fragments shared by the DuckDB queries."""

ACTIVE_GROUPS_CTE = """
active AS (
    SELECT domain, min(type) AS target, greatest(coalesce(min(saved_offset), 0), 0) AS start,
           min(last_post_timestamp) AS cursor_time, start > 0 AND cursor_time IS NOT NULL AS started
    FROM wall_groups WHERE allow GROUP BY domain)"""

WALLS_CTE = """
walls AS (
    SELECT *, copy_history[1] AS original,
           row_number() OVER (PARTITION BY domain ORDER BY coalesce(is_pinned, false) DESC, id DESC) - 1 AS pos
    FROM wall_posts)"""

PAGES_CTE = """
pages AS (
    SELECT *, CASE WHEN json_type(doc, '$.response.items') = 'ARRAY' THEN doc -> '$.response.items[*]' END AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM wall_pages)),
items AS (
    SELECT request_id, domain, page_offset, fetched_at, unnest(items) AS post,
           generate_subscripts(items, 1) - 1 AS item_index
    FROM pages)"""

# Posts from the active groups' pages plus their reposted originals, each as JSON in the `post` column.
PAGE_POSTS_CTE = f"""{ACTIVE_GROUPS_CTE}, {PAGES_CTE},
page_posts AS (
    SELECT request_id, item_index, false AS is_original, domain, target, fetched_at, post
    FROM items JOIN active USING (domain)
    UNION ALL
    SELECT request_id, item_index, true, domain, target, fetched_at, post -> '$.copy_history[0]'
    FROM items JOIN active USING (domain) WHERE json_type(post, '$.copy_history[0]') = 'OBJECT')"""

LATEST_POSTS_CTE = """
latest_posts AS (
    SELECT * FROM posts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain, owner_id, id ORDER BY id_increment DESC) = 1)"""

# `records` keeps duplicates; `events` is deduplicated by topic, partition and offset.
EVENTS_CTE = """
records AS (
    SELECT *, value IS NULL OR value = 'null'::BLOB AS is_tombstone, doc ->> '$.payload.op' AS op,
           coalesce(json_type(doc, '$.schema') = 'OBJECT' AND json_type(doc, '$.payload') = 'OBJECT', false)
               AS is_event,
           CASE WHEN json_type(doc, '$.payload.before') = 'OBJECT' THEN doc -> '$.payload.before' END AS before,
           CASE WHEN json_type(doc, '$.payload.after') = 'OBJECT' THEN doc -> '$.payload.after' END AS after,
           (doc ->> '$.payload.source.lsn')::BIGINT AS lsn, (doc ->> '$.payload.source.ts_ms')::BIGINT AS commit_ms
    FROM (
        SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS doc,
               CASE WHEN json_valid(decode(key)) THEN decode(key)::JSON END AS key_doc
        FROM change_records)),
events AS (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM records WHERE is_event)"""

ROW_CHANGES_CTE = f"""{EVENTS_CTE},
row_changes AS (
    SELECT *, (CASE WHEN op = 'd' THEN before ELSE after END ->> 'id_increment')::BIGINT AS row_id
    FROM events WHERE topic = 'dbserver1.public.posts' AND op IN ('c', 'r', 'u', 'd') AND row_id IS NOT NULL),
last_changes AS (
    SELECT * FROM row_changes
    QUALIFY row_number() OVER (PARTITION BY row_id
                               ORDER BY lsn DESC NULLS LAST, log_partition DESC, log_offset DESC) = 1)"""

SAFE_TARGET_PREDICATE = (
    r"coalesce(target <> '' AND NOT regexp_matches(target, '/|\\|\.\.'), false)"
)

_POST_COLUMN_TYPES = {
    "id_increment": "BIGINT",
    **dict.fromkeys(["target", "domain"], "VARCHAR"),
    **dict.fromkeys(["id", "from_id", "owner_id", "date"], "BIGINT"),
    **dict.fromkeys(
        ["marked_as_ads", "is_favorite", "post_type", "text", "attachments"], "VARCHAR"
    ),
    **dict.fromkeys(["post_source", "repost_post_id_from"], "VARCHAR"),
    **dict.fromkeys(["likes_count", "views_count", "reposts_count"], "DOUBLE"),
}


def post_columns_sql(row_image: str) -> str:
    """Build a select list that extracts the posts table columns from a JSON row image."""
    return ", ".join(
        f"({row_image} ->> '{name}')::{dtype} AS {name}"
        for name, dtype in _POST_COLUMN_TYPES.items()
    )


def is_stored(alias: str) -> str:
    """Build a predicate that checks whether the post key of row `alias` exists in the posts table."""
    return f"""EXISTS (
        SELECT 1 FROM posts p
        WHERE p.domain = {alias}.domain AND p.id = {alias}.id AND p.owner_id IS NOT DISTINCT FROM {alias}.owner_id)"""


def is_valid_jpeg_sql(content_col: str) -> str:
    return f"(starts_with(hex({content_col}), 'FFD8FF') AND ends_with(hex({content_col}), 'FFD9'))"


def photo_list_subquery(source: str) -> str:
    """Build a subquery adding `photos` to `source`: the JSON objects in `attachments`, or null if parsing fails."""
    return rf"""(
        SELECT * EXCLUDE (strict, elements),
               CASE WHEN len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
                    THEN elements END AS photos
        FROM (
            SELECT *, CASE WHEN json_valid(strict) AND starts_with(trim(strict), '[')
                           THEN strict::JSON -> '$[*]' END AS elements
            FROM (SELECT *, regexp_replace(attachments, $$'([^']*)'|"((?:[^"\\]|\\.)*)"$$, '"\1\2"', 'g') AS strict
                  FROM {source})))"""


def manifest_subquery(source: str) -> str:
    """Build a subquery of manifest rows, with `att_index`, from a `source` that has the posts table schema."""
    return f"""(
        SELECT id_increment, att_index::INT AS att_index, target, domain, date AS timestamp,
               (photo ->> 'id')::BIGINT AS id, photo ->> 'link' AS link
        FROM (SELECT *, unnest(photos) AS photo, generate_subscripts(photos, 1) - 1 AS att_index
              FROM {photo_list_subquery(source)})
        WHERE (photo ->> 'id')::BIGINT <> 0)"""


INSERTED_MANIFEST_CTE = f"""{EVENTS_CTE},
inserted AS (SELECT {post_columns_sql("after")}
             FROM records WHERE is_event AND topic = 'dbserver1.public.posts' AND op = 'c'),
manifest AS (SELECT * EXCLUDE (att_index) FROM {manifest_subquery("inserted")})"""


def build_photo_ctes(source: str, keys: str) -> str:
    """Build the `photo_attachments`, `sizes`, `nearest` and `kept` CTEs from the JSON `post` column of `source`."""
    return f"""
photo_attachments AS (
    SELECT {keys}, att_index::INT AS att_index, (attachment ->> '$.photo.id')::BIGINT AS photo_id,
           (attachment ->> '$.photo.date')::BIGINT AS photo_date, attachment -> '$.photo.sizes[*]' AS size_list
    FROM (SELECT *, unnest(post -> '$.attachments[*]') AS attachment,
                 generate_subscripts(post -> '$.attachments[*]', 1) - 1 AS att_index FROM {source})
    WHERE (attachment ->> 'type') = 'photo'),
sizes AS (
    SELECT * EXCLUDE (size, size_list), size ->> 'url' AS link,
           greatest((size ->> 'height')::INT, (size ->> 'width')::INT) AS edge
    FROM (SELECT *, unnest(size_list) AS size, generate_subscripts(size_list, 1) AS size_no FROM photo_attachments)),
nearest AS (
    SELECT * FROM sizes WHERE edge > 0 AND edge < 1208
    QUALIFY row_number() OVER (PARTITION BY {keys}, att_index ORDER BY abs(edge - 604), size_no) = 1),
kept AS (SELECT * FROM nearest WHERE photo_id IS NOT NULL AND link <> '')"""


def downloads(body_predicate: str = "octet_length(body) > 0") -> str:
    """Build the `downloads` CTE: the first successful response body for each link within three attempts."""
    return f"""
downloads AS (
    SELECT link, arg_min(body, attempt) AS body FROM image_responses
    WHERE attempt <= 3 AND status = 200 AND {body_predicate} GROUP BY link)"""


def files_of(manifest: str, order_by: str = "id_increment DESC NULLS LAST") -> str:
    """Build the `files` CTE: `manifest` joined to `downloads`, deduplicated to one stored file per label and photo."""
    return f"""
files AS (
    SELECT *, target || '_2/img_' || id || '.jpg' AS path, octet_length(body) AS n_bytes, md5(body) AS md5
    FROM {manifest} JOIN downloads USING (link) WHERE {SAFE_TARGET_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY target, id ORDER BY {order_by}, link DESC) = 1)"""
