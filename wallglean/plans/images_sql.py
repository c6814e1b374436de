"""DuckDB SQL reference queries for `plans.images`."""

from wallglean.plans.shared_sql import (
    PAGE_POSTS_CTE,
    SAFE_TARGET_PREDICATE,
    downloads,
    files_of,
    is_valid_jpeg_sql,
    manifest_subquery,
    build_photo_ctes,
)

DISTINCT_IMAGES = f"""
SELECT target, id, id_increment, link, count(*) OVER image AS n_rows, count(DISTINCT link) OVER image AS n_links,
       CASE WHEN {SAFE_TARGET_PREDICATE} THEN target || '_2/img_' || id || '.jpg' END AS path,
       CASE WHEN {SAFE_TARGET_PREDICATE} THEN target || '/img_' || id || '.jpg' END AS single_mode_path
FROM manifest_rows WINDOW image AS (PARTITION BY target, id)
QUALIFY row_number() OVER (PARTITION BY target, id ORDER BY id_increment DESC, link DESC NULLS LAST) = 1
"""

MANIFEST_COMPACT = """
SELECT id_increment, target, domain, timestamp, id, link, count(*) AS n_copies, count(DISTINCT written_at) AS n_writes,
       min(batch_id) AS first_batch_id, min(written_at) AS first_written_at
FROM manifest_rows GROUP BY ALL
"""

MANIFEST_RECONCILE = f"""
WITH expected AS (SELECT id_increment, id, max(target) AS target, max(link) AS link
                  FROM {manifest_subquery("posts")} GROUP BY ALL),
queued AS (SELECT id_increment, id, max(target) AS target, max(link) AS link FROM manifest_rows GROUP BY ALL)
SELECT id_increment, id,
       CASE WHEN q.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'orphan'
            WHEN e.target IS DISTINCT FROM q.target THEN 'label_differs'
            WHEN e.link IS DISTINCT FROM q.link THEN 'link_differs' END AS problem,
       e.target AS expected_target, e.link AS expected_link, q.target AS queued_target, q.link AS queued_link
FROM expected e FULL JOIN queued q USING (id_increment, id) WHERE problem IS NOT NULL
"""

IMAGE_FETCH_STORE = f"""
WITH {downloads()}, {files_of("manifest_rows")}
SELECT target, id,
       CASE WHEN NOT {SAFE_TARGET_PREDICATE} THEN 'rejected' WHEN path IS NULL THEN 'failed' ELSE 'stored' END AS status,
       link, path, n_bytes, md5
FROM (SELECT DISTINCT target, id FROM manifest_rows) LEFT JOIN files USING (target, id)
"""

IMAGE_FETCH_RESUME = f"""
WITH {downloads(is_valid_jpeg_sql("body"))}, {files_of("manifest_rows")},
wanted AS (SELECT DISTINCT target, id, target || '_2/img_' || id || '.jpg' AS path
           FROM manifest_rows WHERE {SAFE_TARGET_PREDICATE})
SELECT wanted.target, wanted.id, path,
       CASE WHEN {is_valid_jpeg_sql("content")} THEN 'skipped' WHEN body IS NULL THEN 'failed'
            WHEN content IS NULL THEN 'fetched' ELSE 'repaired' END AS action,
       CASE WHEN action = 'skipped' THEN md5(content) ELSE md5(body) END AS md5
FROM wanted LEFT JOIN image_files USING (path) LEFT JOIN files USING (path)
"""

_PARSED_FILES_CTE = r"""
named_files AS (
    SELECT *, regexp_full_match(path, '[^/]+/img_[0-9]{1,18}\.jpg') AS well_named, string_split(path, '/')[1] AS folder,
           CASE WHEN NOT well_named THEN 'stray' WHEN ends_with(folder, '_2') THEN 'main' ELSE 'single' END AS layout,
           CASE layout WHEN 'main' THEN folder[:-3] WHEN 'single' THEN folder END AS target,
           CASE WHEN well_named THEN string_split(path, '/')[2][5:-5]::BIGINT END AS id
    FROM image_files)"""

IMAGE_STORE_AUDIT = f"""
WITH {_PARSED_FILES_CTE}
SELECT path, layout, target, id,
       CASE WHEN octet_length(content) = 0 THEN 'empty' WHEN {is_valid_jpeg_sql("content")} THEN 'sound'
            WHEN starts_with(hex(content), 'FFD8FF') THEN 'cut_off' WHEN starts_with(hex(content), '3C') THEN 'markup'
            ELSE 'other' END AS verdict,
       octet_length(content) AS n_bytes,
       EXISTS (SELECT 1 FROM manifest_rows m WHERE m.target = f.target AND m.id = f.id) AS queued
FROM named_files f
"""

IMAGE_STORE_MERGE_LAYOUTS = f"""
WITH {_PARSED_FILES_CTE}
SELECT target, id, target || '_2/img_' || id || '.jpg' AS path, f.path AS source_path,
       count(*) OVER (PARTITION BY target, id) AS n_sources, md5(content) AS md5
FROM named_files f WHERE {is_valid_jpeg_sql("content")} AND {SAFE_TARGET_PREDICATE}
QUALIFY row_number() OVER (PARTITION BY target, id ORDER BY modified_at DESC, f.path DESC) = 1
"""

IMAGE_CATALOG = f"""
WITH queued AS (
    SELECT target, id, count(DISTINCT id_increment) AS n_posts, count(DISTINCT domain) AS n_domains,
           max(id_increment) AS id_increment
    FROM manifest_rows GROUP BY target, id)
SELECT path, q.target, q.id, octet_length(content) AS n_bytes, md5(content) AS md5, n_posts, n_domains, id_increment,
       p.id AS post_id, p.date AS post_date, p.text, p.likes_count
FROM image_files JOIN queued q ON path = q.target || '_2/img_' || q.id || '.jpg' LEFT JOIN posts p USING (id_increment)
WHERE {is_valid_jpeg_sql("content")}
"""

_PAGE_PHOTOS_CTE = f"""{PAGE_POSTS_CTE}, {build_photo_ctes("page_posts", "request_id, item_index, is_original, domain, target")}"""

WALL_INGEST_SINGLE_MODE = f"""
WITH {_PAGE_PHOTOS_CTE}, {downloads()}
SELECT request_id, item_index::INT AS item_index, is_original, att_index, target, photo_id, link,
       CASE WHEN body IS NOT NULL THEN target || '/img_' || photo_id || '.jpg' END AS path,
       octet_length(body) AS n_bytes,
       bool_and(body IS NOT NULL) OVER (PARTITION BY request_id) AS page_stored
FROM kept LEFT JOIN downloads USING (link) WHERE {SAFE_TARGET_PREDICATE}
"""

WALL_TO_IMAGE_DATASET = f"""
WITH {_PAGE_PHOTOS_CTE}, {downloads()}, manifest AS (SELECT *, photo_id AS id FROM kept WHERE photo_id <> 0),
{files_of("manifest", "request_id DESC, item_index DESC, is_original")}
SELECT target, id, domain, link, path, md5 FROM files
"""
