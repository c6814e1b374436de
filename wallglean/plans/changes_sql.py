"""DuckDB SQL reference queries for `plans.changes`."""

from wallglean.plans.posts_sql import POSTS_DATABASE_LOAD
from wallglean.plans.shared_sql import (
    ACTIVE_GROUPS_CTE,
    EVENTS_CTE,
    INSERTED_MANIFEST_CTE,
    ROW_CHANGES_CTE,
    manifest_subquery,
    post_columns_sql,
    photo_list_subquery,
)

_SPARK_TYPE = """
    CASE wire_type WHEN 'int16' THEN 'smallint' WHEN 'int32' THEN 'int' WHEN 'int64' THEN 'bigint'
         WHEN 'float32' THEN 'float' WHEN 'float64' THEN 'double' WHEN 'double' THEN 'double'
         WHEN 'boolean' THEN 'boolean' WHEN 'datetime64[ns]' THEN 'timestamp' ELSE 'string' END"""

IMAGE_MANIFEST = f"WITH {INSERTED_MANIFEST_CTE} FROM manifest"

CDC_PUBLISH_POSTS = f"""
SELECT 'dbserver1.public.posts' AS topic, 'c' AS op,
       'id_increment:int64,target:string,domain:string,id:int64,from_id:int64,owner_id:int64,date:int64,'
       || 'marked_as_ads:string,is_favorite:string,post_type:string,text:string,attachments:string,post_source:string,'
       || 'repost_post_id_from:string,likes_count:double,views_count:double,reposts_count:double' AS wire_fields, *
FROM ({POSTS_DATABASE_LOAD})
"""

CDC_PUBLISH_REVISIONS = f"""
WITH {ACTIVE_GROUPS_CTE},
fates AS (
    SELECT id_increment, posts.target AS old_target, coalesce(active.target, posts.target) AS new_target,
           id IS NULL OR id_increment = max(id_increment) OVER (PARTITION BY domain, owner_id, id) AS is_kept
    FROM posts LEFT JOIN active USING (domain))
SELECT row_number() OVER (ORDER BY id_increment) AS log_offset, CASE WHEN is_kept THEN 'u' ELSE 'd' END AS op,
       id_increment, old_target, CASE WHEN is_kept THEN new_target END AS new_target
FROM fates WHERE NOT is_kept OR old_target IS DISTINCT FROM fates.new_target
"""

CDC_SPLIT = f"""
WITH {EVENTS_CTE}
SELECT topic, log_partition, log_offset, key_doc ->> 'schema' AS key_schema, key_doc ->> 'payload' AS key_payload,
       doc ->> 'schema' AS value_schema, doc ->> 'payload' AS value_payload,
       key_schema IS NOT NULL AS has_key_schema, key_payload IS NOT NULL AS has_key_payload,
       value_schema IS NOT NULL AS has_value_schema, value_payload IS NOT NULL AS has_value_payload,
       doc ->> '$.schema.name' AS schema_name, op
FROM records WHERE NOT is_tombstone
"""

CDC_TOPICS = f"""
WITH {EVENTS_CTE},
counted AS (SELECT topic, is_tombstone, CASE WHEN is_event THEN op END AS kind, count(*) AS copies
            FROM records GROUP BY topic, log_partition, log_offset, is_tombstone, kind)
SELECT topic, string_split(topic, '.')[3] AS table_name, starts_with(topic, 'dbserver1.public.') AS subscribed,
       topic = 'dbserver1.public.posts' AS wanted, sum(copies)::BIGINT AS n_rows, count(*) AS n_records,
       count(*) FILTER (is_tombstone) AS n_tombstones, count(*) FILTER (kind = 'c') AS n_creates,
       count(*) FILTER (kind = 'u') AS n_updates, count(*) FILTER (kind = 'd') AS n_deletes,
       count(*) FILTER (kind = 'r') AS n_reads,
       n_records - n_tombstones - n_creates - n_updates - n_deletes - n_reads AS n_other
FROM counted GROUP BY topic
"""

CDC_SCHEMAS = f"""
WITH RECURSIVE {EVENTS_CTE},
declared AS (
    SELECT topic, log_partition, log_offset, produced_at, side, field, field ->> 'field' AS field_path
    FROM (SELECT *, 'value' AS side, unnest(doc -> '$.schema.fields[*]') AS field FROM events
          UNION ALL SELECT *, 'key', unnest(key_doc -> '$.schema.fields[*]') FROM events)
    WHERE side = 'key' OR field_path NOT IN ('source', 'transaction')
    UNION ALL
    SELECT topic, log_partition, log_offset, produced_at, side, child, field_path || '.' || (child ->> 'field')
    FROM (SELECT *, unnest(field -> '$.fields[*]') AS child FROM declared WHERE (field ->> 'type') = 'struct'))
SELECT topic, side, field_path, wire_type, {_SPARK_TYPE} AS spark_type,
       count(DISTINCT (log_partition, log_offset)) AS n_events, min(produced_at) AS first_seen,
       max(produced_at) AS last_seen
FROM (SELECT *, field ->> 'type' AS wire_type FROM declared) WHERE wire_type IS DISTINCT FROM 'struct' GROUP BY ALL
"""

CDC_DECODE = f"""
WITH {EVENTS_CTE}
SELECT topic, log_partition, log_offset, side, op, (doc ->> '$.payload.ts_ms')::BIGINT AS ts_ms,
       {post_columns_sql("image")}, (image ->> 'comments_count')::INT AS comments_count
FROM (SELECT *, unnest(['before', 'after']) AS side, unnest([before, after]) AS image FROM events)
WHERE topic = 'dbserver1.public.posts' AND image IS NOT NULL
"""

CDC_DECODE_KEYED = f"""
WITH {EVENTS_CTE},
keyed AS (SELECT *, coalesce(key_doc -> '$.schema.fields[*]', []) AS fields FROM events)
SELECT topic, log_partition, log_offset, field_no::INT AS field_no, true AS has_key_schema,
       field ->> 'field' AS field_name, field ->> 'type' AS wire_type,
       CASE WHEN wire_type IN ('int16', 'int32', 'int64') THEN (key_doc -> 'payload' ->> field_name)::BIGINT END
           AS int_value,
       CASE WHEN wire_type = 'string' THEN key_doc -> 'payload' ->> field_name END AS text_value, op
FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) - 1 AS field_no FROM keyed)
UNION ALL
SELECT topic, log_partition, log_offset, 0, false, NULL, NULL, NULL,
       CASE WHEN json_type(key_doc, '$.payload') = 'VARCHAR' THEN key_doc ->> 'payload' END, op
FROM keyed WHERE len(fields) = 0
"""

CDC_ROUTE_TABLES = rf"""
WITH RECURSIVE {EVENTS_CTE},
routed AS (SELECT *, string_split(topic, '.')[3] AS table_name FROM events
           WHERE after IS NOT NULL AND regexp_full_match(topic, 'dbserver1\.public\.[A-Za-z0-9_]+')),
cells AS (
    SELECT table_name, field, NULL::VARCHAR AS column_name, after AS cell
    FROM (SELECT *, unnest(doc -> '$.schema.fields[*]') AS field FROM routed) WHERE (field ->> 'field') = 'after'
    UNION ALL
    SELECT table_name, child, concat_ws('.', column_name, child ->> 'field'),
           json_extract(cell, '$.' || (child ->> 'field'))
    FROM (SELECT *, unnest(field -> '$.fields[*]') AS child FROM cells)),
leaves AS (SELECT *, field ->> 'type' AS wire_type, cell ->> '$' AS text FROM cells WHERE wire_type <> 'struct')
SELECT table_name, column_name, arg_max({_SPARK_TYPE}, wire_type) AS spark_type,
       (SELECT count(*) FROM routed WHERE routed.table_name = leaves.table_name) AS n_rows, count(text) AS n_filled,
       max(CASE WHEN wire_type = 'float32' THEN text::FLOAT::DOUBLE
                WHEN regexp_full_match(wire_type, 'int(16|32|64)|float64|double') THEN text::DOUBLE END) AS max_number
FROM leaves GROUP BY table_name, column_name
"""

CDC_REJECTS = f"""
WITH {EVENTS_CTE},
candidates AS (SELECT DISTINCT ON (log_partition, log_offset) *, after ->> 'attachments' AS attachments
               FROM records WHERE topic = 'dbserver1.public.posts' AND NOT is_tombstone)
SELECT topic, log_partition, log_offset,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN json_type(doc, '$.schema') IS DISTINCT FROM 'OBJECT' THEN 'no_schema'
            WHEN json_type(doc, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
            WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op'
            WHEN (CASE WHEN op = 'd' THEN before ELSE after END) IS NULL THEN 'no_image'
            WHEN op = 'c' AND attachments <> '' AND photos IS NULL THEN 'bad_attachments' END AS reason,
       octet_length(value) AS n_bytes
FROM {photo_list_subquery("candidates")} WHERE reason IS NOT NULL
"""

CDC_APPLY_POSTS = f"""
WITH {ROW_CHANGES_CTE}
SELECT * FROM posts WHERE id_increment NOT IN (SELECT row_id FROM last_changes)
UNION ALL
SELECT {post_columns_sql("after")} FROM last_changes WHERE op <> 'd'
"""

CDC_POST_HISTORY = f"""
WITH {ROW_CHANGES_CTE},
commits AS (SELECT * FROM row_changes WHERE lsn IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY row_id, lsn ORDER BY log_partition DESC, log_offset DESC) = 1)
SELECT row_id AS id_increment, count(*) FILTER (op <> 'd') OVER life AS version_no, op, lsn AS from_lsn,
       lead(lsn) OVER life AS to_lsn, commit_ms AS from_ms, lead(commit_ms) OVER life AS to_ms,
       to_lsn IS NULL AS is_current, lead(op) OVER life AS ended_by, after ->> 'target' AS target,
       (after ->> 'likes_count')::DOUBLE AS likes_count, (after ->> 'views_count')::DOUBLE AS views_count
FROM commits WINDOW life AS (PARTITION BY row_id ORDER BY lsn) QUALIFY op <> 'd'
"""

CDC_CHANGED_COLUMNS = f"""
WITH {EVENTS_CTE},
fields AS (
    SELECT *, unnest(list_distinct(json_keys(before) || json_keys(after))) AS column_name FROM events
    WHERE topic = 'dbserver1.public.posts' AND op = 'u' AND before IS NOT NULL AND after IS NOT NULL)
SELECT log_partition, log_offset, column_name, (after ->> 'id_increment')::BIGINT AS id_increment,
       CASE WHEN json_type(before -> column_name) = 'VARCHAR' THEN before ->> column_name END AS old_text,
       CASE WHEN json_type(after -> column_name) = 'VARCHAR' THEN after ->> column_name END AS new_text,
       CASE WHEN old_text IS NULL THEN (before ->> column_name)::DOUBLE END AS old_number,
       CASE WHEN new_text IS NULL THEN (after ->> column_name)::DOUBLE END AS new_number
FROM fields WHERE old_text IS DISTINCT FROM new_text OR old_number IS DISTINCT FROM new_number
"""

CDC_MANIFEST_CURRENT = f"""
WITH {ROW_CHANGES_CTE}, alive AS (SELECT {post_columns_sql("after")} FROM last_changes WHERE op <> 'd')
FROM {manifest_subquery("alive")}
"""

CDC_SCHEMA_DRIFT = f"""
WITH {EVENTS_CTE},
declared AS (
    SELECT topic, produced_at, log_partition, log_offset,
           list_sort(list_distinct([{{'name': f ->> 'field', 'type': f ->> 'type'}}
                                    FOR f IN json_extract(field, '$.fields[*]')])) AS version
    FROM (SELECT *, unnest(doc -> '$.schema.fields[*]') AS field FROM events)
    WHERE (field ->> 'field') = 'after' AND (field ->> 'type') = 'struct'),
versions AS (
    SELECT topic, version, min(produced_at) AS first_seen,
           row_number() OVER (PARTITION BY topic ORDER BY min((produced_at, log_partition, log_offset)))::INT
               AS version_no
    FROM declared GROUP BY topic, version),
fields AS (SELECT topic, version_no, unnest(version, recursive := true) FROM versions)
SELECT topic, version_no, name AS field_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       old_type, new_type, first_seen
FROM (SELECT topic, version_no, name, type AS new_type FROM fields)
FULL JOIN (SELECT topic, version_no + 1 AS version_no, name, type AS old_type FROM fields)
    USING (topic, version_no, name)
JOIN versions USING (topic, version_no)
WHERE old_type IS DISTINCT FROM new_type
"""

CDC_OFFSET_GAPS = """
SELECT topic, log_partition, log_offset + 1 AS first_missing, lead(log_offset) OVER log - 1 AS last_missing,
       last_missing - first_missing + 1 AS n_missing, produced_at AS before_at, lead(produced_at) OVER log AS after_at
FROM (SELECT DISTINCT topic, log_partition, log_offset, produced_at FROM change_records)
WINDOW log AS (PARTITION BY topic, log_partition ORDER BY log_offset) QUALIFY n_missing > 0
"""

CDC_TRANSACTIONS = f"""
WITH {EVENTS_CTE},
sent AS (
    SELECT *, row_number() OVER (PARTITION BY tx_id, topic, lsn ORDER BY log_partition, log_offset) = 1 AS is_first
    FROM (SELECT *, (doc ->> '$.payload.source.txId')::BIGINT AS tx_id FROM events)
    WHERE tx_id IS NOT NULL AND lsn IS NOT NULL)
SELECT tx_id, count(*) FILTER (is_first) AS n_changes, count(*) FILTER (NOT is_first) AS n_resent,
       count(DISTINCT topic) AS n_topics, count(*) FILTER (is_first AND op = 'c') AS n_creates,
       count(*) FILTER (is_first AND op = 'u') AS n_updates, count(*) FILTER (is_first AND op = 'd') AS n_deletes,
       min(lsn) AS first_lsn, max(lsn) AS last_lsn, max(commit_ms) FILTER (is_first) AS commit_ms
FROM sent GROUP BY tx_id
"""

CDC_CURSOR_HISTORY = f"""
WITH {EVENTS_CTE},
commits AS (
    SELECT after ->> 'domain' AS domain, lsn, (after ->> 'offset')::BIGINT AS saved_offset,
           (after ->> 'last_post_timestamp')::BIGINT AS last_post_timestamp
    FROM events WHERE topic = 'dbserver1.public.groups' AND domain IS NOT NULL AND lsn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain, lsn ORDER BY log_partition DESC, log_offset DESC) = 1)
SELECT *, saved_offset - lag(saved_offset) OVER history AS offset_step,
       last_post_timestamp - lag(last_post_timestamp) OVER history AS timestamp_step,
       coalesce(least(offset_step, timestamp_step) < 0, false) AS went_back
FROM commits WINDOW history AS (PARTITION BY domain ORDER BY lsn)
"""

# Exact lag values behind the approximate quantiles in `approx_cdc_lag`.
SENDING_LAGS = f"""
WITH {EVENTS_CTE}
SELECT topic, timezone('UTC', produced_at)::DATE AS day, list((doc ->> '$.payload.ts_ms')::BIGINT - commit_ms) AS lags
FROM events WHERE (doc ->> '$.payload.ts_ms') IS NOT NULL AND commit_ms IS NOT NULL GROUP BY ALL
"""
