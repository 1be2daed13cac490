-- uses: play_items
WITH objects AS (
    SELECT * FROM play_items WHERE json_type(item) = 'OBJECT'
), outer_fields AS (
    SELECT object_key, item_pos, run_at, unnest(map_entries(item::MAP(VARCHAR, JSON))) AS field
    FROM objects
), inner_fields AS (
    SELECT *, unnest(map_entries(field.value::MAP(VARCHAR, JSON))) AS part
    FROM outer_fields
    WHERE json_type(field.value) = 'OBJECT'
), paths AS (
    SELECT object_key, item_pos, run_at, field.key AS path, json_type(field.value) AS kind
    FROM outer_fields
    UNION ALL
    SELECT object_key, item_pos, run_at, field.key || '.' || part.key, json_type(part.value)
    FROM inner_fields
)
SELECT path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(kind), 'null') END AS json_type,
       count(DISTINCT (object_key, item_pos)) AS items,
       count(DISTINCT (object_key, item_pos)) / (SELECT count(*) FROM objects) AS share,
       min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM paths
GROUP BY 1, 2
