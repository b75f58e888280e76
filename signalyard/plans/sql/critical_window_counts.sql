-- Critical events per source and 5 s tumbling window of arrival time.
WITH decoded AS (
    WITH m AS (
        SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM health_messages
    ), t AS (
        SELECT *, try(decode(value)) AS txt FROM m
    ), j AS (
        SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM t
    ), k AS (
        SELECT *,
               json_type(obj, '$.id') AS k_id, json_type(obj, '$.ts') AS k_ts,
               json_type(obj, '$.source') AS k_source, json_type(obj, '$.client') AS k_client,
               json_type(obj, '$.health') AS k_health
        FROM j
    ), r AS (
        SELECT *,
            CASE
                WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
                WHEN obj IS NULL THEN 'malformed'
                WHEN coalesce(k_id, 'NULL') = 'NULL' OR coalesce(k_ts, 'NULL') = 'NULL'
                  OR coalesce(k_source, 'NULL') = 'NULL' OR coalesce(k_client, 'NULL') = 'NULL'
                  OR coalesce(k_health, 'NULL') = 'NULL' THEN 'missing'
                WHEN k_id NOT IN ('BIGINT', 'UBIGINT') OR k_ts NOT IN ('BIGINT', 'UBIGINT')
                  OR k_source <> 'VARCHAR' OR k_client <> 'VARCHAR'
                  OR k_health NOT IN ('BIGINT', 'UBIGINT') THEN 'type'
                WHEN CAST(json_extract(obj, '$.health') AS BIGINT) NOT IN (0, 1, 2) THEN 'domain'
            END AS reason
        FROM k
    )
    SELECT "partition", "offset", "timestamp", reason,
           CASE WHEN reason IS NULL THEN CAST(json_extract(obj, '$.id') AS BIGINT) END AS id,
           CASE WHEN reason IS NULL THEN epoch_ms(CAST(json_extract(obj, '$.ts') AS BIGINT)) END AS ts,
           CASE WHEN reason IS NULL THEN json_extract_string(obj, '$.source') END AS source,
           CASE WHEN reason IS NULL THEN json_extract_string(obj, '$.client') END AS client,
           CASE WHEN reason IS NULL THEN CAST(json_extract(obj, '$.health') AS INTEGER) END AS health
    FROM r
)
SELECT make_timestamp((epoch_ms("timestamp") // 5000 * 5000 + 5000) * 1000) AS window_end, source, count(*) AS n
FROM decoded WHERE reason IS NULL AND health = 2 GROUP BY ALL
