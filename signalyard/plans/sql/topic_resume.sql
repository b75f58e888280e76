-- Topic messages at or after each partition's resume offset, one per position.
WITH resume AS (
    SELECT p."partition", coalesce(max(s."offset") + 1, 0) AS next_offset
    FROM (SELECT DISTINCT "partition" FROM health_messages) p
    LEFT JOIN event_store s USING ("partition")
    GROUP BY p."partition"
)
SELECT DISTINCT m."partition", m."offset", make_timestamp(epoch_us(m."timestamp")) AS "timestamp", m.key, m.value
FROM health_messages m JOIN resume r USING ("partition")
WHERE m."offset" >= r.next_offset
