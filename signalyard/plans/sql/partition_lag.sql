-- Per topic partition: resume offset, end of the topic and the difference.
WITH resume AS (
    SELECT p."partition", coalesce(max(s."offset") + 1, 0) AS next_offset
    FROM (SELECT DISTINCT "partition" FROM health_messages) p
    LEFT JOIN event_store s USING ("partition")
    GROUP BY p."partition"
), ends AS (
    SELECT "partition", max("offset") + 1 AS end_offset FROM health_messages GROUP BY "partition"
)
SELECT "partition", next_offset, end_offset, end_offset - next_offset AS lag
FROM resume JOIN ends USING ("partition")
