-- Next offset per topic partition: highest stored offset + 1, or 0.
SELECT p."partition", coalesce(max(s."offset") + 1, 0) AS next_offset
FROM (SELECT DISTINCT "partition" FROM health_messages) p
LEFT JOIN event_store s USING ("partition")
GROUP BY p."partition"
