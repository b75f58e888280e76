-- Maximal runs of offsets below each partition's highest stored offset that hold no row.
WITH o AS (
    SELECT DISTINCT "partition", "offset" FROM event_store
), p AS (
    SELECT "partition", "offset", coalesce(lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset"), -1) AS prev FROM o
)
SELECT "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
