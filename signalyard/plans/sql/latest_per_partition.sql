-- The stored row with the highest offset in each partition.
SELECT id, make_timestamp(epoch_us(ts)) AS ts, "partition", "offset", source, client, health
FROM event_store
QUALIFY row_number() OVER (PARTITION BY "partition" ORDER BY "offset" DESC) = 1
