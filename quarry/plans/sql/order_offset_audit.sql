-- Offset ranges per topic partition, with the number of missing offsets.
SELECT topic, log_partition, min(log_offset) AS from_offset, max(log_offset) + 1 AS until_offset,
       count(DISTINCT log_offset) AS records,
       max(log_offset) + 1 - min(log_offset) - count(DISTINCT log_offset) AS gaps
FROM order_messages GROUP BY topic, log_partition
