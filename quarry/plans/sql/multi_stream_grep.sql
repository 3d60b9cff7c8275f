-- Lines and lines containing 'the' per one-second arrival batch over both channels.
SELECT make_timestamp(epoch_us(timezone('UTC', received_at)) // 1000000 * 1000000) AS batch_start,
       count(*) AS lines, CAST(count(*) FILTER (WHERE contains(line, 'the')) AS BIGINT) AS matches
FROM timed_lines WHERE channel IN (1, 2) GROUP BY 1
