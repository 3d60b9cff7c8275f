-- Every timed line delivered exactly once by the line source.
SELECT line_id, channel, line FROM timed_lines
