-- The distinct routes that are switched on.
SELECT DISTINCT * FROM routes WHERE channel IN ('slack', 'discord') AND url <> ''
