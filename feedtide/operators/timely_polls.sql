-- The successful polls that no newer one has overtaken.
SELECT * FROM polls p
WHERE ok AND NOT EXISTS (
    SELECT 1 FROM polls newer
    WHERE newer.ok AND newer.feed = p.feed AND newer.scope = p.scope
        AND newer.poll_id > p.poll_id AND newer.landed_at < p.landed_at
)
