-- The array elements of the complete landed polls.
SELECT feed, scope, poll_id, page, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
FROM (SELECT *, json_extract(document, '$[*]') AS items FROM ${complete_pages})
