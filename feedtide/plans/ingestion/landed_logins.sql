-- The elements of the complete landed polls, read as accounts.
SELECT poll_id, feed, scope, item ->> '$.login' AS login, try_cast(item ->> '$.id' AS BIGINT) AS user_id
FROM ${page_elements}
