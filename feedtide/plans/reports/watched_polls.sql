SELECT * FROM polls SEMI JOIN ${watched_series} USING (feed, scope)
