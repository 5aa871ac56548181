SELECT scope_a, scope_b, shared, shared / either AS jaccard
FROM ${audience_overlaps} WHERE shared >= 3 AND 5 * shared >= either
