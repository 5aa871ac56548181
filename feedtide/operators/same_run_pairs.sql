-- The pairs that a live monitor compares if every collector start takes a new baseline.
SELECT * FROM ${live_pairs} WHERE run_id = prev_run_id
