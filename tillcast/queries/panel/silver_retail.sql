-- One usable figure per forecast series and month.
SELECT * EXCLUDE (pulled_at) FROM ${panel_with_pull_times}
