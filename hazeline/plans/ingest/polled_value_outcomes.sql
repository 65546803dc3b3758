-- How many polled values of each station met each fate.
SELECT station_id, outcome, count(*) AS entries, count(DISTINCT poll_id) AS polls FROM ${polled_values} GROUP BY ALL
