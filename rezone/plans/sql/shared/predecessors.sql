-- Each calendar period with its place in the calendar and the period before it.
SELECT period, row_number() OVER (ORDER BY period) AS election_no, lag(period) OVER (ORDER BY period) AS previous_period
FROM election_calendar
