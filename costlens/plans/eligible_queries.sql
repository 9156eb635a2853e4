-- Where and when each eligible query ran.
SELECT * FROM query_timing SEMI JOIN eligible_history USING (account_locator, query_id)
