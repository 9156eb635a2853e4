-- The table that each successful query filled, if any, and the tables that it read.
WITH parsed AS (
    SELECT
        *,
        string_split(pattern, ' ') AS words,
        [i FOR i IN range(2, len(words) + 1) IF words[i] SIMILAR TO '\w+\.\w+\.\w+'] AS places,
        [words[i] FOR i IN places IF words[i - 1] IN ('into', 'table')] AS outputs,
        [words[i] FOR i IN places IF words[i - 1] IN ('from', 'join', 'using')] AS inputs
    FROM distinct_history
    JOIN query_patterns USING (account_locator, query_id)
    WHERE execution_status = 'SUCCESS'
)
SELECT
    account_locator,
    query_id,
    start_time,
    if(query_type IN ('INSERT', 'MERGE', 'CREATE_TABLE_AS_SELECT'), outputs[1], NULL) AS table_name,
    inputs
FROM parsed
