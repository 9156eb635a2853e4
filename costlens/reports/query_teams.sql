-- The team in each query's tag, if the tag is JSON with a top-level string of that name.
SELECT
    account_locator,
    query_id,
    if(json_type(tag, '$.team') = 'VARCHAR', nullif(lower(trim(tag ->> '$.team', ' ')), ''), NULL)
        AS team
FROM (SELECT *, if(json_valid(query_tag), query_tag, NULL) AS tag FROM distinct_history)
