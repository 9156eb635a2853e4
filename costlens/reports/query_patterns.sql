-- Each statement cut into strings, comments and other text, then masked and joined again.
WITH stripped AS (
    SELECT
        account_locator,
        query_id,
        array_to_string([
            CASE
                WHEN token[1] = '''' THEN '?'
                WHEN token[1:2] IN ('--', '/*') THEN ' '
                ELSE translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            END
            FOR token IN regexp_extract_all(
                query_text, $$(?s)'(?:[^']|'')*'?|--[^\n]*|/\*.*?(?:\*/|\z)|[^'/-]+|.$$
            )
        ], '') AS text
    FROM distinct_history
)
SELECT
    account_locator,
    query_id,
    text
        .regexp_replace('(^|[^a-z0-9_.])[0-9][a-z0-9_.]*', '\1?', 'g')
        .regexp_replace('[ \t\n\v\f\r]+', ' ', 'g')
        .trim(' ')
        .regexp_replace('\?( *, *\?)+', '?', 'g') AS pattern
FROM stripped
