WITH documents AS (
    SELECT DISTINCT line_id, if(json_valid(payload), payload, NULL) AS doc
    FROM scoring_lines
    WHERE contains(file_name, 'requests')
), instances AS (
    SELECT line_id, generate_subscripts(items, 1)::INTEGER AS instance_no, unnest(items) AS item
    FROM (SELECT line_id, json_extract(doc, '$.instances[*]') AS items FROM documents)
), located AS (
    SELECT
        *,
        json_array_length(item)::INTEGER AS n_listed,
        item ->> if(n_listed = 13, '$[0]', '$.account_id') AS identifier,
        list_transform(range(12), lambda place: item -> CASE
            WHEN n_listed IN (12, 13) THEN format('$[{}]', place + n_listed - 12)
            ELSE format(
                '$.f_f_{}__rolling_{}_10_days_{}',
                ['daily_amount_inflow', 'daily_amount_outflow', 'end_of_day_balance'][place // 4 + 1],
                ['mean', 'std'][place // 2 % 2 + 1],
                ['max', 'skew'][place % 2 + 1]
            )
        END) AS raw,
        list_transform(raw, lambda x: CASE
            WHEN regexp_full_match(x ->> '$', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(x ->> '$' AS DOUBLE))
            THEN try_cast(x ->> '$' AS DOUBLE)
        END) AS numbers
    FROM instances
)
SELECT
    line_id,
    instance_no,
    list_count(numbers) + len(list_filter(raw, lambda x: json_type(x) = 'NULL')) = 12 AS is_valid,
    CASE WHEN is_valid AND regexp_full_match(identifier, '[0-9]+')
        THEN try_cast(identifier AS BIGINT)
    END AS account_id,
    if(is_valid, numbers, NULL) AS features
FROM located
