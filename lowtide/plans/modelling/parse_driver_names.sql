WITH named AS (
    SELECT run_id, generate_subscripts(drivers, 1)::INTEGER AS driver_no, unnest(drivers) AS driver
    FROM model_runs
), matched AS (
    SELECT
        *,
        list_transform(string_split(driver, '_ratio_'), lambda part: regexp_extract(
            part,
            '^f_f_(daily_amount_(?:in|out)?flow|end_of_day_balance|n_transactions)'
                || '__rolling_(mean|min|max|sum|std|median|skew|kurt)_([1-9][0-9]{0,3})'
                || '_days_(mean|min|max|sum|std|median|skew)$',
            ['base', 'statistic', 'n', 'aggregation']
        )) AS parts,
        len(parts) <= 2 AND parts[1].base <> '' AND parts[-1].base <> '' AS is_valid
    FROM named
), exploded AS (
    SELECT
        *,
        unnest(if(is_valid, if(len(parts) = 1, ['basic'], ['numerator', 'denominator']), ['invalid']))
            AS part_role,
        unnest(if(is_valid, parts, [])) AS part
    FROM matched
)
SELECT
    run_id,
    driver_no,
    part_role,
    driver,
    part.base AS feature_column,
    part.statistic AS rolling_statistic,
    part.n::INTEGER AS window_rows,
    part.aggregation
FROM exploded
