-- One row per archived account and feature, with the feature's place in table order.
SELECT
    account_id,
    generate_subscripts(names, 1) AS place,
    unnest(names) AS feature_name,
    unnest(list_transform(numbers, lambda x: if(isfinite(x), x, NULL))) AS value
FROM (
    SELECT
        account_id,
        [*COLUMNS('^f_f_')] AS numbers,
        json_keys(to_json(struct_pack(*COLUMNS('^f_f_')))) AS names
    FROM feature_archive
)
