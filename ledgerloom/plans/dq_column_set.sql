-- Missing and extra normalised header names of each readable inbox sales file.
WITH f AS (
    SELECT file_name,
           list_transform(string_split(header, ','), lambda x: regexp_replace(lower(x), '[ -]', '_', 'g')) AS names
    FROM inbox_files
    WHERE starts_with(file_name, 'raw_sales') AND ends_with(file_name, '.csv') AND header IS NOT NULL
), e AS (
    SELECT ['transaction_id', 'transaction_date', 'customer_id', 'first_name', 'city', 'email', 'product_id',
            'product_name', 'product_category', 'price', 'quantity', 'load_timestamp'] AS expected
), d AS (
    SELECT file_name,
           array_to_string(list_sort(list_distinct(list_filter(expected, lambda x: NOT list_contains(names, x)))), ',') AS missing_columns,
           array_to_string(list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(expected, x)))), ',') AS extra_columns
    FROM f, e
)
SELECT file_name, missing_columns, extra_columns, missing_columns = '' AND extra_columns = '' AS success FROM d
