-- Each header position of each readable inbox sales file, as written and normalised.
WITH f AS (
    SELECT file_name, string_split(header, ',') AS names FROM inbox_files
    WHERE starts_with(file_name, 'raw_sales') AND ends_with(file_name, '.csv') AND header IS NOT NULL
)
SELECT file_name, CAST(pos AS INTEGER) AS position, names[pos] AS raw_name,
       regexp_replace(lower(names[pos]), '[ -]', '_', 'g') AS name
FROM f, range(1, len(names) + 1) AS r(pos)
