-- Sales files of the inbox, chosen by name alone.
SELECT file_name, arrived_at, size_bytes
FROM inbox_files
WHERE starts_with(file_name, 'raw_sales') AND ends_with(file_name, '.csv')
