WITH lines AS (
    SELECT user_id, status, unnest(parts) AS line, unnest(range(1, len(parts) + 1))::INT AS line_no
    FROM (SELECT *, string_split_regex(content, '\r?\n') AS parts FROM status_files)
), split_lines AS (
    SELECT *, [CASE WHEN field LIKE '"%",' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
               FOR field IN regexp_extract_all(line || ',', '"(?:[^"]|"")*",|[^,]*,')] AS fields
    FROM lines WHERE line_no > 1 AND trim(line, ' ') <> ''
), typed AS (
    SELECT *, [nullif(regexp_extract(field, '^ *([0-9]{1,18}) *$', 1), '')::BIGINT FOR field IN fields] AS numbers
    FROM split_lines
)
SELECT user_id, status, line_no, numbers[1] AS game_id, nullif(fields[2], '') AS name,
       numbers[3] AS playtime_2weeks, numbers[4] AS playtime_forever, nullif(fields[5], '') AS icon_url,
       numbers[1] IS NOT NULL AS valid
FROM typed
