-- The cells that hold something and do not parse.
-- Uses: parsed_reports
WITH numeric_cells AS (
    SELECT report_id, station, unnest(cells) AS cell, unnest(numbers) AS number,
           unnest(['lon', 'lat', 'tmpf', 'dwpf', 'relh', 'drct', 'sknt', 'p01i', 'alti', 'vsby',
                   'gust', 'skyl1', 'skyl2', 'skyl3', 'feel']) AS column_name
    FROM parsed_reports
), failures AS (
    SELECT report_id, column_name, cell, 'bad_number' AS reason, station
    FROM numeric_cells
    WHERE cell NOT IN ('', 'M') AND number IS NULL
    UNION ALL
    SELECT report_id, 'valid', valid, 'bad_time', station
    FROM parsed_reports
    WHERE valid <> '' AND parsed_time IS NULL
)
SELECT *, count(*) AS n_copies FROM failures GROUP BY ALL
