-- Each raw report with its time, 15 numbers and 5 texts parsed; what does not parse is null.
WITH listed AS (
    SELECT *, [lon, lat, tmpf, dwpf, relh, drct, sknt, p01i, alti, vsby, gust,
               skyl1, skyl2, skyl3, feel] AS cells
    FROM raw_reports
)
SELECT report_id, station, valid, cells,
       CASE WHEN regexp_full_match(valid, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}(:[0-9]{2}){1,2}')
            THEN timezone('UTC', try_strptime(valid, ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']))
       END AS parsed_time,
       [CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(cell AS DOUBLE))
             THEN try_cast(cell AS DOUBLE) END
        FOR cell IN cells] AS numbers,
       [CASE WHEN cell = 'M' THEN '<NA>' WHEN coalesce(cell, '') = '' THEN 'nan' ELSE cell END
        FOR cell IN [station, skyc1, skyc2, skyc3, wxcodes]] AS texts
FROM listed
