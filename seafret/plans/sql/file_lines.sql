-- The complete report lines of the accepted downloads, shaped like raw_reports.
WITH files AS (
    SELECT attempt_id, regexp_split_to_array(body, '\r?\n') AS lines
    FROM downloads
    WHERE NOT starts_with(body, 'ERROR')
), cells AS (
    SELECT attempt_id, string_split(unnest(lines[7:]), ',') AS c,
           generate_subscripts(lines[7:], 1) AS place
    FROM files
    WHERE lines[6] = 'station,valid,lon,lat,tmpf,dwpf,relh,drct,sknt,p01i,alti,mslp,vsby,gust,'
        || 'skyc1,skyc2,skyc3,skyc4,skyl1,skyl2,skyl3,skyl4,wxcodes,ice_accretion_1hr,'
        || 'ice_accretion_3hr,ice_accretion_6hr,peak_wind_gust,peak_wind_drct,peak_wind_time,'
        || 'feel,metar,snowdepth'
)
SELECT attempt_id AS report_id, c[1] AS station, c[2] AS valid, c[3] AS lon, c[4] AS lat,
       c[5] AS tmpf, c[6] AS dwpf, c[7] AS relh, c[8] AS drct, c[9] AS sknt, c[10] AS p01i,
       c[11] AS alti, c[13] AS vsby, c[14] AS gust, c[15] AS skyc1, c[16] AS skyc2,
       c[17] AS skyc3, c[19] AS skyl1, c[20] AS skyl2, c[21] AS skyl3, c[23] AS wxcodes,
       c[30] AS feel, place
FROM cells
WHERE len(c) = 32
