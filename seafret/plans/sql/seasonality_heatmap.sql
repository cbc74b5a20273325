-- The foggy share of each Pacific hour, pivoted into columns.
-- Uses: timed_readings
WITH known AS (
    SELECT station_id, month(pacific)::INTEGER AS month,
           count(*) OVER (PARTITION BY station_id, month(pacific)) AS n_readings,
           strftime(pacific, 'h%H') AS hour_name, is_foggy
    FROM timed_readings
    WHERE is_foggy IS NOT NULL
)
SELECT *
FROM known PIVOT (avg(is_foggy::INTEGER) FOR hour_name IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'))
