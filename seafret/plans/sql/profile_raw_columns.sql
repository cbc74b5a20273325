-- Counts and the commonest value of each raw cell. The outer join keeps all cells without rows.
WITH padded AS (
    SELECT raw_reports.* FROM (SELECT 1) LEFT JOIN raw_reports ON true
), frequencies AS (
    SELECT column_name, cell, cell NOT IN ('', 'M') AS present, count(report_id) AS n
    FROM padded UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (report_id))))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (coalesce(cell, '') = ''), 0)::BIGINT AS n_blank,
       coalesce(sum(n) FILTER (cell = 'M'), 0)::BIGINT AS n_missing,
       coalesce(sum(n) FILTER (present), 0)::BIGINT AS n_present,
       count(*) FILTER (present) AS n_distinct,
       first(cell ORDER BY n DESC, cell) FILTER (present) AS top_value,
       coalesce(max(n) FILTER (present), 0) AS top_count
FROM frequencies
GROUP BY column_name
