-- Each complete evening with its true features, and with those that the form would assume.
-- Uses: complete_evenings AS evening_archive, evening_inputs
SELECT {evening: id, is_form: false} AS id, features FROM evening_inputs
UNION ALL
SELECT {evening: id, is_form: true},
       f[:8] || [f[1], f[3], f[6], 0, 0, 0, f[1], f[3], f[6], 1, 11, f[1], f[2], f[3], f[6], 1]
FROM evening_inputs AS inputs(id, f)
