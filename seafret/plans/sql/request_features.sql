-- Each of the 24 features of each request's object: its state and, if usable, its number.
-- Uses: request_objects, request_fields, feature_names
WITH wanted AS (
    SELECT request_id, unnest(range(1, 25)) AS position FROM request_objects WHERE object NOTNULL
), converted AS (
    SELECT wanted.request_id, feature, position, kind,
           CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::DOUBLE
                WHEN regexp_full_match(text,
                                       ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
    FROM wanted
    JOIN feature_names USING (position)
    LEFT JOIN request_fields ON request_fields.request_id = wanted.request_id AND name = feature
)
SELECT *, CASE WHEN kind IS NULL THEN 'missing_field'
               WHEN number IS NULL THEN 'bad_value'
               WHEN kind IN ('BOOLEAN', 'VARCHAR') THEN 'coerced'
               ELSE 'number' END AS state
FROM converted
