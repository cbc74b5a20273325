-- The last value of each field name in each request's object.
-- Uses: request_objects
SELECT DISTINCT ON (request_id, field.key)
       request_id, field.key AS name, field.type AS kind, field.value ->> '$' AS text
FROM request_objects, json_each(object) AS field
ORDER BY field.id DESC
