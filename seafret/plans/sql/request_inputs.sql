-- The valid requests as an id and a list of features.
SELECT request_id AS id, features FROM validated_requests WHERE error_kind IS NULL
