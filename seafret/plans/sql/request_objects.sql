-- Each request once, with its body as JSON if that is an object.
SELECT DISTINCT request_id, received_at,
       CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS object
FROM score_requests
