-- The features of the valid requests and forms, under ids that tell the two apart.
-- Uses: validated_requests, request_inputs, form_inputs
SELECT 'request' || id AS id, features FROM request_inputs
UNION ALL
SELECT 'form' || id.form_id, features FROM form_inputs
