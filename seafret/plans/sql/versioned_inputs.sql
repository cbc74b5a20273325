-- The requests and submitted forms, with the family of models that each asks for or its error.
-- Uses: validated_requests, score_whatif_forms
SELECT 'request' AS source, request_id AS input_id, model_name AS family, error_kind, failed_field
FROM validated_requests
UNION ALL
SELECT 'form', form_id, 'logistic', if(failed_field IS NULL, NULL, 'bad_value'), failed_field
FROM score_whatif_forms
