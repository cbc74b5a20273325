-- Every model's answers to the swept forms.
-- Uses: swept_forms AS whatif_forms, form_inputs AS model_inputs, model_probabilities
SELECT model_name, id.humidity AS humidity_percent, count(*) AS n_forms,
       avg(probability) AS mean_probability, count(*) FILTER (probability > 0.5) AS n_foggy
FROM model_probabilities
GROUP BY 1, 2
