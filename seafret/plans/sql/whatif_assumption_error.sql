-- Every model's probability from the true features beside that from the form's eight inputs.
-- Uses: evenings_as_forms AS model_inputs, model_probabilities
WITH paired AS (
    SELECT unnest(id.evening), model_name, exact, form
    FROM (SELECT any_value(id) AS id, model_name,
                 max(probability) FILTER (NOT id.is_form) AS exact,
                 max(probability) FILTER (id.is_form) AS form
          FROM model_probabilities
          GROUP BY model_probabilities.id.evening, model_name)
)
SELECT model_name, season, count(*) AS n_rows,
       count(*) FILTER (exact <= 0.5 AND form > 0.5) AS n_to_foggy,
       count(*) FILTER (exact > 0.5 AND form <= 0.5) AS n_to_clear,
       avg(form - exact) AS mean_change, max(abs(form - exact)) AS largest_change,
       avg((exact - label) ** 2) AS brier_full, avg((form - label) ** 2) AS brier_form
FROM paired
JOIN evening_archive USING (local_date, station_id)
GROUP BY 1, 2
