-- Each station's evenings with their known points and label.
-- Uses: evening_fog_labels
SELECT * EXCLUDE (n_readings) FROM evening_fog_labels
